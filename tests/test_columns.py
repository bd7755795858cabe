import datetime as dt

from pyspark.sql import functions as F

from tickerscope.functions.columns import parse_number, parse_whole_number, period_label, period_start, prediction_date, ratio


def test_ratio_and_number_parsing(spark):
    df = spark.createDataFrame(
        [("1.5", 1.0, 0.0), ("n/a", 2.0, 4.0), ("NaN", None, 1.0), ("Infinity", 1.0, 2.0), (" 2e-05 ", 1e308, 1e-308),
         ("1d", 3.0, 3.0), ("-7", 0.0, 5.0), ("12", 1.0, 1.0)],
        "t string, a double, b double",
    )
    rows = df.select(parse_number(F.col("t")).alias("p"), ratio(F.col("a"), F.col("b")).alias("r"),
                     parse_whole_number(F.col("t")).alias("w")).collect()
    assert [r.p for r in rows] == [1.5, None, None, None, 2e-05, None, -7.0, 12.0]
    # zero divisor, missing operand and overflow to infinity all give NULL
    assert [r.r for r in rows] == [None, 0.5, None, 0.5, None, 1.0, 0.0, 1.0]
    assert [r.w for r in rows] == [None, None, None, None, None, None, -7, 12]


def test_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 15),)], "d date")
    r = df.select(
        period_start(F.col("d"), "M").alias("m"), period_start(F.col("d"), "Q").alias("q"),
        period_start(F.col("d"), "Y").alias("y"),
        prediction_date(period_start(F.col("d"), "Q"), 6).alias("p"), period_label(F.col("d")).alias("l"),
    ).first()
    assert (r.m, r.q, r.y) == (dt.date(2024, 8, 1), dt.date(2024, 7, 1), dt.date(2024, 1, 1))
    assert r.p == dt.date(2025, 1, 1)
    assert r.l == "2024-08"
