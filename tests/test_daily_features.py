"""The fused daily features against their plain window definitions."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickerscope.functions.columns import ratio
from tickerscope.plans import prepare

D = dt.date


def _plain_features(df):
    """Each feature as its own window, with sliding frames: slow but direct."""
    w = Window.partitionBy("ticker").orderBy("date")
    out = df
    for value, name in (("earnings", "earnings_growth_rate"), ("close", "returns")):
        carried = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn("_c", carried).withColumn(name, ratio(F.col("_c"), F.lag("_c").over(w)) - 1).drop("_c")
    frame = w.rowsBetween(-19, 0)
    out = out.withColumn("volatility", F.when(F.count("returns").over(frame) == 20, F.stddev_samp("returns").over(frame)))
    reports = F.max(F.col("revenue").isNotNull().cast("int")).over(Window.partitionBy("ticker")) == 1
    out = out.withColumn("_r", reports).where(~F.col("_r") | F.col("revenue").isNotNull())
    out = out.withColumn("time_index", F.when(F.col("_r"), F.row_number().over(w) - 1).cast("bigint"))
    out = out.withColumn("revenue_trend", F.regr_slope("revenue", "time_index").over(Window.partitionBy("ticker")))
    for n in (50, 200):
        f = w.rowsBetween(1 - n, 0)
        out = out.withColumn(f"ma_{n}", F.when(F.count("close").over(f) == n, F.avg("close").over(f)))
    return out.drop("_r")


def test_daily_features_match_plain_windows(spark):
    rnd = random.Random(3)
    rows = []
    for t, n, has_revenue in (("A.NS", 240, True), ("B.NS", 60, False), ("C.NS", 1, True), ("D.NS", 210, True)):
        for i in range(n):
            close = None if rnd.random() < 0.05 else (0.0 if i == 30 else rnd.uniform(10, 90))
            earnings = None if rnd.random() < 0.3 else rnd.choice([0.0, rnd.uniform(-5, 5)])
            revenue = (None if rnd.random() < 0.2 else rnd.uniform(1e6, 2e6)) if has_revenue else None
            rows.append((t, D(2020, 1, 1) + dt.timedelta(days=i), close, earnings, revenue, f"x{i % 3}", float(i)))
    df = spark.createDataFrame(
        rows, "ticker string, date date, close double, earnings double, revenue double, label string, other double")
    got = prepare.daily_features(df)
    assert got.columns == df.columns + prepare.FEATURE_COLUMNS
    want = _plain_features(df).select(*got.columns)
    a = got.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    b = want.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    assert len(a) == len(b) and (a[["ticker", "date", "label"]] == b[["ticker", "date", "label"]]).all().all()
    for c in ["close", "earnings", "revenue", "other"] + prepare.FEATURE_COLUMNS:
        x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
        assert np.array_equal(np.isnan(x), np.isnan(y)), c
        m = ~np.isnan(x)
        assert np.allclose(x[m], y[m], rtol=1e-9, atol=1e-12), c
