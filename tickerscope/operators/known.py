"""What was known at the end of each past month.

Deliveries and vendor records hold from their landing until a later one for the same key
replaces them. Most hold for years, so a row is kept once, with the span of months at
whose end it is the latest that had landed, and is repeated for single months only where
few rows are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.functions.columns import ratio, round9
from tickerscope.functions.udfs import ship_by_value
from tickerscope.operators import known_series

ship_by_value(known_series)

DAY_MICROS = 86_400_000_000


def month_of(moment: Column) -> Column:
    """First day of a time's calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(moment) / DAY_MICROS).cast("int")), "month")


def month_number(day: Column) -> Column:
    """Months since the year 0 of a day's calendar month."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def month_start(number: Column) -> Column:
    """First day of the month with this :func:`month_number`."""
    return F.add_months(F.lit("0001-01-01").cast("date"), number - 12)


def spans_known(rows: DataFrame, keys: list[str], order: list[str], known_in: Column, first, last) -> DataFrame:
    """``rows`` with the months (``from_month`` to ``until_month``) at whose end they are the latest known of their key.

    Rows without such a month from ``first`` to ``last`` are left out. ``known_in`` is the
    month from which a row is known; it must not fall along ``order``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    spans = rows.withColumn("from_month", month_number(known_in))
    spans = spans.withColumn("until_month", F.least(F.lead("from_month").over(w) - 1, month_number(F.lit(last))))
    return spans.withColumn("from_month", F.greatest("from_month", month_number(F.lit(first)))).where("from_month <= until_month")


def each_month(spans: DataFrame) -> DataFrame:
    """Rows with spans of months once for each month (``as_of``)."""
    months = F.explode(F.sequence("from_month", "until_month"))
    return spans.withColumn("as_of", months).withColumn("as_of", month_start(F.col("as_of"))).drop("from_month", "until_month")


def each_month_known(rows: DataFrame, keys: list[str], order: list[str], known_in: Column, first, last) -> DataFrame:
    """``rows`` once for each month (``as_of``) from ``first`` to ``last`` at whose end they are the latest known of their key."""
    return each_month(spans_known(rows, keys, order, known_in, first, last))


def series_as_known(bars: DataFrame) -> DataFrame:
    """Volatility and revenue trend of each ticker's bars as known in each month; see :func:`known_series.series_as_known`.

    ``bars`` has ticker, date, close, revenue, avg_earnings_growth and spans of months. A
    group holds one ticker's bars: a row for each trading day and restatement.
    """
    read = bars.select("ticker", F.unix_date("date").alias("date"), "close", "revenue", "avg_earnings_growth", "from_month", "until_month")
    found = read.groupBy("ticker").applyInPandas(known_series.series_as_known, known_series.SERIES)
    return found.withColumn("date", F.date_from_unix_date("date"))


def next_month_returns(closes: DataFrame, wanted: DataFrame, key: str = "ticker") -> DataFrame:
    """(key, period, next_return) of the ``wanted`` keys and months.

    The return is that from the last close up to the month's end to the last one in the next
    month; closes that are null or not above zero are passed over, and it is NULL if either is missing.
    """
    last = closes.where(F.col("close") > 0).groupBy(key, F.trunc("date", "month").alias("period")).agg(F.max_by("close", "date").alias("close"))
    asked = wanted.select(key, "period", F.lit(None).cast("double").alias("close"), F.lit(True).alias("asked"))
    rows = last.withColumn("asked", F.lit(False)).unionByName(asked).groupBy(key, "period").agg(F.max("close").alias("close"), F.max("asked").alias("asked"))
    w = Window.partitionBy(key).orderBy("period")  # one row per calendar month
    now = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    later = F.when(F.lead("period").over(w) == F.add_months("period", 1), F.lead("close").over(w))
    return rows.withColumn("next_return", ratio(later, now) - 1).where("asked").select(key, "period", "next_return")


def rank_correlations(rows: DataFrame, metrics: list[str], lower_is_better: tuple[str, ...]) -> DataFrame:
    """Per period and metric, how well the metric's order agrees with that of ``next_return``.

    Spearman's correlation over the stocks that have both values, which are rounded to 9
    places; equal values share their mean rank. NULL if one side has only equal values.
    """
    long = rows.unpivot(["period", "next_return"], metrics, "metric", "value").where("value IS NOT NULL AND next_return IS NOT NULL")
    long = long.select("period", "metric", round9(F.col("value")).alias("x"), round9(F.col("next_return")).alias("y"))
    group = ["period", "metric"]  # one row per stock at most

    def mean_rank(c: str) -> Column:
        equal = F.count("*").over(Window.partitionBy(*group, c))
        return F.rank().over(Window.partitionBy(*group).orderBy(c)) + (equal - 1) / 2

    ranked = long.select(*group, mean_rank("x").alias("x"), mean_rank("y").alias("y"))
    found = ranked.groupBy(*group).agg(F.count("*").alias("stocks"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"), F.var_pop("y").alias("yy"))
    sign = F.when(F.col("metric").isin(*lower_is_better), -1.0).otherwise(1.0)
    return found.select(*group, "stocks", (sign * ratio(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy")))).alias("rank_correlation"))
