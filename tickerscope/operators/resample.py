"""Resampling daily rows to calendar periods."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.columns import period_start


def resample_last(df: DataFrame, periodicity: str, columns: Iterable[str], date_name: str = "last_date") -> DataFrame:
    """One row per (ticker, period) with each column's last non-null value by date.

    Every column is resolved on its own (``max_by`` ordered by the dates where
    it is non-null), so one output row can mix days. The grouped aggregate
    combines map-side; a group holds at most one period of one ticker's days.
    """
    cols = list(columns)
    aggs = [F.max("date").alias(date_name)] + [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in cols
    ]
    return (
        df.withColumn("period", period_start(F.col("date"), periodicity))
        .groupBy("ticker", "period")
        .agg(*aggs)
        .select("ticker", "period", date_name, *cols)
    )


def resample_filled(df: DataFrame, periodicity: str, gaps: Iterable[str]) -> DataFrame:
    """:func:`resample_last` of all columns for rows in which only the columns ``gaps`` may be NULL.

    The other columns all have their last value on the period's last day, so that day's row
    is taken whole. Only dates and the few columns with gaps are aggregated; the wide rows
    are neither sorted nor aggregated, and not even shuffled while the last days are few
    enough to broadcast.
    """
    gaps = list(gaps)
    last = resample_last(df.select("ticker", "date", *gaps), periodicity, gaps, date_name="date")
    whole = df.drop(*gaps).join(last, ["ticker", "date"])
    return whole.select("ticker", "period", "date", *[c for c in df.columns if c not in ("ticker", "date")])
