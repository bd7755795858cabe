"""Benchmark index bars."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.columns import finite


def scan_index(index_bars: DataFrame, symbols: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Index closes per (index_symbol, date) in ``[start, end)``, repeats removed, NaN as NULL.

    Rows equal in (index_symbol, date) are copies, so any one of them stands for
    the day; the grouped ``max`` combines map-side.
    """
    df = index_bars
    if symbols is not None:
        df = df.where(F.col("index_symbol").isin(list(symbols)))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end).cast("date"))
    return df.groupBy("index_symbol", "date").agg(F.max(finite("close")).alias("close"))
