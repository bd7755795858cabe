"""The symbol universe: the source list of exchange symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.columns import qualify_symbol
from tickerscope.functions.ordinal import dense_ordinal


def load_universe(symbols: DataFrame) -> DataFrame:
    """Normalised distinct symbols with their source position and exchange ticker.

    Symbols are freed of surrounding white space and upper-cased, empty ones dropped; a repeated symbol
    keeps its smallest line number. ``ordinal`` numbers the distinct symbols
    1..n in source order.
    """
    clean = (
        symbols.select("line_no", F.upper(F.regexp_replace("symbol", r"^\s+|\s+$", "")).alias("symbol"))
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .groupBy("symbol").agg(F.min("line_no").alias("line_no"))
    )
    return dense_ordinal(clean, "line_no").select(
        "ordinal", "symbol", qualify_symbol(F.col("symbol")).alias("ticker")
    )


def first_n_tickers(universe: DataFrame, n: int = 10) -> DataFrame:
    """The n symbols listed first; all of them when fewer exist."""
    return universe.where(F.col("ordinal") <= n)
