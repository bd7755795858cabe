"""Valuation ratios of daily bars and the tickers enrichment must skip."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.config import CRORE
from tickerscope.functions.columns import finite, ratio

RATIO_COLUMNS = [
    "market_cap", "enterprise_value", "price_to_book", "price_to_sales", "pe_ratio", "peg_ratio",
    "dividend_yield", "payout_ratio", "debt_to_equity", "total_debt",
]
# The ratios that move with the close, and the fundamentals that they need; the others have one value for each ticker.
PRICE_RATIOS = ["market_cap", "price_to_book", "pe_ratio", "peg_ratio", "dividend_yield"]
PRICE_RATIO_INPUTS = ["shares_outstanding", "book_value", "trailing_eps", "earnings_growth", "dividend_rate"]
TICKER_RATIOS = [c for c in RATIO_COLUMNS if c not in PRICE_RATIOS]


def ratio_columns(names: Iterable[str] = RATIO_COLUMNS) -> list[Column]:
    """Expressions of the ratios ``names`` over ``close`` and the fundamentals columns of the same row.

    ``market_cap``, P/B, P/E, PEG, yield and payout move with the daily close;
    enterprise value and P/S use the snapshot market cap and stay constant per
    ticker. A missing operand or zero divisor gives NULL; negative P/E stays.
    """
    c = F.col("close")
    pe = ratio(c, F.col("trailing_eps"))
    ratios = [
        finite(c * F.col("shares_outstanding")).alias("market_cap"),
        finite(F.col("snapshot_market_cap") + F.col("total_debt") - F.col("total_cash")).alias("enterprise_value"),
        ratio(c, F.col("book_value")).alias("price_to_book"),
        ratio(F.col("snapshot_market_cap"), F.col("total_revenue")).alias("price_to_sales"),
        pe.alias("pe_ratio"),
        F.when(F.col("earnings_growth") > 0, ratio(pe, F.col("earnings_growth") * 100)).alias("peg_ratio"),
        finite(ratio(F.col("dividend_rate"), c) * 100).alias("dividend_yield"),
        F.when(F.col("trailing_eps") > 0, finite(ratio(F.col("dividend_rate"), F.col("trailing_eps")) * 100)).alias(
            "payout_ratio"
        ),
        ratio(F.col("total_debt"), F.col("total_equity")).alias("debt_to_equity"),
        F.col("total_debt").cast("double").alias("total_debt"),
    ]
    wanted = set(names)
    return [r for name, r in zip(RATIO_COLUMNS, ratios) if name in wanted]


def with_fundamentals(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Bars left-joined with their ticker's fundamentals, one row per ticker."""
    f = fundamentals.drop("fetched_at")
    return bars.join(f, "ticker", "left")


def valuation_ratios(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Daily valuation ratios of each bar from its close and the ticker's snapshot."""
    return with_fundamentals(bars.select("ticker", "date", "close"), fundamentals).select(
        "ticker", "date", "close", *ratio_columns()
    )


def band_changes(valued: DataFrame, band_min: float, band_max: float) -> DataFrame:
    """Days on which a ticker's market cap enters or leaves an inclusive band, in crore.

    ``valued`` has ticker, date and market_cap. Days without a positive market cap are
    skipped, and a ticker starts outside the band.
    """
    crore = F.col("market_cap") / CRORE
    known = valued.where(F.col("market_cap") > 0).select("ticker", "date", crore.alias("market_cap_crore"))
    inside = known.withColumn("_in", F.col("market_cap_crore").between(band_min, band_max))
    before = F.lag("_in", 1, False).over(Window.partitionBy("ticker").orderBy("date"))
    return inside.withColumn("_was_in", before).where("_in != _was_in").select(
        "ticker", "date", F.when(F.col("_in"), "entered").otherwise("left").alias("event"), "market_cap_crore")


def unusable_record() -> Column:
    """Why a ticker's vendor record cannot be used, NULL if it can."""
    return F.when((F.col("total_revenue") == 0) & F.col("snapshot_market_cap").isNotNull(), F.lit("zero_revenue")).when(
        (F.col("earnings_growth") > 0) & F.col("trailing_eps").isNull(), F.lit("growth_without_eps"))


def rejected_tickers(universe: DataFrame, bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Universe tickers that enrichment skips, with the first reason that applies.

    ``zero_revenue``: revenue 0 next to a snapshot market cap (its P/S cannot be
    formed); ``growth_without_eps``: positive growth but no EPS (no PEG);
    ``no_bars``: nothing landed for the ticker.
    """
    landed = bars.select("ticker").distinct().withColumn("_landed", F.lit(True))
    f = fundamentals.select("ticker", "total_revenue", "snapshot_market_cap", "earnings_growth", "trailing_eps")
    j = universe.select("ticker").join(f, "ticker", "left").join(landed, "ticker", "left")
    reason = F.coalesce(unusable_record(), F.when(F.col("_landed").isNull(), F.lit("no_bars")))
    return j.select("ticker", reason.alias("reason")).where(F.col("reason").isNotNull())
