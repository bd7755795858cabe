"""Sector classifications over time and scores relative to a stock's own sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.functions.columns import round9
from tickerscope.operators.scoring import complete_rows, present_metrics, z_column


def sector_spans(history: DataFrame) -> DataFrame:
    """(ticker, sector, valid_from, valid_to): each classification with the days it holds, the end exclusive.

    Of several records for one day the one published last counts. Names are trimmed
    and lower-cased; a blank one means unclassified, as null does.
    """
    name = F.lower(F.regexp_replace("sector", r"^\s+|\s+$", ""))
    latest = history.groupBy("ticker", "effective_from").agg(F.max_by(name, "recorded_at").alias("sector"))
    following = F.lead("effective_from").over(Window.partitionBy("ticker").orderBy("effective_from"))
    return latest.select("ticker", F.when(F.col("sector") != "", F.col("sector")).alias("sector"),
                         F.col("effective_from").alias("valid_from"), following.alias("valid_to"))


def with_sector(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` (ticker, date, ...) with the sector each ticker had on the row's date, null if unclassified.

    The join is on the ticker; a row meets as many spans as its ticker has classifications, and keeps one at most.
    """
    s = sector_spans(history).alias("s")
    r = rows.alias("r")
    holds = (F.col("r.ticker") == F.col("s.ticker")) & (F.col("r.date") >= F.col("s.valid_from")) & (
        F.col("s.valid_to").isNull() | (F.col("r.date") < F.col("s.valid_to")))
    return r.join(s, holds, "left").select("r.*", F.col("s.sector").alias("sector"))


def rank_in_sector(panel: DataFrame, history: DataFrame) -> DataFrame:
    """Score and rank of each complete panel row among the rows of its period and sector.

    Metrics are scaled over those rows only, and the score is their mean. Unclassified
    rows stay, without score and rank.
    """
    metrics = present_metrics(panel)
    rows = with_sector(complete_rows(panel, metrics).select("ticker", "period", "date", *metrics), history)
    group = ["period", "sector"]
    bounds = rows.where(F.col("sector").isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("sector_rows"),
        *[f(m).alias(f"{p}_{m}") for m in metrics for p, f in (("lo", F.min), ("hi", F.max))])
    total = F.lit(0.0)
    for m in metrics:
        total = total + z_column(m, F.col(m), F.col(f"lo_{m}"), F.col(f"hi_{m}"))
    scored = rows.join(bounds, group, "left").select(
        "ticker", *group, F.when(F.col("sector").isNotNull(), total / max(len(metrics), 1)).alias("score"), "sector_rows")
    # One period's stocks of one sector: bounded by the number of listed stocks.
    place = F.row_number().over(Window.partitionBy(*group).orderBy(round9(F.col("score")).desc(), "ticker"))
    return scored.select("ticker", *group, "score", F.when(F.col("sector").isNotNull(), place).cast("bigint").alias("sector_rank"), "sector_rows")
