"""Finding stocks that resemble frequent winners.

The leaders (most frequent winners) are at most ``n`` rows, a bound set by the
caller, so their scaled trend vectors are read to the driver and attached to
every profile as literals; similarity is then a per-row expression, with no
join between profiles and leaders.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.config import TREND
from tickerscope.functions.columns import round9
from tickerscope.operators.scoring import complete_rows


def winner_counts(winners: DataFrame) -> DataFrame:
    return winners.groupBy("best_ticker").agg(F.count(F.lit(1)).alias("periods_won"))


def top_performers(winners: DataFrame, n: int = 10) -> DataFrame:
    """The n tickers that won most periods, ties by ticker; rank 1..n."""
    top = winner_counts(winners).orderBy(F.desc("periods_won"), "best_ticker").limit(n)
    # At most n rows after the limit.
    w = Window.orderBy(F.desc("periods_won"), "best_ticker")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col("best_ticker").alias("ticker"), "periods_won")


def leader_period_rows(panel: DataFrame, winners: DataFrame, leaders: DataFrame) -> DataFrame:
    """Panel rows of every ticker in periods that a leader won; each carries its period's winner."""
    led = winners.select("period", "best_ticker").join(
        leaders.select(F.col("ticker").alias("best_ticker")), "best_ticker", "left_semi")
    return panel.join(led, "period")


def exact_mean(c: str):
    """Mean of a column in a group; exactly the value when all the group's values are equal.

    A floating-point sum of n equal values divided by n can miss the value in
    its last bits, differently for different n; profiles are min-max scaled
    afterwards, which would blow such differences up to the whole [0, 1] range
    of a column that is really constant.
    """
    return F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c))


def trend_profiles(rows: DataFrame) -> DataFrame:
    """Mean of each present TREND column per ticker over its rows with no NULL TREND value."""
    present = [c for c in TREND if c in rows.columns]
    prof = complete_rows(rows, present).groupBy("ticker").agg(*[exact_mean(c).alias(c) for c in present])
    return prof.select("ticker", *[(F.col(c) if c in present else F.lit(None).cast("double")).alias(c) for c in TREND])


def scaled_profiles(profiles: DataFrame) -> tuple[DataFrame, list[str]]:
    """Profiles min-max scaled over all profiles (a constant column gives 0)."""
    present = [c for c in TREND if c in profiles.columns and dict(profiles.dtypes)[c] != "void"]
    b = profiles.agg(*[F.min(c).alias(f"lo_{c}") for c in present], *[F.max(c).alias(f"hi_{c}") for c in present]).first()
    present = [c for c in present if b[f"lo_{c}"] is not None]
    cols = []
    for c in present:
        lo, hi = b[f"lo_{c}"], b[f"hi_{c}"]
        cols.append((((F.col(c) - F.lit(lo)) / F.lit(hi - lo)) if hi > lo else F.lit(0.0)).alias(c))
    return profiles.select("ticker", *cols), present


def leader_similarity(profiles: DataFrame, leaders: DataFrame) -> DataFrame:
    """Cosine similarity of each profiled leader's scaled vector with every profile's.

    A zero vector on either side gives 0. Leaders without a profile give no rows.
    """
    scaled, cols = scaled_profiles(profiles)
    lead = [r.asDict() for r in scaled.join(leaders.select("ticker"), "ticker", "left_semi").collect()]
    if not lead:
        return scaled.select(F.lit(None).cast("string").alias("leader"), "ticker",
                             F.lit(None).cast("double").alias("similarity")).where(F.lit(False))
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0)))
    entries = []
    for r in lead:
        ln = math.sqrt(sum(r[c] * r[c] for c in cols))
        dot = sum((F.col(c) * F.lit(r[c]) for c in cols), F.lit(0.0))
        cos = F.least(dot / (norm * F.lit(ln if ln > 0 else 1.0)), F.lit(1.0))
        sim = F.when((norm > 0) & F.lit(ln > 0), cos).otherwise(F.lit(0.0))
        entries.append(F.struct(F.lit(r["ticker"]).alias("leader"), sim.alias("similarity")))
    return scaled.select("ticker", F.explode(F.array(*entries)).alias("e")).select(
        "e.leader", "ticker", "e.similarity")


def nearest_peers(similarity: DataFrame, k: int = 5) -> DataFrame:
    """The k tickers most similar to each leader, itself excluded; ties by ticker.

    The per-leader top-k runs as a window group limit, which keeps only k rows
    per leader in each task before the shuffle.
    """
    w = Window.partitionBy("leader").orderBy(F.desc(round9(F.col("similarity"))), "ticker")
    return (
        similarity.where(F.col("leader") != F.col("ticker"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("leader", "rank", "ticker", "similarity")
    )


def peer_set(peers: DataFrame, leaders: DataFrame) -> DataFrame:
    """Distinct peers of all leaders that are not leaders themselves."""
    return peers.select("ticker").distinct().join(leaders.select("ticker"), "ticker", "left_anti")


def peer_rows(panel: DataFrame, peers: DataFrame, metrics: list[str]) -> DataFrame:
    """Complete panel rows of the peers."""
    return complete_rows(panel.join(peers.select("ticker"), "ticker", "left_semi"), metrics)


def leader_affinity(rows: DataFrame, similarity: DataFrame) -> DataFrame:
    """Mean over rows of each row's ticker's highest similarity to any leader (0 if none)."""
    best = similarity.groupBy("ticker").agg(F.max("similarity").alias("best"))
    j = rows.select("ticker").join(best, "ticker", "left")
    return j.agg(F.avg(F.coalesce(F.col("best"), F.lit(0.0))).alias("affinity"),
                 F.count(F.lit(1)).cast("bigint").alias("peer_rows"))


def top_scored_tickers(scored: DataFrame, n: int = 10) -> DataFrame:
    """Distinct tickers of the n best rows, ranked by their first row's position; best score each.

    The n-row limit is the feature: a top-n report.
    """
    order = [F.desc(round9(F.col("s"))), "period", "ticker"]
    top = scored.orderBy(*order).limit(n).withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    per = top.groupBy("ticker").agg(F.min("pos").alias("pos"), F.max("s").alias("best_score"))
    return per.select(F.row_number().over(Window.orderBy("pos")).cast("int").alias("rank"), "ticker", "best_score")
