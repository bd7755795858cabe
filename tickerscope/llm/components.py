"""Connected components of a graph given as an edge table.

Rounds alternate two star steps: every node's larger neighbours, then its smaller
ones, are linked to the smallest node around it. Each step is one grouped minimum and
one join, so no node's neighbours meet in one task, and the number of rounds grows
with the logarithm of the longest path. Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.sources import store


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long): the component is its smallest node.

    Loops and repeated edges are allowed; edges with a null end are ignored. An empty table gives no rows.
    """
    spark, before = edges.sparkSession, None
    edges = edges.where("a <> b").select("a", "b").distinct()
    while True:
        edges = store.materialize(_small_star(_large_star(edges)).where("a <> b").distinct(), store.fresh_dir(spark, "components"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
