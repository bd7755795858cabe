"""Dense 1-based positions of rows in a global order, without a single-task sort.

A window ordered over a whole table moves every row into one task. Here rows are
split into range buckets by approximate quantiles of the key, each bucket is
numbered on its own, and bucket offsets (one small row per bucket) shift the
numbers into a global sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BUCKET_ROWS = 100_000


def dense_ordinal(df: DataFrame, key: str, name: str = "ordinal", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``name`` = 1-based position of each row ordered by unique column ``key``, numbering about ``bucket_rows`` rows a task."""
    buckets = max(2, -(-df.count() // bucket_rows))
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(key, probs, 10000).alias("q")).first()
    bounds = sorted(set(row["q"] or []))
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(key))) if bounds else F.lit(0)
    tagged = df.withColumn("_bucket", bucket)
    # One row per bucket: a bounded table, safe to order in one task.
    offsets = (
        tagged.groupBy("_bucket").count()
        .withColumn("_offset", F.coalesce(F.sum("count").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("_bucket", "_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(key)
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.row_number().over(within) + F.col("_offset")).cast("bigint"))
        .drop("_bucket", "_offset")
    )
