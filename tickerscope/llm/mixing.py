"""Mix sources to target weights by systematic sampling.

Every document of a source is expected equally often: the source's target over its size.
Taken in a fixed order, the documents' expected copies are summed up along the source,
one random offset is added, and a document is emitted once for each whole number that
its step crosses. So each document is taken its expected number of times, rounded up or
down, and because the order is by size, the taken words stay close to the target. Of
``OFFSETS`` evenly spaced offsets from a random start, each source uses the one whose
words come nearest to its target, which matters where a few long texts dominate.

The running sums need no pass over a source in one task: a document's place follows from
counts by source and size, by slice within a size, and its place within the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.llm.heavy import own_columns
from tickerscope.sources import store

SLICES = 4096
OFFSETS = 32
BEFORE = (Window.unboundedPreceding, -1)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """(source, source_size, target) from (source, size): shares of the total by weight, at most ``most`` times a source's size.

    Sources take the weights in turn, in code-point order. What a source
    cannot take goes to the others by weight: the level at which targets add up to the
    total is found by filling sources in the order in which they reach their limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source")) - 1
    w = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    rows = totals.withColumn("w", w).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("limit") / F.col("w"), "source")
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(*BEFORE)), F.lit(0.0))) / (
        F.sum("w").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    # The first source that stays under its limit sets the level of all later ones.
    rows = rows.withColumn("level", level).withColumn("free", F.col("level") * F.col("w") <= F.col("limit"))
    shared = F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("w"), "level"))).over(all_rows)["level"]
    return rows.select("source", "source_size", F.least("limit", F.coalesce(shared * F.col("w"), "limit")).alias("target"))


def _place(sizes: DataFrame) -> DataFrame:
    """Add ``place``: how many documents of the source come before, ordered by size."""
    rows = sizes.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    by_slice = rows.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    by_size = by_slice.groupBy("source", "size").agg(F.sum("n").alias("n"))
    size_first = by_size.select("source", "size", F.coalesce(F.sum("n").over(
        Window.partitionBy("source").orderBy("size").rowsBetween(*BEFORE)), F.lit(0)).alias("a"))
    slice_first = by_slice.select("source", "size", "slice", F.coalesce(F.sum("n").over(
        Window.partitionBy("source", "size").orderBy("slice").rowsBetween(*BEFORE)), F.lit(0)).alias("b"))
    within = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("doc_id")) - 1
    rows = rows.withColumn("c", within)
    rows = rows.join(slice_first, ["source", "size", "slice"]).join(size_first, ["source", "size"])
    return rows.select("doc_id", "source", "size", (F.col("a") + F.col("b") + F.col("c")).alias("place"))


def copies(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, copies): how often the mix takes each document.

    ``documents`` needs doc_id (unique), text and source; other columns are ignored. Size
    is the number of words, 0 for a null or blank text. A null source is a source of its
    own. The same documents, weights and seed give the same mix.
    """
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    source = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))  # never null, and null comes last
    sizes = store.materialize(documents.select("doc_id", source.alias("source"), words.alias("size")), store.fresh_dir(spark, "mix-sizes"))
    targets = store.materialize(source_targets(sizes, weights, most), store.fresh_dir(spark, "mix-targets"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    placed = store.materialize(_place(sizes).join(targets, "source").withColumn("rate", rate), store.fresh_dir(spark, "mix-places"))

    def taken(offset: Column) -> Column:
        return F.floor((F.col("place") + 1) * F.col("rate") + offset) - F.floor(F.col("place") * F.col("rate") + offset)

    first = _uniform(F.concat_ws(":", F.lit(str(seed)), "source"))
    offsets = [(first + k / OFFSETS) % 1 for k in range(OFFSETS)]
    missed = placed.groupBy("source").agg(F.array(*[
        F.struct(F.abs(F.sum(F.col("size") * taken(u)) - F.first("target")).alias("miss"), F.lit(k).alias("k"))
        for k, u in enumerate(offsets)]).alias("tried"))
    chosen = missed.select("source", F.element_at(F.array(*offsets), F.array_min("tried")["k"] + 1).alias("offset"))
    return placed.join(chosen, "source").select(
        "doc_id", "size", "source_size", "target", F.least(taken(F.col("offset")), F.lit(int(most))).alias("copies"))


def _uniform(key: Column) -> Column:
    """A number in [0, 1) that depends only on ``key``."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)


def mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 0) -> DataFrame:
    """The mixed documents with all their columns, each repeated as often as it is taken.

    Rows without doc_id are left out. Rows that share a doc_id are all taken equally often.
    """
    taken = copies(documents, weights, most, seed).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    whole = documents.select("doc_id", F.struct(*own_columns(documents)).alias("row"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return whole.join(taken, "doc_id").select("row", repeated).select("row.*")
