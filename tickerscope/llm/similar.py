"""Groups of near-duplicate documents by the Jaccard similarity of word n-grams.

Two documents link when the shared part of their shingle sets is at least ``percent``
hundredths of the union. The steps:

1. Documents with equal sets form one class; only its smallest id goes on.
2. Each set's ``KEYS`` smallest shingle hashes are its keys. Of the smallest hashes of
   the union of two linked sets nearly all lie in both sets, so the pair shares at
   least ``SHARED`` keys (but for a chance under 1e-10 a pair at 80 percent, like that
   of a hash collision; none for sets within ``KEYS`` shingles). A set's ``SHARED`` - 1
   most frequent keys can therefore be left out, and with them most passages that many
   otherwise different documents hold.
3. A tile is one key within one band of set sizes, as linked sets differ in size by at
   most the threshold. Tiles with the same members are compared once. A large tile is
   dealt into blocks, and first only neighbouring blocks meet.
4. In a tile, hashed bitmaps bound each overlap from above by their bit counts, and the
   pairs that remain are intersected exactly. Sets already connected are not compared.
5. Blocks of a large tile that are still unconnected after that are compared pair by pair.

Memory of a task is bounded by the block size, whatever a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.llm import words
from tickerscope.llm.components import connected_components
from tickerscope.llm.heavy import own_columns
from tickerscope.sources import store

KEYS = 24
SHARED = 5
BITS = 1024
BLOCK_SHINGLES = 4_000_000


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, two hashes of the whole set, and its keys."""
    for batch in batches:
        sizes, first, second, keys = [], [], [], []
        for bag in words.shingle_lists(batch["text"]):
            own = np.unique(bag)
            sizes.append(len(own))
            first.append(own.sum())
            second.append(words.mix(own).sum())
            keys.append(own[:KEYS].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(first, np.uint64).view(np.int64)),
             pa.array(np.array(second, np.uint64).view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "h1", "h2", "keys"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([np.unique(bag).tobytes() for bag in words.shingle_lists(batch["text"])], pa.binary())],
            ["doc_id", "items"])


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set; a bit is on if an odd number of the set's shingles hash to it."""
    out = np.zeros((len(sets), BITS), bool)
    for i, s in enumerate(sets):
        out[i] = np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(out, axis=1).view(np.uint64)


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Component number of each set under "similar enough"; sets with equal ``labels`` are connected from the start.

    Breadth first: each set is compared only with those that nothing has reached yet.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    marks, out = bitmaps(sets), np.full(len(sets), -1)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    everything = np.concatenate(sets)
    open_ = np.arange(len(sets))
    for seed in range(len(sets)):
        if out[seed] >= 0:
            continue
        out[seed] = seed
        queue = [seed]
        open_ = open_[out[open_] < 0]
        while queue and len(open_):
            i = queue.pop()
            known = labels[open_] == labels[i]
            other = open_[~known]
            # The sets differ in at least as many shingles as their bitmaps in bits.
            apart = np.bitwise_count(marks[other] ^ marks[i]).sum(1, dtype=np.int64)
            bound = (sizes[other] + sizes[i] - apart) // 2
            other = other[100 * bound >= percent * (sizes[other] + sizes[i] - bound)]
            shared = np.array([_overlap(sets[i], everything[ends[k]:ends[k + 1]]) for k in other], np.int64)
            linked = other[100 * shared >= percent * (sizes[other] + sizes[i] - shared)]
            new = np.concatenate([open_[known], linked])
            out[new] = seed
            queue += new.tolist()
            open_ = open_[out[open_] < 0]
    return out


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    return int((a[at] == b).sum())


def _compare(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect the linked documents of each tile (tile, part, doc_id, label)."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        found = link_sets([np.frombuffer(x, np.uint64) for x in rows["items"]], rows["label"].to_numpy(), percent)
        edges = pd.DataFrame({"a": rows["doc_id"].to_numpy(), "b": rows["doc_id"].to_numpy()[found]})
        return edges[edges["a"] != edges["b"]]

    return tiles.join(sets, "doc_id").groupBy("tile", "part").applyInPandas(links, "a long, b long")


def _tiles(reps: DataFrame, percent: int) -> DataFrame:
    """(tile, doc_id, n_shingles, blocks): the groups in which linked documents meet."""
    key = reps.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    common = key.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    needed = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * percent / 100))
    rare = (key.join(common, "key").groupBy("doc_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("k"))
            .withColumn("keep", F.size("k") - needed.cast("int") + 1).where("keep > 0")
            .select("doc_id", "n_shingles", F.explode(F.slice("k", 1, F.col("keep"))).alias("k")))
    band = F.floor(F.log("n_shingles") / log(100 / percent))
    placed = rare.select("doc_id", "n_shingles", F.col("k.key").alias("key"), F.explode(F.array(band, band - 1)).alias("band"))
    spark = reps.sparkSession
    placed = store.materialize(placed, store.fresh_dir(spark, "similar-keys"))
    mark = F.xxhash64("doc_id")
    groups = placed.groupBy("key", "band").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(mark).alias("x"), F.sum(F.shiftright(mark, 20)).alias("s"),
    ).where("n > 1")
    groups = groups.groupBy("n", "x", "s").agg(F.min("size").alias("size"), F.min_by("band", "key").alias("band"), F.min("key").alias("key"))
    return placed.join(groups.select("key", "band", F.ceil(F.col("size") / BLOCK_SHINGLES).alias("blocks")), ["key", "band"]).select(
        F.xxhash64("key", "band").alias("tile"), "doc_id", "blocks")


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. The component
    is the smallest doc_id reachable over links. A text of under five words is one shingle;
    a null or blank text has none and links with nothing.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    described = store.materialize(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, h1 long, h2 long, keys array<long>"), store.fresh_dir(spark, "similar-sets"))
    full = described.where("n_shingles > 0")
    classes = full.groupBy("n_shingles", "h1", "h2").agg(F.min("doc_id").alias("rep"))
    member = store.materialize(full.join(classes, ["n_shingles", "h1", "h2"]).select("doc_id", "rep", "n_shingles", "keys"),
                               store.fresh_dir(spark, "similar-classes"))
    tiles = store.materialize(_tiles(member.where("doc_id = rep"), percent), store.fresh_dir(spark, "similar-tiles"))
    # The documents to compare grow with the corpus, so they are never broadcast.
    sets = store.materialize(docs.join(tiles.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").mapInArrow(
        _whole_sets, "doc_id long, items binary"), store.fresh_dir(spark, "similar-items"))

    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    ring = tiles.withColumn("part", F.explode(F.when(F.col("blocks") < 3, F.array(F.lit(0).cast("long"))).otherwise(
        F.array(block, F.pmod(block + 1, F.col("blocks"))))))
    edges = store.materialize(_compare(ring.withColumn("label", F.col("doc_id")), sets, percent), store.fresh_dir(spark, "similar-links"))
    found = connected_components(edges)
    if not tiles.where("blocks > 3").isEmpty():
        edges = edges.unionAll(_remaining(tiles, found, sets, percent))
        found = connected_components(edges)
    return (described.select("doc_id", "n_shingles")
            .join(member.select("doc_id", "rep"), "doc_id", "left")
            .join(found.withColumnRenamed("node", "rep"), "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id")))


def _remaining(tiles: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges between blocks that did not meet, in the large tiles that are not one component yet."""
    rows = (tiles.where("blocks > 3").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("label", F.coalesce("component", "doc_id")))
    several = rows.groupBy("tile").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = (rows.join(several.select("tile"), "tile").withColumn("own", block).withColumn("other", other).where("own <> other")
             .withColumn("part", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")))
    return _compare(pairs.select("tile", "part", "doc_id", "label"), sets, percent)


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates (that with the smallest id), with all its columns.

    Rows without doc_id stay, as do all rows of one doc_id.
    """
    other = near_duplicates(documents, percent).where("doc_id <> component_id").select("doc_id")
    return documents.join(other, "doc_id", "left_anti").select(*own_columns(documents))
