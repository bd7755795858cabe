"""Groups of near-duplicate documents by the distance of their SimHashes.

A document's fingerprint has a bit set where over half of its shingles' hashes have it.
Documents link when their fingerprints differ in at most ``radius`` bits. The steps:

1. Documents with equal fingerprints form one class; only its smallest id goes on.
2. The bits are cut into ``radius`` + 2 pieces. Two linked fingerprints agree in two of
   them at least, so they meet in a tile: the fingerprints that agree in a given pair of
   pieces. A tile of over ``TILE_ROWS`` is divided in the same way by its remaining bits,
   until there are too few bits left for so many different fingerprints.
3. In a tile, a table holds the distance of each fingerprint to ``PIVOTS`` reference
   fingerprints. The distances of two fingerprints to a reference differ by no more than
   the two do from each other, so pairs further apart in any column are discarded, and
   only the survivors are compared bit by bit.
4. The links found connect each tile's groups; connected components join the tiles'.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.llm.components import connected_components
from tickerscope.llm.heavy import look_up
from tickerscope.sources import store

SHINGLE_WORDS = 4
SEED = 42
PIVOTS = 16
TILE_ROWS = 1 << 14
SMALL_TILE = 16
_PIECE = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of a whole text (unsigned); 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes, both are limited to ASCII
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(SHINGLE_WORDS, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _PIECE):
        part = hashes[i:i + _PIECE]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def finer_masks(mask: int, radius: int) -> list[int]:
    """The ways to agree in two more pieces of the bits that ``mask`` leaves open."""
    left = [i for i in range(64) if not mask >> i & 1]
    pieces = [sum(1 << i for i in left[k::radius + 2]) for k in range(radius + 2)]
    return [mask | a | b for a, b in combinations(pieces, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def distances(prints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One row for each pivot: its distance to every fingerprint."""
    return np.array([np.bitwise_count(prints ^ p) for p in pivots], np.int8).reshape(len(pivots), len(prints))


def survivors(table: np.ndarray, a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Positions of the pairs (a, b) that no column of the distance table rules out."""
    keep = np.arange(max(len(a), len(b)))
    a, b = np.broadcast_arrays(a, b)
    for column in table:
        keep = keep[np.abs(column[a[keep]] - column[b[keep]]) <= radius]
        if not len(keep):
            break
    return keep


def connect(prints: np.ndarray, table: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one of its component.

    Breadth first: each is compared only with those that nothing has reached yet.
    """
    out, open_ = np.full(len(prints), -1), np.arange(len(prints))
    for seed in range(len(prints)):
        if out[seed] >= 0:
            continue
        out[seed], queue = seed, [seed]
        open_ = open_[out[open_] < 0]
        while queue and len(open_):
            i = queue.pop()
            near = open_[survivors(table, open_, np.array([i]), radius)]
            near = near[np.bitwise_count(prints[near] ^ prints[i]) <= radius]
            if len(near):
                out[near] = seed
                queue += near.tolist()
                open_ = open_[out[open_] < 0]
    return out


def links(prints: np.ndarray, first: np.ndarray, pivots: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect the components of each tile; tile i has prints[first[i]:first[i + 1]]."""
    table, size = distances(prints, pivots), np.diff(first)
    tile = np.repeat(np.arange(len(size)), size)
    small = size <= SMALL_TILE
    at, out = np.flatnonzero(small[tile]), []
    for step in range(1, int(size[small].max(initial=0))):  # all small tiles at once, by distance of position
        a, b = at[:-step], at[step:]
        same = tile[a] == tile[b]
        a, b = a[same], b[same]
        keep = survivors(table, a, b, radius)
        a, b = a[keep], b[keep]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= radius
        out.append((a[near], b[near]))
    for i in np.flatnonzero(~small).tolist():
        own = slice(first[i], first[i + 1])
        found = connect(prints[own], table[:, own], radius)
        other = np.flatnonzero(found != np.arange(len(found)))
        out.append((first[i] + other, first[i] + found[other]))
    return tuple(np.concatenate([x[k] for x in out] or [np.zeros(0, np.int64)]) for k in (0, 1))


def _compare(tiles: DataFrame, pivots: list[int], radius: int) -> DataFrame:
    """Links (a, b) between the ids of each row's fingerprints (ids, prints: arrays)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references = np.array(pivots, np.int64).view(np.uint64)
        for batch in batches:
            members = batch["members"].flatten()
            ids, prints = members.field("doc_id").to_numpy(), members.field("fingerprint").to_numpy().view(np.uint64)
            first = batch["members"].offsets.to_numpy()
            a, b = links(prints, first - first[0], references, radius)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return tiles.mapInArrow(compare, "a long, b long")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` of each other.

    ``prints`` has doc_id and fingerprint, each fingerprint once.
    """
    spark = prints.sparkSession
    pivots = [r[0] for r in prints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(PIVOTS).collect()]
    rows, masks, found = prints.withColumn("mask", F.lit(0).cast("long")), [0], []
    while masks:
        # At most 15 masks for each one before them (at radius 4), whatever the input's size.
        table = spark.createDataFrame([(_signed(m), _signed(f)) for m in masks for f in finer_masks(m, radius)], "mask long, finer long")
        placed, tile = rows.join(F.broadcast(table), "mask").withColumn("key", F.col("fingerprint").bitwiseAND(F.col("finer"))), ["mask", "finer", "key"]
        sizes = store.materialize(placed.groupBy(tile).agg(F.count("*").alias("n")).where("n > 1"), store.fresh_dir(spark, "simhash-tiles"))
        sized = look_up(placed, sizes.withColumn("size", F.col("n")), tile).where("size > 1")
        tiles = sized.where(F.col("size") <= TILE_ROWS).groupBy(tile).agg(F.collect_list(F.struct("doc_id", "fingerprint")).alias("members"))
        found.append(store.materialize(_compare(tiles.select("members"), pivots, radius), store.fresh_dir(spark, "simhash-links")))
        masks = [r[0] % (1 << 64) for r in sizes.where(F.col("n") > TILE_ROWS).select("finer").distinct().collect()]
        if masks:
            large = sized.where(F.col("size") > TILE_ROWS).select("doc_id", "fingerprint", F.col("finer").alias("mask"))
            rows = store.materialize(large.distinct(), store.fresh_dir(spark, "simhash-rest"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def near_duplicates(documents: DataFrame, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``documents`` needs doc_id and text; other columns are ignored. The fingerprint is 16
    hexadecimal digits, the component the smallest doc_id reachable over links. Null, empty
    and blank texts have fingerprint 0 and link like all others. Repeated rows are all
    returned. A row without doc_id links nothing; it gets the component of its equals, or none.
    """
    spark = documents.sparkSession
    described = store.materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _describe, "doc_id long, fingerprint long"), store.fresh_dir(spark, "simhash-prints"))
    classes = store.materialize(described.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")),
                                store.fresh_dir(spark, "simhash-classes"))
    found = connected_components(near_links(classes.where("doc_id is not null").select("doc_id", "fingerprint"), radius))
    named = classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "fingerprint", "n", F.coalesce("component", "doc_id").alias("component_id"))
    return look_up(described, named, ["fingerprint"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
