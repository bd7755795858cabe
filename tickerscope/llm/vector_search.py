"""Exact top-k search by integer inner product, with a ball tree per shard.

Vectors are dealt at random into shards of bounded size, queries into blocks. Each task
holds one shard's ball tree and one block at a time. A ball's centre and radius bound
every inner product inside it from above; balls are entered in the order of that bound,
and only for queries whose bound reaches their k-th best score so far. That score is
shared: all shards start from the k-th best over one common sample of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.sources import store

SHARD_ROWS = 16384
BLOCK_ROWS = 4096
SAMPLE_ROWS = 2048
LEAF_ROWS = 256


class Ball(NamedTuple):
    """A node of the tree: rows[first:last] lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    first: int
    last: int
    parts: tuple[Ball, ...]


def build_tree(rows: np.ndarray, order: np.ndarray, first: int = 0) -> Ball:
    """Ball tree over ``rows[order]``; ``order`` is rearranged so that each ball is one run of it."""
    own = rows[order]
    centre = own.mean(0)
    radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
    if len(order) <= LEAF_ROWS or radius == 0:
        return Ball(centre, radius, first, first + len(order), ())
    half = len(order) // 2
    order[:] = order[np.argpartition(own[:, own.var(0).argmax()], half)]
    return Ball(centre, radius, first, first + len(order),
                (build_tree(rows, order[:half], first), build_tree(rows, order[half:], first + half)))


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query = np.zeros(0, np.int64)
        self.id = np.zeros(0, np.int64)
        self.score = np.zeros(0, np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids = np.concatenate([self.query, query]), np.concatenate([self.id, ids])
        score = np.concatenate([self.score, score])
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])
        self.query, self.id, self.score = query[keep], ids[keep], score[keep]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in floating point where every sum is exact there."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def search(ball: Ball, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, best: Best) -> None:
    """Add to ``best`` all of ``rows`` that may be among a query's k best; a query never finds its ``own`` id."""
    norm = np.sqrt((queries.astype(float) ** 2).sum(1))

    def bound(b: Ball) -> np.ndarray:
        return (queries @ b.centre + norm * b.radius) * (1 + 1e-9) + 1e-6

    def enter(b: Ball, upper: np.ndarray, active: np.ndarray) -> None:
        active = active[upper[active] >= best.least[active]]
        if not len(active):
            return
        if b.parts:
            bounds = [bound(p) for p in b.parts]
            for i in sorted(range(len(bounds)), key=lambda i: -bounds[i][active].sum()):
                enter(b.parts[i], bounds[i], active)
            return
        score = products(queries[active], rows[b.first:b.last])
        q, r = np.nonzero(score >= best.least[active][:, None])
        keep = own[active[q]] != ids[b.first + r]
        q, r = q[keep], r[keep]
        if len(q):
            best.add(active[q], ids[b.first + r], score[q, r].astype(np.int64))

    enter(ball, bound(ball), np.arange(len(queries)))


def _packs(vectors: DataFrame, size: int) -> DataFrame:
    """Rows dealt at random into packs of about ``size``: (pack, ids, vectors), both as bytes of 64-bit integers."""
    count = max(1, -(-vectors.count() // size))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        return pd.DataFrame({"pack": rows["pack"].iloc[:1], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.stack(rows["v"].to_list()).astype(np.int64).tobytes()]})

    return vectors.withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")).groupBy("pack").applyInPandas(
        pack, "pack int, ids binary, vectors binary")


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, v): each component as floor(scale * x); rows that hold a null or non-finite component, or none, are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all other vectors.

    Both tables are (vec_id, v: array<long>) with vectors of one length, as ``quantize``
    gives them. Ties go to the smaller vec_id; fewer than k candidates are all returned.
    """
    spark = vectors.sparkSession
    shards = store.materialize(_packs(vectors, SHARD_ROWS), store.fresh_dir(spark, "vector-shards"))
    blocks = _packs(queries, BLOCK_ROWS)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    common = (np.array([r[0] for r in sample], np.int64), np.array([r[1] for r in sample], np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = None, None
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["query_ids"], np.int64)
                wanted = np.frombuffer(row["queries"], np.int64).reshape(len(own), -1)
                if row["pack"] != held:
                    ids = np.frombuffer(row["ids"], np.int64)
                    rows = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                    order = np.arange(len(ids))
                    tree, held = build_tree(rows.astype(float), order), row["pack"]
                    ids, rows = ids[order], rows[order]
                start, best = Best(len(own), k), Best(len(own), k)
                for i in range(0, len(common[0]), LEAF_ROWS):
                    some = products(wanted, common[1][i:i + LEAF_ROWS])
                    q, r = np.nonzero((some >= start.least[:, None]) & (own[:, None] != common[0][i:i + LEAF_ROWS]))
                    start.add(q, common[0][i + r], some[q, r].astype(np.int64))
                best.least = start.least
                search(tree, rows, ids, wanted, own, best)
                yield pa.RecordBatch.from_arrays([pa.array(own[best.query]), pa.array(best.id), pa.array(best.score)],
                                                 ["query_id", "vec_id", "score"])

    count = shards.count()
    pairs = (blocks.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1))).alias("pack"))
             .join(shards, "pack"))
    found = pairs.repartition(count or 1, "pack").sortWithinPartitions("pack").mapInArrow(find, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
