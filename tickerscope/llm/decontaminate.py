"""Find benchmark passages in documents.

For every benchmark item, each document window of the item's own length is a
candidate. Windows are compared in three steps:

1. a 64-bit SimHash over the window's five-word shingles, rolled along the text;
2. a multi-index over the items' SimHashes: four 16-bit blocks, each listing every
   item within a quarter of the radius, so no item within the radius is missed;
3. the exact weighted similarity of the two shingle bags (shared weight over total
   weight, a shingle weighing as often as it occurs), which must reach the threshold.

A window without any shingle of an item has similarity 0, so only windows around
shared shingles are hashed. Items are taken in groups of bounded size, each with one
pass over the documents, so what executors hold does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.llm import words
from tickerscope.llm.heavy import own_columns

RADIUS = 23
BLOCKS = 4
ITEMS_PER_PASS = 1024
BLOCK_VALUES = 1 << 16


class Items(NamedTuple):
    """Benchmark items as executors see them."""

    ids: list[int]
    bags: list[tuple[np.ndarray, np.ndarray]]
    lengths: np.ndarray
    prints: np.ndarray
    known: np.ndarray
    owners: list[np.ndarray]


def bit_signs(shingles: np.ndarray) -> np.ndarray:
    """One row of 64 votes (+1 or -1) for each shingle."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """64-bit SimHashes from summed votes."""
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()


def describe(ids: list[int], texts: list[str | None]) -> Items:
    """Shingle bags and SimHashes of items; an item of under five words is no passage and is left out."""
    found = [(i, s) for i, s, n in zip(ids, words.shingle_lists(pa.array(texts, pa.string())), map(word_count, texts))
             if n >= words.SHINGLE_WORDS]
    bags = [np.unique(s, return_counts=True) for _, s in found]
    known, owner = np.unique(np.concatenate([b for b, _ in bags] or [np.zeros(0, np.uint64)]), return_inverse=True)
    item = np.repeat(np.arange(len(bags)), [len(b) for b, _ in bags])
    order = np.argsort(owner, kind="stable")
    owners = np.split(item[order], np.searchsorted(owner[order], np.arange(1, len(known)))) if len(known) else []
    prints = [fingerprints(bit_signs(s).sum(0, keepdims=True))[0] for _, s in found]
    return Items([i for i, _ in found], bags, np.array([len(s) for _, s in found], np.int64),
                 np.array(prints, np.uint64), known, owners)


def word_count(text: str | None) -> int:
    return len(words.hash_words(*words.utf8(pa.array([text], pa.string()))).words)


def block_index(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each block and block value, a bit set of the items that are near enough in that block."""
    values = np.arange(BLOCK_VALUES, dtype=np.uint64)
    near = np.zeros((BLOCKS, BLOCK_VALUES, -(-max(len(prints), 1) // 8)), np.uint8)
    for b in range(BLOCKS):
        for i, p in enumerate(prints):
            own = (p >> np.uint64(16 * b)) & np.uint64(BLOCK_VALUES - 1)
            near[b, np.bitwise_count(values ^ own) <= radius // BLOCKS, i >> 3] |= np.uint8(1 << (i & 7))
    return near


def near_items(prints: np.ndarray, index: np.ndarray, items: Items, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (window, item) whose SimHashes differ in at most ``radius`` bits."""
    sets = np.zeros((len(prints), index.shape[2]), np.uint8)
    for b in range(BLOCKS):
        sets |= index[b, (prints >> np.uint64(16 * b)) & np.uint64(BLOCK_VALUES - 1)]
    window, item = np.nonzero(np.unpackbits(sets, axis=1, count=len(items.prints), bitorder="little"))
    keep = np.bitwise_count(prints[window] ^ items.prints[item]) <= radius
    return window[keep], item[keep]


def weighted_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared over total weight of two shingle bags."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def passages(text: np.ndarray, items: Items, index: np.ndarray, radius: int, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """(item, first word, words, similarity) of the best window of each item in one document."""
    at = np.searchsorted(items.known, text)
    at[at == len(items.known)] = 0
    hits = np.flatnonzero(items.known[at] == text)
    votes, best = None, {}
    spots: dict[int, set[int]] = {}
    for h in hits.tolist():
        for length in set(items.lengths[items.owners[at[h]]].tolist()):
            spots.setdefault(length, set()).update(range(max(0, h - length + 1), min(h, len(text) - length) + 1))
            if length > len(text):  # a text that ends before the item does is one window
                spots[length].add(0)
    if spots:
        votes = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bit_signs(text), axis=0, dtype=np.int32)])
    for length, starts in spots.items():
        start = np.array(sorted(starts))
        prints = fingerprints(votes[np.minimum(start + length, len(text))] - votes[start])
        for w, i in zip(*(x.tolist() for x in near_items(prints, index, items, radius))):
            if items.lengths[i] == length:
                score = weighted_similarity(np.unique(text[start[w]:start[w] + length], return_counts=True), items.bags[i])
                if score >= threshold and score > best.get(i, (0, 0, 0.0))[2]:
                    best[i] = (int(start[w]), length + words.SHINGLE_WORDS - 1, score)
    for i, found in sorted(best.items()):
        yield (items.ids[i], *found)


def find_passages(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = RADIUS,
                  items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """One row for each document and benchmark item that the document holds.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns doc_id, item_id, first_word, n_words and similarity of the
    item's best window. Null or empty texts and items hold nothing; repeated items
    are each reported; a null doc_id is kept as it is.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null")
    size = items.count()
    passes = max(1, -(-size // items_per_pass))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    out = []
    for k in range(passes):
        rows = items.where(share == k).orderBy("item_id", "text").collect()
        out.append(_one_pass(documents, describe([r[0] for r in rows], [r[1] for r in rows]), threshold, radius))
    return reduce(DataFrame.unionAll, out)


def _one_pass(documents: DataFrame, items: Items, threshold: float, radius: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = block_index(items.prints, radius)
        bits = np.zeros(1 << 20, bool)
        bits[items.known >> np.uint64(44)] = True
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), words.shingle_lists(batch["text"])):
                if bits[text >> np.uint64(44)].any():
                    rows += [(doc, *found) for found in passages(text, items, index, radius, threshold)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    if not items.ids:
        documents = documents.limit(0)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, first_word long, n_words long, similarity double")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Rows without doc_id stay."""
    found = find_passages(documents, benchmark, threshold).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*own_columns(documents))
