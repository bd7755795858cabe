"""Draw documents that resemble a target collection.

Features are the runs of one to three words, hashed into buckets. A bucket's gain says
how much more common it is in the target than in the documents; a document's weight is
the sum of its features' gains, and adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement in proportion to their importance.

Within a batch of texts each n-gram is dealt with once. An open-addressed table gives
every distinct one a slot that holds its checksum, its bucket and how often it occurs;
the slot numbers of the occurrences then gather counts or gains. The table's keys are
XXH64 hashes; an entry counts as found only if the bytes behind the hash are equal too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.llm import words
from tickerscope.sources import store

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
SEED = 42
CHUNK_BYTES = 1 << 20
# The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

# Bytes of words: digits, letters, and all parts of characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(values: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of each 64-bit value's eight bytes."""
    h = _turn((_P5 + np.uint64(8)) ^ (_turn(values * _P2, 31) * _P1), 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


class Table(NamedTuple):
    """Slots of an open-addressed table: the occurrences' slots, and for each slot one occurrence (-1: free) and their number."""

    slot: np.ndarray
    owner: np.ndarray
    count: np.ndarray


def intern(values: np.ndarray) -> Table:
    """Give equal values the same slot; of two different values with one hash, the later moves on."""
    size = 1 << max(4, int(2 * len(values)).bit_length())
    slot, owner = (xxh64(values) & np.uint64(size - 1)).astype(np.int64), np.full(size, -1)
    left = np.arange(len(values))
    while len(left):
        at = slot[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]
        left = left[values[owner[at]] != values[left]]
        slot[left] = (slot[left] + 1) & (size - 1)
    return Table(slot, owner, np.bincount(slot, minlength=size))


class Features(NamedTuple):
    """The features of some texts by number of words: their table, each slot's bucket, and the text of each occurrence."""

    table: Table
    bucket: np.ndarray
    text: np.ndarray


def features(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[Features]]:
    """(words of each text, features of one word, of two words, ...) of texts given as bytes and offsets."""
    values = LOWER[values]
    start, end = words.runs(values, offsets, WORD_BYTES)
    # Arrow numbers the distinct words by their bytes, so equal numbers are equal bytes.
    size = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    held = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(size), pa.py_buffer(values[WORD_BYTES[values]])])
    coded = held.dictionary_encode()
    word = coded.indices.to_numpy().astype(np.uint64)
    spaced = [b" " + w for w in coded.dictionary.to_pylist()]
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    left = first[text + 1] - np.arange(len(word))  # words from here to the end of the text
    out, begin, checksum = [], np.zeros(len(word), np.uint64), None
    for n in range(1, LONGEST + 1):
        at = np.flatnonzero(left >= n)
        # An n-gram is what it begins with (the slot of its first n - 1 words) and its last word.
        last = word[at + n - 1]
        table = intern((begin[at] << np.uint64(32)) | last)
        used = np.flatnonzero(table.owner >= 0)
        own = table.owner[used]
        tails = map(spaced.__getitem__, last[own].tolist())
        if checksum is None:
            found = [zlib.crc32(t[1:]) for t in tails]
        else:
            found = list(map(zlib.crc32, tails, checksum[begin[at[own]].astype(np.int64)].tolist()))
        checksum = np.zeros(len(table.owner), np.int64)
        checksum[used] = found
        begin[at] = table.slot.astype(np.uint64)
        out.append(Features(table, checksum % BUCKETS, text[at]))
    return np.diff(first), out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[Features]]]:
    for batch in batches:
        values, offsets = words.utf8(batch["text"])
        for first, last in words.chunks(offsets, CHUNK_BYTES):
            own = offsets[first:last + 1]
            yield batch.slice(first, last - first), *features(values[own[0]:own[-1]], own - own[0])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS)
        for _, _, found in _chunks(batches):
            for f in found:
                total += np.bincount(f.bucket, f.table.count, BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total.astype(np.int64))], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)  # one row for each bucket, whatever the input's size
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of its share in the target over its share in the documents."""
    share = (target + 1.0) * (documents.sum() + float(BUCKETS)) / ((documents + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n_words, found in _chunks(batches):
            n_features, weight = np.zeros(len(n_words), np.int64), np.zeros(len(n_words))
            for f in found:
                n_features += np.bincount(f.text, minlength=len(n_words))
                weight += np.bincount(f.text, gains[f.bucket][f.table.slot], len(n_words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (n_words.astype(np.int64), n_features, weight.astype(np.int64)))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sums, "doc_id long, n_words long, n_features long, weight long")


def draw(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is null for those not drawn.

    ``documents`` needs doc_id and text, ``target`` text; other columns are ignored. Of the
    documents with at least ``least_words`` words, ``percent`` hundredths are drawn: those
    with the highest scores, ties to the smaller doc_id. Null and empty texts have no
    features and weight 0. A row without doc_id has no score and is never drawn. Equal
    rows are scored alike and drawn one by one. The same input and seed give the same draw.
    """
    spark = documents.sparkSession
    weighed = weigh(documents, bucket_gains(bucket_counts(documents), bucket_counts(target)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    noise = F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", (F.col("weight") + noise).cast("long")).withColumn(
        "open", (F.col("n_words") >= least_words) & F.col("score").isNotNull())
    # Rows are put in order over all partitions; each keeps the number of its partition, so counts place them.
    order = [F.desc("open"), F.desc("score"), F.asc("doc_id")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = store.materialize(scored, store.fresh_dir(spark, "resample-scores"))
    placed = store.materialize(held.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), store.fresh_dir(spark, "resample-order"))
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if("open").alias("open"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("part", before.alias("before"), F.floor(F.sum("open").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return placed.join(F.broadcast(sizes), "part").withColumn("place", place).select(  # one row for each partition
        "doc_id", "n_features", "weight", "score", F.when(F.col("open") & (F.col("place") <= F.col("drawn")), F.col("place")).cast("long").alias("rank"))
