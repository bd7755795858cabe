"""Token files: whole texts as packed token ids, in ascending document order.

A token file is a Parquet dataset. Each row is a frame: the ids and token counts of
some consecutive documents, and all their token ids packed by ``packed_ints``. A frame
lists how many ids come before it in its part, and parts are numbered in document order,
so a document's place in the whole sequence follows from the parts' sizes.
"""

from __future__ import annotations

import sys
import types
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm import packed_ints

FRAME_BYTES = 1 << 21
CACHED_PIECES = 300_000
JOINED_PIECES = 500
OPENINGS = ("\u0120", "\u010a")  # how byte-level vocabularies write a space and a line end
WHITE = frozenset(["", *(chr(c) for c in range(0x3001) if chr(c).isspace())])
FRAME = "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks array<long>, words binary"


class Numbered(dict):
    """Numbers keys from 0 as they are first looked up, and lists those that are new."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        self.new.append(key)
        return n


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece between spaces once.

    Such a tokenizer never joins a space or line end to what stands before it, so a text's
    ids are those of its pieces, each with the space or line end before it. That fails only
    where white space meets white space, or where a special token stands in the text;
    those texts are encoded whole.
    """

    def __init__(self, path: str, cached: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for t, i in vocabulary.items() if t.startswith(OPENINGS)]] = True
        self.cached = cached
        self.index = Numbered()
        self.ids = np.zeros(0, np.uint32)
        self.start = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.used = np.zeros(0, np.int64)
        self.opens = np.zeros(0, bool)
        self.closes = np.zeros(0, bool)

    def _forget(self) -> None:
        """Keep only the most used half of the pieces; most others will never come again."""
        self.used = np.pad(self.used, (0, len(self.index) - len(self.used)))
        keep = np.sort(np.argsort(-self.used, kind="stable")[:self.cached // 2])
        pieces = list(self.index)
        self.index = Numbered()
        self.index.update((pieces[k], i) for i, k in enumerate(keep.tolist()))
        size = self.size[keep]
        start = np.cumsum(size) - size
        self.ids = self.ids[np.repeat(self.start[keep] - start, size) + np.arange(int(size.sum()))]
        self.start, self.size, self.used = start, size, self.used[keep] // 2
        self.opens, self.closes = self.opens[keep], self.closes[keep]

    def _ids(self, texts: list[str]) -> np.ndarray:
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that were not met before. A piece starts with a space unless it starts a text."""
        closes = np.array([p[-1:] in WHITE for p in pieces])
        second = np.array([p[1:2] in WHITE for p in pieces])
        opener = np.array([p[:1] for p in pieces])
        opens = second | (opener == "\n")
        alone = closes | second | ((opener != "\n") & (opener != " "))
        # The others are encoded many to a text, in which each begins at an id that starts with a space.
        plain = [p for p, x in zip(pieces, alone) if not x]
        joined = self._ids(["".join(plain[i:i + JOINED_PIECES]) for i in range(0, len(plain), JOINED_PIECES)])
        first = np.flatnonzero(self.spaced[joined])
        single = [e.ids for e in self.tokenizer.encode_batch_fast([p for p, x in zip(pieces, alone) if x], add_special_tokens=False)]
        start, size = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        start[~alone], size[~alone] = first, np.diff(first, append=len(joined))
        size[alone] = [len(x) for x in single]
        start[alone] = len(joined) + np.cumsum(size[alone]) - size[alone]
        self.start = np.concatenate([self.start, len(self.ids) + start])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, joined, np.fromiter((i for x in single for i in x), np.uint32)])
        self.opens = np.concatenate([self.opens, opens])
        self.closes = np.concatenate([self.closes, closes])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids of each text)."""
        if len(self.index) > self.cached:
            self._forget()
        pieces: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = text.replace("\n", " \1").split(" ")
            own[0] = "\0" + own[0]  # not the same piece as after a space
            counts[i] = len(own)
            pieces += own
        at = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        if self.index.new:
            self._learn([p[1:] if p[:1] == "\0" else "\n" + p[1:] if p[:1] == "\1" else " " + p for p in self.index.new])
            self.index.new.clear()
        if len(self.index) > self.cached // 2:  # until then nothing will be forgotten
            self.used = np.bincount(at, minlength=len(self.index)) + np.pad(self.used, (0, len(self.index) - len(self.used)))
        size = self.size[at]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.start[at] - ends + size, size) + np.arange(int(size.sum()))]
        last = np.cumsum(counts)
        total = np.concatenate([[0], ends])[np.concatenate([[0], last])]
        odd = np.zeros(len(texts), bool)
        odd[np.searchsorted(last, 1 + np.flatnonzero(self.closes[at[:-1]] & self.opens[at[1:]]), "right").clip(max=len(texts) - 1)] = True
        odd |= np.array([any(t in text for t in self.special) or "\0" in text or "\1" in text for text in texts], bool)
        if not odd.any():
            return ids, np.diff(total)
        each = np.split(ids, total[1:-1])
        for i in np.flatnonzero(odd).tolist():
            each[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.array([len(x) for x in each], np.int64)


def worker_encoder(path: str, cached: int) -> Encoder:
    """The encoder of this Python worker, kept for its later tasks."""
    kept = sys.modules.setdefault("kept_encoders", types.ModuleType("kept_encoders")).__dict__
    if (path, cached) not in kept:
        kept[path, cached] = Encoder(path, cached)
    return kept[path, cached]


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str, parts: int | None = None,
                 cached_pieces: int = CACHED_PIECES) -> None:
    """Encode every text, append ``end_id`` to each, and write token files to the new folder ``path``.

    ``documents`` needs doc_id and text; other columns are ignored. ``tokenizer`` is a
    byte-level BPE file of the tokenizers library that every executor can read. A null or
    empty text is ``end_id`` alone. Rows with equal doc_id are all kept, in any order.
    Each Python worker remembers the ids of up to ``cached_pieces`` pieces of text, at about
    200 bytes each; more of them save time where the vocabulary is large.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = worker_encoder(tokenizer, cached_pieces), TaskContext.get().partitionId(), 0
        for batch in batches:
            docs, texts = batch["doc_id"].to_numpy(), batch["text"]
            step = 1 + len(texts) * FRAME_BYTES // max(1, texts.nbytes)
            for i in range(0, len(texts), step):
                ids, size = encoder.encode([t or "" for t in texts.slice(i, step).to_pylist()])
                ids = np.insert(ids, np.cumsum(size), end_id)
                words, blocks = packed_ints.pack(ids)
                yield pa.RecordBatch.from_pylist(
                    [{"part": part, "first": first, "n_tokens": len(ids), "doc_ids": docs[i:i + step], "lengths": size + 1,
                      "blocks": blocks, "words": words.tobytes()}],
                    pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                               ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.int64())), ("words", pa.binary())]))
                first += len(ids)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    parts = parts or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, FRAME).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the token files at ``path``; ``start`` counts the ids before it."""
    return _read(spark, path, "ids array<long>", pa.list_(pa.int64()), lambda ids: ids)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_tokens`, with the CRC-32 of the ids as little-endian 32-bit integers instead of the ids."""
    return _read(spark, path, "ids_crc32 long", pa.int64(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, path: str, column: str, kind: pa.DataType, digest) -> DataFrame:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch[name][row] for name in batch.schema.names}
                size = at["lengths"].values.to_numpy()
                ids = packed_ints.unpack(np.frombuffer(at["words"].as_buffer(), np.uint64), at["blocks"].values.to_numpy(), at["n_tokens"].as_py())
                ends = np.cumsum(size)
                yield pa.RecordBatch.from_arrays(
                    [at["doc_ids"].values, pa.array(ends - size + at["first"].as_py()), pa.array(size),
                     pa.array([digest(x) for x in np.split(ids, ends[:-1])], kind)],
                    ["doc_id", "start", "n_tokens", column.split()[0]])

    frames = spark.read.parquet(path)
    sizes = frames.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, as many as there were partitions when the files were written.
    parts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = frames.join(F.broadcast(parts), "part").withColumn("first", F.col("first") + F.col("before"))
    return placed.mapInArrow(documents, f"doc_id long, start long, n_tokens long, {column}")
