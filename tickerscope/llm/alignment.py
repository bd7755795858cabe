"""Align the tokens of two tokenizers over whole texts.

Both tokenizers cut the same bytes. Where both end a token, the text is cut into groups,
and within a group every token of one corresponds to every token of the other. Groups
come from pointer jumping: each token points to the token of the other tokenizer that
reaches farthest to the right of those it overlaps; following two pointers at once,
again and again, all tokens of a group end at its last one, which labels the group.

Neither tokenizer joins a space to a character other than white space before it, so both end
a token there. A text is cut at such spaces, and each distinct piece is aligned once.

How often two tokens correspond is counted over all documents. Texts are stored in
blocks; each block asks once for every pair of tokens in it, however often it holds it.
"""

from __future__ import annotations

import hashlib
import re
import sys
import types
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.llm import words
from tickerscope.llm.tokens import Numbered
from tickerscope.sources import store

BLOCK_BYTES = 1 << 20
JOINED_PIECES = 500
LEARNED_AT_ONCE = 1 << 14
CACHED_PIECES = 150_000
CACHED_BYTES = 1 << 26
LOOSE_SPACE = re.compile(r"^\s|\s ")
CUT = re.compile(r"(?<=\S) ")

PER_DOCUMENT = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
# Numbers that only Python reads are stored compressed; those that mostly rise, by their steps.
NUMBERS = {"held_pieces": True, "piece": True, "times": False, "held_pairs": True, "pair": False, "links": False}
BLOCK = ", ".join(["block long", *[f"{name} array<{kind}>" for name, kind in PER_DOCUMENT.items()], *[f"{name} binary" for name in NUMBERS],
                   "ids array<long>", "documents array<int>"])
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def terminals(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then each of B, the last B token of its group. Both cut the same bytes into tokens of at least one."""
    n = len(ends_a)
    of_a = n + np.searchsorted(ends_b, ends_a)
    reached = np.searchsorted(ends_a, ends_b)
    of_b = np.where(ends_a[reached] > ends_b, reached, n + np.arange(len(ends_b)))
    to = np.concatenate([of_a, of_b])
    while True:
        further = to[to]
        if (further == to).all():
            return to
        to = further


def spread(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which of ``rows``, position) of all entries of the given rows; row i has the positions first[i]:first[i + 1]."""
    size = first[rows + 1] - first[rows]
    which = np.repeat(np.arange(len(rows)), size)
    return which, np.arange(len(which)) + np.repeat(first[rows] - np.cumsum(size) + size, size)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class Pieces(NamedTuple):
    """Aligned pieces. Piece i links pairs[first[i]:first[i + 1]], each ``links`` times; ``groups`` lists its groups as text."""

    valid: np.ndarray
    counts: np.ndarray  # a row for each piece: tokens of A, of B, groups, links
    groups: list[str]
    first: np.ndarray
    pairs: np.ndarray
    links: np.ndarray

    def take(self, rows: np.ndarray) -> Pieces:
        which, at = spread(self.first, rows)
        return Pieces(self.valid[rows], self.counts[rows], list(map(self.groups.__getitem__, rows.tolist())),
                      np.searchsorted(which, np.arange(len(rows) + 1)), self.pairs[at], self.links[at])

    def followed_by(self, more: Pieces) -> Pieces:
        return Pieces(np.concatenate([self.valid, more.valid]), np.concatenate([self.counts, more.counts]), self.groups + more.groups,
                      np.concatenate([self.first, self.first[-1] + more.first[1:]]), np.concatenate([self.pairs, more.pairs]),
                      np.concatenate([self.links, more.links]))


NO_PIECES = Pieces(np.zeros(0, bool), np.zeros((0, 4), np.int64), [], np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))


class Side(NamedTuple):
    """A vocabulary: the bytes of each token and their number."""

    tokens: list[bytes]
    width: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Side:
        return cls(tokens, np.array([len(t) for t in tokens], np.int64))

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def show_groups(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, piece: np.ndarray) -> list[str]:
    """Each piece's groups as text, such as ``1,2|3;4|5,6``; ``piece`` tells to which piece a group belongs."""
    out = np.empty(len(ids_a) + len(ids_b), object)
    last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    of_a, of_b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
    ends = last_b & (np.diff(piece[group_b], append=-1) != 0)
    out[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = np.array(of_a, object) + np.array([",", "|"], object)[last_a.astype(int)]
    out[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = (
        np.array(of_b, object) + np.array([",", ";", "\n"], object)[last_b.astype(int) + ends])
    return "".join(out.tolist()).split("\n")[:-1]


def align(pieces: list[bytes], a: Side, ids_a: np.ndarray, size_a: np.ndarray, b: Side, ids_b: np.ndarray, size_b: np.ndarray) -> Pieces:
    """Align the ids that two tokenizers give for each piece, of which each has ``size``.

    Pieces that either tokenizer does not give back byte by byte are not valid and have no tokens.
    """
    width, valid = np.array([len(p) for p in pieces], np.int64), np.ones(len(pieces), bool)
    for side, ids, size in ((a, ids_a, size_a), (b, ids_b, size_b)):
        ends = _starts(side.width[ids])[_starts(size)]
        if not (np.array_equal(np.diff(ends), width) and side.text(ids) == b"".join(pieces)):
            own = np.split(ids, np.cumsum(size)[:-1])
            valid &= np.array([side.text(x) == p for x, p in zip(own, pieces)], bool)
    ids_a, ids_b = ids_a[np.repeat(valid, size_a)], ids_b[np.repeat(valid, size_b)]
    size_b = size_b * valid
    none = np.zeros(len(pieces), np.int64)
    if not len(ids_a):
        return Pieces(valid, np.zeros((len(pieces), 4), np.int64), [""] * len(pieces), np.append(none, 0), none[:0], none[:0])
    last = terminals(np.cumsum(a.width[ids_a]), np.cumsum(b.width[ids_b]))
    known, group = np.unique(last, return_inverse=True)
    group_a, group_b = group[:len(ids_a)], group[len(ids_a):]
    in_a, in_b = np.bincount(group_a, minlength=len(known)), np.bincount(group_b, minlength=len(known))
    owner = np.repeat(np.arange(len(pieces)), size_b)[known - len(ids_a)]
    of = lambda value: np.bincount(owner, value, len(pieces)).astype(np.int64)
    counts = np.stack([of(in_a), of(in_b), of(None), of(in_a * in_b)], 1)
    groups = [""] * len(pieces)
    for i, text in zip(np.unique(owner).tolist(), show_groups(ids_a, group_a, ids_b, group_b, owner)):
        groups[i] = text

    # Tokens that repeat within a group are listed once, with their number.
    key_a, many_a = np.unique(group_a << 32 | ids_a, return_counts=True)
    key_b, many_b = np.unique(group_b << 32 | ids_b, return_counts=True)
    left, right = spread(np.searchsorted(key_b >> 32, np.arange(len(known) + 1)), key_a >> 32)
    pair = (key_a[left] & 0xFFFFFFFF) << 32 | key_b[right] & 0xFFFFFFFF
    piece = owner[key_a[left] >> 32]
    order = np.lexsort((pair, piece))
    new = np.flatnonzero(np.diff(piece[order], prepend=-1) | np.diff(pair[order], prepend=-1))
    links = np.add.reduceat((many_a[left] * many_b[right])[order], new)
    return Pieces(valid, counts, groups, np.searchsorted(piece[order][new], np.arange(len(pieces) + 1)), pair[order][new], links)


class Aligner:
    """Aligns texts; remembers the pieces it has seen, and forgets the less used half when they grow too many."""

    def __init__(self, byte_level: str, sentence_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=sentence_model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        alphabet, vocabulary = byte_alphabet(), self.a.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.side_a = Side.of(tokens)
        self.side_b = Side.of([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)])
        self.space = [self.b.piece_to_id("▁")]
        self.index, self.size, self.known, self.used = Numbered(), 0, NO_PIECES, np.zeros(0, np.int64)

    def _forget(self) -> None:
        keep = np.sort(np.argsort(-self.used, kind="stable")[:CACHED_PIECES // 2])
        pieces = list(self.index)
        if sum(len(pieces[k]) for k in keep.tolist()) > CACHED_BYTES // 4:  # very long ones among them
            keep = keep[:0]
        self.index = Numbered()
        self.index.update((pieces[k], i) for i, k in enumerate(keep.tolist()))
        self.known, self.used, self.size = self.known.take(keep), self.used[keep] // 2, 0

    def _encode_a(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, how many of each piece). Pieces that end in white space could join the next one, so only the others share texts."""
        alone = np.array([not p or p[-1].isspace() for p in new], bool)
        plain = [" " + p for p, x in zip(new, alone) if not x]
        texts = ["".join(plain[i:i + JOINED_PIECES]) for i in range(0, len(plain), JOINED_PIECES)]
        many = lambda rows: [e.ids for e in self.a.encode_batch_fast(rows, add_special_tokens=False)]
        joined = np.fromiter(chain.from_iterable(many(texts)), np.int64)
        single = many([" " + p for p, x in zip(new, alone) if x])
        ends = np.cumsum([len(p.encode()) for p in plain])
        size = np.zeros(len(new), np.int64)
        size[~alone] = np.diff(np.searchsorted(np.cumsum(self.side_a.width[joined]), ends, "right"), prepend=0)
        size[alone] = [len(x) for x in single]
        ids = np.zeros(int(size.sum()), np.int64)
        mine = np.repeat(alone, size)
        ids[~mine], ids[mine] = joined, np.fromiter(chain.from_iterable(single), np.int64)
        return ids, size

    def _learn(self, new: list[str]) -> None:
        found = self.b.encode(new, num_threads=1)  # it puts the space before each text itself, but for an empty one
        if "" in new:
            found[new.index("")] = self.space
        ids_b, size_b = np.fromiter(chain.from_iterable(found), np.int64), np.array([len(x) for x in found], np.int64)
        more = align([b" " + p.encode() for p in new], self.side_a, *self._encode_a(new), self.side_b, ids_b, size_b)
        self.known = self.known.followed_by(more)
        self.size += sum(map(len, new)) + sum(map(len, more.groups))

    def block(self, docs: list[int | None], texts: list[str | None]) -> dict:
        """One row of ``BLOCK`` (but for its number) about some whole texts."""
        if len(self.index) > CACHED_PIECES or self.size > CACHED_BYTES:
            self._forget()
        cut = [([] if not t else CUT.split(t) if LOOSE_SPACE.search(t) else t.split(" ")) for t in texts]
        number = np.fromiter(map(self.index.__getitem__, chain.from_iterable(cut)), np.int64)
        doc = np.repeat(np.arange(len(cut)), [len(own) for own in cut])
        del cut
        for i in range(0, len(self.index.new), LEARNED_AT_ONCE):
            self._learn(self.index.new[i:i + LEARNED_AT_ONCE])
        self.index.new.clear()
        known, n = self.known, len(texts)
        self.used = np.pad(self.used, (0, len(self.index) - len(self.used))) + np.bincount(number, minlength=len(self.index))
        good = np.bincount(doc, ~known.valid[number], n) == 0
        number, doc = number[good[doc]], doc[good[doc]]
        ends = _starts(np.bincount(doc, minlength=n)).tolist()
        digests = []
        for i, j in zip(ends, ends[1:]):
            shown = ";".join(map(known.groups.__getitem__, number[i:j].tolist()))
            digests.append(hashlib.sha256(shown.encode()).hexdigest() if shown else "")

        used, piece = np.unique(number, return_inverse=True)
        held, times = np.unique(doc * max(1, len(used)) + piece, return_counts=True)
        held_doc, held_piece = np.divmod(held, max(1, len(used)))
        counts = np.array([np.bincount(held_doc, c * times, n) for c in known.counts[used[held_piece]].T]).astype(np.int64)
        owner, at = spread(known.first, used)
        pairs, pair = np.unique(known.pairs[at], return_inverse=True)
        first = np.searchsorted(owner, np.arange(len(used) + 1))
        row, entry = spread(first, held_piece)
        once = np.unique(held_doc[row] * max(1, len(pairs)) + pair[entry]) % max(1, len(pairs))
        return {"doc_id": docs, "n_a": counts[0], "n_b": counts[1], "n_groups": counts[2], "n_links": counts[3], "groups_sha256": digests,
                "held_pieces": np.searchsorted(held_doc, np.arange(n + 1)), "piece": held_piece, "times": times,
                "held_pairs": first, "pair": pair, "links": known.links[at],
                "ids": pairs, "documents": np.bincount(once, minlength=len(pairs))}


def _worker_aligner(*paths: str) -> Aligner:
    """The aligner of this Python worker, kept for its later tasks."""
    kept = sys.modules.setdefault("kept_aligners", types.ModuleType("kept_aligners")).__dict__
    if paths not in kept:
        kept[paths] = Aligner(*paths)
    return kept[paths]


def squeeze(values: np.ndarray, rising: bool) -> bytes:
    """Whole numbers below 2**32 as compressed bytes, all lowest bytes first."""
    steps = np.diff(values, prepend=0) if rising else values
    return zstandard.compress((steps & 0xFFFFFFFF).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def expand(data: bytes, rising: bool) -> np.ndarray:
    """The numbers that :func:`squeeze` was given."""
    values = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    return np.cumsum(values) & 0xFFFFFFFF if rising else values


def _listed(values, kind: pa.DataType) -> pa.Array:
    """An array of one list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _blocks(documents: DataFrame, byte_level: str, sentence_model: str) -> DataFrame:
    def align_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _worker_aligner(byte_level, sentence_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            offsets = _starts(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            for first, last in words.chunks(offsets, BLOCK_BYTES):
                own = batch.slice(first, last - first)
                row = aligner.block(own["doc_id"].to_pylist(), own["text"].to_pylist())
                columns = {"block": pa.array([number])}
                columns |= {name: _listed(row[name], pa.string() if kind == "string" else pa.int64()) for name, kind in PER_DOCUMENT.items()}
                columns |= {name: pa.array([squeeze(row[name], rising)], pa.binary()) for name, rising in NUMBERS.items()}
                columns |= {"ids": _listed(row["ids"], pa.int64()), "documents": _listed(row["documents"], pa.int32())}
                yield pa.RecordBatch.from_pydict(columns)
                number += 1

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align_texts, BLOCK)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the pairs of each document's links count over all documents."""
    for batch in batches:
        for i in range(batch.num_rows):
            held_pieces, piece, times, held_pairs, pair, links = (
                expand(batch[name][i].as_py(), rising) for name, rising in NUMBERS.items())
            out = {name: batch[name][i].values for name in PER_DOCUMENT}
            found = batch["found"][i].values
            for name, column in (("n_best", "best"), ("count_sum", "n")):
                if found is None:  # no text of the block has tokens
                    out[name] = pa.array(np.zeros(len(held_pieces) - 1, np.int64))
                    continue
                value = np.zeros(len(found), np.int64)
                value[found.field("pos").to_numpy()] = found.field(column).to_numpy()
                of_piece = np.diff(_starts(value[pair] * links)[held_pairs])
                out[name] = pa.array(np.diff(_starts(of_piece[piece] * times)[held_pieces]))
            yield pa.RecordBatch.from_pydict({name: out[name] for name in (c.split()[0] for c in RESULT.split(", "))})


def align_tokens(documents: DataFrame, byte_level: str, sentence_model: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    ``documents`` needs doc_id and text; other columns are ignored. ``byte_level`` is a
    byte-level BPE file of the tokenizers library (A), ``sentence_model`` one of
    sentencepiece (B); every executor must be able to read both. A gets a space before each
    text, as B puts one there itself. Returns for each document the numbers of tokens, of
    groups and of links (pairs of tokens within a group), and a checksum of the groups.
    Two tokens count once for each document that links them: ``count_sum`` adds that number up
    over the document's links, and ``n_best`` counts the links to the B token that goes most
    often with their A token.

    Null and empty texts have no tokens, nor have texts whose bytes a tokenizer changes: their
    numbers are 0 and the checksum is empty. Repeated rows count as documents of their own.
    """
    spark = documents.sparkSession
    blocks = store.materialize(_blocks(documents, byte_level, sentence_model), store.fresh_dir(spark, "alignment-blocks"))
    held = blocks.select("block", F.posexplode(F.arrays_zip("ids", "documents")).alias("pos", "p")).select("block", "pos", F.col("p.ids").alias("pair"), "p.documents")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("n")).withColumn("a", F.shiftright("pair", 32))
    counts = store.materialize(counts, store.fresh_dir(spark, "alignment-counts"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    rated = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    found = held.join(rated, "pair").groupBy("block").agg(F.collect_list(F.struct("pos", "n", "best")).alias("found"))
    return blocks.drop("ids", "documents").join(found, "block", "left").mapInArrow(_sums, RESULT)
