"""Words and word shingles of whole texts, hashed with NumPy a batch at a time.

A word is a maximal run of characters other than ASCII white space, with A-Z
lower-cased; no other character changes. Words and shingles are represented by
64-bit hashes of their content, equal in every task and every run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit code for each byte value."""
    values = np.arange(256, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    return mix(values + np.uint64(0xD1B54A32D192ED03))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _POWERS[name] = np.cumprod(row, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i codes."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal content wherever they lie."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text starts (one entry more than texts). Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES):
    """Ranges of whole texts of about ``limit`` bytes each; a longer text comes alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


class Words(NamedTuple):
    """Word hashes of many texts; text i has words[first[i]:first[i + 1]]."""

    words: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def runs(values: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of wanted byte values; no run crosses from text to text."""
    inside = np.zeros(len(values) + 2, bool)
    inside[1:-1] = wanted[values]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cut = offsets[1:-1]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]])
    if len(cut):  # texts that meet within a run
        edges = np.sort(np.concatenate([edges, cut, cut]))
    return edges[::2], edges[1::2]


def hash_words(values: np.ndarray, offsets: np.ndarray) -> Words:
    """Split and hash the words of texts given as bytes and offsets. ``start`` and ``end`` are byte positions."""
    start, end = runs(values, offsets, WORD_BYTES)
    prefix = prefix_hash(byte_codes(True)[values])
    return Words(span_hash(prefix, start, end) if len(start) else np.zeros(0, np.uint64),
                 np.searchsorted(start, offsets), start, end)


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words, in order; of fewer words, one hash of the whole sequence."""
    if len(words) < width:
        return shingles(np.concatenate([words, np.zeros(width - len(words), np.uint64)]), width) if len(words) else words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i:i + len(total)]
    return mix(total)


def shingle_lists(texts: pa.Array | pa.ChunkedArray):
    """For each text, in order, the hashes of its shingles as they come (repeats included)."""
    values, offsets = utf8(texts)
    for first, last in chunks(offsets):
        own = offsets[first:last + 1]
        w = hash_words(values[own[0]:own[-1]], own - own[0])
        every = shingles(w.words) if len(w.words) >= SHINGLE_WORDS else w.words
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            yield every[a:b - SHINGLE_WORDS + 1] if b - a >= SHINGLE_WORDS else shingles(w.words[a:b])
