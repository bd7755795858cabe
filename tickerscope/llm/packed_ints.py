"""Word-aligned packing of integer sequences (Simple-8b with escapes).

A 64-bit word holds a 4-bit selector and up to 60 equally wide values; small values
share a word with more neighbours. A value of over 60 bits follows its escape selector
in a word of its own. Sequences are cut into blocks of ``BLOCK`` values whose first
words are listed, so all blocks are packed and unpacked side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values in a word and their width in bits, by selector; the last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])
ESCAPE = len(COUNTS) - 1


def _needed(values: np.ndarray) -> np.ndarray:
    """For each value, the selector of the narrowest width that holds it."""
    if len(values) > 64 and values.max() < 1 << 16:  # a table is faster than comparisons
        return _needed(np.arange(1 << 16, dtype=np.uint64).reshape(64, -1)).ravel()[values]
    out = np.zeros(values.shape, np.uint8)
    for w in WIDTHS[:-1]:
        out += values >= np.uint64(1 << int(w))
    return out


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each place, the densest selector that can start there (rows are padded with zeros)."""
    need = _needed(values)
    out = np.full((len(values), BLOCK), ESCAPE, np.uint8)
    most, width = need, 1
    for s in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[s])
        while width < count:  # maxima over ``count`` places, from those over fewer
            step = min(width, count - width)
            most = np.maximum(most[:, :-step], most[:, step:])
            width += step
        out[most[:, :BLOCK] <= s] = s
    return out


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, first word of each block) of a sequence of unsigned integers."""
    blocks = -(-len(values) // BLOCK)
    rows = np.zeros((blocks, BLOCK + int(COUNTS.max())), np.uint64)
    body = np.zeros(blocks * BLOCK, np.uint64)
    body[:len(values)] = values
    rows[:, :BLOCK] = body.reshape(blocks, BLOCK)
    ends = np.minimum(len(values) - np.arange(blocks) * BLOCK, BLOCK)
    selectors = _selectors(rows)
    at, lane, used = np.zeros(blocks, np.int64), np.arange(blocks), np.zeros(blocks, np.int64)
    found = []
    while len(lane):  # the next word of every block that has values left
        s = selectors[lane, at]
        found.append((lane, at, s, used[lane]))
        used[lane] += 1 + (s == ESCAPE)
        at = at + COUNTS[s]
        more = at < ends[lane]
        lane, at = lane[more], at[more]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lane, place, s, target = (np.concatenate(x) for x in zip(*found))
    first = np.cumsum(used) - used
    target += first[lane]
    words = np.zeros(int(used.sum()), np.uint64)
    for k in np.unique(s).tolist():
        mine = np.flatnonzero(s == k)
        if k == ESCAPE:
            words[target[mine]] = ESCAPE
            words[target[mine] + 1] = rows[lane[mine], place[mine]]
            continue
        word = np.full(len(mine), k, np.uint64)
        for j in range(int(COUNTS[k])):
            word |= rows[lane[mine], place[mine] + j] << np.uint64(4 + j * int(WIDTHS[k]))
        words[target[mine]] = word
    return words, first


def unpack(words: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` values packed into ``words`` with blocks that begin at ``first``."""
    s = (words & np.uint64(15)).astype(np.int64)
    head = np.ones(len(words), bool)
    for i in np.flatnonzero(s == ESCAPE).tolist():
        if head[i]:
            head[i + 1] = False
    counts = np.where(head, COUNTS[np.minimum(s, ESCAPE)], 0)
    before = np.cumsum(counts) - counts
    block = np.searchsorted(first, np.arange(len(words)), "right") - 1
    place = before - before[first][block]
    rows = np.zeros((len(first), BLOCK + int(COUNTS.max())), np.uint64)
    for k in range(ESCAPE + 1):
        mine = np.flatnonzero(head & (s == k))
        if k == ESCAPE:
            rows[block[mine], place[mine]] = words[mine + 1] if len(mine) else 0
            continue
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for j in range(int(COUNTS[k]) if len(mine) else 0):
            rows[block[mine], place[mine] + j] = (words[mine] >> np.uint64(4 + j * int(WIDTHS[k]))) & mask
    return rows[:, :BLOCK].reshape(-1)[:length]
