"""Passages that occur more than once, found with suffix arrays over whole texts as UTF-8 bytes.

A passage counts from ``LENGTH`` bytes on. The corpus has no single suffix array; its
suffixes are dealt out by content:

1. Of any ``WINDOWS`` neighbouring grams of ``GRAM`` bytes, the one with the smallest hash
   is an anchor. Each stretch of ``LENGTH`` bytes holds an anchor, and equal stretches hold
   the same one, so repeats meet where anchors are equal. An anchor's context is all that
   such a stretch around it can reach.
2. Equal contexts are repeats as a whole: all but the first are marked. This settles the
   inside of long repeats, and each batch of texts settles its own before the shuffle.
3. What is left are anchors with several different contexts, mostly around the ends of
   repeats. An enhanced suffix array over a shard of contexts is scanned with a stack for
   its common-prefix intervals. Those of at least ``LENGTH`` bytes whose occurrences differ
   in the byte before are maximal repeats; all their occurrences but the first are marked.
4. Anchors with more than ``GROUP_CONTEXTS`` different contexts would not fit in a task.
   Their stretches are compared one by one, by hash, as rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.llm import words
from tickerscope.sources import store

LENGTH = 100
GRAM = 29
WINDOWS = LENGTH - GRAM + 1
GROUP_CONTEXTS = 50_000
SHARD_CONTEXTS = 10_000
ROWS = ("gram", "ctx", "doc_id", "lo", "at", "hi")


def _sliding(x: np.ndarray, pick: Callable, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def anchors(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(gram hash, context hash, context start, anchor, context end) of all anchors of some texts, as positions in ``values``."""
    if len(values) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    prefix = words.prefix_hash(words.byte_codes(False)[values])
    grams = words.mix((prefix[GRAM:] - prefix[:-GRAM]) * words.powers(len(prefix))[1][:len(values) - GRAM + 1])
    least = _sliding(grams, np.minimum, WINDOWS)
    for end in offsets[1:-1].tolist():  # stretches that would cross from text to text
        least[max(0, end - LENGTH + 1):end] = 0
    edge = np.zeros(WINDOWS - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), np.maximum, WINDOWS) == grams)
    text = np.searchsorted(offsets, at, "right") - 1
    lo = np.maximum(at - WINDOWS + 1, offsets[text])
    hi = np.minimum(at + LENGTH, offsets[text + 1])
    return grams[at], words.mix(words.span_hash(prefix, lo, hi) + (at - lo).astype(np.uint64)), lo, at, hi


def merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unions of overlapping or touching spans, given by ascending start."""
    if not len(start):
        return start, end
    reach = np.maximum.accumulate(end)
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(start) - 1]])]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors as rows; of equal contexts in a batch only the first, the others as marked spans (with ``at`` -1)."""
    for batch in batches:
        values, offsets = words.utf8(batch["text"])
        docs = batch["doc_id"].to_numpy()
        parts = []
        for a, b in words.chunks(offsets):
            own = offsets[a:b + 1] - offsets[a]
            gram, ctx, lo, at, hi = anchors(values[offsets[a]:offsets[b]], own)
            text = np.searchsorted(own, at, "right") - 1
            parts.append((gram, ctx, docs[a + text], lo - own[text], at - own[text], hi - own[text]))
        if not parts:
            continue
        gram, ctx, doc, lo, at, hi = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((at, doc, ctx))
        first = np.ones(len(order), bool)
        first[1:] = ctx[order[1:]] != ctx[order[:-1]]
        again = np.sort(order[~first])
        order = order[first]
        # Texts stand one after another, so spans can be merged on a common scale.
        base = np.cumsum(np.concatenate([[0], doc[again][1:] != doc[again][:-1]])) * (int(hi.max(initial=0)) + 1) if len(again) else again
        start, end = merge(lo[again] + base, hi[again] + base)
        k = np.searchsorted(lo[again] + base, start)
        marked = (words.mix(start.view(np.uint64) + gram[again[k]]), np.zeros(len(k), np.uint64), doc[again[k]],
                  lo[again[k]], np.full(len(k), -1), end - base[k])
        rows = [np.concatenate([x[order], y]) for x, y in zip((gram, ctx, doc, lo, at, hi), marked)]
        yield pa.RecordBatch.from_arrays([pa.array(rows[0].view(np.int64)), pa.array(rows[1].view(np.int64)), pa.array(rows[2]),
                                          *(pa.array(x.astype(np.int32)) for x in rows[3:])], list(ROWS))


def maximal_repeats(texts: list[bytes], starts: np.ndarray, first: np.ndarray, least: int = LENGTH) -> list[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``least`` bytes among suffixes of ``texts``: (length, suffixes that start with it).

    Suffix i starts in text ``first[i]`` at ``starts[i]``. Suffixes are sorted, neighbours'
    common prefixes measured, and their nested intervals closed with a stack. An interval is
    a repeat if the bytes before its suffixes differ; the start of a text differs from everything.
    """
    size = np.array([len(t) for t in texts], np.int64)[first] - starts
    if len(size) < 2:
        return []
    width = int(size.max())
    whole = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])])[first] + starts
    rows = np.lib.stride_tricks.sliding_window_view(whole, width)[begin]
    rows[np.arange(width) >= size[:, None]] = 0
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, size = rows[order], size[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width)
    common = np.minimum(common, np.minimum(size[1:], size[:-1]))
    before = np.where(starts > 0, whole[begin - 1].astype(np.int64), -1 - np.arange(len(begin)))[order]
    changed = np.maximum.accumulate(np.where(np.concatenate([[False], before[1:] != before[:-1]]), np.arange(len(before)), 0))
    found, stack = [], [(0, 0)]
    for i, now in enumerate([*common.tolist(), 0], 1):
        left = i - 1
        while stack[-1][0] > now:
            length, left = stack.pop()
            if length >= least and changed[i - 1] > left:
                found.append((length, order[left:i]))
        if now > stack[-1][0]:
            stack.append((now, left))
    return found


def _candidates(texts: list[bytes], reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, hash) of every stretch of LENGTH bytes that starts at or before ``reach`` in its text."""
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    prefix = words.prefix_hash(words.byte_codes(False)[np.frombuffer(b"".join(texts), np.uint8)])
    count = np.minimum(reach, np.diff(offsets) - LENGTH) + 1
    text = np.repeat(np.arange(len(texts)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[text] + start
    return text, start, words.span_hash(prefix, at, at + LENGTH)


def _shard_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Marked spans from the contexts of one shard."""
    rows = rows.sort_values(["doc_id", "lo"], ignore_index=True)
    texts, doc, lo = rows["context"].to_list(), rows["doc_id"].to_numpy(), rows["lo"].to_numpy().astype(np.int64)
    text, start, print_ = _candidates(texts, (rows["at"] - rows["lo"]).to_numpy())
    # Only stretches that occur twice, with different bytes before them, can start a maximal repeat.
    before = np.frombuffer(b"".join(texts), np.uint8)[np.concatenate([[0], np.cumsum([len(t) for t in texts])])[text] + start - 1].astype(np.int64)
    before[start == 0] = -1
    order = np.argsort(print_, kind="stable")
    new = np.concatenate([[True], print_[order][1:] != print_[order][:-1]])
    group = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    low, high = (f.reduceat(before[order], begin) for f in (np.minimum, np.maximum))
    keep = order[((low != high) | (low < 0))[group] & (np.diff(np.append(begin, len(order))) > 1)[group]]
    doc_number, t, s = np.unique(doc, return_inverse=True)[1], text[keep], start[keep]
    scale = int(lo.max()) + 2 * LENGTH + WINDOWS
    place = doc_number[t] * scale + lo[t] + s  # all texts on one scale, far enough apart
    length = np.zeros(len(keep), np.int64)
    for size, found in maximal_repeats(texts, s, t):
        later = found[place[found] > place[found].min()]
        length[later] = np.maximum(length[later], size)
    order = np.flatnonzero(length)[np.argsort(place[length > 0], kind="stable")]
    begin, end = merge(place[order], place[order] + length[order])
    docs = np.unique(doc)[begin // scale]
    return pd.DataFrame({"doc_id": docs, "start": begin % scale, "end": end - begin // scale * scale})


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch of some contexts as (print, doc_id, start)."""
    for batch in batches:
        lo, doc = batch["lo"].to_numpy().astype(np.int64), batch["doc_id"].to_numpy()
        text, start, found = _candidates(batch["context"].to_pylist(), batch["at"].to_numpy() - lo)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(doc[text]), pa.array(lo[text] + start)], ["print", "doc_id", "start"])


def repeated_spans(documents: DataFrame, group_contexts: int = GROUP_CONTEXTS) -> DataFrame:
    """(doc_id, start, end): byte spans that repeat an earlier passage; together they cover all such bytes, and may overlap.

    ``documents`` needs doc_id (unique) and text; other columns are ignored. Earlier means
    a smaller doc_id, or an earlier start in the same text. Null, empty and short texts have no spans.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    rows = docs.mapInArrow(_anchor_rows, "gram long, ctx long, doc_id long, lo int, at int, hi int")
    same = Window.partitionBy("gram").orderBy("ctx", "doc_id", "at")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumn("again", F.coalesce(F.lag("ctx").over(same) == F.col("ctx"), F.lit(False)))
            .withColumn("several", F.first("ctx").over(whole) != F.last("ctx").over(whole))
            .withColumn("marked", F.col("again") | (F.col("at") < 0)).where("marked or several"))
    rows = store.materialize(rows.select("gram", "doc_id", "lo", "at", "hi", "marked"), store.fresh_dir(spark, "repeat-anchors"))
    marked = rows.where("marked").select("doc_id", F.col("lo").cast("long").alias("start"), F.col("hi").cast("long").alias("end"))

    open_ = rows.where("not marked")
    wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "lo", "at", "hi")).alias("wanted"))
    bytes_ = F.col("text").cast("binary")
    contexts = (docs.join(wanted.hint("merge"), "doc_id")
                .select("doc_id", F.explode(F.transform("wanted", lambda r: F.struct(
                    r["gram"].alias("gram"), r["lo"].alias("lo"), r["at"].alias("at"),
                    F.substring(bytes_, r["lo"] + 1, r["hi"] - r["lo"]).alias("context")))).alias("r")).select("doc_id", "r.*"))
    sizes = open_.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > group_contexts).select("gram")
    contexts = contexts.join(F.broadcast(sizes.withColumn("large", F.lit(True))), "gram", "left")
    shards = max(1, -(-open_.count() // SHARD_CONTEXTS))
    found = (contexts.where("large is null").withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards)))
             .groupBy("shard").applyInPandas(_shard_repeats, "doc_id long, start long, end long"))
    found = store.materialize(found, store.fresh_dir(spark, "repeat-spans"))
    if not sizes.isEmpty():
        place = F.row_number().over(Window.partitionBy("print").orderBy("doc_id", "start"))
        rest = (contexts.where("large").select("doc_id", "lo", "at", "context").mapInArrow(_stretches, "print long, doc_id long, start long")
                .distinct().withColumn("place", place).where("place > 1").select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))
        found = found.unionAll(rest)
    return marked.unionAll(found)


def with_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, repeats) of every document; ``repeats`` lists its repeated byte spans as structs (start, end), in any order."""
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return documents.join(spans.hint("merge"), documents["doc_id"] == F.col("id"), "left").select("doc_id", "text", "repeats")


def cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The text without the given spans, and how many separate stretches were cut out."""
    spans = sorted((s["start"], s["end"]) for s in spans or [])
    start, end = merge(np.array([s for s, _ in spans], np.int64), np.array([e for _, e in spans], np.int64))
    edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(start)
