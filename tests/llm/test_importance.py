"""Drawing documents like a target, against a plain count of every n-gram."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from tickerscope.llm import importance

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    own = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(own), [" ".join(own[i:i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def plain_draw(documents, target, percent=5):
    """The expected rows, in order of doc_id."""
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    own = {d: _features(t) for d, t in documents}
    s = Counter(bucket(f) for _, fs in own.values() for f in fs)
    t = Counter(bucket(f) for text in target for f in _features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    rows = {}
    for d, (_, fs) in own.items():
        h = int(hashlib.sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in fs)
        rows[d] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((-rows[d][2], d) for d, (n, _) in own.items() if n >= 20)
    rank = {d: i + 1 for i, (_, d) in enumerate(able[:len(able) * percent // 100])}
    return [(d, *rows[d], rank.get(d)) for d in sorted(rows)]


def test_draw_equals_plain_counts(spark):
    rng = np.random.default_rng(0)
    known = ["Alpha", "beta", "é", "gamma9", "x" * 40, "Δelta", "one", "two", "İ"]
    texts = [" ,".join(rng.choice(known, size)) for size in [*range(60), 3000]]
    documents = [*enumerate(texts), (100, None), (101, ""), (102, " ...\n"), (103, texts[40]), (104, texts[40])]
    target = ["alpha beta gamma9 one", None, "two-two two"]
    frame = spark.createDataFrame([(d, t, "clash") for d, t in documents], "doc_id long, text string, `part.open` string").repartition(5)
    found = importance.draw(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == plain_draw(documents, target, 30)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    assert importance.draw(none, some).collect() == []
    assert {r["doc_id"]: r["rank"] for r in importance.draw(some, none, percent=100).collect()} == {None: None, 1: 1}


def test_table_keeps_values_with_equal_hashes_apart(monkeypatch):
    values = np.array([5, 7, 5, 1 << 40, 7, 0], np.uint64)
    assert importance.xxh64(values).tolist() == [xxhash.xxh64_intdigest(v.tobytes()) for v in values]
    monkeypatch.setattr(importance, "xxh64", lambda v: v * np.uint64(0))
    table = importance.intern(values)
    assert len(set(table.slot.tolist())) == 4 and table.slot[0] == table.slot[2] and table.slot[1] == table.slot[4]
    assert table.count[table.slot].tolist() == [2, 2, 2, 1, 2, 1]
