"""Groups by SimHash distance, against a comparison of all pairs."""

import numpy as np
import xxhash

from tickerscope.llm import simhash_groups


def plain_fingerprint(text):
    own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(own[i:i + 4]) for i in range(len(own) - 3)] or ([b" ".join(own)] if own else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """The first position reachable from each one."""
    out = list(range(len(prints)))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    while True:
        new = [min(out[j] for j in np.flatnonzero(row)) for row in near]
        if new == out:
            return out
        out = new


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["Oak", "elm", "ash", "fir", "Éa", "yew"], n)) for n in (3, 4, 30, 400, 3000)]
    texts = [None, "", " \n", "one", "ONE", "one two three", *base]
    for text in base[2:]:
        for _ in range(25):  # copies with a few words changed
            own = text.split()
            for at in rng.integers(0, len(own), rng.integers(1, 4)):
                own[at] = "new"
            texts.append(" ".join(own))
    ids = rng.permutation(len(texts)) * 3
    rows = [(int(i), t, "x") for i, t in zip(ids, texts)]
    expected = sorted((i, plain_fingerprint(t)) for i, t, _ in rows)
    group = plain_components(np.array([p for _, p in expected], np.uint64), 4)
    expected = [(i, f"{p:016x}", expected[g][0]) for (i, p), g in zip(expected, group)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, `a.component` string").repartition(4)
    assert len({g for *_, g in expected}) < len(expected) - 20
    assert sorted(map(tuple, simhash_groups.near_duplicates(frame).collect())) == expected
    # With tiny tiles, most are divided by further bits, and the others are searched breadth first.
    monkeypatch.setattr(simhash_groups, "TILE_ROWS", 6)
    monkeypatch.setattr(simhash_groups, "SMALL_TILE", 2)
    assert sorted(map(tuple, simhash_groups.near_duplicates(frame).collect())) == expected


def test_links_connect_every_near_pair_of_a_tile():
    rng = np.random.default_rng(4)
    prints = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64) << np.uint64(40))
    first = np.array([0, 3, 3, 10, 150, len(prints)])
    a, b = simhash_groups.links(prints, first, prints[:5], 2)
    tile = np.searchsorted(first, np.arange(len(prints)), "right")
    assert (tile[a] == tile[b]).all()
    for i, j in zip(first, first[1:]):
        own = plain_components(prints[i:j], 2)
        found = list(range(j - i))
        for x, y in sorted({(min(p), max(p)) for p in zip(a.tolist(), b.tolist()) if i <= p[0] < j}) * 12:
            found[x - i] = found[y - i] = min(found[x - i], found[y - i])
        assert found == own


def test_empty_tables_missing_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert simhash_groups.near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (7, "A B C D"), (None, "only here, without an id")]
    found = simhash_groups.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5)]
