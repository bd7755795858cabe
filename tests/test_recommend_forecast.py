import datetime as dt

import pytest
from tickerscope.operators import recommend as rec

D = dt.date


def test_similarity_hand_case(spark):
    profiles = spark.createDataFrame([("L.NS", 1.0, 0.0), ("A.NS", 1.0, 1.0), ("B.NS", 0.0, 1.0), ("C.NS", 0.0, 0.0)],
                                     "ticker string, ma_50 double, ma_200 double")
    leaders = spark.createDataFrame([("L.NS",), ("X.NS",)], "ticker string")
    sim = {(r.leader, r.ticker): r.similarity for r in rec.leader_similarity(profiles, leaders).collect()}
    assert sim[("L.NS", "A.NS")] == pytest.approx(0.707107, abs=1e-6)
    assert sim[("L.NS", "B.NS")] == 0.0 and sim[("L.NS", "C.NS")] == 0.0 and sim[("L.NS", "L.NS")] == pytest.approx(1.0)
    assert not any(k[0] == "X.NS" for k in sim)
    peers = rec.nearest_peers(rec.leader_similarity(profiles, leaders), 2).orderBy("rank").collect()
    assert [(p.rank, p.ticker) for p in peers] == [(1, "A.NS"), (2, "B.NS")]


def test_profiles_of_a_constant_column_are_exactly_equal(spark):
    # The same value over different row counts: a plain floating-point mean can differ in its last bits.
    c = 886.336625
    rows = [("A.NS", float(i), c) for i in range(5)] + [("B.NS", float(i), c) for i in range(75)] + [("C.NS", 3.0, c)]
    df = spark.createDataFrame(rows, "ticker string, ma_50 double, ma_200 double")
    prof = {r.ticker: r for r in rec.trend_profiles(df).collect()}
    assert {prof[t].ma_200 for t in prof} == {c}
    scaled, present = rec.scaled_profiles(rec.trend_profiles(df))
    assert {r.ma_200 for r in scaled.collect()} == {0.0}


def test_top_scored_tickers_one_owner(spark):
    scored = spark.createDataFrame([("A.NS", D(2024, m, 1), 1.0 - m / 100) for m in range(1, 13)] +
                                   [("B.NS", D(2024, 1, 1), 0.5)], "ticker string, period date, s double")
    got = rec.top_scored_tickers(scored, 10).collect()
    assert [(r.rank, r.ticker) for r in got] == [(1, "A.NS")] and got[0].best_score == pytest.approx(0.99)


def test_top_performers_and_affinity(spark):
    winners = spark.createDataFrame([(D(2024, m, 1), t) for m, t in enumerate("AABBBC", start=1)],
                                    "period date, best_ticker string")
    top = rec.top_performers(winners, 2).collect()
    assert [(r.rank, r.ticker, r.periods_won) for r in top] == [(1, "B", 3), (2, "A", 2)]
    rows = spark.createDataFrame([("P",), ("P",), ("Q",)], "ticker string")
    sim = spark.createDataFrame([("L", "P", 0.5), ("M", "P", 0.9)], "leader string, ticker string, similarity double")
    a = rec.leader_affinity(rows, sim).first()
    assert a.affinity == pytest.approx(0.6) and a.peer_rows == 3
