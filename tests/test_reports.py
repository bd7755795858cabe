"""Reports that explain the rankings."""

import datetime as dt

import pytest

from tickerscope.operators.scoring import best_rows, winner_transitions
from tickerscope.plans import rank
from tickerscope.sources import store

D = [dt.date(2024, m, 1) for m in range(1, 4)]


def test_winners_and_their_runners_up(spark):
    rows = [(D[0], "A", D[0], 0.5), (D[1], "A", D[0], 0.8), (D[1], "A", D[1], 0.7), (D[1], "B", D[1], 0.6),
            (D[2], "A", D[0], 0.4), (D[2], "C", D[1], 0.9), (D[2], "B", D[1], 0.9 + 1e-12), (D[2], "C", D[2], 0.9)]
    scored = spark.createDataFrame(rows, "as_of date, ticker string, period date, s double")
    got = winner_transitions(scored).orderBy("period").collect()
    assert [(r["best_ticker"], r["previous_ticker"], r["changed"], r["runner_up"]) for r in got] == [
        ("A", None, None, None), ("A", "A", False, "B"), ("B", "A", True, "C")]
    assert got[0]["margin"] is None and got[1]["margin"] == pytest.approx(0.2)
    best = best_rows(scored).orderBy("period").collect()
    assert [(r["best_ticker"], r["winner_period"]) for r in best] == [("A", D[0]), ("A", D[0]), ("B", D[1])]


def test_transitions_name_the_winners(spark, sf01):
    history = {r["period"]: r["best_ticker"] for r in rank.rank_history(spark, sf01).collect()}
    got = rank.winner_transitions(spark, sf01).collect()
    assert {r["period"]: r["best_ticker"] for r in got} == history
    assert all(r["margin"] is None or r["margin"] > -1e-9 for r in got)
