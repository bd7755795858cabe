"""Among equally good weights, those nearest to equal count; explanations and changes build on them."""

import datetime as dt

import numpy as np
import pytest

from tickerscope.operators import scoring
from tickerscope.operators.solver import kkt_gap, solve_weights

D = dt.date


def _solve(z):
    mu, cov = z.mean(0), np.cov(z.T, ddof=1)
    return mu, cov, solve_weights(mu, cov, 0.05, 0.5)[0]


def test_metrics_that_agree_get_equal_weights():
    rng = np.random.default_rng(0)
    for k in (3, 6, 13):
        for rows in (2, 5, 40):
            z = rng.random((rows, k))
            z[:, 1] = z[:, 0]
            mu, cov, w = _solve(z)
            assert w[0] == pytest.approx(w[1], abs=1e-9)
            assert w.sum() == pytest.approx(1) and w.min() >= 0.05 and w.max() <= 0.5 and kkt_gap(mu, cov, w, 0.05, 0.5) < 1e-8


def test_no_equally_good_weights_are_nearer_to_equal():
    """Steps along free directions, found here by hand, only lead away."""
    z = np.array([[0, 0, 0.2, 0, 1], [0, 0, 0.4, 0, 1], [0, 0, 0.9, 0, 1.0]])  # three constant metrics of 0, one of 1
    _, _, w = _solve(z)
    assert w == pytest.approx([0.05, 0.05, 0.35, 0.05, 0.5], abs=1e-6)
    z = np.array([[1, 1, 0, 0], [0, 0, 1, 1.0]])  # only w0 + w1 = w2 + w3 matters
    assert _solve(z)[2] == pytest.approx([0.25] * 4, abs=1e-9)


def test_explained_contributions_add_up(spark):
    metrics = ["market_cap", "gross_margins", "pe_ratio"]
    rows = [("A", D(2024, 1, 1), D(2024, 1, 30), 600.0, 0.1, 10.0), ("B", D(2024, 1, 1), D(2024, 1, 31), 900.0, 0.3, 30.0),
            ("A", D(2024, 2, 1), D(2024, 2, 27), 700.0, 0.3, 12.0), ("B", D(2024, 2, 1), D(2024, 2, 28), 650.0, 0.2, 5.0)]
    panel = spark.createDataFrame(rows, "ticker string, period date, date date, " + ", ".join(f"{m} double" for m in metrics))
    # The stock never reported margins on the last day; an earlier day does not count.
    reported = panel.withColumn("gross_margins", scoring.F.when(scoring.F.col("ticker") == "B", scoring.F.col("gross_margins")))
    moments, offsets = scoring.history_moments(panel, metrics)
    bounds = moments.select("as_of", *[f"{s}{i}" for i in range(3) for s in ("lo", "hi")])
    coef = scoring.solve_histories(moments, metrics, offsets, has_vol=False).join(bounds, "as_of")
    winners = scoring.best_rows(scoring.scored_history(panel, metrics, coef))
    found = scoring.explain_winners(winners, panel, reported, coef, metrics).collect()
    total = {w["period"]: w for w in winners.collect()}
    assert len(found) == 6 and {r["metric"] for r in found} == set(metrics)
    for period, w in total.items():
        own = [r for r in found if r["period"] == period]
        assert sum(r["contribution"] for r in own) == pytest.approx(w["total_score"], abs=1e-12)
        assert all(r["contribution"] >= 0 and r["best_ticker"] == w["best_ticker"] for r in own)
        assert {r["metric"] for r in own if r["filled"]} == ({"gross_margins"} if w["best_ticker"] == "A" else set())

    changes = {(r["period"], r["metric"]): r for r in scoring.weight_changes(scoring.weights_long(coef, metrics)).collect()}
    first, second = changes[D(2024, 1, 1), "pe_ratio"], changes[D(2024, 2, 1), "pe_ratio"]
    assert first["previous_period"] is None and first["change"] is None
    assert second["previous_weight"] == first["weight"] and second["change"] == round(second["weight"] - first["weight"], 3)


def test_a_metric_without_values_gets_no_weight(spark):
    metrics = ["market_cap", "gross_margins", "pe_ratio"]
    rows = spark.createDataFrame([(D(2024, 1, 1), t, 600.0 + i, None, 10.0 * i) for i, t in enumerate("ABC")],
                                 "as_of date, ticker string, market_cap double, gross_margins double, pe_ratio double")
    moments, offsets = scoring.group_moments(rows, metrics, scoring.F.col("as_of"))
    weights = scoring.solve_histories(moments, metrics, offsets, has_vol=False).first()["weights"]
    assert weights == pytest.approx([0.5, 0, 0.5])
