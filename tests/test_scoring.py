import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from tickerscope.config import MINIMIZE
from tickerscope.operators import scoring
from tickerscope.operators.solver import kkt_gap, solve_weights
from tickerscope.plans import rank
from tickerscope.sources import store

D = dt.date
METRICS = ["market_cap", "gross_margins", "pe_ratio", "volatility"]


def random_panel(spark, seed=3, tickers=6, periods=5, gaps=True):
    rnd = random.Random(seed)
    rows = []
    for t in range(tickers):
        for p in range(periods):
            if gaps and rnd.random() < 0.2:
                continue
            vals = [round(rnd.uniform(500, 1000), 1), rnd.choice([0.1, 0.2, 0.3]), rnd.uniform(-5, 40),
                    rnd.uniform(0.01, 0.05)]
            if gaps and rnd.random() < 0.1:
                vals[1] = None  # an incomplete row
            rows.append((f"T{t}.NS", D(2020, 1 + p, 1), *vals))
    rows.append(("ONLY.NS", D(2020, 1 + periods, 1), None, 0.1, 1.0, 0.02))  # a period with no complete row
    schema = "ticker string, period date, " + ", ".join(f"{m} double" for m in METRICS)
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=["ticker", "period", *METRICS])


def brute_history(pdf, t):
    h = pdf[(pdf.period <= t)].dropna(subset=METRICS).copy()
    z = pd.DataFrame(index=h.index)
    for m in METRICS:
        lo, hi = h[m].min(), h[m].max()
        v = (h[m] - lo) / (hi - lo) if hi > lo else h[m] * 0.0
        z[m] = 1 - v if m in MINIMIZE else v
    return h, z


def test_equal_weight_ranking_and_objective_match_brute_force(spark):
    panel, pdf = random_panel(spark)
    moments, offsets = scoring.history_moments(panel, METRICS)
    w = scoring.equal_weights(METRICS)
    sol = scoring.solve_histories(moments, METRICS, offsets, fixed=w)
    coef = sol.join(moments.select("as_of", *[f"lo{j}" for j in range(4)], *[f"hi{j}" for j in range(4)]), "as_of")
    winners = {r.period: r for r in scoring.best_rows(scoring.scored_history(panel, METRICS, coef)).collect()}
    assert {r.period: r for r in scoring.best_of_history(panel, METRICS, coef).collect()} == winners
    objective = {r.as_of: r for r in sol.collect()}
    periods = sorted(pdf.period.unique())
    assert set(winners) == set(periods)  # the trailing period without complete rows still ranks its history
    for t in periods:
        h, z = brute_history(pdf, t)
        s = z.mean(axis=1)
        h = h.assign(s=s, k=-s.round(9))
        best = h.sort_values(["k", "period", "ticker"]).iloc[0]
        assert winners[t].best_ticker == best.ticker and winners[t].winner_period == best.period
        assert winners[t].total_score == pytest.approx(best.s, abs=1e-12)
        o = objective[t]
        assert o.rows == len(h) and o.mean_score == pytest.approx(s.mean(), abs=1e-12)
        if len(h) > 1:
            assert o.var_score == pytest.approx(s.var(ddof=1), abs=1e-12)
        assert o.diversity == pytest.approx(h.ticker.nunique() / len(h))
        assert o.volatility_term == pytest.approx(h.volatility.mean())


def test_fitted_weights_are_optimal_on_the_rows(spark):
    panel, pdf = random_panel(spark, seed=11, tickers=8, periods=6)
    moments, offsets = scoring.history_moments(panel, METRICS)
    sol = {r.as_of: r for r in scoring.solve_histories(moments, METRICS, offsets).collect()}
    for t, r in sol.items():
        h, z = brute_history(pdf, t)
        w = np.array(r.weights)
        assert w.sum() == pytest.approx(1.0) and (w >= 0.05 - 1e-12).all() and (w <= 0.5 + 1e-12).all()
        if len(h) < 2:
            assert r.converged is False and r.utility is None
            continue
        zz = z[METRICS].to_numpy()
        mu, cov = zz.mean(0), np.cov(zz.T, ddof=1)
        s = zz @ w
        util = s.mean() - 0.5 * s.var(ddof=1) - 0.5 * h.volatility.mean() + 0.1 * h.ticker.nunique() / len(h)
        assert r.utility == pytest.approx(util, abs=1e-9)
        assert kkt_gap(mu, cov, w, 0.05, 0.5) < 1e-9
        eq = np.full(4, 0.25)
        assert mu @ w - 0.5 * w @ cov @ w >= mu @ eq - 0.5 * eq @ cov @ eq - 1e-12


def test_solver_hand_case_and_fallbacks():
    z = np.array([[0, 1, 0], [1, 0, 0], [0, 1, 1], [1, 0, 1]], dtype=float)
    w, ok = solve_weights(z.mean(0), np.cov(z.T, ddof=1), 0.05, 0.5)
    assert ok and w == pytest.approx([0.475, 0.475, 0.05])
    w, ok = solve_weights(np.zeros(1), np.zeros((1, 1)), 0.05, 0.5)
    assert not ok and w == pytest.approx([1.0])
    w, ok = solve_weights(np.zeros(21), np.eye(21), 0.05, 0.5)
    assert not ok and w == pytest.approx([1 / 21] * 21)


def test_old_winner_can_persist(spark):
    panel = spark.createDataFrame([("A.NS", D(2024, 1, 1), 10.0), ("B.NS", D(2024, 1, 1), 1.0),
                                   ("B.NS", D(2024, 2, 1), 5.0)], "ticker string, period date, market_cap double")
    moments, offsets = scoring.history_moments(panel, ["market_cap"])
    sol = scoring.solve_histories(moments, ["market_cap"], offsets, fixed={"market_cap": 1.0})
    coef = sol.join(moments.select("as_of", "lo0", "hi0"), "as_of")
    got = scoring.best_rows(scoring.scored_history(panel, ["market_cap"], coef)).orderBy("period").collect()
    assert [(r.best_ticker, r.winner_period) for r in got] == [("A.NS", D(2024, 1, 1)), ("A.NS", D(2024, 1, 1))]


def test_minmax_and_expanding_scale(spark):
    panel = spark.createDataFrame(
        [("A.NS", D(2024, 1, 1), 2.0, 5.0), ("B.NS", D(2024, 1, 1), 4.0, 5.0), ("C.NS", D(2024, 2, 1), 6.0, 5.0)],
        "ticker string, period date, market_cap double, pe_ratio double")
    z = {r.ticker: r for r in scoring.minmax_scale(panel).collect()}
    assert [z[t].z_market_cap for t in "ABC" for t in [t + ".NS"]] == [0.0, 0.5, 1.0]
    assert [z[t + ".NS"].z_pe_ratio for t in "ABC"] == [1.0, 1.0, 1.0]
    assert z["A.NS"].z_volatility is None
    exp = scoring.expanding_scale(panel)
    last = exp.where("as_of = DATE'2024-02-01'").drop("as_of")
    assert last.exceptAll(scoring.minmax_scale(panel)).count() == 0
    first = {r.ticker: r.z_market_cap for r in exp.where("as_of = DATE'2024-01-01'").collect()}
    assert first == {"A.NS": 0.0, "B.NS": 1.0}


def test_the_panel_is_not_read_again_for_solved_weights(spark, tmp_path):
    panel = store.materialize(random_panel(spark)[0], f"{tmp_path}/panel")
    solution, _ = rank.solve_panel(panel, equal=True)
    assert solution.count() == 6
    assert not [f for f in solution.inputFiles() if str(tmp_path) in f]
