import datetime as dt
import random

import numpy as np
import pytest

from tickerscope.operators import cleaning
from tickerscope.operators import timeseries as ts
from tickerscope.operators import valuation
from tickerscope.operators.resample import resample_last
from tickerscope.sources import fundamentals as fund_src

D = dt.date


def days(n, start=D(2024, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def fundamentals(spark, rows):
    cols = ["ticker"] + fund_src.COLUMNS
    full = []
    for r in rows:
        d = {c: None for c in cols}
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fund_src.SCHEMA.fields if f.name != "fetched_at")
    return spark.createDataFrame(full, schema)


def test_valuation_hand_cases(spark):
    f = fundamentals(spark, [
        {"ticker": "A.NS", "shares_outstanding": 6e7, "book_value": 50.0, "trailing_eps": 5.0, "earnings_growth": 0.1,
         "dividend_rate": 2.0, "snapshot_market_cap": 1e9, "total_revenue": 5e8, "total_debt": 3.0, "total_cash": 1.0,
         "total_equity": 0.0},
        {"ticker": "B.NS", "trailing_eps": 0.0, "dividend_rate": 2.0},
        {"ticker": "C.NS", "trailing_eps": -5.0, "dividend_rate": 2.0},
    ])
    bars = spark.createDataFrame([("A.NS", D(2024, 1, 2), 100.0), ("B.NS", D(2024, 1, 2), 100.0),
                                  ("C.NS", D(2024, 1, 2), 100.0), ("Z.NS", D(2024, 1, 2), 100.0)],
                                 "ticker string, date date, close double")
    out = {r.ticker: r for r in valuation.valuation_ratios(bars, f).collect()}
    a = out["A.NS"]
    assert (a.market_cap, a.price_to_book, a.pe_ratio, a.dividend_yield, a.payout_ratio) == (6e9, 2.0, 20.0, 2.0, 40.0)
    assert a.peg_ratio == pytest.approx(2.0)
    assert (a.enterprise_value, a.price_to_sales, a.debt_to_equity, a.total_debt) == (1e9 + 2.0, 2.0, None, 3.0)
    assert (out["B.NS"].pe_ratio, out["B.NS"].payout_ratio) == (None, None)
    assert (out["C.NS"].pe_ratio, out["C.NS"].payout_ratio) == (-20.0, None)
    assert out["Z.NS"].market_cap is None


def test_rejected_reasons(spark):
    f = fundamentals(spark, [
        {"ticker": "R.NS", "total_revenue": 0.0, "snapshot_market_cap": 1.0},
        {"ticker": "G.NS", "earnings_growth": 0.1},
        {"ticker": "OK.NS", "earnings_growth": 0.1, "trailing_eps": 1.0},
    ])
    universe = spark.createDataFrame([(t,) for t in ("R.NS", "G.NS", "OK.NS", "N.NS", "F.NS")], "ticker string")
    bars = spark.createDataFrame([(t,) for t in ("R.NS", "G.NS", "OK.NS", "F.NS")], "ticker string")
    got = {r.ticker: r.reason for r in valuation.rejected_tickers(universe, bars, f).collect()}
    assert got == {"R.NS": "zero_revenue", "G.NS": "growth_without_eps", "N.NS": "no_bars"}


def test_returns_carry_over_gaps(spark):
    rows = list(zip(["A.NS"] * 5, days(5), [100.0, 110.0, None, 121.0, 0.0]))
    rows.append(("A.NS", D(2024, 1, 6), 5.0))
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = [r.returns for r in ts.daily_returns(df).orderBy("date").collect()]
    assert got[0] is None and got[1] == pytest.approx(0.1) and got[2] == 0.0 and got[3] == pytest.approx(0.1)
    assert got[4] == pytest.approx(-1.0) and got[5] is None


def test_change_52w_volatility_and_averages(spark):
    closes = [float(i) for i in range(1, 253)]
    df = spark.createDataFrame(list(zip(["A.NS"] * 252, days(252), closes)), "ticker string, date date, close double")
    c = [r.change_52w for r in ts.change_52w(df).orderBy("date").collect()]
    assert all(v is None for v in c[:251]) and c[251] == pytest.approx(25100.0)
    ma = ts.moving_averages(df).orderBy("date").collect()
    assert ma[48].ma_50 is None and ma[49].ma_50 == pytest.approx(25.5)
    assert ma[198].ma_200 is None and ma[199].ma_200 == pytest.approx(100.5)
    vol = ts.rolling_volatility(ts.daily_returns(df)).orderBy("date").collect()
    assert vol[19].volatility is None and vol[20].volatility is not None


def test_rolling_windows_match_brute_force_with_gaps(spark):
    rnd = random.Random(5)
    rows = []
    for t, n in (("A.NS", 260), ("B.NS", 30), ("C.NS", 1)):
        for i, d in enumerate(days(n)):
            # A few missing closes and a zero close, as vendor bars have.
            close = None if rnd.random() < 0.05 else (0.0 if i == 100 else rnd.uniform(50, 150))
            rows.append((t, d, close))
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    ma = {(r.ticker, r.date): r for r in ts.moving_averages(df).collect()}
    vol = {(r.ticker, r.date): r.volatility for r in ts.rolling_volatility(ts.daily_returns(df)).collect()}
    for t in ("A.NS", "B.NS", "C.NS"):
        series = [(d, c) for tt, d, c in rows if tt == t]
        carried, returns = None, []
        for d, c in series:
            prev, carried = carried, (c if c is not None else carried)
            returns.append(None if prev in (None, 0.0) or carried is None else carried / prev - 1)
        for i, (d, _) in enumerate(series):
            for n in (50, 200):
                frame = [c for _, c in series[max(0, i - n + 1): i + 1]]
                want = sum(frame) / n if len(frame) == n and None not in frame else None
                got = getattr(ma[(t, d)], f"ma_{n}")
                assert (got is None) == (want is None) and (want is None or got == pytest.approx(want, rel=1e-12))
            frame = returns[max(0, i - 19): i + 1]
            want = float(np.std(frame, ddof=1)) if len(frame) == 20 and None not in frame else None
            got = vol[(t, d)]
            assert (got is None) == (want is None) and (want is None or got == pytest.approx(want, rel=1e-9))


def test_beta_is_sample_cov_over_population_var(spark):
    m = [0.01, -0.02, 0.03]
    aligned = spark.createDataFrame([("A.NS", d, 2 * x, x) for d, x in zip(days(3), m)] + [("B.NS", D(2024, 1, 1), 0.1, 0.1)],
                                    "ticker string, date date, stock_return double, market_return double")
    tick = spark.createDataFrame([("A.NS",), ("B.NS",), ("C.NS",)], "ticker string")
    got = {r.ticker: r.market_beta for r in ts.market_beta(aligned, tick).collect()}
    assert got["A.NS"] == pytest.approx(3.0) and got["B.NS"] is None and got["C.NS"] is None


def test_revenue_trend(spark):
    df = spark.createDataFrame([("A.NS", d, v) for d, v in zip(days(4), [10.0, None, 20.0, 40.0])] +
                               [("B.NS", D(2024, 1, 1), None)], "ticker string, date date, revenue double")
    got = ts.revenue_trend(df).orderBy("date").collect()
    assert [r.time_index for r in got] == [0, 1, 2]
    assert all(r.revenue_trend == pytest.approx(15.0) for r in got)


def test_exact_medians_match_numpy(spark, monkeypatch):
    rnd = random.Random(7)
    rows = []
    for i in range(3001):
        rows.append((rnd.choice([None, rnd.gauss(0, 1)]), float(rnd.randint(0, 5)), None if i % 2 else float(i),
                     rnd.choice([None, 7.0])))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    expected = {}
    for j, name in enumerate("abcd"):
        vals = [r[j] for r in rows if r[j] is not None]
        expected[name] = float(np.median(vals))
    assert cleaning.exact_medians(df, list("abcd")) == pytest.approx(expected)
    # Tiny buckets and a tiny final limit force several narrowing passes.
    monkeypatch.setattr(cleaning, "FINAL_ROW_LIMIT", 3)
    monkeypatch.setattr(cleaning, "BUCKETS", 8)
    assert cleaning.exact_medians(df, list("abcd")) == pytest.approx(expected)
    assert cleaning.exact_medians(df, list("abcd"), cleaning.profile(df)) == pytest.approx(expected)


def test_exact_medians_count_repeated_rows_once(spark, monkeypatch):
    rnd = random.Random(8)
    attributes = [(rnd.choice([None, rnd.gauss(0, 9)]), float(rnd.randint(-2, 2)), rnd.choice([None, "x"])) for _ in range(40)]
    rows = [(rnd.random(), *a) for a in attributes for _ in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(rows, "own double, a double, b double, text string")
    known = cleaning.profile(df, ["a", "b", "text"])
    assert known.counted_rows <= 40 < known.rows
    plain = cleaning.profile(df)
    assert (known.rows, known.counts, known.ranges) == (plain.rows, plain.counts, plain.ranges)
    expected = {c: float(np.median([r[i] for r in rows if r[i] is not None])) for i, c in enumerate(["own", "a", "b"])}
    assert cleaning.exact_medians(df, expected, known) == pytest.approx(expected)
    monkeypatch.setattr(cleaning, "FINAL_ROW_LIMIT", 3)
    monkeypatch.setattr(cleaning, "BUCKETS", 4)
    assert cleaning.exact_medians(df, expected, known) == pytest.approx(expected)


def test_exact_medians_skewed_and_extreme_values(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FINAL_ROW_LIMIT", 2)
    monkeypatch.setattr(cleaning, "BUCKETS", 4)
    rnd = random.Random(11)
    # One value holds most rows; the rest spread over many orders of magnitude, with both extremes of a double.
    vals = [5.0] * 700 + [rnd.uniform(-1e12, 1e12) for _ in range(200)] + [1e-300, -1e-300, 1.7e308, -1.7e308, 0.0]
    longs = [rnd.randint(-10**15, 10**15) for _ in range(101)]
    df = spark.createDataFrame([(v, longs[i] if i < len(longs) else None) for i, v in enumerate(vals)], "x double, y bigint")
    got = cleaning.exact_medians(df, ["x", "y"])
    assert got["x"] == float(np.median(vals))
    assert got["y"] == float(np.median(longs))


def test_impute_median_hand_case_and_empty_columns(spark):
    df = spark.createDataFrame([("A", 1.0, None, 1), ("A", 2.0, None, 2), ("A", None, None, None), ("A", 4.0, None, 4),
                                ("A", 10.0, None, 10)], "ticker string, x double, e double, n bigint")
    rows, counts = cleaning.null_profile(df)
    kept = cleaning.drop_empty_columns(df, counts)
    assert kept.columns == ["ticker", "x", "n"]
    filled = cleaning.impute_median(kept, keep=("ticker",)).collect()
    assert [r.x for r in filled] == [1.0, 2.0, 3.0, 4.0, 10.0]
    assert [r.n for r in filled] == [1.0, 2.0, 3.0, 4.0, 10.0]
    approx = cleaning.impute_median_approx(kept, keep=("ticker",)).collect()
    assert approx[2].x in (2.0, 4.0)


def test_screen_is_inclusive_and_stops_when_empty(spark):
    df = spark.createDataFrame([(v,) for v in (499.99, 500.0, 1000.0, 1000.01, None)], "market_cap double")
    assert sorted(r.market_cap for r in cleaning.screen_market_cap(df, 500, 1000).collect()) == [500.0, 1000.0]
    with pytest.raises(cleaning.EmptyScreenError):
        cleaning.screen_market_cap(df, 2000, 3000)


def test_resample_last_takes_last_value_per_column(spark):
    df = spark.createDataFrame([("A.NS", D(2024, 8, 5), 5.0, 1.0), ("A.NS", D(2024, 8, 6), 7.0, None),
                                ("A.NS", D(2024, 8, 7), None, None), ("A.NS", D(2024, 9, 2), 1.0, None)],
                               "ticker string, date date, x double, y double")
    out = resample_last(df, "M", ["x", "y"]).orderBy("period").collect()
    assert [(r.period, r.last_date, r.x, r.y) for r in out] == [
        (D(2024, 8, 1), D(2024, 8, 7), 7.0, 1.0), (D(2024, 9, 1), D(2024, 9, 2), 1.0, None)]
    q = resample_last(df, "Q", ["x"]).orderBy("period").collect()
    assert [r.period for r in q] == [D(2024, 7, 1)]


def test_approximate_medians_are_merged_apart_for_each_column(spark, monkeypatch):
    """Grouped by column, the sketches of different columns meet in different tasks."""
    frame = spark.range(0, 20_000, 1, 16).selectExpr("double(id * 7919 % 20000) a", "IF(id % 2 = 0, double(id), NULL) b", "double(NULL) c")
    grouped, group = [], type(frame).groupBy
    monkeypatch.setattr(type(frame), "groupBy", lambda self, *by: grouped.append(by) or group(self, *by))
    got = cleaning.approx_medians(frame, ["a", "b", "c"])
    assert ("c",) in grouped
    assert abs(got["a"] - 10_000) <= 200 and abs(got["b"] - 10_000) <= 200 and got["b"] % 2 == 0 and got["c"] is None
