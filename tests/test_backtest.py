"""What was known at the end of each past month, and jobs built on it."""

import datetime as dt
import statistics
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickerscope.config import METRICS, Settings
from tickerscope.operators import cleaning, known
from tickerscope.plans import backtest, prepare, rank
from tickerscope.plans.stages import forget_stages

D = dt.date


def test_months_known_follow_the_landing_times(spark):
    moment = lambda *at: dt.datetime(*at)
    rows = [("A", moment(2024, 1, 31, 23, 59), 1), ("A", moment(2024, 2, 1), 2), ("A", moment(2024, 2, 29), 3), ("A", moment(2024, 5, 2), 4),
            ("B", moment(2023, 1, 1), 5)]
    frame = spark.createDataFrame(rows, "k string, at timestamp, v int")
    found = known.each_month_known(frame, ["k"], ["at"], known.month_of(F.col("at")), D(2023, 12, 1), D(2024, 6, 1))
    got = {(r["k"], r["as_of"].month): r["v"] for r in found.collect()}
    assert got == {("A", 1): 1, ("A", 2): 3, ("A", 3): 3, ("A", 4): 3, ("A", 5): 4, ("A", 6): 4} | {("B", m): 5 for m in (12, 1, 2, 3, 4, 5, 6)}


def test_next_month_returns(spark):
    closes = [("A", D(2024, 1, 3), 10.0), ("A", D(2024, 2, 5), None), ("A", D(2024, 2, 6), 0.0), ("A", D(2024, 3, 1), 12.0), ("A", D(2024, 3, 9), 15.0)]
    frame = spark.createDataFrame(closes, "ticker string, date date, close double")
    wanted = spark.createDataFrame([("A", D(2024, m, 1)) for m in (1, 2, 3)] + [("B", D(2024, 1, 1))], "ticker string, period date")
    got = {(r[0], r[1].month): r[2] for r in known.next_month_returns(frame, wanted).collect()}
    assert got == {("A", 1): None, ("A", 2): pytest.approx(0.5), ("A", 3): None, ("B", 1): None}


def test_grouped_medians(spark):
    rows = [(i % 3, float(i * 7 % 11), None if i % 3 == 1 else float(i % 2), None) for i in range(50)]
    found = cleaning.grouped_medians(spark.createDataFrame(rows, "g int, a double, b double, c double"), "g", ["a", "b", "c"]).collect()
    middle = lambda g, k: statistics.median(own) if (own := [r[k] for r in rows if r[0] == g and r[k] is not None]) else None
    assert {tuple(r) for r in found} == {(g, middle(g, 1), middle(g, 2), None) for g in range(3)}


def test_span_medians(spark):
    """Rows hold for spans of months and may count several times."""
    values = [(("a", "b")[i % 2], None if i % 9 == 4 else (i * 37 % 23 - 9) / 4 * 10.0 ** (i % 4), i % 3 + 1, i % 7, i % 7 + i % 4) for i in range(200)]
    frame = spark.createDataFrame(values, "c string, v double, n bigint, from_month int, until_month int")
    held = lambda c, month: [v for k, v, n, first, last in values if k == c and v is not None and first <= month <= last for _ in range(n)]
    got = {(r["c"], r["month"]): r["median"] for r in cleaning.span_medians(frame).collect()}
    assert got == {(c, m): pytest.approx(statistics.median(held(c, m))) for c in "ab" for m in range(10) if held(c, m)}


def test_days_are_kept_once_for_all_months_in_which_they_hold(spark):
    """One day of 200 is restated in the sixth of ten months: only the volatilities that read it get another row."""
    days = [("A", D(2024, 1, 1) + dt.timedelta(i), 10.0 + i * i % 7, float(i), None, 1 + i // 50, 5 if i == 100 else 10) for i in range(200)]
    days.append(("A", days[100][1], 50.0, 100.0, None, 6, 10))
    frame = spark.createDataFrame(days, "ticker string, date date, close double, revenue double, avg_earnings_growth double, from_month int, until_month int")
    found = known.series_as_known(frame).collect()
    daily, monthly = [r for r in found if r["rows"] is None], {r["from_month"]: r for r in found if r["rows"] is not None}
    assert len(daily) == 200 + 21
    assert {m: r["rows"] for m, r in monthly.items()} == {m: min(m * 50, 200) for m in range(1, 11)}
    assert all(r["revenue_trend"] == pytest.approx(1.0) for r in monthly.values())
    closes = {r[1]: r[2] for r in days}  # the restated close comes last
    last = [closes[d] for d in sorted(closes)][90:111]
    row = next(r for r in daily if r["date"] == days[110][1] and r["until_month"] == 10)
    assert row["volatility"] == pytest.approx(statistics.stdev(b / a - 1 for a, b in zip(last, last[1:])))


def test_rank_correlation_with_ties(spark):
    rows = spark.createDataFrame([(D(2024, 1, 1), x, 5.0, y) for x, y in ((1.0, 0.1), (2.0, 0.2), (2.0, 0.3), (None, 9.0), (7.0, None))],
                                 "period date, market_cap double, pe_ratio double, next_return double")
    got = {r["metric"]: (r["stocks"], r["rank_correlation"]) for r in known.rank_correlations(rows, ["market_cap", "pe_ratio"], ("pe_ratio",)).collect()}
    assert got == {"market_cap": (3, pytest.approx(0.8660254)), "pe_ratio": (4, None)}
    flipped = known.rank_correlations(rows, ["market_cap"], ("market_cap",)).first()
    assert flipped["rank_correlation"] == pytest.approx(-0.8660254)


@pytest.fixture
def as_of(spark, sf001, tmp_path):
    """A folder with only what had landed before a day, and the time of that day."""
    def keep(day):
        own = tmp_path / str(day)
        own.mkdir()
        for table in Path(sf001).iterdir():
            if table.stem not in ("daily_bars", "info_snapshots", "index_bars"):
                (own / table.name).symlink_to(table)
        end = F.lit(dt.datetime.combine(day, dt.time()))
        read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
        read("daily_bars").where((F.col("loaded_at") < end) & (F.col("date") < F.lit(day))).write.parquet(f"{own}/daily_bars.parquet")
        read("info_snapshots").where(F.col("fetched_at") < end).write.parquet(f"{own}/info_snapshots.parquet")
        read("index_bars").where(F.col("date") < F.lit(day)).write.parquet(f"{own}/index_bars.parquet")
        return str(own)

    return keep


def test_past_months_equal_the_jobs_run_on_what_had_landed(spark, sf001, as_of):
    settings = Settings(band_min=100, band_max=100_000)
    panel = backtest.known_panel(spark, sf001, settings)
    picks = {r["period"]: r for r in backtest.point_in_time_backtest(spark, sf001, settings).collect()}
    assert len(picks) > 10
    for day in (D(2024, 7, 1), D(2026, 3, 1)):
        month, base = (day - dt.timedelta(1)).replace(day=1), as_of(day)
        then = prepare.panel_table(spark, base, settings)
        metrics = [m for m in METRICS if m in then.columns]
        rounded = lambda rows: {(r["ticker"], r["period"]): tuple(round(r[m], 6) if m in r else None for m in metrics) for r in rows.collect()}
        assert rounded(panel.where(F.col("as_of") == F.lit(month))) == rounded(then)

        coef, _ = rank.solve_panel(then)
        scored = rank.scoring.scored_history(then, metrics, coef).where((F.col("as_of") == F.lit(month)) & (F.col("period") == F.lit(month)))
        best = rank.scoring.best_rows(scored).first()
        assert (picks[month]["pick"], picks[month]["score"]) == (best["best_ticker"], pytest.approx(best["total_score"], abs=1e-9))


def test_nothing_known_gives_no_rows(spark, as_of):
    forget_stages()
    empty = as_of(D(2019, 1, 1))
    assert backtest.point_in_time_backtest(spark, empty).collect() == []
    assert backtest.metric_predictive_power(spark, empty).collect() == []
