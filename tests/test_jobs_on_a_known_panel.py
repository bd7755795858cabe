"""The report jobs over a small panel whose results can be worked out here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tickerscope.config import Settings
from tickerscope.operators import recommend as rec
from tickerscope.plans import prepare, rank
from tickerscope.plans.stages import remember

D = dt.date
SETTINGS = Settings(trees=5)
METRICS = ["market_cap", "gross_margins", "pe_ratio"]


@pytest.fixture(scope="module")
def panel():
    """Three stocks over 24 months; A's margins are always best, and C lacks them in the last month."""
    rng = np.random.default_rng(4)
    rows = [(t, D(2022 + m // 12, m % 12 + 1, 1), D(2022 + m // 12, m % 12 + 1, 28), float(rng.integers(500, 1000)), 0.5 - 0.1 * i, float(rng.integers(5, 40)))
            for m in range(24) for i, t in enumerate("ABC")]
    frame = pd.DataFrame(rows, columns=["ticker", "period", "date", *METRICS])
    frame.loc[(frame.ticker == "C") & (frame.period == D(2023, 12, 1)), "gross_margins"] = np.nan
    return frame


@pytest.fixture(scope="module")
def base(spark, panel, tmp_path_factory):
    """A folder of inputs for which the panel and the daily table count as already made."""
    folder = str(tmp_path_factory.mktemp("inputs"))
    spark.range(1).write.parquet(f"{folder}/symbols.parquet")
    rows = [[None if isinstance(v, float) and np.isnan(v) else v for v in r] for r in panel.itertuples(index=False)]
    table = spark.createDataFrame(rows, "ticker string, period date, date date, " + ", ".join(f"{m} double" for m in METRICS))
    remember(spark, "panel", prepare._panel_key(folder, SETTINGS), table)
    remember(spark, "daily", prepare._daily_key(folder, SETTINGS), table.drop("period"))
    return folder


def test_market_cap_trend_and_latest_rows(spark, base, panel):
    trend = {r["period"]: (r["avg_market_cap"], r["tickers"]) for r in prepare.market_cap_trend(spark, base, SETTINGS).collect()}
    assert trend == {p: (pytest.approx(own.market_cap.mean()), 3) for p, own in panel.groupby("period")}
    latest = {r["ticker"]: r for r in prepare.latest_period_rows(spark, base, SETTINGS).collect()}
    assert {r["period"] for r in latest.values()} == {D(2023, 12, 1)}
    assert latest["C"]["gross_margins"] == pytest.approx((0.5 + 0.4) / 2) and latest["A"]["ma_50"] is None


def test_score_histogram_counts_every_complete_row(spark, base, panel):
    last = rank.period_solution(spark, base, SETTINGS)[0].orderBy("as_of", ascending=False).first()
    h = panel.dropna()
    z = (h[METRICS] - h[METRICS].min()) / (h[METRICS].max() - h[METRICS].min())
    z["pe_ratio"] = 1 - z["pe_ratio"]
    counts, edges = np.histogram(z.to_numpy() @ np.array(last["weights"]), 50)
    found = rank.score_histogram(spark, base, SETTINGS).orderBy("bin").collect()
    assert [r["rows"] for r in found] == counts.tolist()
    assert [r["lower"] for r in found] == pytest.approx(edges[:-1].tolist())


def test_timeline_is_in_order(spark, base):
    found = rank.winner_timeline(spark, base, SETTINGS).collect()
    assert [r["period"] for r in found] == sorted(r["period"] for r in found) and len(found) == 24
    assert all(r["label"] == r["period"].strftime("%Y-%m") for r in found)


def test_leader_rows_and_peers(spark):
    panel = spark.createDataFrame([(t, D(2024, m, 1)) for t in "AB" for m in (1, 2, 3)], "ticker string, period date")
    winners = spark.createDataFrame([(D(2024, 1, 1), "A"), (D(2024, 2, 1), "B"), (D(2024, 3, 1), "A")], "period date, best_ticker string")
    leaders = rec.top_performers(winners, 1)
    rows = rec.leader_period_rows(panel, winners, leaders).select("ticker", "period").collect()
    assert sorted(map(tuple, rows)) == [(t, D(2024, m, 1)) for t in "AB" for m in (1, 3)]
