"""The enrichment job: hand-worked values, its report, and runs that stop part-way."""

import datetime as dt
import json
import os

import pytest

from tickerscope.operators import cleaning
from tickerscope.plans import enrich, ingest, prepare, stages
from tickerscope.sources import bars as bars_src
from tickerscope.sources import store
from tickerscope.sources.fundamentals import parse_fundamentals
from tickerscope.sources.tables import INFO_SNAPSHOTS, SYMBOLS, check_keys


def test_hand_worked_values(spark):
    closes = [100.0, 110.0, 99.0]
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    types = {f.name: f.dataType.simpleString() for f in enrich.enriched_schema()}
    rows = [tuple({"ticker": "A.NS", "date": d, "close": c}.get(n) for n in enrich.BAR_VALUE_COLUMNS) for d, c in zip(days, closes)]
    bars = spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in enrich.BAR_VALUE_COLUMNS))
    # A made-up vendor record.
    record = json.dumps({"sharesOutstanding": 10, "bookValue": 50, "trailingEps": 5, "earningsGrowth": 0.1})
    fundamentals = parse_fundamentals(spark.createDataFrame([("A.NS", dt.datetime(2024, 1, 1), record)], INFO_SNAPSHOTS))
    market = spark.createDataFrame([(days[1], 0.1), (days[2], -0.1)], "date date, returns double")
    got = enrich.enrich(bars, fundamentals, market).orderBy("date").collect()
    # Returns equal the market's: sample covariance 0.02 over population variance 0.01.
    assert [r.market_beta for r in got] == [pytest.approx(2.0)] * 3
    assert (got[0].market_cap, got[0].price_to_book, got[0].pe_ratio, got[0].peg_ratio) == (1000.0, 2.0, 20.0, pytest.approx(2.0))
    assert got[2].market_cap == 990.0 and got[2].change_52w is None and got[2].price_to_sales is None


def test_stopped_run_continues_where_it_was(spark, sf001, monkeypatch):
    out = store.fresh_dir(spark, "test-enrich")
    write, calls = bars_src.write_by_ticker, []
    half = ingest.current_bars(spark, sf001).count() // 2

    def stopping(df, path, **options):
        if len(calls) == 1:
            raise RuntimeError("stopped")
        calls.append(path)
        write(df, path, **options)

    monkeypatch.setattr(bars_src, "write_by_ticker", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        enrich.build_enriched(spark, sf001, out_dir=out, group_rows=half)
    monkeypatch.setattr(bars_src, "write_by_ticker", write)
    times = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(calls[0]) for f in files if f.startswith("part-")}
    got = enrich.build_enriched(spark, sf001, out_dir=out, group_rows=half)
    after = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(calls[0]) for f in files if f.startswith("part-")}
    assert times and times.items() < after.items()
    want = enrich.build_enriched(spark, sf001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    report = spark.read.parquet(os.path.dirname(calls[0]) + "/rejected")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, ingest.rejected_tickers(spark, sf001).collect()))


def test_later_jobs_read_fewer_files_than_there_are_tickers(spark, sf001):
    rows = enrich.enriched_rows(spark, sf001)
    assert 0 < len(rows.inputFiles()) < rows.select("ticker").distinct().count()


def test_features_of_bars_equal_those_of_enriched_rows(spark, sf001, monkeypatch):
    want = prepare.daily_features(enrich.enriched_rows(spark, sf001))
    stages.forget_stages()
    # The features do without the stored enriched rows.
    monkeypatch.setattr(enrich, "enriched_rows", None)
    got = prepare.features_table(spark, sf001)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_daily_rows_are_stored_without_what_their_ticker_shares(spark, sf001):
    want = cleaning.fill_gaps(prepare.features_table(spark, sf001))
    want = cleaning.screen_market_cap(cleaning.to_crore(want), 500, 1000)
    got = prepare.daily_table(spark, sf001)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert not set(enrich.TICKER_COLUMNS) & set(prepare.screened_rows(spark, sf001).columns)


def test_a_ticker_counts_once_for_each_of_its_days_in_the_medians(spark):
    rows = [("A", 3, 1.0, None), ("B", 1, 5.0, None), ("C", 2, None, None)]
    filled = cleaning.fill_gaps(spark.createDataFrame(rows, f"ticker string, {cleaning.COUNT} bigint, x double, empty double"))
    assert filled.columns == ["ticker", cleaning.COUNT, "x"]
    assert {r["ticker"]: r["x"] for r in filled.collect()} == {"A": 1.0, "B": 5.0, "C": 1.0}


def test_large_runs_publish_in_several_groups():
    assert [enrich.group_count(n) for n in (0, 400_000, 50_000_000, 10**10)] == [0, 1, 5, enrich.MOST_GROUPS]


def test_rows_without_a_key_are_an_error(spark):
    with pytest.raises(ValueError, match="symbols has rows without symbol"):
        check_keys(spark.createDataFrame([(1, None, None, None, None)], SYMBOLS), "symbols")
