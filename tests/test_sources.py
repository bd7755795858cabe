import datetime as dt
import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tickerscope.functions import ordinal
from tickerscope.sources import bars as bars_src
from tickerscope.sources import fundamentals as fund_src
from tickerscope.sources import store
from tickerscope.sources.tables import DAILY_BARS, INFO_SNAPSHOTS, SYMBOLS
from tickerscope.sources.universe import first_n_tickers, load_universe

D = dt.date
TS = dt.datetime


def bar(ticker, day, close, batch, loaded, **kw):
    row = {c: None for c in DAILY_BARS.fieldNames()}
    row.update(ticker=ticker, date=day, close=close, batch_id=batch, loaded_at=loaded)
    row.update(kw)
    return tuple(row[c] for c in DAILY_BARS.fieldNames())


def test_universe_normalises_and_numbers(spark):
    rows = [(5, " abc ", None, None, None), (2, "1X-Y", None, None, None), (9, "ABC", None, None, None),
            (3, "a&b", None, None, None), (4, "   ", None, None, None), (7, "zz", None, None, None)]
    u = load_universe(spark.createDataFrame(rows, SYMBOLS)).orderBy("ordinal").collect()
    assert [(r.ordinal, r.symbol, r.ticker) for r in u] == [
        (1, "1X-Y", "1X-Y.NS"), (2, "A&B", "A&B.NS"), (3, "ABC", "ABC.NS"), (4, "ZZ", "ZZ.NS")]
    first = first_n_tickers(load_universe(spark.createDataFrame(rows, SYMBOLS)), 2).orderBy("ordinal").collect()
    assert [r.symbol for r in first] == ["1X-Y", "A&B"]


@pytest.mark.parametrize("bucket_rows", [100_000, 300])
def test_dense_ordinal_numbers_in_key_order(spark, bucket_rows):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    got = {r.k: r.ordinal for r in ordinal.dense_ordinal(df, "k", bucket_rows=bucket_rows).collect()}
    assert got == {7 * i + 3: i + 1 for i in range(5000)}


def test_latest_version_rules(spark):
    rows = [
        bar("A.NS", D(2024, 1, 2), 10.0, 1, TS(2024, 1, 2, 20)),
        bar("A.NS", D(2024, 1, 2), 11.0, 3, TS(2024, 1, 5, 20)),   # later delivery restates
        bar("A.NS", D(2024, 1, 2), 11.0, 3, TS(2024, 1, 5, 20)),   # exact repeat
        bar("A.NS", D(2024, 1, 3), float("nan"), 2, TS(2024, 1, 3, 20), open=float("inf")),
        bar("A.NS", D(2024, 1, 4), 12.0, 4, TS(2024, 1, 9, 20)),
        bar("A.NS", D(2024, 1, 4), 13.0, 5, TS(2024, 1, 9, 20)),   # same time: larger batch wins
    ]
    out = {r.date: r for r in bars_src.scan_bars(spark.createDataFrame(rows, DAILY_BARS)).collect()}
    assert out[D(2024, 1, 2)].close == 11.0
    assert out[D(2024, 1, 3)].close is None and out[D(2024, 1, 3)].open is None
    assert out[D(2024, 1, 4)].close == 13.0 and out[D(2024, 1, 4)].batch_id == 5
    ranged = bars_src.scan_bars(spark.createDataFrame(rows, DAILY_BARS), ["A.NS"], D(2024, 1, 3), D(2024, 1, 4))
    assert [r.date for r in ranged.collect()] == [D(2024, 1, 3)]


def test_validate_bars_counts(spark):
    rows = [
        bar("A.NS", D(2024, 1, 2), 10.0, 1, TS(2024, 1, 2, 20)),
        bar("A.NS", D(2024, 1, 2), 10.0, 1, TS(2024, 1, 2, 20)),   # repeat
        bar("A.NS", D(2024, 1, 2), 10.5, 2, TS(2024, 1, 9, 20)),   # redelivered, revised, late
        bar("A.NS", D(2024, 1, 3), float("nan"), 3, TS(2024, 1, 3, 20)),
        bar("A.NS", D(2024, 1, 4), -1.0, 4, TS(2024, 1, 4, 20)),
        bar("A.NS", D(2024, 1, 5), 9.0, 5, TS(2024, 1, 5, 20), open=float("nan")),
        bar("A.NS", D(2024, 1, 5), 9.0, 6, TS(2024, 1, 6, 20), open=float("nan")),   # same content
    ]
    r = bars_src.validate_bars(spark.createDataFrame(rows, DAILY_BARS)).first()
    assert (r.raw_rows, r.repeated_rows, r.bar_days, r.redelivered_days, r.revised_days, r.late_rows,
            r.bad_close_days) == (7, 1, 4, 2, 1, 1, 2)
    assert (r.first_date, r.last_date) == (D(2024, 1, 2), D(2024, 1, 5))


def test_upsert_any_order_and_grouping_equals_scan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    expected = bars_src.scan_bars(raw)
    table = bars_src.CurrentBarsTable(spark, store.fresh_dir(spark, "test_upsert"))
    # newest deliveries first, in three groups, then everything again
    for part in (F.col("batch_id") % 3 == 2, F.col("batch_id") % 3 == 0, F.col("batch_id") % 3 == 1):
        table.merge(raw.where(part))
    assert table.merge(raw) is False
    got = table.rows()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert table.merged_batches().distinct().count() == raw.select("batch_id").distinct().count()


@pytest.mark.parametrize("stop", ["rows", "batches", "_apply"])
def test_a_merge_stopped_at_any_step_ends_like_an_undisturbed_one(spark, monkeypatch, stop):
    path = store.fresh_dir(spark, "test_recover")
    first = spark.createDataFrame([bar("A.NS", D(2024, 1, 2), 10.0, 1, TS(2024, 1, 2))], DAILY_BARS)
    newer = spark.createDataFrame([bar("A.NS", D(2024, 1, 2), 12.0, 2, TS(2024, 1, 3))], DAILY_BARS)
    bars_src.CurrentBarsTable(spark, path).merge(first)

    class Stopped(Exception):
        pass

    def stopping(*args, **kw):
        raise Stopped

    with monkeypatch.context() as m:
        if stop == "_apply":  # everything is written aside, nothing applied
            m.setattr(bars_src.CurrentBarsTable, "_apply", stopping)
        else:
            write = DataFrameWriter.parquet
            m.setattr(DataFrameWriter, "parquet", lambda self, to, *a, **k: stopping() if to.endswith(f"/{stop}") and "/merges/" in to else write(self, to, *a, **k))
        with pytest.raises(Stopped):
            bars_src.CurrentBarsTable(spark, path).merge(newer)
    table = bars_src.CurrentBarsTable(spark, path)
    table.merge(newer)
    assert [r.close for r in table.rows().collect()] == [12.0]
    assert table.merge(first.unionAll(newer)) is False


def test_the_late_part_of_a_batch_is_merged(spark):
    table = bars_src.CurrentBarsTable(spark, store.fresh_dir(spark, "test_parts"))
    rows = [bar(t, D(2024, 1, 2), 10.0, 1, TS(2024, 1, 2)) for t in ("A.NS", "B.NS")]
    table.merge(spark.createDataFrame(rows[:1], DAILY_BARS))
    table.merge(spark.createDataFrame(rows, DAILY_BARS))
    assert sorted(r.ticker for r in table.rows().collect()) == ["A.NS", "B.NS"]


def test_partitioned_round_trip_keeps_odd_tickers(spark):
    rows = [bar(t, D(2024, 1, 2), 1.0, 1, TS(2024, 1, 2)) for t in ("A&B.NS", "1X-Y.NS", "123.NS", "M.M.NS")]
    df = spark.createDataFrame(rows, DAILY_BARS)
    path = store.fresh_dir(spark, "test_by_ticker")
    bars_src.write_by_ticker(df, path)
    back = bars_src.read_by_ticker(spark, path, DAILY_BARS)
    assert back.schema == df.schema
    assert sorted(r.ticker for r in back.collect()) == sorted(r[0] for r in rows)
    only = bars_src.read_by_ticker(spark, path, DAILY_BARS, ["123.NS"])
    assert [r.ticker for r in only.collect()] == ["123.NS"]


def test_parse_fundamentals_picks_latest_and_cleans(spark):
    # Payloads are made up for the test.
    old = json.dumps({"trailingEps": 1.0})
    new = json.dumps({"sharesOutstanding": "6e7", "trailingEps": " 2.5 ", "bookValue": "n/a", "beta": "NaN",
                      "totalEquity": "Infinity", "auditRisk": 5, "lastSplitDate": 1657065600,
                      "lastSplitFactor": "2:1", "financialCurrency": "INR", "marketCap": None})
    rows = [("A.NS", TS(2024, 1, 1), old), ("A.NS", TS(2024, 2, 1), new), ("A.NS", TS(2024, 2, 1), new),
            ("B.NS", TS(2024, 1, 1), "{}"), ("C.NS", TS(2024, 1, 1), "not json")]
    out = {r.ticker: r for r in fund_src.parse_fundamentals(spark.createDataFrame(rows, INFO_SNAPSHOTS)).collect()}
    a = out["A.NS"]
    assert (a.shares_outstanding, a.trailing_eps, a.book_value, a.vendor_beta, a.total_equity) == (6e7, 2.5, None, None, None)
    assert (a.audit_risk, a.last_split_date, a.last_split_factor, a.financial_currency) == (5.0, 1657065600, "2:1", "INR")
    assert a.snapshot_market_cap is None
    assert all(out["B.NS"][c] is None for c in fund_src.COLUMNS)
    assert all(out["C.NS"][c] is None for c in fund_src.COLUMNS)
    assert list(out["A.NS"].asDict()) == fund_src.SCHEMA.fieldNames()


def test_schema_check_rejects_missing_columns(spark):
    from tickerscope.sources.tables import check_schema

    with pytest.raises(ValueError, match="lacks columns"):
        check_schema(spark.createDataFrame([(1,)], "line_no bigint"), "symbols")


def test_validate_bars_repeats_no_row_for_what_it_counts(spark):
    rows = [bar("A", D(2024, 1, 1), 5.0, 1, TS(2024, 1, 1)), bar("A", D(2024, 1, 1), 5.0, 2, TS(2024, 1, 2), volume=7),
            bar("A", D(2024, 1, 2), float("nan"), 1, TS(2024, 1, 9)), bar("A", D(2024, 1, 2), float("nan"), 1, TS(2024, 1, 9))]
    report = bars_src.validate_bars(spark.createDataFrame(rows, DAILY_BARS))
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    r = report.first()
    assert (r.raw_rows, r.repeated_rows, r.bar_days, r.redelivered_days, r.revised_days, r.late_rows, r.bad_close_days) == (4, 1, 2, 1, 1, 2, 1)


def test_first_merge_picks_the_versions_once(spark, monkeypatch):
    pick, calls = bars_src.latest_versions, []
    monkeypatch.setattr(bars_src, "latest_versions", lambda rows: calls.append(1) or pick(rows))
    table = bars_src.CurrentBarsTable(spark, store.fresh_dir(spark, "test_first"))
    rows = [bar("A", D(2024, 1, 1), 5.0, 1, TS(2024, 1, 1)), bar("A", D(2024, 1, 1), 6.0, 2, TS(2024, 1, 2))]
    assert table.merge(spark.createDataFrame(rows, DAILY_BARS)) and len(calls) == 1
    assert [r.close for r in table.rows().collect()] == [6.0]


def test_picking_current_bars_sorts_them_once(spark):
    rows = [bar("A", D(2024, 1, 1), 5.0, 1, TS(2024, 1, 1)), bar("A", D(2024, 1, 1), 6.0, 2, TS(2024, 1, 2))]
    current = bars_src.scan_bars(spark.createDataFrame(rows, DAILY_BARS).repartition(2))
    assert [r.close for r in current.collect()] == [6.0]
    assert current._jdf.queryExecution().sparkPlan().toString().count("WindowGroupLimit") == 0
