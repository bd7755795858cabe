"""Results follow the current inputs, and fixes for odd input stay fixed."""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerscope.config import Settings
from tickerscope.operators import cleaning
from tickerscope.plans import prepare
from tickerscope.plans.stages import forget_stages
from tickerscope.sources import store
from tickerscope.sources.bars import validate_bars
from tickerscope.sources.fundamentals import parse_fundamentals
from tickerscope.sources.tables import DAILY_BARS, INFO_SNAPSHOTS, SYMBOLS
from tickerscope.sources.universe import load_universe


@pytest.fixture
def landed(sf001, tmp_path):
    """A folder with links to the input tables, any of which a test may replace."""
    for table in Path(sf001).iterdir():
        (tmp_path / table.name).symlink_to(table)
    return tmp_path


def _replace(landed, name, rows):
    (landed / f"{name}.parquet").unlink()
    rows.write.parquet(str(landed / f"{name}.parquet"))


def test_new_deliveries_change_the_refreshed_panel(spark, sf001, landed):
    base, root = str(landed), store.fresh_dir(spark, "test_refresh")
    panels, settings = prepare.PanelStore(spark, root), Settings(band_min=0, band_max=1e9)
    first = panels.refresh(base, settings)
    assert panels.refresh(base, settings).inputFiles() == first.inputFiles()
    few = panels.refresh(base, Settings(band_min=0, band_max=1e9, universe_size=3))
    assert few.select("ticker").distinct().count() <= 3 < first.select("ticker").distinct().count()

    bars = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    ticker = first.select("ticker").first()[0]
    restated = bars.where(F.col("ticker") == ticker).withColumn("close", F.lit(123.0)).withColumn(
        "batch_id", F.lit(10 ** 6).cast("long")).withColumn("loaded_at", F.lit(dt.datetime(2030, 1, 1)))
    _replace(landed, "daily_bars", bars.unionByName(restated))
    closes = panels.refresh(base, settings).where(F.col("ticker") == ticker).select("close").distinct().collect()
    assert [r[0] for r in closes] == [123.0]


def test_every_input_table_changes_the_refreshed_panel(spark, sf001, landed):
    base, settings = str(landed), Settings(band_min=0, band_max=1e9)
    panels = prepare.PanelStore(spark, store.fresh_dir(spark, "test_refresh"))
    panels.refresh(base, settings)
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    changes = {
        "info_snapshots": read("info_snapshots").withColumn("payload", F.regexp_replace("payload", '"bookValue"', '"bookValue": 1234.5, "old"')),
        "index_bars": read("index_bars").withColumn("close", F.col("close") * F.dayofmonth("date")),
        "symbols": read("symbols").where("line_no % 2 = 0"),
    }
    for name, rows in changes.items():
        _replace(landed, name, rows)
        found = panels.refresh(base, settings)
        assert panels.refresh(base, settings).inputFiles() == found.inputFiles()
        forget_stages()
        afresh = prepare.PanelStore(spark, store.fresh_dir(spark, "test_afresh")).prepare(base, settings)
        assert found.columns == afresh.columns and found.exceptAll(afresh).isEmpty() and afresh.exceptAll(found).isEmpty()
        assert panels.refresh(base, settings).inputFiles() == found.inputFiles()


def test_median_over_many_decades(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FINAL_ROW_LIMIT", 5)
    values = [10.0 ** (k / 4 - 290) for k in range(2301)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert cleaning.exact_medians(df, ["v"])["v"] == np.median(values)


def test_odd_text_and_bars(spark):
    symbols = spark.createDataFrame([(1, "abc\t", None, None, None), (2, "ABC", None, None, None)], SYMBOLS)
    assert [r["symbol"] for r in load_universe(symbols).collect()] == ["ABC"]
    now = dt.datetime(2024, 1, 1)
    payloads = {"A": '{"financialCurrency": " INR ", "bookValue": " 2.5 "}', "B": '{"bookValue": 3} and more'}
    got = {r["ticker"]: r for r in parse_fundamentals(spark.createDataFrame([(t, now, p) for t, p in payloads.items()], INFO_SNAPSHOTS)).collect()}
    assert (got["A"]["financial_currency"], got["A"]["book_value"], got["B"]["book_value"]) == (" INR ", 2.5, None)
    row = dict.fromkeys(DAILY_BARS.fieldNames()) | {"ticker": "A", "date": dt.date(2024, 1, 2), "batch_id": 1, "close": float("inf")}
    row["loaded_at"] = dt.datetime(2024, 1, 5, 0, 0, 0, 500_000)
    report = validate_bars(spark.createDataFrame([tuple(row.values())], DAILY_BARS)).first()
    assert (report["bad_close_days"], report["late_rows"]) == (1, 1)
