"""Streaming jobs: restarts, late files and older snapshots arriving after newer ones."""

import datetime as dt
import json
import os
import random
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tickerscope.sources import bars as bars_src
from tickerscope.operators.valuation import band_changes, valuation_ratios
from tickerscope.sources import fundamentals as fund_src
from tickerscope.sources.tables import INFO_SNAPSHOTS
from tickerscope.streaming import jobs


def _land(df, folder, parts, key):
    """Write ``df`` as several delivery files into a landing folder, one per group of ``key``."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_stream_upsert_survives_restart_and_late_files(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    base = os.path.join(landing, "daily_bars.parquet")
    newest_first = raw.where(F.col("loaded_at") >= F.lit("2025-01-01"))
    _land(newest_first, base, 3, "batch_id")
    table_dir = tempfile.mkdtemp(prefix="stream-table-")
    first = jobs.stream_upsert_bars(spark, landing, table_dir, files_per_batch=1).count()
    assert first == bars_src.scan_bars(newest_first).count()
    _land(raw.where(F.col("loaded_at") < F.lit("2025-01-01")), base, 2, "batch_id")  # older, late deliveries
    _land(newest_first.limit(50), base, 1, "batch_id")  # a delivery landed twice
    got = jobs.stream_upsert_bars(spark, landing, table_dir, files_per_batch=2)
    want = bars_src.scan_bars(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_features_and_monthly_follow_restatements(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(raw, os.path.join(landing, "daily_bars.parquet"), 3, "batch_id")
    feats = jobs.stream_daily_features(spark, landing, tempfile.mkdtemp(prefix="feat-"), files_per_batch=1)
    want = jobs.features_of(bars_src.scan_bars(raw))
    assert feats.exceptAll(want).count() == 0 and want.exceptAll(feats).count() == 0


def _months_written(folder):
    """(month, bucket) folders with the names of their files."""
    return {str(p.relative_to(folder)): sorted(f.name for f in p.glob("*.parquet")) for p in Path(folder).glob("month=*/bucket=*")}


def test_a_new_day_leaves_earlier_months_alone(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    last_day = raw.agg(F.max("date")).first()[0]
    landing = tempfile.mkdtemp(prefix="landing-")
    base = os.path.join(landing, "daily_bars.parquet")
    raw.where(F.col("date") < last_day).coalesce(1).write.mode("append").parquet(base)
    tables = {name: tempfile.mkdtemp(prefix="daily-") for name in ("features", "monthly")}
    run = {"features": jobs.stream_daily_features, "monthly": jobs.stream_period_last}
    for name, table in tables.items():
        run[name](spark, landing, table)
    before = {name: [_months_written(f"{t}/bars/rows"), _months_written(f"{t}/{name}")] for name, t in tables.items()}
    raw.where(F.col("date") == last_day).coalesce(1).write.mode("append").parquet(base)
    current = bars_src.scan_bars(raw)
    want = {"features": jobs.features_of(current), "monthly": jobs.resample_last(current, "M", jobs.PERIOD_COLUMNS)}
    for name, table in tables.items():
        got = run[name](spark, landing, table)
        assert got.exceptAll(want[name]).count() == 0 and want[name].exceptAll(got).count() == 0
        for old, folder in zip(before[name], ("bars/rows", name)):
            new = _months_written(f"{table}/{folder}")
            changed = {part.split("/")[0] for part in old.keys() | new.keys() if old.get(part) != new.get(part)}
            assert changed == {f"month={last_day.replace(day=1)}"} and len({p.split("/")[0] for p in old}) > 12


def test_features_after_long_gaps_in_closes(spark):
    """Closes are missing for longer than the frames reach back, also right before the changed day."""
    rng = random.Random(5)
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(i), None if 100 < i < 350 or rng.random() < 0.1 else rng.uniform(5, 9)) for i in range(700)]
    rows += [("B", dt.date(2021, 1, 1) + dt.timedelta(i), 3.0 + i % 7) for i in range(30)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    for day in (0, 120, 330, 360, 560, 699):
        since = dt.date(2020, 1, 1) + dt.timedelta(day)
        changed = spark.createDataFrame([("A", since), ("B", dt.date(2021, 1, 29))], "ticker string, since date")
        got = jobs.features_since(bars, changed)
        want = jobs.features_of(bars).join(changed, "ticker").where("date >= since").drop("since")
        assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_fundamentals_keeps_newest(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(landing, "info_snapshots.parquet")
    # Made-up vendor records.
    newer = [("A.NS", dt.datetime(2024, 5, 1), json.dumps({"trailingEps": 2.0}))]
    older = [("A.NS", dt.datetime(2024, 1, 1), json.dumps({"trailingEps": 1.0})),
             ("B.NS", dt.datetime(2024, 1, 1), json.dumps({"bookValue": "3"}))]
    spark.createDataFrame(newer, INFO_SNAPSHOTS).write.mode("append").parquet(folder)
    table = tempfile.mkdtemp(prefix="snap-")
    jobs.stream_latest_fundamentals(spark, landing, table)
    spark.createDataFrame(older, INFO_SNAPSHOTS).write.mode("append").parquet(folder)
    got = {r.ticker: r for r in jobs.stream_latest_fundamentals(spark, landing, table).collect()}
    assert got["A.NS"].trailing_eps == 2.0 and got["B.NS"].book_value == 3.0
    assert list(got["A.NS"].asDict()) == fund_src.SCHEMA.fieldNames()


def test_band_changes_alternate_and_skip_unknown_days(spark):
    caps = [499.0, 500.0, None, 1000.0, -1.0, 1000.1, 700.0]
    rows = [("A.NS", dt.date(2024, 1, i + 1), c and c * 1e7) for i, c in enumerate(caps)]
    rows += [("B.NS", dt.date(2024, 1, 1), 6e9), ("C.NS", dt.date(2024, 1, 1), 2e10), ("C.NS", dt.date(2024, 1, 2), None)]
    got = band_changes(spark.createDataFrame(rows, "ticker string, date date, market_cap double"), 500, 1000)
    assert [(r.ticker, r.date.day, r.event) for r in got.orderBy("ticker", "date").collect()] == [
        ("A.NS", 2, "entered"), ("A.NS", 6, "left"), ("A.NS", 7, "entered"), ("B.NS", 1, "entered")]


def test_band_change_stream_follows_late_bars_and_newer_snapshots(spark, sf001):
    landing, table = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="band-")
    bars, snapshots = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("daily_bars", "info_snapshots"))
    late = F.pmod(F.xxhash64("date"), F.lit(3)) == 0
    newest = snapshots.groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at"))
    for first in (True, False):
        bars.where(~late if first else late).coalesce(1).write.mode("append").parquet(f"{landing}/daily_bars.parquet")
        snapshots.join(newest, ["ticker", "fetched_at"], "left_anti" if first else "left_semi").select(*snapshots.columns).coalesce(1).write.mode(
            "append").parquet(f"{landing}/info_snapshots.parquet")
        got = jobs.stream_band_changes(spark, landing, table)
    current = valuation_ratios(bars_src.scan_bars(bars), fund_src.parse_fundamentals(snapshots))
    want = band_changes(current, 500, 1000)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_first_features_are_written_once(spark, sf001, monkeypatch):
    new, labels = jobs.store.fresh_dir, []
    monkeypatch.setattr(jobs.store, "fresh_dir", lambda session, label: labels.append(label) or new(session, label))
    assert jobs.stream_daily_features(spark, sf001).count() > 0
    assert "stream-features" not in labels
