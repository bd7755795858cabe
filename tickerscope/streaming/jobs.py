"""Streaming ingestion of bars and vendor snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tickerscope.config import DEFAULT, Settings
from tickerscope.operators import timeseries as ts
from tickerscope.operators import valuation
from tickerscope.operators.resample import resample_last
from tickerscope.sources import bars as bars_src
from tickerscope.sources import fundamentals as fund_src
from tickerscope.sources import store
from tickerscope.sources.tables import DAILY_BARS, INFO_SNAPSHOTS, table_path

FEATURE_SCHEMA = "ticker string, date date, close double, returns double, volatility double, ma_50 double, ma_200 double"
PERIOD_SCHEMA = ("ticker string, period date, last_date date, close double, volume bigint, earnings double, "
                 "revenue double, avg_earnings_growth double")
PERIOD_COLUMNS = ["close", "volume", "earnings", "revenue", "avg_earnings_growth"]


def landed_stream(spark: SparkSession, base_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one landed table: a folder of files, or one file among others in ``base_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_dir, name)
    if store.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(base_dir)


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def features_of(rows: DataFrame) -> DataFrame:
    """Returns, volatility and moving averages of current bars, per ticker by date."""
    df = ts.with_carried_change(rows.select("ticker", "date", "close"), "close", "returns")
    df = ts.with_moving_averages(ts.with_rolling_std(df, "returns", "volatility", 20), "close", (50, 200))
    return df.select("ticker", "date", "close", "returns", "volatility", "ma_50", "ma_200")


# Rows before a changed day that its features read: 199 for the longest average, and one that carries the last close.
CONTEXT_ROWS = 200


def features_since(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """:func:`features_of` the rows from each ticker's day ``since`` on; ``changed`` lists the tickers (ticker, since).

    Of the earlier rows only the last ``CONTEXT_ROWS`` go through the windows. The first of
    them lies outside every average, so it can hold the last close known until then.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    older = F.count_if(F.col("date") < F.col("since")).over(Window.partitionBy("ticker"))
    rows = rows.select("ticker", "date", "close").join(changed, "ticker").select(
        "*", (F.row_number().over(w) - older + CONTEXT_ROWS).alias("_place"),
        F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_carried"))
    close = F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col("close"))
    near = rows.where("_place >= 1").select("ticker", "date", close.alias("close"))
    return features_of(near).join(changed, "ticker").where("date >= since").drop("since")


class StreamingBars:
    """Current bars and tables derived from them, kept up to date from a bar stream.

    ``table_dir`` holds the current-bars table (``bars/``), the rolling features
    (``features/``) and the monthly resample (``monthly/``), all split by month and
    ticker bucket. A micro-batch replaces the features of its tickers from their earliest
    changed day on, because a late or restated bar changes later rows whose frames
    include it, and the monthly rows of the months it touches. Earlier months stay as they are.
    """

    def __init__(self, spark: SparkSession, table_dir: str, features: bool = False, monthly: bool = False):
        self.spark = spark
        self.dir = table_dir.rstrip("/")
        self.table = bars_src.CurrentBarsTable(spark, f"{self.dir}/bars")
        self.features = features
        self.monthly = monthly

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        if not self.table.merge(batch, skip_merged=False):
            return
        if self.features:
            changed = batch.groupBy("ticker").agg(F.min("date").alias("since"))
            fresh = features_since(self.table.rows(), changed)
            self._replace("features", FEATURE_SCHEMA, fresh, changed, F.col("date") >= F.col("since"), "date")
        if self.monthly:
            months = batch.select("ticker", F.trunc("date", "month").alias("since")).distinct()
            parts = bars_src.with_partition(months, "since").select(*bars_src.PARTITION).distinct()
            rows = bars_src.read_by_month(self.spark, self.table.rows_path, DAILY_BARS, parts)
            fresh = resample_last(rows, "M", PERIOD_COLUMNS).join(months.withColumnRenamed("since", "period"), ["ticker", "period"], "left_semi")
            self._replace("monthly", PERIOD_SCHEMA, fresh, months, F.col("period") == F.col("since"), "period")

    def _replace(self, what: str, schema: str, fresh: DataFrame, changed: DataFrame, outdated: Column, date: str) -> None:
        """Put ``fresh`` in the place of the stored rows that ``changed`` (ticker, since) makes ``outdated``."""
        path, schema = f"{self.dir}/{what}", _parse_datatype_string(schema)
        fresh = fresh.select(*schema.fieldNames())
        if store.exists(self.spark, path):
            fresh = store.materialize(fresh, store.fresh_dir(self.spark, f"stream-{what}"))
            parts = bars_src.with_partition(fresh, date).select(*bars_src.PARTITION).distinct()
            stored = bars_src.read_by_month(self.spark, path, schema, parts).alias("s")
            kept = stored.join(changed.alias("c"), (F.col("s.ticker") == F.col("c.ticker")) & outdated, "left_anti")
            # Spark cannot overwrite what it reads, so the partitions are put together aside.
            fresh = store.materialize(fresh.unionByName(kept), store.fresh_dir(self.spark, f"stream-{what}"))
        bars_src.write_by_month(fresh, path, date)

    def run(self, stream: DataFrame) -> None:
        _run(stream, self.apply, f"{self.dir}/_checkpoint")

    def read(self, what: str, schema: str) -> DataFrame:
        path = f"{self.dir}/{what}"
        if not store.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return bars_src.read_by_month(self.spark, path, _parse_datatype_string(schema))


class LatestSnapshots:
    """Each ticker's latest raw snapshot, kept from a snapshot stream.

    The table holds one row per ticker (bounded by the universe) and is written as a
    new version per micro-batch. The latest version that was written to its end is the
    current one, so a stop at any point leaves a complete table.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.dir = table_dir.rstrip("/")
        self.versions = f"{self.dir}/versions"

    def _complete(self) -> list[str]:
        """Names of the complete versions, oldest first."""
        return [n for n in store.children(self.spark, self.versions) if store.exists(self.spark, f"{self.versions}/{n}/_SUCCESS")]

    def rows(self) -> DataFrame:
        names = self._complete()
        if not names:
            return self.spark.createDataFrame([], INFO_SNAPSHOTS)
        return self.spark.read.schema(INFO_SNAPSHOTS).parquet(f"{self.versions}/{names[-1]}")

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        names = self._complete()
        merged = fund_src.latest_snapshots(self.rows().unionByName(batch.select(*INFO_SNAPSHOTS.fieldNames())))
        number = int(names[-1].split("-")[0]) + 1 if names else 0
        merged.write.parquet(f"{self.versions}/{number:012d}-{uuid.uuid4().hex[:8]}")

    def run(self, stream: DataFrame) -> None:
        _run(stream, self.apply, f"{self.dir}/_checkpoint")


# ---------------------------------------------------------------------------
# Jobs


def stream_upsert_bars(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Keep the current-bars table up to date from the stream of landed bar deliveries."""
    job = StreamingBars(spark, table_dir or store.fresh_dir(spark, "stream_bars"))
    job.run(landed_stream(spark, base_dir, "daily_bars", DAILY_BARS, files_per_batch))
    return job.table.rows()


def stream_daily_features(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Rolling returns, volatility and moving averages kept current as bars arrive."""
    job = StreamingBars(spark, table_dir or store.fresh_dir(spark, "stream_features"), features=True)
    job.run(landed_stream(spark, base_dir, "daily_bars", DAILY_BARS, files_per_batch))
    return job.read("features", FEATURE_SCHEMA)


def stream_period_last(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Each ticker's last known values per calendar month, updated as bars arrive."""
    job = StreamingBars(spark, table_dir or store.fresh_dir(spark, "stream_monthly"), monthly=True)
    job.run(landed_stream(spark, base_dir, "daily_bars", DAILY_BARS, files_per_batch))
    return job.read("monthly", PERIOD_SCHEMA)


def stream_latest_fundamentals(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Each ticker's latest parsed vendor record, kept as snapshots arrive."""
    job = LatestSnapshots(spark, table_dir or store.fresh_dir(spark, "stream_snapshots"))
    job.run(landed_stream(spark, base_dir, "info_snapshots", INFO_SNAPSHOTS, files_per_batch))
    return fund_src.parse_payload(job.rows())


def stream_band_changes(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                        files_per_batch: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The days on which a stock enters or leaves the market-cap band, kept right as bars and snapshots arrive.

    The events follow from the two streamed tables, so a restated bar or a newer snapshot
    corrects or withdraws them, and a restart neither loses nor doubles any.
    """
    root = table_dir or store.fresh_dir(spark, "stream_band")
    bars = stream_upsert_bars(spark, base_dir, f"{root}/current", files_per_batch)
    fundamentals = stream_latest_fundamentals(spark, base_dir, f"{root}/snapshots", files_per_batch)
    return valuation.band_changes(valuation.valuation_ratios(bars, fundamentals), settings.band_min, settings.band_max)
