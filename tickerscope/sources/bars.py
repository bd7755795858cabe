"""Daily bars: current versions, dirtiness report, per-ticker store and upserts.

Vendors deliver bars in batches; a (ticker, date) can arrive in several
deliveries and later ones may restate it. The *current* version of a bar is the
one with the latest ``loaded_at``, ties going to the larger ``batch_id``.

Picking it orders the deliveries of each (ticker, date) and keeps the row that has
none before it. Most days are delivered once, so trimming the input splits before
the shuffle, as Spark does for a filter on ``row_number``, would sort all bars a
second time to drop few of them. The shuffle key (ticker, date) spreads even a hot
ticker over many tasks: a window partition holds the deliveries of one ticker and
day. (A grouped ``max`` over a struct would do the same but falls back to sort-based
aggregation without code generation.)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.functions.columns import finite
from tickerscope.sources import store
from tickerscope.sources.tables import DAILY_BARS

BAR_COLUMNS = [f.name for f in DAILY_BARS.fields]
VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume", "earnings", "revenue", "avg_earnings_growth"]
_BATCHES = "batch_id bigint, rows bigint, content string"
DOUBLE_COLUMNS = [f.name for f in DAILY_BARS.fields if f.dataType.typeName() == "double"]


def _restrict(bars: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    if tickers is not None:
        if isinstance(tickers, DataFrame):
            bars = bars.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
        else:
            bars = bars.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        bars = bars.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        bars = bars.where(F.col("date") < F.lit(end).cast("date"))
    return bars


def latest_versions(bars: DataFrame) -> DataFrame:
    """One row per (ticker, date): the latest delivered version, NaN and inf as NULL.

    Rows equal in (ticker, date, batch_id) are copies, so any one of the rows
    ranked first stands for the day.
    """
    w = Window.partitionBy("ticker", "date").orderBy(F.col("loaded_at").desc(), F.col("batch_id").desc())
    best = bars.withColumn("_newer", F.lag(F.lit(1)).over(w)).where(F.col("_newer").isNull())
    return best.select(*[finite(F.col(c)).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in BAR_COLUMNS])


def scan_bars(raw: DataFrame, tickers: Iterable[str] | DataFrame | None = None, start=None, end=None) -> DataFrame:
    """Current bars of chosen tickers in ``[start, end)`` from all landed deliveries.

    Ticker and date filters are applied before the dedupe, so they reach the
    Parquet scan as pushed filters.
    """
    return latest_versions(_restrict(raw, tickers, start, end))


def validate_bars(raw: DataFrame) -> DataFrame:
    """Per ticker, how dirty its landed bars are.

    Three grouped passes over one exchange by ticker and day: equal rows are counted as
    one, then summed up per day -- bounded by the deliveries of one day -- and the day
    summaries per ticker. Whether a day has several batches or versions shows in the
    smallest and largest values, so no row is repeated for each thing that is counted.
    """
    late = F.unix_micros(F.col("loaded_at")) > (F.unix_date(F.col("date")) + 3).cast("long") * 86_400_000_000
    close_now = F.max(F.struct("loaded_at", "batch_id", "close"))
    revised = F.lit(False)
    for v in VALUE_COLUMNS:
        differ = F.coalesce(F.min(v) != F.max(v), F.lit(False))
        revised = revised | differ | ((F.count(v) > 0) & (F.count(v) < F.count(F.lit(1))))
    rows = raw.repartition("ticker", "date").groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    days = rows.groupBy("ticker", "date").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.min("batch_id") != F.max("batch_id"), F.lit(False)).alias("redelivered"),
        revised.alias("revised"),
        F.sum(late.cast("int") * F.col("rows")).alias("late"),
        close_now.alias("now"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    c = finite(F.col("now.close"))
    bad = c.isNull() | (c <= 0)
    return days.groupBy("ticker").agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).cast("bigint").alias("bar_days"),
        F.count_if("redelivered").cast("bigint").alias("redelivered_days"),
        F.count_if("revised").cast("bigint").alias("revised_days"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.count_if(bad).cast("bigint").alias("bad_close_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


# ---------------------------------------------------------------------------
# Datasets partitioned by ticker


def write_by_ticker(df: DataFrame, path: str, replace_tickers: bool = True) -> None:
    """Store rows as a dataset partitioned by ticker.

    With ``replace_tickers`` only the partitions of tickers present in ``df`` are
    replaced (dynamic partition overwrite); other tickers stay as they are, so a
    rerun replaces a ticker's rows and never duplicates them.
    """
    writer = df.repartition("ticker").write.partitionBy("ticker")
    if replace_tickers:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def read_by_ticker(spark: SparkSession, path: str, schema, tickers: Iterable[str] | None = None) -> DataFrame:
    """Read a ticker-partitioned dataset back with the given schema.

    The explicit schema keeps ``ticker`` a string (no type inference from folder
    names) and the ticker filter prunes partitions before any file is opened.
    """
    df = spark.read.schema(schema).parquet(path)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return df.select(*schema.fieldNames())


def stored_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Distinct tickers already present in a ticker-partitioned dataset."""
    if not store.exists(spark, path):
        return spark.createDataFrame([], "ticker string")
    return spark.read.schema("ticker string").parquet(path).distinct()


# ---------------------------------------------------------------------------
# Tables split by month and ticker bucket

# Part of the layout: tables written with another number cannot be read with this one.
TICKER_BUCKETS = 8
PARTITION = ["month", "bucket"]


def with_partition(rows: DataFrame, date: str = "date") -> DataFrame:
    """``rows`` with the month and the ticker bucket that they are stored under."""
    return rows.withColumn("month", F.trunc(date, "month")).withColumn("bucket", F.pmod(F.xxhash64("ticker"), F.lit(TICKER_BUCKETS)).cast("int"))


def read_by_month(spark: SparkSession, path: str, schema, parts: DataFrame | None = None, first_month=None) -> DataFrame:
    """Rows of a table split by month and bucket, with these columns; of some partitions if ``parts`` (month, bucket) lists them.

    There are no more partitions than buckets times calendar months, so their months are
    read to the driver and the other months are never opened.
    """
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.DateType()), T.StructField("bucket", T.IntegerType())])).parquet(path)
    if parts is not None:
        months = [r[0] for r in parts.select("month").distinct().collect()]
        df = df.where(F.col("month").isin(months)).join(F.broadcast(parts), PARTITION, "left_semi")
    if first_month is not None:
        df = df.where(F.col("month") >= F.lit(first_month))
    return df.select(*schema.fieldNames())


def write_by_month(rows: DataFrame, path: str, date: str = "date") -> None:
    """Replace just the partitions that ``rows`` fall into; large ones are written by several tasks."""
    placed = with_partition(rows, date).hint("rebalance", *PARTITION)
    placed.write.partitionBy(*PARTITION).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


# ---------------------------------------------------------------------------
# Current-bars table maintained by upserts


class CurrentBarsTable:
    """A current-bars table kept up to date by merging deliveries.

    Layout under ``path``: ``rows/`` (one row per (ticker, date), split by month and
    ticker bucket), ``merged_batches/`` (what was merged of each batch: its row count and a
    content hash) and, while a merge is applied, ``merges/<name>/`` with a complete copy
    of the new rows.

    Merging keeps the version with the latest (loaded_at, batch_id); that rule is
    associative, commutative and idempotent, so deliveries may be merged in any
    order or grouping and merging one again changes nothing. A merge reads and rewrites
    only the partitions that its bars fall into, so a day's delivery costs a month of
    rows, not the history. It first writes the merged partitions aside, with the list of
    batches last, then replaces them. A merge that stopped before its list was complete
    counts for nothing; one that stopped later is finished by :meth:`recover`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_path = f"{self.path}/rows"
        self.batches_path = f"{self.path}/merged_batches"
        self.merges_path = f"{self.path}/merges"

    def rows(self) -> DataFrame:
        if not store.exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], DAILY_BARS)
        return read_by_month(self.spark, self.rows_path, DAILY_BARS)

    def merged_batches(self) -> DataFrame:
        """(batch_id, rows, content) of everything merged so far; a batch that landed in parts has several rows."""
        if not store.exists(self.spark, self.batches_path):
            return self.spark.createDataFrame([], _BATCHES)
        return self.spark.read.schema(_BATCHES).parquet(self.batches_path)

    def recover(self) -> None:
        """Finish merges that stopped after their copy was complete."""
        for name in store.children(self.spark, self.merges_path):
            merge = f"{self.merges_path}/{name}"
            if store.exists(self.spark, f"{merge}/batches/_SUCCESS") and not store.exists(self.spark, f"{merge}/done/_SUCCESS"):
                self._apply(merge)

    def _apply(self, merge: str) -> None:
        staged = self.spark.read.schema(DAILY_BARS).parquet(f"{merge}/rows")
        write_by_month(staged, self.rows_path)
        batches = self.spark.read.schema(_BATCHES).parquet(f"{merge}/batches")
        batches.write.mode("append").parquet(self.batches_path)
        batches.limit(0).write.mode("overwrite").parquet(f"{merge}/done")

    def merge(self, deliveries: DataFrame, skip_merged: bool = True) -> bool:
        """Merge delivered bar rows; returns False when nothing was pending.

        With ``skip_merged`` batches that were merged with just these rows are skipped,
        which makes reruns over the full delivery log cheap. A batch of which more rows
        have landed since is merged again.
        """
        self.recover()
        pending = deliveries.select(*BAR_COLUMNS)
        content = F.sum(F.xxhash64(*BAR_COLUMNS).cast("decimal(38,0)")).cast("string")
        batches = pending.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), content.alias("content"))
        if skip_merged and store.exists(self.spark, self.batches_path):
            batches = batches.join(self.merged_batches(), ["batch_id", "rows", "content"], "left_anti")
            pending = pending.join(batches, "batch_id", "left_semi")
        elif skip_merged:
            pending = pending.where(F.col("batch_id").isNotNull())
        merge = f"{self.merges_path}/{uuid.uuid4().hex[:12]}"
        stored = store.exists(self.spark, self.rows_path)
        # Without stored rows the delivered ones are the merged ones already.
        fresh = store.materialize(latest_versions(pending), f"{merge}/{'fresh' if stored else 'rows'}")
        if fresh.isEmpty():
            store.remove_own(self.spark, merge)
            return False
        if stored:
            touched = with_partition(fresh).select(*PARTITION).distinct()
            fresh = fresh.unionByName(read_by_month(self.spark, self.rows_path, DAILY_BARS, touched))
            latest_versions(fresh).write.parquet(f"{merge}/rows")
        batches.write.parquet(f"{merge}/batches")
        self._apply(merge)
        store.remove_own(self.spark, merge)
        return True
