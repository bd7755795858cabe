"""The preparation job: the daily table and the ticker-by-period panel.

Order matters and is part of the result: rolling features come first, rows
without revenue are then dropped (only for tickers that report revenue at all),
trend and moving averages follow on the remaining rows, all-empty columns are
left out, medians over every ticker and date fill the gaps, and only then does
the market-cap screen run. Tickers can enter and leave the band daily.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.config import DEFAULT, Settings
from tickerscope.functions.columns import ratio
from tickerscope.operators import cleaning
from tickerscope.operators import timeseries as ts
from tickerscope.operators.resample import resample_filled, resample_last
from tickerscope.plans import enrich, ingest
from tickerscope.plans.stages import remember, stage
from tickerscope.sources import manifest as manifest_src
from tickerscope.sources import store
from tickerscope.sources.tables import read_table

FEATURE_COLUMNS = ["earnings_growth_rate", "returns", "volatility", "time_index", "revenue_trend", "ma_50", "ma_200"]
DAILY_COLUMNS = enrich.ENRICHED_COLUMNS + FEATURE_COLUMNS
# Columns made from all of a ticker's bars, with one value on all of its days.
SHARED_FEATURES = ["market_beta", "revenue_trend"]


def daily_features(enriched: DataFrame, by: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Steps 1-3: rolling features, revenue-row filter, revenue trend and moving averages.

    ``by`` are the columns that tell the series apart, each with one row per date.

    Every window operator copies the wide enriched rows it buffers, so the
    features are arranged in as few window levels as their dependencies allow,
    all over one exchange and one sort by series and date:

    1. carried earnings and closes as of this row and the one before, which give
       the earnings change and the returns, plus whether the ticker reports revenue at all;
    2. volatility from the last 20 returns;
    3. after dropping rows without revenue: position and 10-row block sums;
    4. the revenue slope and the moving averages from lagged block sums.

    The columns the windows do not read travel packed in one struct, so each
    window operator and the projections between them copy one field instead of
    some fifty.
    """
    w = Window.partitionBy(*by).orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def carried(value: str, back: int):
        return F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -back))

    read = [*by, "date", "close", "earnings", "revenue"]
    rest = [c for c in enriched.columns if c not in read]
    packed = enriched.select(*read, F.struct(*rest).alias("_rest")) if rest else enriched.select(*read)
    df = packed.select(
        "*",
        carried("earnings", 0).alias("_earn_0"),
        carried("earnings", 1).alias("_earn_1"),
        carried("close", 0).alias("_close_0"),
        carried("close", 1).alias("_close_1"),
        (F.max(F.col("revenue").isNotNull().cast("int")).over(whole) == 1).alias("_reports"),
    )
    df = df.select(
        *packed.columns,
        (ratio(F.col("_earn_0"), F.col("_earn_1")) - 1).alias("earnings_growth_rate"),
        (ratio(F.col("_close_0"), F.col("_close_1")) - 1).alias("returns"),
        "_reports",
    )
    df = ts.with_rolling_std(df, "returns", "volatility", 20, key=list(by))
    df = df.where(~F.col("_reports") | F.col("revenue").isNotNull())
    df = df.withColumn("time_index", F.when(F.col("_reports"), F.row_number().over(w) - 1).cast("bigint"))
    df = ts.with_moving_averages(df, "close", (50, 200), key=list(by), extra=[
        F.regr_slope("revenue", "time_index").over(whole).alias("revenue_trend")])
    return df.select(*[F.col(c) if c in read else F.col(f"_rest.{c}").alias(c) for c in enriched.columns],
                     *FEATURE_COLUMNS)


def _series_key(base_dir: str, settings: Settings) -> tuple:
    return (base_dir, settings.index_symbol, settings.universe_size)


def _daily_key(base_dir: str, settings: Settings) -> tuple:
    return (base_dir, settings.band_min, settings.band_max, settings.index_symbol, settings.universe_size)


def _panel_key(base_dir: str, settings: Settings) -> tuple:
    return _daily_key(base_dir, settings) + (settings.periodicity,)


def series_table(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """What differs between the days of a ticker: bars, features and price ratios; stored once per session.

    Most enriched columns have one value for each ticker. They are kept apart (see
    :func:`ticker_values`), so no job shuffles, stores or counts them once for every day.
    """
    return stage(spark, "daily_series", _series_key(base_dir, settings), lambda: enrich.with_price_ratios(
        daily_features(enrich.market_rows(spark, base_dir, settings)), ingest.fundamentals(spark, base_dir)))


def features_table(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The enriched daily rows with their features, before gaps are filled and the screen runs."""
    attributes = enrich.ticker_attributes(ingest.fundamentals(spark, base_dir))
    return series_table(spark, base_dir, settings).join(attributes, "ticker", "left").select(DAILY_COLUMNS)


def ticker_values(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per ticker of the daily rows: the columns that all its days share, gaps filled.

    A ticker counts once for each of its days, so the medians are those over the daily rows.
    """
    def build() -> DataFrame:
        shared = series_table(spark, base_dir, settings).groupBy("ticker").agg(
            F.count(F.lit(1)).alias(cleaning.COUNT), *[F.max(c).alias(c) for c in SHARED_FEATURES])
        shared = shared.join(enrich.ticker_attributes(ingest.fundamentals(spark, base_dir)), "ticker", "left")
        return cleaning.fill_gaps(store.materialize(shared, store.fresh_dir(spark, "shared"))).drop(cleaning.COUNT)

    return stage(spark, "ticker_values", _series_key(base_dir, settings), build)


def screened_rows(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The daily table without the columns of :func:`ticker_values`: gaps filled, market cap in crore and in the band."""
    def build() -> DataFrame:
        filled = cleaning.fill_gaps(series_table(spark, base_dir, settings).drop(*SHARED_FEATURES))
        return cleaning.screen_market_cap(cleaning.to_crore(filled), settings.band_min, settings.band_max)

    return stage(spark, "screened", _daily_key(base_dir, settings), build)


def _with_ticker_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    whole = rows.join(values, "ticker")
    return whole.select([c for c in ("ticker", "period", *DAILY_COLUMNS[1:]) if c in whole.columns])


def daily_table(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The daily table for these settings: the stored screened rows, each joined with its ticker's values."""
    return stage(spark, "daily", _daily_key(base_dir, settings), lambda: _with_ticker_values(
        screened_rows(spark, base_dir, settings), ticker_values(spark, base_dir, settings)), stored=True)


def panel_table(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One row per (ticker, period): each column's last value; ``date`` = latest day.

    Medians have filled the screened rows, so a period's last day has all of its last values,
    and a ticker's shared values hold in every period.
    """
    return stage(spark, "panel", _panel_key(base_dir, settings), lambda: _with_ticker_values(
        resample_filled(screened_rows(spark, base_dir, settings), settings.periodicity, []), ticker_values(spark, base_dir, settings)))


def inputs_version(spark: SparkSession, base_dir: str) -> str:
    """A digest of the files of every table that the panel is made from."""
    return store.version(spark, *[f"{base_dir}/{t}.parquet" for t in ("symbols", "daily_bars", "info_snapshots", "index_bars")])


class PanelStore:
    """Stored daily tables and panels with their manifest.

    Each preparation writes ``daily`` and ``panel`` to ``runs/<run_id>-<inputs>``
    and then appends one manifest row per requested ticker; ``inputs`` is a digest
    of the input tables that it read. The stored panel is that of the latest
    recorded run. Runs with another benchmark index or universe
    size are kept apart, as the manifest does not tell them from each other.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history

    def _scope(self, settings: Settings) -> str:
        return f"{self.root}/{settings.index_symbol.strip('^')}-{settings.universe_size or 'all'}"

    def manifest(self, settings: Settings) -> manifest_src.Manifest:
        """The preparations that used these settings' index and universe size, on top of the landed history."""
        return manifest_src.Manifest(self.spark, f"{self._scope(settings)}/manifest", self.history)

    def prepare(self, base_dir: str, settings: Settings) -> DataFrame:
        """Build the daily table and panel of the current inputs, store both and record the run."""
        run_id, inputs = self._next_run(settings), inputs_version(self.spark, base_dir)
        daily = daily_table(self.spark, base_dir, settings)
        panel = panel_table(self.spark, base_dir, settings)
        manifest = self.manifest(settings)
        run_dir = self._run_dir(settings, run_id, inputs)
        daily.write.mode("overwrite").parquet(f"{run_dir}/daily")
        panel.write.mode("overwrite").parquet(f"{run_dir}/panel")
        bars = read_table(self.spark, base_dir, "daily_bars")
        manifest.record(bars.select("ticker").distinct(), bars, settings)
        return self.spark.read.schema(panel.schema).parquet(f"{run_dir}/panel")

    def _next_run(self, settings: Settings) -> int:
        return int(self.manifest(settings).rows().agg(F.max("run_id")).first()[0] or 0) + 1

    def _run_dir(self, settings: Settings, run_id: int, inputs: str) -> str:
        return f"{self._scope(settings)}/runs/{run_id}-{inputs}"

    def stored(self, base_dir: str, settings: Settings) -> tuple[DataFrame, DataFrame] | None:
        """The daily table and panel of the latest run, or None if other inputs made them or they cannot be read."""
        own = manifest_src.Manifest(self.spark, self.manifest(settings).path).rows()
        last = own.agg(F.max("run_id")).first()[0]
        run_dir = self._run_dir(settings, last, inputs_version(self.spark, base_dir))
        if last is None or not all(store.exists(self.spark, f"{run_dir}/{t}/_SUCCESS") for t in ("daily", "panel")):
            return None
        return self.spark.read.parquet(f"{run_dir}/daily"), self.spark.read.parquet(f"{run_dir}/panel")

    def refresh(self, base_dir: str, settings: Settings) -> DataFrame:
        """The stored panel when no ticker is stale and no input table has changed, else a full rebuild.

        Medians span every ticker, so one stale ticker means rebuilding all. New vendor
        records, symbols or index bars make no ticker stale, but change the panel. Later
        jobs of the session read the stored tables that are reused here.
        """
        bars = read_table(self.spark, base_dir, "daily_bars")
        if manifest_src.stale_tickers(bars, self.manifest(settings).rows(), settings).isEmpty():
            stored = self.stored(base_dir, settings)
            if stored is not None:
                remember(self.spark, "daily", _daily_key(base_dir, settings), stored[0])
                remember(self.spark, "panel", _panel_key(base_dir, settings), stored[1])
                return stored[1]
        return self.prepare(base_dir, settings)


def default_store_dir(spark: SparkSession, base_dir: str) -> str:
    return f"{store.workspace(spark)}/panel_store/{hashlib.sha1(base_dir.encode()).hexdigest()[:12]}"


# ---------------------------------------------------------------------------
# Jobs


def non_empty_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched columns that hold any value, with their non-null counts."""
    return cleaning.non_empty_columns(enrich.enriched_rows(spark, base_dir))


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows with numeric NULLs replaced by exact column medians."""
    rows = enrich.enriched_rows(spark, base_dir)
    return cleaning.impute_median(rows, known=cleaning.profile(rows, enrich.TICKER_COLUMNS))


def impute_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows with numeric NULLs replaced by approximate column medians."""
    return cleaning.impute_median_approx(enrich.enriched_rows(spark, base_dir))


def screen_market_cap(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily valuation rows whose market cap in crore lies in the band."""
    rows = enrich.valuation_ratios(spark, base_dir).select("ticker", "date", "close", "market_cap")
    rows = rows.withColumn("market_cap_crore", F.col("market_cap") / 1e7).drop("market_cap")
    return cleaning.screen_market_cap(rows, settings.band_min, settings.band_max, column="market_cap_crore")


def resample_last_bars(spark: SparkSession, base_dir: str, periodicity: str = "M") -> DataFrame:
    """Current bars resampled to calendar periods, last known value per column."""
    return resample_last(
        ingest.current_bars(spark, base_dir), periodicity,
        ["close", "volume", "earnings", "revenue", "avg_earnings_growth"],
    )


def prepare_daily(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The daily table: features, cleaning, median fill and market-cap screen."""
    return daily_table(spark, base_dir, settings)


def prepare_panel(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT, store_dir: str | None = None) -> DataFrame:
    """The panel, stored with its daily table and recorded in a manifest."""
    return PanelStore(spark, store_dir or store.fresh_dir(spark, "prepared")).prepare(base_dir, settings)


def refresh_panel(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT, store_dir: str | None = None) -> DataFrame:
    """The panel for these settings, reusing stored tables only when nothing is stale."""
    history = read_table(spark, base_dir, "prep_manifest")
    return PanelStore(spark, store_dir or default_store_dir(spark, base_dir), history).refresh(base_dir, settings)


def latest_period_rows(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Panel rows of the latest period with FEATURES filled by that period's medians."""
    from tickerscope.operators.forecast import latest_period_features

    return latest_period_features(panel_table(spark, base_dir, settings))


def market_cap_trend(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Average market cap in crore and row count per panel period."""
    return panel_table(spark, base_dir, settings).groupBy("period").agg(
        F.avg("market_cap").alias("avg_market_cap"), F.count(F.lit(1)).alias("tickers")
    )

