"""The enrichment job: current bars with valuation ratios, 52-week change, beta and attributes.

All per-ticker work -- returns, 52-week change and beta -- runs in one pass of
windows partitioned by ticker: the index returns (one row per session day of
one index) are broadcast onto the bars by date, and beta is a windowed
covariance over the paired rows, so no per-ticker aggregate is joined back.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.config import DEFAULT, Settings
from tickerscope.functions.columns import ratio
from tickerscope.operators import timeseries as ts
from tickerscope.operators import valuation
from tickerscope.plans import ingest
from tickerscope.plans.stages import stage
from tickerscope.sources import bars as bars_src
from tickerscope.sources import index as index_src
from tickerscope.sources.fundamentals import ATTRIBUTES
from tickerscope.sources.fundamentals import SCHEMA as FUNDAMENTALS_SCHEMA
from tickerscope.sources import store
from tickerscope.sources.tables import DAILY_BARS, check_keys, read_table

BAR_VALUE_COLUMNS = [c for c in bars_src.BAR_COLUMNS if c not in ("batch_id", "loaded_at")]
# Columns that have one value on all days of a ticker.
TICKER_COLUMNS = ["enterprise_value", "price_to_sales", "payout_ratio", "debt_to_equity", "total_debt", "market_beta"] + ATTRIBUTES
ENRICHED_COLUMNS = BAR_VALUE_COLUMNS + valuation.RATIO_COLUMNS + ["change_52w", "market_beta"] + ATTRIBUTES

# Rows of the ticker groups that enrichment publishes together. Each group reads all bars
# again, so a very large run has no more than MOST_GROUPS, with more rows in each.
GROUP_ROWS = 10_000_000
MOST_GROUPS = 16


def enriched_schema() -> T.StructType:
    types = {f.name: f.dataType for f in DAILY_BARS.fields}
    types.update({f.name: f.dataType for f in FUNDAMENTALS_SCHEMA.fields})
    for c in valuation.RATIO_COLUMNS + ["change_52w", "market_beta"]:
        types[c] = T.DoubleType()
    return T.StructType([T.StructField(c, types[c], True) for c in ENRICHED_COLUMNS])


def enrich(bars: DataFrame, fundamentals: DataFrame, market_returns: DataFrame) -> DataFrame:
    """Enriched rows of current ``bars``.

    The windows of :func:`with_market` run over the bar columns only; the ticker's
    fundamentals (one row per ticker) are attached afterwards, so the shuffle and the
    window buffers never carry the attribute columns.
    """
    return with_attributes(with_market(bars, market_returns), fundamentals)


def with_market(bars: DataFrame, market_returns: DataFrame) -> DataFrame:
    """Current ``bars`` with their 52-week change and the ticker's beta.

    ``market_returns`` are (date, returns) of the benchmark over its own series.
    """
    m = market_returns.select("date", F.col("returns").alias("_m"))
    j = bars.select(*BAR_VALUE_COLUMNS).join(m, "date", "left")
    w = Window.partitionBy("ticker").orderBy("date")
    carried = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    j = j.withColumn("_carried_close", carried).withColumn(
        "_r", ratio(F.col("_carried_close"), F.lag("_carried_close").over(w)) - 1
    )
    paired = F.col("_r").isNotNull() & F.col("_m").isNotNull()
    whole = Window.partitionBy("ticker")
    n = F.count(F.when(paired, 1)).over(whole)
    beta = F.when(
        n >= 2,
        ratio(F.covar_samp(F.when(paired, F.col("_r")), F.when(paired, F.col("_m"))).over(whole),
              F.var_pop(F.when(paired, F.col("_m"))).over(whole)),
    )
    return j.select(*BAR_VALUE_COLUMNS, ts.change_52w_column().alias("change_52w"), beta.alias("market_beta"))


def with_attributes(rows: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Rows of :func:`with_market` with valuation ratios and the ticker's attributes; further columns come last."""
    known = [*BAR_VALUE_COLUMNS, "change_52w", "market_beta"]
    return valuation.with_fundamentals(rows, fundamentals).select(
        *BAR_VALUE_COLUMNS,
        *valuation.ratio_columns(),
        "change_52w",
        "market_beta",
        *ATTRIBUTES,
        *[c for c in rows.columns if c not in known],
    )


def with_price_ratios(rows: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """``rows`` with the ratios that move with the close, the only ones that differ between a ticker's days."""
    needed = fundamentals.select("ticker", *valuation.PRICE_RATIO_INPUTS)
    return valuation.with_fundamentals(rows, needed).select(*rows.columns, *valuation.ratio_columns(valuation.PRICE_RATIOS))


def ticker_attributes(fundamentals: DataFrame) -> DataFrame:
    """One row per ticker: the ratios and attributes that all of its enriched rows share."""
    return fundamentals.select("ticker", *valuation.ratio_columns(valuation.TICKER_RATIOS), *ATTRIBUTES)


def group_count(rows: int, group_rows: int = GROUP_ROWS) -> int:
    """In how many groups of tickers so many rows are published."""
    return min(ceil(rows / group_rows), MOST_GROUPS)


def write_enriched(rows: DataFrame, path: str, group_rows: int = GROUP_ROWS) -> None:
    """Write enriched ``rows`` partitioned by ticker, leaving out tickers already under ``path``.

    Groups of tickers of about ``group_rows`` rows (more beyond ``MOST_GROUPS`` groups) are
    published one after the other, so a run that stops loses one group at most and the
    next one continues there.
    """
    rows = rows.join(bars_src.stored_tickers(rows.sparkSession, path), "ticker", "left_anti")
    groups = group_count(rows.count(), group_rows)
    for g in range(groups):
        part = rows if groups == 1 else rows.where(F.pmod(F.xxhash64("ticker"), F.lit(groups)) == g)
        bars_src.write_by_ticker(part, path)


def _key(base_dir: str, settings: Settings) -> tuple:
    return (base_dir, settings.index_symbol, settings.universe_size)


def _universe(spark: SparkSession, base_dir: str, settings: Settings) -> DataFrame:
    universe = ingest.universe(spark, base_dir)
    return universe if settings.universe_size is None else universe.where(F.col("ordinal") <= settings.universe_size)


def rejected(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The tickers that these settings' enrichment leaves out, with the reason, stored once per session."""
    # A ticker has landed rows exactly when it has current bars, and the stored
    # current bars are cheaper to read than every delivery.
    return stage(spark, "rejected", _key(base_dir, settings), lambda: valuation.rejected_tickers(
        _universe(spark, base_dir, settings), ingest.current_bars(spark, base_dir), ingest.fundamentals(spark, base_dir)))


def market_rows(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Current bars of the tickers that these settings enrich, with 52-week change and beta."""
    for name in ("symbols", "daily_bars", "info_snapshots", "index_bars"):
        check_keys(read_table(spark, base_dir, name), name)
    keep = _universe(spark, base_dir, settings).select("ticker").join(rejected(spark, base_dir, settings), "ticker", "left_anti")
    index = index_src.scan_index(read_table(spark, base_dir, "index_bars"), [settings.index_symbol])
    market = ts.index_returns(index).select("date", "returns")
    return with_market(ingest.current_bars(spark, base_dir).join(keep, "ticker", "left_semi"), market)


def enriched_rows(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched rows for these settings, stored once per session.

    The jobs that go on from here read all tickers, some of them many times. They share
    this table of a few large files; one file for each ticker would cost them more to open
    than to read.
    """
    return stage(spark, "enriched", _key(base_dir, settings), lambda: with_attributes(
        market_rows(spark, base_dir, settings), ingest.fundamentals(spark, base_dir)))


def publish_enriched(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
                     out_dir: str | None = None, group_rows: int = GROUP_ROWS) -> str:
    """Write the enriched rows partitioned by ticker under ``out_dir``; returns their folder.

    They go to ``<version>/rows``, where the version stands for the input files and the
    settings: a rerun over the same inputs continues a stopped one, and other inputs start
    anew. ``<version>/rejected`` holds the tickers left out, with the reason.
    """
    rows = enriched_rows(spark, base_dir, settings)
    version = f"{store.version(spark, base_dir)}-{settings.index_symbol.strip('^')}-{settings.universe_size or 'all'}"
    path = f"{out_dir or store.fresh_dir(spark, 'enriched_by_ticker')}/{version}"
    store.materialize(rejected(spark, base_dir, settings), f"{path}/rejected")
    write_enriched(rows, f"{path}/rows", group_rows)
    return f"{path}/rows"


def build_enriched(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
                   out_dir: str | None = None, group_rows: int = GROUP_ROWS) -> DataFrame:
    """The rows that :func:`publish_enriched` wrote, read back from their files."""
    path = publish_enriched(spark, base_dir, settings, out_dir, group_rows)
    if not store.exists(spark, path):
        return spark.createDataFrame([], enriched_schema())
    return bars_src.read_by_ticker(spark, path, enriched_schema())


# ---------------------------------------------------------------------------
# Jobs


def enrich_bars(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Current bars of universe tickers with ratios, 52-week change, beta and attributes.

    They are written partitioned by ticker. With ``out_dir`` they and the report of rejected
    tickers are kept there, and a stopped run is continued; see :func:`publish_enriched`.
    """
    publish_enriched(spark, base_dir, settings, out_dir)
    return enriched_rows(spark, base_dir, settings)


def valuation_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily valuation ratios of every current bar."""
    return valuation.valuation_ratios(ingest.current_bars(spark, base_dir), ingest.fundamentals(spark, base_dir))


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fractional close change per ticker."""
    return ts.daily_returns(ingest.current_bars(spark, base_dir))


def index_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fractional change of every benchmark index."""
    return ts.index_returns(index_src.scan_index(read_table(spark, base_dir, "index_bars")))


def aligned_returns(spark: SparkSession, base_dir: str, index_symbol: str = DEFAULT.index_symbol) -> DataFrame:
    """Each ticker's daily returns paired with the index's returns on the same day."""
    index = index_src.scan_index(read_table(spark, base_dir, "index_bars"), [index_symbol])
    return ts.aligned_returns(daily_returns(spark, base_dir), ts.index_returns(index))


def market_beta(spark: SparkSession, base_dir: str, index_symbol: str = DEFAULT.index_symbol) -> DataFrame:
    """Each ticker's beta against the index, one row per ticker of current bars."""
    tickers = ingest.current_bars(spark, base_dir).select("ticker").distinct()
    return ts.market_beta(aligned_returns(spark, base_dir, index_symbol), tickers)


def change_52w(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage change of close against 251 rows earlier."""
    return ts.change_52w(ingest.current_bars(spark, base_dir))


def earnings_growth_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fractional change in reported earnings."""
    return ts.earnings_growth_rate(ingest.current_bars(spark, base_dir))


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-row rolling standard deviation of daily returns."""
    return ts.rolling_volatility(daily_returns(spark, base_dir))


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty- and two-hundred-row moving averages of close."""
    return ts.moving_averages(ingest.current_bars(spark, base_dir))


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker revenue slope over the rows that report revenue."""
    return ts.revenue_trend(ingest.current_bars(spark, base_dir))
