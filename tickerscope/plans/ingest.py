"""Ingestion jobs: universe, current bars, fundamentals, index and data-quality reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickerscope.config import DEFAULT, Settings
from tickerscope.operators import valuation
from tickerscope.plans.stages import stage
from tickerscope.sources import bars as bars_src
from tickerscope.sources import fundamentals as fund_src
from tickerscope.sources import index as index_src
from tickerscope.sources import manifest as manifest_src
from tickerscope.sources import store
from tickerscope.sources import universe as universe_src
from tickerscope.sources.tables import DAILY_BARS, read_table


def universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(spark, "universe", (base_dir,), lambda: universe_src.load_universe(read_table(spark, base_dir, "symbols")))


def current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars of every ticker, stored once per session."""
    return stage(spark, "current_bars", (base_dir,), lambda: bars_src.scan_bars(read_table(spark, base_dir, "daily_bars")))


def fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(
        spark, "fundamentals", (base_dir,),
        lambda: fund_src.parse_fundamentals(read_table(spark, base_dir, "info_snapshots")),
    )


def load_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised symbols with their source position and exchange ticker."""
    return universe(spark, base_dir)


def first_n_tickers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first n symbols of the universe in source order."""
    return universe_src.first_n_tickers(universe(spark, base_dir), n)


def scan_bars(spark: SparkSession, base_dir: str, tickers: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Current daily bars of chosen tickers and dates from all landed deliveries."""
    if tickers is None and start is None and end is None:
        return current_bars(spark, base_dir)
    return bars_src.scan_bars(read_table(spark, base_dir, "daily_bars"), tickers, start, end)


def upsert_bars(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every landed delivery into a current-bars table and return the table.

    Reruns skip deliveries already merged; the table's ``merged_batches``
    records which ones those are.
    """
    table = bars_src.CurrentBarsTable(spark, table_dir or store.fresh_dir(spark, "current_bars_table"))
    table.merge(read_table(spark, base_dir, "daily_bars"))
    return table.rows()


def parse_fundamentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fundamentals from each ticker's latest vendor snapshot."""
    return fundamentals(spark, base_dir)


def scan_index(spark: SparkSession, base_dir: str, symbols: Iterable[str] | None = None, start=None, end=None) -> DataFrame:
    """Benchmark index closes per index and day."""
    return index_src.scan_index(read_table(spark, base_dir, "index_bars"), symbols, start, end)


def validate_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker report of repeats, re-deliveries, restatements, late rows and bad closes."""
    return bars_src.validate_bars(read_table(spark, base_dir, "daily_bars"))


def rejected_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Universe tickers enrichment must skip, each with its reason."""
    return valuation.rejected_tickers(
        universe(spark, base_dir), read_table(spark, base_dir, "daily_bars"), fundamentals(spark, base_dir)
    )


def stale_tickers(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Tickers whose prepared data is missing, older than their bars or made with other settings."""
    return manifest_src.stale_tickers(
        read_table(spark, base_dir, "daily_bars"), read_table(spark, base_dir, "prep_manifest"), settings
    )


def scan_by_ticker(spark: SparkSession, base_dir: str, tickers: Iterable[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Store current bars partitioned by ticker and read the requested tickers back."""
    path = out_dir or store.fresh_dir(spark, "bars_by_ticker")
    bars_src.write_by_ticker(current_bars(spark, base_dir), path)
    return bars_src.read_by_ticker(spark, path, DAILY_BARS, tickers)
