"""The ranking as it would have been: each month scored only from what had landed by its end.

All past months are prepared at once. A bar or vendor record is kept once, with the span
of months in which it was current, and so are the daily values made from them; medians are
counted over the spans. Rows are repeated for single months only after the market-cap
screen, when each ticker and period has one row left for each span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.config import CRORE, DEFAULT, METRICS, MINIMIZE, Settings
from tickerscope.functions.columns import finite
from tickerscope.operators import cleaning, known, scoring, valuation
from tickerscope.plans import ingest
from tickerscope.plans.prepare import _daily_key
from tickerscope.plans.stages import stage
from tickerscope.sources import store
from tickerscope.sources.fundamentals import parse_payload
from tickerscope.sources.index import scan_index
from tickerscope.sources.tables import read_table

BAR_VALUES = ["close", "revenue", "avg_earnings_growth"]
# Metrics that change from day to day; the others are the same on all days of a ticker known in a month.
DAILY = ["market_cap", "avg_earnings_growth", "pe_ratio", "price_to_book", "volatility"]
MONTHLY = [m for m in METRICS if m not in DAILY]
PANEL = "as_of date, ticker string, period date, " + ", ".join(f"{m} double" for m in METRICS)


def known_values(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame | None:
    """The metrics of all past months, gaps open, with the months (``from_month`` to ``until_month``) in which they hold.

    There are rows for single days, with the metrics ``DAILY``, and for the months of a
    ticker, with those of ``MONTHLY`` and ``rows``, the number of its days. None if no month
    has a market cap, for which a vendor record must have landed.
    """
    bars, snapshots = read_table(spark, base_dir, "daily_bars"), read_table(spark, base_dir, "info_snapshots")
    first = snapshots.agg(F.min(known.month_of(F.col("fetched_at")))).first()[0]
    last = bars.agg(F.trunc(F.max("date"), "month")).first()[0]
    if first is None or last is None or first > last:
        return None
    universe = ingest.universe(spark, base_dir)
    if settings.universe_size is not None:
        universe = universe.where(F.col("ordinal") <= settings.universe_size)
    landed = F.greatest(known.month_of(F.col("loaded_at")), F.trunc("date", "month"))
    bars = bars.join(universe.select("ticker"), "ticker", "left_semi").select(
        "ticker", "date", "loaded_at", "batch_id", *[finite(c).alias(c) for c in BAR_VALUES])
    bars = known.spans_known(bars, ["ticker", "date"], ["loaded_at", "batch_id"], landed, first, last)
    records = known.spans_known(parse_payload(snapshots), ["ticker"], ["fetched_at"], known.month_of(F.col("fetched_at")), first, last)
    # Before its first record a ticker has bars, but no attributes.
    begins = records.groupBy("ticker").agg(F.min("from_month").alias("begin"))
    blank = universe.select("ticker").join(begins, "ticker", "left").select(
        "ticker", known.month_number(F.lit(first)).alias("from_month"),
        F.coalesce(F.col("begin") - 1, known.month_number(F.lit(last))).alias("until_month")).where("from_month <= until_month")
    records = records.drop("fetched_at").unionByName(blank, allowMissingColumns=True).where(valuation.unusable_record().isNull())
    records = records.withColumnsRenamed({"from_month": "record_from", "until_month": "record_until"})
    both = known.series_as_known(bars).join(records, "ticker").withColumn("from_month", F.greatest("from_month", "record_from"))
    both = both.withColumn("until_month", F.least("until_month", "record_until")).where("from_month <= until_month")
    ratios = valuation.ratio_columns()
    own = [m for m in METRICS if m in both.columns]
    both = both.select("ticker", "date", "rows", "from_month", "until_month", *own, *ratios)
    return both.select("ticker", "date", "rows", "from_month", "until_month", *DAILY, *[
        F.when(F.col("rows").isNotNull(), F.col(m)).alias(m) for m in MONTHLY])


def known_panel(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """(as_of, ticker, period, METRICS): for each past month the monthly panel that could have been built at its end."""

    def build() -> DataFrame:
        values = known_values(spark, base_dir, settings)
        if values is None:
            return spark.createDataFrame([], PANEL)
        values = store.materialize(values, store.fresh_dir(spark, "known_values"))
        days, months, span = values.where("rows IS NULL"), values.where("rows IS NOT NULL"), ["from_month", "until_month"]
        found = cleaning.span_medians(days.withColumn("n", F.lit(1).cast("bigint")).unpivot(["n", *span], DAILY, "c", "v").unionByName(
            months.withColumnRenamed("rows", "n").unpivot(["n", *span], MONTHLY, "c", "v")))
        medians = found.groupBy(known.month_start(F.col("month")).alias("as_of")).pivot("c", list(METRICS)).agg(F.first("median"))
        medians = store.materialize(medians, store.fresh_dir(spark, "known_medians"))  # one row per calendar month
        # A market cap outside the band is never kept; a missing one depends on the month's median.
        inside = F.col("market_cap").isNull() | (F.col("market_cap") / CRORE).between(float(settings.band_min), float(settings.band_max))
        own = days.where(inside).withColumn("period", F.trunc("date", "month"))
        # Of the days that hold in the same months only the last one can be the last of its period.
        own = own.groupBy("ticker", "period", *span, F.col("market_cap").isNull().alias("open")).agg(F.max_by(F.struct("date", *DAILY), "date").alias("d"))
        own = known.each_month(own.select("ticker", "period", *span, "d.*")).join(
            F.broadcast(medians.select("as_of", *[F.col(m).alias(f"median_{m}") for m in DAILY])), "as_of", "left")
        own = own.select("as_of", "ticker", "period", "date", *[F.coalesce(m, f"median_{m}").alias(m) for m in DAILY])
        kept = cleaning.screen_market_cap(cleaning.to_crore(own), settings.band_min, settings.band_max, check=False)
        # No gaps are left, so the last day of a period has the last value of every column.
        kept = kept.groupBy("as_of", "ticker", "period").agg(F.max_by(F.struct(*DAILY), "date").alias("d")).select("as_of", "ticker", "period", "d.*")
        rest = known.each_month(months.select("ticker", *span, *MONTHLY)).join(
            F.broadcast(medians.select("as_of", *[F.col(m).alias(f"median_{m}") for m in MONTHLY])), "as_of", "left")
        rest = rest.select("as_of", "ticker", *[F.coalesce(m, f"median_{m}").alias(m) for m in MONTHLY])
        return kept.join(rest, ["as_of", "ticker"]).select("as_of", "ticker", "period", *METRICS)

    return stage(spark, "known_panel", _daily_key(base_dir, settings), build)


def picks(panel: DataFrame) -> DataFrame:
    """(period, best_ticker, total_score): each month's best stock among those of that month, as scored at its end.

    Weights are fitted on the whole panel of the month; a metric that nothing was known of has none.
    """
    metrics = list(METRICS)
    moments, offsets = scoring.group_moments(panel, metrics, F.col("as_of"))
    bounds = moments.select("as_of", *[f"{side}{i}" for i in range(len(metrics)) for side in ("lo", "hi")])
    coefficients = scoring.solve_histories(moments, metrics, offsets).select("as_of", "weights").join(bounds, "as_of")
    s = F.lit(0.0)
    for i, m in enumerate(metrics):
        z = scoring.z_column(m, F.col(m), F.col(f"lo{i}"), F.col(f"hi{i}"))
        s = s + F.when(F.col(m).isNotNull(), F.col("weights")[i] * z).otherwise(0.0)
    scored = panel.where("period = as_of").join(coefficients, "as_of").select("as_of", "ticker", "period", s.alias("s"))
    return scoring.best_rows(scored).drop("winner_period")


# ---------------------------------------------------------------------------
# Jobs


def point_in_time_backtest(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each month's best stock by what was known then, and its return over the next month against the index."""
    chosen = stage(spark, "known_picks", _daily_key(base_dir, settings), lambda: picks(known_panel(spark, base_dir, settings)))
    chosen = chosen.select("period", F.col("best_ticker").alias("pick"), F.col("total_score").alias("score"))
    own = known.next_month_returns(ingest.current_bars(spark, base_dir), chosen.select(F.col("pick").alias("ticker"), "period"))
    index = scan_index(read_table(spark, base_dir, "index_bars"), [settings.index_symbol])
    market = known.next_month_returns(index, chosen.select(F.lit(settings.index_symbol).alias("index_symbol"), "period"), "index_symbol")
    return (chosen.join(own.withColumnRenamed("ticker", "pick"), ["pick", "period"], "left")
            .join(market.select("period", F.col("next_return").alias("index_return")), "period", "left")
            .select("period", "pick", "score", "next_return", "index_return"))


def metric_predictive_power(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per month and metric, how well the metric as known then foretold which stocks would gain most."""
    rows = known_panel(spark, base_dir, settings).where("period = as_of").drop("as_of")
    rows = rows.join(known.next_month_returns(ingest.current_bars(spark, base_dir), rows), ["ticker", "period"])
    return known.rank_correlations(rows, list(METRICS), MINIMIZE)
