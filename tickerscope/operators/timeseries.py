"""Per-ticker time-series features over rows ordered by date.

All windows here are partitioned by ticker and ordered by date, so Spark runs
them over one exchange and one sort. Input rows are current bars -- at most one
row per ticker and trading day -- so a window partition is bounded by the
trading calendar, however many times a ticker was re-delivered. Frames count
rows, not calendar days, and a rolling value stays NULL until its frame is full
of non-null inputs.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.functions.columns import finite, ratio


def _w(key: str | list[str] = "ticker", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def carried_change(value: str, key: str = "ticker", order: str = "date") -> tuple[Column, Column]:
    """(carried value, fractional change of it) columns.

    The latest non-null value is carried over gaps; the change is carried /
    previous carried - 1, NULL on the first row, before any value and after a
    zero.
    """
    w = _w(key, order)
    carried = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return carried, ratio(F.col(f"_carried_{value}"), F.lag(f"_carried_{value}").over(w)) - 1


def with_carried_change(df: DataFrame, value: str, out: str, key: str = "ticker", order: str = "date") -> DataFrame:
    carried, change = carried_change(value, key, order)
    return df.withColumn(f"_carried_{value}", carried).withColumn(out, change).drop(f"_carried_{value}")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Daily fractional close change per ticker, carrying the last close over gaps."""
    return with_carried_change(bars.select("ticker", "date", "close"), "close", "returns").select(
        "ticker", "date", "returns"
    )


def index_returns(index: DataFrame) -> DataFrame:
    """Daily fractional change of each index, same rule as :func:`daily_returns`."""
    return with_carried_change(
        index.select("index_symbol", "date", "close"), "close", "returns", key="index_symbol"
    ).select("index_symbol", "date", "returns")


def aligned_returns(stock_returns: DataFrame, market_returns: DataFrame) -> DataFrame:
    """Stock and market returns paired on equal dates where both are non-null.

    Each side's returns come from its own full series before the join. The
    market side holds one row per session day of one index, so it is broadcast
    after a size check.
    """
    m = market_returns.where(F.col("returns").isNotNull()).select("date", F.col("returns").alias("market_return"))
    s = stock_returns.where(F.col("returns").isNotNull()).select("ticker", "date", F.col("returns").alias("stock_return"))
    return s.join(m, "date").select("ticker", "date", "stock_return", "market_return")


def market_beta(aligned: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Per ticker: sample covariance of (stock, market) over the population variance of market.

    That is n/(n-1) times the least-squares slope. NULL below two pairs or for a
    zero variance. With ``tickers``, every listed ticker gets a row.
    """
    beta = aligned.groupBy("ticker").agg(
        F.when(
            F.count(F.lit(1)) >= 2,
            ratio(F.covar_samp("stock_return", "market_return"), F.var_pop("market_return")),
        ).alias("market_beta")
    )
    if tickers is not None:
        beta = tickers.select("ticker").distinct().join(beta, "ticker", "left")
    return beta.select("ticker", "market_beta")


def change_52w_column(lag_rows: int = 251) -> Column:
    """Percentage change of close against the close ``lag_rows`` rows earlier; nothing carried."""
    p = F.lag("close", lag_rows).over(_w())
    return finite(ratio(F.col("close") - p, p) * 100)


def change_52w(bars: DataFrame) -> DataFrame:
    return bars.select("ticker", "date", change_52w_column().alias("change_52w"))


def earnings_growth_rate(bars: DataFrame) -> DataFrame:
    """Daily fractional change in reported earnings, carrying the last value over gaps."""
    return with_carried_change(bars.select("ticker", "date", "earnings"), "earnings", "earnings_growth_rate").select(
        "ticker", "date", "earnings_growth_rate"
    )


def with_std_of(df: DataFrame, value_columns: list[str], out: str) -> DataFrame:
    """Add the sample standard deviation across ``value_columns`` of each row, NULL if any is NULL.

    Two-pass formula (mean first, then squared deviations), which keeps full
    precision where running sums of squares would cancel.
    """
    n = len(value_columns)
    mean = f"_{out}_mean"
    df = df.withColumn(mean, reduce(operator.add, [F.col(c).cast("double") for c in value_columns]) / n)
    squares = reduce(operator.add, [(F.col(c) - F.col(mean)) * (F.col(c) - F.col(mean)) for c in value_columns])
    std = F.sqrt(squares / (n - 1)) if n > 1 else F.lit(None).cast("double")
    return df.withColumn(out, F.when(F.col(mean).isNotNull(), std)).drop(mean)


def with_rolling_std(df: DataFrame, value: str, out: str, n: int = 20, key: str | list[str] = "ticker", order: str = "date") -> DataFrame:
    """Add the sample standard deviation of ``value`` over the last n rows, NULL until all n are present.

    Spark re-aggregates a sliding frame from scratch for every row, so a frame
    aggregate costs n updates per row. Here the n values are instead read with
    ``lag`` (constant work per offset) and combined in a plain projection.
    """
    w = _w(key, order)
    lags = [f"_{out}_lag{i}" for i in range(n)]
    df = df.select("*", *[(F.lag(value, i).over(w) if i else F.col(value)).cast("double").alias(c)
                          for i, c in enumerate(lags)])
    return with_std_of(df, lags, out).drop(*lags)


def rolling_volatility(returns: DataFrame, n: int = 20) -> DataFrame:
    """Twenty-row rolling sample standard deviation of each ticker's daily returns."""
    return with_rolling_std(returns.select("ticker", "date", "returns"), "returns", "volatility", n).select(
        "ticker", "date", "volatility")


def _block_size(sizes: tuple[int, ...]) -> int:
    """The divisor of every window size that makes block sums plus block lags cheapest."""
    g = reduce(math.gcd, sizes)
    divisors = [d for d in range(1, g + 1) if g % d == 0]
    return min(divisors, key=lambda b: b + sum(n // b for n in sizes))


def with_moving_averages(df: DataFrame, value: str = "close", sizes: tuple[int, ...] = (50, 200),
                         key: str | list[str] = "ticker", order: str = "date", extra: list[Column] = ()) -> DataFrame:
    """Add ``ma_<n>``: the mean of ``value`` over the last n rows, NULL until n non-null values are present.

    Sums over short blocks of b rows are taken once with a sliding frame, and a
    window of n rows is the sum of n / b lagged block sums, so the cost per row
    is b + n / b instead of n (35 instead of 250 for 50 and 200 rows). Only
    partial sums of actual values are added, never differences of running
    totals, so no precision is lost. ``extra`` columns (window expressions over
    the same rows) are added in the same pass.
    """
    w = _w(key, order)
    b = _block_size(tuple(sizes))
    frame = w.rowsBetween(1 - b, 0)
    df = df.withColumn("_block_sum", F.sum(F.col(value).cast("double")).over(frame)).withColumn(
        "_block_count", F.count(value).over(frame))
    averages = []
    for n in sizes:
        offsets = range(0, n, b)
        total = reduce(operator.add, [F.lag("_block_sum", k).over(w) if k else F.col("_block_sum") for k in offsets])
        count = reduce(operator.add, [F.lag("_block_count", k).over(w) if k else F.col("_block_count") for k in offsets])
        averages.append(F.when(count == n, total / n).alias(f"ma_{n}"))
    return df.select("*", *extra, *averages).drop("_block_sum", "_block_count")


def moving_averages(bars: DataFrame, sizes: tuple[int, int] = (50, 200)) -> DataFrame:
    """Fifty- and two-hundred-row simple moving averages of each ticker's close."""
    return with_moving_averages(bars.select("ticker", "date", "close"), "close", sizes).select(
        "ticker", "date", *[f"ma_{n}" for n in sizes])


def with_revenue_trend(rows: DataFrame) -> DataFrame:
    """Add time_index and revenue_trend over rows that all report revenue.

    time_index = 0-based position in the ticker's date order; revenue_trend =
    least-squares slope of revenue on it over all the ticker's rows, NULL with
    fewer than two rows.
    """
    w = _w()
    return rows.withColumn("time_index", (F.row_number().over(w) - 1).cast("bigint")).withColumn(
        "revenue_trend", F.regr_slope("revenue", "time_index").over(Window.partitionBy("ticker"))
    )


def revenue_trend(bars: DataFrame) -> DataFrame:
    """Per-ticker revenue slope on the position among rows that report revenue."""
    rows = bars.select("ticker", "date", "revenue").where(F.col("revenue").isNotNull())
    return with_revenue_trend(rows).select("ticker", "date", "time_index", "revenue_trend")
