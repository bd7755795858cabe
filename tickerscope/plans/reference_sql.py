"""Plain SQL statements of the jobs whose result SQL can state, for checking them.

Each statement runs in DuckDB over the landed tables registered as views under
their table names (``symbols``, ``daily_bars``, ``index_bars``,
``prep_manifest``). They restate each job's rule in the most direct form --
ranking with windows, no pre-aggregation tricks -- which makes them a useful
independent check of the distributed plans, not a way to run the jobs.
"""

from __future__ import annotations

_BAR_DOUBLES = ["open", "high", "low", "close", "adj_close", "earnings", "revenue", "avg_earnings_growth"]


def _finite(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


_CURRENT = (
    "SELECT ticker, date, "
    + ", ".join(_finite(c) + f" AS {c}" if c in _BAR_DOUBLES else c
                for c in ["open", "high", "low", "close", "adj_close", "volume", "earnings", "revenue",
                          "avg_earnings_growth", "batch_id", "loaded_at"])
    + " FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, batch_id DESC) AS rn"
    " FROM daily_bars) WHERE rn = 1"
)

# Current bars: the latest delivered version of each (ticker, date).
CURRENT_BARS_SQL = _CURRENT

# Distinct normalised symbols numbered in source order.
UNIVERSE_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS ordinal, symbol, symbol || '.NS' AS ticker
FROM (SELECT upper(trim(symbol)) AS symbol, min(line_no) AS line_no FROM symbols
      WHERE upper(trim(symbol)) <> '' GROUP BY 1)
"""

# The first ten symbols of the universe.
FIRST_TEN_TICKERS_SQL = f"SELECT * FROM ({UNIVERSE_SQL}) WHERE ordinal <= 10"

# Index closes per index and day, repeats removed, NaN as NULL.
INDEX_CLOSES_SQL = f"""
SELECT index_symbol, date, max({_finite('close')}) AS close FROM index_bars GROUP BY index_symbol, date
"""

_CARRIED = """
SELECT {key}, date, last_value({col} IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
FROM ({src})
"""


def _change(key: str, col: str, src: str, out: str) -> str:
    prev = f"lag(carried) OVER (PARTITION BY {key} ORDER BY date)"
    return (f"SELECT {key}, date, CASE WHEN {prev} = 0 THEN NULL ELSE carried / {prev} - 1 END AS {out} "
            f"FROM ({_CARRIED.format(key=key, col=col, src=src)})")


# Daily fractional close change per ticker, carrying the last close over gaps.
DAILY_RETURNS_SQL = _change("ticker", "close", _CURRENT, "returns")
# The same per benchmark index.
INDEX_RETURNS_SQL = _change("index_symbol", "close", INDEX_CLOSES_SQL, "returns")
# Daily fractional change in reported earnings.
EARNINGS_GROWTH_RATE_SQL = _change("ticker", "earnings", _CURRENT, "earnings_growth_rate")

# Stock and ^SMX40 returns paired on equal dates.
ALIGNED_RETURNS_SQL = f"""
SELECT s.ticker, s.date, s.returns AS stock_return, m.returns AS market_return
FROM ({DAILY_RETURNS_SQL}) s JOIN ({INDEX_RETURNS_SQL}) m ON s.date = m.date AND m.index_symbol = '^SMX40'
WHERE s.returns IS NOT NULL AND m.returns IS NOT NULL
"""

# Beta: sample covariance over population variance of the market returns.
MARKET_BETA_SQL = f"""
SELECT t.ticker, CASE WHEN count(a.ticker) >= 2 AND var_pop(a.market_return) <> 0
                      THEN covar_samp(a.stock_return, a.market_return) / var_pop(a.market_return) END AS market_beta
FROM (SELECT DISTINCT ticker FROM daily_bars) t LEFT JOIN ({ALIGNED_RETURNS_SQL}) a ON t.ticker = a.ticker
GROUP BY t.ticker
"""

# Percentage change against the close 251 rows earlier.
CHANGE_52W_SQL = f"""
SELECT ticker, date, CASE WHEN p = 0 THEN NULL ELSE (close - p) / p * 100 END AS change_52w
FROM (SELECT ticker, date, close, lag(close, 251) OVER (PARTITION BY ticker ORDER BY date) AS p FROM ({_CURRENT}))
"""

# Twenty-row rolling sample standard deviation of returns.
ROLLING_VOLATILITY_SQL = f"""
SELECT ticker, date,
       CASE WHEN count(returns) OVER w = 20 THEN stddev_samp(returns) OVER w END AS volatility
FROM ({DAILY_RETURNS_SQL})
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# Fifty- and two-hundred-row moving averages of close.
MOVING_AVERAGES_SQL = f"""
SELECT ticker, date,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50,
       CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS ma_200
FROM ({_CURRENT})
WINDOW w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""

# Revenue slope on the position among rows that report revenue.
REVENUE_TREND_SQL = f"""
SELECT ticker, date, time_index, regr_slope(revenue, time_index) OVER (PARTITION BY ticker) AS revenue_trend
FROM (SELECT ticker, date, revenue, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS time_index
      FROM ({_CURRENT}) WHERE revenue IS NOT NULL)
"""

# Monthly last known value of each column.
MONTHLY_LAST_SQL = f"""
SELECT ticker, date_trunc('month', date)::DATE AS period, max(date) AS last_date,
       {", ".join(f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN date END) AS {c}"
                  for c in ["close", "volume", "earnings", "revenue", "avg_earnings_growth"])}
FROM ({_CURRENT}) GROUP BY 1, 2
"""

# Tickers whose prepared data is missing, outdated or made with other settings (M, 500, 1000).
STALE_TICKERS_SQL = """
WITH landed AS (SELECT ticker, max(loaded_at) AS last_loaded_at FROM daily_bars GROUP BY ticker),
prep AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY prepared_at DESC, run_id DESC) AS rn
                        FROM prep_manifest) WHERE rn = 1),
j AS (SELECT l.ticker, l.last_loaded_at, p.run_id, p.source_mtime, p.periodicity, p.band_min, p.band_max
      FROM landed l LEFT JOIN prep p ON l.ticker = p.ticker)
SELECT ticker, reason, CASE WHEN reason = 'new' THEN NULL ELSE source_mtime END AS source_mtime, last_loaded_at
FROM (SELECT *, CASE WHEN run_id IS NULL THEN 'new'
                     WHEN last_loaded_at > source_mtime THEN 'changed'
                     WHEN periodicity <> 'M' OR band_min <> 500 OR band_max <> 1000 THEN 'settings' END AS reason
      FROM j)
WHERE reason IS NOT NULL
"""

# Per-ticker dirtiness of the landed bars.
VALIDATE_BARS_SQL = f"""
WITH d AS (
  SELECT ticker, date, count(*) AS n, count(DISTINCT batch_id) AS batches,
         count(DISTINCT (open, high, low, close, adj_close, volume, earnings, revenue, avg_earnings_growth)) AS versions,
         sum(CASE WHEN epoch(loaded_at) > (epoch(date::TIMESTAMP) + 3 * 86400) THEN 1 ELSE 0 END) AS late,
         max(loaded_at) AS last_loaded_at
  FROM daily_bars GROUP BY ticker, date),
u AS (SELECT ticker, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY ticker),
c AS (SELECT ticker, count(*) AS bad FROM ({_CURRENT}) WHERE close IS NULL OR close <= 0 GROUP BY ticker)
SELECT d.ticker, sum(n)::BIGINT AS raw_rows, (sum(n) - max(u.distinct_rows))::BIGINT AS repeated_rows,
       count(*)::BIGINT AS bar_days, count(*) FILTER (WHERE batches > 1)::BIGINT AS redelivered_days,
       count(*) FILTER (WHERE versions > 1)::BIGINT AS revised_days, sum(late)::BIGINT AS late_rows,
       coalesce(max(c.bad), 0)::BIGINT AS bad_close_days, min(date) AS first_date, max(date) AS last_date,
       max(d.last_loaded_at) AS last_loaded_at
FROM d JOIN u ON d.ticker = u.ticker LEFT JOIN c ON d.ticker = c.ticker
GROUP BY d.ticker
"""
