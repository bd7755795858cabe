"""Features of one ticker's bars as they were known at the end of each month.

These functions run in Python workers, one ticker at a time. A ticker has at most one
known bar for each trading day, so a call holds a few thousand rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

RETURNS = 20
SERIES = ("ticker string, date int, close double, avg_earnings_growth double, volatility double, "
          "revenue_trend double, rows bigint, from_month int, until_month int")


def volatility(close: np.ndarray) -> np.ndarray:
    """Sample standard deviation of the last 20 returns at each row, the last close carried over gaps; NaN until all exist."""
    n, out = len(close), np.full(len(close), np.nan)
    if n <= RETURNS:
        return out
    carried = close[np.maximum.accumulate(np.where(np.isnan(close), 0, np.arange(n)))]
    with np.errstate(all="ignore"):
        change = carried[1:] / carried[:-1]
        change = np.where(np.isfinite(change), change, np.nan) - 1
        # One row for each place in the frame, from the latest return to the oldest.
        frames = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(change, RETURNS).T[::-1])
        apart = frames - frames.sum(axis=0) / RETURNS
        out[RETURNS:] = np.sqrt((apart * apart).sum(axis=0) / (RETURNS - 1))
    return out


def slope(revenue: np.ndarray) -> float:
    """Least-squares slope of revenue on its position, NaN with fewer than two rows."""
    if len(revenue) < 2:
        return np.nan
    place = np.arange(len(revenue)) - (len(revenue) - 1) / 2
    return float(place @ (revenue - revenue.mean()) / (place @ place))


def series_as_known(bars: pd.DataFrame) -> pd.DataFrame:
    """What the series of one ticker looked like at the end of each month.

    ``bars`` has each version of a day with the months in which it was current. The result
    has a row for each day and span of months in which its values stayed the same, and one
    for each month (with ``rows``, the days known then) with the revenue trend. Days
    without revenue are left out in months in which the ticker had reported any.
    """
    bars = bars.sort_values(["date", "from_month"], na_position="first")
    starts, ends = bars["from_month"].to_numpy(), bars["until_month"].to_numpy()
    close, revenue = bars["close"].to_numpy(float), bars["revenue"].to_numpy(float)
    since, held = np.full(len(bars), -1), np.full(len(bars), np.nan)
    days, months = [], []
    for month in range(starts.min(), ends.max() + 2):  # the month after the last one ends all spans
        at = np.flatnonzero((starts <= month) & (month <= ends))
        value, reported, trend = volatility(close[at]), ~np.isnan(revenue[at]), np.nan
        if reported.any():
            at, value = at[reported], value[reported]
            trend = slope(revenue[at])
        if len(at):
            months.append((month, trend, len(at)))
        here, now = np.zeros(len(bars), bool), np.full(len(bars), np.nan)
        here[at], now[at] = True, value
        same = here & ((now == held) | (np.isnan(now) & np.isnan(held)))
        over = np.flatnonzero((since >= 0) & ~same)
        days.append(np.column_stack([over, since[over], np.full(len(over), month - 1), held[over]]))
        since[over] = -1
        new = here & (since < 0)
        since[new], held[new] = month, now[new]
    row, first, last, value = np.concatenate(days).T
    own = bars.iloc[row.astype(int)]
    daily = pd.DataFrame({"date": own["date"].to_numpy(), "close": own["close"].to_numpy(), "avg_earnings_growth": own["avg_earnings_growth"].to_numpy(),
                          "volatility": value, "revenue_trend": np.nan, "rows": np.nan, "from_month": first, "until_month": last})
    month, trend, rows = np.array(months, float).reshape(-1, 3).T
    monthly = pd.DataFrame({"date": np.nan, "close": np.nan, "avg_earnings_growth": np.nan, "volatility": np.nan,
                            "revenue_trend": trend, "rows": rows, "from_month": month, "until_month": month})
    out = pd.DataFrame({c: np.concatenate([daily[c], monthly[c]]) for c in daily.columns})
    out.insert(0, "ticker", bars["ticker"].iloc[0])
    return out
