"""The distributed jobs against plain SQL statements of the same rules, run in DuckDB."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from tickerscope.plans import enrich, ingest, prepare, reference_sql

TABLES = ["symbols", "daily_bars", "index_bars", "info_snapshots", "prep_manifest"]

CASES = [
    ("load_universe", ingest.load_universe, reference_sql.UNIVERSE_SQL, ["symbol"]),
    ("first_n_tickers", ingest.first_n_tickers, reference_sql.FIRST_TEN_TICKERS_SQL, ["symbol"]),
    ("scan_bars", ingest.scan_bars, reference_sql.CURRENT_BARS_SQL, ["ticker", "date"]),
    ("scan_index", ingest.scan_index, reference_sql.INDEX_CLOSES_SQL, ["index_symbol", "date"]),
    ("validate_bars", ingest.validate_bars, reference_sql.VALIDATE_BARS_SQL, ["ticker"]),
    ("stale_tickers", ingest.stale_tickers, reference_sql.STALE_TICKERS_SQL, ["ticker"]),
    ("daily_returns", enrich.daily_returns, reference_sql.DAILY_RETURNS_SQL, ["ticker", "date"]),
    ("index_returns", enrich.index_returns, reference_sql.INDEX_RETURNS_SQL, ["index_symbol", "date"]),
    ("aligned_returns", enrich.aligned_returns, reference_sql.ALIGNED_RETURNS_SQL, ["ticker", "date"]),
    ("market_beta", enrich.market_beta, reference_sql.MARKET_BETA_SQL, ["ticker"]),
    ("change_52w", enrich.change_52w, reference_sql.CHANGE_52W_SQL, ["ticker", "date"]),
    ("earnings_growth_rate", enrich.earnings_growth_rate, reference_sql.EARNINGS_GROWTH_RATE_SQL, ["ticker", "date"]),
    ("rolling_volatility", enrich.rolling_volatility, reference_sql.ROLLING_VOLATILITY_SQL, ["ticker", "date"]),
    ("moving_averages", enrich.moving_averages, reference_sql.MOVING_AVERAGES_SQL, ["ticker", "date"]),
    ("revenue_trend", enrich.revenue_trend, reference_sql.REVENUE_TREND_SQL, ["ticker", "date"]),
    ("resample_last", prepare.resample_last_bars, reference_sql.MONTHLY_LAST_SQL, ["ticker", "period"]),
]


@pytest.fixture(scope="module")
def duck(data_dir):
    def connect(folder):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
        return con

    return connect


def _normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object and len(df[c].dropna()) and hasattr(df[c].dropna().iloc[0], "year"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, duck, folder, name, job, sql, keys):
    got = _normalise(job(spark, f"{data_dir}/{folder}").toPandas(), keys)
    want = _normalise(duck(folder).execute(sql).df()[list(got.columns)], keys)
    assert len(got) == len(want)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), c
            m = ~np.isnan(a)
            assert np.allclose(a[m], b[m], rtol=1e-9, atol=1e-12), c
        else:
            assert a.astype(object).where(a.notna(), None).tolist() == b.astype(object).where(b.notna(), None).tolist(), c
