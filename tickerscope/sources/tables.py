"""Landed input tables: expected schemas, reading and checking.

Every input lives as ``<base_dir>/<name>.parquet``. Readers check the columns a
job needs and their types up front, so a wrong input fails with a clear message
instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D, _L, _S, _TS, _DT = T.DoubleType(), T.LongType(), T.StringType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SYMBOLS = _schema(("line_no", _L), ("symbol", _S), ("unnamed_1", _S), ("unnamed_2", _S), ("unnamed_3", _S))
DAILY_BARS = _schema(
    ("ticker", _S), ("date", _DT), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
    ("adj_close", _D), ("volume", _L), ("earnings", _D), ("revenue", _D),
    ("avg_earnings_growth", _D), ("batch_id", _L), ("loaded_at", _TS),
)
INDEX_BARS = _schema(
    ("index_symbol", _S), ("date", _DT), ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _L),
)
INFO_SNAPSHOTS = _schema(("ticker", _S), ("fetched_at", _TS), ("payload", _S))
PREP_MANIFEST = _schema(
    ("run_id", _L), ("ticker", _S), ("source_mtime", _TS), ("periodicity", _S),
    ("band_min", _D), ("band_max", _D), ("prepared_at", _TS),
)
SECTOR_HISTORY = _schema(("ticker", _S), ("effective_from", _DT), ("sector", _S), ("recorded_at", _TS))

SCHEMAS = {
    "symbols": SYMBOLS,
    "daily_bars": DAILY_BARS,
    "index_bars": INDEX_BARS,
    "info_snapshots": INFO_SNAPSHOTS,
    "prep_manifest": PREP_MANIFEST,
    "sector_history": SECTOR_HISTORY,
}
# Columns that identify a row and may never be null.
KEYS = {
    "symbols": ("line_no", "symbol"),
    "daily_bars": ("ticker", "date", "batch_id", "loaded_at"),
    "index_bars": ("index_symbol", "date"),
    "info_snapshots": ("ticker", "fetched_at", "payload"),
    "prep_manifest": ("run_id", "ticker"),
    "sector_history": ("ticker", "effective_from", "recorded_at"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has every column of table ``name`` with a matching type.

    Extra columns are dropped, so later stages see exactly the expected layout.
    """
    expected = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in expected.fields if f.name not in actual]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    wrong = [
        f"{f.name}: {actual[f.name].simpleString()} (expected {f.dataType.simpleString()})"
        for f in expected.fields
        if actual[f.name] != f.dataType
        and not (isinstance(f.dataType, T.TimestampType) and isinstance(actual[f.name], T.TimestampNTZType))
    ]
    if wrong:
        raise ValueError(f"table {name} has columns of the wrong type: {wrong}")
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table and check its schema."""
    return check_schema(spark.read.parquet(table_path(base_dir, name)), name)


def check_keys(df: DataFrame, name: str) -> DataFrame:
    """Fail if a key column of table ``name`` holds a null.

    The filter reaches the scan, which skips file parts without nulls by their statistics.
    """
    for key in KEYS[name]:
        if not df.where(F.col(key).isNull()).isEmpty():
            raise ValueError(f"table {name} has rows without {key}")
    return df
