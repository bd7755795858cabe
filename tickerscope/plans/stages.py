"""Stored stages shared by the jobs.

The expensive intermediate tables (current bars, enriched rows, the daily table,
the panel, the winners) are written once under the session's shared workspace
and read back. Writing cuts the lineage -- a lost executor recomputes from the
stored files, not from the raw deliveries -- and within one session a later job
with the same inputs and settings reuses the stored table instead of
recomputing it. The version of the input files is part of what must be the same,
so new deliveries are never answered from older tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerscope.sources import store

_STAGES: dict[tuple, DataFrame] = {}
# Other per-session caches of stored results (such as trained models), cleared together with the stages.
_CACHES: list[dict] = [_STAGES]


def register_cache(cache: dict) -> dict:
    """Have :func:`forget_stages` clear ``cache`` too; returns it."""
    _CACHES.append(cache)
    return cache


def stage(spark: SparkSession, name: str, key: tuple, build: Callable[[], DataFrame], stored: bool = False) -> DataFrame:
    """The stored result of ``build()`` for this session, stage name and key, whose first part is the input folder.

    With ``stored`` the builder writes its own output and returns a DataFrame
    over it; otherwise the result is written here.
    """
    k = _full_key(spark, name, key)
    if k not in _STAGES:
        df = build()
        _STAGES[k] = df if stored else store.materialize(df, store.fresh_dir(spark, name))
    return _STAGES[k]


def _full_key(spark: SparkSession, name: str, key: tuple) -> tuple:
    return (spark.sparkContext.applicationId, name, key, store.version(spark, key[0]))


def remember(spark: SparkSession, name: str, key: tuple, df: DataFrame) -> None:
    """Have later calls of :func:`stage` use ``df``, a stored table made from the current inputs."""
    _STAGES[_full_key(spark, name, key)] = df


def forget_stages() -> None:
    """Forget every stored stage and registered cache of this process."""
    for cache in _CACHES:
        cache.clear()
