"""Joins in which a few keys may hold most of the rows, or that keep columns of any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def own_columns(rows: DataFrame) -> list[Column]:
    """All columns of ``rows``, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns]


def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``table``; rows without an entry there get nulls.

    ``table`` has one row for each combination of ``keys`` and counts in ``n`` (which is
    not returned) how many of ``rows`` hold it. At most ``SHARE`` keys can hold over one
    in ``SHARE`` of all rows: those are broadcast, so that their rows stay where they are,
    and only the others are shuffled.
    """
    limit = (table.agg(F.sum("n")).first()[0] or 0) // SHARE
    heavy, light = table.where(F.col("n") > limit).drop("n"), table.where(F.col("n") <= limit).drop("n")
    there = rows.join(F.broadcast(heavy), keys)
    rest = rows.join(F.broadcast(heavy.select(keys)), keys, "left_anti").join(light, keys, "left")
    return there.unionByName(rest)
