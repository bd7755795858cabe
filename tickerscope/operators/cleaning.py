"""Cleaning: empty-column detection, median imputation and the market-cap screen.

Exact medians
-------------
A column's median is the value at one (odd count) or two (even count) ranks
of its sorted values. Those values are found by narrowing a value interval
with histograms, in passes over the rows themselves:

1. one aggregate gives every column's count, minimum and maximum;
2. each histogram pass splits every open interval into ``BUCKETS`` equal
   buckets and counts rows, smallest and largest value per bucket: a grouped
   count whose partial aggregate holds at most intervals x ``BUCKETS`` rows per
   task, so nothing like a column is ever shuffled. The bucket that holds the
   wanted rank becomes the next interval (bounded by its actual smallest and
   largest value), and the rows below it are added to the rank offset;
3. an interval holding one value is the answer; one holding at most
   ``FINAL_ROW_LIMIT`` rows is resolved exactly from its sorted values,
   gathered by one aggregate (a bounded list per interval).

With a thousand buckets, two histogram passes narrow a billion rows to about a
thousand. No pass gathers a column into one task or sorts a whole column.

Columns that repeat one value over many rows, such as a ticker's attributes on all of
its days, can be named to :func:`profile`. Rows equal in them are then counted once, and
the passes over these columns read the counted rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.config import CRORE
from tickerscope.sources import store

BUCKETS = 1024
FINAL_ROW_LIMIT = 50_000

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def column_counts(df: DataFrame) -> DataFrame:
    """One row per column: its name and number of non-null values."""
    wide = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "non_null").select(
        "column_name", F.col("non_null").cast("bigint")
    )


def non_empty_columns(df: DataFrame) -> DataFrame:
    """Columns holding at least one value, with their non-null counts."""
    return column_counts(df).where(F.col("non_null") > 0)


@dataclass(frozen=True)
class Profile:
    """Row count, non-null count of every column and (min, max) of every numeric column.

    ``counted`` holds the distinct rows of the columns that repeat their values, with how
    often each occurs (``COUNT``); ``counted_rows`` is the number of its rows.
    """

    rows: int
    counts: dict[str, int]
    ranges: dict[str, tuple[float | None, float | None]]
    counted: DataFrame | None = None
    counted_rows: int = 0


# The column of counted rows that says how many rows each stands for.
COUNT = "__count"


def _long(df: DataFrame, cols: list[str]) -> DataFrame:
    """(c, v) rows: column name and value (as double) of every listed column of every row.

    Counted rows keep their ``COUNT``. An ``unpivot`` (one Expand operator inside generated code) rather than an
    exploded array of structs, which is several times slower per value.
    """
    ids = [COUNT] if COUNT in df.columns else []
    return df.select(*ids, *[_double(c).alias(c) for c in cols]).unpivot(ids, cols, "c", "v")


def _count_of(df: DataFrame) -> Column:
    """For how many rows a row of ``df`` stands."""
    return F.col(COUNT) if COUNT in df.columns else F.lit(1)


def profile(df: DataFrame, repeated: Iterable[str] = ()) -> Profile:
    """The :class:`Profile` of ``df``.

    Rows equal in the columns ``repeated`` are counted first, and these columns are
    profiled over the counted rows. The result is the same for any choice of them; it
    saves work where few of their rows differ.
    """
    repeated = [c for c in df.columns if c in set(repeated)]
    if not repeated:
        return _profile(df)
    counted = df.groupBy(*repeated).agg(F.count(F.lit(1)).alias(COUNT))
    counted = store.materialize(counted, store.fresh_dir(df.sparkSession, "counted"))
    known, others = _profile(counted), _profile(df.drop(*repeated))
    return Profile(others.rows, others.counts | known.counts, others.ranges | known.ranges, counted, counted.count())


def _profile(df: DataFrame) -> Profile:
    """The :class:`Profile` of ``df``, in one pass.

    Values are laid out long and aggregated per column, so the aggregate keeps
    three buffers whatever the width of ``df`` (a single aggregate with three
    fields per column would exceed the field limit of Spark's code generation).
    """
    columns, nums = [c for c in df.columns if c != COUNT], set(numeric_columns(df))
    # Every column as a double: numerics by value, others as 0 where present; a constant counts the rows.
    as_values = df.select(F.lit(0.0).alias("__rows"), *[c for c in df.columns if c == COUNT], *[
        (_double(c) if c in nums else F.when(F.col(c).isNotNull(), F.lit(0.0))).alias(c) for c in columns])
    long = _long(as_values, ["__rows", *columns])
    n = F.sum(F.when(F.col("v").isNotNull(), F.col(COUNT)).otherwise(0)) if COUNT in df.columns else F.count("v")
    stats = {r["c"]: r for r in long.groupBy("c").agg(n.alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    counts = {c: stats[c]["n"] if c in stats else 0 for c in columns}
    ranges = {c: (stats[c]["lo"], stats[c]["hi"]) if c in stats else (None, None) for c in columns if c in nums}
    return Profile(stats["__rows"]["n"] if "__rows" in stats else 0, counts, ranges)


def null_profile(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and non-null count of every column, in one aggregate pass."""
    r = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]).first().asDict()
    return r.pop("__rows"), r


def drop_empty_columns(df: DataFrame, counts: dict[str, int] | None = None) -> DataFrame:
    """``df`` without the columns that are NULL in every row."""
    counts = counts if counts is not None else null_profile(df)[1]
    return df.select(*[c for c in df.columns if c == COUNT or counts[c] > 0])


def _double(c: str):
    return F.col(c).cast("double")


def exact_medians(df: DataFrame, cols: Iterable[str], known: Profile | None = None) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count); None when empty.

    ``known`` is a :class:`Profile` of ``df`` already taken, which saves the
    first pass.
    """
    cols = list(cols)
    if not cols:
        return {}
    known = known if known is not None else profile(df.select(*cols))
    repeated = [c for c in cols if known.counted is not None and c in known.counted.columns]
    found = _medians(df, [c for c in cols if c not in repeated], known, known.rows)
    if repeated:
        found |= _medians(known.counted, repeated, known, known.counted_rows)
    return {c: found[c] for c in cols}


def _medians(df: DataFrame, cols: list[str], known: Profile, held: int) -> dict[str, float | None]:
    """The medians of columns of ``df``, a table of ``held`` rows or counted rows."""
    out: dict[str, float | None] = {c: None for c in cols}
    # One search per wanted rank (0-based): its column, value interval and the rows below that interval.
    searches = []
    for i, c in enumerate(cols):
        n = known.counts[c]
        lo, hi = known.ranges[c]
        for rank in sorted({(n - 1) // 2, n // 2}) if n else []:
            searches.append({"col": i, "rank": rank, "lo": lo, "hi": hi, "below": 0, "rows": min(n, held), "value": None})
    while True:  # every pass splits each interval that still holds different values
        for sr in searches:
            if sr["value"] is None and sr["lo"] == sr["hi"]:
                sr["value"] = sr["lo"]
        wide = [sr for sr in searches if sr["value"] is None and sr["rows"] > FINAL_ROW_LIMIT]
        if not wide:
            break
        _histogram_pass(df, cols, wide)
    rest = [sr for sr in searches if sr["value"] is None]
    if rest:
        _rank_pass(df, cols, rest)
    for i, c in enumerate(cols):
        vals = [sr["value"] for sr in searches if sr["col"] == i]
        if vals:
            out[c] = sum(vals) / len(vals)
    return out


def _intervals(searches: list[dict]) -> dict[tuple, int]:
    """Distinct (column, lo, hi) intervals of the searches, numbered; searches sharing one are read once."""
    ids: dict[tuple, int] = {}
    for sr in searches:
        ids.setdefault((sr["col"], sr["lo"], sr["hi"]), len(ids))
    return ids


def _in_interval_rows(df: DataFrame, cols: list[str], intervals: dict[tuple, int]) -> DataFrame:
    """(c, v, k, lo, hi) rows: one per row and interval k that the row's value of k's column falls into.

    Values are laid out long and joined with the interval table -- at most two
    intervals per column, broadcast -- by column name. Values outside the column's
    intervals are dropped before the join.
    """
    used = [cols[i] for i in sorted({col for col, _, _ in intervals})]
    ends = {c: [float(x) for col, lo, hi in intervals if cols[col] == c for x in (lo, hi)] for c in used}
    df = df.select(*[c for c in df.columns if c == COUNT], *[
        F.when(_double(c).between(F.lit(min(ends[c])), F.lit(max(ends[c]))), _double(c)).alias(c) for c in used])
    table = df.sparkSession.createDataFrame(
        [(cols[col], k, float(lo), float(hi)) for (col, lo, hi), k in intervals.items()],
        "c string, k int, lo double, hi double")
    return _long(df, used).where("v IS NOT NULL").join(F.broadcast(table), "c").where(F.col("v").between(F.col("lo"), F.col("hi")))


def _histogram_pass(df: DataFrame, cols: list[str], searches: list[dict]) -> None:
    """Narrow each search to the bucket of its interval that holds its rank."""
    intervals = _intervals(searches)
    v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
    scaled = (v * 0.5 - lo * 0.5) / (hi * 0.5 - lo * 0.5) * BUCKETS
    hist = _in_interval_rows(df, cols, intervals).withColumn(
        "b", F.least(F.floor(scaled), F.lit(BUCKETS - 1)).cast("int")).groupBy("k", "b").agg(
        F.sum(_count_of(df)).alias("cnt"), F.count(F.lit(1)).alias("held"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    buckets: dict[int, list] = {}
    for r in hist.collect():
        buckets.setdefault(r["k"], []).append(r)
    for sr in searches:
        before = sr["below"]
        for r in sorted(buckets.get(intervals[(sr["col"], sr["lo"], sr["hi"])], []), key=lambda r: r["b"]):
            if before + r["cnt"] > sr["rank"]:
                sr.update(below=before, lo=r["vmin"], hi=r["vmax"], rows=r["held"])
                break
            before += r["cnt"]


def _rank_pass(df: DataFrame, cols: list[str], searches: list[dict]) -> None:
    """Resolve each search exactly from the sorted values of its interval.

    Every interval here holds at most ``FINAL_ROW_LIMIT`` rows (known from the
    histogram that produced it), so each interval's values are gathered as one
    bounded, sorted list, next to the number of rows that each value stands for.
    """
    intervals = _intervals(searches)
    entry = F.struct("v", _count_of(df).alias("n"))
    lists = _in_interval_rows(df, cols, intervals).groupBy("k").agg(F.sort_array(F.collect_list(entry)).alias("e"))
    values = {r["k"]: (r["v"], np.cumsum(r["n"])) for r in lists.select("k", "e.v", "e.n").collect()}
    for sr in searches:
        vs, ends = values[intervals[(sr["col"], sr["lo"], sr["hi"])]]
        sr["value"] = vs[int(np.searchsorted(ends, sr["rank"] - sr["below"], side="right"))]


def grouped_medians(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """(group, median_<column>...): the exact median of each column within each group, NULL without values.

    Distinct values are counted, ordered over all partitions and numbered from the counts
    of the partitions before, so no task holds a group. ``df`` should be a stored table.
    """
    spark, of = df.sparkSession, [group, "c"]
    long = df.select(group, *[_double(c).alias(c) for c in cols]).unpivot([group], cols, "c", "v").where("v IS NOT NULL")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = long.groupBy(*of, "v").agg(F.count("*").alias("n")).repartitionByRange(parts, *of, "v").withColumn("part", F.spark_partition_id())
    ordered = store.materialize(ordered, store.fresh_dir(spark, "medians"))
    sizes = ordered.groupBy(*of, "part").agg(F.sum("n").alias("own"))  # one row per column, group and partition it lies in
    before = Window.partitionBy(*of).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*of, "part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"), F.sum("own").over(Window.partitionBy(*of)).alias("all"))
    within = Window.partitionBy(*of, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.join(sizes, [*of, "part"]).withColumn("end", F.col("before") + F.sum("n").over(within))
    # The places of the two middle values; for an odd number of rows they are one.
    middle = placed.where((F.col("end") > F.floor((F.col("all") - 1) / 2)) & (F.col("end") - F.col("n") <= F.floor(F.col("all") / 2)))
    medians = middle.groupBy(*of).agg(((F.min("v") + F.max("v")) / 2).alias("median"))
    return df.select(group).distinct().join(medians.groupBy(group).pivot("c", cols).agg(F.first("median")), group, "left").select(
        group, *[F.col(c).alias(f"median_{c}") for c in cols])


# Values whose logarithms differ by less than one of this many parts of 1 can share a bucket.
LOG_BUCKETS = 64


def _log_bucket(v: Column) -> Column:
    """A whole number that never falls as ``v`` grows; logarithms of doubles lie within 750 of 0."""
    size = lambda x: F.floor(F.ln(x) * LOG_BUCKETS) + 1000 * LOG_BUCKETS
    return F.when(v > 0, size(v)).when(v < 0, -size(-v)).otherwise(0).cast("int")


def span_medians(values: DataFrame) -> DataFrame:
    """(month, c, median): the exact median of each column ``c`` in each month.

    ``values`` has c, v, n, from_month and until_month: ``n`` rows hold ``v`` in each month of
    the span. It is read twice and should come from a stored table. The first pass counts rows by
    bucket where spans begin and end; no row is repeated for its months. The second one
    looks only at the values of the buckets in which the middle rows lie.
    """
    values = values.where("v IS NOT NULL").withColumn("b", _log_bucket(F.col("v")))
    ends = F.inline(F.array(F.struct(F.col("from_month").alias("month"), F.col("n").alias("more")),
                            F.struct((F.col("until_month") + 1).alias("month"), (-F.col("n")).alias("more"))))
    steps = values.select("c", "b", ends).groupBy("c", "b", "month").agg(F.sum("more").alias("more"))
    # From here on there is a row for each column, bucket and month at most.
    w = Window.partitionBy("c", "b").orderBy("month")
    held = steps.select("c", "b", "month", F.sum("more").over(w).alias("rows"), (F.lead("month").over(w) - 1).alias("until")).where("rows > 0")
    held = held.select("c", "b", "rows", F.explode(F.sequence("month", "until")).alias("month"))
    whole = Window.partitionBy("c", "month")
    below = F.sum("rows").over(whole.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    placed = held.withColumn("below", below).withColumn("all", F.sum("rows").over(whole))
    first, last = F.floor((F.col("all") - 1) / 2), F.floor(F.col("all") / 2)  # places of the two middle rows; one if their number is odd
    wanted = placed.where((F.col("below") + F.col("rows") > first) & (F.col("below") <= last)).drop("rows")
    near = values.join(F.broadcast(wanted), ["c", "b"]).where("month BETWEEN from_month AND until_month")
    near = near.groupBy("c", "month", "b", "below", "all", "v").agg(F.sum("n").alias("n"))
    within = Window.partitionBy("c", "month", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    middle = near.withColumn("end", F.col("below") + F.sum("n").over(within)).where((F.col("end") > first) & (F.col("end") - F.col("n") <= last))
    return middle.groupBy("month", "c").agg(((F.min("v") + F.max("v")) / 2).alias("median"))


def impute_with(df: DataFrame, fills: dict[str, float | None], as_double: Iterable[str]) -> DataFrame:
    """Cast ``as_double`` columns to double and fill their NULLs from ``fills``."""
    convert = set(as_double)
    out = []
    for c in df.columns:
        if c in convert:
            v = fills.get(c)
            col = _double(c)
            out.append((F.coalesce(col, F.lit(v).cast("double")) if v is not None else col).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def columns_with_gaps(df: DataFrame, cols: list[str], known: Profile | None = None) -> list[str]:
    """Columns of ``cols`` with at least one NULL and one value: the only ones a fill changes."""
    rows, counts = (known.rows, known.counts) if known is not None else null_profile(df.select(*cols))
    return [c for c in cols if 0 < counts[c] < rows]


def impute_median(df: DataFrame, keep: Iterable[str] = ("ticker", "date"), known: Profile | None = None) -> DataFrame:
    """Fill each numeric column's NULLs with its exact median over all rows; numerics become double.

    ``known`` is a :class:`Profile` of ``df`` already taken.
    """
    cols = numeric_columns(df, exclude=keep)
    known = known if known is not None else profile(df)
    return impute_with(df, exact_medians(df, columns_with_gaps(df, cols, known), known), cols)


def fill_gaps(df: DataFrame, keep: Iterable[str] = ("ticker", "date")) -> DataFrame:
    """``df`` without its empty columns and with exact medians for NULLs.

    Where ``df`` has ``COUNT``, each row stands for so many rows in the medians.
    """
    known = profile(df)
    return impute_median(drop_empty_columns(df, known.counts), [*keep, COUNT], known)


def approx_medians(df: DataFrame, cols: Iterable[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """Approximate medians from mergeable quantile sketches (rank error about 1/accuracy).

    Each value returned is a value of the column. Every task makes a sketch of each column;
    those of one column are merged apart from the others, not all of them in one task.
    """
    cols = list(cols)
    if not cols:
        return {}
    found = _long(df, cols).where("v IS NOT NULL").groupBy("c").agg(F.percentile_approx("v", 0.5, accuracy).alias("m")).collect()
    return dict.fromkeys(cols) | {r["c"]: r["m"] for r in found}


def impute_median_approx(df: DataFrame, keep: Iterable[str] = ("ticker", "date"), accuracy: int = 10_000) -> DataFrame:
    cols = numeric_columns(df, exclude=keep)
    return impute_with(df, approx_medians(df, columns_with_gaps(df, cols), accuracy), cols)


class EmptyScreenError(RuntimeError):
    """The market-cap screen left no rows."""


def to_crore(df: DataFrame, column: str = "market_cap") -> DataFrame:
    if column not in df.columns:
        raise ValueError(f"column {column} is required for the market-cap screen")
    return df.withColumn(column, F.col(column) / CRORE)


def screen_market_cap(df: DataFrame, lo: float, hi: float, column: str = "market_cap", check: bool = True) -> DataFrame:
    """Rows whose market cap (already in crore) lies in ``[lo, hi]``; NULL caps drop.

    With ``check`` an empty result stops the job with :class:`EmptyScreenError`.
    """
    kept = df.where(F.col(column).between(F.lit(float(lo)), F.lit(float(hi))))
    if check and kept.isEmpty():
        raise EmptyScreenError(f"no rows have a market cap between {lo} and {hi} crore")
    return kept
