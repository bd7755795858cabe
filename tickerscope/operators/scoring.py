"""Scaling, objective, weight fitting and ranking of panel rows.

For a period t the ranking sees ``H(t)``: every complete panel row (no NULL
score metric) with ``period <= t``. Metrics are min-max scaled over H(t) --
MINIMIZE metrics flipped -- and scored ``s = sum_j w_j z_j``.

Nothing here loops over periods on the driver:

* per-period aggregates (counts, minima, maxima, centred sums and
  cross-products) are taken once in a grouped pass, and running windows over the
  period table -- one row per calendar period -- turn them into the statistics of
  every H(t);
* the weights of all periods are solved in parallel with ``applyInPandas``
  grouped by period, from those statistics alone;
* scoring expands each row to the periods at or after its own with an
  ``explode`` (at most one output row per calendar period), joins the small
  per-period coefficient table by equality, and keeps each period's best row
  with a grouped ``min`` over a struct, which combines map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.config import (
    DIVERSITY_BONUS, METRICS, MINIMIZE, VARIANCE_PENALTY, VOLATILITY_PENALTY, WEIGHT_MAX, WEIGHT_MIN,
)
from tickerscope.functions.columns import round9
from tickerscope.functions.udfs import ship_by_value
from tickerscope.operators import solver as _solver_module
from tickerscope.operators.solver import solve_weights

ship_by_value(_solver_module)


def present_metrics(df: DataFrame, metrics: Iterable[str] = METRICS) -> list[str]:
    return [m for m in metrics if m in df.columns]


def complete_rows(panel: DataFrame, metrics: list[str]) -> DataFrame:
    cond = F.lit(True)
    for m in metrics:
        cond = cond & F.col(m).isNotNull()
    return panel.where(cond)


def z_column(metric: str, x: Column, lo: Column, hi: Column) -> Column:
    """Min-max scaled value, 0 for a constant metric; MINIMIZE metrics flipped."""
    z = F.when(hi > lo, F.try_divide(x - lo, hi - lo)).otherwise(F.lit(0.0))
    return (F.lit(1.0) - z) if metric in MINIMIZE else z


def _z_names(metrics: Iterable[str]) -> list[str]:
    return [f"z_{m}" for m in metrics]


def minmax_scale(panel: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Every score metric of the complete rows scaled to [0, 1] over all of them."""
    metrics = list(metrics)
    present = present_metrics(panel, metrics)
    rows = complete_rows(panel, present)
    bounds = rows.agg(*[F.min(m).alias(f"lo_{m}") for m in present],
                      *[F.max(m).alias(f"hi_{m}") for m in present]).first() if present else None
    cols = []
    for m in metrics:
        if m in present and bounds is not None and bounds[f"lo_{m}"] is not None:
            cols.append(z_column(m, F.col(m), F.lit(bounds[f"lo_{m}"]), F.lit(bounds[f"hi_{m}"])).alias(f"z_{m}"))
        else:
            cols.append(F.lit(None).cast("double").alias(f"z_{m}"))
    return rows.select("ticker", "period", *cols)


# ---------------------------------------------------------------------------
# Expanding history


def panel_periods(panel: DataFrame) -> list:
    """Sorted distinct panel periods (one per calendar period, a bounded list)."""
    return [r[0] for r in panel.select("period").distinct().orderBy("period").collect()]


def expand_history(rows: DataFrame, periods: list) -> DataFrame:
    """Each row once for every as_of period at or after its own period."""
    if not periods:
        return rows.withColumn("as_of", F.lit(None).cast("date")).where(F.lit(False))
    arr = F.array(*[F.lit(p) for p in periods])
    return rows.withColumn("as_of", F.explode(F.filter(arr, lambda p: p >= F.col("period"))))


def _offsets(rows: DataFrame, metrics: list[str]) -> dict[str, float]:
    """Centre of each metric, subtracted before summing products to limit cancellation."""
    if not metrics:
        return {}
    r = rows.agg(*[F.avg(m).alias(m) for m in metrics]).first()
    return {m: float(r[m]) if r[m] is not None else 0.0 for m in metrics}


def _moment_aggs(metrics: list[str], offsets: Mapping[str, float], has_vol: bool) -> list[Column]:
    d = {m: F.col(m) - F.lit(offsets[m]) for m in metrics}
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.min(m).alias(f"lo{j}") for j, m in enumerate(metrics)]
    aggs += [F.max(m).alias(f"hi{j}") for j, m in enumerate(metrics)]
    aggs += [F.sum(d[m]).alias(f"s{j}") for j, m in enumerate(metrics)]
    aggs += [
        F.sum(d[a] * d[b]).alias(f"p{i}_{j}")
        for i, a in enumerate(metrics) for j, b in enumerate(metrics) if i <= j
    ]
    aggs.append(F.sum(F.col("volatility")).alias("vol_sum") if has_vol else F.lit(0.0).alias("vol_sum"))
    return aggs


def history_moments(panel: DataFrame, metrics: list[str]) -> tuple[DataFrame, dict[str, float]]:
    """Statistics of every H(t): one row per panel period whose history is non-empty.

    Columns: as_of, n, lo{j}, hi{j}, centred sums s{j}, cross-products p{i}_{j},
    vol_sum, distinct_tickers and diversity.
    """
    rows = complete_rows(panel, metrics)
    offsets = _offsets(rows, metrics)
    has_vol = "volatility" in panel.columns
    per = rows.groupBy("period").agg(*_moment_aggs(metrics, offsets, has_vol))
    firsts = rows.groupBy("ticker").agg(F.min("period").alias("period")).groupBy("period").agg(
        F.count(F.lit(1)).alias("new_tickers"))
    allp = panel.select("period").distinct().join(per, "period", "left").join(firsts, "period", "left")
    # One row per calendar period: a bounded table, ordered in one task.
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    sums = ["n", "vol_sum", "new_tickers"] + [f"s{j}" for j in range(len(metrics))] + [
        f"p{i}_{j}" for i in range(len(metrics)) for j in range(len(metrics)) if i <= j]
    cols = [F.col("period").alias("as_of")]
    cols += [F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c) for c in sums]
    cols += [F.min(f"lo{j}").over(w).alias(f"lo{j}") for j in range(len(metrics))]
    cols += [F.max(f"hi{j}").over(w).alias(f"hi{j}") for j in range(len(metrics))]
    running = allp.select(*cols).where(F.col("n") > 0)
    running = running.withColumnRenamed("new_tickers", "distinct_tickers").withColumn(
        "diversity", F.col("distinct_tickers") / F.col("n"))
    return running, offsets


def group_moments(rows: DataFrame, metrics: list[str], key: Column) -> tuple[DataFrame, dict[str, float]]:
    """Statistics of one history per value of ``key`` (same columns as :func:`history_moments`)."""
    offsets = _offsets(rows, metrics)
    has_vol = "volatility" in rows.columns
    g = rows.withColumn("as_of", key).groupBy("as_of").agg(
        *_moment_aggs(metrics, offsets, has_vol), F.count_distinct("ticker").alias("distinct_tickers"))
    return g.withColumn("diversity", F.col("distinct_tickers") / F.col("n")), offsets


SOLUTION = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("mean_score", T.DoubleType()),
    T.StructField("var_score", T.DoubleType()),
    T.StructField("volatility_term", T.DoubleType()),
    T.StructField("diversity", T.DoubleType()),
    T.StructField("utility", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def _solver(metrics: list[str], offsets: Mapping[str, float], fixed: list[float] | None,
            has_vol: bool, bonus: float):
    k = len(metrics)
    flip = np.array([m in MINIMIZE for m in metrics])
    c = np.array([offsets[m] for m in metrics], dtype=float)
    iu = [(i, j) for i in range(k) for j in range(k) if i <= j]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            n = int(r["n"])
            lo = np.array([r[f"lo{j}"] for j in range(k)], dtype=float)
            hi = np.array([r[f"hi{j}"] for j in range(k)], dtype=float)
            s = np.array([r[f"s{j}"] for j in range(k)], dtype=float)
            p = np.zeros((k, k))
            for i, j in iu:
                p[i, j] = p[j, i] = r[f"p{i}_{j}"]
            span = hi - lo
            a = np.divide(1.0, span, out=np.zeros(k), where=span > 0)
            alpha = np.where(flip, -a, a)
            beta = np.where(flip, 1.0 + a * lo, -a * lo)
            here = ~np.isnan(lo)  # a metric without any value in this history gets no weight
            mean_x = s / n + c
            mu = alpha * mean_x + beta
            cov = None
            if n > 1:
                cov_x = (p - np.outer(s, s) / n) / (n - 1)
                cov = np.outer(alpha, alpha) * cov_x
            if fixed is not None:
                w, ok = np.array(fixed, dtype=float), True
            elif cov is None or not here.any():
                w, ok = here / max(1, here.sum()), False
            else:
                w = np.zeros(k)
                w[here], ok = solve_weights(mu[here], cov[np.ix_(here, here)], WEIGHT_MIN, WEIGHT_MAX)
                mu, cov = np.where(here, mu, 0.0), np.where(np.outer(here, here), cov, 0.0)
            mean_s = float(w @ mu) if k else 0.0
            var_s = float(w @ cov @ w) if cov is not None else None
            vol = float(r["vol_sum"]) / n if has_vol else 0.0
            div = float(r["diversity"])
            util = None
            if var_s is not None:
                util = mean_s - VARIANCE_PENALTY * var_s - VOLATILITY_PENALTY * vol + DIVERSITY_BONUS * div + bonus
            out.append((r["as_of"], n, mean_s, var_s, vol, div, util, bool(ok), [float(x) for x in w]))
        return pd.DataFrame(out, columns=SOLUTION.fieldNames())

    return solve


def solve_histories(moments: DataFrame, metrics: list[str], offsets: Mapping[str, float],
                    fixed: Mapping[str, float] | None = None, has_vol: bool = True, bonus: float = 0.0) -> DataFrame:
    """Weights, objective terms and utility of every history, solved in parallel.

    With ``fixed`` the given weights (by metric name) are evaluated instead of
    fitted. ``bonus`` is a constant added to the utility (the peer affinity term).
    """
    vec = [float(fixed[m]) for m in metrics] if fixed is not None else None
    return moments.groupBy("as_of").applyInPandas(_solver(metrics, offsets, vec, has_vol, bonus), SOLUTION)


def equal_weights(metrics: list[str]) -> dict[str, float]:
    return {m: 1.0 / len(metrics) for m in metrics} if metrics else {}


def weights_long(solution: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per (as_of, metric) with its weight, the utility and the converged flag."""
    names = F.array(*[F.lit(m) for m in metrics])
    return solution.select(
        "as_of", F.explode(F.arrays_zip(names.alias("metric"), F.col("weights").alias("weight"))).alias("e"),
        "utility", "converged",
    ).select("as_of", "e.metric", "e.weight", "utility", "converged")


def scored_history(panel: DataFrame, metrics: list[str], coefficients: DataFrame) -> DataFrame:
    """(as_of, ticker, period, s, raw metrics) for every row of every H(t).

    ``coefficients`` has as_of, lo{j}, hi{j} and a ``weights`` array.
    """
    rows = complete_rows(panel, metrics).select("ticker", "period", *metrics)
    fan = expand_history(rows, panel_periods(panel))
    coef = coefficients.select("as_of", "weights", *[f"lo{j}" for j in range(len(metrics))],
                               *[f"hi{j}" for j in range(len(metrics))])
    return fan.join(coef, "as_of").select("as_of", "ticker", "period", score_column(metrics).alias("s"), *metrics)


def score_column(metrics: list[str]) -> Column:
    """Weighted sum of the scaled metrics, from a row joined with its history's coefficients."""
    s = F.lit(0.0)
    for i, m in enumerate(metrics):
        s = s + F.col("weights")[i] * z_column(m, F.col(m), F.col(f"lo{i}"), F.col(f"hi{i}"))
    return s


# Days since 1970 are below this until the year 2243.
DAYS = 100_000


def best_of_history(panel: DataFrame, metrics: list[str], coefficients: DataFrame) -> DataFrame:
    """The winner of every H(t), with the ties of :func:`best_rows`.

    One pass over all histories keeps for each t one whole number: the score in steps of
    1e-9, then how early the row's period is. Its maximum combines map-side in generated
    code, without a sort. Only the rows of the winning periods, which each t reads once,
    are then looked at again for the ticker.
    """
    rank = F.round(round9(F.col("s")) * 1e9).cast("long") * DAYS + (DAYS - 1 - F.unix_date("period"))
    top = scored_history(panel, metrics, coefficients).groupBy("as_of").agg(F.max(rank).alias("top"))
    top = coefficients.join(top, "as_of").withColumn("period", F.date_from_unix_date((DAYS - 1 - F.pmod("top", F.lit(DAYS))).cast("int")))
    rows = complete_rows(panel, metrics).select("ticker", "period", *metrics).join(F.broadcast(top), "period")  # one row per calendar period
    tied = rows.withColumn("s", score_column(metrics)).where(rank == F.col("top"))
    best = tied.groupBy("as_of", "period").agg(F.min(F.struct("ticker", "s")).alias("b"))
    return best.select(F.col("as_of").alias("period"), F.col("b.ticker").alias("best_ticker"), F.col("b.s").alias("total_score"),
                       F.col("period").alias("winner_period"))


def best_rows(scored: DataFrame, key: str = "as_of") -> DataFrame:
    """Highest-scoring row per key: ties by s rounded to 9 places, then earlier period, then ticker."""
    rounded = round9(F.col("s"))
    # The highest score of each period, one row per period, picks the few tied rows without sorting all others.
    top = scored.groupBy(key).agg(F.max(rounded).alias("_top"))
    tied = scored.join(F.broadcast(top), key).where(rounded == F.col("_top"))
    best = tied.groupBy(key).agg(F.min(F.struct("period", "ticker", "s")).alias("b"))
    return best.select(
        F.col(key).alias("period"), F.col("b.ticker").alias("best_ticker"),
        F.col("b.s").alias("total_score"), F.col("b.period").alias("winner_period"),
    )


def winner_transitions(scored: DataFrame) -> DataFrame:
    """Per period of ``scored`` (as_of, ticker, period, s): the winner, the one before, and the best other ticker.

    Ties go as in :func:`best_rows`. The first period has no previous winner, and a
    history with one ticker no runner-up.
    """
    order = [F.desc("_k"), "period", "ticker"]
    rows = scored.select("as_of", "ticker", "period", "s", round9(F.col("s")).alias("_k"))
    own = F.row_number().over(Window.partitionBy("as_of", "ticker").orderBy(*order))
    rows = rows.withColumn("_own", own).where("_own = 1")
    rows = rows.withColumn("_place", F.row_number().over(Window.partitionBy("as_of").orderBy(*order))).where("_place <= 2")
    of = lambda place, column: F.max(F.when(F.col("_place") == place, F.col(column)))
    pairs = rows.groupBy("as_of").agg(of(1, "ticker").alias("best_ticker"), of(1, "s").alias("total_score"),
                                      of(2, "ticker").alias("runner_up"), of(2, "s").alias("runner_up_score"))
    previous = F.lag("best_ticker").over(Window.orderBy("as_of"))  # one row per calendar period
    return pairs.withColumn("previous_ticker", previous).select(
        F.col("as_of").alias("period"), "best_ticker", "total_score", "previous_ticker",
        (F.col("best_ticker") != F.col("previous_ticker")).alias("changed"), "runner_up", "runner_up_score",
        (F.col("total_score") - F.col("runner_up_score")).alias("margin"))


def explain_winners(winners: DataFrame, panel: DataFrame, reported: DataFrame, coefficients: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per winner and metric: its value, what it contributed to the score, and whether a median stood in.

    ``reported`` are the daily rows (ticker, date, metrics) before gaps were filled, and
    ``coefficients`` has as_of, lo{j}, hi{j} and a ``weights`` array. Of the panel and the
    daily rows only those of the winners, one for each period, go into the joins.
    """
    won = winners.select(F.col("period").alias("as_of"), F.col("best_ticker").alias("ticker"), F.col("winner_period").alias("period"))
    rows = won.join(panel.select("ticker", "period", "date", *metrics), ["ticker", "period"]).join(coefficients, "as_of")
    gaps = F.struct(*[F.col(m).isNull().alias(m) for m in metrics]).alias("gaps")
    rows = rows.join(reported.select("ticker", "date", gaps), ["ticker", "date"], "left")
    entries = []
    for i, m in enumerate(metrics):
        scaled, weight = z_column(m, F.col(m), F.col(f"lo{i}"), F.col(f"hi{i}")), F.col("weights")[i]
        entries.append(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), scaled.alias("scaled"), weight.alias("weight"),
                                (weight * scaled).alias("contribution"), F.col(f"gaps.{m}").alias("filled")))
    return rows.select(F.col("as_of"), "ticker", "period", F.explode(F.array(*entries)).alias("e")).select(
        F.col("as_of").alias("period"), "e.metric", F.col("ticker").alias("best_ticker"), F.col("period").alias("winner_period"),
        "e.value", "e.scaled", "e.weight", "e.contribution", "e.filled")


def weight_changes(weights: DataFrame) -> DataFrame:
    """Each metric's weight per period next to the one before, from rows (as_of, metric, weight)."""
    w = Window.partitionBy("metric").orderBy("as_of")  # one row per calendar period
    before = weights.select(F.col("as_of").alias("period"), "metric", "weight", F.lag("as_of").over(w).alias("previous_period"),
                            F.lag("weight").over(w).alias("previous_weight"))
    return before.withColumn("change", F.round(F.col("weight") - F.col("previous_weight"), 3))


def expanding_scale(panel: DataFrame, metrics: Iterable[str] = METRICS) -> DataFrame:
    """Every row of every H(t), scaled with H(t)'s own minima and maxima."""
    metrics = list(metrics)
    present = present_metrics(panel, metrics)
    moments, _ = history_moments(panel, present)
    bounds = moments.select("as_of", *[f"lo{j}" for j in range(len(present))], *[f"hi{j}" for j in range(len(present))])
    rows = complete_rows(panel, present).select("ticker", "period", *present)
    j = expand_history(rows, panel_periods(panel)).join(bounds, "as_of")
    idx = {m: i for i, m in enumerate(present)}
    cols = [
        (z_column(m, F.col(m), F.col(f"lo{idx[m]}"), F.col(f"hi{idx[m]}")) if m in idx else F.lit(None).cast("double")).alias(f"z_{m}")
        for m in metrics
    ]
    return j.select("as_of", "ticker", "period", *cols)
