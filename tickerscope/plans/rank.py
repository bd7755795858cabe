"""The ranking job and the per-period reports built on it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.config import DEFAULT, Settings
from tickerscope.functions.columns import period_label
from tickerscope.operators import scoring, sectors
from tickerscope.plans.prepare import _daily_key, features_table, panel_table
from tickerscope.plans.stages import stage
from tickerscope.sources import store
from tickerscope.sources.tables import read_table


def _weights_key(fixed: Mapping[str, float] | None) -> tuple:
    return ("fitted",) if fixed is None else ("fixed",) + tuple(sorted(fixed.items()))


def solve_panel(panel: DataFrame, fixed: Mapping[str, float] | None = None, equal: bool = False) -> tuple[DataFrame, list[str]]:
    """Per-period weights, objective terms and scaling bounds of a panel.

    ``equal`` evaluates equal weights; ``fixed`` evaluates given weights (missing
    metrics get 0); otherwise weights are fitted.
    """
    metrics = scoring.present_metrics(panel)
    moments, offsets = scoring.history_moments(panel, metrics)
    # The solver and the bounds both read them: one row per calendar period, stored so that the panel is summed up once.
    moments = store.materialize(moments, store.fresh_dir(panel.sparkSession, "moments"))
    if equal:
        fixed = scoring.equal_weights(metrics)
    elif fixed is not None:
        fixed = {m: float(fixed.get(m, 0.0)) for m in metrics}
    solution = scoring.solve_histories(moments, metrics, offsets, fixed, has_vol="volatility" in panel.columns)
    bounds = moments.select("as_of", *[f"lo{j}" for j in range(len(metrics))], *[f"hi{j}" for j in range(len(metrics))])
    return solution.join(bounds, "as_of"), metrics


def period_solution(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
                    fixed: Mapping[str, float] | None = None, equal: bool = False) -> tuple[DataFrame, list[str]]:
    panel = panel_table(spark, base_dir, settings)
    metrics = scoring.present_metrics(panel)
    key = _daily_key(base_dir, settings) + (settings.periodicity, "equal" if equal else _weights_key(fixed))
    return stage(spark, "weights", key, lambda: solve_panel(panel, fixed, equal)[0]), metrics


def winners(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
            fixed: Mapping[str, float] | None = None, equal: bool = False) -> DataFrame:
    """The winner history, stored once per session and settings."""
    panel = panel_table(spark, base_dir, settings)
    key = _daily_key(base_dir, settings) + (settings.periodicity, "equal" if equal else _weights_key(fixed))

    def build() -> DataFrame:
        coef, metrics = period_solution(spark, base_dir, settings, fixed, equal)
        return scoring.best_of_history(panel, metrics, coef)

    return stage(spark, "winners", key, build)


# ---------------------------------------------------------------------------
# Jobs


def winner_transitions(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per period, whether the winner changed, from which ticker, and its margin to the runner-up."""
    coef, metrics = period_solution(spark, base_dir, settings)
    return scoring.winner_transitions(scoring.scored_history(panel_table(spark, base_dir, settings), metrics, coef))


def weight_stability(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per period and metric, the fitted weight and how much it moved from the period before."""
    return scoring.weight_changes(fit_weights(spark, base_dir, settings))


def winner_explanation(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per period and metric, what the metric contributed to the winner's score, and whether the stock reported it."""
    coef, metrics = period_solution(spark, base_dir, settings)
    return scoring.explain_winners(winners(spark, base_dir, settings), panel_table(spark, base_dir, settings),
                                   features_table(spark, base_dir, settings), coef, metrics)


def sector_relative_screen(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Score and rank of each panel row among the stocks of its own sector in the same period."""
    return sectors.rank_in_sector(panel_table(spark, base_dir, settings), read_table(spark, base_dir, "sector_history"))


def minmax_scale(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Score metrics of all complete panel rows scaled to [0, 1]."""
    return scoring.minmax_scale(panel_table(spark, base_dir, settings))


def expanding_scale(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every history H(t) rescaled to [0, 1] as the ranking of period t sees it."""
    return scoring.expanding_scale(panel_table(spark, base_dir, settings))


def diversity_ratio(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Share of distinct tickers among the complete rows of each history."""
    panel = panel_table(spark, base_dir, settings)
    moments, _ = scoring.history_moments(panel, scoring.present_metrics(panel))
    return moments.select("as_of", F.col("n").alias("rows"), "distinct_tickers", "diversity")


def diversity_ratio_approx(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT, lg_config_k: int = 16) -> DataFrame:
    """As :func:`diversity_ratio`, counting distinct tickers with mergeable HLL sketches.

    One sketch per period is unioned along the running window; a sketch's size
    is fixed by ``lg_config_k`` whatever the number of tickers.
    """
    from pyspark.sql import Window

    panel = panel_table(spark, base_dir, settings)
    rows = scoring.complete_rows(panel, scoring.present_metrics(panel))
    per = rows.groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("ticker", lg_config_k).alias("sk"))
    allp = panel.select("period").distinct().join(per, "period", "left")
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    running = allp.select(
        F.col("period").alias("as_of"),
        F.sum(F.coalesce("n", F.lit(0))).over(w).alias("rows"),
        F.hll_union_agg("sk", True).over(w).alias("sk"),
    ).where(F.col("rows") > 0)
    est = F.round(F.hll_sketch_estimate("sk")).cast("bigint")
    return running.select("as_of", F.col("rows").cast("bigint"), est.alias("distinct_tickers")).withColumn(
        "diversity", F.col("distinct_tickers") / F.col("rows"))


def score_objective(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per period, the objective's terms and value under equal weights."""
    sol, _ = period_solution(spark, base_dir, settings, equal=True)
    return sol.select("as_of", "rows", "mean_score", "var_score", "volatility_term", "diversity", "utility")


def fit_weights(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per period and metric, the bounded weight maximising the objective over history so far."""
    sol, metrics = period_solution(spark, base_dir, settings)
    return scoring.weights_long(sol, metrics)


def rank_history(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per period, the best-scoring stock under weights fitted on history so far."""
    return winners(spark, base_dir, settings)


def rank_history_fixed_weights(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT,
                               weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per period, the best-scoring stock under given weights (equal by default)."""
    return winners(spark, base_dir, settings, fixed=weights, equal=weights is None)


def winner_counts(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Number of periods each ticker won."""
    return winners(spark, base_dir, settings).groupBy("best_ticker").agg(F.count(F.lit(1)).alias("periods_won"))


def winner_timeline(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Winner history in period order with a year-month label."""
    w = winners(spark, base_dir, settings)
    return w.select("period", period_label(F.col("period")).alias("label"), "best_ticker", "total_score",
                    "winner_period").orderBy("period")


def score_histogram(spark: SparkSession, base_dir: str, settings: Settings = DEFAULT, bins: int = 50) -> DataFrame:
    """Scores of all complete rows under the last period's fit, counted in equal bins.

    The last period's weights and bounds (one row) and the score range (one
    row) are read to the driver and applied as literals.
    """
    panel = panel_table(spark, base_dir, settings)
    sol, metrics = period_solution(spark, base_dir, settings)
    last = sol.orderBy(F.desc("as_of")).limit(1).collect()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if not last:
        return grid.select("bin", *[F.lit(None).cast("double").alias(c) for c in ("lower", "upper")],
                           F.lit(0).cast("bigint").alias("rows")).where(F.lit(False))
    r = last[0]
    s = F.lit(0.0)
    for i, m in enumerate(metrics):
        z = scoring.z_column(m, F.col(m), F.lit(r[f"lo{i}"]), F.lit(r[f"hi{i}"]))
        s = s + F.lit(r["weights"][i]) * z
    scores = scoring.complete_rows(panel, metrics).select(s.alias("s"))
    rng = scores.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        lo = hi = 0.0
    if hi > lo:
        b = F.least(F.floor((F.col("s") - F.lit(lo)) / F.lit(hi - lo) * bins) + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = scores.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    width = (hi - lo) / bins
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
