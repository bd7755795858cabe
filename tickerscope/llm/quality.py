"""Text quality by a sparse ensemble of rules over text statistics.

A small random forest is grown on labelled documents. Every path from a root to a node
becomes a rule: a conjunction of limits on statistics. A logistic model with a lasso
penalty weighs the rules and drops most of them; what is left is compiled into one Spark
column expression, which scores any number of documents without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import inf, log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.sources import store

TRAINING_ROWS = 50_000
TREES = 20
DEPTH = 3
PENALTY = 1e-3


class Rule(NamedTuple):
    """``low < statistic <= high`` for each listed statistic, and the rule's weight."""

    limits: tuple[tuple[str, float, float], ...]
    weight: float

    def column(self, statistic: Callable[[str], Column]) -> Column:
        """Whether a text keeps all limits; ``statistic`` gives the column of a name."""
        tests = [(statistic(n) > low if low > -inf else F.lit(True)) & (statistic(n) <= high if high < inf else F.lit(True))
                 for n, low, high in self.limits]
        return reduce(Column.__and__, tests)


class Model(NamedTuple):
    """Rules with their weights, and the score's offset."""

    rules: tuple[Rule, ...]
    offset: float

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text."""
        def total(row: Column) -> Column:
            return reduce(Column.__add__, [F.when(r.column(lambda n: row[n]), r.weight).otherwise(0.0) for r in self.rules], F.lit(self.offset))

        # Bound to one variable, the statistics are computed once, however many rules use them.
        row = F.struct(*[c.alias(n) for n, c in statistics(text).items()])
        return 1 / (1 + F.exp(-F.transform(F.array(row), total)[0]))


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are defined for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(text, r"[\x20\x09-\x0D]+"), F.split(text, "\n")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return {
        "words": F.size(words).cast("double"),
        "word_length": share(F.length(text), F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "capitals": share(count(r"\p{Lu}"), F.length(text)),
        "digits": share(count("[0-9]"), F.length(text)),
        "symbols": share(count(r"[^\p{L}\p{N}\s.,]"), F.length(text)),
        "stops": share(count("[.]"), F.size(words)),
    }


def _paths(node, names: list[str], limits: dict[str, tuple[float, float]]) -> list[tuple]:
    """The rules of all nodes below ``node``, each as sorted limits."""
    if node.getClass().getSimpleName() != "InternalNode":
        return []
    name, at = names[node.split().featureIndex()], node.split().threshold()
    low, high = limits.get(name, (-inf, inf))
    out = []
    for child, own in ((node.leftChild(), (low, min(high, at))), (node.rightChild(), (max(low, at), high))):
        below = limits | {name: own}
        out += [tuple(sorted((n, *x) for n, x in below.items())), *_paths(child, names, below)]
    return out


def fit(rows: DataFrame, names: list[str], seed: int = 0) -> Model:
    """Fit the ensemble on ``rows`` with the statistics ``names`` and a ``label`` of 0 or 1.

    If only one label occurs, every text gets it; without rows, every text scores a half.
    """
    spark = rows.sparkSession
    rows = store.materialize(rows.select(F.col("label").cast("double"), *names), store.fresh_dir(spark, "quality-training"))
    labels = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(labels) < 2:
        return Model((), 20.0 if labels == {1.0} else -20.0 if labels else 0.0)
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, minInstancesPerNode=5).fit(rows)
    found = sorted({r for tree in forest.trees for r in _paths(tree._java_obj.rootNode(), names, {})})
    rules = [Rule(limits, 0.0) for limits in found]
    if not rules:
        share = rows.agg(F.avg("label")).first()[0]
        return Model((), log(share / (1 - share)))
    # Rows that keep the same rules count as one, so a single task has few of them to fit.
    marks = F.array(*[r.column(F.col) for r in rules])
    patterns = rows.groupBy("label", marks.alias("marks")).agg(F.count("*").alias("n"))

    def weigh(own: pd.DataFrame) -> pd.DataFrame:
        weights, offset = lasso(np.stack(own["marks"]), own["label"].to_numpy(), own["n"].to_numpy(), PENALTY)
        return pd.DataFrame({"weights": [weights], "offset": [offset]})

    fitted = patterns.groupBy().applyInPandas(weigh, "weights array<double>, offset double").first()
    return Model(tuple(Rule(r.limits, w) for r, w in zip(rules, fitted["weights"]) if w), fitted["offset"])


def lasso(marks: np.ndarray, label: np.ndarray, n: np.ndarray, penalty: float, steps: int = 5000) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model with an absolute penalty on the weights.

    ``marks`` has a row for each pattern, with its ``label`` and how many rows have it. The
    accelerated proximal gradient method (Beck and Teboulle, 2009), started anew when it overshoots.
    """
    x, share = np.column_stack([marks, np.ones(len(marks))]).astype(float), n / n.sum()
    step = 4 / np.linalg.eigvalsh(x.T * share @ x)[-1]
    shrink = np.append(np.full(x.shape[1] - 1, penalty * step), 0.0)
    w = ahead = np.zeros(x.shape[1])
    speed = 1.0
    for _ in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-x @ ahead)) - label))
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        if (ahead - new) @ (new - w) > 0:
            speed = 1.0
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, change = new + (speed - 1) / faster * (new - w), np.abs(new - w).max()
        w, speed = new, faster
        if change < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit the ensemble on the documents that ``labels`` (doc_id, label: 1 for good) names.

    At most ``TRAINING_ROWS`` labels are used, chosen by a hash of their ids. Labels that
    are null or of unknown documents are left out.
    """
    chosen = labels.where("label in (0, 1)").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_ROWS)
    columns = statistics(F.col("text"))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", *[c.alias(n) for n, c in columns.items()])
    return fit(rows, list(columns))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with the columns score (the probability of label 1) and predicted (1 from a half on).

    A null text is scored like an empty one.
    """
    scored = documents.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be of good quality (label 1), with all their columns."""
    return documents.where(train(documents, labels).score(F.col("text")) >= 0.5)
