"""The corpus pipeline over a small made-up corpus, stage by stage."""

import numpy as np
import pytest

import corpus_pipeline
from tickerscope.llm import decontaminate, mixing, similar

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, _copy int, copies int, row string"


def _row(i, text, source="web"):
    return i, text, "en", source, len(text or ""), f"x{i}", i, -i, "own"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts (0-149), junk (200-269), copies with one changed word (300-309) and texts with a benchmark item (400-404)."""
    rng = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("sto", "ra", "mil", "ken", "du", "pa") for b in ("ne", "ver", "lo", "gan", "ti", "sh", "mor")]
    prose = lambda n: " ".join(" ".join(rng.choice(words, 9)) + "." for _ in range(n))
    clean = [prose(int(n)) for n in rng.integers(8, 20, 150)]
    item = " ".join(rng.choice(words, 30)) + " benchmark question"
    rows = [_row(i, t, "books" if i % 3 else "web") for i, t in enumerate(clean)]
    rows += [_row(200 + i, "$$ !! 99 ## " * int(rng.integers(5, 60))) for i in range(70)]
    rows += [_row(300 + i, clean[i].replace(".", ". EXTRA", 1)) for i in range(10)]
    rows += [_row(400 + i, prose(3) + f" {item} " + prose(3)) for i in range(5)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in range(0, 150, 2)] + [(i, 0) for i in range(200, 270, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    columns, ids = docs.columns, lambda rows: sorted(r["doc_id"] for r in rows.select("doc_id").collect())
    clean = [*range(150)]
    good = stages["quality classifier"](spark, docs, corpus)
    assert ids(good) == clean + [*range(300, 310), *range(400, 405)]
    single = stages["n-gram Jaccard join"](spark, good, corpus)
    assert ids(single) == clean + [*range(400, 405)]
    kept = stages["benchmark decontamination"](spark, single, corpus)
    assert ids(kept) == clean
    mixed = stages["mixing sources to target weights"](spark, kept, corpus)
    assert good.columns == single.columns == kept.columns == mixed.columns == columns
    assert set(map(tuple, mixed.collect())) <= set(map(tuple, docs.collect()))
    taken = {r["source"]: r["n"] for r in mixed.selectExpr("source", "size(split(text, ' ')) n").groupBy("source").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    assert taken["web"] / taken["books"] == pytest.approx(2, rel=0.1)


def test_whole_pipeline_returns_every_mixed_document(spark, corpus):
    placed = corpus_pipeline.run(spark, corpus).orderBy("start").collect()
    assert {r["doc_id"] for r in placed} <= set(range(150)) and len(placed) > 100
    assert [r["start"] for r in placed] == [0, *np.cumsum([r["n_tokens"] for r in placed])[:-1].tolist()]


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = spark.createDataFrame([_row(1, text), _row(1, text), _row(2, text), (None, text, "en", "web", 1, "x", 1, 1, "own")], SCHEMA)
    assert [r["doc_id"] for r in similar.drop_near_duplicates(rows).collect()].count(1) == 2
    assert sorted(str(r["doc_id"]) for r in similar.drop_near_duplicates(rows).collect()) == ["1", "1", "None"]
    item = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [r["doc_id"] for r in decontaminate.remove_contaminated(rows, item).collect()] == [None]
    mixed = [r["doc_id"] for r in mixing.mix(rows.where("doc_id is not null")).collect()]
    assert mixed.count(1) % 2 == 0 and len(mixed) <= 9
