"""Jobs that apply the text operators to a folder of tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm import alignment, decontaminate, importance, mixing, pseudonyms, quality, repeats, secrets, similar, simhash_groups, tokens, toxicity, vector_search
from tickerscope.sources import store

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return decontaminate.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each document, learned from two of three folds of the labels."""
    labels = _table(spark, tables, "labels").where(~_held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality.train(documents, labels))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document, learned from four of five folds of the labels."""
    labels = _table(spark, tables, "labels").where(~_held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(_table(spark, tables, "documents"), labels)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted", "direct", "misspelled", "quoted")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, their checksum, and all spans."""
    found = secrets.find_secrets(_table(spark, tables, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(secrets.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(known), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def _cut_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"].to_pylist()]
        kept = [repeats.cut(t, s) for t, s in zip(texts, batch["repeats"].to_pylist())]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_bytes": [len(t) for t in texts], "n_removed": [len(t) - len(k) for t, (k, _) in zip(texts, kept)],
            "n_spans": [n for _, n in kept], "kept_sha256": [hashlib.sha256(k).hexdigest() for k, _ in kept]})


def repeats_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier."""
    return repeats.with_repeats(_table(spark, tables, "documents")).mapInArrow(
        _cut_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def personal_pseudonyms(spark: SparkSession, tables: str, key: str = "demonstration") -> DataFrame:
    """Each document's text with pseudonyms for personal data; give a secret ``key`` of your own for real data."""
    return pseudonyms.replace_personal(_table(spark, tables, "documents").select("doc_id", "text"), key)


def token_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's place, size and checksum."""
    path = store.fresh_dir(spark, "tokens")
    tokens.write_tokens(_table(spark, tables, "documents"), default_tokenizer(), END_OF_DOCUMENT, path, cached_pieces=1_200_000)
    return tokens.read_checksums(spark, path)


def mixed_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix by source takes, with the source's target."""
    taken = mixing.copies(_table(spark, tables, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector id."""
    vectors = vector_search.quantize(_table(spark, tables, "embeddings"), 64)
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return similar.near_duplicates(_table(spark, tables, "documents"))


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash and its group of documents with nearly the same one."""
    return simhash_groups.near_duplicates(_table(spark, tables, "documents"))


def target_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw five in a hundred documents, those like the benchmark more often."""
    return importance.draw(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model correspond in each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokens(_table(spark, tables, "documents"), default_tokenizer(), model)
