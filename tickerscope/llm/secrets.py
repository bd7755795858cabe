"""Find secrets in whole texts with column expressions only.

Known forms (assigned passwords and tokens, access keys, long hex strings) are matched
by pattern. Every other run of 12 or more key characters is judged by two Markov models of
neighbouring characters: one of random strings, trained on the values that the patterns
found, and one of ordinary identifiers, trained on the words around them. A run is
reported if the random model explains it far better.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.sources import store

# Kinds in the order in which spans that start together are listed.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}
ASSIGNED_LENGTH = 8
# Shorter random strings are too hard to tell from ordinary words; from here on the models alone decide.
RUN = "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{12,}"
WORD = "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{6,}"
KINDS = [*PATTERNS, "random"]

# Capitals, digits and signs are each one symbol of the models, lower-case letters stand for themselves.
PLAIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/=_-"
SYMBOL = "U" * 26 + "D" * 10 + "S" * 5
SYMBOLS = "abcdefghijklmnopqrstuvwxyzUDS"
TRAINING_TEXTS = 10_000
LEAST_RATIO = 10.0
SPAN = "array<struct<start:int,end:int,text:string>>"


def find(text: Column, pattern: str) -> Column:
    """Start, end (in characters, exclusive) and text of every match, as an array of structs."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)),
                       lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"), m.alias("text")))

    def place(done: Column, x: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + x["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["text"].alias("text"))))

    none = F.array().cast(SPAN)
    return F.when(text.rlike(pattern), F.aggregate(steps, none, place).cast(SPAN)).otherwise(none)


def _pairs(run: Column) -> Column:
    """Index of each pair of neighbouring characters in a table of all symbol pairs, from 0."""
    symbols = F.translate(run, PLAIN, SYMBOL)
    number = lambda i: F.instr(F.lit(SYMBOLS), F.substring(symbols, i, F.lit(1))) - 1
    return F.transform(F.sequence(F.lit(1), F.length(run) - 1), lambda i: number(i) * len(SYMBOLS) + number(i + 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each symbol pair from (text, random: whether the sample is a random string).

    Only texts of two or more key characters count. Without samples of a kind its pairs are equally likely.
    """
    size = len(SYMBOLS)
    runs = samples.where(F.col("text").rlike("^[A-Za-z0-9+/=_-]{2,}$"))
    counts = runs.select("random", F.explode(_pairs(F.col("text"))).alias("pair")).groupBy("random", "pair").count().collect()
    # In a random string no letter is likelier than another, so its letters are counted as one class.
    group = [max(0, i - 25) for i in range(size)]
    members = [26, 1, 1, 1]
    random, ordinary = [[1] * 4 for _ in range(4)], [[1] * size for _ in range(size)]
    for r in counts:
        first, second = divmod(r["pair"], size)
        if r["random"]:
            random[group[first]][group[second]] += r["count"]
        else:
            ordinary[first][second] += r["count"]
    return [log(random[group[i]][group[j]] / sum(random[group[i]]) / members[group[j]]) - log(ordinary[i][j] / sum(ordinary[i]))
            for i in range(size) for j in range(size)]


def ratio(run: Column, table: list[float]) -> Column:
    """How much better the random model explains ``run``, as a log-likelihood ratio."""
    known = F.from_json(F.lit(str(table)), "array<double>")
    return F.aggregate(_pairs(run), F.lit(0.0), lambda total, pair: total + F.get(known, pair))


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; spans are structs (start, kind, end), ordered, with ``kind`` an index of ``KINDS``.

    ``documents`` needs doc_id and text; other columns are ignored. A null or empty text
    has no spans. The models learn from at most ``TRAINING_TEXTS`` texts, chosen by a hash of their ids.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    known = {k: find(text, p) for k, p in PATTERNS.items()}
    value = lambda m: F.regexp_extract(m["text"], PATTERNS["assign"], 2)
    known["assign"] = F.filter(known["assign"], lambda m: F.length(value(m)) >= ASSIGNED_LENGTH)
    found = store.materialize(documents.select("doc_id", *[c.alias(k) for k, c in known.items()], find(text, RUN).alias("runs")),
                              store.fresh_dir(spark, "secrets-found"))

    sampled = documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS)
    ordinary = documents.join(F.broadcast(sampled), "doc_id").select(
        F.explode(F.regexp_extract_all(F.regexp_replace("text", "|".join(PATTERNS.values()), " "), F.lit(WORD), F.lit(0))).alias("text"))
    secret = found.join(F.broadcast(sampled), "doc_id").select(F.explode(F.concat(
        F.transform("assign", value), F.transform("access", lambda m: m["text"]), F.transform("hex", lambda m: m["text"]))).alias("text"))
    table = train(secret.withColumn("random", F.lit(True)).unionAll(ordinary.withColumn("random", F.lit(False))))

    def marked(matches: Column | str, kind: str) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))

    base = F.concat(*[marked(k, k) for k in PATTERNS])
    new = F.filter("runs", lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])) & (ratio(r["text"], table) >= LEAST_RATIO))
    return found.select("doc_id", F.array_sort(F.concat(base, marked(new, "random"))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda k: F.element_at(F.array(*map(F.lit, KINDS)), k + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")
