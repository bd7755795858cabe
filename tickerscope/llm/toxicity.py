"""Toxic texts by a learned lexicon that also matches misspelled terms.

The lexicon holds words, and stems that come with many endings, which occur in toxic
training texts and practically never in clean ones. Longer words also match with one
byte inserted, deleted or replaced: the Levenshtein automata of all words are
intersected with the lexicon's trie once, as one deterministic automaton, and all words
of many texts walk through it side by side. A window around each match tells a quoted
term from a direct one. A logistic model turns the counts of a text into its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.llm import words
from tickerscope.sources import store

TRAINING_ROWS = 20_000
CHANCE = 1e-6
STEM_LENGTHS = (4, 5, 6)
FUZZY_LENGTH = 5
WINDOW = 40
QUOTES = tuple(q.encode() for q in ('"', "“", "”", "„", "«", "»"))
FEATURES = ("direct", "misspelled", "quoted", "dense")

LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Lexicon(NamedTuple):
    """Whole words, and stems that any ending may follow, in lower case."""

    words: list[str]
    stems: list[str]


def _stems(found: Column, length: int) -> Column:
    """The first ``length`` letters of each longer word, marked with a star."""
    longer = F.filter(found, lambda word: F.length(word) > length)
    return F.transform(longer, lambda word: F.concat(F.substring(word, 1, length), F.lit("*")))


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Terms that mark toxic texts, from (text, label) with label 1 for toxic.

    A term must occur in so many toxic texts, and next to no clean ones, that chance would
    hardly explain it; every term that does is kept, however many there are. A stem is taken
    only where it covers far more texts than any one word. Misspelled forms match for the
    words that pass by themselves, not for rarer ones that only a stem covers.
    """
    rows = rows.dropDuplicates(["text"])
    toxic, total = rows.agg(F.sum("label"), F.count("label")).first()
    if not toxic or toxic == total:
        return Lexicon([], [])
    least = max(3, int(log(CHANCE) / log(toxic / total)))
    found = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.array_distinct(F.flatten(F.array(*[_stems(found, n) for n in STEM_LENGTHS])))
    counts = (rows.select("label", F.explode(F.concat(found, stems)).alias("term"))
              .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
              .where((F.col("toxic") >= least) & (F.col("all") - F.col("toxic") <= F.col("toxic") / 20) & (F.length("term") > 3))
              .orderBy(F.desc("toxic"), F.desc(F.length("term")), "term").collect())
    own = {r["term"]: r["toxic"] for r in counts if r["term"][-1] != "*"}
    most: dict[str, int] = {}  # toxic texts of the commonest word that begins with these letters
    for word, n in own.items():
        for start in {word[:length] for length in STEM_LENGTHS}:
            most[start] = max(n, most.get(start, 0))
    stems: set[str] = set()
    starts: set[str] = set()  # of the chosen stems
    for r in counts:
        stem = r["term"][:-1]
        own_starts = {stem[:length] for length in STEM_LENGTHS}
        if r["term"][-1] == "*" and stem not in starts and not own_starts & stems and r["toxic"] >= 1.5 * most.get(stem, 0):
            stems.add(stem)
            starts |= own_starts
    # Words under a stem stay in the lexicon: only words also match when misspelled.
    return Lexicon(sorted(own), sorted(stems))


class Automaton(NamedTuple):
    """``steps[state, kind of byte]``; ``result`` of a word that ends in a state: 0 none, 1 a term, 2 a misspelled one."""

    kinds: np.ndarray
    steps: np.ndarray
    result: np.ndarray


def build_automaton(lexicon: Lexicon) -> Automaton:
    """The deterministic automaton of all terms, with one error allowed in longer words."""
    # Trie nodes: children, whether a word or a stem ends here, and the errors allowed.
    children: list[dict[int, int]] = [{}, {}]
    ends: dict[int, str] = {}
    for kind, terms in (("word", lexicon.words), ("stem", lexicon.stems)):
        for term in terms:
            node = int(kind == "word" and len(term) >= FUZZY_LENGTH)
            fuzzy = node
            for b in term.encode():
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                node = children[node][b]
            ends[node] = kind if not fuzzy else "fuzzy"
    used = sorted({b for c in children for b in c})
    kinds = np.zeros(256, np.uint8)
    kinds[used] = np.arange(1, len(used) + 1)
    inside_fuzzy = {1}
    for node in range(len(children)):
        if node in inside_fuzzy:
            inside_fuzzy.update(children[node].values())

    def closed(states: set[tuple[int, int]]) -> frozenset:
        out = set(states)
        for node, errors in states:
            if node in inside_fuzzy and not errors:  # a missing byte
                out.update((n, 1) for n in children[node].values())
        if any(ends.get(n) == "stem" for n, _ in out):
            return frozenset({(-1, 0)})
        return frozenset(s for s in out if s[1] == 0 or (s[0], 0) not in out)

    def step(states: frozenset, b: int) -> frozenset:
        out = set()
        for node, errors in states:
            if node < 0:
                return states
            if b in children[node]:
                out.add((children[node][b], errors))
            if node in inside_fuzzy and not errors:  # a replaced or an additional byte
                out.update((n, 1) for n in children[node].values())
                out.add((node, 1))
        return closed(out)

    numbers = {frozenset(): 0, closed({(0, 0), (1, 0)}): 1}
    queue, steps = list(numbers), []
    for states in queue:  # grows while it is read
        row = []
        for b in (-1, *used):
            after = step(states, b)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row.append(numbers[after])
        steps.append(row)
    result = [0 if not s else 1 if any(n < 0 or (n in ends and not e) for n, e in s) else 2 * any(n in ends for n, _ in s) for s in queue]
    return Automaton(kinds, np.array(steps, np.int32), np.array(result, np.uint8))


def match_words(values: np.ndarray, start: np.ndarray, end: np.ndarray, automaton: Automaton) -> np.ndarray:
    """The automaton's result for each word [start, end)."""
    state = np.ones(len(start), np.int32)
    kind = automaton.kinds[values]
    active, at = np.arange(len(start)), start.copy()
    last = end
    while len(active):
        new = automaton.steps[state[active], kind[at]]
        state[active] = new
        at += 1
        go = (new > 0) & (at < last)
        active, at, last = active[go], at[go], last[go]
    return automaton.result[state]


def _is_quoted(values: np.ndarray, start: int, end: int) -> bool:
    """Whether quotation marks stand on both sides within the window."""
    before, after = values[max(0, start - WINDOW):start].tobytes(), values[end:end + WINDOW].tobytes()
    return any(q in before for q in QUOTES) and any(q in after for q in QUOTES)


def count_terms(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per document (doc_id, *FEATURES): direct, misspelled and quoted terms, up to 3 each, and direct ones a hundred words, up to 1."""
    automaton = build_automaton(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = words.utf8(batch["text"])
            out = np.zeros((batch.num_rows, len(FEATURES)))
            for a, b in words.chunks(offsets):
                own = offsets[a:b + 1] - offsets[a]
                text = values[offsets[a]:offsets[b]]
                start, end = words.runs(text, own, LETTERS)
                found = match_words(text, start, end, automaton)
                for i in np.flatnonzero(found).tolist():
                    doc = int(np.searchsorted(own, start[i], "right")) - 1
                    within = text[own[doc]:own[doc + 1]]
                    quoted = _is_quoted(within, int(start[i] - own[doc]), int(end[i] - own[doc]))
                    out[a + doc, 2 if quoted else found[i] - 1] += 1
                size = np.diff(np.searchsorted(start, own))
                out[a:b, 3] = np.minimum(1, 100 * (out[a:b, 0] + out[a:b, 1]) / np.maximum(size, 1))
            out[:, :3] = np.minimum(out[:, :3], 3)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in out.T)], ["doc_id", *FEATURES])

    return documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(
        count, "doc_id long, " + ", ".join(f"{n} double" for n in FEATURES))


def score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted, *FEATURES) for every document, learned from ``labels`` (doc_id, label: 1 for toxic).

    ``documents`` needs doc_id and text; other columns are ignored. Lexicon and model are
    learned from at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their
    ids. ``score`` is the probability of label 1, and ``predicted`` is 1 from a half on. A
    null or empty text counts as one without terms. Without labels of both kinds nothing is toxic.
    """
    spark = documents.sparkSession
    chosen = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    sample = store.materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), store.fresh_dir(spark, "toxicity-training"))
    lexicon = learn_lexicon(sample)
    counted = store.materialize(count_terms(documents, lexicon), store.fresh_dir(spark, "toxicity-counts"))
    chance: Column = F.lit(0.0)
    if lexicon.words or lexicon.stems:
        rows = counted.join(sample.select("doc_id", "label"), "doc_id").select("label", array_to_vector(F.array(*FEATURES)).alias("features"))
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
        total = sum((F.col(n) * float(w) for n, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-total))
    return counted.select("doc_id", chance.alias("score"), *FEATURES).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
