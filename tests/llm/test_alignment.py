"""Corresponding tokens of two tokenizers, against a walk over the bytes of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerscope.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(documents):
    """The expected rows, in the given order."""
    a, b, alphabet = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), alignment.byte_alphabet()
    a.encode_special_tokens = True
    all_groups = []
    for _, text in documents:
        tokens = [(), ()]
        if text:
            own = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            other = [(i, bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                     for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
            if b"".join(t for _, t in own) == b"".join(t for _, t in other) == (" " + text).encode():
                tokens = [own, other]
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in tokens]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        place = lambda end: next(i for i, c in enumerate(cuts) if end <= c) if len(cuts) < 50 else int(np.searchsorted(cuts, end))
        groups = [([], []) for _ in cuts]
        for k in (0, 1):
            for (i, _), end in zip(tokens[k], ends[k]):
                groups[place(end)][k].append(i)
        all_groups.append(groups)
    links = [[(i, j) for x, y in groups for i in x for j in y] for groups in all_groups]
    held = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    out = []
    for (doc, _), groups, own in zip(documents, all_groups, links):
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((doc, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(own),
                    sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own), hashlib.sha256(shown.encode()).hexdigest() if shown else ""))
    return out


TEXTS = [
    "The quick brown fox.", "The quick  brown\n fox \t jumps ", " leading space", "\nline", "naïve façade 東京タワー 🙂🙂 ﬁ", "a b   c", None, "", " ", "   ",
    "<|endoftext|> is plain <s> text </s><unk>", "nul \0 and \1 bytes", "under▁score", "=" * 300, "x" * 999, "1234567 89,01", "don't we'll  'tis",
    "The quick brown fox.", "word\r\n\r\n  next", "é é", "ends in tab\t", "​ zero", "tab\t then",
]


def test_alignment_equals_a_walk_over_the_bytes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    parts = [t for t in TEXTS if t] + [" ", "\n", "  "]
    texts = TEXTS + ["".join(rng.choice(parts, 5)) for _ in range(60)]
    documents = [*enumerate(texts), (None, "no id")]
    frame = spark.createDataFrame([(d, t, 1) for d, t in documents], "doc_id long, text string, `a.pair` int").repartition(3)
    found = alignment.align_tokens(frame, *PATHS).collect()
    key = lambda row: -1 if row[0] is None else row[0]
    assert sorted(map(tuple, found), key=key) == sorted(plain_alignment(documents), key=key)


def test_no_documents(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS).collect() == []


def test_pieces_seen_before_are_forgotten_without_a_trace(monkeypatch):
    aligner = alignment.Aligner(*PATHS)
    rows = [aligner.block([1], [t]) for t in TEXTS]
    monkeypatch.setattr(alignment, "CACHED_PIECES", 2)
    for row, text in zip(rows, TEXTS):
        again = aligner.block([1], [text])
        assert all(np.array_equal(row[name], again[name]) for name in row)
