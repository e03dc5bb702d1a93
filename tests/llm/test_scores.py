"""Context-tree and word scores against slow versions of their definitions."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from cadence.llm import context_trees, word_scores as words_module
from cadence.llm.context_trees import DEPTH, fit_context_tree
from cadence.llm.word_scores import document_scores, word_scores

RNG = random.Random(2)
PROSE = [" ".join(RNG.choice(["the", "On", "cat", "sat", "mat", "über", "a\x0bb"]) for _ in range(RNG.randint(1, 60))) for _ in range(60)]
TEXTS = [None, "", " \t", "the the THE", "unseen words only", *PROSE, PROSE[0], PROSE[0]]


def slow_tree(corpus):
    """Context-tree weighting by recursion over dictionaries of bits."""
    counts = defaultdict(lambda: [0, 0])
    steps = lambda text: [(bytes(reversed(padded[i - DEPTH:i])), padded[i]) for padded in [b"\xff" * DEPTH + text + b"\xff"]
                          for i in range(DEPTH, len(padded))]
    for text in corpus:
        for context, byte in steps(text):
            for depth in range(DEPTH + 1):
                for k in range(8):
                    counts[context[:depth], 1 << k | byte >> 8 - k][byte >> 7 - k & 1] += 1
    children = defaultdict(list)
    for context, node in counts:
        if context:
            children[context[:-1], node].append((context, node))
    own, mixed = {}, {}
    for key in sorted(counts, key=lambda k: -len(k[0])):
        a, b = counts[key]
        own[key] = math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
        deeper = sum(mixed[c] for c in children[key]) if len(key[0]) < DEPTH else own[key]
        mixed[key] = math.log((math.exp(own[key]) + math.exp(deeper)) / 2) if own[key] > -600 else max(own[key], deeper) + math.log(.5)
        own[key] = 1 / (1 + math.exp(min(deeper - own[key], 700)))

    def score(text):
        total = 0.0
        for context, byte in steps(text):
            for k in range(8):
                one = None
                for depth in range(DEPTH, -1, -1):
                    key = context[:depth], 1 << k | byte >> 8 - k
                    if key in counts:
                        a, b = counts[key]
                        estimate = (b + .5) / (a + b + 1)
                        one = estimate if one is None else own[key] * estimate + (1 - own[key]) * one
                one = .5 if one is None else one
                total += math.log10(one if byte >> 7 - k & 1 else 1 - one)
        return total
    return score


def test_tree_scores_match_the_recursion(spark, monkeypatch):
    monkeypatch.setattr(context_trees, "CHUNK_BYTES", 100)
    corpus = [t.encode() for t in PROSE[:12]]
    tree = fit_context_tree(spark.createDataFrame([(t,) for t in PROSE[:12]], "text string"))
    slow, texts = slow_tree(corpus), [(t or "").encode() for t in TEXTS[:20]]
    assert tree.scores(texts) == pytest.approx([slow(t) for t in texts], rel=1e-4)


def test_a_small_tree_still_scores_like_its_corpus(spark):
    corpus = spark.createDataFrame([(t,) for t in PROSE], "text string")
    small = fit_context_tree(corpus, max_nodes=300)
    assert sum(len(level[0]) for level in small.levels) <= 300
    alike, other = small.scores([b"the cat sat on the mat", b"zq%7 xkcd 99 @@ vvvv ##"])
    assert alike > other
    total = sum(10 ** s for s in small.log10_likelihood(context_trees.np.arange(256) | (0x6568747420 << 8)))
    assert total == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("frequent", [1 << 17, 3, 0])
def test_word_scores_match_their_definition(spark, monkeypatch, frequent):
    monkeypatch.setattr(words_module, "FREQUENT_WORDS", frequent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string")
    rows = word_scores(docs, docs.filter("doc_id % 3 > 0 and doc_id != 4")).collect()
    tokens = lambda t: [w.lower() for w in (t or "").encode().split()] + [None]
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 3 and i != 4 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in own), abs=1e-9)


def test_every_document_is_scored(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_scores(spark, str(tmp_path)).collect()}
    assert rows.keys() == set(range(len(TEXTS)))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 1) and r.score < 0 for i, r in rows.items())


@pytest.mark.parametrize("frequent", [1 << 21, 40, 0])
def test_document_scores_leave_no_context_out(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(context_trees, "FREQUENT_GRAMS", frequent)
    monkeypatch.setattr(context_trees, "BUCKET_NODES", 100)
    texts = dict(enumerate(TEXTS)) | {None: "a row without an id"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    held_out = lambda i: i is None or zlib.crc32(str(i).encode()) % 5 == 1
    slow = slow_tree([(t or "").encode() for i, t in texts.items() if not held_out(i)])
    got = {r.doc_id: r.score for r in document_scores(spark, str(tmp_path)).collect()}
    assert got == pytest.approx({i: slow((t or "").encode()) for i, t in texts.items()}, rel=1e-4)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert word_scores(none, none).collect() == []
    assert fit_context_tree(none).scores([b"a"])[0] == pytest.approx(16 * math.log10(0.5))
