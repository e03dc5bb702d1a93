"""Resampling towards a target corpus, against plain counting with the standard library."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.llm import target_sampling
from cadence.llm.target_sampling import crc32_of_all, documents_like_benchmark, feature_buckets, long_text_buckets, resample_towards

RNG = random.Random(11)


def prose(words: int, letters: str) -> str:
    return " ".join("".join(RNG.choice(letters) for _ in range(RNG.randint(1, 4))) for _ in range(words))


DOCS = [(i, prose(RNG.randint(0, 60), "abcdE" if i % 3 else "xyzé")) for i in range(150)] + [
    (150, None), (151, ""), (152, " \x00,;"), (153, prose(19, "ab")), (154, prose(20, "ab")), (3, "repeated id " * 12),
    (3, "repeated id " * 12), (155, "one,two three_4 É İ" * 9), (156, "x" * 5000)]
TARGET = [prose(50, "xyzé") for _ in range(20)] + [None]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return words + [" ".join(p) for p in zip(words, words[1:])], len(words)


def expected(docs, target, buckets, percent=25, least_words=20):
    count = lambda texts: Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t)[0])
    s, t = count(x for _, x in docs), count(target)
    total_s, total_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = []
    for i, text in docs:
        found, n_words = features(text)
        weight = sum(gain(zlib.crc32(f.encode()) % buckets) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words))
    eligible = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = [(*r[:4], k) for k, r in enumerate(eligible[:len(eligible) * percent // 100], 1)]
    return ranks + [(*r[:4], None) for r in eligible[len(ranks):] + [r for r in rows if r[4] < least_words]]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=12)))
def test_checksums_of_equal_lengths_at_once(values):
    assert crc32_of_all(pa.array(values, pa.binary())).tolist() == list(map(zlib.crc32, values))


@pytest.mark.parametrize("text", ["", " ", "one", prose(3000, "abcdefé"), " " * 200 + "a" + " " * 120 + "b", "x" * 500 + " y"])
def test_long_texts_in_parts(monkeypatch, text):
    whole = sorted(feature_buckets([b"other", text.encode(), b""], 997)[1].tolist())
    monkeypatch.setattr(target_sampling, "BYTES_AT_ONCE", 50)
    assert sorted(long_text_buckets((text + " ").encode(), 997).tolist()) == whole
    assert whole == sorted(zlib.crc32(f.encode()) % 997 for f in features(text)[0])


@pytest.mark.parametrize("buckets", [50, 10_000])
def test_equals_plain_counting(spark, buckets):
    docs = spark.createDataFrame([(*d, 1, 2) for d in DOCS], "doc_id long, text string, rank int, features int").repartition(5)
    target = spark.createDataFrame([(t, 0) for t in TARGET], "text string, id int")
    got = resample_towards(docs, target, buckets=buckets)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected(DOCS, TARGET, buckets), key=key)


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, prose(30, "ab")), (1, prose(30, "ab"))] * 2, "doc_id long, text string")
    assert resample_towards(none, some).collect() == []
    ranks = [r["rank"] for r in resample_towards(some, none, percent=100).collect()]
    assert sorted(ranks) == [1, 2, 3, 4]


def test_documents_table(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, t) for t in TARGET], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = documents_like_benchmark(spark, str(tmp_path)).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(tuple, rows), key=key) == sorted(expected(DOCS, TARGET, 10_000), key=key)
