"""Text measures against plain counting, and verdicts that can be filtered on."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cadence.llm import quality_rules
from cadence.llm.quality_rules import document_quality, judge_quality

RNG = random.Random(4)


def prose(words, vocabulary):
    return " ".join(RNG.choice(vocabulary) for _ in range(words))


COMMON = ["the", "of", "and", "cat", "Über", "mat#", "sat\n", "x\x0b", "on"]
RARE = [f"word{i}" for i in range(4000)] + ["the", "of"] * 600
TEXTS = [None, "", " \n\t", "a b", "a b c a b c", "a a a a a", "x\nx\n\nx \n", "é ü b", prose(70, COMMON), prose(3000, RARE),
         prose(60, ["$$$", "the"]), "SHOUT!! " * 80] + [prose(RNG.randint(45, 400), RARE) for _ in range(30)]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


@pytest.mark.parametrize("long_text", [quality_rules.LONG_TEXT, 40])
def test_measures_match_plain_counting(spark, monkeypatch, long_text):
    monkeypatch.setattr(quality_rules, "LONG_TEXT", long_text)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    judged = judge_quality(docs)
    rows = {r.doc_id: r for r in judged.collect()}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text)
        assert not (r.kept and r.base_failed)
    assert not rows[10].kept and not rows[11].kept and all(rows[i].kept for i in range(12, len(TEXTS)) if not rows[i].base_failed)
    assert {r.doc_id for r in judged.filter("kept").select("doc_id").collect()} == {i for i, r in rows.items() if r.kept}
    assert judge_quality(docs.limit(0)).collect() == []


def test_stop_words_are_only_asked_of_languages_with_a_list(spark):
    words = lambda letters: " ".join("".join(RNG.choices(letters, k=5)) for _ in range(200))
    russian, greek, latin = words("абвгдежзиклмн"), words("αβγδεζηθικλμ"), words("bcdfghjklmn")
    rows = [(1, russian, "ru"), (2, greek, None), (3, latin, "pl"), (4, latin, "en"), (5, latin, "es-MX"), (6, latin, None),
            (7, " ".join(str(10_000 + i) for i in range(200)), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_quality(docs).filter("kept").collect()} == {1, 2, 3}
    assert {r.doc_id for r in judge_quality(docs.drop("lang")).filter("kept").collect()} == {1, 2}


def test_documents_table(spark, tmp_path):
    rows = [(i, t, "en", 0) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_quality(spark, str(tmp_path)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(TEXTS[r.doc_id])
