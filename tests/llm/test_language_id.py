"""Language shares: held-out accuracy, mixed texts, and texts that say nothing."""

from __future__ import annotations

import random

import pytest

from cadence.llm.language_id import document_languages, fit_languages, identify_languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "sha"], "bb": ["ber", "ung", "sch", "ein", "lich"], "cc": ["ção", "nha", "éu", "lo", "que"]}


def prose(language, words, seed):
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(3 * i + k, prose(x, 5 + i, i), x) for i in range(60) for k, x in enumerate(SYLLABLES)]
    rows += [(1000, None, "aa"), (1001, "ka to", None), (1002, "", "bb"), (1003, "12 !?", "cc"), (1004, "² ١", "cc")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_documents_are_recognised(spark, labelled, tmp_path):
    labelled.write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_languages(spark, str(tmp_path)).join(labelled, "doc_id").collect()
    assert len(rows) == labelled.count()
    known = [r for r in rows if r.doc_id < 1000]
    assert sum(r.lang_pred == r.lang for r in known if r.held_out) >= 0.97 * sum(r.held_out for r in known)
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1000, 1002, 1003, 1004}


def test_mixed_texts_have_their_shares(spark, labelled):
    model = fit_languages(labelled)
    mixed = prose("aa", 300, "x") + " " + prose("bb", 100, "y")
    table = spark.createDataFrame([(mixed, "clash"), (prose("cc", 400, "z"), "clash"), (mixed * 300, None)], "text string, score string")
    two, one, long = (dict(r.languages) for r in identify_languages(table, model).collect())
    assert set(two) == {"aa", "bb"} and abs(two["aa"] - 0.75) < 0.05
    assert set(one) == {"cc"} and abs(long["aa"] - 0.75) < 0.05


def test_without_labels_nothing_is_recognised(spark, labelled):
    model = fit_languages(labelled.limit(0))
    assert {r.lang_pred for r in identify_languages(labelled.limit(5), model).collect()} == {"und"}
    assert identify_languages(labelled.limit(0), model).collect() == []
