"""The corpus pipeline on a small collection: what each stage drops and what reaches the packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "in"]) if rng.random() < 0.3 else
                    "".join(rng.choices(["tion", "er", "an", "st", "ble", "ou", "é"], k=rng.randint(2, 4))) for _ in range(words))


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    passage = prose("shared", 40)
    texts = {i: prose(i) for i in range(40)}
    texts |= {50: texts[3], 51: "1234 5678 " * 60, 52: None, 53: "", 54: "### $$$ " * 80 + prose(54), 55: "short text",
              56: prose("a") + "\n" + passage, 57: prose("b") + "\n" + passage + "\n" + prose("c")}
    rows = [(i, t, "en" if i % 5 else None, "x", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = corpus_pipeline.settle(after, "test")
        kept.append({r.doc_id: r for r in docs.collect()})
    clean = set(range(40)) | {56, 57}
    assert kept[0].keys() == texts.keys() - {51, 52, 53} and all(r.lang == "en" for r in kept[0].values())
    assert kept[1].keys() == clean | {50}
    assert kept[2].keys() == kept[3].keys() == clean
    assert kept[3][56].text == texts[56]
    assert kept[3][57].text == texts[57].replace("\n" + passage, "")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == clean


def test_other_columns_come_through_unchanged(spark, tmp_path):
    names = ["score", "kept", "removed", "_row", "row", "key", "languages", "lang_pred", "n_words", "doc", "spans", "_metadata"]
    rows = [(i, prose(i), "en", "x", 1, *(f"{n} {i}" for n in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settle(stage(spark, docs, str(tmp_path)), "test")
        assert sorted((r.doc_id, *r[5:]) for r in docs.collect()) == [(r[0], *r[5:]) for r in rows]


def test_an_empty_collection_stays_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_one_row_of_each_group_stays_whole_if_ids_repeat(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (3, prose(2)), (3, prose(3)), (None, prose(3)), (None, prose(4))]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], SCHEMA)
    one_each = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    expected = [(1, prose(1)), (2, prose(2)), (3, prose(3)), (None, prose(4))]
    assert {(r.doc_id, r.text) for r in one_each.collect()} == set(expected) and one_each.count() == len(expected)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.filter("doc_id = 1"), "").collect()
    assert sorted(r.text for r in cut) == ["", prose(1)]


def test_an_unlabelled_collection_is_kept(spark):
    texts = {1: prose(1), 2: "Ещё один текст", 3: None, 4: "", 5: "1234 5678"}
    docs = spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in texts.items()], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.lang) for r in kept} == {(i, texts[i], None) for i in (1, 2)}
