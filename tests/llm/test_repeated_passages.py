"""Removed passages against a scan of every window, and the run-length index against sorted suffixes."""

from __future__ import annotations

import random

import pytest

from cadence.llm import repeated_passages
from cadence.llm.repeated_passages import remove_repeated_passages
from cadence.llm.run_length_index import RunLengthIndex

RNG = random.Random(9)


def prose(n):
    return "".join(RNG.choice("abcdefgh é") for _ in range(n))


def removed_by_scan(texts):
    """Each document's bytes covered by a window of 100 that was seen before."""
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = set()
        for s in range(len(data) - 99):
            window = data[s:s + 100]
            if window in seen:
                gone.update(range(s, s + 100))
            seen.add(window)
        result[i] = (bytes(b for k, b in enumerate(data) if k not in gone),
                     [k for k in sorted(gone) if k - 1 not in gone], len(gone))
    return result


def test_random_texts_are_indexed_like_sorted_suffixes():
    for trial in range(150):
        letters, texts = ("ab" if trial % 2 else "abcdefgh"), []
        for _ in range(RNG.randint(1, 8)):
            text = "".join(RNG.choice(letters) for _ in range(RNG.randint(0, 40)))
            if texts and RNG.random() < 0.6:
                text = text[:5] + RNG.choice(texts).decode()[RNG.randint(0, 9):] + text[5:]
            texts.append(text.encode())
        index = RunLengthIndex(texts)
        data = bytes(index.data)
        assert index.order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        for length in (3, 9):
            assert index.repeated(length).tolist() == [
                i for i in range(len(data) - length + 1)
                if b"\xff" not in data[i:i + length] and data.find(data[i:i + length]) < i]


@pytest.mark.parametrize("crowded", [50_000, 3])
def test_removed_bytes_match_a_scan_of_all_windows(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 5_000)
    shared = [prose(n) for n in (99, 100, 101, 160, 400, 2000)]
    texts = {0: None, 1: "", 2: "x" * 99, 3: "x" * 100, 4: "x" * 700, 5: "ab" * 300, 6: prose(150) * 5}
    for i in range(7, 70):
        parts = [prose(RNG.randint(0, 300))]
        for _ in range(RNG.randint(0, 3)):
            passage = RNG.choice(shared)
            cut = RNG.randint(0, 30)
            parts += [passage[cut:], prose(RNG.randint(0, 90))]
        texts[i] = "".join(parts)
    texts[70], texts[71] = texts[12], texts[12].replace("a", "b", 3)
    rows = [(i, t, "x") for i, t in texts.items()]
    RNG.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), [s.start for s in r.removed], sum(s.end - s.start for s in r.removed))
           for r in remove_repeated_passages(table).collect()}
    assert got == removed_by_scan(texts)


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(none).collect() == []
    rows = [(None, "y" * 300), (1, None), (None, None)]
    kept = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(r.kept) for r in kept) == [0, 0, 300]


@pytest.mark.parametrize("crowded", [50_000, 1])
def test_one_copy_of_a_repeated_row_keeps_its_text(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    text, other = prose(700), prose(300)
    changed = text[:350] + "#" + text[350:]
    rows = [(1, text), (2, other), (1, text), (1, text), (3, changed), (3, changed)]
    kept = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    by_id = lambda i: sorted(bytes(r.kept) for r in kept if r.doc_id == i)
    assert by_id(1) == [b"", b"", text.encode()] and by_id(2) == [other.encode()]
    assert by_id(3) == [b"", b"#"]
