"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from cadence.llm import simhash
from cadence.llm.simhash import close_pairs, near_duplicate_groups, text_fingerprint


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A B\tC", "é à ü É"]
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(400)]
        texts += [" ".join(words)] * 2
        for _ in range(4):
            words = list(words)
            words[rng.randrange(400)] = "edit"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicate_groups(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (prints[i], expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts) - 12


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_crowded_blocks_link_the_same_groups(spark, monkeypatch, distance):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(12):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    expected = components(sorted(signed), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    for crowded in (64, 2, 0):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        found = {r.node: r.component for r in simhash.connected_components(close_pairs(table, distance)).collect()}
        assert {p: found.get(p, p) for p in signed} == expected


def test_long_and_empty_inputs(spark):
    assert text_fingerprint(b"a b " * 300_000) == text_fingerprint(b"a b " * 300_000)
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
