"""Nearest vectors against exhaustive search: recall, exact scores, order and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.llm import neighbours
from cadence.llm.neighbours import embedding_neighbours, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exhaustive(vectors, queries, k):
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), dtype=float)
    result = {}
    for q in queries:
        scores = np.einsum("ij,j->i", matrix, np.array(vectors[q], dtype=float))
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        result[q] = [(int(ids[i]), float(scores[i])) for i in order]
    return result


def found(df):
    result = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


@pytest.mark.parametrize("scale", [0.0, 0.6])
def test_recall_over_several_blocks(spark, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 24)) * np.exp(scale * rng.normal(size=(4000, 1)))
    vectors = {i: v.tolist() for i, v in enumerate(matrix.astype(np.float32))}
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    got = found(nearest_vectors(table, table.filter("vec_id % 40 = 0"), 20))
    exact = exhaustive(vectors, range(0, 4000, 40), 20)
    assert got.keys() == exact.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in exact[q]}) for q in exact)
    assert hits >= 0.9 * 20 * len(exact)
    scores = {(q, i): s for q, rows in exhaustive(vectors, got, 4000).items() for i, s in rows}
    assert all(abs(scores[q, i] - s) < 1e-9 for q, rows in got.items() for i, s in rows)


def test_odd_vectors_and_ties(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    vectors = {20 * i + j: [1.0, float(j % 3)] for i in range(3) for j in range(5)}
    odd = {100: None, 101: [], 102: [0.0, 0.0], 103: [nan, 1.0], 104: [inf, 1.0], 105: [None, 1.0], 120: [0.0, 0.0], 140: [1.0, 2.0, 3.0]}
    rows = [(i, v, None) for i, v in (vectors | odd).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert found(embedding_neighbours(spark, str(tmp_path))) == exhaustive(vectors, [0, 20, 40], 20)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, none, 5).collect() == []


def test_a_repeated_query_is_searched_once(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(40, 6)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = vectors.filter("vec_id < 3")
    once = sorted(map(tuple, nearest_vectors(vectors, asked, 5).collect()))
    assert len(once) == 15 and sorted(map(tuple, nearest_vectors(vectors, asked.union(asked), 5).collect())) == once
