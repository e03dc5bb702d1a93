"""Nearest vectors by inner product, found by counting collisions on random projections.

Vectors that are close lie close on most random lines. Each line holds the vectors in sorted order, and a query opens
a window around its own place on every line. The windows widen step by step; a vector inside enough of them at once
is verified by its exact inner product. Widening ends when a vector nearer than the worst result so far would, with
high probability, have been verified already.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.sinks.tables import settle
from cadence.tables import table_path

PROJECTIONS = 64
THRESHOLD = 0.65   # share of the windows that a vector must be inside to be verified
CERTAINTY = 1.3    # standard deviations by which the expected share of a near vector must exceed the threshold
FIRST_WIDTH = 0.8  # half the first windows' width, as a share of the longest vector
GROWTH = 1.25
BLOCK_VECTORS = 16_384  # ranks within a block fit 16 bits, with room for uneven blocks
BLOCK_QUERIES = 2_048
SEED = 11


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Row by row in the same order of additions, so that equal vectors get equal scores."""
    return np.einsum("ij,j->i", vectors, query)


class CollisionIndex:
    """Sorted projections of a block of vectors, searched by widening windows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        # One more coordinate gives all vectors the same length; the nearest are then those of largest inner product.
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.lines = np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        places = (np.column_stack([vectors, rest]) @ self.lines).T
        order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, order, axis=1)
        self.ranks = np.empty(order.shape, dtype=np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(len(ids), dtype=np.uint16)[None, :], axis=1)

    def _collisions(self, centres: np.ndarray, width: float) -> np.ndarray:
        """In how many lines' windows each vector lies, told by its rank in each line's order."""
        low = np.array([np.searchsorted(p, c - width, "left") for p, c in zip(self.places, centres)], dtype=np.uint16)
        high = np.array([np.searchsorted(p, c + width, "right") for p, c in zip(self.places, centres)], dtype=np.uint16)
        # Ranks below the window wrap around to large numbers.
        return (self.ranks - low[:, None] < (high - low)[:, None]).sum(axis=0, dtype=np.uint8)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` nearest vectors found, nearest first, ties by the smaller id."""
        length = math.sqrt(float((query ** 2).sum()))
        centres = (query * (self.longest / length)) @ self.lines[:-1]
        needed, waiting = math.ceil(THRESHOLD * PROJECTIONS), self.ids != query_id
        found, scores = np.empty(0, dtype=np.int64), np.empty(0)
        width = FIRST_WIDTH * self.longest
        while True:
            fresh = np.flatnonzero((self._collisions(centres, width) >= needed) & waiting)
            waiting[fresh] = False
            found, scores = np.append(found, fresh), np.append(scores, _inner_products(self.vectors[fresh], query))
            if len(found) > k:
                near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                best = near[np.lexsort((self.ids[found[near]], -scores[near]))[:k]]
                found, scores = found[best], scores[best]
            if not waiting.any() or (len(found) == k and self._certain(scores.min() / length, width)):
                best = np.lexsort((self.ids[found], -scores))
                return self.ids[found[best]], scores[best]
            width *= GROWTH

    def _certain(self, worst: float, width: float) -> bool:
        """Whether vectors nearer than the worst result are expected inside clearly more windows than needed."""
        distance = math.sqrt(max(2 * self.longest ** 2 - 2 * self.longest * worst, 1e-30))
        share = math.erf(width / distance / math.sqrt(2))
        return share - CERTAINTY * math.sqrt(share * (1 - share) / PROJECTIONS) >= THRESHOLD


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have an integer id and an array of numbers; a query never finds vectors with its own id. A query whose
    id stands several times is searched once, with the least of its vectors. Vectors that are null, empty, all zero, or hold a null or non-finite component take no part, and only vectors of a query's own dimension are
    its candidates. Blocks of queries meet blocks of vectors, each pair in bounded memory; the best of every block
    are then ranked together.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = F.col(vector).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector")).filter(
            F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        ).withColumn("size", F.size("vector"))

    candidates = settle(usable(vectors), "vectors")
    asked = settle(usable(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    count, longest = candidates.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    blocks, query_blocks = -(-count // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    spread = lambda n: F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = candidates.withColumn("block", spread(blocks)).withColumn("query_block", every(query_blocks))
    right = asked.withColumn("query_block", spread(query_blocks)).withColumn("block", every(blocks))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(block) and len(asked):
            index = CollisionIndex(*_matrix(block), longest)
            for query_id, query in zip(*_matrix(asked)):
                ids, scores = index.search(query_id, query, k)
                rows.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*rows)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ("size", "block", "query_block")
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
