"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sinks.tables import settle


def _link_to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and the node itself.

    Upwards, only the neighbours above the node are linked again; downwards, those below it and the node itself.
    Applied in turn they turn every component into a star around its least node, halving distances each time.
    """
    if upwards:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        linked = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return linked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``), named by its least member.

    Edges may repeat, run either way or join a node to itself. Nodes without another node are left out. The number
    of rounds grows with the logarithm of the longest path; each round's table is written to the shared folder.
    """
    state = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "edges")
    summary = None
    while True:
        found = state.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
        if found == summary or not found[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        summary = found
        state = settle(_link_to_least(_link_to_least(state, upwards=True), upwards=False), "edges")
