"""Near-duplicate documents by SimHash: close fingerprints are found through the blocks of bits that they share."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.components import connected_components
from cadence.sinks.tables import settle
from cadence.tables import table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A block shared by more fingerprints than this is searched by single-bit variants instead of by pairs.
CROWDED = 64


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit says whether over half of the shingles' hashes have it set.

    ASCII letters are lower-cased and words are separated by ASCII white space. A text with fewer words than a
    shingle has one shingle of them all; a text without words has the fingerprint zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else (b" ".join(parts),)
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long; null counts as empty."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", words) for t in texts], pa.int64())
    return fingerprints(text.cast("binary"))


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints (column ``fp``) within ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + 2`` blocks, so two close fingerprints agree on at least two of them.
    Fingerprints are joined on each pair of blocks and verified by their Hamming distance. Where many fingerprints
    share a pair of blocks, comparing them all would grow with the square of their number. Those are linked
    through common values between them, which yields the same components, for distances of up to three bits.
    """
    n = max_distance + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(n)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    keys = F.array(*(F.struct(F.lit(k).alias("blocks"), F.col("fp").bitwiseAND(F.lit(signed(masks[i] | masks[j])))
                              .alias("bits")) for k, (i, j) in enumerate(combinations(range(n), 2))))
    keyed = fingerprints.select("fp", F.explode(keys).alias("key"))
    crowded = settle(keyed.groupBy("key").count().filter(F.col("count") > CROWDED).select("key"), "crowded")

    calm = keyed.join(crowded, "key", "left_anti")
    pairs = (calm.withColumnRenamed("fp", "a").join(calm.withColumnRenamed("fp", "b"), "key")
             .filter((F.col("a") < F.col("b")) & (_differing_bits("a", "b") <= max_distance)).select("a", "b"))

    dense = keyed.join(crowded, "key", "left_semi").select("fp").distinct()
    return pairs.unionByName(_pairs_by_variants(dense, max_distance))


def _pairs_by_variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges that connect close fingerprints through values reached by flipping single bits, without comparing pairs.

    Two fingerprints within the distance reach a common value, one by flipping half of it at most and the other by
    flipping the rest. All that reach a value so are linked to the least one that reaches it by the first half.
    """
    if max_distance > 3:
        raise ValueError("crowded blocks are searched for distances of up to three bits")
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    half = max_distance // 2
    reached = fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("value"))
    for _ in range(max_distance - half):
        reached = reached.withColumn("flip", F.explode(flips)).select("a", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    if max_distance - half > 1:
        reached = reached.distinct()
    near = F.when(_differing_bits("a", "value") <= half, F.col("a"))
    least = reached.groupBy("value").agg(F.min(near).alias("b"), F.count("*").alias("n")).filter("n > 1 AND b IS NOT NULL")
    return reached.join(least, "value").filter("a <> b").select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document: its SimHash and the least id of its near-duplicate group.

    Documents are in one group if a chain of fingerprints, each within ``max_distance`` bits of the next, connects
    them. Equal texts share one fingerprint, so only distinct fingerprints are compared. Null and empty texts all
    have the fingerprint zero. Rows with a null id keep their fingerprint and take the group's least known id.
    """
    prints = settle(docs.select(F.col(id_col), fingerprint(F.col(text), words).alias("fp")), "fingerprints")
    distinct = settle(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct.select("fp"), max_distance))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = settle(named.join(least, "component").select("fp", "component_id"), "groups")
    return prints.join(by_print, "fp").select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                              "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest ``doc_id``."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")))
