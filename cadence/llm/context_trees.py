"""Text scores from a context tree over bytes: how many bits a document needs given what a corpus looks like.

Each byte is read as eight binary decisions. For each decision the tree holds, for contexts of zero to ``DEPTH``
preceding bytes, how often the bit was 0 or 1. Every context makes a Krichevsky-Trofimov estimate, and context-tree
weighting mixes the estimates of all depths by how well each depth explained the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sinks.tables import settle

DEPTH = 5
EDGE = b"\xff"  # stands before and after a text; no UTF-8 text holds it
CHUNK_BYTES = 4 << 20
HELD_GRAMS = 2 << 20
MAX_NODES = 2 << 20  # bounds a tree held in memory to 32 MiB
FREQUENT_GRAMS = 2 << 20  # at most so many grams are looked up within each task; the others are joined
BUCKET_NODES = 1 << 14  # nodes of the longest contexts that are looked up at a time


def _chunks(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grams of all texts in chunks: the codes, where each part of a text starts among them, and the text's number.

    A gram is a byte with its ``DEPTH`` predecessors: the nearest predecessor in the highest byte of the code, the
    byte itself in the lowest. Each text ends in an edge; long texts are cut into several parts.
    """
    parts, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        padded = EDGE * DEPTH + text + EDGE
        for start in range(0, len(text) + 1, CHUNK_BYTES):
            parts.append(padded[start:start + CHUNK_BYTES + DEPTH])
            numbers.append(number)
            size += len(parts[-1])
            if size >= CHUNK_BYTES:
                yield _grams(parts, numbers)
                parts, numbers, size = [], [], 0
    if parts:
        yield _grams(parts, numbers)


def _grams(parts: list[bytes], numbers: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    starts = np.concatenate([[0], ends[:-1]])
    codes = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        codes[back:] |= data[:-back].astype(np.int64) << (8 * (DEPTH + 1 - back))
    inside = np.ones(len(data), dtype=bool)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return codes[inside], starts - DEPTH * np.arange(len(parts)), np.array(numbers)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(codes).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gram counts, merged over a task's texts as long as they fit ``HELD_GRAMS`` rows."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], names=["gram", "n"])

    for batch in batches:
        for codes, _, _ in _chunks(t.as_py() or b"" for t in batch.column(0)):
            new, where = _distinct(codes)
            grams, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
            weights = np.concatenate([counts, np.bincount(where, minlength=len(new))])
            counts = np.bincount(place, weights, minlength=len(grams)).astype(np.int64)
            if len(grams) > HELD_GRAMS:
                yield rows()
                grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    yield rows()


def _log_gamma(x: Column) -> Column:
    """Stirling's series, moved up by three so that it is exact to about seven digits from one half on."""
    z = x + 3
    return ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
            - F.log(x * (x + 1) * (x + 2)))


def _log_estimate() -> Column:
    """Log probability that the Krichevsky-Trofimov estimator gives all bits seen at a node."""
    return (_log_gamma(F.col("zeros") + 0.5) + _log_gamma(F.col("ones") + 0.5)
            - _log_gamma(F.col("zeros") + F.col("ones") + 1.0) - math.log(math.pi))


class ContextTree:
    """The mixed estimates: per depth, sorted node keys, the estimate that the bit is 1, and its own weight.

    A node's key is its context, nearest byte highest, followed by the bits of the byte read so far behind a one.
    """

    def __init__(self, nodes: pa.Table):
        self.levels = []
        for depth in range(DEPTH + 1):
            level = nodes.filter(pa.compute.equal(nodes["depth"], depth)).sort_by("key")
            self.levels.append(tuple(level[c].to_numpy() for c in ("key", "one", "own_weight")))
        self._forget()

    def _forget(self) -> None:
        self.known, self.likelihoods = np.empty(0, np.int64), np.empty(0)

    def __getstate__(self):
        return {"levels": self.levels}

    def __setstate__(self, state):
        self.levels = state["levels"]
        self._forget()

    def _looked_up(self, grams: np.ndarray) -> np.ndarray:
        """Log probabilities of sorted, distinct grams; those of earlier texts are kept, up to ``HELD_GRAMS``."""
        if len(self.known) > HELD_GRAMS:
            self._forget()
        place = np.searchsorted(self.known, grams)
        new = np.ones(len(grams), dtype=bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != grams[inside]
        likelihoods = self.log10_likelihood(grams[new])
        self.known = np.insert(self.known, place[new], grams[new])
        self.likelihoods = np.insert(self.likelihoods, place[new], likelihoods)
        return self.likelihoods[np.searchsorted(self.known, grams)]

    def log10_likelihood(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last byte after the bytes before it."""
        result = np.zeros(len(grams))
        byte = grams & 255
        for bit in range(8):
            node, is_one = (1 << bit) | (byte >> (8 - bit)), (byte >> (7 - bit) & 1).astype(bool)
            mixed, known = np.full(len(grams), 0.5), np.zeros(len(grams), dtype=bool)
            for depth in range(DEPTH, -1, -1):
                keys, one, own_weight = self.levels[depth]
                if not len(keys):
                    continue
                wanted = (grams >> (8 * (DEPTH + 1 - depth)) << 8) | node
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = keys[place] == wanted
                weight = np.where(known, own_weight[place], 1.0)  # the longest known context has no deeper one to mix
                mixed = np.where(found, weight * one[place] + (1 - weight) * mixed, mixed)
                known |= found
            result += np.log10(np.where(is_one, mixed, 1 - mixed))
        return result

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each whole text, its end included."""
        result = np.zeros(len(texts))
        for codes, starts, numbers in _chunks(texts):
            grams, where = _distinct(codes)
            order = np.argsort(grams)
            likelihood = np.empty(len(grams))
            likelihood[order] = self._looked_up(grams[order])
            np.add.at(result, numbers, np.add.reduceat(likelihood[where], starts))
        return result


def _counted(texts: DataFrame, text: str) -> DataFrame:
    return texts.select(F.col(text).cast("binary")).mapInArrow(_count_grams, "gram long, n long")


def _shorter(key: Column) -> Column:
    """The key of the same node after a context without its farthest byte."""
    return F.shiftleft(F.shiftright(key, 16), 8).bitwiseOR(key.bitwiseAND(F.lit(255)))


def _weighed_levels(grams: DataFrame) -> list[DataFrame]:
    """The nodes of each depth, the shortest contexts first, with their counts and weights.

    A gram may have the count zero: its nodes then exist, but have no part in the weights of others.
    """
    byte = F.col("gram").bitwiseAND(F.lit(255))
    steps = F.array(*(
        F.struct(F.shiftleft(F.shiftright("gram", 8), 8).bitwiseOR(F.lit(1 << k)).bitwiseOR(F.shiftright(byte, 8 - k)).alias("key"),
                 F.shiftright(byte, 7 - k).bitwiseAND(F.lit(1)).alias("bit")) for k in range(8)))
    level = grams.select("n", F.inline(steps)).groupBy("key").agg(
        F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("zeros"),
        F.sum(F.col("bit") * F.col("n")).alias("ones"), F.lit(None).cast("double").alias("deeper"))
    levels = []
    for depth in range(DEPTH, -1, -1):
        own, deeper = F.col("own"), F.coalesce("deeper", "own")
        top = F.greatest(own, deeper)
        estimate = F.when(F.col("zeros") + F.col("ones") > 0, _log_estimate()).otherwise(0.0)
        level = settle(level.withColumn("own", estimate).select(
            F.lit(depth).alias("depth"), "key", "zeros", "ones",
            (top + F.log(F.exp(own - top) / 2 + F.exp(deeper - top) / 2)).alias("mixed"),
            (1 / (1 + F.exp(F.least(deeper - own, F.lit(700.0))))).cast("float").alias("own_weight")), "context-tree")
        levels.insert(0, level)
        level = level.groupBy(_shorter(F.col("key")).alias("key")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("deeper"))
    return levels


def fit_context_tree(texts: DataFrame, text: str = "text", max_nodes: int = MAX_NODES) -> ContextTree:
    """Weigh a context tree by all texts of a corpus, to score texts in memory; a null text counts as empty.

    All counts and weights cover the whole corpus. If the tree has more than ``max_nodes`` nodes, only those seen
    most often (at least 2, 4, 8 ... times) are held; rarer contexts are then predicted by the shorter ones within
    them. :func:`gram_scores` leaves none out.
    """
    levels = _weighed_levels(_counted(texts, text).groupBy("gram").agg(F.sum("n").alias("n")))
    nodes = reduce(DataFrame.unionByName, levels)
    seen = F.col("zeros") + F.col("ones")
    least = _least_power(nodes, seen, max_nodes)
    one = ((F.col("ones") + 0.5) / (seen + 1)).cast("float").alias("one")
    return ContextTree(nodes.filter(seen >= 1 << least).select("depth", "key", one, "own_weight").toArrow())


def _least_power(rows: DataFrame, count: Column, most: int) -> int:
    """The least power of two that at most ``most`` rows reach with their count."""
    sizes = dict(rows.groupBy(F.floor(F.log2(count)).alias("power")).count().collect())
    least = 0
    while sum(n for power, n in sizes.items() if power >= least) > most:
        least += 1
    return least


def _along_bits(nodes: pa.Table, grams: pa.Table) -> pa.Table:
    """Log probability of each gram's last byte, from the mixed estimates at the nodes of its eight bits."""
    nodes = nodes.sort_by("key")
    keys, ones = nodes["key"].to_numpy(), nodes["one"].to_numpy()
    gram = grams["gram"].to_numpy()
    byte, score = gram & 255, np.zeros(len(gram))
    for bit in range(8):
        one = ones[np.searchsorted(keys, (gram >> 8 << 8) | (1 << bit) | (byte >> (8 - bit)))]
        score += np.log10(np.where(byte >> (7 - bit) & 1, one, 1 - one))
    return pa.table({"gram": gram, "seen": grams["seen"], "score": score})


def gram_scores(learn_from: DataFrame, others: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, seen, score)`` for every gram of both tables: how often it occurs, and its log10 probability.

    The tree is weighed by ``learn_from`` alone. All its contexts count, however rare: each node's estimate is mixed
    with those of the shorter contexts by joining one depth with the next. Where ``learn_from`` never had a
    context, the longest one within it that it had decides.
    """
    grams = settle(
        _counted(learn_from, text).withColumn("seen", F.col("n"))
        .unionByName(_counted(others, text).select("gram", F.lit(0).cast("long").alias("n"), F.col("n").alias("seen")))
        .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "grams")
    levels = _weighed_levels(grams)
    # "one" holds if no longer context is known; otherwise "part" does, and "rest" is left for the longer ones.
    mixed = None
    for level in levels:
        if mixed is None:
            level = level.withColumns({"_one": F.lit(0.5), "_part": F.lit(0.0), "_rest": F.lit(1.0)})
        else:
            level = level.withColumn("_key", _shorter(F.col("key"))).join(
                mixed.select(*(F.col(c).alias("_" + c) for c in mixed.columns)), "_key")
        count = F.col("zeros") + F.col("ones")
        estimate, weight = (F.col("ones") + 0.5) / (count + 1), F.col("own_weight").cast("double")
        mixed = level.select(
            "key", F.when(count > 0, F.col("_part") + F.col("_rest") * estimate).otherwise(F.col("_one")).alias("one"),
            (F.col("_part") + F.col("_rest") * weight * estimate).alias("part"), (F.col("_rest") * (1 - weight)).alias("rest"))
    buckets = F.lit(levels[-1].count() // BUCKET_NODES + 1)
    bucket = lambda code: F.pmod(F.xxhash64(F.shiftright(code, 8)), buckets).alias("bucket")
    return settle(
        mixed.select("key", "one").groupBy(bucket("key")).cogroup(grams.select("gram", "seen").groupBy(bucket("gram")))
        .applyInArrow(_along_bits, "gram long, seen long, score double"), "gram-scores")


def look_up_grams(scores: DataFrame, text: Column) -> Column:
    """For a text column, the ``sum`` of its frequent grams' scores and a list of its ``others``; null counts as empty."""
    least = _least_power(scores, F.col("seen"), FREQUENT_GRAMS)
    frequent = scores.filter(F.col("seen") >= 1 << least).select("gram", "score").toArrow().sort_by("gram")
    shared = scores.sparkSession.sparkContext.broadcast((frequent["gram"].to_numpy(), frequent["score"].to_numpy()))

    @F.arrow_udf("struct<sum: double, others: array<long>>")
    def look_up(texts: pa.Array) -> pa.Array:
        known, score = shared.value
        sums, others, owners = np.zeros(len(texts)), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for codes, starts, numbers in _chunks(t.as_py() or b"" for t in texts):
            grams, where = _distinct(codes)
            place = np.searchsorted(known, grams)
            found = place < len(known)
            found[found] = known[place[found]] == grams[found]
            likelihood = np.zeros(len(grams))
            likelihood[found] = score[place[found]]
            np.add.at(sums, numbers, np.add.reduceat(likelihood[where], starts))
            missing = np.flatnonzero(~found[where])
            others.append(codes[missing])
            owners.append(numbers[np.searchsorted(starts, missing, "right") - 1])
        ends = np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(others)))
        return pa.StructArray.from_arrays([pa.array(sums), lists], names=["sum", "others"])
    return look_up(text.cast("binary"))


def add_up_grams(docs: DataFrame, scores: DataFrame, grams: str = "grams") -> DataFrame:
    """Replace the column made by :func:`look_up_grams` by ``score``, the log10 probability of each whole text."""
    docs = settle(docs.withColumn("_row", F.monotonically_increasing_id()), "gram-look-ups")
    joined = docs.select("_row", F.explode(F.col(grams)["others"]).alias("gram")).join(scores, "gram").groupBy("_row").agg(
        F.sum("score").alias("_sum"))
    return docs.join(joined, "_row", "left").withColumn(
        "score", F.col(grams)["sum"] + F.coalesce("_sum", F.lit(0.0))).drop("_row", "_sum", grams)
