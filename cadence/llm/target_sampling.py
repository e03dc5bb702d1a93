"""Draws documents that resemble a target corpus: importance resampling on hashed words and word pairs.

Words and pairs are counted in a fixed number of buckets, over the whole collection and over the target. A document's
weight is the mean log ratio of its features' buckets. Gumbel noise on the weights turns taking the highest scores
into drawing without replacement.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.operators.keys import assign_surrogate_keys
from cadence.sinks.tables import settle
from cadence.tables import table_path

BUCKETS = 10_000
PERCENT = 25
LEAST_WORDS = 20
SEED = 7

BYTES_AT_ONCE = 1 << 20

# Letters and digits of ASCII, in lower case, and all bytes beyond ASCII make words; everything else parts them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _crc_table() -> np.ndarray:
    """The CRC-32 of each byte value, by the reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_of_all(features: pa.BinaryArray) -> np.ndarray:
    """The CRC-32 of every feature.

    Features of equal length form the rows of one matrix of bytes, and one table lookup for each column updates the
    checksums of all its rows. The results go back to the features' places.
    """
    _, offsets, data = features.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[features.offset:features.offset + len(features) + 1]
    data, lengths = np.frombuffer(data or b"", dtype=np.uint8), np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    found = np.empty(len(features), dtype=np.uint32)
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        matrix = data[offsets[rows] + np.arange(lengths[rows[0]])[:, None]]
        crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def number_type(buckets: int) -> np.dtype:
    """The smallest little-endian number that holds every bucket."""
    return np.min_scalar_type(buckets - 1).newbyteorder("<")


def feature_buckets(texts: list[bytes], buckets: int) -> list[np.ndarray]:
    """For each text the buckets of its words, in order, and then of its pairs of neighbouring words.

    Each distinct feature of the texts is hashed once.
    """
    joined = np.frombuffer(b" ".join(texts).translate(WORD_BYTES) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(joined != 32, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined[joined != 32])])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    of_word = np.searchsorted(text_ends, starts, side="right")
    together = of_word[1:] == of_word[:-1]
    pairs = pc.binary_join_element_wise(words[:-1], words[1:], pa.scalar(b" ")).filter(pa.array(together))
    coded = pa.concat_arrays([words, pairs]).dictionary_encode()
    found = (crc32_of_all(coded.dictionary) % buckets).astype(number_type(buckets))[coded.indices.to_numpy()]
    of_feature = np.concatenate([of_word, of_word[1:][together]])
    order = np.argsort(of_feature, kind="stable")
    return np.split(found[order], np.searchsorted(of_feature[order], np.arange(1, len(texts))))


def long_text_buckets(text: bytes, buckets: int) -> np.ndarray:
    """The same for one text of any length, read in parts; each part but the first begins with the last word before it."""
    clean, start, last, found = text.translate(WORD_BYTES), 0, b"", []
    while start < len(clean):
        end = clean.find(b" ", start + BYTES_AT_ONCE)
        end = len(clean) if end < 0 else end
        part = last + clean[start:end]
        found.append(feature_buckets([part], buckets)[0][len(last) > 0:])
        last = (part.rsplit(maxsplit=1) or [b""])[-1]
        start = end
    return np.concatenate(found)


def _hashed(docs: DataFrame, id_col: str, text: str, buckets: int) -> DataFrame:
    """``(id, features)`` with the buckets of each document as numbers of ``number_type``."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                texts, held = [], 0
                for value in batch.column(1)[first:]:
                    texts.append(value.as_py() or b"")
                    held += len(texts[-1])
                    if held > BYTES_AT_ONCE:
                        break
                found = feature_buckets(texts[:-1], buckets) + [long_text_buckets(texts[-1], buckets)] if held > BYTES_AT_ONCE else feature_buckets(texts, buckets)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(texts)], pa.array([f.tobytes() for f in found], pa.binary())], names=schema.names)
                first += len(texts)

    schema = StructType().add(id_col, docs.schema[id_col].dataType).add("features", "binary")
    return docs.select(id_col, F.col(text).cast("binary")).mapInArrow(hashed, schema)


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket; each task counts its own documents first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_buffer(), number_type(buckets)), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths of a natural log each bucket is more frequent in the target; each bucket has one more feature."""
    n = len(everything)
    return np.floor(1000 * np.log((target + 1) * (everything.sum() + n) / ((everything + 1) * (target.sum() + n)))).astype(np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text: str = "text",
                     target_text: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS,
                     buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document with ``n_features``, ``weight`` and ``score``, and the ``rank`` of those drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those with the highest scores; equal
    scores go by id. The noise depends on the seed and the id alone, so rows that repeat with their id have equal
    scores and one rank each. Null and empty texts have no features, the weight 0 and no rank. A null id counts as
    empty text in the noise and comes last among equal scores. An empty target favours features that are rare in
    the collection.
    """
    hashed = settle(_hashed(docs, id_col, text, buckets), "features")
    gains = bucket_gains(bucket_counts(hashed, buckets),
                         bucket_counts(_hashed(target.withColumn("id", F.lit(0)), "id", target_text, buckets), buckets))

    @F.arrow_udf("long")
    def weights(features: pa.Array) -> pa.Array:
        found = (gains[np.frombuffer(f.as_buffer(), number_type(buckets))] for f in features)
        return pa.array([int(g.sum()) // len(g) if len(g) else 0 for g in found], pa.int64())

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = settle(hashed.select(id_col, (F.octet_length("features") / number_type(buckets).itemsize).cast("long").alias("n_features"), weights("features").alias("weight"))
                    .withColumn("score", F.col("weight") + noise), "scores")
    # A text of w words has w words and w - 1 pairs as features.
    long_enough = F.col("n_features") >= 2 * least_words - 1
    drawn = scored.filter(long_enough).count() * percent // 100
    ranked = assign_surrogate_keys(scored.filter(long_enough), [F.desc("score"), F.asc_nulls_last(id_col)], "rank")
    others = scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(others)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to draw so that the selection resembles the benchmark's texts."""
    return resample_towards(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
