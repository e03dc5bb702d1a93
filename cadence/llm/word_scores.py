"""Text scores from word frequencies, the plain measure that other language models are compared with."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.context_trees import add_up_grams, gram_scores, look_up_grams
from cadence.sinks.tables import settle
from cadence.tables import table_path

FREQUENT_WORDS = 1 << 17  # at most so many words are looked up within each task
HELD_WORDS = 500_000


def _words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or b"").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(_words(text.as_py()))
            if len(counts) > HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                counts = Counter()
    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def word_scores(docs: DataFrame, learn_from: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to each document.

    A text's tokens are its words and one end. With ``c`` a token's count among the ``N`` tokens of ``learn_from``,
    of which ``V`` are distinct, the score adds up ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``. Tokens with ``c`` over
    zero are known. Frequent words are scored where the text is; only the others are joined with their counts, so
    no word's share of the corpus decides how much one task gets.
    """
    spark = docs.sparkSession
    counts = settle(learn_from.select(F.col(text).cast("binary")).mapInArrow(_count_words, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    ends = learn_from.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, distinct + (ends > 0)
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())
    least = 0
    while sum(n for power, n in sizes.items() if power >= least) > FREQUENT_WORDS:
        least += 1
    frequent = counts.filter(F.col("n") >= 1 << least).toArrow()
    shared = spark.sparkContext.broadcast(
        {w: math.log10(n + 0.5) for w, n in zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())})

    @F.arrow_udf("struct<n_words: long, n_frequent: long, frequent_sum: double, others: array<binary>>")
    def look_up(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            found, others = [], []
            for word in (words := _words(value.as_py())):
                score = shared.value.get(word)
                others.append(word) if score is None else found.append(score)
            rows.append({"n_words": len(words), "n_frequent": len(found), "frequent_sum": math.fsum(found), "others": others})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_frequent", pa.int64()), ("frequent_sum", pa.float64()),
                                         ("others", pa.list_(pa.binary()))]))

    looked_up = settle(docs.drop("_row", "_found").withColumns({
        "_row": F.monotonically_increasing_id(), "_found": look_up(F.col(text).cast("binary"))}).drop(text), "word-look-ups")
    rare = counts.filter(F.col("n") < 1 << least)
    joined = looked_up.select("_row", F.explode("_found.others").alias("word")).join(rare, "word").groupBy("_row").agg(
        F.count("*").alias("_n"), F.sum(F.log10(F.col("n") + 0.5)).alias("_sum"))
    known = F.col("_found.n_frequent") + F.coalesce("_n", F.lit(0))
    tokens = F.col("_found.n_words") + 1
    end = F.lit(math.log10(ends + 0.5))
    return looked_up.join(joined, "_row", "left").withColumns({
        "n_tokens": tokens, "n_known": known + int(ends > 0), "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("_found.frequent_sum") + F.coalesce("_sum", F.lit(0.0)) + end
        + (F.col("_found.n_words") - known) * math.log10(0.5) - tokens * math.log10(total + 0.5 * (kinds + 1)),
    }).drop("_row", "_found", "_n", "_sum")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document by a context tree and by word frequencies, both learned from four fifths of them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
    learn_from = docs.filter("not held_out")
    scores = gram_scores(learn_from, docs.filter(F.coalesce("held_out", F.lit(True))))
    looked_up = docs.withColumn("grams", look_up_grams(scores, F.col("text")))
    return add_up_grams(word_scores(looked_up, learn_from), scores).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
