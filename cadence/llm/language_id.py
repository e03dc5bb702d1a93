"""Languages of documents that may mix several: shares estimated by expectation-maximisation over words.

Each language is a distribution over letter trigrams, learned from labelled documents. A text is a mixture in which
every word belongs to one language. The shares that explain its words best are found iteratively, and a further
language only counts as present if it raises the likelihood by more than chance would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sinks.tables import settle
from cadence.tables import table_path

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 2000  # about as many labelled documents are read for each language
TRIGRAM_BITS = 16
ROUNDS = 12
CACHE_WORDS = 200_000
WORD = re.compile(r"[^\W\d_]+")


def trigrams(words: list[str]) -> np.ndarray:
    """A hashed trigram for each character of the given words: the character with its neighbours in `` word ``."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    inner = np.flatnonzero(codes != 32)
    mixed = (codes[inner - 1] * 0x9E3779B1 + codes[inner]) * 0x85EBCA77 + codes[inner + 1]
    return ((mixed * 0xC2B2AE3D27D4EB4F) >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64)


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass
class LanguageModel:
    """Log likelihoods of hashed trigrams, one column for each language."""

    languages: list[str]
    log_likelihood: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    rows: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "rows": None}

    def word_likelihoods(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each word in each language; distinct words are computed once and kept for later texts."""
        new = list({w for w in words if w not in self.known})
        if new:
            if len(self.known) > CACHE_WORDS:
                self.known, self.rows, new = {}, None, list(set(words))
            lengths = np.array([len(w) for w in new])
            sums = np.add.reduceat(self.log_likelihood[trigrams(new)], np.cumsum(lengths) - lengths, axis=0)
            held = 0 if self.rows is None else len(self.known)
            if self.rows is None or held + len(new) > len(self.rows):
                grown = np.empty((2 * (held + len(new)), len(self.languages)), dtype=np.float32)
                if held:
                    grown[:held] = self.rows[:held]
                self.rows = grown
            self.rows[held:held + len(new)] = sums
            self.known.update(zip(new, range(held, held + len(new))))
        return self.rows[[self.known[w] for w in words]]

    def shares(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text and their shares, largest first; none without a letter."""
        words = words_of(text or "")
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return []
        logs = self.word_likelihoods(words).astype(np.float64)
        best = logs.max(axis=1, keepdims=True)
        likelihood, base = np.exp(logs - best), float(best.sum())
        order = np.argsort(-mixture(likelihood)[0], kind="stable")
        chosen, shares, score = order[:1], np.ones(1), base + float((logs - best)[:, order[0]].sum())
        for n in range(2, len(order) + 1):
            more, total = mixture(likelihood[:, order[:n]])
            if base + total - score <= np.log(len(words)) + 1:
                break
            chosen, shares, score = order[:n], more, base + total
        return sorted(((self.languages[i], float(s)) for i, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))


def mixture(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the columns that best explain the rows, by expectation-maximisation, and their log likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        joint = likelihood * shares
        shares = (joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
    return shares / shares.sum(), float(np.log(np.maximum(likelihood @ shares, 1e-300)).sum())


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for language, text in zip(*batch.columns):
            if words := words_of(text.as_py()):
                own = counts.setdefault(language.as_py(), np.zeros(1 << TRIGRAM_BITS, np.int64))
                own += np.bincount(trigrams(words), minlength=1 << TRIGRAM_BITS)
        for language, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen)), pa.array(seen), pa.array(own[seen])],
                                             names=["lang", "trigram", "n"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text: str = "text", language: str = "lang",
                  docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from labelled documents; rows without a text or a label are left out.

    Of a language with more than ``docs_per_language`` documents, about that many are read, picked by a hash of
    their id. The model's size depends only on the number of languages.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(language).alias("lang")).dropna(
        subset=["text", "lang"])
    sizes = settle(labelled.groupBy("lang").count(), "languages")
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.join(sizes, "lang").filter(draw * F.col("count") < docs_per_language).select("lang", "text")
    counts = (sample.mapInArrow(_count_trigrams, "lang string, trigram long, n long")
              .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    table = np.zeros((1 << TRIGRAM_BITS, len(languages)))
    table[counts["trigram"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    table += 0.5
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def language_shares(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """An array of ``(lang, share)`` for a text column, largest share first; empty for null or without letters."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def shares(texts: pa.Array) -> pa.Array:
        rows = [[{"lang": x, "share": s} for x, s in shared.value.shares(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))
    # Called non-deterministic, the function is not repeated where a later filter uses its result.
    return shares.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``languages``, the main one as ``lang_pred`` and its share as ``score`` to each document.

    A null text, or one without a letter, has no languages, ``und`` as the main one and the score 0. Columns of the
    same names are replaced; others pass through.
    """
    main = F.get("languages", F.lit(0))
    return docs.withColumn("languages", language_shares(docs.sparkSession, F.col(text), model)).withColumns({
        "lang_pred": F.coalesce(main["lang"], F.lit(UNKNOWN)), "score": F.coalesce(main["share"], F.lit(0.0))})


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(table_path(root, "documents")).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = fit_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")
