"""From raw documents to packed training sequences, in stages that each write their result for the next one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.language_id import fit_languages, language_shares
from cadence.llm.packing import VOCABULARY, pack_documents
from cadence.llm.quality_rules import judge_quality
from cadence.llm.repeated_passages import remove_repeated_passages
from cadence.llm.row_keys import with_row_key
from cadence.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, near_duplicate_groups
from cadence.sinks.tables import settle
from cadence.tables import table_path


# Texts cross to Python in batches of so many rows at most, so that long ones don't fill an executor.
ROWS_IN_A_BATCH = 500


def bound_batches(spark: SparkSession) -> None:
    """Spark counts batches in rows, whatever their size; its default suits short rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_IN_A_BATCH:
        spark.conf.set(setting, str(ROWS_IN_A_BATCH))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language is recognised; the others without a language label get the main one found.

    Languages are learned from the labelled documents. If there are none to learn from, only documents without a
    letter are dropped, and the others stay unlabelled.
    """
    bound_batches(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.get(language_shares(spark, F.col("text"), model), F.lit(0))["lang"].alias("found"))
    return found.filter("found IS NOT NULL").select(
        *(F.coalesce(F.col("doc.lang"), F.col("found")).alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return judge_quality(docs.select(F.struct(*docs.columns).alias("doc"), "text", "lang")).filter("kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id; rows may repeat with their id."""
    bound_batches(spark)
    held = with_row_key(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text"), "row")
    held = held.select("doc", "text", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "row").alias("key"))
    groups = near_duplicate_groups(held, id_col="key", words=SHINGLE_WORDS, max_distance=MAX_DISTANCE)
    others = settle(groups.filter("key <> component_id").select("key"), "near-duplicates")
    return held.join(others, "key", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document has; characters cut in half go whole."""
    bound_batches(spark)
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    cut = remove_repeated_passages(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")).select(
        "doc", F.when(F.size("removed") > 0, left).otherwise(F.col("text")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences of power-of-two lengths."""
    bound_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
