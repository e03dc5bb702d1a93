"""Large tables stay affordable: what is shuffled, held in memory and written grows no faster than the input."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cadence.operators import cleaning
from cadence.operators.cleaning import dedupe_rows
from cadence.operators.keys import assign_surrogate_keys
from cadence.sinks.tables import read_partitioned, write_partitioned
from cadence.streaming.refresh import _smallest_per_key
from tests.test_plans import formatted_plan


def test_rows_are_dealt_out_before_repeats_are_removed(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", None), ("a", None), (None, 1.5), ("A", 0.0)], "k string, x double")
    assert dedupe_rows(rows).count() == 4
    tree = formatted_plan(dedupe_rows(rows)).split("Initial Plan")[0]
    assert tree.index("HashAggregate") < tree.rindex("HashAggregate") < tree.index("Exchange") == tree.rindex("Exchange")


def test_tasks_that_remove_repeats_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    assert dedupe_rows(spark.range(1000)).rdd.getNumPartitions() == 100


def test_rows_of_few_folders_are_written_unsorted(spark, tmp_path):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(1000).selectExpr("id", "cast(id % 30 AS int) AS month")  # more folders than a task keeps open
    write_partitioned(rows, str(tmp_path), ["month"])
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert sorted(read_partitioned(spark, str(tmp_path), rows.schema).collect()) == sorted(rows.collect())


def test_rows_without_an_order_are_numbered_where_they_lie(spark):
    keyed = assign_surrogate_keys(spark.range(100, numPartitions=7), [], start=5)
    assert sorted(r.key for r in keyed.collect()) == list(range(5, 105))
    assert [r.key for r in keyed.orderBy("id").collect()] == list(range(5, 105))


def test_numbered_rows_are_kept_as_parquet(spark):
    keyed = assign_surrogate_keys(spark.range(100).select(F.col("id").alias("a")), ["a"])
    assert "Scan parquet" in formatted_plan(keyed)
    assert [r.key for r in keyed.orderBy("a").collect()] == list(range(1, 101))


def test_facts_are_dealt_out_by_key_before_they_are_compared(spark):
    columns = "songplay_id string, start_time timestamp, user_id long, level string, song_id string, artist_id string, session_id long, location string, user_agent string"
    facts = spark.createDataFrame([("k", None, u, "free", None, None, 1, None, None) for u in (2, 1)], columns)
    assert [r.user_id for r in _smallest_per_key(facts).collect()] == [1]
    tree = formatted_plan(_smallest_per_key(facts)).split("Initial Plan")[0]
    assert tree.rindex("Aggregate", 0, tree.index("(1)")) < tree.index("Exchange")
