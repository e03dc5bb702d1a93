"""Dense, ordered surrogate keys computed in parallel.

A global ``row_number()`` with no partition runs in a single task. Instead, rows are range-partitioned on the order
columns and sorted inside each partition; each row's position inside its partition is fixed by writing it to the shared
folder, as compressed Parquet; per-partition counts (one small row per partition) are turned into running offsets and joined back by
broadcast. The broadcast side has exactly as many rows as there are partitions, so its size is bounded by
construction. Range partitioning samples the full sort key, so even a key value holding a third of the rows is split
over several tasks when the order columns carry tie-breakers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.common import col_of
from cadence.sinks.tables import settle


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_surrogate_keys(df: DataFrame, order: Sequence[str | Column], key_col: str = "key", start: int = 1,
                          partitions: int | None = None) -> DataFrame:
    """Add ``key_col``: ``start``, ``start + 1``, ... following ``order`` (ascending unless a Column says otherwise).

    Rows tied on ``order`` get consecutive keys in an unspecified order; pass tie-breakers for reproducible keys.
    With no ``order``, rows are numbered as they lie, which spares sorting and moving them.
    ``start`` may be a Python int or a one-value Column expression (e.g. the current maximum + 1 of a target).
    """
    order_cols = [col_of(c) for c in order]
    if order_cols:
        df = df.repartitionByRange(_partitions(df, partitions), *order_cols).sortWithinPartitions(*order_cols)
    placed = df.withColumn("_key_part", F.spark_partition_id()).withColumn("_key_pos", F.monotonically_increasing_id())
    # Positions must not move if a task is recomputed.
    placed = settle(placed, "placed-rows")
    counts = placed.groupBy("_key_part").agg(F.count(F.lit(1)).alias("_key_n"), F.min("_key_pos").alias("_key_first"))
    before = Window.orderBy("_key_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_key_part", "_key_first",
                            F.coalesce(F.sum("_key_n").over(before), F.lit(0)).alias("_key_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = placed.join(F.broadcast(offsets), "_key_part").withColumn(
        key_col, (start_col + F.col("_key_offset") + F.col("_key_pos") - F.col("_key_first")).cast("bigint"))
    return keyed.drop("_key_part", "_key_pos", "_key_first", "_key_offset")


def number_rows(df: DataFrame, order: Sequence[str | Column], col: str = "seq", start: int = 1) -> DataFrame:
    """Number rows 1..N in ``order`` without funnelling them through one task."""
    return assign_surrogate_keys(df, order, key_col=col, start=start)
