"""Relational database tables over JDBC: partitioned reads and batched writes.

Replaces per-row cursor inserts and lookups with set-based loads. The database and its JDBC driver are the
user's; nothing here starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Read a table, split into ``num_partitions`` range queries on a numeric ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               num_partitions: int | None = None, properties: dict | None = None) -> None:
    """Insert rows in batches, one connection per task (``num_partitions`` caps concurrent connections)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
