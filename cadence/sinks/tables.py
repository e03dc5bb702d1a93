"""Writers and load patterns: overwrite, partitioned, CSV, namespaces, append, reload, replace, co-located
(bucketed) tables and clustered query tables.

Catalog tables are created EXTERNAL, with an explicit location, so dropping a table or a namespace never removes
data files; "truncate and reload" is an ``INSERT OVERWRITE`` of the table's location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import scratch_path
from cadence.sinks.small_folders import write_small_folders

OPEN_FOLDERS = 8  # of one task; it sorts the rows of any further ones


def write_parquet(df: DataFrame, path: str, codec: str = "zstd") -> str:
    """Overwrite a compressed Parquet table at ``path``."""
    df.write.mode("overwrite").option("compression", codec).parquet(path)
    return path


def write_without_sorting(spark: SparkSession) -> None:
    """Let a task keep the files of several folders open, instead of sorting all its rows by folder in memory first."""
    if int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")) < OPEN_FOLDERS:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS))


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, many_small_folders: bool = False) -> str:
    """Parquet partitioned into one folder per value of ``cols``.

    By default rows are rebalanced on the partition columns first, so each folder gets few files and adaptive
    execution splits a hot folder's rows over several tasks by size. A layout with very many small folders (songs
    by year and artist) is instead hash-spread over twice the cluster's parallelism: adaptive sizing would pack such
    small data into one task that then creates every folder's file one after another. On a mounted
    file system (a ``file:`` path) ``write_small_folders`` writes these files. ``dynamic=True`` replaces
    only the folders present in ``df`` and keeps every other folder.
    """
    if many_small_folders:
        spread = df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *cols)
        if path.startswith("file:") and mode == "overwrite" and not dynamic:
            write_small_folders(spread, path, cols)
            return path
    else:
        write_without_sorting(df.sparkSession)
        spread = df.hint("rebalance", *cols)
    writer = spread.write.mode(mode).partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned folder with a declared schema, so partition values keep their declared types."""
    return spark.read.schema(schema).parquet(path)


# CSV text that stands for NULL, so that NULL and the empty string stay apart through a round trip.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str, quote_all: bool = False, sep: str = ",", compression: str | None = None,
              null_value: str = CSV_NULL, rows_per_file: int = 1_000_000) -> str:
    """CSV with a header row; doubled quotes escape quotes; NULL is written as ``null_value``; leading and
    trailing spaces are kept (the writer trims them unless told not to).

    Values may hold line breaks, so a reader cannot start within a file; ``rows_per_file`` keeps files small.
    """
    writer = (df.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"')
              .option("quoteAll", quote_all).option("nullValue", null_value).option("emptyValue", '""')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("maxRecordsPerFile", rows_per_file))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def reset_schema(spark: SparkSession, db: str, location: str, schemas: Mapping[str, str]) -> None:
    """Create the namespace if needed and recreate its typed, empty, external Parquet tables.

    ``schemas``: table name -> column DDL (``"a INT, b STRING"``). Each table lives in ``<location>/<table>``;
    ``location`` should be a fresh folder. Only the listed tables are dropped first (their definitions, not their
    files); other tables of the namespace are left alone.
    """
    ensure_database(spark, db, location)
    for table, ddl in schemas.items():
        spark.sql(f"DROP TABLE IF EXISTS {db}.{table}")
        spark.sql(f"CREATE TABLE {db}.{table} ({ddl}) USING parquet LOCATION '{location}/{table}'")


def ensure_database(spark: SparkSession, db: str, location: str) -> None:
    """Create a namespace at ``location`` unless it exists (its tables carry their own locations)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def _aligned(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    target = spark.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def append_rows(df: DataFrame, table: str) -> None:
    """``INSERT INTO ... SELECT``: appends; a re-run duplicates rows."""
    _aligned(df, df.sparkSession, table).write.insertInto(table)


def reload_table(df: DataFrame, table: str) -> None:
    """Empty the table and refill it (``INSERT OVERWRITE``), keeping the table's declared schema.

    ``df`` must not read ``table`` itself; stage through another table first.
    """
    _aligned(df, df.sparkSession, table).write.insertInto(table, overwrite=True)


def replace_table_as(df: DataFrame, table: str, path: str) -> None:
    """Drop, then create the table from the query (CREATE TABLE AS SELECT) at ``path``."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.mode("overwrite").option("path", path).saveAsTable(table)


def write_colocated(df: DataFrame, table: str, path: str, buckets: int, dist_key: Sequence[str],
                    sort_key: Sequence[str] = ()) -> None:
    """Bucket and sort a table on its distribution key.

    Two tables bucketed on their join key with the same bucket count join without an exchange on either side;
    the sort lets the join skip its sort step. Rows are first dealt out by the same hash, so that each bucket is
    written by one task into one file.
    """
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.repartition(buckets, *dist_key).write.mode("overwrite").option("path", path).bucketBy(buckets, *dist_key)
    if sort_key:
        writer = writer.sortBy(*sort_key)
    writer.saveAsTable(table)


def write_query_table(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str] = (),
                      partitions: int | None = None) -> str:
    """One copy of a table per access path: rows clustered by the partition key and sorted by the clustering columns.

    Range partitioning on (partition key, clustering) keeps each key's rows contiguous across files, in order,
    and splits a heavy key over several files; Parquet min/max statistics then let a key lookup skip the rest.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [*partition_key, *clustering]
    (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
     .write.mode("overwrite").parquet(path))
    return path


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    The result no longer depends on the executors that computed it, costly steps run once, and the planner knows
    the table's real size, so it broadcasts the table in later joins only below its own size limit.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
