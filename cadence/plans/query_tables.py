"""Query-first tables over the plays: one denormalized, keyed copy per access path, with no joins at read time.

The source is the consolidated plays file: event rows with an artist, eleven columns, written as one CSV dataset.
Each table keeps one row per key (a later write to a key replaces an earlier one) and is written clustered by its
partition key and sorted by its clustering columns, so a key lookup reads a few row groups in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.text import full_name, to_number
from cadence.session import scratch_path
from cadence.sinks.tables import CSV_NULL, write_csv, write_query_table
from cadence.tables import read_table

# The eleven columns kept from the log, in order.
CONSOLIDATED_COLS = ("artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
                     "sessionId", "song", "userId")


def _plays_with_artist(spark: SparkSession, root: str) -> DataFrame:
    log = read_table(spark, root, "event_log")
    return log.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))


def consolidate_plays_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write the eleven columns as one CSV dataset (header, every field quoted) and read it back as text."""
    write_csv(rows.select(*CONSOLIDATED_COLS), path, quote_all=True)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CONSOLIDATED_COLS])
    return (rows.sparkSession.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("nullValue", CSV_NULL).csv(path))


def event_csv_consolidate(spark: SparkSession, root: str) -> DataFrame:
    """The plays file: event rows with an artist, eleven columns, written as quoted CSV and read back as text."""
    return consolidate_plays_csv(_plays_with_artist(spark, root), scratch_path(spark, "event-csv"))


def _one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key; when a key's rows differ, the smallest row is kept (reproducibly)."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r")).select(*keys, *[F.col("_r")[c].alias(c)
                                                                                     for c in rest])


def session_items(plays: DataFrame) -> DataFrame:
    rows = plays.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                        "artist", "song", "length")
    return _one_per_key(rows, ["session_id", "item_in_session"])


def session_item_table(spark: SparkSession, root: str) -> DataFrame:
    """Artist, song and length per (session, item); clustered by session, sorted by item."""
    out = scratch_path(spark, "session-item")
    write_query_table(session_items(_plays_with_artist(spark, root)), out, ["session_id"], ["item_in_session"])
    return spark.read.parquet(out)


def user_session_items(plays: DataFrame) -> DataFrame:
    rows = plays.select(to_number("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
                        F.col("itemInSession").alias("item_in_session"), "artist", "song",
                        full_name("firstName", "lastName").alias("user_name"))
    return _one_per_key(rows, ["user_id", "session_id", "item_in_session"])


def user_session_playlist(spark: SparkSession, root: str) -> DataFrame:
    """A user's songs per session in item order; clustered by (user, session), sorted by item."""
    out = scratch_path(spark, "user-session")
    write_query_table(user_session_items(_plays_with_artist(spark, root)), out, ["user_id", "session_id"],
                      ["item_in_session"])
    return spark.read.parquet(out)


def listeners(plays: DataFrame) -> DataFrame:
    rows = plays.filter(F.col("song").isNotNull()).select(
        "song", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        full_name("firstName", "lastName").alias("user_name"))
    return _one_per_key(rows, ["song", "session_id", "item_in_session"])


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Each play's user name per song, keyed by (song, session, item); clustered by song."""
    out = scratch_path(spark, "song-listeners")
    write_query_table(listeners(_plays_with_artist(spark, root)), out, ["song"], ["session_id", "item_in_session"])
    return spark.read.parquet(out)


# Reference SQL (DuckDB) stating the same answer, used by the tests.
EVENT_CSV_CONSOLIDATE_SQL = """
SELECT artist, firstName, gender, CAST(itemInSession AS VARCHAR) AS itemInSession, lastName,
       CAST(length AS VARCHAR) AS length, level, location, CAST(sessionId AS VARCHAR) AS sessionId, song, userId
FROM event_log WHERE artist IS NOT NULL AND artist <> ''"""
