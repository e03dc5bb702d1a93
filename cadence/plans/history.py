"""The users dimension with history: a version for every stretch in which a listener's details stayed the same.

Events may arrive after newer ones, and a late event can split a stored version in two. Events are therefore kept in a
narrow table. A batch works out anew only the days that it touches, as short stretches per listener and day, and the
versions are joined from the stretches of all days. A busy listener's events are so ordered day by day, never as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.sinks.versioned import VersionedTables

DETAILS = ("firstName", "lastName", "gender", "level")
ORDER = ("ts", "sessionId", "itemInSession") + DETAILS


def _number_changes(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the runs of equal details, from 1 for each of ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    details = F.struct(*DETAILS)
    return rows.withColumn(name, (~details.eqNullSafe(F.lag(details).over(window))).cast("int")).withColumn(
        name, F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))


class ListenerHistory:
    """The history of listeners under ``root``, loaded from numbered batches of the event log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.tables = spark, VersionedTables(spark, root)

    def load(self, batch: DataFrame, number: int) -> None:
        """Load batch ``number`` (1, 2, ...). A load that stopped is finished by calling it again; a finished one is left as it is."""
        if len(self.tables.paths("events")) < number:
            self.tables.commit("events", batch.filter("userId <> ''").select(
                "userId", *ORDER, (F.col("page") == "NextSong").alias("play"), F.expr("ts div 86400000").alias("day")
            ).repartitionByRange("day", "userId").sortWithinPartitions("day"))
        if len(self.tables.paths("stretches")) < number:
            self.tables.commit("stretches", self._stretches(number))
        if len(self.tables.paths("versions")) < number:
            self.tables.commit("versions", self._versions())

    def _stretches(self, number: int) -> DataFrame:
        """The stretches of every day that the batch has events of, from all events of these days."""
        parts = self.tables.paths("events")
        days = [r.day for r in self.spark.read.parquet(parts[number - 1]).select("day").distinct().collect()]
        events = self.spark.read.parquet(*parts).filter(F.col("day").isin(days))
        return _number_changes(events, ["day", "userId"], list(ORDER), "stretch").groupBy("day", "userId", "stretch", *DETAILS).agg(
            F.min("ts").alias("ts"), F.count_if("play").alias("plays")).withColumn("batch", F.lit(number))

    def _versions(self) -> DataFrame:
        stretches = self.spark.read.parquet(*self.tables.paths("stretches"))
        latest = stretches.groupBy("day").agg(F.max("batch").alias("batch"))
        current = stretches.join(latest, ["day", "batch"], "left_semi")
        versions = _number_changes(current, ["userId"], ["day", "stretch"], "version").groupBy("userId", "version", *DETAILS).agg(
            F.timestamp_millis(F.min("ts")).alias("valid_from"), F.sum("plays").alias("plays"))
        following = F.lead("valid_from").over(Window.partitionBy("userId").orderBy("version"))
        return versions.select(
            F.col("userId").alias("user_id"), "version", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
            "gender", "level", "valid_from", following.alias("valid_to"), "plays")

    def versions(self) -> DataFrame | None:
        """The history after the last finished load, or None before the first."""
        return self.tables.current("versions")


USERS_HISTORY_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST,
                                        lastName NULLS FIRST, gender NULLS FIRST, level NULLS FIRST) AS n
           FROM event_log WHERE userId <> ''),
     c AS (SELECT *, n = 1 OR firstName IS DISTINCT FROM lag(firstName) OVER u OR lastName IS DISTINCT FROM lag(lastName) OVER u
                  OR gender IS DISTINCT FROM lag(gender) OVER u OR level IS DISTINCT FROM lag(level) OVER u AS starts
           FROM e WINDOW u AS (PARTITION BY userId ORDER BY n)),
     v AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY userId ORDER BY n) AS INTEGER) AS version FROM c),
     g AS (SELECT userId AS user_id, version, firstName AS first_name, lastName AS last_name, gender, level,
                  epoch_ms(min(ts)) AS valid_from, count(*) FILTER (page = 'NextSong') AS plays
           FROM v GROUP BY userId, version, firstName, lastName, gender, level)
SELECT user_id, version, first_name, last_name, gender, level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, plays FROM g"""
