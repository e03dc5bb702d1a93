"""Sittings of listeners from a stream of plays: runs of plays with no longer pause between them.

The stream keeps only sittings that a play within the accepted delay could still extend or join. Closed ones are
appended to a table and never change. Plays that arrive later than accepted belong to no sitting; they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SITTING_DDL = "user_id string, sitting_start timestamp, sitting_end timestamp, plays bigint"
LOCAL_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


class SittingStream:
    """Follows plays into the folder ``out``, which also holds the stream's progress.

    A sitting ends where the next play of the listener starts ``pause_minutes`` or more after the last one. Plays
    that arrive more than ``delay_days`` after their time are too late.
    """

    def __init__(self, spark: SparkSession, out: str, pause_minutes: int = 30, delay_days: int = 3):
        self.spark, self.out, self.delay_days = spark, out.rstrip("/"), delay_days
        # Windows that touch are joined, so they end just before the pause is reached.
        self.window = f"{pause_minutes * 60_000_000 - 1} microseconds"

    def follow(self, events: DataFrame) -> None:
        """Process what the stream ``events`` has available, going on where the last call, finished or not, stopped.

        ``events`` is the log as a stream, with ``arrived`` (epoch milliseconds) beside its own columns. Later
        batches must hold later arrivals; the order within a batch does not matter.
        """
        plays = events.filter("page = 'NextSong' AND userId <> ''").select(
            F.col("userId").alias("user_id"), "ts", "arrived", F.timestamp_millis("ts").alias("at"))
        too_late = F.col("arrived") - F.col("ts") > self.delay_days * 86_400_000
        sittings = plays.filter(~too_late).withWatermark("at", f"{self.delay_days} days").groupBy(
            "user_id", F.session_window("at", self.window)).agg(
            F.min("at").alias("sitting_start"), F.max("at").alias("sitting_end"), F.count("*").alias("plays")).drop("session_window")

        def count_late(batch: DataFrame, number: int) -> None:
            # A batch that runs again overwrites its own counts.
            batch.groupBy(F.to_date("at").alias("day")).agg(F.count("*").alias("plays")).write.mode("overwrite").parquet(
                f"{self.out}/too_late/batch={number}")

        before = self.spark.conf.get(LOCAL_MERGE)
        self.spark.conf.set(LOCAL_MERGE, "true")  # a busy listener's plays are joined before they are shuffled
        try:
            running = [
                sittings.writeStream.format("parquet").option("path", f"{self.out}/closed").option(
                    "checkpointLocation", f"{self.out}/progress/sittings").trigger(availableNow=True).start(),
                plays.filter(too_late).writeStream.foreachBatch(count_late).option(
                    "checkpointLocation", f"{self.out}/progress/too_late").trigger(availableNow=True).start()]
        finally:
            self.spark.conf.set(LOCAL_MERGE, before)
        for query in running:
            query.awaitTermination()

    def sittings(self) -> DataFrame:
        """All sittings after a finished ``follow``: the closed ones, and those still open in the stream's state."""
        closed = self.spark.read.schema(SITTING_DDL).parquet(f"{self.out}/closed")
        still_open = self.spark.read.format("statestore").load(f"{self.out}/progress/sittings").select(
            "key.user_id", F.col("value.min").alias("sitting_start"), F.col("value.max").alias("sitting_end"),
            F.col("value.count").alias("plays"))
        return closed.unionByName(still_open)

    def too_late(self) -> DataFrame:
        """The number of plays that came too late, per UTC ``day`` on which they were played."""
        return self.spark.read.schema("day date, plays bigint").parquet(f"{self.out}/too_late").groupBy("day").agg(
            F.sum("plays").alias("plays"))
