"""Incremental star refresh: log files are read as a stream and merged into the star batch by batch.

The stream keeps its progress in a checkpoint folder; each micro-batch is merged by ``foreachBatch``:

* users upsert (names from the first play, level from the last, by (ts, sessionId, itemInSession)), so late rows
  land where their time says, not where they arrive;
* time inserts start times it has not seen;
* facts are keyed by the md5 of (sessionId, itemInSession, ts). A batch writes its facts to a folder named after
  it, overwritten if the batch is replayed after a failure. Readers see the smallest row of each key over all
  folders, so repeated plays collapse to the same fact however the log was cut into batches.

Songs, artists and the play-to-song lookup come from the static catalog, loaded once before the stream starts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.operators.cleaning import plays
from cadence.plans.music import FACT_COLS, UpsertStar, songplays_lookup
from cadence.session import ensure_utc
from cadence.tables import EVENT_LOG_SCHEMA

STREAM_FACT_COLS = ("songplay_id",) + FACT_COLS
STREAM_FACT_DDL = ("songplay_id string, start_time timestamp, user_id bigint, level string, song_id string, "
                   "artist_id string, session_id bigint, location string, user_agent string")


def play_key(session="sessionId", item="itemInSession", ts="ts"):
    """32-character hex key of a play: md5 of session id, item and epoch ms, separated so that parts cannot run
    together."""
    return F.md5(F.concat_ws("|", F.col(session).cast("string"), F.col(item).cast("string"), F.col(ts).cast("string")))


class StarRefresh:
    """Merges stream batches into an ``UpsertStar`` layout under ``out`` with per-batch fact folders."""

    def __init__(self, spark: SparkSession, catalog: DataFrame, out: str):
        ensure_utc(spark)
        self.spark = spark
        self.out = out.rstrip("/")
        self.star = UpsertStar(spark, f"{self.out}/star")
        self.facts_root = f"{self.out}/facts"
        if any(self.star.table(name) is None for name in ("songs", "artists", "song_lookup")):
            self.star.load_catalog_batch(catalog)

    def _stored_facts(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.facts_root)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Kept for the batch: every merge below reads it, and re-reading means parsing the JSON text again.
        play_rows = plays(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._merge(play_rows, batch_id)
        finally:
            play_rows.unpersist()

    def _merge(self, play_rows: DataFrame, batch_id: int) -> None:
        self.star.merge_time(play_rows)
        self.star.merge_users(play_rows)
        facts = songplays_lookup(play_rows, self.star.table("song_lookup")).withColumn("songplay_id", play_key())
        _smallest_per_key(facts).write.mode("overwrite").parquet(f"{self.facts_root}/batch_id={batch_id}")

    def facts(self) -> DataFrame:
        stored = self._stored_facts()
        if stored is None:  # no batch processed yet: the empty fact, typed
            return self.spark.createDataFrame([], STREAM_FACT_DDL)
        return _smallest_per_key(stored)


def _smallest_per_key(facts: DataFrame) -> DataFrame:
    # Dealt out by key first: few plays are repeated, so tasks that read files would sort whole parts of them in vain.
    return facts.repartition("songplay_id").groupBy("songplay_id").agg(F.min(F.struct(*FACT_COLS)).alias("_f")).select(
        "songplay_id", *[F.col("_f")[c].alias(c) for c in FACT_COLS])


def start_refresh(spark: SparkSession, log_dir: str, catalog: DataFrame, out: str, checkpoint: str,
                  max_bytes_per_trigger: int | None = None, available_now: bool = True) -> tuple[StreamingQuery, StarRefresh]:
    """Start the stream over JSON log files arriving in ``log_dir`` (fixed schema, no inference).

    A batch takes all files that have arrived, or about ``max_bytes_per_trigger`` of them.
    """
    refresh = StarRefresh(spark, catalog, out)
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    events = reader.json(log_dir)
    writer = events.writeStream.foreachBatch(refresh.merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), refresh


def refresh_star(spark: SparkSession, log_dir: str, catalog: DataFrame, out: str, checkpoint: str,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Process every log file available now (resuming from the checkpoint) and return the fact table."""
    query, refresh = start_refresh(spark, log_dir, catalog, out, checkpoint, max_bytes_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return refresh.facts()
