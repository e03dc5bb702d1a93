"""Alerts about listeners who downgrade soon after an upgrade, kept right while events arrive late.

Each listener's upgrades and downgrades are held as stream state. They are few, and any of them can still be parted by
an event that arrives later. The stream appends what a batch changed: alerts that it raised and alerts that it withdrew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EVENT = ["ts", "sessionId", "itemInSession", "downgrade"]
ALERT = ["upgraded", "downgraded", "session_id", "item_in_session"]
CHANGE_DDL = "user_id string, " + ", ".join(f"{c} bigint" for c in ALERT) + ", known bigint, holds boolean"


def _alerts(events: list[tuple], within: int) -> set[tuple]:
    """Downgrades whose preceding event is an upgrade at most ``within`` milliseconds earlier."""
    return {(last[0], *event[:3]) for last, event in zip(events, events[1:])
            if event[3] and not last[3] and event[0] - last[0] <= within}


def alert_changes(events: DataFrame, within_days: int = 7) -> DataFrame:
    """The changes that each batch of the stream ``events`` (the log's columns) makes to the alerts.

    ``known`` is the number of the listener's events behind a change, so of two changes of an alert the one with the
    larger number holds. Repeated events count once.
    """
    within = within_days * 86_400_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = [tuple(e) for e in state.get[0]] if state.exists else []
        known = set(before)
        for batch in batches:
            known.update(batch[EVENT].itertuples(index=False, name=None))
        after = sorted(known)
        if len(after) > len(before):
            state.update(([list(e) for e in after],))
        old, new = _alerts(before, within), _alerts(after, within)
        yield pd.DataFrame([(*key, *alert, len(after), alert in new) for alert in sorted(old ^ new)],
                           columns=["user_id", *ALERT, "known", "holds"])

    moves = events.filter("userId <> '' AND page IN ('Submit Upgrade', 'Submit Downgrade')").select(
        "userId", "ts", "sessionId", F.col("itemInSession").cast("long"),
        (F.col("page") == "Submit Downgrade").cast("long").alias("downgrade"))
    return moves.groupBy("userId").applyInPandasWithState(
        update, CHANGE_DDL, "events array<array<bigint>>", "append", GroupStateTimeout.NoTimeout)


def follow_alerts(events: DataFrame, out: str, within_days: int = 7) -> None:
    """Process what the stream ``events`` has available into ``out``, going on where the last call stopped."""
    alert_changes(events, within_days).writeStream.format("parquet").option("path", f"{out}/changes").option(
        "checkpointLocation", f"{out}/progress").trigger(availableNow=True).start().awaitTermination()


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold after all events processed so far, one row per downgrade."""
    changes = spark.read.schema(CHANGE_DDL).parquet(f"{out}/changes")
    return changes.groupBy("user_id", *ALERT).agg(F.max_by("holds", "known").alias("holds")).filter("holds").select(
        "user_id", F.timestamp_millis("upgraded").alias("upgraded_at"), F.timestamp_millis("downgraded").alias("downgraded_at"),
        "session_id", F.col("item_in_session").cast("int").alias("item_in_session"))


QUICK_DOWNGRADES_SQL = """
WITH e AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, page FROM event_log
           WHERE userId <> '' AND page IN ('Submit Upgrade', 'Submit Downgrade')),
     w AS (SELECT *, lag(page) OVER u AS last_page, lag(ts) OVER u AS last_ts FROM e
           WINDOW u AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page DESC))
SELECT userId AS user_id, epoch_ms(last_ts) AS upgraded_at, epoch_ms(ts) AS downgraded_at, sessionId AS session_id,
       itemInSession AS item_in_session
FROM w WHERE page = 'Submit Downgrade' AND last_page = 'Submit Upgrade' AND ts - last_ts <= 7 * 86400000"""
