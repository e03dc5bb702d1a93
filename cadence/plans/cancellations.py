"""What listeners did just before they cancelled, through a table function that SQL users can call themselves."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.tables import read_table

CANCELLED = "Cancellation Confirmation"


@F.udtf(returnType="listener string, path string")
class PathsToCancellation:
    """One row for each cancellation, with the pages of the ``length`` events before it, oldest first.

    Takes a table with ``userId`` and ``page``, partitioned by user and in the order of events. A user's rows stream by,
    and only the last pages are held.
    """

    def __init__(self):
        self.pages = None

    def eval(self, event, length: int):
        if self.pages is None:
            self.pages = deque(maxlen=length)
        if event["page"] == CANCELLED:
            yield event["userId"], " > ".join(self.pages)
        self.pages.append(event["page"])


def register_paths_to_cancellation(spark: SparkSession, name: str = "paths_to_cancellation") -> None:
    """Make the table function callable from SQL under ``name``; see ``cancellation_paths`` for a call."""
    spark.udtf.register(name, PathsToCancellation)


def cancellation_paths(spark: SparkSession, root: str, length: int = 3) -> DataFrame:
    """How often each path of ``length`` pages led to a cancelled account, and for how many listeners."""
    register_paths_to_cancellation(spark)
    events = read_table(spark, root, "event_log", where="userId <> '' AND page <> 'NextSong'",
                        columns=["userId", "ts", "sessionId", "itemInSession", "page"]).distinct()
    return spark.sql("""
        SELECT path, count(*) AS cancellations, count(DISTINCT listener) AS listeners
        FROM paths_to_cancellation(TABLE(SELECT * FROM {events}) PARTITION BY userId ORDER BY (ts, sessionId, itemInSession, page), {length})
        GROUP BY path""", events=events, length=length)


CANCELLATION_PATHS_SQL = """
WITH e AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, page FROM event_log WHERE userId <> '' AND page <> 'NextSong'),
     w AS (SELECT userId, page, array_agg(page) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page
                                                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS pages FROM e)
SELECT coalesce(array_to_string(pages, ' > '), '') AS path, count(*) AS cancellations, count(DISTINCT userId) AS listeners
FROM w WHERE page = 'Cancellation Confirmation' GROUP BY 1"""
