"""Joins over time: the last event before a moment, and intervals that overlap. Neither compares all rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(moments: DataFrame, events: DataFrame, key: str, time: str, values: Sequence[str], period: str = "day") -> DataFrame:
    """Add to each of ``moments`` the ``values`` of the last of ``events`` with its ``key`` strictly before its ``time``.

    Both tables have the columns ``key`` and ``time``. Of events at the same time the one with the least values counts.
    Without an earlier event, or with a NULL key or time, the values are NULL. Moments and events of one ``period``
    are sorted together; what happened before comes from a small table with the last event of each key and period. So a
    key with a large share of the rows is spread over as many tasks as it has periods.
    """
    whole = F.struct(*values)
    kept = events.select(key, time, *values).dropna(subset=[key, time]).groupBy(key, time).agg(F.min(whole).alias("found"))
    kept = kept.withColumn("found", F.struct(F.col(time).alias("at"), F.col("found").alias("of")))
    both = moments.select(key, time, F.struct(*moments.columns).alias("moment")).unionByName(kept, allowMissingColumns=True).withColumn(
        "period", F.date_trunc(period, time))
    # At the same time moments come first, so that they don't see the event.
    in_period = Window.partitionBy(key, "period").orderBy(time, F.col("moment").isNull())
    own = both.withColumn("own", F.last("found", ignorenulls=True).over(in_period)).filter("moment IS NOT NULL")
    closing = both.groupBy(key, "period").agg(F.max("found").alias("closing"))
    earlier = closing.select(key, "period", F.last("closing", ignorenulls=True).over(
        Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    found = F.coalesce("own", "earlier")["of"]
    return own.join(earlier, [key, "period"], "left").select("moment.*", *(found[v].alias(v) for v in values))


def overlapping(intervals: DataFrame, key: str, id_col: str, start: str, end: str, bin_seconds: int = 900) -> DataFrame:
    """Every pair of intervals with the same ``key`` that share some time, once.

    Returns ``key``, the smaller id as ``id_col``, the larger as ``other_<id_col>``, and ``start`` and ``end`` of the time
    they share. An interval holds its start but not its end; empty and reversed ones are left out. Each interval is
    listed in all bins of ``bin_seconds`` that it touches and meets those that start later there, so only intervals
    close in time are compared, and the later start reports a pair.
    """
    number = lambda c: F.floor(F.unix_timestamp(c) / bin_seconds)
    held = intervals.select(key, F.col(id_col).alias("id"), F.col(start).alias("start"), F.col(end).alias("end")).dropna().filter("start < end")
    earlier = held.select(key, *(F.col(c).alias(f"a_{c}") for c in ("id", "start", "end")), F.explode(F.sequence(number("start"), number("end"))).alias("bin"))
    later = held.withColumn("bin", number("start"))
    order = F.struct("a_start", "a_id") < F.struct(F.col("start").alias("a_start"), F.col("id").alias("a_id"))
    return earlier.join(later, [key, "bin"]).filter(order & (F.col("start") < F.col("a_end"))).select(
        key, F.least("a_id", "id").alias(id_col), F.greatest("a_id", "id").alias(f"other_{id_col}"), F.col("start").alias(start), F.least("a_end", "end").alias(end))
