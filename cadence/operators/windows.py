"""Running counts over a user's events, in descending time, without one task per user.

A plain ``Window.partitionBy(user)`` sends every event of a user to one task; a single heavy user (a tenth or a
third of the log) then serializes the job. These operators use two levels instead:

1. a window partitioned by (user, time bucket), which counts inside the bucket, and
2. per-(user, bucket) totals (a small table), summed over later buckets with a window over that small table,

joined back on (user, bucket). The time bucket is a monotone function of the primary order column, so "later
buckets" are exactly the rows that come before in descending time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def _suffix_count(df: DataFrame, user: str, order_desc: list[str], marker: Column, out: str, frame: str,
                  bucket_ms: int) -> DataFrame:
    primary = order_desc[0]
    marked = (df.withColumn("_w_marker", marker.cast("long"))
              .withColumn("_w_bucket", F.floor(F.col(primary) / F.lit(bucket_ms))))
    inner = Window.partitionBy(user, "_w_bucket").orderBy(*[F.col(c).desc() for c in order_desc])
    if frame == "range":
        inner = inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        inner = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = marked.withColumn("_w_inner", F.sum("_w_marker").over(inner))
    totals = marked.groupBy(user, "_w_bucket").agg(F.sum("_w_marker").alias("_w_total"))
    later_w = Window.partitionBy(user).orderBy(F.col("_w_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = totals.select(F.col(user).alias("_w_user"), F.col("_w_bucket").alias("_w_later_bucket"),
                          F.coalesce(F.sum("_w_total").over(later_w), F.lit(0)).alias("_w_later"))
    joined = counted.join(later, on=[F.col(user).eqNullSafe(F.col("_w_user")),
                                     F.col("_w_bucket") == F.col("_w_later_bucket")])
    return (joined.withColumn(out, (F.col("_w_inner") + F.col("_w_later")).cast("bigint"))
            .drop("_w_marker", "_w_bucket", "_w_inner", "_w_later", "_w_user", "_w_later_bucket"))


def event_phase(log: DataFrame, marker: Column, user: str = "userId", ts: str = "ts", out: str = "phase",
                bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per user, the number of marker rows at or after each row's time (RANGE frame: equal times share a value).

    Rows after the user's last marker get 0.
    """
    return _suffix_count(log, user, [ts], marker, out, "range", bucket_ms)


def event_periods(log: DataFrame, marker: Column, user: str = "userId", order_desc: tuple[str, ...] = (
        "ts", "sessionId", "itemInSession"), out: str = "period", bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per user, walking back from the latest row, the number of marker rows seen so far, current row included.

    ROWS frame over ``order_desc`` (all descending); rows tied on every order column are interchangeable.
    """
    return _suffix_count(log, user, list(order_desc), marker, out, "rows", bucket_ms)


def avg_count_per_group(df: DataFrame, keys: list[str], row_filter: Column, out: str = "avg_plays") -> DataFrame:
    """Mean number of rows meeting ``row_filter`` per group of ``keys``; groups without such rows do not count."""
    counts = df.filter(row_filter).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.avg("_n").cast("double").alias(out))


def changes_in_order(df: DataFrame, user: str, order: list[str], value: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Rows where ``value`` differs from the same user's previous row in ``order`` (ascending; the first column is
    a time in ms), with ``previous`` (the earlier value) and ``rows_before`` (the user's rows before this one).

    Two levels, as for the running counts: a window over (user, hour) gives the previous value and position inside
    the hour; a small per-(user, hour) table gives each hour's last value and the rows of earlier hours. The first row
    of an hour takes the last value before it.
    """
    o = [F.col(c) for c in order]
    staged = df.withColumn("_c_bucket", F.floor(F.col(order[0]) / F.lit(bucket_ms)))
    w = Window.partitionBy(user, "_c_bucket").orderBy(*o)
    inner = (staged.withColumn("_c_prev", F.lag(value).over(w))
             .withColumn("_c_pos", F.row_number().over(w)))
    per_hour = staged.groupBy(F.col(user).alias("_c_user"), F.col("_c_bucket").alias("_c_hour")).agg(
        F.max_by(F.col(value), F.struct(*o)).alias("_c_last"), F.count(F.lit(1)).alias("_c_n"))
    hours = Window.partitionBy("_c_user").orderBy("_c_hour")
    per_hour = per_hour.select("_c_user", "_c_hour", F.lag("_c_last").over(hours).alias("_c_prev_hour"),
                             F.coalesce(F.sum("_c_n").over(hours.rowsBetween(Window.unboundedPreceding, -1)),
                                        F.lit(0)).alias("_c_before"))
    joined = inner.join(per_hour, (F.col(user) == F.col("_c_user")) & (F.col("_c_bucket") == F.col("_c_hour")))
    prev = F.when(F.col("_c_pos") == 1, F.col("_c_prev_hour")).otherwise(F.col("_c_prev"))
    out = (joined.withColumn("previous", prev)
           .withColumn("rows_before", (F.col("_c_before") + F.col("_c_pos") - 1).cast("bigint"))
           .filter(F.col("previous").isNotNull() & (F.col("previous") != F.col(value))))
    return out.drop("_c_bucket", "_c_prev", "_c_pos", "_c_user", "_c_hour", "_c_prev_hour", "_c_before")
