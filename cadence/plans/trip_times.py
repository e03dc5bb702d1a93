"""Bike trips in time: returns before departures, trips under way together, and durations kept as mergeable summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.temporal import last_before, overlapping
from cadence.session import scratch_path
from cadence.tables import read_table

SKETCH_SIZE = 1600  # ranks are off by well under a hundredth of the rows
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip id; repeated rows are copies."""
    columns = ["trip_id", "from_station_id", "start_time", "to_station_id", "end_time"]
    trips = read_table(spark, root, "bike_trips", columns=columns)
    return trips.groupBy("trip_id").agg(F.min(F.struct(*columns[1:])).alias("trip")).select("trip_id", "trip.*")


def departure_last_arrival(spark: SparkSession, root: str) -> DataFrame:
    """For each trip, the last bike that had arrived at its station before it started."""
    trips = _distinct_trips(spark, root)
    departures = trips.select("trip_id", F.col("from_station_id").alias("station_id"), F.col("start_time").alias("time"))
    arrivals = trips.filter("start_time IS NULL OR end_time >= start_time").select(
        F.col("to_station_id").alias("station_id"), F.col("end_time").alias("time"), F.col("trip_id").alias("last_trip_id"), F.col("end_time").alias("last_arrival"))
    return last_before(departures, arrivals, "station_id", "time", ["last_trip_id", "last_arrival"]).select(
        "trip_id", "station_id", F.col("time").alias("start_time"), "last_arrival", "last_trip_id")


def trips_under_way_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of trips from one station that were under way at the same time."""
    pairs = overlapping(_distinct_trips(spark, root), "from_station_id", "trip_id", "start_time", "end_time")
    return pairs.select("trip_id", "other_trip_id", F.col("from_station_id").alias("station_id"),
                        F.col("start_time").alias("together_from"), F.col("end_time").alias("together_until"))


def write_duration_summaries(trips: DataFrame, path: str) -> None:
    """One row per departure station and month: the number of trips and a sketch of their durations, in hundredths."""
    hundredths = (F.col("tripduration") * 100).cast("long")
    trips.groupBy("from_station_id", F.trunc("start_time", "month").alias("month")).agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_bigint(hundredths, SKETCH_SIZE).alias("durations")).write.mode("overwrite").parquet(path)


def _percentiles(sketch: Column) -> list[Column]:
    quantile = lambda p: F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(p)))
    return [(quantile(p).cast("decimal(18,0)") / 100).cast("decimal(16,2)").alias(name) for name, p in PERCENTILES.items()]


def duration_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles per station and month, and per station over all months (NULL), from the stored summaries alone."""
    whole = summaries.groupBy("from_station_id").agg(F.sum("trips").alias("trips"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations"))
    both = summaries.unionByName(whole.withColumn("month", F.lit(None).cast("date")))
    return both.select("from_station_id", "month", "trips", *_percentiles(F.col("durations")))


def trip_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Typical and long trip durations per departure station, by month and over all months."""
    path = scratch_path(spark, "duration-summaries")
    write_duration_summaries(read_table(spark, root, "bike_trips", columns=["from_station_id", "start_time", "tripduration"]), path)
    return duration_percentiles(spark.read.parquet(path))


_TRIPS_SQL = "t AS (SELECT DISTINCT trip_id, from_station_id, to_station_id, start_time, end_time FROM bike_trips)"
DEPARTURE_LAST_ARRIVAL_SQL = f"""
WITH {_TRIPS_SQL},
     a AS (SELECT to_station_id AS s, end_time AS at, min(trip_id) AS id FROM t WHERE end_time >= start_time GROUP BY ALL)
SELECT t.trip_id, t.from_station_id AS station_id, t.start_time, a.at AS last_arrival, a.id AS last_trip_id
FROM t ASOF LEFT JOIN a ON t.from_station_id = a.s AND t.start_time > a.at"""
TRIPS_UNDER_WAY_TOGETHER_SQL = f"""
WITH {_TRIPS_SQL}
SELECT a.trip_id, b.trip_id AS other_trip_id, a.from_station_id AS station_id,
       greatest(a.start_time, b.start_time) AS together_from, least(a.end_time, b.end_time) AS together_until
FROM t a JOIN t b ON a.from_station_id = b.from_station_id AND a.trip_id < b.trip_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time AND a.start_time < a.end_time AND b.start_time < b.end_time"""
