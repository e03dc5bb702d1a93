"""Source tables of the warehouse: declared schemas and a loader.

The raw inputs live as one Parquet dataset per table below a root folder (``<root>/<name>.parquet``). Times in the
files carry no zone and are UTC; ``read_table`` turns them into Spark ``timestamp`` values under a UTC session, after
any filter the caller passes, so that the filter still reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import ensure_utc

# Declared schemas of the raw music inputs, as the lake and warehouse jobs stage them (source spellings).
EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

SONG_CATALOG_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

BIKE_TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("bikeid", T.IntegerType()),
    T.StructField("tripduration", T.DecimalType(16, 2)),
    T.StructField("from_station_id", T.IntegerType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("to_station_id", T.IntegerType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
])

PRODUCT_REVIEWS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("review_rating", T.IntegerType()),
    T.StructField("review_votes", T.IntegerType()),
    T.StructField("review_helpful_votes", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("product_sales_rank", T.LongType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_subcategory", T.StringType()),
    T.StructField("similar_product_ids", T.ArrayType(T.StringType())),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamps (stored UTC) into session timestamps; other columns pass through."""
    if not any(t == "timestamp_ntz" for _, t in df.dtypes):
        return df
    return df.select([
        F.col(c).cast("timestamp").alias(c) if t == "timestamp_ntz" else F.col(c)
        for c, t in df.dtypes
    ])


def read_table(spark: SparkSession, root: str, name: str, where: Column | str | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Load one source table; ``where`` and ``columns`` are applied on the raw scan, so both are pushed down."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return utc_timestamps(df)
