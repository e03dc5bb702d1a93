"""Product reviews: substring and date-range search, and the CSV-to-columnar load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.cleaning import search_text
from cadence.sinks.tables import CSV_NULL, write_parquet
from cadence.sources.files import read_csv_with_arrays
from cadence.tables import PRODUCT_REVIEWS_SCHEMA, read_table


def reviews_search(spark: SparkSession, root: str, pattern: str = "Garden", start: dt.date = dt.date(1998, 1, 1),
                   end: dt.date = dt.date(1999, 12, 31)) -> DataFrame:
    """Reviews whose title contains ``pattern`` (case-sensitive) within an inclusive date range.

    The date range is applied on the raw scan, so Parquet statistics skip other row groups.
    """
    in_range = (F.col("review_date") >= F.lit(start)) & (F.col("review_date") <= F.lit(end))
    reviews = read_table(spark, root, "product_reviews", where=in_range)
    found = search_text(reviews, "product_title", pattern)
    return found.select("customer_id", "review_date", "review_rating", "product_id", "product_title")


def load_reviews_columnar(spark: SparkSession, csv_path: str, out: str, codec: str = "zstd") -> DataFrame:
    """Load reviews from CSV (arrays written as ``{a,b}``) with the declared schema into compressed Parquet,
    replacing any old table; returns the table read back."""
    reviews = read_csv_with_arrays(spark, csv_path, PRODUCT_REVIEWS_SCHEMA, null_value=CSV_NULL)
    write_parquet(reviews, out, codec)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) stating the same answer, used by the tests.
REVIEWS_SEARCH_SQL = """
SELECT customer_id, review_date, review_rating, product_id, product_title FROM product_reviews
WHERE product_title LIKE '%Garden%' AND review_date BETWEEN DATE '1998-01-01' AND DATE '1999-12-31'"""

REVIEWS_COLUMNAR_LOAD_SQL = "SELECT * FROM product_reviews"
