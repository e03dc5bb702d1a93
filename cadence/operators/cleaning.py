"""Projections, filters, de-duplication and SQL over named DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000  # held in memory by one task while it removes repeats
DEALT_TYPES = ("string", "tinyint", "smallint", "int", "bigint", "boolean", "date", "timestamp", "timestamp_ntz")


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, rename and derive columns in one projection: ``{output_name: source column name or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])


def filter_events(df: DataFrame, pages: Iterable[str] | None = None, user_id: str | None = None,
                  page_col: str = "page", user_col: str = "userId") -> DataFrame:
    """Equality filters on the event log: some pages (e.g. plays are ``NextSong``), and/or one user."""
    cond = F.lit(True)
    if pages is not None:
        cond = cond & F.col(page_col).isin(list(pages))
    if user_id is not None:
        cond = cond & (F.col(user_col) == F.lit(user_id))
    return df.filter(cond)


def plays(log: DataFrame) -> DataFrame:
    """Song plays: events on the ``NextSong`` page."""
    return log.filter(F.col("page") == "NextSong")


def search_text(df: DataFrame, text_col: str, pattern: str, date_col: str | None = None, start=None, end=None,
                equals: Mapping[str, object] | None = None) -> DataFrame:
    """Case-sensitive substring match, an inclusive date range and optional equality filters."""
    cond = F.col(text_col).contains(pattern)
    if date_col is not None:
        cond = cond & F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    for name, value in (equals or {}).items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def drop_invalid_ids(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL id, then rows whose id is the empty string (signed-out visitors)."""
    cols = list(cols)
    kept = df.dropna(subset=cols)
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != F.lit(""))
    return kept.filter(cond)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows (all columns equal, NULLs equal).

    Rows are dealt out by their values first. Otherwise each task that reads a file would hold all different rows of its
    part in memory before it passes them on, and a compressed file has many. The rows are counted for this, so that the
    number of tasks follows from them, whatever the session's settings. Fractions take no part in the dealing: 0.0 and
    -0.0 are equal but look different.
    """
    dealt = [c for c, t in df.dtypes if t in DEALT_TYPES]
    if not dealt:
        return df.distinct()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *dealt).distinct()


def distinct_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Distinct combinations of some columns (NULL kept as a value)."""
    return df.select(*cols).distinct()


def key_lookup(table: DataFrame, order: Iterable[str] | None = None, **key) -> DataFrame:
    """Rows for a partition key (and an optional clustering prefix), in clustering order.

    The equality filters are pushed into the scan; a table written clustered and sorted on these columns lets
    Parquet statistics skip the other files and row groups.
    """
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    out = table.filter(cond)
    return out.orderBy(*order) if order else out


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """SQL over named DataFrames (registered as temporary views first)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
