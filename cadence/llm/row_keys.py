"""Stable names for the rows of a table, whose ids may be missing or repeat."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sinks.tables import settle


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a number that tells apart rows with equal ids, the same however often and in whatever parts the table is read.

    It is made from the file that a row is read from and the place in it, so texts need not be copied. A table that
    doesn't come straight from Parquet files is written to the shared folder first.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    try:
        return rows.withColumn(name, place)
    except AnalysisException:
        return settle(rows, "documents").withColumn(name, place)
