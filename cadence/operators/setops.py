"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def except_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that do not occur in ``right`` (SQL ``EXCEPT DISTINCT``)."""
    return left.subtract(right)
