"""Equi-joins: foreign-key chains, star joins and anti joins.

Join strategy is left to Catalyst and adaptive execution: a side is broadcast only when its measured or estimated
size is under the session's threshold. Skewed sort-merge joins are split at run time by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_chain(base: DataFrame, steps: Sequence[tuple[DataFrame, str | Sequence[str] | Column, str]]) -> DataFrame:
    """Walk foreign keys: each step is (table, join condition or shared column names, join type)."""
    out = base
    for table, on, how in steps:
        out = out.join(table, on=on, how=how)
    return out


def star_join(fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str | Sequence[str]]],
              cols: Iterable[str | Column] | None = None, where: Column | None = None) -> DataFrame:
    """Replace fact keys by dimension attributes."""
    out = fact
    for dim, key in dims.values():
        out = out.join(dim, on=key, how="inner")
    if where is not None:
        out = out.filter(where)
    return out.select(*cols) if cols is not None else out


def pages_not_visited(log: DataFrame, visited_filter: Column, page_col: str = "page") -> DataFrame:
    """Distinct non-NULL pages of the log minus the pages on rows meeting ``visited_filter``."""
    pages = log.select(page_col).where(F.col(page_col).isNotNull()).distinct()
    visited = log.filter(visited_filter).select(page_col).distinct()
    return pages.join(visited, page_col, "left_anti")
