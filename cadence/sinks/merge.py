"""Key-based merges on immutable Parquet tables: insert-ignore, column upsert and last-write-wins.

Each merge is one aggregate per key over the union of the current table and the batch. ``min_by`` / ``max_by``
aggregate partially before the shuffle, so a key holding a third of all rows costs one partial row per task.
"First" and "last" are defined by an explicit total order kept in the table (``first_col`` / ``last_col``), never
by arrival, so late or replayed batches give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: str | Column | Sequence[str]) -> Column:
    if isinstance(order, Column):
        return order
    if isinstance(order, str):
        return F.col(order)
    return F.struct(*[F.col(c) for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: str | Column | Sequence[str]) -> DataFrame:
    """The first row per key in ``order``; all other columns come from that one row."""
    rest = [c for c in df.columns if c not in keys]
    o = _order(order)
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*rest), o).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in rest]))


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  order: str | Column | Sequence[str]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: keys already in the target keep their row; a new key takes its first batch row."""
    fresh = first_per_key(batch, keys, order)
    if target is None:
        return fresh
    existing = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    new = fresh.join(existing, on=[F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys], how="left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_columns(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str],
                   order_cols: Sequence[str], first_col: str = "first_seen", last_col: str = "last_seen"
                   ) -> DataFrame:
    """``ON CONFLICT DO UPDATE``: ``update_cols`` take the value of the last row by order, the rest the first.

    ``order_cols`` are batch columns that define the order; they are not stored. Instead the output carries
    ``first_col`` / ``last_col`` (the order values of the winning rows) so later merges compare against them.
    """
    o = F.struct(*[F.col(c) for c in order_cols])
    keep_cols = [c for c in batch.columns if c not in keys and c not in update_cols and c not in order_cols]
    staged = batch.select(*keys, *keep_cols, *update_cols, o.alias(first_col), o.alias(last_col))
    both = staged if target is None else target.select(*staged.columns).unionByName(staged)
    merged = both.groupBy(*keys).agg(
        F.min_by(F.struct(*keep_cols), F.col(first_col)).alias("_first"),
        F.max_by(F.struct(*update_cols), F.col(last_col)).alias("_last"),
        F.min(first_col).alias(first_col), F.max(last_col).alias(last_col))
    return merged.select(*keys, *[F.col("_first")[c].alias(c) for c in keep_cols],
                         *[F.col("_last")[c].alias(c) for c in update_cols], first_col, last_col)


def upsert_last_write(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                      order: str | Column | Sequence[str]) -> DataFrame:
    """Last write wins: an insert on an existing key replaces the whole row (ties: any one of the tied rows)."""
    both = batch if target is None else target.unionByName(batch.select(*target.columns))
    rest = [c for c in both.columns if c not in keys]
    o = _order(order)
    return (both.groupBy(*keys).agg(F.max_by(F.struct(*rest), o).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in rest]))
