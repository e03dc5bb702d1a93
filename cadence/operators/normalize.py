"""Normal forms derived from wide rows, and their inverse.

First normal form explodes a list column into one row per element; second splits off a keyed child table;
third moves a repeated attribute into a lookup table with surrogate ids. ``rejoin`` walks the keys back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.keys import assign_surrogate_keys


def to_1nf(df: DataFrame, array_col: str, keep: Sequence[str], position_col: str = "position",
           element_col: str = "element") -> DataFrame:
    """One row per list element, with its 0-based position; NULL and empty lists give no rows."""
    return df.select(*keep, F.posexplode(array_col).alias(position_col, element_col)).withColumn(
        position_col, F.col(position_col).cast("int"))


def to_2nf(df_1nf: DataFrame, parent_cols: Sequence[str], child_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into a parent table (distinct parent columns) and a child table (distinct child columns)."""
    return df_1nf.select(*parent_cols).distinct(), df_1nf.select(*child_cols).distinct()


def to_3nf(df: DataFrame, attr: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Move ``attr`` to a lookup table with dense ids 1..n and leave ``id_col`` in its place.

    Returns (lookup, table). The lookup is joined back by a shuffle join: its size grows with the number of
    distinct values and is not assumed small.
    """
    values = df.select(attr).distinct()
    lookup = assign_surrogate_keys(values, [attr], key_col=id_col).select(id_col, attr)
    table = df.join(lookup, on=df[attr].eqNullSafe(lookup[attr]), how="inner").drop(lookup[attr])
    cols = [id_col if c == attr else c for c in df.columns]
    return lookup, table.select(*cols)


def rejoin(parent: DataFrame, children: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Rebuild wide rows by inner-joining child tables on their keys."""
    out = parent
    for child, key in children:
        out = out.join(child, on=key, how="inner")
    return out


def denormalize(parent: DataFrame, children: Sequence[tuple[DataFrame, str | Sequence[str]]],
                cols: Sequence[str]) -> DataFrame:
    """A join-free reporting table: the wanted columns of the rejoined tables."""
    return rejoin(parent, children).select(*cols)
