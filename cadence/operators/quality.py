"""Data-quality checks. Each returns a small report DataFrame; raising on failure is a separate step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.olap import table_counts


class DataQualityError(RuntimeError):
    """A quality gate failed."""


def check_has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count and passed (row_count above 0) for each table, counted in one job."""
    return table_counts(tables).withColumn("passed", F.col("row_count") > 0)


def raise_on_failure(report: DataFrame, passed_col: str = "passed", name_col: str = "table_name") -> list:
    """Collect a (small) report and raise ``DataQualityError`` listing the failed entries; returns the rows."""
    rows = report.collect()
    failed = [r[name_col] for r in rows if not r[passed_col]]
    if failed:
        raise DataQualityError(f"quality check failed for: {', '.join(map(str, failed))}")
    return rows


def check_columns(df: DataFrame, not_null: Sequence[str], widths: Mapping[str, int]) -> DataFrame:
    """NOT NULL and width violations per column, in one pass: column_name, null_violations, width_violations.

    Width is counted in characters.
    """
    aggs = []
    for c in df.columns:
        nulls = F.count_if(F.col(c).isNull()) if c in not_null else F.lit(0)
        wide = F.count_if(F.char_length(F.col(c)) > widths[c]) if c in widths else F.lit(0)
        aggs += [nulls.cast("bigint").alias(f"{c}__n"), wide.cast("bigint").alias(f"{c}__w")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("null_violations"),
                     F.col(f"{c}__w").alias("width_violations")) for c in df.columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_primary_key(df: DataFrame, keys: Sequence[str], rows_col: str = "rows",
                      distinct_cols: Sequence[str] | None = None, versions_col: str = "versions") -> DataFrame:
    """Keys that repeat (two or more rows) or contain a NULL, with their row count.

    With ``distinct_cols``, also the number of distinct combinations of those columns among the key's rows.
    """
    aggs = [F.count(F.lit(1)).alias(rows_col)]
    if distinct_cols is not None:
        aggs.append(F.count_distinct(F.struct(*distinct_cols)).alias(versions_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return grouped.filter((F.col(rows_col) >= 2) | any_null)


def check_foreign_keys(fact: DataFrame, refs: Mapping[str, tuple[str | Column, DataFrame, str]]) -> DataFrame:
    """Per reference name, the number of fact rows whose key has no row in the referenced table.

    ``refs``: name -> (fact key column, referenced table, referenced key column). The fact is first reduced to a
    count per key value, so the anti join moves one row per distinct key rather than every fact row.
    """
    parts = []
    for name, (fkey, dim, dkey) in refs.items():
        fk = F.col(fkey) if isinstance(fkey, str) else fkey
        per_key = fact.groupBy(fk.alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
        missing = per_key.join(dim.select(F.col(dkey).alias("_fk")).distinct(), "_fk", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphans"),
                                 F.count(F.col("_fk")).cast("bigint").alias("missing_ids"))
                     .select(F.lit(name).alias("reference"), "orphans", "missing_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_coverage(plays: DataFrame, matched: Column) -> DataFrame:
    """plays, matched and unmatched counts in one row."""
    return plays.agg(F.count(F.lit(1)).alias("plays"), F.count_if(matched).alias("matched")).withColumn(
        "unmatched", F.col("plays") - F.col("matched"))
