"""Aggregations and OLAP operations: counts, profiles, group facts, cuboids, grouping sets and cubes.

Sub-totals are computed in one pass (``Expand`` + one hash aggregate with partial aggregation before the
shuffle), never as one job per level.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.topk import top_k


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count (every row counted). The counts run as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_range(df: DataFrame, col: str | Column, names: tuple[str, str] = ("first", "last")) -> DataFrame:
    """Smallest and largest value of a column (NULLs ignored), as one row."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.min(c).alias(names[0]), F.max(c).alias(names[1]))


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev (NULL below 2 values), min and max per numeric column, in one scan."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def count_distinct_where(df: DataFrame, col: str, cond: Column, out: str = "count") -> DataFrame:
    """Exact number of distinct non-NULL values of ``col`` over rows meeting ``cond``."""
    return df.filter(cond).agg(F.count_distinct(col).alias(out))


def count_by(df: DataFrame, col: str, counted: str | None = None, out: str = "count") -> DataFrame:
    """Rows per value of ``col``; with ``counted``, only rows where that column is not NULL are counted."""
    measure = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(col).agg(measure.alias(out))


def rounded_mean(c: str | Column, scale: int, out_type: str) -> Column:
    """Mean of a decimal column with at most ``scale`` decimals, rounded to ``scale`` decimals with halves away
    from zero, computed exactly.

    ``avg`` of a decimal first rounds the quotient to a fixed scale, so rounding that again can be off by one unit
    when groups are very large. Here the sum is taken in whole units of 10^-scale, and the rounded quotient is the
    exact integer (2|sum| + n - r) / 2n, with r = (2|sum| + n) mod 2n. NULL when the group has no values.
    """
    x = F.col(c) if isinstance(c, str) else c
    units = F.sum((x * F.lit(10 ** scale)).cast("decimal(38,0)"))
    n = F.count(x).cast("decimal(38,0)")
    top = F.abs(units) * F.lit(2) + n
    quotient = (top - top % (n * F.lit(2))) / (n * F.lit(2))
    mean = F.signum(units).cast("decimal(38,0)") * quotient / F.lit(10 ** scale)
    return F.when(n > 0, mean.cast(out_type))


def group_facts(df: DataFrame, fact: str, by: str | Sequence[str], avg_scale: int | None = 2,
                avg_type: str | None = None) -> DataFrame:
    """``max_<fact>``, ``min_<fact>`` and ``average_<fact>`` per group; the average rounded half away from zero.

    With ``avg_type`` a decimal type and ``avg_scale`` set, the rounded mean is exact (``rounded_mean``).
    """
    by = [by] if isinstance(by, str) else list(by)
    if avg_type and avg_type.startswith("decimal") and avg_scale is not None:
        avg = rounded_mean(fact, avg_scale, avg_type)
    else:
        avg = F.avg(fact)
        if avg_scale is not None:
            avg = F.round(avg, avg_scale)
        if avg_type:
            avg = avg.cast(avg_type)
    return df.groupBy(*by).agg(F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
                               avg.alias(f"average_{fact}"))


def sum_by(df: DataFrame, measure: str, by: Sequence[str] = (), where: Column | None = None,
           out: str = "total") -> DataFrame:
    """Sum of ``measure`` overall or per group, optionally over a filtered subset."""
    src = df.filter(where) if where is not None else df
    return src.groupBy(*by).agg(F.sum(measure).alias(out))


def count_lines(lines: DataFrame, col: str = "value", out: str = "count") -> DataFrame:
    """Occurrences of each whole line: the map (emit line, 1) and reduce (add) count as one aggregate."""
    return lines.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def _sum(measure: str, out_type: str | None):
    total = F.sum(measure)
    return total.cast(out_type) if out_type else total


def cuboid(df: DataFrame, dims: Sequence[str], measure: str, out: str = "revenue") -> DataFrame:
    """Base cuboid: the measure summed over every combination of ``dims``."""
    return df.groupBy(*dims).agg(F.sum(measure).alias(out))


def cuboid_top(df: DataFrame, dims: Sequence[str], measure: str, k: int = 20, out: str = "revenue",
               where: Column | None = None) -> DataFrame:
    """Slice / dice (via ``where``), then the top ``k`` cells by the summed measure, ties broken by the dims."""
    src = df.filter(where) if where is not None else df
    cells = cuboid(src, dims, measure, out)
    ranked = top_k(cells, [F.col(out).desc()] + [F.col(d).asc() for d in dims], k)
    return ranked.select("rank", *dims, out)


def grouping_sets(df: DataFrame, dims: Sequence[str], sets: Sequence[Sequence[str]], measure: str,
                  out: str = "revenue", level_names: Mapping[tuple[str, ...], str] | None = None,
                  level_col: str = "level", out_type: str | None = None) -> DataFrame:
    """One aggregate over several grouping sets; columns outside a set are NULL.

    ``level_names`` maps each set (as a tuple) to a label in ``level_col``; the label comes from ``grouping_id``
    so that real NULL members are not mistaken for sub-totals.
    """
    agg = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in dims]).agg(
        _sum(measure, out_type).alias(out), F.grouping_id(*[F.col(c) for c in dims]).alias("_gid"))
    if level_names:
        label = None
        for s, name in level_names.items():
            gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in s)
            label = (F.when(F.col("_gid") == gid, F.lit(name)) if label is None
                     else label.when(F.col("_gid") == gid, F.lit(name)))
        agg = agg.withColumn(level_col, label)
        return agg.select(level_col, *dims, out)
    return agg.drop("_gid")


def cube(df: DataFrame, dims: Sequence[str], measure: str, out: str = "revenue", out_type: str | None = None
         ) -> DataFrame:
    """Every subset of ``dims``; NULL marks a sub-total. Empty input gives no rows."""
    return df.cube(*dims).agg(_sum(measure, out_type).alias(out))


def union_levels(df: DataFrame, levels: Iterable[Sequence[str]], measure: str, out: str = "revenue",
                 casts: Mapping[str, str] | None = None, out_type: str | None = None) -> DataFrame:
    """The same sub-totals as a cube, built as a union of separate aggregates padded with NULL columns.

    The input is first summed once at the finest level (all dimensions); each level then aggregates that small
    table, so the input is scanned and shuffled once and the four branches share that exchange. Sums of exact
    decimals are unchanged by the two steps. The grand total of an empty input is left out, as a cube gives no
    rows there.
    """
    casts = casts or {}
    parts = []
    all_dims: list[str] = []
    for level in levels:
        for d in level:
            if d not in all_dims:
                all_dims.append(d)
    finest = df.groupBy(*all_dims).agg(F.sum(measure).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    for level in levels:
        part = finest.groupBy(*level).agg(_sum("_sum", out_type).alias(out), F.sum("_n").alias("_rows"))
        if not level:
            part = part.filter(F.col("_rows") > 0)
        part = part.select(*[F.col(d).cast(casts[d]).alias(d) if d in casts else F.col(d) for d in level], out)
        parts.append(part)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p, allowMissingColumns=True)
    return result.select(*[F.col(d).cast(casts.get(d, dict(df.dtypes).get(d, "string"))).alias(d)
                           for d in all_dims], out)
