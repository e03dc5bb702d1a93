"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("event_log", "song_catalog", "bike_trips", "bike_stations", "access_lines", "product_reviews",
          "album_orders", "album_library", "lineitem", "orders", "customer", "part", "supplier", "nation", "region")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return ("decimal", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in values]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, label: str = "") -> None:
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = rows_of(expected.fetchall())
    got_rows = rows_of(spark_df.collect())
    assert spark_df.columns == exp_cols, f"{label}: columns {spark_df.columns} != {exp_cols}"
    assert len(got_rows) == len(exp_rows), f"{label}: {len(got_rows)} rows != {len(exp_rows)}"
    diff = [(g, e) for g, e in zip(got_rows, exp_rows) if g != e]
    assert not diff, f"{label}: {len(diff)} rows differ, first {diff[:3]}"
