"""Physical-plan checks: filters reach the Parquet scan, only needed columns are read, the co-located join has no
exchange, per-user windows are split by hour, and no Python evaluation sits in native queries."""

from __future__ import annotations

import contextlib
import io

import pytest

from cadence.plans import clickstream, music, rental, reviews, ssb, weblog
from tests.conftest import data_dir


def formatted_plan(df) -> str:
    df.collect()  # adaptive plans are final only after execution
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_review_search_prunes_columns_and_pushes_dates(spark):
    plan = formatted_plan(reviews.reviews_search(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(review_date" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "product_group" not in read_schema and "similar_product_ids" not in read_schema


def test_colocated_tables_join_without_exchange(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = formatted_plan(ssb.daily_revenue(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Bucketed: true" in plan
    assert "hashpartitioning(l_orderkey" not in plan and "hashpartitioning(o_orderkey" not in plan


def test_user_windows_are_split_by_hour(spark):
    plan = formatted_plan(clickstream.downgrade_phase(spark, data_dir("sf0.001")))
    assert "windowspecdefinition(userId" in plan and "_w_bucket" in plan


@pytest.mark.parametrize("query", [music.top_artists_by_hour_level, clickstream.home_periods, weblog.top_hosts,
                                   rental.revenue_cube, ssb.brand_revenue, music.dim_users_upsert])
def test_native_queries_run_no_python(spark, query):
    plan = formatted_plan(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_line_items_are_shuffled_once_for_the_customer_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = rental.revenue_day_rating_city_top20(spark, data_dir("sf0.001"))
        df.collect()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    lines = [line.strip() for line in buf.getvalue().splitlines()]
    by_customer = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(o_custkey" in line]
    assert by_customer
    for i in by_customer:  # customers meet the orders table itself, not line items already joined to orders
        for line in lines[i + 1:]:
            assert "Join" not in line and "Exchange" not in line, line
            if "FileScan" in line:
                assert "FileScan parquet [o_orderkey" in line or "FileScan parquet [c_custkey" in line, line
                break


def test_the_cube_shuffles_line_items_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            rental.revenue_cube(spark, data_dir("sf0.001")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = [line.strip(" :+-") for line in buf.getvalue().splitlines()]
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet [l_orderkey" in line)
    above = lines[max(i for i in range(scan) if "SortMergeJoin" in lines[i]):scan]
    assert sum("Exchange hashpartitioning(l_orderkey" in line for line in above) == 1
    assert not any("Aggregate" in line for line in above)
