"""The rest of the operator surface on small hand-built inputs: staging readers, manifests, user functions equal
to the native expressions, star joins, set differences, normal forms and map columns."""

from __future__ import annotations

import json
import os
import tempfile
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.udfs import apply_map_udf, apply_scalar_udf, register_sql_udf
from cadence.functions.weblog import ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN, map_to_columns, parse_access_log
from cadence.operators.cleaning import key_lookup, project, run_sql
from cadence.operators.joins import join_chain, pages_not_visited, star_join
from cadence.operators.normalize import rejoin, to_1nf, to_2nf, to_3nf
from cadence.operators.olap import count_lines, sum_by
from cadence.operators.setops import except_values
from cadence.tables import read_table
from tests.conftest import data_dir


def test_user_functions_equal_native_forms(spark):
    log = read_table(spark, data_dir("sf0.001"), "event_log").select("ts", "page")
    native = log.withColumn("hour", F.hour(F.timestamp_millis("ts")))

    def hour_of(ts: pd.Series) -> pd.Series:
        return pd.to_datetime(ts, unit="ms", utc=True).dt.hour.astype("int32")

    by_udf = apply_scalar_udf(log, hour_of, ["ts"], T.IntegerType(), "hour", vectorized_fn=True)
    assert sorted(map(tuple, by_udf.collect())) == sorted(map(tuple, native.collect()))
    flag = apply_scalar_udf(log, lambda p: 1 if p == "Submit Downgrade" else 0, ["page"], T.IntegerType(), "f")
    assert flag.filter("f = 1").count() == log.filter("page = 'Submit Downgrade'").count()
    register_sql_udf(spark, "cadence_test_hour", hour_of, T.IntegerType(), vectorized_fn=True)
    log.createOrReplaceTempView("cadence_test_log")
    via_sql = spark.sql("SELECT ts, page, cadence_test_hour(ts) AS hour FROM cadence_test_log")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, native.collect()))


def test_map_parser_equals_native_parser(spark):
    import re

    pattern = re.compile(ACCESS_LOG_PATTERN)

    def parse(line: str):
        m = pattern.search(line)
        return dict(zip(ACCESS_LOG_FIELDS, m.groups())) if m else None

    lines = read_table(spark, data_dir("sf0.001"), "access_lines")
    mapped = map_to_columns(apply_map_udf(lines, parse, "value"), "fields", ["host", "endpoint"])
    native = parse_access_log(lines).select("value", "host", "endpoint")
    assert sorted(map(tuple, mapped.collect()), key=repr) == sorted(map(tuple, native.collect()), key=repr)


def test_star_join_on_the_small_star(spark):
    # Made-up rows for the test.
    fact = spark.createDataFrame([(11, 5, 7.25), (12, 5, 90.5)], "customer_id int, store_id int, spent double")
    customer = spark.createDataFrame([(11, "Ilse", True), (12, "Ravi", False)],
                                     "customer_id int, name string, rewards boolean")
    store = spark.createDataFrame([(5, "north"), (6, "south")], "store_id int, state string")
    items = spark.createDataFrame([(11, 8, "lamp"), (12, 9, "kettle")],
                                  "customer_id int, item_number int, item_name string")
    out = star_join(fact, {"customer": (customer, "customer_id"), "store": (store, "store_id"),
                           "items": (items, "customer_id")},
                    ["name", "store_id", "state", "item_name", "rewards"], where=F.col("spent") > 30).collect()
    assert [tuple(r) for r in out] == [("Ravi", 5, "north", "kettle", False)]
    assert sum_by(fact, "spent", where=F.col("customer_id") == 12).collect()[0][0] == 90.5
    chained = join_chain(fact, [(customer, "customer_id", "inner"), (store, "store_id", "left")])
    assert chained.count() == 2
    assert [tuple(r) for r in project(store, {"st": "state", "id2": F.col("store_id") * 2}).orderBy("id2").collect()] \
        == [("north", 10), ("south", 12)]
    assert key_lookup(store, order=["store_id"], state="south").collect()[0].store_id == 6
    assert run_sql(spark, "SELECT count(*) AS n FROM s", s=store).collect()[0].n == 2


def test_anti_join_equals_set_difference(spark):
    log = read_table(spark, data_dir("odd"), "event_log")
    anti = pages_not_visited(log, F.col("userId") == "7")
    diff = except_values(log.select("page").where("page IS NOT NULL"), log.filter("userId = '7'").select("page"))
    assert sorted(map(tuple, anti.collect())) == sorted(map(tuple, diff.collect()))


def test_normal_forms_round_trip(spark):
    # Made-up purchases for the test: four transactions, seven albums, three cashiers.
    orders = spark.createDataFrame(
        [(70, "Ilse", "Noor", 2021, ["Tin Roofs", "Low Tide", "Low Tide"]), (71, "Ravi", "Emeka", 2022, ["Paper Moths"]),
         (72, "Ilse", "Noor", 2022, ["Salt Maps", "Tin Roofs"]), (73, "Odd", "Vera", 2023, ["Quiet Engines"])],
        "transaction_id int, customer_name string, cashier_name string, year int, albums array<string>")
    first = to_1nf(orders, "albums", ["transaction_id", "customer_name", "cashier_name", "year"], "position",
                   "album_name")
    assert first.count() == 7
    transactions, items = to_2nf(first, ["transaction_id", "customer_name", "cashier_name", "year"],
                                 ["transaction_id", "position", "album_name"])
    assert (transactions.count(), items.count()) == (4, 7)
    cashiers, third = to_3nf(transactions, "cashier_name", "cashier_id")
    assert cashiers.count() == 3
    back = rejoin(third, [(cashiers, "cashier_id"), (items, "transaction_id")]).select(*first.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, first.collect()))
    totals = {r.cashier_name: r.total for r in sum_by(
        spark.createDataFrame([(70, "Noor", 12), (72, "Noor", 30), (71, "Emeka", 8)],
                              "transaction_id int, cashier_name string, amount int"),
        "amount", ["cashier_name"]).collect()}
    assert totals == {"Noor": 42, "Emeka": 8}


def test_count_lines_is_map_and_reduce(spark):
    titles = ["Low Tide", "Paper Moths", "low tide", "LOW TIDE", "Salt Maps", "paper moths"]
    lines = spark.createDataFrame([(t.lower(),) for t in titles], "value string")
    counts = {r.value: r["count"] for r in count_lines(lines).collect()}
    assert counts == {"low tide": 3, "paper moths": 2, "salt maps": 1}


def test_clustered_and_colocated_tables_answer_key_lookups(spark):
    from cadence.sinks.tables import write_colocated, write_query_table

    # Made-up albums for the test.
    albums = spark.createDataFrame(
        [(2011, "Harbour Lights", "Low Tide", "Bergen"), (2014, "Moth Club", "Paper Moths", "Graz"),
         (2011, "Anvil Choir", "Tin Roofs", "Leeds"), (2012, "Moth Club", "Salt Maps", "Graz"),
         (2014, "Anvil Choir", "Quiet Engines", "Leeds")], "year int, artist_name string, album_name string, city string")
    out = tempfile.mkdtemp(prefix="keyed-")
    write_query_table(albums, f"{out}/by_year", ["year"], ["artist_name"], partitions=3)
    found = key_lookup(spark.read.parquet(f"{out}/by_year"), order=["artist_name"], year=2014).collect()
    assert [r.artist_name for r in found] == ["Anvil Choir", "Moth Club"]
    write_colocated(albums, "cadence_test_albums", f"{out}/bucketed", 4, ["year"], ["artist_name"])
    assert spark.table("cadence_test_albums").filter("year = 2011").count() == 2
    assert len([f for f in os.listdir(f"{out}/bucketed") if f.startswith("part-")]) <= 4  # one file for each bucket
