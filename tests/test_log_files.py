"""Logs loaded from text and JSON files, and a user's own line parser, against the same parse of the table."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from cadence.functions.weblog import parse_access_log
from cadence.plans import clickstream, weblog
from cadence.tables import read_table
from tests.conftest import data_dir
from tests.test_jobs import rows


def test_access_log_files_load_into_days_and_rejects(spark):
    lines = read_table(spark, data_dir("odd"), "access_lines")
    work = tempfile.mkdtemp(prefix="log-")
    lines.filter("length(value) % 2 = 0").write.text(f"{work}/files/plain")
    lines.filter("length(value) % 2 = 1").write.option("compression", "gzip").text(f"{work}/files/gzip")
    for _ in range(2):  # a second run leaves the same tables
        loaded = weblog.load_access_log(spark, f"{work}/files/*", f"{work}/tables")
        expected = parse_access_log(lines).filter("host IS NOT NULL").withColumn("log_date", F.to_date("event_time"))
        assert rows(loaded) == rows(expected.select(loaded.columns))
        rejects = spark.read.parquet(f"{work}/tables/rejects")
        assert rows(rejects) == rows(parse_access_log(lines).filter("host IS NULL").select("value"))


def test_own_parser_gives_the_fields_of_the_built_in_one(spark):
    root = data_dir("odd")
    names = ["value", "host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol"]
    fields = weblog.access_log_fields(spark, root)
    parsed = parse_access_log(read_table(spark, root, "access_lines"))
    assert rows(fields.select(*names, "response_code")) == rows(parsed.select(*names, F.col("response_code").cast("string")))
    part = weblog.access_log_fields(spark, root, parser=lambda line: {"first": line[:1]} if line else None, names=["first", "none"])
    assert part.filter("none IS NOT NULL").count() == 0 and part.filter("first IS NULL AND value <> ''").count() == 0


def test_events_are_staged_by_their_paths(spark):
    # Made-up events for the test, with missing, null, unknown and oddly written values.
    events = [{"userId": "7", "ts": 1789000000123, "registration": 1788000000000.75, "firstName": " Ann ", "song": "a\nb"},
              {"ts": 1.789e12, "userId": "", "song": "", "extra": 1, "length": None}, {"userId": "x1", "FirstName": "no", "ts": 0}]
    work = tempfile.mkdtemp(prefix="paths-")
    spark.createDataFrame([(json.dumps(e),) for e in events], "value string").write.text(f"{work}/log")
    for _ in range(2):
        staged = clickstream.stage_events_by_path(spark, f"{work}/log", f"{work}/tables", db="cadence_paths_test")
        got = staged.select("userid", F.unix_millis("ts"), "registration", "firstname", "song", "length")
        assert rows(got) == sorted([(7, 1789000000123, 1788000000000, " Ann ", "a\nb", None), (None, 1789000000000, None, None, "", None),
                                    (None, 0, None, None, None, None)], key=repr)


def test_a_line_parser_takes_the_same_lines_as_spark(spark):
    line = '10.0.0.1 - - [01/Jul/2026:00:00:01 -0400] "GET /a\u00a0b HTTP/1.1" 200 5'
    native = spark.createDataFrame([(line,)], "value string").filter(F.col("value").rlike(weblog.ACCESS_LOG_PATTERN)).count()
    assert (weblog.line_fields(line) is not None) == bool(native)
