"""Tables in many small folders: the same layout and rows as Spark's own writer gives."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from cadence.sinks.tables import read_partitioned, write_partitioned


def folders(path: str) -> set[str]:
    return {os.path.relpath(at, path) for at, _, files in os.walk(path) if any(f.startswith("part-") for f in files)}


def test_small_folders_equal_those_of_the_plain_writer(spark, tmp_path):
    ids = ["AR1", "a/b=c", "50% {x}", "tab\there", "é ü", "", None, "[^]'\"#:?*\\"]
    schema = "title string, duration double, year int, artist_id string"
    rows = spark.createDataFrame([(f"t{i}", i / 3, y, a) for i, a in enumerate(ids) for y in (0, 1999, None)] * 2, schema)
    quick, plain = f"file:{tmp_path}/quick", f"{tmp_path}/plain"
    for _ in range(2):  # the second run replaces the first
        write_partitioned(rows, quick, ["year", "artist_id"], many_small_folders=True)
    write_partitioned(rows, plain, ["year", "artist_id"])
    assert folders(f"{tmp_path}/quick") == folders(plain)
    read = [sorted(map(repr, read_partitioned(spark, p, rows.schema).collect())) for p in (quick, plain)]
    assert read[0] == read[1] and len(read[0]) == 48
    names = [f for _, _, files in os.walk(f"{tmp_path}/quick/year=0") for f in files]
    assert names and not [f for f in names if f.endswith(".crc")]


def test_small_files_hold_no_second_schema(spark, tmp_path):
    rows = spark.createDataFrame([("t", 1999)], "title string, year int")
    write_partitioned(rows, f"file:{tmp_path}", ["year"], many_small_folders=True)
    (file,) = tmp_path.glob("year=1999/*.parquet")
    assert not pq.read_metadata(file).metadata


def test_small_folders_of_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "title string, year int")
    write_partitioned(rows, f"file:{tmp_path}/none", ["year"], many_small_folders=True)
    assert read_partitioned(spark, f"file:{tmp_path}/none", rows.schema).count() == 0
