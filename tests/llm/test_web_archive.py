"""Web archives: round trips of odd pages, and record-like text inside pages."""

from __future__ import annotations

import base64
import glob
import hashlib
import random

import pytest

from cadence.llm.web_archive import archived_pages, read_archive, write_archive

INNER = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a/1", "<p>one</p>"), (2, "http://a/2", "<p>one</p>"), (3, None, None), (4, "http://a/\r\nX: y", ""),
    (5, "http://ü/", "é\n\n\r\n\r\nü"), (6, "u", "text WARC/1.0 text"), (7, "u", INNER), (8, "u", INNER * 3 + "WARC/1."),
    (9, "u", "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"), (10, "u", INNER), (12, "u", "y" * 300_000), (11, "u", "y" * 300_000),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages, least=0):
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        if len((html or "").encode()) >= least:
            first.setdefault(html or "", i)
    refers = {i: first.get(html or "", i) for i, _, html in pages}
    return {i: (len((html or "").encode()), digest(html), "response" if refers[i] == i else "revisit",
                None if refers[i] == i else refers[i]) for i, _, html in pages}


def result(rows):
    return {r.page_id: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("files", [1, 5])
def test_pages_survive_the_round_trip(spark, tmp_path, files):
    pages = PAGES + [(100 + i, "u", random.Random(i).choice([INNER, "WARC/1.", "plain"]) * (i % 7) + str(i)) for i in range(300)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(files)
    write_archive(table.withColumnsRenamed({"page_id": "id"}), str(tmp_path / "w"), id_col="id", min_revisit_bytes=12)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        records = read_archive(spark, str(tmp_path / "w"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    rows = records.collect()  # reads the files in other blocks than before
    got = {int(r.record_id): (r.payload_bytes, r.digest, r.record_type, r.refers_to and int(r.refers_to)) for r in rows}
    assert len(rows) == len(pages) and got == expected(pages, least=12)
    html = {i: (h or "").encode() for i, _, h in pages}
    assert all(bytes(r.payload) == html[int(r.record_id)] for r in rows if r.record_type == "response")


def test_records_before_a_broken_one_are_kept(spark, tmp_path):
    table = spark.createDataFrame([(i, "u", f"page {i} " + INNER) for i in range(9)], "page_id long, url string, html string")
    write_archive(table.coalesce(1), str(tmp_path / "w"))
    (part,) = glob.glob(str(tmp_path / "w" / "part-*"))
    data = open(part, "rb").read()
    cut = data.index(b"page 5")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc").write_bytes(data[:cut + 3])
    rows = read_archive(spark, str(tmp_path / "cut")).collect()
    assert sorted(int(r.record_id) for r in rows) == [0, 1, 2, 3, 4, 5]
    assert {bytes(r.payload) for r in rows if r.record_id == "5"} == {b"pag"}


def test_record_marks_in_urls_are_part_of_the_header(spark, tmp_path):
    urls = ["http://a/", "http://x/WARC/1.1/", "http://b/", "WARC/1.", "http://x/WARC/1.0/WARC/1.1/?q=WARC/1.", "http://c/", "http://d/"]
    pages = [(i, url, f"page {i} " + INNER * (i % 3)) for i, url in enumerate(urls)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    rows = read_archive(spark, str(tmp_path / "w")).collect()
    assert sorted((int(r.record_id), r.url, bytes(r.payload).decode()) for r in rows) == pages


def test_every_page_is_described(spark, tmp_path):
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert result(archived_pages(spark, str(tmp_path)).collect()) == expected(PAGES)


def test_repeated_rows_null_ids_and_empty_tables(spark, tmp_path):
    rows = [(1, "u", "a"), (1, "u", "a"), (None, "u", "a"), (None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archive(table, str(tmp_path / "w"))
    got = read_archive(spark, str(tmp_path / "w")).collect()
    assert sorted((r.record_id or "", r.record_type) for r in got) == [("", "response")] * 2 + [("1", "response")] * 2
    write_archive(table.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).collect() == []
