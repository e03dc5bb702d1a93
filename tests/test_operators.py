"""Operators on small hand-built rows, including odd rows: ties, NULLs, repeats, empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cadence.functions.text import truncate_utf8, tokenize
from cadence.functions.time import date_key, date_parts, epoch_to_timestamp, hash_key, seconds_text
from cadence.functions.weblog import parse_access_log
from cadence.operators.keys import assign_surrogate_keys
from cadence.operators.olap import cube, grouping_sets, union_levels
from cadence.operators.windows import event_periods, event_phase
from cadence.sinks.merge import insert_ignore, upsert_columns, upsert_last_write


def test_dense_keys_match_brute_force(spark):
    rows = [(i % 7, f"u{i % 13}", i) for i in range(500)] + [(3, "u3", 3)] * 5  # repeats on purpose
    df = spark.createDataFrame(rows, "a int, b string, c int")
    keyed = assign_surrogate_keys(df, ["a", "b", "c"], key_col="k", start=10, partitions=6).collect()
    assert sorted(r.k for r in keyed) == list(range(10, 10 + len(rows)))
    expected = sorted(rows)
    got = [tuple(r[:3]) for r in sorted(keyed, key=lambda r: r.k)]
    assert got == expected


def test_dense_keys_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_surrogate_keys(df, ["a"]).count() == 0


def _brute_phase(rows):
    out = []
    for user, ts, page in rows:
        n = sum(1 for u, t, p in rows if u == user and t >= ts and p == "Submit Downgrade")
        out.append((user, ts, page, n))
    return sorted(out)


def test_event_phase_range_frame_with_ties_and_buckets(spark):
    day = 86_400_000
    rows = [("7", 5, "Home"), ("7", 5, "Submit Downgrade"), ("7", 9, "NextSong"), ("7", day * 3, "Submit Downgrade"),
            ("7", day * 3 + 1, "NextSong"), ("8", 1, "NextSong"), ("8", day * 2, "Submit Downgrade"),
            ("9", 4, "NextSong")]
    df = spark.createDataFrame(rows, "userId string, ts long, page string")
    got = sorted(tuple(r) for r in event_phase(df, F.col("page") == "Submit Downgrade").collect())
    assert got == _brute_phase(rows)


def test_event_periods_rows_frame(spark):
    rows = [("1", 10, 1, 0, "Home"), ("1", 10, 1, 1, "NextSong"), ("1", 20, 1, 2, "Home"), ("1", 20, 1, 3, "Home"),
            ("1", 30, 2, 0, "NextSong"), ("", 5, 3, 0, "Home"), ("", 6, 3, 1, "NextSong")]
    df = spark.createDataFrame(rows, "userId string, ts long, sessionId long, itemInSession int, page string")
    got = {(r.userId, r.ts, r.itemInSession): r.period
           for r in event_periods(df, F.col("page") == "Home", bucket_ms=15).collect()}
    # walking back from the latest row, Home rows seen so far (current row included)
    assert got == {("1", 30, 0): 0, ("1", 20, 3): 1, ("1", 20, 2): 2, ("1", 10, 1): 2, ("1", 10, 0): 3,
                   ("", 6, 1): 0, ("", 5, 0): 1}


def test_merges_first_last_and_replay(spark):
    target = None
    b1 = spark.createDataFrame([(1, "Ann", "free", 5, 1, 0), (1, "Ann", "paid", 9, 1, 1)],
                               "user_id int, first_name string, level string, ts long, sessionId long, "
                               "itemInSession int")
    b2 = spark.createDataFrame([(1, "Anne", "free", 20, 2, 0), (1, "Zed", "free", 1, 0, 0)], b1.schema)
    order = ["ts", "sessionId", "itemInSession"]
    t1 = upsert_columns(target, b1, ["user_id"], ["level"], order)
    t2 = upsert_columns(t1, b2, ["user_id"], ["level"], order)
    t3 = upsert_columns(t2, b2, ["user_id"], ["level"], order)  # replayed batch changes nothing
    for t in (t2, t3):
        row = t.collect()[0]
        assert (row.first_name, row.level) == ("Zed", "free")  # late row is the first play; latest level wins
    songs = spark.createDataFrame([("S1", "a"), ("S1", "b"), ("S2", "c")], "song_id string, title string")
    once = insert_ignore(None, songs, ["song_id"], "title")
    again = insert_ignore(once, spark.createDataFrame([("S1", "z"), ("S3", "d")], songs.schema), ["song_id"], "title")
    assert sorted(tuple(r) for r in again.collect()) == [("S1", "a"), ("S2", "c"), ("S3", "d")]
    writes = spark.createDataFrame([(1970, "x", 1), (1970, "y", 3), (1970, "z", 2)], "year int, album string, w int")
    assert [tuple(r) for r in upsert_last_write(None, writes, ["year"], "w").collect()] == [(1970, "y", 3)]


def test_cube_grouping_sets_and_union_agree(spark):
    # Made-up amounts for the test; the expected totals are added up here.
    amounts = {(m, c): Decimal(100 * m + k) / 8 for m in range(1, 6) for k, c in enumerate(("Norway", "Peru"))}
    df = spark.createDataFrame([(m, c, v.quantize(Decimal("0.01"))) for (m, c), v in amounts.items()],
                               "month int, country string, amount decimal(18,2)")
    expected = {}
    for r in df.collect():
        for key in ((r.month, r.country), (r.month, None), (None, r.country), (None, None)):
            expected[key] = expected.get(key, 0) + r.amount
    c = {(r.month, r.country): r.revenue for r in cube(df, ["month", "country"], "amount").collect()}
    assert c == expected
    levels = {(): "total", ("month",): "month", ("country",): "country", ("month", "country"): "month_country"}
    g = grouping_sets(df, ["month", "country"], list(levels), "amount", level_names=levels).collect()
    assert {(r.month, r.country): r.revenue for r in g} == c
    u = union_levels(df, list(levels), "amount").collect()
    assert {(r.month, r.country): r.revenue for r in u} == c
    empty = df.limit(0)
    assert cube(empty, ["month", "country"], "amount").count() == 0
    assert union_levels(empty, list(levels), "amount").count() == 0


def test_time_functions(spark):
    row = spark.range(1).select(
        epoch_to_timestamp(F.lit(1541106106796)).alias("ms"),
        date_key(F.lit(dt.date(2018, 11, 4))).alias("key"),
        hash_key(F.lit(139), seconds_text(epoch_to_timestamp(F.lit(1541106106796), "s"))).alias("md5"),
        *[c.alias(f"sun_{n}") for n, c in date_parts(F.lit(dt.datetime(2018, 11, 4, 12)), "monday0").items()],
        date_parts(F.lit(dt.datetime(2018, 12, 31)), "sunday0")["week"].alias("week_dec31"),
    ).collect()[0]
    assert row.ms == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row.key == 20181104
    assert row.md5 == "e30eb65b5ce5534fed9764a7996916ec"
    assert row.sun_weekday == 6 and row.week_dec31 == 1


def test_truncate_utf8_never_splits_a_character(spark):
    words = ["a" * 300, "é" * 200, "a" + "€" * 100, "x" * 255 + "€", "short", "", None]
    got = spark.createDataFrame([(w,) for w in words], "s string").select(truncate_utf8("s", 256).alias("t")).collect()
    for w, r in zip(words, got):
        if w is None:
            assert r.t is None
            continue
        expected = w.encode()[:256].decode("utf-8", errors="ignore")
        assert r.t == expected and len(r.t.encode()) <= 256


def test_tokens_and_access_log_odd_lines(spark):
    # Made-up access log lines for the test: valid, missing protocol, size '-', cut short, leading tab.
    lines = ['h1 - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10',
             'h2 - - [01/Jul/1995:00:00:02 +0000] "GET /b" 304 -',
             'h3 - - [01/Jul/1995:00:00:03 -0400] "GET /c HTTP/1.0" 200',
             '\th4 - - [01/Jul/1995:00:00:04 -0400] "GET /d HTTP/1.0 200 9',
             '', 'a  b']
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    parsed = {r.value: r for r in parse_access_log(df).collect()}
    ok = parsed[lines[0]]
    assert (ok.host, ok.endpoint, ok.protocol, ok.response_code, ok.content_size) == ("h1", "/a", "HTTP/1.0", 200, 10)
    assert ok.event_time == dt.datetime(1995, 7, 1, 4, 0, 1)
    assert (parsed[lines[1]].protocol, parsed[lines[1]].content_size) == ("", 0)
    for bad in lines[2:]:
        assert parsed[bad].host is None and parsed[bad].content_size is None
    tokens = {r.value: r.tokens for r in df.select("value", tokenize("value").alias("tokens")).collect()}
    assert tokens[""] == [""] and tokens["a  b"] == ["a", "", "b"]


def test_changes_in_order_across_day_buckets(spark):
    from cadence.operators.windows import changes_in_order

    day = 86_400_000
    rows = [("1", 5, "free"), ("1", 6, "free"), ("1", day + 1, "paid"), ("1", 3 * day, "paid"),
            ("1", 3 * day + 5, "free"), ("2", 2 * day, "paid"), ("2", 4 * day, "free"), ("3", 1, "free")]
    df = spark.createDataFrame(rows, "u string, ts long, level string")
    got = sorted((r.u, r.ts, r.previous, r.level, r.rows_before)
                 for r in changes_in_order(df, "u", ["ts"], "level").collect())
    expected = []
    for user in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == user)
        for i in range(1, len(mine)):
            if mine[i][2] != mine[i - 1][2]:
                expected.append((user, mine[i][1], mine[i - 1][2], mine[i][2], i))
    assert got == sorted(expected)


def test_rounded_mean_is_exact_for_large_groups(spark):
    from cadence.operators.olap import rounded_mean

    # 0.01 once and 0.00 many times: the mean sits just below or exactly at half a cent.
    rows = [(1, Decimal("0.01"))] + [(1, Decimal("0.00"))] * 1_999 + [(2, Decimal("-1.00")), (2, Decimal("-1.01"))] \
        + [(3, None)]
    df = spark.createDataFrame(rows, "g int, d decimal(16,2)")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("d", 2, "decimal(20,2)").alias("m")).collect()}
    assert got == {1: Decimal("0.00"), 2: Decimal("-1.01"), 3: None}


def test_scale_settings_size_partitions_from_input():
    from cadence.session import scale_settings

    big = scale_settings(100 * 2**40, 8_000)  # 100 TiB on 8,000 cores
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    small = scale_settings(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == 512 << 20
