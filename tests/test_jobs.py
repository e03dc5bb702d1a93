"""Jobs end to end: properties of queries whose values are partly open, batch and restart equivalence, round
trips through CSV, gzip, zip and partitioned folders, and quality gates."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from cadence.operators.quality import DataQualityError
from cadence.plans import clickstream, music, query_tables, records
from cadence.sources.archives import read_zipped_json
from cadence.streaming.refresh import refresh_star
from cadence.tables import SONG_CATALOG_SCHEMA, read_table
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_version_dimensions_take_one_source_row(spark, folder):
    root = data_dir(folder)
    catalog = read_table(spark, root, "song_catalog")
    songs = music.dim_songs_first(spark, root)
    assert songs.count() == catalog.select("song_id").distinct().count()
    src_songs = catalog.select("song_id", F.struct("title", "artist_id", "year", "duration").alias("v"))
    got_songs = songs.select("song_id", F.struct("title", "artist_id", "year", "duration").alias("v"))
    assert got_songs.join(src_songs, [got_songs.song_id == src_songs.song_id, got_songs.v.eqNullSafe(src_songs.v)],
                          "left_anti").count() == 0  # every row's values come together from one source row
    artists = music.dim_artists_first(spark, root)
    assert artists.count() == catalog.select("artist_id").distinct().count()
    src = catalog.select("artist_id", F.struct("artist_name", "artist_location", "artist_latitude",
                                                "artist_longitude").alias("v"))
    got = artists.select("artist_id", F.struct("name", "location", "latitude", "longitude").alias("v"))
    assert got.join(src, [got.artist_id == src.artist_id, got.v.eqNullSafe(src.v)], "left_anti").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_write_tables(spark, folder):
    root = data_dir(folder)
    lib = read_table(spark, root, "album_library")
    latest = lib.groupBy("year", "artist_name", "album_name").agg(F.max("written_at").alias("written_at"))
    winners = lib.join(latest, ["year", "artist_name", "album_name", "written_at"]).select(
        "year", "artist_name", "album_name", F.col("city"))
    by_album = records.album_latest_by_album(spark, root)
    assert by_album.count() == latest.count()
    assert by_album.join(winners, [by_album[c].eqNullSafe(winners[c]) for c in winners.columns],
                         "left_anti").count() == 0
    by_artist = records.albums_by_artist_table(spark, root)
    assert rows(by_artist.select(*by_album.columns)) == rows(by_album)
    by_year = records.album_latest_by_year(spark, root)
    assert by_year.count() == lib.select("year").distinct().count()
    lookup = records.albums_of_year_lookup(spark, root).orderBy("pos").collect()
    assert [r.pos for r in lookup] == list(range(1, len(lookup) + 1))
    assert [(r.artist_name, r.album_name) for r in lookup] == sorted((r.artist_name, r.album_name) for r in lookup)
    assert len(lookup) == by_album.filter(F.col("year") == 2020).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_first_tables_have_one_row_per_key(spark, folder):
    root = data_dir(folder)
    plays = read_table(spark, root, "event_log").filter("artist IS NOT NULL AND artist <> ''")
    for fn, keys, source in (
            (query_tables.session_item_table, ["session_id", "item_in_session"],
             plays.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                          "artist", "song", "length")),
            (query_tables.user_session_playlist, ["user_id", "session_id", "item_in_session"],
             plays.select(F.col("userId").try_cast("bigint").alias("user_id"), F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item_in_session"), "artist", "song",
                          F.concat("firstName", F.lit(" "), "lastName").alias("user_name"))),
            (query_tables.song_listeners, ["song", "session_id", "item_in_session"],
             plays.filter("song IS NOT NULL").select(
                 "song", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                 F.concat("firstName", F.lit(" "), "lastName").alias("user_name")))):
        table = fn(spark, root)
        assert table.count() == source.select(*keys).distinct().count(), fn.__name__
        assert table.count() == table.select(*keys).distinct().count(), fn.__name__
        whole = F.struct(*table.columns)
        got = table.select(whole.alias("r"))
        src = source.select(whole.alias("s"))
        assert got.join(src, got.r.eqNullSafe(src.s), "left_anti").count() == 0, fn.__name__


def test_cashier_ids_are_dense_and_rejoin(spark):
    root = data_dir("odd")
    cashiers = records.cashiers_third_normal_form(spark, root).collect()
    names = {r.cashier_name for r in read_table(spark, root, "album_orders").select("cashier_name").collect()}
    assert sorted(r.cashier_id for r in cashiers) == list(range(1, len(names) + 1))
    assert {r.cashier_name for r in cashiers} == names


def test_daily_listeners_within_five_percent(spark):
    root = data_dir("sf0.01")
    approx = {r.day: r.listeners for r in clickstream.daily_listeners_approx(spark, root).collect()}
    log = read_table(spark, root, "event_log").filter("page = 'NextSong' AND userId <> ''")
    exact = {r.day: r.n for r in log.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
             .agg(F.count_distinct("userId").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_warehouse_fact_ids_unique_and_rows_fan_out(spark):
    root = data_dir("odd")
    fact = music.warehouse_star_load(spark, root)
    n = fact.count()
    assert fact.select("songplay_id").distinct().count() == n
    log = read_table(spark, root, "event_log").filter("page = 'NextSong' AND userId <> ''")
    cat = read_table(spark, root, "song_catalog")
    assert n == log.join(cat, (log.song == cat.title) & (log.artist == cat.artist_name)).count()


def test_upsert_merge_does_not_depend_on_batches(spark):
    root = data_dir("odd")
    log = read_table(spark, root, "event_log")
    catalog = read_table(spark, root, "song_catalog")
    one = music.upsert_pipeline(spark, [log], [catalog], tempfile.mkdtemp(prefix="one-"))
    late_first = [log.filter(F.col("sessionId") % 2 == 1), log.filter(F.col("sessionId") % 2 == 0)]
    catalog_parts = [catalog.filter("year > 0"), catalog.filter("year <= 0 OR year IS NULL")]
    two = music.upsert_pipeline(spark, late_first, catalog_parts, tempfile.mkdtemp(prefix="two-"))
    cols = [c for c in music.UPSERT_FACT_COLS if c != "songplay_id"]
    f1, f2 = one.facts(), two.facts()
    assert rows(f1.select(*cols)) == rows(f2.select(*cols))
    assert sorted(r.songplay_id for r in f1.collect()) == list(range(1, f1.count() + 1))
    assert sorted(r.songplay_id for r in f2.collect()) == list(range(1, f2.count() + 1))
    a, b = one.table("users"), two.table("users")
    assert rows(a) == rows(b.select(*a.columns))
    assert rows(one.time_table()) == rows(two.time_table())
    assert two.time_table().count() == two.time_table().select("start_time").distinct().count()


def test_song_groups_follow_chains_of_shared_names(spark):
    root = data_dir("odd")
    catalog = read_table(spark, root, "song_catalog").select("song_id", "title", "artist_name").collect()
    group, names = {r.song_id: {r.song_id} for r in catalog}, {}
    for r in catalog:
        if r.title is not None and r.artist_name is not None:
            first = names.setdefault((r.title, r.artist_name), r.song_id)
            if group[first] is not group[r.song_id]:
                group[first] |= group[r.song_id]
                for member in group[r.song_id]:
                    group[member] = group[first]
    got = {r.song_id: (r.group_id, r.group_size) for r in music.catalog_song_groups(spark, root).collect()}
    assert got == {song: (min(members), len(members)) for song, members in group.items()}


def test_stream_gives_the_same_star_for_any_batches_and_restarts(spark):
    root = data_dir("odd")
    log = read_table(spark, root, "event_log").withColumn("_arrival", F.monotonically_increasing_id())
    catalog = read_table(spark, root, "song_catalog")
    work = tempfile.mkdtemp(prefix="stream-")
    staged, incoming = f"{work}/staged", f"{work}/incoming"
    (log.repartitionByRange(4, "_arrival").sortWithinPartitions("_arrival").drop("_arrival")
     .write.json(staged))
    parts = sorted(p for p in os.listdir(staged) if p.startswith("part-"))
    os.makedirs(incoming)
    for half in (parts[:2], parts[2:]):  # the stream stops after half the files, and goes on with one file a batch
        for p in half:
            os.link(f"{staged}/{p}", f"{incoming}/{p}")
        cut = refresh_star(spark, incoming, catalog, f"{work}/star", f"{work}/ckpt", max_bytes_per_trigger=1)
    whole = refresh_star(spark, staged, catalog, f"{work}/star2", f"{work}/ckpt2")
    assert len(os.listdir(f"{work}/star/facts")) == 4 and len(os.listdir(f"{work}/star2/facts")) == 1
    assert rows(cut) == rows(whole)
    plays = log.filter("page = 'NextSong'")
    assert cut.count() == plays.select("sessionId", "itemInSession", "ts").distinct().count()
    one, many = (music.UpsertStar(spark, f"{work}/{name}/star") for name in ("star2", "star"))
    for table in ("users", "songs", "artists"):
        assert rows(one.table(table)) == rows(many.table(table).select(*one.table(table).columns))
    assert rows(one.time_table()) == rows(many.time_table())


def test_warehouse_load_run_twice_appends_with_dense_ids(spark):
    log, catalog = (read_table(spark, data_dir("sf0.001"), t) for t in ("event_log", "song_catalog"))
    out = tempfile.mkdtemp(prefix="warehouse-")
    first = music.warehouse_pipeline(spark, log, catalog, "cadence_twice", out).count()
    fact = music.warehouse_pipeline(spark, log.limit(0), catalog.limit(0), "cadence_twice", out, reset=False)
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(1, 2 * first + 1))


def test_event_staging_cleans_text(spark):
    staged = clickstream.event_log_stage_clean(spark, data_dir("odd"))
    text = ["artist", "auth", "firstname", "gender", "lastname", "level", "location", "method", "page", "song",
            "useragent"]
    bad = staged.filter(" OR ".join(f"(octet_length({c}) > 256 OR trim({c}) = '')" for c in text))
    assert bad.count() == 0
    assert staged.count() == read_table(spark, data_dir("odd"), "event_log").count()


def test_csv_round_trip_keeps_nulls_empty_strings_quotes_and_spaces(spark):
    # Made-up play rows for the test, with quotes, commas, empty strings, NULLs and trailing spaces.
    rows_in = [("A, \"quoted\"", "Ann", "F", 0, "", 1.5, "free", None, 10, "Song ", ""),
               ("Ünïcode", None, None, 3, "Lee", None, "paid", "Town, ST", 11, "x", "7")]
    df = spark.createDataFrame(rows_in, "artist string, firstName string, gender string, itemInSession int, "
                                        "lastName string, length double, level string, location string, "
                                        "sessionId long, song string, userId string")
    back = query_tables.consolidate_plays_csv(df, tempfile.mkdtemp(prefix="csv-"))
    expected = [tuple(None if v is None else str(v) for v in r) for r in rows_in]
    assert rows(back) == sorted(expected, key=repr)


def test_zip_archives_skip_system_files(spark):
    # Made-up song records for the test, packed with '.DS_Store' entries and nested folders.
    records_in = [{"song_id": "S1", "num_songs": 1, "artist_id": "A1", "artist_latitude": None,
                   "artist_longitude": None, "artist_location": "", "artist_name": "Zoë", "title": "T, \"q\"",
                   "duration": 1.25, "year": 0},
                  {"song_id": "S2", "num_songs": 1, "artist_id": "A2", "artist_latitude": 1.5,
                   "artist_longitude": -2.5, "artist_location": None, "artist_name": "B", "title": None,
                   "duration": None, "year": 2001}]
    work = tempfile.mkdtemp(prefix="zips-")
    for i, rec in enumerate(records_in):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr(".DS_Store", b"\x00junk")
            zf.writestr(f"a/b/{i}/.DS_Store", b"\x00junk")
            zf.writestr(f"a/b/{i}/song.json", json.dumps(rec, ensure_ascii=False))
        with open(f"{work}/part{i}.zip", "wb") as fh:
            fh.write(buf.getvalue())
    got = read_zipped_json(spark, work, SONG_CATALOG_SCHEMA)
    expected = spark.createDataFrame([tuple(r[f.name] for f in SONG_CATALOG_SCHEMA.fields) for r in records_in],
                                     SONG_CATALOG_SCHEMA)
    assert rows(got) == rows(expected)


def test_reload_fails_on_an_empty_star_table(spark):
    root = data_dir("sf0.001")
    log = read_table(spark, root, "event_log")
    empty_catalog = read_table(spark, root, "song_catalog").limit(0)
    fact, report = music.reload_pipeline(spark, log, empty_catalog, "cadence_empty_check",
                                         tempfile.mkdtemp(prefix="reload-"))
    counts = {r.table_name: r.row_count for r in report.collect()}
    assert counts["songs"] == 0 and counts["songplays"] > 0
    from cadence.operators.quality import raise_on_failure
    with pytest.raises(DataQualityError):
        raise_on_failure(report)


def test_reload_and_lake_reruns_leave_the_same_tables(spark):
    root = data_dir("odd")
    log = read_table(spark, root, "event_log")
    catalog = read_table(spark, root, "song_catalog")
    location = tempfile.mkdtemp(prefix="rerun-")
    first_fact, _ = music.reload_pipeline(spark, log, catalog, "cadence_rerun_check", location)
    first = {t: rows(spark.table(f"cadence_rerun_check.{t}")) for t in music.STAR_TABLES}
    music.reload_pipeline(spark, log, catalog, "cadence_rerun_check", location)
    assert {t: rows(spark.table(f"cadence_rerun_check.{t}")) for t in music.STAR_TABLES} == first
    out = tempfile.mkdtemp(prefix="lake-rerun-")
    paths = music.lake_pipeline(spark, log, catalog, out)
    before = {name: rows(spark.read.parquet(p)) for name, p in paths.items()}
    music.lake_pipeline(spark, log, catalog, out)
    assert {name: rows(spark.read.parquet(p)) for name, p in paths.items()} == before


def test_versioned_tables_survive_an_uncommitted_version(spark):
    from cadence.sinks.versioned import VersionedTables

    root = tempfile.mkdtemp(prefix="versions-")
    tables = VersionedTables(spark, root)
    tables.commit("t", spark.range(3))
    # A writer that died after writing its data but before its manifest row: its folder exists, unreferenced.
    spark.range(100).write.parquet(f"{root}/t/v000002-orphan")
    again = VersionedTables(spark, root)
    assert again.version("t") == 1 and again.current("t").count() == 3
    again.commit("t", spark.range(5))
    reader = VersionedTables(spark, root)
    assert reader.version("t") == 2 and reader.current("t").count() == 5 and len(reader.paths("t")) == 2


def test_log_batch_before_any_catalog_keeps_plays_unmatched(spark):
    log = read_table(spark, data_dir("sf0.001"), "event_log")
    star = music.upsert_pipeline(spark, [log], [], tempfile.mkdtemp(prefix="no-catalog-"))
    facts = star.facts()
    assert facts.count() == log.filter("page = 'NextSong'").count()
    assert facts.filter("song_id IS NOT NULL").count() == 0


def test_stream_without_files_gives_the_typed_empty_fact(spark):
    work = tempfile.mkdtemp(prefix="empty-stream-")
    os.makedirs(f"{work}/incoming")
    catalog = read_table(spark, data_dir("sf0.001"), "song_catalog")
    facts = refresh_star(spark, f"{work}/incoming", catalog, f"{work}/star", f"{work}/ckpt")
    assert facts.count() == 0
    assert dict(facts.dtypes)["start_time"] == "timestamp" and dict(facts.dtypes)["user_id"] == "bigint"
