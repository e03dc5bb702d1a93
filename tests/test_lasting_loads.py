"""Loads that go on after a stop: incremental files, songs that arrive late, erasure; and songs played together."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cadence.plans import music, trip_times
from cadence.sources.incremental import LoadedFiles
from cadence.tables import SONG_CATALOG_SCHEMA, read_table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class Stopped(Exception):
    """Raised by the tests in place of a job that dies."""


def test_files_load_once_even_after_a_stop(spark, tmp_path, monkeypatch):
    folder = tmp_path / "in" / "a {1}" / "b"
    folder.mkdir(parents=True)
    songs = [{"song_id": f"S{i}", "title": "Ünï code \"x\"\n", "Title": "other key", "year": i, "duration": i / 7} for i in range(6)]
    write = lambda name, part: (folder / name).write_text("\n".join(map(json.dumps, part)))
    write("one[1].json", songs[:2]), write("two.json", songs[2:4]), write("notes.txt", songs)
    loaded = LoadedFiles(spark, str(tmp_path / "in"), str(tmp_path / "table"), SONG_CATALOG_SCHEMA)
    assert loaded.rows().count() == 0
    assert loaded.load_new() == 2 and loaded.load_new() == 0
    write("three.json", songs[4:])

    def stop(*_):
        raise Stopped
    with monkeypatch.context() as stopped:
        stopped.setattr(loaded.commits, "commit", stop)
        with pytest.raises(Stopped):
            loaded.load_new()
    again = LoadedFiles(spark, str(tmp_path / "in"), str(tmp_path / "table"), SONG_CATALOG_SCHEMA)
    assert again.rows().count() == 4
    assert again.load_new() == 1 and again.load_new() == 0
    assert rows(again.rows().select("song_id", "title", "year", "duration", "artist_id")) == sorted(
        ((s["song_id"], s["title"], s["year"], s["duration"], None) for s in songs), key=repr)
    sizes = {os.path.basename(r.path): r.length for r in again.files().collect()}
    assert sizes == {n: (folder / n).stat().st_size for n in ("one[1].json", "two.json", "three.json")}


@pytest.mark.parametrize("share", [2, 5])
def test_late_songs_give_the_facts_of_the_whole_catalog(spark, tmp_path, share):
    root = data_dir("odd")
    log, catalog = read_table(spark, root, "event_log"), read_table(spark, root, "song_catalog")
    late = F.crc32(F.concat_ws("|", *catalog.columns).cast("binary")) % share == 0
    september = F.col("ts") < 1_790_812_800_000
    star = music.upsert_pipeline(spark, [log.filter(september), log.filter(~september), log.limit(0)], [catalog.filter(~late)], str(tmp_path / "late"))
    assert star.tables.last_key("songplays_part") == star.facts().count()
    before = star.facts().drop("song_id", "artist_id")
    star.load_catalog_batch(catalog.filter(late))
    assert star.rematch_facts(catalog.filter(late)) > 0
    parts = star.tables.paths("songplays_part")
    assert star.rematch_facts() == 0 and star.tables.paths("songplays_part") == parts
    whole = music.upsert_pipeline(spark, [log], [catalog], str(tmp_path / "whole"))
    assert rows(star.facts().drop("songplay_id")) == rows(whole.facts().drop("songplay_id"))
    assert rows(star.facts().drop("song_id", "artist_id")) == rows(before)


def test_only_parts_with_a_corrected_play_are_replaced(spark, tmp_path):
    log = read_table(spark, data_dir("odd"), "event_log").filter("page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL")
    one = log.orderBy("ts").first()
    same = (F.col("song") == one.song) & (F.col("artist") == one.artist)
    star = music.upsert_pipeline(spark, [log.filter(same), log.filter(~same)], [], str(tmp_path))
    before = star.tables.paths("songplays_part")
    song = spark.createDataFrame([("SO1", 1, "AR1", None, None, None, one.artist, one.song, one.length, 0)], SONG_CATALOG_SCHEMA)
    star.load_catalog_batch(song)
    assert star.rematch_facts(song) == 1
    assert len(set(before) & set(star.tables.paths("songplays_part"))) == 1
    assert star.facts().filter("song_id = 'SO1'").count() > 0


def test_listener_erasure_on_both_tables(spark):
    root = data_dir("odd")
    assert_same(music.listener_erasure(spark, root), duck(root), music.LISTENER_ERASURE_SQL)


def test_percentiles_from_stored_summaries_stay_within_a_hundredth(spark):
    trips = read_table(spark, data_dir("sf0.01"), "bike_trips").select("from_station_id", "start_time", "tripduration").toPandas()
    trips["month"] = trips.start_time.dt.date.map(lambda d: d.replace(day=1))
    got = trip_times.trip_duration_percentiles(spark, data_dir("sf0.01")).collect()
    assert sum(r.trips for r in got if r.month) == sum(r.trips for r in got if not r.month) == len(trips)
    for r in got:
        own = trips[(trips.from_station_id == r.from_station_id) & ((trips.month == r.month) | (r.month is None))].tripduration
        assert r.trips == len(own) and r.p50 <= r.p90 <= r.p99
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (own <= value).sum() >= (p - 0.01) * len(own) and (own < value).sum() <= (p + 0.01) * len(own)
