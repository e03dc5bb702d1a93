"""The music-streaming star: songplays fact plus users, songs, artists and time dimensions.

The same five tables are built under four presets that differ in de-duplication, play-to-song matching, keys,
time precision, weekday numbering and re-run behaviour:

============  ===================================  =======================  =======================================
preset        play-to-song match                   unmatched plays          dimensions
============  ===================================  =======================  =======================================
``upsert``    title, artist, duration; smallest    kept, NULL ids           one row per key; users: first names,
              song_id of several                                            last level
``warehouse`` title, artist; fans out              dropped                  distinct rows; time over all events
``lake``      title, artist after removing exact   dropped                  projections; time per play, seconds
              repeated rows; fans out
``reload``    title, artist, duration rounded to   kept, NULL ids           distinct rows; time from the fact
              whole seconds; fans out
============  ===================================  =======================  =======================================

Matching joins pre-aggregate or pre-reduce the catalog side (one lookup row per match key) and leave the join
strategy to adaptive execution; a play key holding a large share of the log is split by skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.time import date_parts, epoch_to_timestamp, hash_key, seconds_text
from cadence.functions.text import to_number
from cadence.operators.cleaning import dedupe_rows, plays
from cadence.operators.components import connected_components
from cadence.operators.keys import assign_surrogate_keys
from cadence.operators.quality import check_has_rows, check_primary_key, raise_on_failure
from cadence.session import ensure_utc, run_concurrently, scratch_path
from cadence.sinks.erasure import erase_rows
from cadence.sinks.merge import first_per_key, insert_ignore, upsert_columns
from cadence.sinks.tables import (append_rows, ensure_database, read_partitioned, reload_table, reset_schema,
                                  write_partitioned)
from cadence.sinks.versioned import VersionedTables
from cadence.tables import EVENT_LOG_SCHEMA, SONG_CATALOG_SCHEMA, read_table

PRESETS = ("upsert", "warehouse", "lake", "reload")

# Event order that defines "first" and "last" for a user: time, then session, then item within the session.
PLAY_ORDER = ("ts", "sessionId", "itemInSession")

SONG_COLS = ("song_id", "title", "artist_id", "year", "duration")
FACT_COLS = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent")

SONGPLAY_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampType()), T.StructField("user_id", T.LongType()),
    T.StructField("level", T.StringType()), T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()), T.StructField("session_id", T.LongType()),
    T.StructField("location", T.StringType()), T.StructField("user_agent", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
])
LAKE_USERS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType())] + [
    T.StructField(c, T.StringType()) for c in ("first_name", "last_name", "gender", "level")])
LAKE_SONGS_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()), T.StructField("year", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
])
TIME_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("start_time", T.TimestampType()), ("hour", T.IntegerType()), ("day", T.IntegerType()),
    ("week", T.IntegerType()), ("month", T.IntegerType()), ("year", T.IntegerType()),
    ("weekday", T.IntegerType())]])


def load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_log")


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def _check_preset(preset: str) -> None:
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")


def signed_in(log: DataFrame) -> DataFrame:
    """Rows with a usable user id (not NULL, not the empty string of signed-out visitors)."""
    return log.filter(F.col("userId").isNotNull() & (F.col("userId") != ""))


# ---------------------------------------------------------------------------------------------- dimensions

def dim_songs(catalog: DataFrame, preset: str = "upsert") -> DataFrame:
    """song_id, title, artist_id, year, duration.

    ``upsert``: one row per song_id, all values from one catalog row (the smallest version, so the choice is
    reproducible); ``warehouse`` / ``reload``: distinct rows; ``lake``: the plain projection.
    """
    _check_preset(preset)
    songs = catalog.select(*SONG_COLS)
    if preset == "upsert":
        return first_per_key(songs, ["song_id"], F.struct(*SONG_COLS[1:])).select(*SONG_COLS)
    if preset in ("warehouse", "reload"):
        return songs.distinct()
    return songs


def _artist_projection(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def dim_artists(catalog: DataFrame, preset: str = "upsert") -> DataFrame:
    """artist_id, name, location, latitude, longitude; ``upsert`` keeps the four values of one catalog row."""
    _check_preset(preset)
    artists = _artist_projection(catalog)
    if preset == "upsert":
        return first_per_key(artists, ["artist_id"], F.struct("name", "location", "latitude", "longitude"))
    if preset in ("warehouse", "reload"):
        return artists.distinct()
    return artists


def _user_projection(log: DataFrame) -> DataFrame:
    return log.select(to_number("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level")


def dim_users(log: DataFrame, preset: str = "upsert") -> DataFrame:
    """user_id, first_name, last_name, gender, level.

    ``upsert``: plays only, one row per user: names and gender of the first play, level of the last play in
    (ts, sessionId, itemInSession) order. ``warehouse``: distinct rows over every page. ``reload``: distinct rows
    over plays. ``lake``: one row per play.
    """
    _check_preset(preset)
    if preset == "warehouse":
        return _user_projection(signed_in(log)).distinct()
    user_plays = signed_in(plays(log))
    if preset == "reload":
        return _user_projection(user_plays).distinct()
    if preset == "lake":
        return _user_projection(user_plays)
    order = F.struct(*PLAY_ORDER)
    return (user_plays.groupBy(to_number("userId").alias("user_id")).agg(
        F.min_by(F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                          "gender"), order).alias("_first"),
        F.max_by(F.col("level"), order).alias("level"))
        .select("user_id", "_first.first_name", "_first.last_name", "_first.gender", "level"))


def time_rows(start_time: Column | str, df: DataFrame, weekday_style: str) -> DataFrame:
    """start_time and its parts for every row of ``df``."""
    st = F.col(start_time) if isinstance(start_time, str) else start_time
    base = df.select(st.alias("start_time"))
    return base.select("start_time", *[c.alias(n) for n, c in date_parts("start_time", weekday_style).items()])


def dim_time(log: DataFrame, preset: str = "upsert", fact: DataFrame | None = None) -> DataFrame:
    """start_time, hour, day, week (ISO), month, year, weekday.

    ``upsert``: distinct play times in ms, Monday = 0. ``warehouse``: distinct times of all events in ms,
    Sunday = 0. ``lake``: one row per play (repeats kept) in whole seconds, Sunday = 1. ``reload``: distinct
    start times of the fact, Sunday = 0.
    """
    _check_preset(preset)
    if preset == "upsert":
        return time_rows(epoch_to_timestamp("ts"), plays(log).select("ts").distinct(), "monday0")
    if preset == "warehouse":
        return time_rows(epoch_to_timestamp("ts"), log.select("ts").distinct(), "sunday0")
    if preset == "lake":
        return time_rows(epoch_to_timestamp("ts", "s"), plays(log), "sunday1")
    src = fact if fact is not None else songplays_left(plays(log), None)
    return time_rows("start_time", src.select("start_time").distinct(), "sunday0")


# ---------------------------------------------------------------------------------------------- fact matching

def _fact_columns(play_cols: DataFrame, start_time: Column) -> list[Column]:
    return [start_time.alias("start_time"), to_number("userId").alias("user_id"), F.col("level"),
            F.col("song_id"), F.col("artist_id"), F.col("sessionId").alias("session_id"),
            F.col("location"), F.col("userAgent").alias("user_agent")]


def songplays_inner(play_rows: DataFrame, catalog: DataFrame, precision: str = "ms") -> DataFrame:
    """Plays joined to every catalog row with the same title and artist name (exact); unmatched plays dropped."""
    cat = catalog.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), "song_id",
                         "artist_id")
    joined = play_rows.join(cat, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist")))
    return joined.select(*_fact_columns(joined, epoch_to_timestamp("ts", precision)))


def round_seconds(c) -> Column:
    """A duration rounded to whole seconds, halves away from zero."""
    return F.round(F.col(c) if isinstance(c, str) else c, 0)


def songplays_left(play_rows: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Plays left-joined to catalog rows on title, artist name and duration rounded to whole seconds.

    Several matches fan out; unmatched plays keep NULL ids. songplay_id is the md5 of the session id followed by
    the start second, so it repeats for plays in one session and second.
    """
    if catalog is None:
        joined = play_rows.withColumn("song_id", F.lit(None).cast("string")).withColumn(
            "artist_id", F.lit(None).cast("string"))
    else:
        cat = catalog.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                             round_seconds("duration").alias("_secs"), "song_id", "artist_id")
        joined = play_rows.join(cat, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
                                & (round_seconds("length") == F.col("_secs")), "left")
    start = epoch_to_timestamp("ts", "s")
    return joined.select(hash_key(F.col("sessionId"), seconds_text(start)).alias("songplay_id"),
                         *_fact_columns(joined, start))


def song_lookup(catalog: DataFrame) -> DataFrame:
    """One row per (title, artist name, duration): the smallest song_id with that song's artist_id."""
    return (catalog.groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                            F.col("duration").alias("_duration"))
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_song"))
            .select("_title", "_artist", "_duration", "_song.song_id", "_song.artist_id"))


def songplays_lookup(play_rows: DataFrame, lookup: DataFrame, precision: str = "ms", keep=()) -> DataFrame:
    """Each play matched to at most one song: exact title, artist name and duration; NULL ids when unmatched.

    ``keep`` names columns of the plays that stay beside the fact's own.
    """
    joined = play_rows.join(lookup, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
                            & (F.col("length") == F.col("_duration")), "left")
    return joined.select(*_fact_columns(joined, epoch_to_timestamp("ts", precision)), *PLAY_ORDER, *keep)


def match_counts(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """plays, matched and unmatched under the exact title, artist and duration match.

    Plays are first counted per match key (partial aggregation absorbs hot songs), so the join moves one row per
    distinct key; each play counts once however many songs it matches.
    """
    per_key = play_rows.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("_n"))
    keys = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                          F.col("duration").alias("length")).distinct().withColumn("_hit", F.lit(True))
    joined = per_key.join(keys, ["song", "artist", "length"], "left")
    return joined.agg(F.sum("_n").cast("bigint").alias("plays"),
                      F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched")
                      ).select(F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"), "matched").withColumn(
        "unmatched", (F.col("plays") - F.col("matched")).cast("bigint"))


# ---------------------------------------------------------------------------------------------- lake job

LAKE_PLAY_COLS = ("userId", "firstName", "lastName", "gender", "level", "page", "song", "artist", "location", "userAgent",
                  *PLAY_ORDER)


def lake_pipeline(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str) -> dict[str, str]:
    """Stage, drop exact repeats, build the five tables and write them as (partitioned) Parquet under ``out``.

    songs by (year, artist_id); time and songplays by (year, month); users and artists unpartitioned. Every
    write overwrites, so a re-run gives the same folders. The inputs without repeats are staged once in the shared
    folder, with the columns that the tables use, and emptied afterwards, as they name listeners. Tables are written as
    soon as their inputs are staged, side by side: the many small song folders while repeats are removed from the log.
    """
    ensure_utc(spark)
    staging = scratch_path(spark, "lake-staging")
    staged = {f"{staging}/plays": dedupe_rows(plays(log)).select(*LAKE_PLAY_COLS),
              f"{staging}/catalog": dedupe_rows(catalog).drop("num_songs")}
    paths = {name: f"{out}/{name}" for name in ("songs", "artists", "users", "time", "songplays")}

    def stage(name: str) -> DataFrame:
        df = staged[f"{staging}/{name}"]
        df.write.parquet(f"{staging}/{name}")
        return spark.read.schema(df.schema).parquet(f"{staging}/{name}")

    def write_log_tables() -> None:
        staged_plays = stage("plays")
        facts = songplays_inner(staged_plays, staged_songs, precision="s")
        facts = facts.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
        run_concurrently([
            lambda: dim_users(staged_plays, "lake").write.mode("overwrite").parquet(paths["users"]),
            lambda: write_partitioned(dim_time(staged_plays, "lake"), paths["time"], ["year", "month"]),
            lambda: write_partitioned(facts, paths["songplays"], ["year", "month"]),
        ])

    try:
        staged_songs = stage("catalog")
        run_concurrently([
            write_log_tables,
            lambda: write_partitioned(dim_songs(staged_songs, "lake").select(*LAKE_SONGS_SCHEMA.fieldNames()),
                                      paths["songs"], ["year", "artist_id"], many_small_folders=True),
            lambda: dim_artists(staged_songs, "lake").write.mode("overwrite").parquet(paths["artists"]),
        ])
    finally:
        for path, df in staged.items():
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
    return paths


def lake_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Lake job over the raw log and catalog; returns the songplays table read back from its folders."""
    log = spark.read.schema(EVENT_LOG_SCHEMA).parquet(f"{root}/event_log.parquet")
    catalog = spark.read.schema(SONG_CATALOG_SCHEMA).parquet(f"{root}/song_catalog.parquet")
    paths = lake_pipeline(spark, log, catalog, scratch_path(spark, "lake"))
    return read_partitioned(spark, paths["songplays"], SONGPLAY_SCHEMA)


def cancelled_listeners(log: DataFrame) -> DataFrame:
    """``user_id`` of everyone who confirmed the cancellation of their account."""
    return signed_in(log.filter("page = 'Cancellation Confirmation'")).select(to_number("userId").alias("user_id")).dropna().distinct()


def erase_listeners(spark: SparkSession, paths: dict[str, str], listeners: DataFrame, work: str) -> None:
    """Erase listeners from the lake tables that name them, songplays and users; see ``erase_rows`` for stopped runs."""
    run_concurrently([
        lambda: erase_rows(spark, paths["songplays"], SONGPLAY_SCHEMA, "user_id", listeners, f"{work}/songplays", ["year", "month"]),
        lambda: erase_rows(spark, paths["users"], LAKE_USERS_SCHEMA, "user_id", listeners, f"{work}/users"),
    ])


def listener_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Songplays of the lake job after the listeners who cancelled their account were erased from its tables."""
    log, out = load_log(spark, root), scratch_path(spark, "lake-erasure")
    paths = lake_pipeline(spark, log, load_catalog(spark, root), f"{out}/tables")
    erase_listeners(spark, paths, cancelled_listeners(log), f"{out}/erasure")
    return read_partitioned(spark, paths["songplays"], SONGPLAY_SCHEMA)


def lake_songs_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Songs of the lake job, written by (year, artist_id) and read back with the partition columns."""
    ensure_utc(spark)
    out = scratch_path(spark, "lake-songs")
    songs = dim_songs(dedupe_rows(load_catalog(spark, root)), "lake").select(*LAKE_SONGS_SCHEMA.fieldNames())
    write_partitioned(songs, out, ["year", "artist_id"], many_small_folders=True)
    return read_partitioned(spark, out, LAKE_SONGS_SCHEMA)


def lake_time_table(spark: SparkSession, root: str) -> DataFrame:
    """Lake time table (one row per play after removing exact repeats), written by year and month, read back."""
    ensure_utc(spark)
    out = scratch_path(spark, "lake-time")
    write_partitioned(dim_time(dedupe_rows(load_log(spark, root)), "lake"), out, ["year", "month"])
    return read_partitioned(spark, out, TIME_SCHEMA).select(*TIME_SCHEMA.fieldNames())


def top_artists_by_hour_level(spark: SparkSession, root: str) -> DataFrame:
    """Which artists are played most, per hour of day and subscription level, over the lake songplays.

    Plays are de-duplicated and counted per (hour, level, title, artist) before the catalog join, so the join
    moves one row per distinct key instead of one per play; summing those counts over the catalog rows each key
    matches gives exactly the fan-out counts of the row-level join. The largest count per (hour, level) is a
    small aggregate joined back on equality, keeping all ties.
    """
    ensure_utc(spark)
    keys = ["hour", "level", "song", "artist"]
    # Repeats are removed by a hash of the whole row, which spreads the plays of any one song evenly. The count per
    # key then only moves partial counts.
    log = dedupe_rows(plays(load_log(spark, root))).withColumn("hour", F.hour(epoch_to_timestamp("ts", "s")).cast("int"))
    catalog = dedupe_rows(load_catalog(spark, root))
    per_key = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    cat = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "artist_id")
    counts = (per_key.join(cat, ["song", "artist"])
              .groupBy("hour", "level", "artist_id").agg(F.sum("_n").cast("bigint").alias("plays")))
    best = counts.groupBy("hour", "level").agg(F.max("plays").alias("plays"))
    winners = counts.join(best, ["hour", "level", "plays"])
    names = catalog.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    return winners.join(names, "artist_id", "left").select("hour", "level", "artist_id", "artist_name", "plays")


# ---------------------------------------------------------------------------------------------- dimensions as queries

def catalog_song_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of song ids that plays cannot tell apart, each named by its smallest id, with the group's size.

    Ids are linked if they share a title and artist name on any of their rows, and links carry over. Each id is only
    linked to the smallest one of its title and artist, so a name with many ids gives no more links than it has rows.
    """
    catalog = load_catalog(spark, root).select("song_id", "title", "artist_name").distinct()
    smallest = catalog.dropna().groupBy("title", "artist_name").agg(F.min("song_id").alias("b"))
    links = catalog.join(smallest, ["title", "artist_name"]).select(F.col("song_id").alias("a"), "b")
    groups = connected_components(links).withColumnsRenamed({"node": "song_id", "component": "group_id"})
    grouped = catalog.select("song_id").distinct().join(groups, "song_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "song_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("song_id", "group_id", "group_size")


def dim_time_plays(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension over distinct play times in milliseconds, weekday counted from Monday as 0."""
    return dim_time(load_log(spark, root), "upsert")


def dim_time_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse time dimension over every event's time, weekday counted from Sunday as 0."""
    return dim_time(load_log(spark, root), "warehouse")


def dim_users_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension with unique ids: names and gender of the first play, level of the last."""
    return dim_users(load_log(spark, root), "upsert")


def dim_users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse users dimension: distinct user rows over all pages (one per level a user had)."""
    return dim_users(load_log(spark, root), "warehouse")


def dim_songs_first(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension: one row per song id, all values taken together from one catalog row."""
    return dim_songs(load_catalog(spark, root), "upsert")


def dim_songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse songs dimension: distinct song rows, keeping conflicting versions of one id."""
    return dim_songs(load_catalog(spark, root), "warehouse")


def dim_artists_first(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension: one row per artist id, its four attributes taken together from one catalog row."""
    return dim_artists(load_catalog(spark, root), "upsert")


def play_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Plays that found a catalog song and plays that did not, under the exact title, artist and duration match."""
    return match_counts(plays(load_log(spark, root)), load_catalog(spark, root))


def catalog_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """song_ids on two or more catalog rows (or NULL), with their row count and number of distinct versions."""
    catalog = load_catalog(spark, root)
    return check_primary_key(catalog, ["song_id"], distinct_cols=catalog.columns)


def user_level_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """user ids on two or more distinct warehouse user rows, with the number of distinct levels among them."""
    users = dim_users(load_log(spark, root), "warehouse")
    return (users.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("level").alias("levels"))
            .filter(F.col("rows") >= 2))


def user_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys 1..n for users in order of first activity (earliest ts, then user id), reproducible at scale."""
    ensure_utc(spark)
    firsts = (signed_in(load_log(spark, root)).groupBy(to_number("userId").alias("user_id"))
              .agg(F.min("ts").alias("_first_ms")))
    keyed = assign_surrogate_keys(firsts, ["_first_ms", "user_id"], key_col="user_key")
    return keyed.select("user_id", epoch_to_timestamp("_first_ms").alias("first_ts"), "user_key")


# ---------------------------------------------------------------------------------------------- warehouse job

# Typed tables of the warehouse namespace (column DDL). Staging mirrors the raw files.
WAREHOUSE_TABLES = {
    "staging_events": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EVENT_LOG_SCHEMA.fields),
    "staging_songs": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SONG_CATALOG_SCHEMA.fields),
    "songplays": "songplay_id BIGINT, start_time TIMESTAMP, user_id BIGINT, level STRING, song_id STRING, "
                 "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING",
    "users": "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING",
    "songs": "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE",
    "artists": "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
    "time": "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday INT",
}
STAR_TABLES = ("songplays", "users", "songs", "artists", "time")


def _max_id(spark: SparkSession, table: str, col: str) -> int:
    row = spark.table(table).agg(F.max(col)).collect()[0][0]
    return int(row) if row is not None else 0


def warehouse_pipeline(spark: SparkSession, log: DataFrame, catalog: DataFrame, db: str, location: str,
                       reset: bool = True) -> DataFrame:
    """Stage both sources unchanged, then INSERT the fact and the four dimensions, then check every table.

    Fact rows: signed-in plays joined to every staged catalog row with the same title and artist name (fan-out,
    repeated catalog rows included). songplay_id counts on from the current maximum, in no particular order. A re-run
    without ``reset`` appends. Returns the fact table.
    """
    ensure_utc(spark)
    if reset:
        reset_schema(spark, db, location, WAREHOUSE_TABLES)
    append_rows(log, f"{db}.staging_events")
    append_rows(catalog, f"{db}.staging_songs")
    events = spark.table(f"{db}.staging_events")
    songs = spark.table(f"{db}.staging_songs")
    facts = songplays_inner(signed_in(plays(events)), songs)
    start = _max_id(spark, f"{db}.songplays", "songplay_id") + 1
    append_rows(assign_surrogate_keys(facts, [], "songplay_id", start), f"{db}.songplays")
    append_rows(dim_users(events, "warehouse"), f"{db}.users")
    append_rows(dim_songs(songs, "warehouse"), f"{db}.songs")
    append_rows(dim_artists(songs, "warehouse"), f"{db}.artists")
    append_rows(dim_time(events, "warehouse"), f"{db}.time")
    raise_on_failure(check_has_rows({t: spark.table(f"{db}.{t}") for t in STAR_TABLES}))
    return spark.table(f"{db}.songplays")


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse job into a fresh namespace; returns the songplays fact."""
    return warehouse_pipeline(spark, load_log(spark, root), load_catalog(spark, root), "cadence_warehouse",
                              scratch_path(spark, "warehouse"))


# ---------------------------------------------------------------------------------------------- hourly reload job

RELOAD_TABLES = dict(WAREHOUSE_TABLES, songplays="songplay_id STRING, start_time TIMESTAMP, user_id BIGINT, "
                     "level STRING, song_id STRING, artist_id STRING, session_id BIGINT, location STRING, "
                     "user_agent STRING")


def reload_pipeline(spark: SparkSession, log: DataFrame, catalog: DataFrame, db: str, location: str
                    ) -> tuple[DataFrame, DataFrame]:
    """Truncate and reload staging, then the fact, then the dimensions; report row counts and fail on an empty table.

    Tables are created on first use. Unmatched plays stay with NULL ids; the time table is built from the fact with
    Sunday = 0. Returns (fact, report); raises ``DataQualityError`` after building the report if a table is empty.
    """
    ensure_utc(spark)
    ensure_database(spark, db, location)
    for table, ddl in RELOAD_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{table} ({ddl}) USING parquet LOCATION '{location}/{table}'")
    run_concurrently([lambda: reload_table(log, f"{db}.staging_events"),
                      lambda: reload_table(catalog, f"{db}.staging_songs")])
    events = spark.table(f"{db}.staging_events")
    songs = spark.table(f"{db}.staging_songs")
    # Only time is built from the fact; the fact and the other three dimensions load side by side.
    run_concurrently([
        lambda: reload_table(songplays_left(plays(events), songs), f"{db}.songplays"),
        lambda: reload_table(dim_users(events, "reload"), f"{db}.users"),
        lambda: reload_table(dim_songs(songs, "reload"), f"{db}.songs"),
        lambda: reload_table(dim_artists(songs, "reload"), f"{db}.artists"),
    ])
    fact = spark.table(f"{db}.songplays")
    reload_table(dim_time(events, "reload", fact=fact), f"{db}.time")
    report = check_has_rows({t: spark.table(f"{db}.{t}") for t in STAR_TABLES})
    return fact, report


def hourly_star_reload(spark: SparkSession, root: str) -> DataFrame:
    """One run of the scheduled reload; returns the songplays fact."""
    fact, report = reload_pipeline(spark, load_log(spark, root), load_catalog(spark, root), "cadence_hourly",
                                   scratch_path(spark, "hourly"))
    raise_on_failure(report)
    return fact


def star_has_rows_check(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five reloaded star tables; raises after reporting when any table is empty."""
    _, report = reload_pipeline(spark, load_log(spark, root), load_catalog(spark, root), "cadence_hourly_check",
                                scratch_path(spark, "hourly-check"))
    raise_on_failure(report)
    return report


# ---------------------------------------------------------------------------------------------- upsert merge job

UPSERT_FACT_COLS = ("songplay_id",) + FACT_COLS

# Stored with each fact, so that it can be matched again when more songs are known.
MATCH_COLS = ("song", "artist", "length")


class UpsertStar:
    """A star kept current by merging batches: songs and artists insert new ids only, users upsert (level only),
    time inserts new rows, facts append with serial ids continuing after the current maximum.

    Every table is a ``VersionedTables`` entry, so readers keep seeing the previous complete version while a batch
    is written. Dimension merges are idempotent; fact ids follow (ts, sessionId, itemInSession) within a batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.tables = VersionedTables(spark, root)

    def table(self, name: str) -> DataFrame | None:
        return self.tables.current(name)

    def load_catalog_batch(self, catalog: DataFrame) -> None:
        songs = insert_ignore(self.table("songs"), catalog.select(*SONG_COLS), ["song_id"], F.struct(*SONG_COLS[1:]))
        artists = insert_ignore(self.table("artists"), _artist_projection(catalog), ["artist_id"],
                                F.struct("name", "location", "latitude", "longitude"))
        lookup = song_lookup(catalog)
        current = self.table("song_lookup")
        if current is not None:
            lookup = song_lookup(current.select(F.col("_title").alias("title"), F.col("_artist").alias("artist_name"),
                                                F.col("_duration").alias("duration"), "song_id", "artist_id")
                                 .unionByName(catalog.select("title", "artist_name", "duration", "song_id",
                                                             "artist_id")))
        run_concurrently([lambda: self.tables.commit("songs", songs),
                          lambda: self.tables.commit("artists", artists),
                          lambda: self.tables.commit("song_lookup", lookup)])

    def merge_users(self, play_rows: DataFrame) -> None:
        batch = (signed_in(play_rows).select(to_number("userId").alias("user_id"),
                                             F.col("firstName").alias("first_name"),
                                             F.col("lastName").alias("last_name"), "gender", "level", *PLAY_ORDER))
        merged = upsert_columns(self.table("users"), batch, ["user_id"], ["level"], PLAY_ORDER)
        self.tables.commit("users", merged)

    def time_table(self) -> DataFrame | None:
        """The time dimension: an append-only set of parts, one per batch that brought new start times."""
        paths = self.tables.paths("time_part")
        return self.spark.read.parquet(*paths) if paths else None

    def merge_time(self, play_rows: DataFrame) -> None:
        """Insert start times not seen before. The time table grows like the fact table, so a batch appends a part
        instead of rewriting it, and looks up existing times only within the batch's own time range (Parquet
        statistics skip the other row groups)."""
        batch = dim_time(play_rows, "upsert")
        current = self.time_table()
        if current is not None:
            lo, hi = play_rows.agg(F.min("ts"), F.max("ts")).collect()[0]
            if lo is not None:
                seen = current.filter(F.col("start_time").between(epoch_to_timestamp(F.lit(lo)),
                                                                  epoch_to_timestamp(F.lit(hi))))
                batch = batch.join(seen.select("start_time"), "start_time", "left_anti")
        self.tables.commit("time_part", batch)

    def append_facts(self, play_rows: DataFrame) -> None:
        lookup = self.table("song_lookup")
        if lookup is None:  # no catalog loaded yet: every play stays unmatched
            lookup = self.spark.createDataFrame([], "_title string, _artist string, _duration double, "
                                                    "song_id string, artist_id string")
        facts = songplays_lookup(play_rows, lookup, keep=MATCH_COLS)
        start = self.tables.last_key("songplays_part") + 1
        # Full tie-break so that ids are reproducible: play order, then every fact column.
        keyed = assign_surrogate_keys(facts, [*PLAY_ORDER, *FACT_COLS], key_col="songplay_id", start=start)
        self.tables.commit("songplays_part", keyed.select(*UPSERT_FACT_COLS, *MATCH_COLS), key="songplay_id")

    def rematch_facts(self, arrived: DataFrame | None = None) -> int:
        """Give stored plays the song that they would have if the whole catalog had been loaded before them.

        Compares the plays with the current lookup table, by default all of them, else those that catalog rows in
        ``arrived`` can match. Only parts with a play to correct are written anew, each replaced by one commit, so
        readers see every part before or after its correction and a stopped run can simply be started again.
        Returns the number of parts replaced.
        """
        lookup, paths = self.table("song_lookup"), self.tables.paths("songplays_part")
        if lookup is None or not paths:
            return 0
        if arrived is not None:
            lookup = lookup.join(song_lookup(arrived).select("_title", "_artist", "_duration"), ["_title", "_artist", "_duration"], "left_semi")
        found = lookup.select(*(F.col(a).alias(b) for a, b in zip(("_title", "_artist", "_duration"), MATCH_COLS)),
                              F.struct("song_id", "artist_id").alias("found"))
        outdated = ~F.struct("song_id", "artist_id").eqNullSafe(F.col("found"))
        folder = F.regexp_extract("_metadata.file_path", "/([^/]+)/[^/]+$", 1).alias("part")
        stored = self.spark.read.parquet(*paths).select("song_id", "artist_id", *MATCH_COLS, folder)
        touched = {r.part for r in stored.join(found, list(MATCH_COLS)).filter(outdated).select("part").distinct().collect()}
        replaced = [p for p in paths if p.rsplit("/", 1)[1] in touched]
        for path in replaced:
            part = self.spark.read.parquet(path)
            song = F.when(F.col("found").isNull(), F.struct("song_id", "artist_id")).otherwise(F.col("found"))
            corrected = part.join(found, list(MATCH_COLS), "left").withColumn("found", song).withColumns(
                {"song_id": F.col("found.song_id"), "artist_id": F.col("found.artist_id")})
            self.tables.commit("songplays_part", corrected.select(part.columns), replaces=path)
        return len(replaced)

    def merge_log_batch(self, log: DataFrame) -> None:
        """Time, users and facts of one log batch; the three merges are independent and run concurrently."""
        # Not cached: each merge reads different columns, and a columnar source rescanned with pruning is cheaper
        # than materializing every column once.
        play_rows = plays(log)
        run_concurrently([lambda: self.merge_time(play_rows), lambda: self.merge_users(play_rows),
                          lambda: self.append_facts(play_rows)])

    def facts(self) -> DataFrame:
        paths = self.tables.paths("songplays_part")
        return self.spark.read.parquet(*paths).select(*UPSERT_FACT_COLS) if paths else None


def upsert_pipeline(spark: SparkSession, log_batches, catalog_batches, out: str) -> UpsertStar:
    """Merge catalog batches, then log batches, into the star under ``out``."""
    star = UpsertStar(spark, out)
    for catalog in catalog_batches:
        star.load_catalog_batch(catalog)
    for log in log_batches:
        star.merge_log_batch(log)
    return star


def star_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole catalog, then the whole log, as one batch each into a new star; returns the fact."""
    star = upsert_pipeline(spark, [load_log(spark, root)], [load_catalog(spark, root)],
                           scratch_path(spark, "upsert-star"))
    return star.facts()


def late_song_rematch(spark: SparkSession, root: str) -> DataFrame:
    """The fact after half of the catalog arrived later than the plays and the stored plays were matched again."""
    catalog = load_catalog(spark, root)
    late = F.crc32(F.coalesce("title", F.lit("")).cast("binary")) % 2 == 1
    star = upsert_pipeline(spark, [load_log(spark, root)], [catalog.filter(~late)], scratch_path(spark, "late-songs"))
    star.load_catalog_batch(catalog.filter(late))
    star.rematch_facts(catalog.filter(late))
    return star.facts()


def match_diagnostics(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays per match class against the catalog, first class that applies:

    ``exact`` (title, artist and duration equal), ``duration`` (title and artist equal, duration not),
    ``case_or_space`` (title and artist equal after lower-casing and trimming), ``unknown`` (none of these, or a
    NULL title or artist). Plays are counted per distinct (song, artist, length) first, so each lookup joins one
    row per key; the three lookups are distinct key sets of the catalog.
    """
    per_key = play_rows.groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("_n"))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                           F.col("duration").alias("length")).distinct().withColumn("_exact", F.lit(True))
    named = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct() \
        .withColumn("_named", F.lit(True))
    norm = catalog.select(F.lower(F.trim("title")).alias("_ns"), F.lower(F.trim("artist_name")).alias("_na")) \
        .distinct().withColumn("_loose", F.lit(True))
    flagged = (per_key.join(exact, ["song", "artist", "length"], "left").join(named, ["song", "artist"], "left")
               .withColumn("_ns", F.lower(F.trim("song"))).withColumn("_na", F.lower(F.trim("artist")))
               .join(norm, ["_ns", "_na"], "left"))
    cls = (F.when(F.col("_exact"), "exact").when(F.col("_named"), "duration")
           .when(F.col("_loose"), "case_or_space").otherwise("unknown"))
    return flagged.groupBy(cls.alias("match_class")).agg(F.sum("_n").cast("bigint").alias("plays"))


def song_match_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Why plays miss the catalog: play counts per match class (see ``match_diagnostics``)."""
    return match_diagnostics(plays(load_log(spark, root)), load_catalog(spark, root))


# ---------------------------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same answers, used by the tests.

_PARTS_SQL = ("CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day, "
              "CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month, "
              "CAST(year(t) AS INTEGER) AS year")
DIM_TIME_PLAYS_SQL = f"""
SELECT t AS start_time, {_PARTS_SQL}, CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM event_log WHERE page = 'NextSong')"""
DIM_TIME_ALL_EVENTS_SQL = f"""
SELECT t AS start_time, {_PARTS_SQL}, CAST(dayofweek(t) AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM event_log)"""
LAKE_TIME_TABLE_SQL = f"""
SELECT t AS start_time, {_PARTS_SQL}, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday
FROM (SELECT epoch_ms(ts - ts % 1000) AS t FROM (SELECT DISTINCT * FROM event_log) WHERE page = 'NextSong')"""
LAKE_SONGS_PARTITIONED_SQL = """
SELECT song_id, title, duration, year, artist_id FROM (SELECT DISTINCT * FROM song_catalog)"""
DIM_USERS_UPSERT_SQL = """
WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rf,
              row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rl
    FROM event_log WHERE page = 'NextSong' AND userId <> '')
SELECT TRY_CAST(f.userId AS BIGINT) AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender,
       l.level
FROM p f JOIN p l ON f.userId = l.userId AND f.rf = 1 AND l.rl = 1"""
DIM_USERS_DISTINCT_SQL = """
SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM event_log WHERE userId <> ''"""
DIM_SONGS_DISTINCT_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"
USER_LEVEL_CONFLICTS_SQL = f"""
SELECT user_id, count(*) AS rows, count(DISTINCT level) AS levels FROM ({DIM_USERS_DISTINCT_SQL})
GROUP BY user_id HAVING count(*) >= 2"""
CATALOG_KEY_VIOLATIONS_SQL = """
WITH r AS (SELECT song_id, count(*) AS rows FROM song_catalog GROUP BY song_id),
     v AS (SELECT song_id, count(*) AS versions FROM (SELECT DISTINCT * FROM song_catalog) GROUP BY song_id)
SELECT r.song_id, r.rows, v.versions FROM r JOIN v ON r.song_id IS NOT DISTINCT FROM v.song_id
WHERE r.rows >= 2 OR r.song_id IS NULL"""
PLAY_MATCH_COVERAGE_SQL = """
SELECT count(*) AS plays, count(*) FILTER (WHERE m) AS matched, count(*) FILTER (WHERE NOT m) AS unmatched
FROM (SELECT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = e.song AND c.artist_name = e.artist
                     AND c.duration = e.length) AS m
      FROM event_log e WHERE e.page = 'NextSong')"""
TOP_ARTISTS_BY_HOUR_LEVEL_SQL = """
WITH p AS (SELECT DISTINCT * FROM event_log), c AS (SELECT DISTINCT * FROM song_catalog),
     sp AS (SELECT CAST(hour(epoch_ms(p.ts - p.ts % 1000)) AS INTEGER) AS hour, p.level, c.artist_id
            FROM p JOIN c ON c.title = p.song AND c.artist_name = p.artist WHERE p.page = 'NextSong'),
     cnt AS (SELECT hour, level, artist_id, count(*) AS plays FROM sp GROUP BY hour, level, artist_id),
     mx AS (SELECT hour, level, max(plays) AS m FROM cnt GROUP BY hour, level),
     nm AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog GROUP BY artist_id)
SELECT cnt.hour, cnt.level, cnt.artist_id, nm.artist_name, cnt.plays
FROM cnt JOIN mx ON cnt.hour = mx.hour AND cnt.level = mx.level AND cnt.plays = mx.m
LEFT JOIN nm ON cnt.artist_id = nm.artist_id"""
LAKE_STAR_BUILD_SQL = """
WITH p AS (SELECT DISTINCT * FROM event_log), c AS (SELECT DISTINCT * FROM song_catalog)
SELECT epoch_ms(p.ts - p.ts % 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level, c.song_id,
       c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
FROM p JOIN c ON c.title = p.song AND c.artist_name = p.artist WHERE p.page = 'NextSong'"""
LISTENER_ERASURE_SQL = f"""
SELECT * FROM ({LAKE_STAR_BUILD_SQL}) WHERE user_id IS NULL OR user_id NOT IN (
    SELECT TRY_CAST(userId AS BIGINT) FROM event_log
    WHERE page = 'Cancellation Confirmation' AND TRY_CAST(userId AS BIGINT) IS NOT NULL)"""
HOURLY_STAR_RELOAD_SQL = """
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(epoch_ms(e.ts - e.ts % 1000), '%Y-%m-%d %H:%M:%S'))
           AS songplay_id,
       epoch_ms(e.ts - e.ts % 1000) AS start_time, TRY_CAST(e.userId AS BIGINT) AS user_id, e.level, c.song_id,
       c.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM event_log e LEFT JOIN song_catalog c
  ON c.title = e.song AND c.artist_name = e.artist AND round(c.duration) = round(e.length)
WHERE e.page = 'NextSong'"""
STAR_HAS_ROWS_CHECK_SQL = f"""
SELECT 'songplays' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM ({HOURLY_STAR_RELOAD_SQL})
UNION ALL SELECT 'users', count(*), count(*) > 0 FROM (
    SELECT DISTINCT TRY_CAST(userId AS BIGINT), firstName, lastName, gender, level FROM event_log
    WHERE page = 'NextSong' AND userId <> '')
UNION ALL SELECT 'songs', count(*), count(*) > 0 FROM (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
UNION ALL SELECT 'artists', count(*), count(*) > 0 FROM (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
UNION ALL SELECT 'time', count(*), count(*) > 0 FROM (
    SELECT DISTINCT epoch_ms(ts - ts % 1000) FROM event_log WHERE page = 'NextSong')"""
STAR_UPSERT_MERGE_SQL = """
WITH m AS (SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}) AS s
           FROM song_catalog GROUP BY title, artist_name, duration),
     f AS (SELECT e.ts, e.sessionId, e.itemInSession, epoch_ms(e.ts) AS start_time,
                  TRY_CAST(e.userId AS BIGINT) AS user_id, e.level, m.s.s AS song_id, m.s.a AS artist_id,
                  e.sessionId AS session_id, e.location, e.userAgent AS user_agent
           FROM event_log e LEFT JOIN m ON m.title = e.song AND m.artist_name = e.artist AND m.duration = e.length
           WHERE e.page = 'NextSong')
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession, start_time NULLS FIRST, user_id NULLS FIRST,
                                   level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
                                   session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST)
           AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM f"""
USER_SURROGATE_KEYS_SQL = """
SELECT user_id, epoch_ms(first_ms) AS first_ts, row_number() OVER (ORDER BY first_ms, user_id) AS user_key
FROM (SELECT TRY_CAST(userId AS BIGINT) AS user_id, min(ts) AS first_ms FROM event_log
      WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1)"""
SONG_MATCH_DIAGNOSTICS_SQL = """
SELECT match_class, count(*) AS plays FROM (
    SELECT CASE
        WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = e.song AND c.artist_name = e.artist
                     AND c.duration = e.length) THEN 'exact'
        WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = e.song AND c.artist_name = e.artist) THEN 'duration'
        WHEN EXISTS (SELECT 1 FROM song_catalog c WHERE lower(trim(c.title)) = lower(trim(e.song))
                     AND lower(trim(c.artist_name)) = lower(trim(e.artist))) THEN 'case_or_space'
        ELSE 'unknown' END AS match_class
    FROM event_log e WHERE e.page = 'NextSong')
GROUP BY match_class"""
