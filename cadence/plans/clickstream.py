"""Clickstream analytics over the app event log: validity filters, de-duplication, profiles, play counts,
set differences, per-user running counts and a user's history.

Per-user windows use the two-level (user, day) form from ``cadence.operators.windows``, so a user who holds a
large share of the log does not land in one task. Numbering a user's events uses distributed dense keys.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.text import clean_on_load, normalize_title, to_number
from cadence.functions.time import epoch_to_timestamp
from cadence.operators.cleaning import dedupe_rows, distinct_values, drop_invalid_ids, filter_events, plays
from cadence.operators.joins import pages_not_visited
from cadence.operators.keys import number_rows
from cadence.operators.olap import count_distinct_where, profile
from cadence.operators.topk import top_by_count, top_with_ties
from cadence.operators.windows import avg_count_per_group, changes_in_order, event_periods, event_phase
from cadence.session import ensure_utc, scratch_path
from cadence.sinks.tables import ensure_database, reload_table
from cadence.sources.files import read_json_inferred, stage_json_by_paths
from cadence.tables import read_table

# Text columns of the log and the staging width they are cut to (bytes of UTF-8).
STAGE_TEXT_WIDTH = 256
STAGE_TEXT_COLS = ("artist", "auth", "firstName", "gender", "lastName", "level", "location", "method", "page",
                   "song", "userAgent")
PROFILE_COLS = ("length", "itemInSession", "sessionId", "status")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_log")


def valid_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with a usable user id: NULL ids dropped first, then the empty id of signed-out visitors."""
    return drop_invalid_ids(_log(spark, root), ["userId"])


def event_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The log without exact repeated rows."""
    return dedupe_rows(_log(spark, root))


def distinct_pages(spark: SparkSession, root: str) -> DataFrame:
    """The distinct page names of the log (NULL kept as a value)."""
    return distinct_values(_log(spark, root), ["page"])


def female_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct signed-in users with gender 'F'."""
    log = _log(spark, root)
    return count_distinct_where(log, "userId", (F.col("gender") == "F") & (F.col("userId") != ""), out="users")


def weekly_listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per week of first play and weeks since then: the listeners of that first week, and how many played again.

    A listener's weeks are gathered as a set, which has as many members as the log has weeks at most.
    """
    ensure_utc(spark)
    week = F.to_date(F.date_trunc("week", F.timestamp_millis("ts")))
    weeks = plays(_log(spark, root)).filter("userId <> ''").groupBy("userId").agg(F.collect_set(week).alias("weeks"))
    since = lambda later, first: F.floor(F.date_diff(later, first) / 7).cast("int")
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", since(F.col("week"), F.col("cohort_week")).alias("weeks_since"))
              .agg(F.count("*").alias("listeners")))
    last = active.agg(F.max(F.date_add("cohort_week", 7 * F.col("weeks_since")))).first()[0]
    sizes = active.filter("weeks_since = 0").select("cohort_week", F.col("listeners").alias("cohort_size"))
    every_week = sizes.withColumn("weeks_since", F.explode(F.sequence(F.lit(0), since(F.lit(last).cast("date"), F.col("cohort_week")))))
    return every_week.join(active, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"))


EVENT_PATHS = Path(__file__).with_name("event_log_paths.json")
STAGED_TYPES = {"iteminsession": "int", "length": "double", "registration": "bigint", "sessionid": "bigint",
                "status": "int", "userid": "bigint"}


def stage_events_by_path(spark: SparkSession, path: str, out: str, mapping: str | None = None, db: str = "cadence_staging") -> DataFrame:
    """Empty the staging table of events, then fill it from JSON lines below ``path``; returns the table.

    ``mapping`` is the text of a JSON object with one JSON path for each column (by default, ``event_log_paths.json``
    beside this module). ``ts`` becomes a UTC timestamp; a value that is no number gives NULL in a number's column.
    """
    ensure_utc(spark)
    events = stage_json_by_paths(spark, path, json.loads(mapping or EVENT_PATHS.read_text()), STAGED_TYPES, epoch_ms_cols=["ts"])
    ensure_database(spark, db, out)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.events_by_path ({events.schema.toDDL()}) USING parquet LOCATION '{out}/events_by_path'")
    reload_table(events, f"{db}.events_by_path")
    return spark.table(f"{db}.events_by_path")


def plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day."""
    ensure_utc(spark)
    return (plays(_log(spark, root)).groupBy(F.hour(epoch_to_timestamp("ts")).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def _artist_plays(spark: SparkSession, root: str) -> DataFrame:
    return plays(_log(spark, root)).filter(F.col("artist").isNotNull())


def most_played_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists whose play count equals the maximum, ties all kept."""
    return top_with_ties(_artist_plays(spark, root), "artist", count_col="plays")


def top_played_artists(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played artists (ties broken by artist name)."""
    return top_by_count(_artist_plays(spark, root), "artist", 10, count_col="plays")


def song_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays per lower-cased title: the classic map (title, 1) and reduce (sum) count."""
    songs = plays(_log(spark, root)).filter(F.col("song").isNotNull())
    return songs.groupBy(normalize_title("song").alias("title")).agg(F.count(F.lit(1)).alias("plays"))


def event_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample stddev, min and max of the numeric log columns, in one scan."""
    return profile(_log(spark, root), list(PROFILE_COLS))


def pages_not_visited_by_guests(spark: SparkSession, root: str) -> DataFrame:
    """Pages that signed-out visitors (empty user id) never visited."""
    return pages_not_visited(_log(spark, root), F.col("userId") == "")


def pages_not_visited_by_user(spark: SparkSession, root: str, user_id: str = "7") -> DataFrame:
    """Pages one user never visited, as a distinct set difference."""
    return pages_not_visited(_log(spark, root), F.col("userId") == user_id)


def downgrade_phase(spark: SparkSession, root: str) -> DataFrame:
    """Each signed-in event with the number of the user's downgrade submissions at or after its time."""
    log = drop_invalid_ids(_log(spark, root), ["userId"]).select("userId", "ts", "page")
    return event_phase(log, F.col("page") == "Submit Downgrade").select("userId", "ts", "page", "phase")


def _home_periods(spark: SparkSession, root: str) -> DataFrame:
    rows = filter_events(_log(spark, root), pages=["NextSong", "Home"]).select(
        "userId", "ts", "sessionId", "itemInSession", "page")
    return event_periods(rows, F.col("page") == "Home")


def home_periods(spark: SparkSession, root: str) -> DataFrame:
    """Plays and Home visits numbered by stretch: Home visits counted from the latest backwards."""
    return _home_periods(spark, root).select("userId", "ts", "sessionId", "itemInSession", "page", "period")


def avg_plays_between_home(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of plays per (user, stretch between Home visits); stretches without plays do not count."""
    return avg_count_per_group(_home_periods(spark, root), ["userId", "period"], F.col("page") == "NextSong")


def user_event_history(spark: SparkSession, root: str, user_id: str = "7") -> DataFrame:
    """All events of one user numbered in (ts, sessionId, itemInSession) order.

    One user may hold a large share of the log, so the numbering is the distributed dense-key operator rather than
    a single-task window; exact repeats take consecutive numbers.
    """
    rows = read_table(spark, root, "event_log", where=F.col("userId") == user_id).select(
        "ts", "sessionId", "itemInSession", "page", "song", "artist", "level")
    numbered = number_rows(rows, ["ts", "sessionId", "itemInSession", "page", "song", "artist", "level"], col="seq")
    return numbered.select("seq", "ts", "sessionId", "itemInSession", "page", "song", "artist", "level")


def weekly_song_chart(spark: SparkSession, root: str, places: int = 100) -> DataFrame:
    """The most played songs of each week, with last week's rank and the number of weeks on the chart so far.

    Weeks start on Monday. Plays are counted per song and week first, and each task ranks its own counts before they
    meet, so a week's ranking moves few rows.
    """
    songs = plays(read_table(spark, root, "event_log")).select("song", "artist", "ts").dropna(subset=["song", "artist"])
    week = F.trunc(epoch_to_timestamp("ts"), "week").alias("week")
    counts = songs.groupBy(week, "song", "artist").agg(F.count("*").alias("plays"))
    in_week = Window.partitionBy("week").orderBy(F.desc("plays"), "artist", "song")
    chart = counts.withColumn("rank", F.row_number().over(in_week)).filter(F.col("rank") <= places)
    of_song = Window.partitionBy("song", "artist").orderBy("week")
    last = F.when(F.lag("week").over(of_song) == F.date_sub("week", 7), F.lag("rank").over(of_song))
    return chart.select("week", "rank", "song", "artist", "plays", last.alias("last_week_rank"), F.row_number().over(of_song).alias("weeks_on_chart"))


def daily_listeners_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per UTC day (HyperLogLog++, relative standard deviation ``rsd``).

    The sketch merges partial results before the shuffle, so memory per day is fixed however large the log is.
    """
    ensure_utc(spark)
    listens = plays(_log(spark, root)).filter(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return (listens.groupBy(F.to_date(epoch_to_timestamp("ts")).alias("day"))
            .agg(F.approx_count_distinct("userId", rsd).cast("double").alias("listeners")))


def stage_events(log: DataFrame) -> DataFrame:
    """Typed staging of raw log rows: blank text to NULL, text cut to the column width, ids to integers."""
    ensure_utc(log.sparkSession)
    cleaned = clean_on_load(log, {c: STAGE_TEXT_WIDTH for c in STAGE_TEXT_COLS})
    return cleaned.select(
        "artist", "auth", F.col("firstName").alias("firstname"), "gender",
        F.col("itemInSession").alias("iteminsession"), F.col("lastName").alias("lastname"), "length", "level",
        "location", "method", "page", "registration", F.col("sessionId").alias("sessionid"), "song", "status",
        "ts", epoch_to_timestamp("ts").alias("event_time"), F.col("userAgent").alias("useragent"),
        to_number("userId").alias("userid"))


STAGING_EVENTS_DDL = ("artist STRING, auth STRING, firstname STRING, gender STRING, iteminsession INT, "
                      "lastname STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
                      "registration DOUBLE, sessionid BIGINT, song STRING, status INT, ts BIGINT, "
                      "event_time TIMESTAMP, useragent STRING, userid BIGINT")


def event_log_stage_clean(spark: SparkSession, root: str) -> DataFrame:
    """Load the log into a typed staging table, emptying it first; returns the staged rows."""
    location = scratch_path(spark, "staging")
    ensure_database(spark, "cadence_staging", scratch_path(spark, "cadence_staging"))
    spark.sql("DROP TABLE IF EXISTS cadence_staging.staging_events")
    spark.sql(f"CREATE TABLE cadence_staging.staging_events ({STAGING_EVENTS_DDL}) USING parquet "
              f"LOCATION '{location}'")
    reload_table(stage_events(_log(spark, root)), "cadence_staging.staging_events")
    return spark.table("cadence_staging.staging_events")


def json_schema_inference(spark: SparkSession, path: str) -> DataFrame:
    """The raw JSON event log read with a schema inferred from the data."""
    return read_json_inferred(spark, path)



def listener_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per signed-in user and session with plays: play count, distinct songs, first and last play, length in s.

    One grouped aggregate keyed by (user, session): a heavy user is spread over their sessions, and the distinct
    song count is planned as an expand + two-level aggregate rather than per-group sets.
    """
    ensure_utc(spark)
    listens = drop_invalid_ids(plays(_log(spark, root)), ["userId"])
    song = F.when(F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    sessions = listens.groupBy(to_number("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(song).alias("distinct_songs"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return sessions.select("user_id", "session_id", "plays", "distinct_songs",
                           epoch_to_timestamp("_first").alias("first_play"),
                           epoch_to_timestamp("_last").alias("last_play"),
                           F.floor((F.col("_last") - F.col("_first")) / 1000).cast("bigint").alias("session_seconds"))


def level_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Each signed-in user's subscription changes in play order (ts, sessionId, itemInSession): the play at which
    the level differs from the previous play's, with both levels and the number of the user's plays before it."""
    listens = drop_invalid_ids(plays(_log(spark, root)), ["userId"]).select(
        "userId", "ts", "sessionId", "itemInSession", "level")
    changes = changes_in_order(listens, "userId", ["ts", "sessionId", "itemInSession"], "level")
    return changes.select(to_number("userId").alias("user_id"), "ts", "sessionId", "itemInSession",
                          F.col("previous").alias("from_level"), F.col("level").alias("to_level"),
                          F.col("rows_before").alias("plays_before"))


# ---------------------------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same answers, used by the tests.

VALID_USER_EVENTS_SQL = "SELECT * FROM event_log WHERE userId IS NOT NULL AND userId <> ''"
EVENT_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM event_log"
DISTINCT_PAGES_SQL = "SELECT DISTINCT page FROM event_log"
FEMALE_USER_COUNT_SQL = "SELECT count(DISTINCT userId) AS users FROM event_log WHERE gender = 'F' AND userId <> ''"
PLAYS_PER_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays FROM event_log WHERE page = 'NextSong'
GROUP BY 1"""
MOST_PLAYED_ARTISTS_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL
           GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)"""
TOP_PLAYED_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays
FROM (SELECT artist, count(*) AS plays FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL
      GROUP BY artist) ORDER BY plays DESC, artist LIMIT 10"""
SONG_TITLE_COUNTS_SQL = """
SELECT lower(song) AS title, count(*) AS plays FROM event_log WHERE page = 'NextSong' AND song IS NOT NULL
GROUP BY 1"""
EVENT_LOG_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM event_log" for c in PROFILE_COLS)
PAGES_NOT_VISITED_BY_GUESTS_SQL = """
SELECT DISTINCT page FROM event_log WHERE page IS NOT NULL
EXCEPT SELECT page FROM event_log WHERE userId = ''"""
PAGES_NOT_VISITED_BY_USER_SQL = """
SELECT DISTINCT page FROM event_log WHERE page IS NOT NULL
EXCEPT SELECT page FROM event_log WHERE userId = '7'"""
DOWNGRADE_PHASE_SQL = """
SELECT userId, ts, page,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM event_log WHERE userId IS NOT NULL AND userId <> ''"""
HOME_PERIODS_SQL = """
SELECT userId, ts, sessionId, itemInSession, page,
       sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
FROM event_log WHERE page IN ('NextSong', 'Home')"""
AVG_PLAYS_BETWEEN_HOME_SQL = f"""
SELECT avg(n) AS avg_plays FROM (
    SELECT userId, period, count(*) AS n FROM ({HOME_PERIODS_SQL}) WHERE page = 'NextSong' GROUP BY userId, period)"""
USER_EVENT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession, page NULLS FIRST, song NULLS FIRST,
                                   artist NULLS FIRST, level NULLS FIRST) AS seq,
       ts, sessionId, itemInSession, page, song, artist, level
FROM event_log WHERE userId = '7'"""
LISTENER_SESSIONS_SQL = """
SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId AS session_id, count(*) AS plays,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END) AS distinct_songs,
       epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play,
       CAST(floor((max(ts) - min(ts)) / 1000) AS BIGINT) AS session_seconds
FROM event_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2"""
LEVEL_CHANGE_EVENTS_SQL = """
SELECT user_id, ts, sessionId, itemInSession, from_level, to_level, plays_before FROM (
    SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level AS to_level,
           lag(level) OVER w AS from_level, row_number() OVER w - 1 AS plays_before
    FROM event_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
    WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession))
WHERE from_level IS NOT NULL AND from_level <> to_level"""
WEEKLY_LISTENER_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
               FROM event_log WHERE page = 'NextSong' AND userId <> ''),
     cohorts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY 1),
     sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1),
     grid AS (SELECT cohort_week, cohort_size, unnest(range((SELECT max(week) FROM weeks) - cohort_week + 1)) AS days FROM sizes)
SELECT g.cohort_week, CAST(g.days // 7 AS INTEGER) AS weeks_since, g.cohort_size,
       (SELECT count(*) FROM weeks w JOIN cohorts c USING (userId)
        WHERE c.cohort_week = g.cohort_week AND w.week = g.cohort_week + CAST(g.days AS INTEGER)) AS listeners
FROM grid g WHERE g.days % 7 = 0"""
WEEKLY_SONG_CHART_SQL = """
WITH c AS (SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week, song, artist, count(*) AS plays FROM event_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, artist, song) AS INTEGER) AS rank FROM c),
     h AS (SELECT * FROM r WHERE rank <= 100)
SELECT h.week, h.rank, h.song, h.artist, h.plays, p.rank AS last_week_rank,
       (SELECT CAST(count(*) AS INTEGER) FROM h e WHERE e.song = h.song AND e.artist = h.artist AND e.week <= h.week) AS weeks_on_chart
FROM h LEFT JOIN h p ON p.song = h.song AND p.artist = h.artist AND p.week = h.week - INTERVAL 7 DAY"""
