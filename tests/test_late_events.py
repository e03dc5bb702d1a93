"""Jobs that stay right when events arrive late, twice or around a stop: history, sittings and alerts of listeners."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from cadence.plans.history import USERS_HISTORY_SQL, ListenerHistory
from cadence.streaming.alerts import QUICK_DOWNGRADES_SQL, current_alerts, follow_alerts
from cadence.streaming.sittings import SittingStream
from tests.compare import assert_same

MINUTE, DAY = 60_000, 86_400_000
LOG = ("userId string, ts bigint, sessionId bigint, itemInSession int, firstName string, lastName string, gender string, "
       "level string, page string, arrived bigint")


def event(user, ts, page="NextSong", session=1, item=0, first="Ann", level="free", arrived=None):
    """A row of the log, made up for these tests."""
    return user, ts, session, item, first, None, "F", level, page, ts if arrived is None else arrived


def made_up_log(pages, size=400, days=40):
    """Rows of two listeners and of signed-out visitors, with equal times, NULL names and repeated rows."""
    dice = random.Random(5)
    rows = [event(dice.choice(["7", "7", "8", ""]), dice.randrange(days * 4) * DAY // 4, dice.choice(pages), dice.randrange(2),
                  dice.randrange(2), dice.choice(["Ann", "Ann", "Ann", None]), dice.choice(["free", "paid"])) for _ in range(size)]
    return rows + rows[::9]


def in_sql(spark, rows):
    con = duckdb.connect()
    event_log = spark.createDataFrame(rows, LOG).toArrow()
    con.register("event_log", event_log)
    return con


def deliver(spark, rows, folder):
    spark.createDataFrame(rows, LOG).write.mode("append").parquet(folder)
    return spark.readStream.schema(LOG).parquet(folder)


def lose_last_commit(progress):
    """Leave the progress of a stream as if the job had died after writing a batch and before noting that it was done."""
    last = max((p for p in (progress / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)


def test_history_is_that_of_the_whole_log_whatever_the_batches(spark, tmp_path, monkeypatch):
    rows = made_up_log(["NextSong", "Home"])
    random.Random(1).shuffle(rows)
    batches = [spark.createDataFrame(part, LOG) for part in (rows[:200], [], rows[200:230], rows[230:])]
    history = ListenerHistory(spark, str(tmp_path))
    assert history.versions() is None
    history.load(batches[0], 1)
    first = history.versions().collect()
    history.load(batches[1], 2)
    assert sorted(history.versions().collect(), key=str) == sorted(first, key=str)

    commit = history.tables.commit
    for table in ("stretches", "versions"):  # the load stops before each of its later steps
        def stop(name, df):
            if name == table:
                raise InterruptedError
            return commit(name, df)
        monkeypatch.setattr(history.tables, "commit", stop)
        with pytest.raises(InterruptedError):
            history.load(batches[2], 3)
    again = ListenerHistory(spark, str(tmp_path))
    for number, batch in enumerate(batches, 1):
        again.load(batch, number)
    assert_same(again.versions(), in_sql(spark, rows), USERS_HISTORY_SQL)


def test_sittings_end_at_pauses_and_take_late_plays(spark, tmp_path):
    out, incoming = tmp_path / "out", str(tmp_path / "in")
    follow = lambda rows: SittingStream(spark, str(out)).follow(deliver(spark, rows, incoming))
    found = lambda: sorted((r.user_id, r.a // 1000, r.b // 1000, r.plays) for r in SittingStream(spark, str(out)).sittings().select(
        "user_id", F.unix_micros("sitting_start").alias("a"), F.unix_micros("sitting_end").alias("b"), "plays").collect())
    follow([])
    assert found() == []
    follow([event("7", 0), event("7", 0), event("7", 30 * MINUTE - 1), event("7", 60 * MINUTE - 1), event("", 5), event("7", 9, "Home")])
    assert found() == [("7", 0, 30 * MINUTE - 1, 3), ("7", 60 * MINUTE - 1, 60 * MINUTE - 1, 1)]
    late = event("7", 45 * MINUTE, arrived=45 * MINUTE + 3 * DAY)
    follow([event("8", 3 * DAY), late, event("7", 50 * MINUTE, arrived=50 * MINUTE + 3 * DAY + 1)])
    joined = [("7", 0, 60 * MINUTE - 1, 5), ("8", 3 * DAY, 3 * DAY, 1)]
    assert found() == joined
    follow([event("8", 9 * DAY), event("8", DAY, arrived=9 * DAY)])
    for progress in ("sittings", "too_late"):
        lose_last_commit(out / "progress" / progress)
    follow([event("8", 9 * DAY + MINUTE)])
    assert found() == joined + [("8", 9 * DAY, 9 * DAY + MINUTE, 2)]
    assert sorted((str(r.day), r.plays) for r in SittingStream(spark, str(out)).too_late().collect()) == [
        ("1970-01-01", 1), ("1970-01-02", 1)]


def test_alerts_are_withdrawn_and_survive_replays_and_a_stop(spark, tmp_path):
    rows = made_up_log(["Submit Upgrade", "Submit Downgrade", "NextSong"], 150, 200)
    random.Random(2).shuffle(rows)
    out, incoming = tmp_path / "out", str(tmp_path / "in")
    for part in (rows[:50], rows[50:110], [], rows[40:]):
        follow_alerts(deliver(spark, part, incoming), str(out))
        lose_last_commit(out / "progress")
    follow_alerts(deliver(spark, rows[:9], incoming), str(out))
    assert spark.read.parquet(f"{out}/changes").filter("NOT holds").count() > 0
    alerts = current_alerts(spark, str(out))
    assert alerts.count() > 5
    assert_same(alerts, in_sql(spark, rows), QUICK_DOWNGRADES_SQL)
