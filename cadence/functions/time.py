"""Time expressions: epoch conversion, calendar parts, integer date keys and hashed event keys.

All of them are built-in column expressions, evaluated inside whole-stage code generation. They assume a UTC
session clock (see ``cadence.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.common import col_of

# Weekday numberings in use by the star presets: name -> how Monday..Sunday are numbered.
WEEKDAY_STYLES = ("monday0", "sunday0", "sunday1", "iso")


def epoch_to_timestamp(ms, precision: str = "ms") -> Column:
    """Epoch milliseconds to a timestamp, exact (``ms``) or cut down to whole seconds (``s``)."""
    ms = col_of(ms)
    if precision == "ms":
        return F.timestamp_millis(ms)
    if precision == "s":
        # floor division keeps times before 1970 on the earlier second
        return F.timestamp_seconds(F.floor(ms / F.lit(1000)))
    raise ValueError(f"unknown precision {precision!r}")


def weekday(ts, style: str = "monday0") -> Column:
    """Day of the week under one of four numberings.

    ``monday0``: Monday 0 .. Sunday 6; ``sunday0``: Sunday 0 .. Saturday 6; ``sunday1``: Sunday 1 .. Saturday 7;
    ``iso``: Monday 1 .. Sunday 7.
    """
    ts = col_of(ts)
    if style == "monday0":
        return F.weekday(ts)
    if style == "sunday0":
        return F.dayofweek(ts) - F.lit(1)
    if style == "sunday1":
        return F.dayofweek(ts)
    if style == "iso":
        return F.weekday(ts) + F.lit(1)
    raise ValueError(f"unknown weekday style {style!r}")


def date_parts(ts, weekday_style: str = "monday0", prefix: str = "") -> dict[str, Column]:
    """hour, day (of month), ISO week, month, calendar year and weekday of a timestamp, as int columns."""
    ts = col_of(ts)
    return {
        f"{prefix}hour": F.hour(ts).cast("int"),
        f"{prefix}day": F.dayofmonth(ts).cast("int"),
        f"{prefix}week": F.weekofyear(ts).cast("int"),
        f"{prefix}month": F.month(ts).cast("int"),
        f"{prefix}year": F.year(ts).cast("int"),
        f"{prefix}weekday": weekday(ts, weekday_style).cast("int"),
    }


def is_weekend(ts) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(col_of(ts)).isin(1, 7)


def date_key(d) -> Column:
    """A date as the integer yyyymmdd (4 November 2018 is 20181104)."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hash_key(*parts) -> Column:
    """Lower-case hex md5 of the parts written one after another; NULL when any part is NULL.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` and numbers as plain decimal text.
    """
    return F.md5(F.concat(*[col_of(p).cast("string") for p in parts]))


def seconds_text(ts) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(col_of(ts), "yyyy-MM-dd HH:mm:ss")
