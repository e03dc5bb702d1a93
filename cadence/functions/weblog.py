"""Web access log parsing (Common Log Format) as native column expressions.

A line is valid when it matches ``ACCESS_LOG_PATTERN``; its nine groups become typed columns. Lines that do not
match keep their text and get NULL in every parsed column, so nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.common import col_of

# Common Log Format: host, identity, user, [time with offset], "method endpoint protocol", status, size.
# The protocol may be missing; the size is digits or '-'.
ACCESS_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)?" (\d{3}) (\S+)'

# Names of the nine groups of ACCESS_LOG_PATTERN, in order.
ACCESS_LOG_FIELDS = ("host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
                     "response_code", "content_size")

# Time stamp layout inside the brackets, e.g. 01/Jul/1995:00:00:01 -0400.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_log_time(c) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss Z`` text to a timestamp, honouring the offset; NULL when it does not parse."""
    return F.try_to_timestamp(col_of(c), F.lit(LOG_TIME_FORMAT))


def content_size(size_text) -> Column:
    """Response size: '-' means 0; other non-numeric text is NULL."""
    s = col_of(size_text)
    return F.when(s == "-", F.lit(0).cast("bigint")).otherwise(s.try_cast("bigint"))


def access_log_groups(line: Column) -> Column:
    """The nine matched texts of a line with the time last, or NULL if it does not match.

    One replacement lays out all groups: no other group can hold the white space that parts them.
    """
    layout = "\n".join(f"${i}" for i in (1, 2, 3, 5, 6, 7, 8, 9, 4))
    parts = F.split(F.regexp_replace(line, f"(?s){ACCESS_LOG_PATTERN}.*", layout), "\n", 9)
    return F.when(line.rlike(ACCESS_LOG_PATTERN), parts)


def parse_access_log(lines: DataFrame, col: str = "value") -> DataFrame:
    """One output row per input line: the line plus host .. content_size and event_time (UTC)."""
    places = dict(zip(ACCESS_LOG_FIELDS, (0, 1, 2, 8, 3, 4, 5, 6, 7)))
    group = {name: F.get("_groups", F.lit(i)) for name, i in places.items()}
    parsed = lines.select(F.col(col).alias("value"), access_log_groups(F.col(col)).alias("_groups")).select(
        "value",
        *[group[name].alias(name) for name in ACCESS_LOG_FIELDS[:7]],
        group["response_code"].cast("int").alias("response_code"),
        content_size(group["content_size"]).alias("content_size"),
    )
    return parsed.withColumn("event_time", parse_log_time("date_time"))


def valid_requests(lines: DataFrame, col: str = "value") -> DataFrame:
    """Parsed lines that match the pattern; malformed lines are left out."""
    return parse_access_log(lines.filter(F.col(col).rlike(ACCESS_LOG_PATTERN)), col)


def map_to_columns(df: DataFrame, map_col: str, keys: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Promote map entries to columns (missing keys give NULL), optionally typed."""
    types = types or {}
    out = df.withColumns({
        k: F.try_element_at(F.col(map_col), F.lit(k)).try_cast(types[k]) if k in types
        else F.try_element_at(F.col(map_col), F.lit(k))
        for k in keys
    })
    return out.drop(map_col)
