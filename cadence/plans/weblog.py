"""Web access log analytics: parse Common Log Format lines, then rank hosts, endpoints and responses."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.text import tokenize
from cadence.functions.udfs import apply_map_udf
from cadence.functions.weblog import (ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN, map_to_columns, parse_access_log,
                                      valid_requests)
from cadence.operators.topk import top_by_count, top_k
from cadence.session import ensure_utc
from cadence.sinks.tables import read_partitioned, write_parquet, write_partitioned
from cadence.sources.files import read_text_lines
from cadence.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_lines")


def parse_lines(lines: DataFrame) -> DataFrame:
    ensure_utc(lines.sparkSession)
    return parse_access_log(lines)


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its typed request fields; malformed lines keep NULL fields."""
    return parse_lines(_lines(spark, root))


def access_log_parse_text(spark: SparkSession, path: str) -> DataFrame:
    """The same parse over plain or gzip text files."""
    return parse_lines(read_text_lines(spark, path))


REQUEST_SCHEMA = T.StructType([T.StructField("event_time", T.TimestampType())] + [
    T.StructField(name, T.StringType()) for name in ACCESS_LOG_FIELDS if name not in ("date_time", "response_code", "content_size")] + [
    T.StructField("response_code", T.IntegerType()), T.StructField("content_size", T.LongType()), T.StructField("log_date", T.DateType())])


def load_access_log(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load plain and gzip log files below ``path`` into a table of requests partitioned by UTC day; returns it.

    Lines that are not requests go unchanged to a table of rejects beside it. Both tables are replaced as a whole,
    so loading the same files again leaves them as they are.
    """
    lines = read_text_lines(spark, path)
    requests = parse_lines(lines.filter(F.col("value").rlike(ACCESS_LOG_PATTERN))).withColumn("log_date", F.to_date("event_time"))
    write_partitioned(requests.select(REQUEST_SCHEMA.names), f"{out}/requests", ["log_date"])
    write_parquet(lines.filter(~F.col("value").rlike(ACCESS_LOG_PATTERN)), f"{out}/rejects")
    return read_partitioned(spark, f"{out}/requests", REQUEST_SCHEMA).select("log_date", *REQUEST_SCHEMA.names[:-1])


def line_fields(line: str) -> dict[str, str] | None:
    """The named texts of one log line, or None if it is malformed."""
    match = re.match(ACCESS_LOG_PATTERN, line, re.ASCII)  # Spark's character classes cover ASCII alone
    if match is None:
        return None
    fields = dict(zip(ACCESS_LOG_FIELDS, match.groups(default="")))
    fields["response_code"] = fields["response_code"].lstrip("0") or "0"
    fields["content_size"] = "0" if fields["content_size"] == "-" else fields["content_size"]
    return fields


def access_log_fields(spark: SparkSession, root: str, parser=line_fields, names: Sequence[str] = ACCESS_LOG_FIELDS) -> DataFrame:
    """Every line with chosen fields of the map that a line parser returns; NULL where the map or the field is missing."""
    return map_to_columns(apply_map_udf(_lines(spark, root), parser, "value"), "fields", list(names))


def access_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each raw line split on single spaces (two spaces give an empty token)."""
    return _lines(spark, root).select("value", tokenize("value").alias("tokens"))


def top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The ten hosts that sent the most valid requests."""
    return top_by_count(valid_requests(_lines(spark, root)), "host", 10, count_col="requests")


def top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested endpoints (query strings included)."""
    return top_by_count(valid_requests(_lines(spark, root)), "endpoint", 10, count_col="requests")


def largest_responses(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest responses by numeric content size, ties broken by the raw line."""
    reqs = valid_requests(_lines(spark, root))
    ranked = top_k(reqs, [F.col("content_size").desc_nulls_last(), F.col("value").asc()], 10)
    return ranked.select("rank", "host", "endpoint", "response_code", "content_size")


def requests_per_status(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes sent per status code."""
    return (valid_requests(_lines(spark, root)).groupBy("response_code")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").cast("bigint").alias("bytes")))


# ---------------------------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state the same answers, used by the tests.

_PAT = ACCESS_LOG_PATTERN
_PARSED = f"""
    SELECT value, regexp_matches(value, '{_PAT}') AS ok,
           regexp_extract(value, '{_PAT}', 1) AS host, regexp_extract(value, '{_PAT}', 2) AS client_identd,
           regexp_extract(value, '{_PAT}', 3) AS user_id, regexp_extract(value, '{_PAT}', 4) AS date_time,
           regexp_extract(value, '{_PAT}', 5) AS method, regexp_extract(value, '{_PAT}', 6) AS endpoint,
           regexp_extract(value, '{_PAT}', 7) AS protocol,
           TRY_CAST(regexp_extract(value, '{_PAT}', 8) AS INTEGER) AS response_code,
           CASE WHEN regexp_extract(value, '{_PAT}', 9) = '-' THEN 0
                ELSE TRY_CAST(regexp_extract(value, '{_PAT}', 9) AS BIGINT) END AS content_size
    FROM access_lines"""

TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests
FROM (SELECT host, count(*) AS requests FROM ({_PARSED}) WHERE ok GROUP BY host)
ORDER BY requests DESC, host LIMIT 10"""

TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint) AS INTEGER) AS rank, endpoint, requests
FROM (SELECT endpoint, count(*) AS requests FROM ({_PARSED}) WHERE ok GROUP BY endpoint)
ORDER BY requests DESC, endpoint LIMIT 10"""

LARGEST_RESPONSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY content_size DESC NULLS LAST, value) AS INTEGER) AS rank,
       host, endpoint, response_code, content_size
FROM ({_PARSED}) WHERE ok ORDER BY content_size DESC NULLS LAST, value LIMIT 10"""

REQUESTS_PER_STATUS_SQL = f"""
SELECT response_code, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM ({_PARSED}) WHERE ok GROUP BY response_code"""

ACCESS_LINE_TOKENS_SQL = "SELECT value, string_split(value, ' ') AS tokens FROM access_lines"

ACCESS_LOG_PARSE_SQL = f"""
SELECT value,
       CASE WHEN ok THEN host END AS host, CASE WHEN ok THEN client_identd END AS client_identd,
       CASE WHEN ok THEN user_id END AS user_id, CASE WHEN ok THEN date_time END AS date_time,
       CASE WHEN ok THEN method END AS method, CASE WHEN ok THEN endpoint END AS endpoint,
       CASE WHEN ok THEN protocol END AS protocol, CASE WHEN ok THEN response_code END AS response_code,
       CASE WHEN ok THEN content_size END AS content_size,
       CASE WHEN ok THEN strptime(split_part(date_time, ' ', 1), '%d/%b/%Y:%H:%M:%S')
            - to_minutes((CAST(substr(split_part(date_time, ' ', 2), 2, 2) AS INTEGER) * 60
                          + CAST(substr(split_part(date_time, ' ', 2), 4, 2) AS INTEGER))
                         * CASE WHEN substr(split_part(date_time, ' ', 2), 1, 1) = '-' THEN -1 ELSE 1 END)
       END AS event_time
FROM ({_PARSED})"""
