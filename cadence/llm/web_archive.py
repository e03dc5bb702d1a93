"""Web archives (WARC files): written with revisit records for repeated payloads, and read back in parallel.

A large archive is read in blocks, and a task that starts in the middle of a file cannot tell whether the text
``WARC/1.`` begins a record or stands inside a page. So every occurrence counts as a candidate that names its
successor by its declared length, and only the candidates that the chain from the file's start reaches are records.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.session import scratch_path
from cadence.sinks.tables import settle
from cadence.tables import table_path

MAGIC = "WARC/1."
BREAK = "\r\n"
HEADER_END = BREAK + BREAK
HTTP_RESPONSE = "HTTP/1.1 200 OK"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC headers carry it."""
    digits = F.upper(F.sha1(payload))
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), HEX_32, BASE_32)


def _urn(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), key.cast("string"), F.lit(">"))


def _key(urn: Column) -> Column:
    return F.nullif(F.regexp_extract(urn, r"<urn:record:(.*)>", 1), F.lit(""))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url: str = "url", payload: str = "html",
                  min_revisit_bytes: int = 0) -> None:
    """Write one record per page below ``path``, a new folder of archive files.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one with the least id is written whole
    and the others as revisits of it. A null payload counts as empty. Pages with a null id are always written
    whole; if a page repeats with its id, so does its record. Line breaks in URLs become spaces.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url, F.lit("")).alias("url"), body.alias("body"))
    rows = rows.withColumns({"size": F.octet_length("body"), "digest": payload_digest(F.col("body"))})
    repeated = settle(
        rows.filter((F.col("size") >= min_revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeats")

    whole = F.col("first_id").isNull() | F.col("id").isNull() | (F.col("id") == F.col("first_id")) | (
        F.col("size") < min_revisit_bytes)
    http = F.concat(F.lit(HTTP_RESPONSE + BREAK + "Content-Type: text/html; charset=utf-8" + BREAK + "Content-Length: "),
                    F.col("size"), F.lit(HEADER_END))
    revisit = F.concat(F.lit(BREAK + "WARC-Refers-To: "), _urn(F.col("first_id")),
                       F.lit(BREAK + "WARC-Profile: " + REVISIT_PROFILE))
    content = F.when(F.col("whole"), F.col("body")).otherwise(F.lit(b""))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(MAGIC + "1" + BREAK + "WARC-Type: "), F.when(F.col("whole"), "response").otherwise("revisit"),
        F.lit(BREAK + "WARC-Record-ID: "), F.coalesce(_urn(F.col("id")), F.lit("<urn:record:>")),
        F.lit(BREAK + "WARC-Date: " + now + BREAK + "WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", " "),
        F.lit(BREAK + "WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("whole"), "").otherwise(revisit),
        F.lit(BREAK + "Content-Type: application/http; msgtype=response" + BREAK + "Content-Length: "),
        F.octet_length("http") + F.octet_length("content"), F.lit(HEADER_END),
        F.col("http"), F.col("content").cast("string"), F.lit(BREAK))
    (rows.join(repeated, "digest", "left").withColumn("whole", whole).withColumns({"http": http, "content": content})
     .select(record.alias("value")).write.option("lineSep", BREAK).text(path))


def _field(name: str) -> Column:
    """A header field's value, or null."""
    return F.nullif(F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every ``WARC/1.``, in place: each part's text, its length and the length it declares.

    A header can hold the same text, in its URL for example, and then goes on in the next part.
    """
    parts = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    return _with_header(parts).withColumns({
        "length": F.lit(len(MAGIC)) + F.octet_length("value"),
        "header_length": F.lit(len(MAGIC)) + F.octet_length("header"),
        "header_ends": F.octet_length("header") < F.octet_length("value"),
        "content_length": _field("Content-Length").cast("long"),
    }).withColumn("declared", F.col("header_length") + F.col("content_length") + 2 * len(HEADER_END))


def _broken() -> Column:
    """Whether a part's declared length isn't its own."""
    return F.coalesce(F.col("declared") != F.col("length"), F.lit(True))


def _with_header(parts: DataFrame) -> DataFrame:
    return parts.withColumn("header", F.substring_index("value", HEADER_END, 1))


def _out_of_step(parts: DataFrame) -> DataFrame:
    """The parts that are not one whole record: ``file``, ``block``, ``place`` and the start of the ``owner`` record.

    ``parts`` are stored, so that their places last. Between parts whose declared length isn't their own, each
    candidate leads to the next one, so the candidates form a few segments, and pointer jumping over these, from
    the file's start and with steps that double each round, finds all that the chain reaches. The owner is null
    for parts that no record holds: text before the first record, or behind a broken one.
    """
    in_file = Window.partitionBy("file").orderBy("block", "place")
    backwards = Window.partitionBy("file").orderBy(F.desc("block"), F.desc("place"))
    nearest = lambda condition, value: F.last(F.when(condition, value), ignorenulls=True).over(backwards)
    parts = parts.select("file", "block", "place", "length", "header_length", "header_ends", "content_length", _broken().alias("broken"))
    placed = settle(
        parts.withColumn("start", F.sum("length").over(in_file) - F.col("length") - len(MAGIC))
        # A header is read on through the following parts up to the first blank line.
        .withColumn("header_end", nearest(F.col("header_ends"), F.col("start") + F.col("header_length")))
        .withColumn("size", nearest(F.col("content_length").isNotNull(), F.struct("start", "content_length")))
        .withColumn("next", F.when(F.col("size.start") < F.col("header_end"),
                                   F.col("header_end") + F.col("size.content_length") + 2 * len(HEADER_END)))
        .drop("header_length", "header_ends", "content_length", "header_end", "size")
        .withColumn("after_break", F.lag("broken", 1, True).over(in_file)), "archive-parts")

    targets = placed.filter("broken").select("file", F.col("next").alias("start")).dropna().distinct().withColumn("target", F.lit(True))
    segmented = settle(
        placed.join(targets, ["file", "start"], "left")
        .withColumn("segment", F.sum(F.when(F.col("after_break") | F.col("target"), 1).otherwise(0)).over(in_file)),
        "archive-segments")
    segments = segmented.groupBy("file", "segment").agg(F.min("start").alias("start"), F.max_by("next", "start").alias("next"))
    jumps = settle(segments.join(segments.select("file", F.col("start").alias("next"), F.col("segment").alias("to")),
                                 ["file", "next"]).select("file", "segment", "to"), "archive-jumps")
    reached = settle(segments.filter("start = 0").select("file", "segment"), "archive-reached")
    count = 0
    while (found := reached.count()) > count:
        count = found
        further = reached.join(jumps, ["file", "segment"]).select("file", F.col("to").alias("segment"))
        reached = settle(reached.unionByName(further).distinct(), "archive-reached")
        jumps = settle(jumps.join(jumps.select("file", F.col("segment").alias("to"), F.col("to").alias("then")), ["file", "to"])
                       .select("file", "segment", F.col("then").alias("to")), "archive-jumps")

    owned = (
        segmented.join(reached.withColumn("real", F.lit(True)), ["file", "segment"], "left")
        .withColumn("last", F.last(F.when(F.col("real"), F.struct("start", "next", "broken")), ignorenulls=True).over(in_file))
        .withColumn("owner", F.when(F.col("start") < F.col("last.next"), F.col("last.start"))))
    return settle(owned.filter(F.col("last").isNull() | F.col("last.broken") | F.col("owner").isNull())
                  .select("file", "block", "place", "start", "owner"), "archive-exceptions")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files below ``path``, with their payloads.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``digest``, ``refers_to``, ``payload_bytes`` and
    ``payload`` (binary; null for revisits, whose ``payload_bytes`` is that of the page they refer to). Text that
    looks like a record inside a page stays part of the page. A record cut short by the end of its file keeps
    what there is of it.
    """
    parts = _candidates(spark, path)
    # The text before a file's first record is empty in a sound archive, and then says nothing.
    odd = settle(parts.filter(_broken() & (F.col("length") > len(MAGIC))).select("file").distinct(), "odd-archives")
    whole = parts.filter(F.col("length") > len(MAGIC)).select("file", "value", "header")
    if odd.isEmpty():
        records = whole.drop("file")
    else:
        # A second reading may cut the files into other blocks, so the parts of odd files are numbered once and stored.
        stored = settle(parts.join(odd, "file", "left_semi"), "odd-archive-parts")
        exceptions, place = _out_of_step(stored), ["file", "block", "place"]
        joined = (stored.select(*place, "value").join(exceptions.dropna(subset=["owner"]), place)
                  .groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("pieces"))
                  .select(F.array_join("pieces.value", MAGIC).alias("value")))
        in_step = stored.filter(F.col("length") > len(MAGIC)).join(exceptions, place, "left_anti").select("value", "header")
        records = whole.join(odd, "file", "left_anti").drop("file").unionByName(in_step).unionByName(_with_header(joined))
    after_header = F.octet_length("header") + len(HEADER_END)
    block = F.substring(F.col("value").cast("binary"), after_header + 1, _field("Content-Length").cast("int"))
    http = F.substring_index(block.cast("string"), HEADER_END, 1)
    return (
        records.withColumns({"block": block, "http": http})
        .select(
            _key(_field("WARC-Record-ID")).alias("record_id"), _field("WARC-Type").alias("record_type"),
            _field("WARC-Target-URI").alias("url"), _field("WARC-Date").alias("date"),
            F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
            _key(_field("WARC-Refers-To")).alias("refers_to"),
            F.regexp_extract("http", r"(?i)\r\nContent-Length:[ \t]*(\d+)", 1).cast("long").alias("payload_bytes"),
            F.when(_field("WARC-Type") != "revisit", F.substring(
                "block", F.octet_length("http") + len(HEADER_END) + 1, F.octet_length("block"))).alias("payload"))
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and describe each page's record."""
    path = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(table_path(root, "pages")), path)
    records = read_archive(spark, path)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), "digest").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
