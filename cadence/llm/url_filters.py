"""Allow and block rules for web pages, matched by joining hashed parts of each URL with hashed rules.

A rule is a host and the start of a path, such as ``example.com`` and ``/news/``. It fits the host, all its
subdomains, and every path that begins with its own. Each distinct URL is expanded into the few expressions that a
fitting rule could equal, so the lookup is an equality join however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.tables import table_path

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that the join compares first

ALLOW, BLOCK = "allow", "block"
PAGE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def host_of(url: Column) -> Column:
    """The text between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The text after the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("\n"), path)


def _host_suffixes(host: str, most_labels: int) -> Column:
    """The host and each domain above it (``a.b.c``, ``b.c`` and ``c``) with no more labels than given."""
    labels = F.split(host, r"\.")
    last = F.slice(labels, F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), F.lit(most_labels))
    return F.transform(last, lambda _, i: F.array_join(F.slice(last, i + 1, F.size(last)), "."))


def _path_prefixes(path: str, most_folders: int, lengths: list[int]) -> Column:
    """The starts of a path that end in one of its first slashes, and those of the given lengths."""
    parts = F.split(path, "/")
    folders = F.transform(F.slice(parts, F.lit(1), F.least(F.size(parts) - 1, F.lit(most_folders))),
                          lambda _, i: F.concat(F.array_join(F.slice(parts, F.lit(1), i + 1), "/"), F.lit("/")))
    others = F.array(*(F.substring(path, 1, n) for n in lengths)) if lengths else F.array().cast("array<string>")
    return F.array_distinct(F.concat(folders, others))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``(host, path)`` that has one: ``host``, ``path``, ``rule``, ``action``.

    ``rules`` has the columns ``host``, ``path`` and ``action``; incomplete rules are ignored. Of several fitting
    rules the longest wins, then the one with the longer host, then ``block`` over ``allow``. The shape of
    the rules is read first (most host labels, most folders, and the lengths of paths that do not end in a slash), so
    that very long URLs are only expanded as far as a rule could reach.
    """
    rules = rules.dropna(subset=["host", "path", "action"])
    labels, folders, lengths = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)), F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(1)),
        F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path")))).first()
    digests = rules.select(
        F.concat("host", "path").alias("rule"), "action", F.length("host").alias("host_length"),
        F.sha2(_expression(F.col("host"), F.col("path")), 256).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    candidates = (
        urls.select("host", "path").distinct()
        .withColumn("suffix", F.explode(_host_suffixes("host", labels)))
        .withColumn("start", F.explode(_path_prefixes("path", folders, lengths)))
        .withColumn("digest", F.sha2(_expression(F.col("suffix"), F.col("start")), 256))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
        .select("host", "path", "digest", "prefix")
    )
    fitting = candidates.join(digests, "prefix").filter(F.col("digest") == F.col("rule_digest"))
    strength = F.struct(F.length("rule"), "host_length", F.col("action"), F.col("rule"))
    return (fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "action"), strength).alias("best"))
            .select("host", "path", "best.rule", "best.action"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and the ``verdict`` to each page.

    A page without a fitting rule has a null ``rule`` and the ``default`` verdict; so has one whose URL is null or
    lacks ``://``. Repeated pages are judged alike. Columns of ``pages`` with one of the four names are replaced.
    """
    parsed = pages.drop("rule", "verdict").withColumns({"_host": host_of(F.col(url)), "_path": path_of(F.col(url))})
    parsed = parsed.drop("host", "path").withColumnsRenamed({"_host": "host", "_path": "path"})
    matched = match_rules(parsed, rules)
    return parsed.join(matched, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("action", F.lit(default))).drop("action")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the page rules on every crawled page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
