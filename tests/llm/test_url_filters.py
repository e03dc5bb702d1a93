"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import re

from cadence.llm.url_filters import PAGE_RULES, judge_urls, judged_pages

RULES = PAGE_RULES + (("example.org", "/a", "block"), ("example.org", "/a/b", "allow"), ("x.example.org", "", "block"))
URLS = [
    None, "", "no scheme", "http://", "https://example.com", "http://Example.COM/en/x?q=1#f", "http://www.example.com/en/",
    "http://badexample.com/en/1", "https://a.b.example.com/en", "ftp://shop.net/es/1", "http://net/fr/", "http://net/de/",
    "http://example.org/abc", "http://example.org/a/b/c", "http://x.example.org?q=/a", "http://example.org/b://c/a",
    "http://example.com/en/x?q=1#f", "http://example.org/" + "a/" * 3000, "http://" + "a." * 500 + "net/es/", "http://é.com/ü",
]


def verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_rules_match_a_plain_loop(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS + URLS[:5])], "page_id long, url string, rule string")
    for rules in (RULES, ()):
        table = spark.createDataFrame(list(rules) + [(None, "/", "block")], "host string, path string, action string")
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table).collect()}
        assert got == {i: verdict(u, rules) for i, u in enumerate(URLS + URLS[:5])}


def test_empty_table(spark):
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).collect() == []


def test_pages_get_one_verdict_each(spark, tmp_path):
    urls = [u for u in URLS if u] * 2
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r[1:]) for r in judged_pages(spark, str(tmp_path)).collect()}
    assert got == {i: verdict(u, PAGE_RULES) for i, u in enumerate(urls)}
