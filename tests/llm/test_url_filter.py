"""Verdicts equal those of a plain loop over all rules; the rules and addresses are made up."""

import re

import numpy as np

from threadfold.llm import url_filter
from threadfold.llm.url_filter import filter_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "", "allow"), ("EXAMPLE.net", "/a", "block"),
    ("a.example.net", "/", "allow"), ("com", "/ü/", "block"), ("com", "/ü/", "allow"), ("", "/x", "block"), (None, "/", "block"),
]
URLS = [
    None, "", "no address", "http://example.org", "https://EXAMPLE.org/es/1?a=/b", "http://www.example.org/es", "x://notexample.org/es/",
    "http://a.example.net/abc", "http://b.a.example.net/abc", "http://example.net/abc#frag", "http://example.net?/abc", "http://q.com/ü/1",
    "http://q.com/Ü/1", "http:///x/y", "http://u@example.org:80/es/", "http://.org/", "http://a..com/ü/", "a://b://c.org/", "http://x.org/\nes/",
    "http://" + "sub." * 300 + "example.org/es/" + "long/" * 5000,
] * 2


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [
        (len((h + p).encode()), len(h), v == "block", h.lower() + p) for h, p, v in RULES
        if h is not None and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    best = max(fit, default=None)
    return host, path, best and best[3], ("block" if best[2] else "allow") if best else "allow"


def test_the_longest_fitting_rule_wins(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = filter_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[2:] for r in got.collect()} == {i: plain(u) for i, u in enumerate(URLS)}


def test_strings_with_one_digest_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(url_filter.F, "xxhash64", lambda *_: url_filter.F.lit(7).cast("long"))
    monkeypatch.setattr(url_filter, "hash_spans", lambda data, starts, ends: np.full(len(starts), 7, np.uint64))
    rows = [("one",), ("two",), ("three",)]
    entries = spark.createDataFrame(rows, "text string").selectExpr("text", "length(text) AS value")
    files = url_filter.digest_array(entries, "same")
    data = np.frombuffer(b"twothreefour", np.uint8)
    span, value = url_filter._find(files, data, np.array([0, 3, 8]), np.array([3, 8, 12]))
    assert sorted(zip(span.tolist(), value.tolist())) == [(0, 3), (1, 5)]


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://example.org/")], "page_id long, url string")
    assert [r.verdict for r in filter_urls(pages, rules, default="block").collect()] == ["block"]
    assert filter_urls(pages.limit(0), rules).count() == 0
