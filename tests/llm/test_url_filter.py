"""URL rules against a plain search through all of them."""

from __future__ import annotations

import random

import pytest
import xxhash

from lakemarts.llm import url_filter
from lakemarts.llm.url_filter import ALLOW, BLOCK, PAGE_RULES


def plain_verdict(url, rules, otherwise=ALLOW):
    """Host, path, rule and verdict, as the definition reads."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = []
    for verdict, rule in rules:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fitting.append((len(rule), at, verdict == BLOCK, rule, verdict))
    return (host, path, *(max(fitting)[3:] if fitting else (None, otherwise)))


ODD_URLS = [
    None, "", "example.org/es/", "http://", "http://example.org", "http://example.org/es", "http://EXAMPLE.org/es/?a=/en/1",
    "https://www.example.org/en/12#x", "https://badexample.org/es/1", "x://example.org:80/es/", "http://org/", "http://.org/a",
    "http://a.com/de/\n://b.org/", "http://İ.com/fr/x", "http://a..com/fr/", "http://example.org?x=/es/", "ftp://a.com/dex/",
]


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in url_filter.judge_pages(pages, rules).collect():
        assert tuple(r)[1:] == plain_verdict(urls[r.page_id], rules), urls[r.page_id]


def test_odd_addresses(spark):
    check(spark, ODD_URLS, PAGE_RULES)


def test_very_long_hosts(spark):
    long = "a." * 500_000
    check(spark, [f"http://{long}example.org/es/", f"http://{long}xexample.org/es/", f"http://{long}", "http://" + "b" * 1_000_000 + "/de/"], PAGE_RULES)


def test_many_rules_match_a_plain_search(spark):
    draw = random.Random(6)
    name = lambda: ".".join(draw.choice(["a", "b", "cc"]) for _ in range(draw.randint(1, 3)))
    tail = lambda: "/" + "".join(draw.choice("x/y") for _ in range(draw.randint(0, 4)))
    rules = [(draw.choice([ALLOW, BLOCK]), name() + tail()) for _ in range(300)]
    check(spark, [f"http://{name()}{tail()}{draw.choice(['', '?q', '#f'])}" for _ in range(500)], rules)


def test_rules_with_the_same_hash_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda text: len(text) % 2)
    path = tmp_path / "rules"
    path.write_bytes(url_filter.pack_rules([(ALLOW, "a/"), (BLOCK, "b/"), (BLOCK, "aa/"), (ALLOW, "c/xy")]))
    rules = url_filter.RuleList(str(path))
    assert rules.judge(["a", "b", "aa", "c", "d"], ["/"] * 3 + ["/xyz", "/"]) == [
        ("a/", ALLOW), ("b/", BLOCK), ("aa/", BLOCK), ("c/xy", ALLOW), None,
    ]


def test_no_rules_no_pages_and_wrong_rules(spark):
    check(spark, ODD_URLS, [])
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_pages(pages, PAGE_RULES).collect() == []
    with pytest.raises(ValueError):
        url_filter.pack_rules([(ALLOW, "no-slash")])
