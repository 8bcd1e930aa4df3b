"""URL verdicts equal trying every rule on every URL."""

from __future__ import annotations

import random

from leaseflow.llm.queries import URL_RULES
from leaseflow.llm.url_filter import Rule, judge_urls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    path = rest[end:]
    return rest[:end].translate(LOWER), path[: next((i for i, c in enumerate(path) if c in "?#"), len(path))]


def judged(url, rules):
    host, path = parts(url)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_equals_trying_every_rule(spark):
    rules = [*URL_RULES, Rule("block", "a-b.org", "/x/open"), Rule("block", "b.org", "/"), Rule("allow", "c.org", "/(x)/")]
    draw = random.Random(2)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "notexample.com", "a.net", "net", "a-b.org", "ß.b.org", "c.org", "com", "x.com:80"]
    paths = ["", "/", "/en/", "/en/1", "/en", "/EN/", "/es/?q=/fr/", "/fr/#a", "?x=/", "/x/opened", "/x/open", "/x/ope", "/(x)/1", "/a\nb", "/en//", "/www.example.com/en/1"]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(400)]
    urls += [None, "", "example.com/en/", "://", "http:///en/", "https://example.com/en/http://a.net/es/", "x" * 50_000 + "://b.org/" + "y/" * 5000]
    rows = [(i, u, "clash", "clash") for i, u in enumerate(urls)] + [(None, urls[0], "", ""), (None, urls[1], "", ""), (5, urls[5], "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, token string")
    key = lambda row: tuple(map(str, row))
    expected = sorted(((i, *judged(u, rules)) for i, u, *_ in rows), key=key)
    assert sorted((tuple(r) for r in judge_urls(pages, rules).collect()), key=key) == expected


def test_no_rules_no_rows_and_no_python(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, []).collect()] == [(1, "a.com", "/", None, "allow")]
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
    plan = judge_urls(pages, URL_RULES)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
