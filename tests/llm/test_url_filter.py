"""URL verdicts against plain string comparison."""

from __future__ import annotations

import itertools

from starsift.llm import url_filter

RULES = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x/y", "allow"), ("A.b.org", "/xy", "block"),
         ("dup.com", "/", "allow"), ("dup.com", "/", "block"), ("dup.com", "/", "block"), ("net", None, "block")]
URLS = [None, "", "no scheme", "http://", "http://b.org", "http://b.org/", "https://B.Org/x?b=/x/y", "http://b.org/x/y#z",
        "http://a.b.org/xyz", "http://ab.org/x", "http://a.b.org./x", "http://dup.com/", "http://x.dup.com/1", "ftp://net",
        "http://NET?q", "http://É.org/é", "http://org:80/", "http://b.org/x", "http://b.org/x",
        "http://" + "a." * 20_000 + "b.org/x" + "/y" * 100_000, "a://b.org/x://b.org/x/y"]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h) + len(p or ""), len(h), v == "block", h.lower() + (p or "")) for h, p, v in rules
               if f".{host}".endswith("." + h.lower()) and path.startswith(p or "")]
    best = max(fitting, default=(0, 0, False, None))
    return host, path, best[3], "block" if best[2] else "allow"


def verdicts(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "url AS host", "1 AS keys")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {i: tuple(row) for i, *row in url_filter.judge_urls(pages, rules, **options).collect()}


def test_verdicts_equal_string_comparison(spark):
    assert verdicts(spark, URLS, RULES) == {i: expected(u, RULES) for i, u in enumerate(URLS)}


def test_many_rules_need_several_levels_and_parts(spark, monkeypatch):
    # A weak first filter, so that unlisted keys do pass it.
    monkeypatch.setattr(url_filter, "FIRST_RATE", 0.5)
    names = ["".join(p) for p in itertools.product("abcdef", repeat=4)]
    rules = [(f"{n}.org", f"/{n[::-1]}", "block" if n < "c" else "allow") for n in names[::3]]
    urls = [f"http://www.{n}.org/{n[::-1]}/1" for n in names]
    want = {i: expected(u, [r for r in rules if r[0][:-4] in u]) for i, u in enumerate(urls)}
    assert verdicts(spark, urls, rules) == want
    assert verdicts(spark, urls, rules, max_bits=300) == want


def test_cascade_is_exact_over_its_corpus(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) AS first", "xxhash64(id, 1) AS second", "id")
    cascade = url_filter.Cascade(keys.where("id % 7 = 0").drop("id"), keys.drop("id"))
    rows = keys.toPandas()
    assert (cascade.has(rows["first"].to_numpy(), rows["second"].to_numpy()) == (rows["id"] % 7 == 0)).all()


def test_empty_tables(spark):
    assert verdicts(spark, [], RULES) == {}
    assert verdicts(spark, ["http://b.org/x"], []) == {0: ("b.org", "/x", None, "allow")}
