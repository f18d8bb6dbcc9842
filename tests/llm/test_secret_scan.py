"""Secret spans against plain regular expressions.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from starsift.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)


def base(text):
    text, out = text or "", []
    out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def listed(spans):
    return ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in spans)


def test_base_spans_match_plain_expressions(spark):
    rng = random.Random(4)
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", '"', "'", " ", "=", ":", "abc", "abcdef", "é",
             "😀", "AKIA", "ABCD1234ABCD1234", "0123456789abcdef01234567", "deadbeef", "\n", ".", "-", "x=y"]
    texts = [None, "", "password=short", "token:token:abcdef", "AKIA" + "A" * 15, "password==abcdef"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    for r in secret_scan.list_secrets(docs).collect():
        want = base(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == i for _, k, _ in want) for i in range(3))
        assert r.base_sha256 == hashlib.sha256(listed(want).encode()).hexdigest()
        assert set(filter(None, listed(want).split(","))) <= set(r.spans.split(","))


def test_random_strings_are_told_from_words(spark):
    rng = random.Random(8)
    key = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=n))
    word = lambda: "".join(rng.choices(["the", "tion", "er", "ing", "con", "ment", "al"], k=7))
    rows = [(i, f"{word()} {word()} token={key(30)} {word()}") for i in range(300)]
    hidden = [key(32) for _ in range(40)]
    rows += [(1000 + i, f"é {word()} {k} {word()} ---------------------") for i, k in enumerate(hidden)]
    got = {r.doc_id: r.spans for r in
           secret_scan.list_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = dict(rows)
    right = sum(got[1000 + i] == f"random:{text[1000 + i].index(k)}:{text[1000 + i].index(k) + 32}"
                for i, k in enumerate(hidden))
    assert right >= 38
    assert all(got[i].count(":") == 2 for i in range(300))


def test_random_strings_are_found_where_patterns_match_only_hex(spark):
    rng = random.Random(5)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    letters = upper + upper.lower()
    drawn = {"base62": letters + digits, "base64": letters + digits + "+/", "base32": upper + "234567",
             "letters": letters, "HEX": digits + "ABCDEF"}
    rows = [(f"hex {i}", "see " + "".join(rng.choices("0123456789abcdef", k=40))) for i in range(100)]
    rows += [(f"{name} {i}", "see " + "".join(rng.choices(characters, k=24)))
             for name, characters in drawn.items() for i in range(40)]
    names = ["getElementsByTagName", "max_connections_per_host", "docs/getting-started/install", "2024-01-15-release-notes",
             "internationalization", "DEFAULT_BUFFER_SIZE", "static/images/header-logo"]
    rows += [(f"name {i}", f"see {x}") for i, x in enumerate(names)]
    got = secret_scan.list_secrets(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    found = dict.fromkeys([*drawn, "name"], 0)
    for r in got:
        found[r.doc_id.split()[0]] = found.get(r.doc_id.split()[0], 0) + ("random:4:" in r.spans)
    assert found["name"] == 0 and min(found[name] for name in drawn) >= 39, found


def test_empty_table_and_long_text(spark):
    schema = "doc_id long, text string"
    assert secret_scan.list_secrets(spark.createDataFrame([], schema)).count() == 0
    long = spark.createDataFrame([(None, "z" * 300_000 + " password: hunter22 " + "word " * 50_000)], schema)
    assert [r.spans for r in secret_scan.list_secrets(long).collect()] == ["assign:300001:300019"]


def test_labelled_random_strings_cover_their_alphabets(spark):
    drawn = {}
    for r in secret_scan.random_strings(spark).collect():
        drawn.setdefault(r.label, []).append(r["sample"])
    assert sorted(drawn) == list(range(len(secret_scan.RANDOM_ALPHABETS)))
    for label, strings in drawn.items():
        assert set("".join(strings)) == set(secret_scan.RANDOM_ALPHABETS[label])
        assert len(set(strings)) == len(strings) == secret_scan.SAMPLES
