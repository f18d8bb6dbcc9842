"""Audits of reviews and landed files against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter
from datetime import datetime

from starsift.plans import audits
from starsift.sources.tables import REVIEW_FIELDS, REVIEW_SCHEMA

TEXTS = ["good fine good", "bad awful", "so so", "fine great good", "awful bad thing", "so plain", "good good", "odd words here"]


def tokens(text):
    return re.findall(r"\w{2,}", text.lower())


def joint_scores(train, words):
    """Multinomial naive Bayes with alpha 1, written out; None for a class without rows."""
    counts = {c: Counter(w for label, text in train if label == c for w in text) for c in range(3)}
    vocabulary = set().union(*counts.values())
    sizes = Counter(label for label, _ in train)
    return [math.log(sizes[c] / len(train)) + sum(
        math.log((counts[c][w] + 1) / (sum(counts[c].values()) + len(vocabulary))) for w in words if w in vocabulary)
        if sizes[c] else None for c in range(3)]


def best(scores):
    return max((s, -c) for c, s in enumerate(scores) if s is not None)[1] * -1


def test_mislabelled_reviews(spark):
    docs = [(f"k{i}", 0, (i * 7) % 3, f"{TEXTS[i % 8]} w{i % 11}") for i in range(60)] + [("empty", 0, 1, ""), ("k0", 1, 2, "x")]
    fold = lambda text: int(hashlib.md5(("42:" + " ".join(tokens(text))).encode()).hexdigest()[:15], 16) % 5
    want = {}
    for key, nth, label, text in docs:
        scores = joint_scores([(c, tokens(t)) for _, _, c, t in docs if fold(t) != fold(text)], tokens(text))
        if best(scores) != label:
            want[key, nth] = label, best(scores), scores[best(scores)] - scores[label]
    found = audits.mislabelled(spark.createDataFrame(docs, "review_key string, row_no int, class int, text string")).collect()
    assert {(r.review_key, r.row_no): (r.label, r.prediction) for r in found} == {k: v[:2] for k, v in want.items()}
    assert all(abs(r.margin - want[r.review_key, r.row_no][2]) < 1e-9 for r in found) and len(found) > 10


def test_one_fold_has_no_training_rows(spark):
    docs = spark.createDataFrame([("a", 0, 1, "same words"), ("b", 0, 2, "same words")],
                                 "review_key string, row_no int, class int, text string")
    assert audits.mislabelled(docs).count() == 0


def review(stars, text, **fields):
    return {**dict.fromkeys(REVIEW_FIELDS), "overall": float(stars), "summary": "", "reviewText": text, "asin": "A", **fields}


def test_category_transfer(spark):
    rows = [(c, review((i * 3) % 5 + 1, f"{TEXTS[(i + shift) % 8]} {i % 5}x", reviewerID=str(i)))
            for shift, c in enumerate("abc") for i in range(25)]
    shared = review(2, "awful bad shared", style={"Size:": "1", "Color:": "red"})
    rows += [("a", shared), ("b", {**shared, "style": {"Color:": "red", "Size:": "1"}}), ("a", shared),
             ("d", review(5, "good")), ("e", review(7, "no class")), ("e", review(5, None))]
    schema = "category string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEW_SCHEMA)
    table = spark.createDataFrame([(c, *(r[f] for f in REVIEW_FIELDS)) for c, r in rows], schema)
    held = {(c, json.dumps(r, sort_keys=True)) for c, r in rows if r["overall"] <= 5 and r["reviewText"]}
    label = lambda r: 0 if r["overall"] <= 2 else 1 if r["overall"] == 3 else 2
    want = {}
    for category in "abcd":
        own = {r for c, r in held if c == category}
        train = [(label(json.loads(r)), tokens(json.loads(r)["reviewText"])) for c, r in held if c != category and r not in own]
        right = [best(joint_scores(train, tokens(r["reviewText"]))) == label(r) for r in map(json.loads, own)]
        positive = sum(label(json.loads(r)) == 2 for r in own)
        want[category] = len(train), len(own), sum(right) / len(own), positive / len(own)
    found = audits.category_transfer(table).collect()
    assert {r.category: (r.n_train, r.n_test, r.accuracy, r.baseline_accuracy) for r in found} == want
    alone = audits.category_transfer(table.where("category = 'd'")).first()
    assert (alone.n_train, alone.n_test, alone.accuracy, alone.macro_f1, alone.baseline_accuracy) == (0, 1, None, None, 1.0)


def index_page(*rows):
    cells = "".join(f'<tr><td>{name}</td><td><a href="{url}">reviews</a> {size}</td></tr>' for name, url, size in rows)
    return f'<table class="code-table"></table><table class="code-table">{cells}</table>'


def test_reconcile_landed_files(spark):
    day = lambda n: datetime(2020, 1, n)
    pages = [(1, day(1), index_page(("Old", "x/Old_5.json.gz", "(9 reviews)"))),
             (2, day(2), index_page(("A", "http://h/A_5.json.gz", "(1,002 reviews)"), ("A", "http://h/A_5.json.gz", "(7 reviews)"),
                                    ("B", "B_5.json.gz", "(none)"), ("C", "C.json.gz", "(5 reviews)"),
                                    ("Never", "n/Never_5.json.gz", "(3 reviews)"))),
             (3, day(3), "<p>down</p>")]
    good = json.dumps({"overall": 5.0})
    dump = [("A_5/p", 1, good), ("A_5/p", 1, good), ("A_5/p", 2, "{"), ("A_5/p", 2, good), ("A_5/p", 3, ""), ("B_5/p", 1, good),
            ("a_5/p", 1, "[]")]
    found = audits.reconcile(spark.createDataFrame(pages, "page_id long, fetched_at timestamp, html string"),
                             spark.createDataFrame(dump, "src_file string, line_no long, line string")).collect()
    assert sorted(map(tuple, found)) == [("A", 1002, 2, 1, 1000), ("B", None, 1, 0, None), ("Never", 3, 0, 0, 3), ("a", None, 0, 1, None)]
