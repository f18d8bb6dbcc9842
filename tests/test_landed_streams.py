"""Streams over landed files: order, stops, re-deliveries, and what they read; all lines are made up."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime

import pytest
from starsift.sources.review_dump import KEY
from starsift.streaming import model_refresh, review_ingest


def line(stars, text, **fields):
    return json.dumps({"overall": stars, "summary": "It is", "reviewText": text, **fields})


def landed(spark, rows, path):
    rows = [(file, n, datetime(2020, 1, day), text) for file, n, day, text in rows]
    spark.createDataFrame(rows, review_ingest.LANDED_SCHEMA).coalesce(1).write.parquet(path)


def test_batch_reads_only_the_parts_of_its_files(spark, tmp_path):
    rows = spark.createDataFrame([(f"{c}_5/x", 1, datetime(2020, 1, 1), line(5, c)) for c in "abcdefgh"], review_ingest.LANDED_SCHEMA)
    review_ingest.KeyedUpsert(str(tmp_path))(rows, 0)
    again = rows.where("src_file = 'c_5/x'")
    earlier = review_ingest.loaded_part(spark, f"{tmp_path}/reviews", review_ingest.LOADED_KEYS, again, 1)
    assert [tuple(r) for r in earlier.select(*KEY).collect()] == [("c_5/x", 1)]
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "part" in plan.split("PartitionFilters:")[1].split("]")[0]
    review_ingest.KeyedUpsert(str(tmp_path))(again, 1)
    assert review_ingest.ingested_reviews(spark, str(tmp_path)).count() == 8


def counts_of(reviews):
    """What a model of (class, text) pairs holds."""
    found = Counter()
    for label, text in reviews:
        for term in ["", *re.findall(r"\w\w+", text.lower())]:
            found[term, label] += 1
    return {term: tuple(found[term, c] for c in range(3)) for term, _ in found}


def read_counts(spark, target):
    return {r[0]: tuple(r[1:]) for r in model_refresh.model_counts(spark, target).collect()}


def test_refreshed_model_equals_full_training(spark, tmp_path):
    landing, target, progress = (str(tmp_path / name) for name in ("landing", "target", "progress"))
    steps = [
        # The same review on two lines, one without text, one that doesn't parse.
        ([("A_5/x", 1, 5, line(5, "good good")), ("A_5/x", 2, 5, line(5, "good good")), ("A_5/x", 3, 5, line(1, "bad old")),
          ("B_5/y", 1, 5, line(4, None)), ("B_5/y", 2, 5, "{")],
         [(2, "It is good good"), (0, "It is bad old")]),
        # An earlier copy replaces line 3, one of two holders goes, and the review without text gets a later copy.
        ([("A_5/x", 3, 4, line(3, "fair")), ("A_5/x", 2, 4, line(2, "poor")), ("B_5/y", 1, 6, line(4, "late"))],
         [(2, "It is good good"), (1, "It is fair"), (0, "It is poor")]),
        # The last holder goes, a review returns that was replaced, and old lines land again.
        ([("A_5/x", 1, 3, line(9, "odd stars")), ("C_5/z", 1, 1, line(1, "bad old")), ("A_5/x", 3, 5, line(1, "bad old"))],
         [(1, "It is fair"), (0, "It is poor"), (0, "It is bad old")]),
    ]
    for i, (rows, reviews) in enumerate(steps):
        landed(spark, rows, f"{landing}/{i}")
        for _ in range(2):  # started again without anything new
            model_refresh.refresh_model(spark, f"{landing}/*", target, progress, max_files_per_trigger=1)
        assert read_counts(spark, target) == counts_of(reviews)
    texts = spark.createDataFrame([(1, "fair"), (2, "bad poor")], "id int, text string")
    scored = model_refresh.refreshed_model(spark, target).transform(texts, ["id"])
    assert {r.id: r.prediction for r in scored.collect()} == {1: 1, 2: 0}


def test_model_is_refreshed_once_when_a_batch_runs_again(spark, tmp_path):
    rows = spark.createDataFrame([("A_5/x", n, datetime(2020, 1, 1), line(5, f"good no{n}")) for n in range(4)],
                                 review_ingest.LANDED_SCHEMA)
    refresh = model_refresh.ModelRefresh(str(tmp_path))
    refresh(rows.limit(0), 0)
    assert read_counts(spark, str(tmp_path)) == {"": (0, 0, 0)}
    refresh(rows.where("line_no < 2"), 1)
    for _ in range(2):
        refresh(rows, 2)
    assert read_counts(spark, str(tmp_path)) == counts_of([(2, f"It is good no{n}") for n in range(4)])
