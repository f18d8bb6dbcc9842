"""Mixtures: weights, budgets, whole passes and defined results."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.llm import source_mixing as mixing

SCHEMA = "doc_id long, text string, source string, weight string"


def documents(spark, sizes):
    rows = [(f"{s}{i}", s, i) for s, n in sizes.items() for i in range(n)]
    return (spark.createDataFrame(rows, "name string, source string, i long")
            .selectExpr("xxhash64(name) AS doc_id", "repeat('word ', int(i % 7) + 1) AS text", "source"))


def test_repeats_stay_within_the_limit_and_fill_the_budget(spark):
    docs = documents(spark, {"big": 4000, "mid": 1500, "small": 40})
    got = mixing.mix_sources(docs, max_repeats=3.0).withColumn("n", mixing.count_words(F.col("text"))).collect()
    held, drawn = Counter(), Counter()
    for r in docs.withColumn("n", mixing.count_words(F.col("text"))).collect():
        held[r.source] += r.n
    for r in got:
        drawn[r.source] += r.n
    weight = {r.source: r.weight for r in got}
    assert sum(weight.values()) == pytest.approx(1)
    repeats = {s: drawn[s] / held[s] for s in held}
    assert repeats["big"] == 1 and 2.8 <= repeats["small"] <= 3.2 and 1 < repeats["mid"] < 3
    for s in held:  # within one document of the share
        assert abs(drawn[s] - weight[s] / weight["big"] * held["big"]) <= 8
    times = Counter((r.doc_id, r["pass"]) for r in got)
    assert max(times.values()) == 1
    assert {r.doc_id for r in got} == {r.doc_id for r in docs.collect()}
    first_half = sum(r.n for r in got if r.place < 0.5 and r.source == "mid")
    assert first_half / drawn["mid"] == pytest.approx(0.5, abs=0.05)


def test_blocks_hold_the_sources_in_their_weights(spark):
    docs = documents(spark, {"big": 6000, "mid": 2500, "small": 900})
    got = mixing.mix_sources(docs, max_repeats=2.5, block_tokens=9000).withColumn("n", mixing.count_words(F.col("text"))).collect()
    assert all(0 <= r.place < 1 for r in got)
    blocks = range(max(r.block for r in got) + 1)
    held = Counter()
    for r in got:
        held[r.block, r.source] += r.n
    assert len(blocks) > 3
    weight = {r.source: r.weight for r in got}
    for block in blocks:
        total = sum(held[block, s] for s in weight)
        assert total == pytest.approx(sum(held.values()) / len(blocks), rel=0.1)
        assert all(held[block, s] / total == pytest.approx(w, abs=0.04) for s, w in weight.items())


def test_exponent_meets_an_entropy(spark):
    sizes = [1000, 300, 50, 7]
    totals = spark.createDataFrame([(n,) for n in sizes], "tokens long")
    exponent = mixing.find_exponent(totals, entropy=1.2)
    weights = [n ** exponent for n in sizes]
    assert -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights) == pytest.approx(1.2, abs=1e-4)
    assert mixing.find_exponent(totals, entropy=9.0) < 1e-6


def test_odd_rows(spark):
    rows = [(1, "a b c", "x", None), (1, "a b c", "x", None), (2, None, None, "w"), (None, "", None, "w"),
            (3, "w " * 100_000, "y", "w")]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.source) for r in got} == {(1, "x"), (2, None), (None, None), (3, "y")}
    assert all(0 <= r.place < 1 for r in got)
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
