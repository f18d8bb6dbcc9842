"""Hard negatives against a plain search through all rows."""

from __future__ import annotations

import math
import random

from starsift.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, slot string"


def made_rows():
    rng = random.Random(5)
    rows = [(i, i % 3, [rng.gauss(i % 3 == j, 0.6) for j in range(4)], "x") for i in range(300)]
    rows += [(300 + i, i % 3, rows[i][2], None) for i in range(0, 60, 2)]  # equal vectors, so equal scores
    rows += [(400, 0, [1.0, math.nan, 0.0, 0.0], None), (401, 0, [1.0, None], None), (402, 1, None, None),
             (403, None, [1.0] * 4, None), (404, 1, [math.inf] * 4, None), (405, 1, [], None), (406, 2, [9.0], None),
             (407, 0, [0.0] * 4, None), (None, 1, [1.0] * 4, None)]
    return rows


def expected(rows, anchors, positives, negatives):
    def usable(row):
        return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[2])

    whole = {r[0]: (r[1], [math.floor(256 * x) for x in r[2]]) for r in rows if usable(r)}
    out = []
    for anchor in anchors:
        if anchor not in whole:
            continue
        label, vector = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fitting = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:negatives]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fitting, 1)]
    return sorted(out)


def test_equals_plain_search(spark):
    rows = made_rows()
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = [i for i, *_ in rows if i is not None and (i % 20 == 0 or i > 399)]
    for blocks in (65_536, 20):
        got = mine_hard_negatives(table, table.where("vec_id % 20 = 0 OR vec_id > 399"), 5, 10, block_rows=blocks)
        assert sorted(map(tuple, got.collect())) == expected(rows, anchors, 5, 10)


def test_large_scores_are_exact(spark):
    big = 2.0**22 + 1 / 256
    rows = [(0, 0, [big, 1.0], None), (1, 0, [big, 1.0], None), (2, 1, [big * 0.5, 3.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table, table.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == expected(rows, [0], 5, 10) and len(got) == 1


def test_tables_without_pairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 0, [1.0], None)], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == mine_hard_negatives(one, one).count() == 0
