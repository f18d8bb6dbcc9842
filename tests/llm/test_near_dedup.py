"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from starsift.llm import near_dedup
from starsift.llm.components import connected_components


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def reference(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[top(i)] = top(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[top(i)] = min(low.get(top(i), doc_id), doc_id)
    return sorted((d, len(s), low[top(i)], d == low[top(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def made_up_rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 120, 600]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word().upper()
            rows.append(rng.choice([" ", "\n", " \t"]).join(copy))
    rows += ["", None, " \n ", "a b", "A b", "a b c d e", "x y z", "w " * 30_000, "w " * 29_000]
    rng.shuffle(rows)
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    got = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == reference(rows)


def test_blocks_of_a_large_group_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 700)
    rows = made_up_rows()
    got = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == reference(rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3), (None, "alone here", 4)],
                                 "doc_id long, text string, n_shingles int")
    got = [tuple(r) for r in near_dedup.near_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 46, 5, False), (5, 46, 5, True), (5, 46, 5, True),
                                           (None, 1, None, True)], key=str)
    assert near_dedup.drop_near_copies(docs).columns == docs.columns


@pytest.mark.parametrize("run", [near_dedup.near_groups, near_dedup.drop_near_copies])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 300), (300, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 1 for i in range(1, 61)} | {100: 100, 200: 100, 300: 100}
    assert sorted(map(tuple, got)) == sorted(want.items())
