"""Manifests against a tree that is built node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm import merkle_manifest as manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root, and each leaf's siblings from the leaf up."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 8 * 8
            beside[i] += "".join(nodes[start:place] + nodes[place + 1:start + 8])
            at[i] //= 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def expected(rows):
    trees = defaultdict(list)
    for nth, tree, *_ in rows:
        trees[tree].append((nth is not None, nth or 0, digest(str(nth))))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = [plain_tree([leaf for *_, leaf in sorted(trees[t])]) for t in names]
    root, above = plain_tree([subroot for subroot, _ in built])
    return sorted((leaf, subroot, root, own + top) for t, (subroot, paths), top in zip(names, built, above)
                  for (*_, leaf), own in zip(sorted(trees[t]), paths))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"en": 4097, "": 512, None: 1, "é": 513, "z": 65},
                                   {str(i): i % 3 + 1 for i in range(70)}])
def test_equals_plain_tree(spark, sizes):
    rows = [(i, tree, "root") for tree, size in sizes.items() for i in range(size)]
    rows += [(None, "a", None), (3, "a", None), (3, "a", None)]
    table = spark.createDataFrame(rows, "nth long, tree string, root string")
    hashed = table.withColumn("leaf", F.sha2(F.coalesce(F.col("nth").cast("string"), F.lit("None")), 256))
    proven = manifest.with_proofs(hashed, "tree", "nth", "leaf")
    got = proven.select("leaf", "subroot", "root", manifest.siblings(F.col("path"))).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert proven.where(manifest.fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_changed_rows_do_not_fit_their_proof(spark):
    table = spark.range(600).selectExpr("id", "id % 2 AS part", "sha2(string(id), 256) AS leaf")
    changed = F.sha2(F.concat(F.col("id").cast("string"), F.when(F.col("id") % 5 == 0, "!").otherwise("")), 256)
    proven = manifest.with_proofs(table, "part", "id", "leaf").withColumn("fits", manifest.fold(changed, F.col("path")) == F.col("root"))
    assert {r.id for r in proven.where("NOT fits").collect()} == set(range(0, 600, 5))


def test_row_hash_tells_values_apart(spark):
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("-", "ab"), ("é" * 30_000, None)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(manifest.row_hash(F.col("a"), F.col("b"))).collect()]
    part = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert got == [digest(part(a) + part(b)) for a, b in rows] and len(set(got)) == 5


def test_empty_table(spark):
    table = spark.createDataFrame([], "id long, tree string, leaf string")
    assert manifest.with_proofs(table, "tree", "id", "leaf").count() == 0
