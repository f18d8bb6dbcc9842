"""Exact deduplication against a plain grouping by text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.llm import exact_dedup

SCHEMA = "doc_id long, text string, key string, bucket string"

ROWS = [(1, "a b", "x", None), (2, "a b", "y", None), (3, "a  b", None, None), (4, None, None, None),
        (5, "", None, None), (6, "é" * 50_000, None, None), (7, "é" * 50_000, None, None), (7, "é" * 50_000, None, None),
        (None, "a b", None, None), (None, "no id", None, None), (8, "A b", None, None)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_marks_match_plain_grouping(spark):
    got = exact_dedup.mark_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS)


def test_colliding_keys_are_chained_and_told_apart(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    weak = lambda text: F.length(text) % 2  # two keys for all texts
    index = exact_dedup.build_index(docs, key=weak)
    assert index.entries.select("key").distinct().count() == 2
    got = exact_dedup.look_up(docs, index, key=weak).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS)


def test_overfull_buckets_split_until_they_fit(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    index = exact_dedup.build_index(docs, bucket_entries=100)
    held = [r["count"] for r in index.entries.groupBy("bucket").count().collect()]
    assert sum(held) == 3000 and max(held) <= 100 and len(held) > 30
    by_bucket = index.directory.groupBy("bucket").agg(F.countDistinct("depth").alias("n"))
    assert by_bucket.where("n > 1").count() == 0


def test_later_batch_reads_only_the_buckets_it_hits(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    index = exact_dedup.build_index(docs, bucket_entries=100)
    batch = spark.createDataFrame([(9000, "text 7"), (9001, "text 8"), (9002, "new")], "doc_id long, text string")
    found = exact_dedup.look_up(batch, index)
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found.collect()) == [(9000, 7, False), (9001, 8, False)]
    scan = found._jdf.queryExecution().executedPlan().toString()
    hit = re.search(r"PartitionFilters: \[.*?bucket#\d+L? (?:IN \(([\d,]+)\)|INSET ([\d, ]+))", scan)
    assert hit and len(re.findall(r"\d+", hit[1] or hit[2])) <= 3
    # Without the directory nothing is found.
    lost = exact_dedup.HashIndex(index.directory.where("false"), index.entries)
    assert exact_dedup.look_up(batch, lost).count() == 0


def test_drop_copies_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    out = exact_dedup.drop_copies(docs)
    assert out.columns == docs.columns
    assert sorted(r.text or "" for r in out.collect()) == sorted({t or "" for _, t, *_ in ROWS})


@pytest.mark.parametrize("run", [exact_dedup.mark_copies, exact_dedup.drop_copies])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_equals_reference_sql(spark, small_dir):
    import duckdb
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    want = con.sql(exact_dedup.EXACT_DEDUP_SQL).fetchall()
    got = exact_dedup.exact_dedup(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == sorted(want)
