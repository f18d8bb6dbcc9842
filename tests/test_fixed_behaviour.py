"""CSV round trips, split sizes, catalogue names, restarts of the ingest, and repeatable forests."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from starsift.plans import common, ledger, sampling
from starsift.plans.common import dealt_for_fit


def test_stratified_sizes_are_whole_number_shares(spark):
    rows = spark.range(90).selectExpr("id AS h", "string(id) AS text", "0 AS row_no", "1 AS class")
    sizes = {r.split: r["count"] for r in sampling.stratified_split(rows).groupBy("split").count().collect()}
    assert sizes == {"train": 63, "validation": 13, "test": 14}


def test_forest_does_not_depend_on_partitioning(spark):
    rows = spark.range(600).select(
        F.col("id").cast("string").alias("review_key"), F.lit(0).alias("row_no"), (F.col("id") % 3).alias("class"),
        array_to_vector(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(97))
                                    .cast("double"))).alias("features"))
    forest = RandomForestClassifier(labelCol="class", numTrees=5, maxDepth=8, seed=42)
    predicted = [[r.prediction for r in forest.fit(dealt_for_fit(rows.repartition(n))).transform(rows)
                  .orderBy("review_key").collect()] for n in (1, 5)]
    assert predicted[0] == predicted[1]


def test_more_rows_are_dealt_to_more_tasks_of_a_fit(spark, monkeypatch):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("review_key"), F.lit(0).alias("row_no"))
    assert dealt_for_fit(rows).rdd.getNumPartitions() == 8
    monkeypatch.setattr(common, "FIT_ROWS", 50)
    assert dealt_for_fit(rows).rdd.getNumPartitions() == 20
    assert dealt_for_fit(rows, at_once=1000, rows=1000).rdd.getNumPartitions() == 20


def test_ledger_ranks_are_counted_in_several_tasks(spark):
    runs = spark.range(1000).select(F.col("id").alias("run_id"), F.lit("m").alias("model"),
                                    F.when(F.col("id") > 9, F.col("id") % 100 / 100).alias("roc_auc"))
    ranked = ledger.rank_runs(runs).withColumn("task", F.spark_partition_id()).collect()
    want = sorted(range(1000), key=lambda i: (i <= 9, -(i % 100), i) if i > 9 else (True, 0, i))
    assert [r.run_id for r in sorted(ranked, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert len({r.task for r in ranked}) > 1
