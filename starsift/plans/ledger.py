"""Experiment-ledger reports: runs ranked by a metric, and the best run per model.

The ledger holds one row per logged run, and a run may be logged twice
identically, so each report first keeps one row per ``run_id``.  Ranks are
counted across range partitions, so no task needs the whole ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.ordinal import with_ordinal
from starsift.sources.tables import read_table

METRICS = ("grid_score", "f1_score", "accuracy", "precision", "roc_auc")

# Reference SQL: runs ranked by AUC, best first, nulls last, ties by run id.
RANK_RESULTS_SQL = """
WITH runs AS (SELECT DISTINCT run_id, model, roc_auc FROM run_ledger)
SELECT run_id, model, roc_auc AS value,
       CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_id) AS INTEGER) AS rank
FROM runs
"""

# Reference SQL: the best run per (model, dataset) by AUC, then F1, then run id.
LEDGER_LEADERBOARD_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_ledger WHERE roc_auc IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, dataset
                               ORDER BY roc_auc DESC, f1_score DESC NULLS LAST, run_id) AS pos,
         count(*) OVER (PARTITION BY model, dataset) AS runs
  FROM runs)
SELECT model, dataset, run_id, params, roc_auc, f1_score, runs FROM ranked WHERE pos = 1
"""


def distinct_runs(ledger: DataFrame) -> DataFrame:
    """One row per run; repeated log lines of a run are identical."""
    return ledger.dropDuplicates(["run_id"])


def rank_runs(ledger: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """run_id, model, value of ``metric`` and rank (1 = best, nulls last, ties by run_id)."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    runs = distinct_runs(ledger).select("run_id", "model", F.col(metric).alias("value"))
    ranked = with_ordinal(runs, [F.desc_nulls_last("value"), F.asc("run_id")], "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def rank_results(spark: SparkSession, data_dir: str, metric: str = "roc_auc") -> DataFrame:
    """Logged runs sorted by a metric, best first, renumbered from 1."""
    return rank_runs(read_table(spark, data_dir, "run_ledger"), metric)


def leaderboard(ledger: DataFrame) -> DataFrame:
    """Best run per (model, dataset) by AUC, then F1 (nulls lowest), then run_id."""
    runs = distinct_runs(ledger).where(F.col("roc_auc").isNotNull())
    # Rank key: AUC, then F1 with nulls lowest.  The best key per group is found
    # by one aggregation; among rows sharing it the smallest run_id wins.
    ranked = runs.select("*", F.struct(
        F.col("roc_auc"),
        F.when(F.col("f1_score").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("has_f1"),
        F.coalesce(F.col("f1_score"), F.lit(0.0)).alias("f1")).alias("_key"))
    top = ranked.groupBy("model", "dataset").agg(
        F.max("_key").alias("_best"), F.count(F.lit(1)).alias("runs"))
    winners = (ranked.join(top, ["model", "dataset"])
               .where(F.col("_key") == F.col("_best"))
               .groupBy("model", "dataset", "runs")
               .agg(F.min_by(F.struct("run_id", "params", "roc_auc", "f1_score"), F.col("run_id")).alias("w")))
    return winners.select("model", "dataset", "w.run_id", "w.params", "w.roc_auc", "w.f1_score",
                          F.col("runs").cast("long").alias("runs"))


def ledger_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best logged run per model and dataset by AUC, with its parameters."""
    return leaderboard(read_table(spark, data_dir, "run_ledger"))
