"""Evaluation of saved scoring runs: metrics, ROC curves and a leaderboard.

Input rows that repeat exactly are counted once.  Classes are 0 (negative),
1 (neutral) and 2 (positive), with probabilities p_negative, p_neutral,
p_positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import PROB_COLS
from starsift.operators import metrics, roc
from starsift.sources.tables import read_table

CLASSES = (0, 1, 2)
RUN = ["run_id"]


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_scores with exact repeats removed."""
    return read_table(spark, data_dir, "model_scores").select(
        "run_id", "row_id", "label", "prediction", *PROB_COLS).distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine (actual, predicted) cells per run, zero cells included."""
    return metrics.confusion_matrix(scores(spark, data_dir), RUN, CLASSES)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy per run."""
    s = scores(spark, data_dir)
    out = s.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                  F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    return out.select("run_id", F.col("n").cast("long"), F.col("correct").cast("long"),
                      (F.col("correct") / F.col("n")).alias("accuracy"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    return metrics.classification_report(scores(spark, data_dir), RUN, CLASSES)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision and F1 per run."""
    m = metrics.summary_metrics(scores(spark, data_dir), RUN, CLASSES)
    return m.select("run_id", "precision_weighted", "f1_weighted")


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of class precision and recall per run."""
    m = metrics.summary_metrics(scores(spark, data_dir), RUN, CLASSES)
    return m.select("run_id", "macro_precision", "macro_recall")


def binarized(s: DataFrame) -> DataFrame:
    """(run_id, row_id, class, is_pos, score) for runs that carry probabilities."""
    with_probs = (s.groupBy("run_id").agg(F.count(PROB_COLS[0]).alias("_k"))
                   .where(F.col("_k") > 0).select("run_id"))
    entries = F.array(*[F.struct(F.lit(c).alias("class"),
                                 (F.col("label") == c).cast("int").alias("is_pos"),
                                 F.col(p).alias("score")) for c, p in zip(CLASSES, PROB_COLS)])
    return (s.join(with_probs, "run_id", "left_semi")
             .select("run_id", "row_id", F.inline(entries)))


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot true class per scored row, paired with that class's probability."""
    return binarized(scores(spark, data_dir))


def _class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.score_counts(binarized(scores(spark, data_dir)), ["run_id", "class"])


def roc_curve_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC points for each class of each run."""
    pts = roc.roc_points(_class_counts(spark, data_dir), ["run_id", "class"])
    return pts.select("run_id", "class", "point_no", "threshold", "fpr", "tpr")


def auc_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each one-vs-rest curve."""
    return roc.auc(_class_counts(spark, data_dir), ["run_id", "class"])


def macro_auc(bin_scores: DataFrame) -> DataFrame:
    """Plain mean of class AUCs per run, with the number of classes averaged."""
    per = roc.auc(roc.score_counts(bin_scores, ["run_id", "class"]), ["run_id", "class"])
    return per.groupBy("run_id").agg(F.avg("auc").alias("auc_macro"),
                                     F.count(F.lit(1)).cast("int").alias("n_classes"))


def auc_ovr_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean one-vs-rest AUC per run that has probabilities."""
    return macro_auc(binarized(scores(spark, data_dir)))


def roc_micro(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curve over all (row, class) pairs per run, with its area on every row."""
    counts = roc.score_counts(binarized(scores(spark, data_dir)), ["run_id"])
    pts = roc.roc_points(counts, ["run_id"])
    area = roc.auc(counts, ["run_id"]).withColumnRenamed("auc", "auc_micro")
    return pts.join(area, "run_id").select("run_id", "point_no", "threshold", "fpr", "tpr", "auc_micro")


def roc_macro_curve(spark: SparkSession, data_dir: str, grid: int = 1000) -> DataFrame:
    """Class curves averaged on a 1,000-point FPR grid, with the area of the mean curve."""
    pts = roc.roc_points(_class_counts(spark, data_dir), ["run_id", "class"])
    mean = roc.macro_curve(pts, ["run_id"], "class", grid)
    area = roc.trapezoid(mean, ["run_id"], "grid_no", "fpr", "mean_tpr").withColumnRenamed(
        "area", "auc_macro_curve")
    return mean.join(area, "run_id").select("run_id", F.col("grid_no").cast("int"), "fpr",
                                            "mean_tpr", "auc_macro_curve")


def evaluate_runs(s: DataFrame) -> DataFrame:
    """Accuracy, weighted F1 and precision, macro recall and macro AUC per run, ranked by AUC."""
    m = metrics.summary_metrics(s, RUN, CLASSES)
    per = roc.auc(roc.score_counts(binarized(s), ["run_id", "class"]), ["run_id", "class"])
    # Null when any class of the run lacks a curve.
    auc = per.groupBy("run_id").agg(F.avg("auc").alias("roc_auc"), F.count(F.lit(1)).alias("_k"))
    present = s.groupBy("run_id").agg(F.size(F.collect_set("label")).alias("_present"))
    auc = auc.join(present, "run_id").select(
        "run_id", F.when(F.col("_k") == F.col("_present"), F.col("roc_auc")).alias("roc_auc"))
    out = m.join(auc, "run_id", "left").select(
        "run_id", F.col("n").cast("long").alias("n_rows"), "accuracy", "f1_weighted",
        "precision_weighted", "macro_recall", "roc_auc")
    # One row per run: a bounded table, so a global window is fine.
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("run_id"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def evaluate_score_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard of scoring runs, written as a table and returned."""
    from starsift.session import output_dir
    board = evaluate_runs(scores(spark, data_dir))
    path = out_dir or output_dir(spark, "score_leaderboard")
    board.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL building block: scored rows with exact repeats removed.
DISTINCT_SCORES_SQL = """
SELECT DISTINCT run_id, row_id, label, prediction, p_negative, p_neutral, p_positive FROM model_scores
"""

# Reference SQL: every (run, actual, predicted) cell, zero cells included.
CONFUSION_MATRIX_SQL = f"""
WITH s AS ({DISTINCT_SCORES_SQL}),
     cells AS (SELECT r.run_id, a.c AS actual, p.c AS predicted
               FROM (SELECT DISTINCT run_id FROM s) r, (VALUES (0), (1), (2)) a(c), (VALUES (0), (1), (2)) p(c))
SELECT cells.run_id, CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted,
       count(s.run_id) AS n
FROM cells LEFT JOIN s ON s.run_id = cells.run_id AND s.label = actual AND s.prediction = predicted
GROUP BY cells.run_id, actual, predicted
"""

# Reference SQL: rows, correct rows and accuracy per run.
ACCURACY_SQL = f"""
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct,
       count(*) FILTER (WHERE label = prediction) * 1.0 / count(*) AS accuracy
FROM ({DISTINCT_SCORES_SQL}) GROUP BY run_id
"""

# Reference SQL building block: per-class precision, recall, F1 and support of each run.
PER_CLASS_SQL = f"""
WITH s AS ({DISTINCT_SCORES_SQL}),
     k AS (SELECT r.run_id, c.c AS class,
                  (SELECT count(*) FROM s x WHERE x.run_id = r.run_id AND x.label = c.c) AS support,
                  (SELECT count(*) FROM s x WHERE x.run_id = r.run_id AND x.prediction = c.c) AS predicted,
                  (SELECT count(*) FROM s x WHERE x.run_id = r.run_id AND x.label = c.c
                                               AND x.prediction = c.c) AS tp,
                  (SELECT count(*) FROM s x WHERE x.run_id = r.run_id) AS n
           FROM (SELECT DISTINCT run_id FROM s) r, (VALUES (0), (1), (2)) c(c)),
     pr AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp * 1.0 / predicted END AS precision,
                      CASE WHEN support = 0 THEN 0.0 ELSE tp * 1.0 / support END AS recall FROM k)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

# Reference SQL: support-weighted precision and F1 per run.
WEIGHTED_METRICS_SQL = f"""
SELECT run_id, sum(precision * support) / sum(support) AS precision_weighted,
       sum(f1 * support) / sum(support) AS f1_weighted
FROM ({PER_CLASS_SQL}) GROUP BY run_id
"""

# Reference SQL: unweighted mean of class precision and recall per run.
MACRO_METRICS_SQL = f"""
SELECT run_id, avg(precision) AS macro_precision, avg(recall) AS macro_recall
FROM ({PER_CLASS_SQL}) GROUP BY run_id
"""

# Reference SQL: per-class rows plus accuracy, macro and weighted rows per run.
CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({PER_CLASS_SQL})
SELECT run_id, CAST(class AS VARCHAR) AS name, precision, recall, f1, support FROM p
UNION ALL
SELECT run_id, 'accuracy', sum(tp) * 1.0 / max(n), sum(tp) * 1.0 / max(n), sum(tp) * 1.0 / max(n), max(n)
FROM p GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM p GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), max(n)
FROM p GROUP BY run_id
"""

# Reference SQL building block: one-vs-rest (row, class) pairs of runs with probabilities.
BINARIZED_SQL = f"""
WITH s AS ({DISTINCT_SCORES_SQL}),
     runs AS (SELECT run_id FROM s GROUP BY run_id HAVING count(p_negative) > 0)
SELECT run_id, row_id, CAST(c AS INTEGER) AS class, CAST(label = c AS INTEGER) AS is_pos,
       CASE c WHEN 0 THEN p_negative WHEN 1 THEN p_neutral ELSE p_positive END AS score
FROM s JOIN runs USING (run_id), (VALUES (0), (1), (2)) k(c)
"""

# Reference SQL: Mann-Whitney AUC (ties half) of each class curve of each run.
AUC_PER_CLASS_SQL = f"""
WITH b AS ({BINARIZED_SQL}),
     g AS (SELECT run_id, class, score, sum(is_pos) AS pos, sum(1 - is_pos) AS neg
           FROM b WHERE score IS NOT NULL GROUP BY run_id, class, score),
     c AS (SELECT *, sum(pos) OVER (PARTITION BY run_id, class ORDER BY score DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM g)
SELECT run_id, class, sum(neg * (coalesce(above, 0) + 0.5 * pos)) / (sum(pos) * sum(neg)) AS auc
FROM c GROUP BY run_id, class HAVING sum(pos) > 0 AND sum(neg) > 0
"""

# Reference SQL: mean class AUC per run with probabilities.
AUC_OVR_MACRO_SQL = f"""
SELECT run_id, avg(auc) AS auc_macro, CAST(count(*) AS INTEGER) AS n_classes
FROM ({AUC_PER_CLASS_SQL}) GROUP BY run_id
"""

# Reference SQL: the run leaderboard by macro AUC.
EVALUATE_SCORE_RUNS_SQL = f"""
WITH p AS ({PER_CLASS_SQL}),
     m AS (SELECT run_id, max(n) AS n_rows, sum(tp) * 1.0 / max(n) AS accuracy,
                  sum(f1 * support) / sum(support) AS f1_weighted,
                  sum(precision * support) / sum(support) AS precision_weighted,
                  avg(recall) AS macro_recall FROM p GROUP BY run_id),
     present AS (SELECT run_id, count(DISTINCT label) AS k FROM ({DISTINCT_SCORES_SQL}) GROUP BY run_id),
     a AS (SELECT run_id, avg(auc) AS auc, count(*) AS k FROM ({AUC_PER_CLASS_SQL}) GROUP BY run_id),
     j AS (SELECT m.*, CASE WHEN a.k = present.k THEN a.auc END AS roc_auc
           FROM m JOIN present USING (run_id) LEFT JOIN a USING (run_id))
SELECT *, CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_id) AS INTEGER) AS rank FROM j
"""
