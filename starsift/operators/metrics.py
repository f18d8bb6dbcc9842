"""Classification metrics computed in one aggregation per group of predictions.

All per-class counts (support, predicted, true positives) come out of one
grouped aggregate with map-side partial sums, so a run of any size costs one
small shuffle.  A zero denominator gives 0, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1, 2)


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def class_counts_long(pred: DataFrame, group_cols: list[str], classes=CLASSES,
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per (group, class): support, predicted, tp, and the group's n."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in classes:
        aggs += [F.count_if(F.col(label) == c).alias(f"sup{c}"),
                 F.count_if(F.col(prediction) == c).alias(f"pred{c}"),
                 F.count_if((F.col(label) == c) & (F.col(prediction) == c)).alias(f"tp{c}")]
    wide = pred.groupBy(*group_cols).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"sup{c}").alias("support"),
                                 F.col(f"pred{c}").alias("predicted"), F.col(f"tp{c}").alias("tp"))
                        for c in classes])
    return wide.select(*group_cols, "n", F.inline(entries))


def per_class_metrics(pred: DataFrame, group_cols: list[str], classes=CLASSES,
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per (group, class)."""
    long = class_counts_long(pred, group_cols, classes, label, prediction)
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("support"))
    out = long.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                          F.col("precision") + F.col("recall")))


def summary_metrics(pred: DataFrame, group_cols: list[str], classes=CLASSES,
                    label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: n, correct, accuracy, weighted and macro precision/recall/F1."""
    pc = per_class_metrics(pred, group_cols, classes, label, prediction)
    k = float(len(classes))
    return pc.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.sum("tp").alias("correct"),
        _safe_div(F.sum("tp"), F.first("n")).alias("accuracy"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision_weighted"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall_weighted"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_weighted"),
        (F.sum("precision") / k).alias("macro_precision"),
        (F.sum("recall") / k).alias("macro_recall"),
        (F.sum("f1") / k).alias("macro_f1"),
    )


def confusion_matrix(pred: DataFrame, group_cols: list[str], classes=CLASSES,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Every (group, actual, predicted) cell, zero cells included."""
    cells = [(a, p) for a in classes for p in classes]
    wide = pred.groupBy(*group_cols).agg(
        *[F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{a}_{p}")
          for a, p in cells])
    entries = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                 F.col(f"c{a}_{p}").cast("long").alias("n")) for a, p in cells])
    return wide.select(*group_cols, F.inline(entries))


def classification_report(pred: DataFrame, group_cols: list[str], classes=CLASSES,
                          label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: one row per class plus 'accuracy', 'macro avg' and 'weighted avg'."""
    pc = per_class_metrics(pred, group_cols, classes, label, prediction)
    per = pc.select(*group_cols, F.col("class").cast("string").alias("name"), "precision",
                    "recall", "f1", F.col("support").cast("long").alias("support"))
    k = float(len(classes))
    agg = pc.groupBy(*group_cols).agg(
        F.first("n").alias("n"), F.sum("tp").alias("correct"),
        (F.sum("precision") / k).alias("mp"), (F.sum("recall") / k).alias("mr"),
        (F.sum("f1") / k).alias("mf"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"))
    acc = _safe_div(F.col("correct"), F.col("n"))
    rows = F.array(
        F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("n").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("name"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("name"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                 F.col("n").cast("long").alias("support")))
    return per.unionByName(agg.select(*group_cols, F.inline(rows)))
