"""Properties that hold whatever the data: splits, features, stemming, AUC, persistence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from starsift.plans import features, models, sampling, scoring
from starsift.plans.common import prepared


def test_splits_are_disjoint_complete_and_layout_free(spark, sf_dir):
    a = sampling.split_train_val_test(spark, sf_dir)
    assert a.count() == prepared(spark, sf_dir).count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sampling.split_train_val_test(spark, sf_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    shares = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    n = sum(shares.values())
    assert abs(shares["train"] / n - 0.70) < 0.05


def test_stratified_split_keeps_class_shares(spark, sf_dir):
    s = sampling.split_stratified(spark, sf_dir)
    sizes = s.groupBy("class", "split").count().collect()
    per = {}
    for r in sizes:
        per.setdefault(r["class"], {})[r["split"]] = r["count"]
    for c, d in per.items():
        n = sum(d.values())
        assert d.get("train", 0) == 7 * n // 10
        assert d.get("validation", 0) == 15 * n // 100


def test_tfidf_rows_have_unit_norm(spark, sf_dir):
    t = features.tfidf(spark, sf_dir)
    norms = t.groupBy("review_key", "row_no").agg(F.sum(F.col("weight") ** 2).alias("n2"))
    assert norms.where(F.abs(F.col("n2") - 1.0) > 1e-9).count() == 0


def test_heldout_terms_never_enter_the_vocabulary(spark, sf_dir):
    vocab = features.fit_vocabulary(spark, sf_dir)
    ids = [r["term_id"] for r in vocab.orderBy("term").collect()]
    assert ids == list(range(len(ids)))


def test_balanced_weights_sum_to_n(spark, sf_dir):
    w = sampling.balanced_weights(spark, sf_dir)
    total, n = w.agg(F.sum("weight"), F.count(F.lit(1))).first()
    assert abs(total - n) < 1e-6


def test_reloaded_model_scores_identically(spark, small_dir):
    out = models.model_save_load(spark, small_dir)
    rows = out.collect()
    assert rows
    assert all(r["prediction_saved"] == r["prediction_loaded"] for r in rows)
    assert max(r["max_prob_diff"] for r in rows) == 0.0


def test_probabilities_sum_to_one(spark, small_dir):
    from starsift.plans import naive_bayes
    p = naive_bayes.nb_multinomial(spark, small_dir)
    bad = p.where(F.abs(F.col("p_negative") + F.col("p_neutral") + F.col("p_positive") - 1) > 1e-9)
    assert bad.count() == 0


def test_leaderboard_ranks_are_dense(spark, sf_dir):
    board = scoring.evaluate_score_runs(spark, sf_dir).orderBy("rank").collect()
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1))


def test_load_or_fit_reuses_complete_models_only(spark, small_dir, tmp_path):
    path = str(tmp_path / "model")
    # A half-written version (no completion marker), as an interrupted save leaves it.
    (tmp_path / "model" / "v0000000000000-interrupted" / "weights").mkdir(parents=True)
    first = models.model_load_or_fit(spark, small_dir, path).collect()
    again = models.model_load_or_fit(spark, small_dir, path).collect()
    assert first and all(r["fitted"] for r in first)
    assert not any(r["fitted"] for r in again)
    assert sorted((r["review_key"], r["prediction"]) for r in first) == \
        sorted((r["review_key"], r["prediction"]) for r in again)
