"""Feature vectors against the fitted vectoriser, and the least quality that classifiers must reach."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators.vectors import vectorizer
from starsift.plans import models, naive_bayes
from starsift.plans.common import IDS, prepared, tokenised_corpus


def macro_f1(scored) -> float:
    """Mean F1 of the three classes, worked out by hand."""
    f1 = []
    for c in range(3):
        hit = ((scored.label == c) & (scored.prediction == c)).sum()
        f1.append(2 * hit / max(1, (scored.label == c).sum() + (scored.prediction == c).sum()))
    return float(np.mean(f1))


@pytest.mark.parametrize("kind", ["tfidf", "counts"])
def test_vectors_from_tables_equal_those_of_the_vectoriser(spark, small_dir, kind):
    corpus = tokenised_corpus(prepared(spark, small_dir))
    fitted = vectorizer(models.train_vocabulary(corpus), kind).transform(corpus.docs)
    want = {(r.review_key, r.row_no): r.features for r in fitted.select(*IDS, "features").collect()}
    got = {(r.review_key, r.row_no): r.features for r in models.featurize(corpus, kind).select(*IDS, "features").collect()}
    assert got.keys() == want.keys()
    for key, vector in want.items():
        assert got[key].size == vector.size
        assert (got[key].indices == vector.indices).all()
        assert np.allclose(got[key].values, vector.values)


@pytest.mark.parametrize("k", [None, 50])
def test_features_leave_the_texts_behind(spark, small_dir, k):
    assert models.featurize(tokenised_corpus(prepared(spark, small_dir)), k=k).columns == [*IDS, "split", "class", "features"]


def test_tokenised_reviews_keep_one_text(spark, small_dir):
    kept = tokenised_corpus(prepared(spark, small_dir)).docs.columns
    assert "text" in kept and not {"reviewText", "summary"} & {*kept}


def test_verified_flag_is_the_last_feature(spark, small_dir):
    docs = prepared(spark, small_dir)
    want = {(r.review_key, r.row_no): float(bool(r.verified)) for r in docs.collect()}
    got = models.append_feature(spark, small_dir).collect()
    assert {(r.review_key, r.row_no): r.verified_value for r in got} == want
    terms = models.train_vocabulary(tokenised_corpus(docs)).count()
    assert {r["size"] for r in got} == {terms + 1}


def test_linear_svm_and_forest_beat_the_largest_class(spark, sf_dir):
    svm = models.svm_linear(spark, sf_dir).toPandas()
    floor = macro_f1(svm.assign(prediction=2))
    assert macro_f1(svm) > floor
    bayes = naive_bayes.nb_multinomial(spark, sf_dir).select(
        F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]
    assert (svm.label == svm.prediction).mean() >= bayes - 0.05
    forest = models.random_forest(spark, sf_dir).toPandas()
    assert macro_f1(forest) > floor
    assert np.allclose(forest[["p_negative", "p_neutral", "p_positive"]].sum(axis=1), 1)


def test_boosted_trees_beat_the_largest_class(spark, small_dir):
    scored = models.boosted_trees(spark, small_dir, rounds=5).toPandas()
    assert macro_f1(scored) > macro_f1(scored.assign(prediction=2))
    assert np.allclose(scored[["p_negative", "p_neutral", "p_positive"]].sum(axis=1), 1)
