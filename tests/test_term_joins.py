"""Long term tables joined with a vocabulary, and the searches and features built on them."""

import pytest

from pyspark.sql import functions as F

from starsift.operators import vocabulary
from starsift.plans import audits, models, nb_experiment
from starsift.plans.common import tokenised_corpus

# Made up for the tests; the last has no token.
REVIEWS = [("good fine good", 2), ("bad poor", 0), ("so so thing", 1), ("good thing", 2), ("poor bad bad", 0),
           ("thing so fine", 1), ("fine good great", 2), ("bad awful", 0), ("so thing", 1), ("", 2)]


@pytest.fixture
def reviews(spark):
    """Prepared reviews, in a session that broadcasts no table by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(f"r{i}", 0, i, "train", c, text) for i, (text, c) in enumerate(REVIEWS * 3)]
    yield spark.createDataFrame(rows, "review_key string, row_no int, h long, split string, class int, text string")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles_to_terms(df) -> bool:
    """Whether a join deals the rows of a long table out by their terms."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("SortMergeJoin" in line and "term#" in line for line in plan.splitlines())


def rows(df) -> list:
    return sorted(repr([round(x, 9) if isinstance(x, float) else x for x in row]) for row in df.collect())


@pytest.mark.parametrize("kind", ["counts", "tfidf"])
def test_features_leave_terms_with_their_reviews(reviews, kind, monkeypatch):
    corpus = tokenised_corpus(reviews)
    vocab = models.train_vocabulary(corpus)
    found = models.sparse_docs(corpus, vocab, kind)
    assert not shuffles_to_terms(found)
    monkeypatch.setattr(vocabulary, "SHIPPED_TERMS", 0)
    large = models.sparse_docs(corpus, vocab, kind)
    assert shuffles_to_terms(large) and rows(found) == rows(large)


def test_tfidf_weights_leave_terms_with_their_reviews(reviews):
    corpus = tokenised_corpus(reviews)
    vocab = models.train_vocabulary(corpus)
    assert not shuffles_to_terms(vocabulary.tfidf_weights(corpus.terms, vocab, ["review_key", "row_no"]))


def test_terms_are_counted_inside_their_documents(spark):
    # Made up for the test: repeated, single, no and missing tokens.
    tokens = [("a", ["so", "good", "so", "so", "fine"]), ("b", ["fine"]), ("c", []), ("d", None)]
    counted = vocabulary.doc_terms(spark.createDataFrame(tokens, "id string, tokens array<string>"), ["id"])
    assert "Aggregate" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counted.collect())) == [("a", "fine", 1), ("a", "good", 1), ("a", "so", 3), ("b", "fine", 1)]


def shuffles_to_folds(df) -> bool:
    """Whether a join deals the rows of a long table out by fold and term."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any("SortMergeJoin [fold#" in line and "term#" in line for line in plan.splitlines())


def test_mislabelled_reviews_keep_their_terms(reviews, monkeypatch):
    found = audits.mislabelled(reviews, folds=3)
    assert not shuffles_to_folds(found)
    monkeypatch.setattr(vocabulary, "SHIPPED_TERMS", 0)
    large = audits.mislabelled(reviews, folds=3)
    assert shuffles_to_folds(large) and found.count() and rows(found) == rows(large)


def test_naive_bayes_grid_sends_its_weights_to_the_reviews(reviews, monkeypatch):
    docs = reviews.withColumn("fold", F.pmod("h", F.lit(2)).cast("int"))
    values = tokenised_corpus(docs).terms.join(docs.select("review_key", "fold"), "review_key").withColumn(
        "x", F.col("count") / 3)
    counts = docs.groupBy("fold").agg(*[F.count_if(F.col("class") == c).cast("double").alias(f"n{c}") for c in range(3)])
    weights, consts = nb_experiment.point_weights(nb_experiment.term_stats(values, "fold"), counts, 11, "fold")
    held = docs.select("review_key", "row_no", "class", "fold"), values.select("review_key", "row_no", "fold", "term", "x")
    found = nb_experiment.grid_hits(*held, weights, consts, "fold")
    assert not shuffles_to_folds(found)
    monkeypatch.setattr(vocabulary, "SHIPPED_TERMS", 0)
    large = nb_experiment.grid_hits(*held, weights, consts, "fold")
    assert shuffles_to_folds(large) and found.count() == 30
