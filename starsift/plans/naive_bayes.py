"""Naive Bayes sentiment models on prepared reviews, scored on the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import PROB_COLS
from starsift.operators import naive_bayes as nb
from starsift.operators.vocabulary import (fit_vocabulary as fit_vocab, tfidf_weights, top_vocabulary as top_vocab,
                                           with_idf)
from starsift.plans.common import IDS, PREPARED_REVIEWS_SQL, PREPARED_TERMS_SQL, Corpus, prepared, tokenised_corpus

OUT = IDS + ["label", "prediction"] + PROB_COLS


def _test_docs(corpus: Corpus, split: str = "test") -> DataFrame:
    return corpus.split_docs(split).select(*IDS, F.col("class").alias("label"))


def multinomial_scores(corpus: Corpus, alpha: float = 1.0, fit_prior: bool = True,
                       train_split: str = "train", test_split: str = "test") -> DataFrame:
    """Fit multinomial NB on one split's counts and score another's."""
    counts = nb.class_counts(corpus.split_docs(train_split))
    sums = nb.class_term_sums(corpus.split_terms(train_split))
    weights = nb.multinomial_weights(sums, alpha)
    const = nb.log_priors(counts, fit_prior)
    scored = nb.score_terms(_test_docs(corpus, test_split), corpus.split_terms(test_split),
                            weights, IDS, const)
    return nb.finish_scores(scored).select(*OUT)


def nb_multinomial(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on training term counts; test rows with class probabilities."""
    return multinomial_scores(tokenised_corpus(prepared(spark, data_dir)), alpha)


def nb_complement(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                  norm: bool = False) -> DataFrame:
    """Complement naive Bayes: each class weighted by the other classes' term counts."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    sums = nb.class_term_sums(corpus.split_terms("train"))
    weights = nb.complement_weights(sums, alpha, norm)
    const = {c: 0.0 for c in nb.CLASSES}
    scored = nb.score_terms(_test_docs(corpus), corpus.split_terms("test"), weights, IDS, const)
    return nb.finish_scores(scored).select(*OUT)


def nb_bernoulli(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                 binarize: float = 0.0) -> DataFrame:
    """Bernoulli naive Bayes on term presence (count > binarize); absent terms score too."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    counts = nb.class_counts(corpus.split_docs("train"))
    present = corpus.split_terms("train").where(F.col("count") > binarize).withColumn("one", F.lit(1.0))
    vocab = fit_vocab(corpus.split_terms("train"), with_ids=False).select("term")
    sums = vocab.join(nb.class_term_sums(present, "one"), "term", "left").na.fill(0.0)
    weights, absent = nb.bernoulli_model(sums, counts, alpha)
    prior = nb.log_priors(counts)
    const = {c: prior[c] + absent[c] for c in nb.CLASSES}
    test_terms = (corpus.split_terms("test").where(F.col("count") > binarize)
                  .withColumn("one", F.lit(1.0)))
    scored = nb.score_terms(_test_docs(corpus), test_terms, weights, IDS, const, value_col="one")
    return nb.finish_scores(scored).select(*OUT)


def capped_tfidf(corpus: Corpus, k: int, train_split: str = "train") -> tuple[DataFrame, DataFrame]:
    """TF-IDF over the k most frequent training terms; returns (weights, vocabulary)."""
    train_terms = corpus.split_terms(train_split)
    full = fit_vocab(train_terms, with_ids=False)
    top = top_vocab(full, k)
    n = corpus.split_docs(train_split).count()
    # Document frequencies are those of the kept terms, over the training rows.
    vocab = with_idf(top.select("term", "term_id", "cf").join(full.select("term", "df"), "term"), n)
    weights = tfidf_weights(corpus.terms, vocab, IDS)
    return weights, vocab


def nb_gaussian(spark: SparkSession, data_dir: str, var_smoothing: float = 1e-9,
                k: int = 3000) -> DataFrame:
    """Gaussian naive Bayes over dense TF-IDF of the k most frequent training terms."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    weights, vocab = capped_tfidf(corpus, k)
    counts = nb.class_counts(corpus.split_docs("train"))
    train_w = weights.where(F.col("split") == "train")
    sums = vocab.select("term").join(
        nb.class_term_sums(train_w, "weight", squares=True), "term", "left").na.fill(0.0)
    model, const = nb.gaussian_model(sums, counts, var_smoothing)
    prior = nb.log_priors(counts)
    const = {c: prior[c] + const[c] for c in nb.CLASSES}
    scored = nb.score_terms(_test_docs(corpus), weights.where(F.col("split") == "test"),
                            model, IDS, const, value_col="weight")
    return nb.finish_scores(scored).select(*OUT)


# Reference SQL: multinomial naive Bayes (alpha 1) fitted on training counts, scoring test rows.
NB_MULTINOMIAL_SQL = f"""
WITH pr AS ({PREPARED_REVIEWS_SQL}),
     t AS ({PREPARED_TERMS_SQL}),
     vocab AS (SELECT DISTINCT term FROM t WHERE split = 'train'),
     nv AS (SELECT count(*) AS v FROM vocab),
     classes AS (SELECT * FROM (VALUES (0), (1), (2)) c(class)),
     nct AS (SELECT term, class, sum(count) AS n FROM t WHERE split = 'train' GROUP BY term, class),
     nc AS (SELECT c.class, coalesce(sum(nct.n), 0) AS n FROM classes c LEFT JOIN nct USING (class)
            GROUP BY c.class),
     prior AS (SELECT c.class, ln(count(pr.class) * 1.0 / (SELECT count(*) FROM pr WHERE split = 'train')) AS lp
               FROM classes c LEFT JOIN pr ON pr.class = c.class AND pr.split = 'train' GROUP BY c.class),
     w AS (SELECT vocab.term, c.class,
                  ln((coalesce(nct.n, 0) + 1.0) / (nc.n + (SELECT v FROM nv))) AS w
           FROM vocab CROSS JOIN classes c JOIN nc ON nc.class = c.class
           LEFT JOIN nct ON nct.term = vocab.term AND nct.class = c.class),
     test AS (SELECT review_key, row_no, class AS label FROM pr WHERE split = 'test'),
     dots AS (SELECT t.review_key, t.row_no, w.class, sum(t.count * w.w) AS d
              FROM t JOIN w ON w.term = t.term WHERE t.split = 'test' GROUP BY t.review_key, t.row_no, w.class),
     joint AS (SELECT test.review_key, test.row_no, test.label, c.class, prior.lp + coalesce(dots.d, 0) AS s
               FROM test CROSS JOIN classes c JOIN prior ON prior.class = c.class
               LEFT JOIN dots ON dots.review_key = test.review_key AND dots.row_no = test.row_no
                              AND dots.class = c.class),
     wide AS (SELECT review_key, row_no, label,
                     max(s) FILTER (WHERE class = 0) AS s0, max(s) FILTER (WHERE class = 1) AS s1,
                     max(s) FILTER (WHERE class = 2) AS s2
              FROM joint GROUP BY review_key, row_no, label)
SELECT review_key, row_no, label,
       CAST(CASE WHEN s0 >= s1 AND s0 >= s2 THEN 0 WHEN s1 >= s2 THEN 1 ELSE 2 END AS INTEGER) AS prediction,
       exp(s0 - greatest(s0, s1, s2)) / (exp(s0 - greatest(s0, s1, s2)) + exp(s1 - greatest(s0, s1, s2))
                                         + exp(s2 - greatest(s0, s1, s2))) AS p_negative,
       exp(s1 - greatest(s0, s1, s2)) / (exp(s0 - greatest(s0, s1, s2)) + exp(s1 - greatest(s0, s1, s2))
                                         + exp(s2 - greatest(s0, s1, s2))) AS p_neutral,
       exp(s2 - greatest(s0, s1, s2)) / (exp(s0 - greatest(s0, s1, s2)) + exp(s1 - greatest(s0, s1, s2))
                                         + exp(s2 - greatest(s0, s1, s2))) AS p_positive
FROM wide
"""


def _softmax_sql(body: str) -> str:
    """Prediction and softmax probabilities from per-class scores s0, s1, s2 of ``body``."""
    top = "greatest(s0, s1, s2)"
    total = f"(exp(s0 - {top}) + exp(s1 - {top}) + exp(s2 - {top}))"
    return f"""
SELECT review_key, row_no, label,
       CAST(CASE WHEN s0 >= s1 AND s0 >= s2 THEN 0 WHEN s1 >= s2 THEN 1 ELSE 2 END AS INTEGER) AS prediction,
       exp(s0 - {top}) / {total} AS p_negative, exp(s1 - {top}) / {total} AS p_neutral,
       exp(s2 - {top}) / {total} AS p_positive
FROM ({body})
"""


# Reference SQL: complement naive Bayes (alpha 1, no normalisation) scoring test rows.
NB_COMPLEMENT_SQL = _softmax_sql(f"""
WITH pr AS ({PREPARED_REVIEWS_SQL}),
     t AS ({PREPARED_TERMS_SQL}),
     classes AS (SELECT * FROM (VALUES (0), (1), (2)) c(class)),
     vocab AS (SELECT DISTINCT term FROM t WHERE split = 'train'),
     nct AS (SELECT term, class, sum(count) AS n FROM t WHERE split = 'train' GROUP BY term, class),
     m AS (SELECT vocab.term, c.class,
                  (SELECT coalesce(sum(n), 0) FROM nct x WHERE x.term = vocab.term AND x.class <> c.class) + 1.0 AS m
           FROM vocab CROSS JOIN classes c),
     w AS (SELECT term, class, -ln(m / sum(m) OVER (PARTITION BY class)) AS w FROM m),
     test AS (SELECT review_key, row_no, class AS label FROM pr WHERE split = 'test'),
     dots AS (SELECT t.review_key, t.row_no, w.class, sum(t.count * w.w) AS d
              FROM t JOIN w ON w.term = t.term WHERE t.split = 'test' GROUP BY t.review_key, t.row_no, w.class)
SELECT test.review_key, test.row_no, test.label,
       coalesce(max(d) FILTER (WHERE class = 0), 0) AS s0, coalesce(max(d) FILTER (WHERE class = 1), 0) AS s1,
       coalesce(max(d) FILTER (WHERE class = 2), 0) AS s2
FROM test LEFT JOIN dots USING (review_key, row_no)
GROUP BY test.review_key, test.row_no, test.label
""")

# Reference SQL: Bernoulli naive Bayes (alpha 1, presence of a term) scoring test rows.
NB_BERNOULLI_SQL = _softmax_sql(f"""
WITH pr AS ({PREPARED_REVIEWS_SQL}),
     t AS ({PREPARED_TERMS_SQL}),
     classes AS (SELECT * FROM (VALUES (0), (1), (2)) c(class)),
     vocab AS (SELECT DISTINCT term FROM t WHERE split = 'train'),
     nc AS (SELECT c.class, count(pr.class) AS n FROM classes c
            LEFT JOIN pr ON pr.class = c.class AND pr.split = 'train' GROUP BY c.class),
     df AS (SELECT term, class, count(*) AS k FROM t WHERE split = 'train' GROUP BY term, class),
     p AS (SELECT vocab.term, nc.class, (coalesce(df.k, 0) + 1.0) / (nc.n + 2.0) AS p
           FROM vocab CROSS JOIN nc LEFT JOIN df ON df.term = vocab.term AND df.class = nc.class),
     base AS (SELECT nc.class, ln(nc.n * 1.0 / (SELECT sum(n) FROM nc)) + (SELECT sum(ln(1 - p)) FROM p
                                                                       WHERE p.class = nc.class) AS b FROM nc),
     test AS (SELECT review_key, row_no, class AS label FROM pr WHERE split = 'test'),
     dots AS (SELECT t.review_key, t.row_no, p.class, sum(ln(p.p) - ln(1 - p.p)) AS d
              FROM t JOIN p ON p.term = t.term WHERE t.split = 'test' GROUP BY t.review_key, t.row_no, p.class),
     s AS (SELECT test.review_key, test.row_no, test.label, base.class, base.b + coalesce(dots.d, 0) AS s
           FROM test CROSS JOIN base
           LEFT JOIN dots ON dots.review_key = test.review_key AND dots.row_no = test.row_no
                          AND dots.class = base.class)
SELECT review_key, row_no, label, max(s) FILTER (WHERE class = 0) AS s0,
       max(s) FILTER (WHERE class = 1) AS s1, max(s) FILTER (WHERE class = 2) AS s2
FROM s GROUP BY review_key, row_no, label
""")
