"""Vocabulary and feature queries over prepared reviews.

The vocabulary is fitted on training rows only; validation and test rows are
transformed with it, so no held-out term ever enters it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import analyze_tokens
from starsift.operators.vocabulary import (fit_vocabulary as fit_vocab, restrict, tfidf_weights,
                                           top_vocabulary as top_vocab, with_idf)
from starsift.plans.common import IDS, PREPARED_REVIEWS_SQL, PREPARED_TERMS_SQL, prepared, tokenised_corpus
from starsift.sources.tables import read_reviews


def analyze_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectoriser's tokens of ``summary + ' ' + reviewText`` for every corpus row."""
    from starsift.functions.labels import combine_text
    df = read_reviews(spark, data_dir).select(combine_text("summary", "reviewText").alias("text"))
    return df.select("text", analyze_tokens("text").alias("tokens"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vocabulary: term, alphabetical term_id, df and cf."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    return fit_vocab(corpus.split_terms("train"))


def top_vocabulary(spark: SparkSession, data_dir: str, k: int = 3000) -> DataFrame:
    """The k training terms with the highest corpus count, numbered alphabetically."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    vocab = fit_vocab(corpus.split_terms("train"), with_ids=False)
    return top_vocab(vocab, k).select("term", "term_id", "cf")


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per prepared review over the training vocabulary (long sparse table)."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    vocab = fit_vocab(corpus.split_terms("train"), with_ids=False)
    return (restrict(corpus.terms, vocab)
            .select("review_key", "row_no", "split", "term", F.col("count").cast("long")))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights per prepared review, smoothed IDF, unit-length rows."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    train = corpus.split_docs("train")
    vocab = with_idf(fit_vocab(corpus.split_terms("train"), with_ids=False), train.count())
    weights = tfidf_weights(corpus.terms, vocab, IDS)
    return weights.select("review_key", "row_no", "split", "term", "weight")


def transform_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out row: distinct training terms, distinct unseen tokens, and emptiness."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    vocab = fit_vocab(corpus.split_terms("train"), with_ids=False).select(
        "term", F.lit(True).alias("_seen"))
    held = corpus.split_terms("validation", "test")
    per_doc = (held.join(vocab, "term", "left")
               .groupBy(*IDS).agg(F.count_if(F.col("_seen").isNotNull()).alias("n_terms"),
                                  F.count_if(F.col("_seen").isNull()).alias("n_unseen")))
    docs = corpus.split_docs("validation", "test").select(*IDS, "split")
    out = docs.join(per_doc, IDS, "left")
    return out.select(
        *IDS, "split",
        F.coalesce("n_terms", F.lit(0)).cast("int").alias("n_terms"),
        F.coalesce("n_unseen", F.lit(0)).cast("int").alias("n_unseen"),
        (F.coalesce("n_terms", F.lit(0)) == 0).alias("empty"))


# Reference SQL: the vectoriser's tokens of summary + ' ' + body.
ANALYZE_TOKENS_SQL = """
SELECT summary || ' ' || reviewText AS text,
       regexp_extract_all(lower(summary || ' ' || reviewText), '[\\p{L}\\p{N}_]{2,}') AS tokens
FROM review_corpus
"""

# Reference SQL: the training vocabulary with document and corpus counts, numbered by term.
FIT_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, df, cf
FROM (SELECT term, count(*) AS df, sum(count) AS cf FROM ({PREPARED_TERMS_SQL})
      WHERE split = 'train' GROUP BY term)
"""

# Reference SQL: the 3,000 training terms of highest corpus count, renumbered by term.
TOP_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, cf
FROM (SELECT term, sum(count) AS cf FROM ({PREPARED_TERMS_SQL}) WHERE split = 'train'
      GROUP BY term ORDER BY cf DESC, term LIMIT 3000)
"""

# Reference SQL: term counts of every prepared review over the training vocabulary.
BAG_OF_WORDS_SQL = f"""
WITH t AS ({PREPARED_TERMS_SQL})
SELECT review_key, row_no, split, term, count FROM t
WHERE term IN (SELECT term FROM t WHERE split = 'train')
"""

# Reference SQL: smoothed TF-IDF weights over the training vocabulary, unit-length rows.
TFIDF_SQL = f"""
WITH t AS ({PREPARED_TERMS_SQL}),
     n AS (SELECT count(*) AS n FROM ({PREPARED_REVIEWS_SQL}) WHERE split = 'train'),
     idf AS (SELECT term, ln((1 + (SELECT n FROM n)) * 1.0 / (1 + count(*))) + 1 AS idf
             FROM t WHERE split = 'train' GROUP BY term),
     w AS (SELECT review_key, row_no, split, t.term, count * idf AS raw FROM t JOIN idf USING (term))
SELECT review_key, row_no, split, term,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_key, row_no)) AS weight
FROM w
"""

# Reference SQL: per held-out row, distinct training terms, distinct unseen tokens, emptiness.
TRANSFORM_HELDOUT_SQL = f"""
WITH t AS ({PREPARED_TERMS_SQL}),
     vocab AS (SELECT DISTINCT term FROM t WHERE split = 'train'),
     held AS (SELECT review_key, row_no, split FROM ({PREPARED_REVIEWS_SQL}) WHERE split <> 'train'),
     c AS (SELECT t.review_key, t.row_no,
                  count(*) FILTER (WHERE v.term IS NOT NULL) AS n_terms,
                  count(*) FILTER (WHERE v.term IS NULL) AS n_unseen
           FROM t LEFT JOIN vocab v USING (term) WHERE t.split <> 'train'
           GROUP BY t.review_key, t.row_no)
SELECT held.review_key, held.row_no, held.split,
       CAST(coalesce(n_terms, 0) AS INTEGER) AS n_terms, CAST(coalesce(n_unseen, 0) AS INTEGER) AS n_unseen,
       coalesce(n_terms, 0) = 0 AS empty
FROM held LEFT JOIN c USING (review_key, row_no)
"""
