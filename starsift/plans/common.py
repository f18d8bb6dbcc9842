"""Building blocks shared by the query plans: prepared reviews with tokens and term counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import analyze_tokens
from starsift.operators.prepare import prepared_reviews
from starsift.operators.vocabulary import doc_terms
from starsift.sources.tables import read_reviews

IDS = ["review_key", "row_no"]


@dataclass
class Corpus:
    """Prepared reviews (``docs``) and their term counts (``terms``)."""
    docs: DataFrame
    terms: DataFrame

    def split_docs(self, *names: str) -> DataFrame:
        return self.docs.where(F.col("split").isin(*names))

    def split_terms(self, *names: str) -> DataFrame:
        return self.terms.where(F.col("split").isin(*names))


def prepared(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Prepared reviews of the corpus in ``data_dir``."""
    return prepared_reviews(read_reviews(spark, data_dir), **kwargs)


def tokenised_corpus(docs: DataFrame, text_col: str = "text", persist: bool = True) -> Corpus:
    """Tokenise ``text_col`` with the vectoriser's analyser and count terms per document.

    The documents keep that text alone, not the parts it was joined from.
    """
    docs = docs.drop(*{"reviewText", "summary"} - {text_col})
    with_tokens = docs.withColumn("tokens", analyze_tokens(text_col))
    terms = doc_terms(with_tokens, IDS + ["split", "class"])
    if persist:
        docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
        terms = terms.persist(StorageLevel.MEMORY_AND_DISK)
    return Corpus(docs=docs, terms=terms)


def run_concurrently(fn, items: list, parallelism: int = 4) -> list:
    """Run ``fn`` over ``items`` as concurrent Spark jobs from driver threads, in order.

    Independent model fits on small inputs are dominated by per-job latency;
    submitting them from several threads lets the scheduler overlap them, as
    ``CrossValidator(parallelism=...)`` does.
    """
    from concurrent.futures import ThreadPoolExecutor
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(fn, items))


def release(*frames: DataFrame) -> None:
    """Unpersist cached intermediate tables once a configuration is done with them."""
    for f in frames:
        f.unpersist()


# Reference SQL for the prepared reviews (a subquery the other reference queries build on):
# distinct rows (style compared as its sorted entries), 1-5 star classes, both texts present,
# text = summary + ' ' + body, the md5-based split hash and row_no within a review_key.
PREPARED_REVIEWS_SQL = """
SELECT review_key,
       CAST(row_number() OVER (PARTITION BY review_key
                               ORDER BY text, class, verified NULLS FIRST, reviewText) - 1 AS INTEGER) AS row_no,
       h,
       CASE WHEN h % 10000 < 7000 THEN 'train' WHEN h % 10000 < 8500 THEN 'validation'
            ELSE 'test' END AS split,
       class, text, overall, verified, reviewText, summary
FROM (
  SELECT *, CAST('0x' || substr(md5('42:' || review_key), 1, 15) AS BIGINT) AS h
  FROM (
    SELECT reviewerID || '|' || asin || '|' || CAST(unixReviewTime AS VARCHAR) AS review_key,
           CAST(CASE WHEN overall IN (1, 2) THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS INTEGER) AS class,
           summary || ' ' || reviewText AS text, overall, verified, reviewText, summary
    FROM (SELECT DISTINCT overall, verified, reviewTime, reviewerID, asin,
                          list_sort(map_entries(style)) AS style_entries, reviewerName, reviewText,
                          summary, unixReviewTime, vote, image
          FROM review_corpus)
    WHERE overall IN (1, 2, 3, 4, 5) AND reviewText IS NOT NULL AND summary IS NOT NULL))
"""

# Reference SQL for the vectoriser's tokens of the prepared reviews, one row per
# (row, term) with its count.
PREPARED_TERMS_SQL = f"""
SELECT review_key, row_no, split, class, term, count(*) AS count
FROM (SELECT review_key, row_no, split, class,
             unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
      FROM ({PREPARED_REVIEWS_SQL}))
GROUP BY review_key, row_no, split, class, term
"""


FIT_PARTITIONS = 8
# More rows than this a partition, and there are more partitions.
FIT_ROWS = 250_000


def dealt_for_fit(df: DataFrame, at_once: int | None = None, rows: int | None = None) -> DataFrame:
    """Training rows dealt out by key and sorted, for a model fit.

    MLlib draws its samples per partition, so the same rows in the same places give the
    same model however ``df`` was partitioned.  The number of partitions is the session's
    ``spark.starsift.fitPartitions`` (``FIT_PARTITIONS`` if unset); set it to the cores that
    a fit should use.  Fits that draw no samples can say how many run ``at_once``; then each
    gets its share of the cluster's cores.  No partition gets much more than ``FIT_ROWS`` rows, so
    what a task reads doesn't grow with the input.  ``rows`` is the number of rows, if known.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.starsift.fitPartitions", str(FIT_PARTITIONS)))
    if at_once:
        n = max(1, spark.sparkContext.defaultParallelism // at_once)
    n = max(n, -(-(df.count() if rows is None else rows) // FIT_ROWS))
    return df.repartition(n, *IDS).sortWithinPartitions(*IDS)
