"""Deduplication and the prepared review table every model starts from.

Prepared reviews: distinct review rows (all twelve fields, nulls equal, the
``style`` map compared by its entries), labelled 0/1/2 from exact star ratings,
with both texts present, ``text = summary + ' ' + reviewText``, a natural key
``review_key = reviewerID|asin|unixReviewTime``, its hash ``h`` and a 70/15/15
split on ``h % 10000``.  Rows that share a review_key are told apart by
``row_no``, their rank in (review_key, text) order.

One hash exchange on ``review_key`` serves the deduplication and the row_no
window alike, because identical rows always share their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.hashing import h
from starsift.functions.labels import combine_text, label_zero_based
from starsift.sources.tables import REVIEW_FIELDS

SPLIT_SEED = "42"


def review_key(df_or_none=None) -> Column:
    """``reviewerID|asin|unixReviewTime``: the natural key of a review."""
    return F.concat_ws("|", F.col("reviewerID"), F.col("asin"),
                       F.col("unixReviewTime").cast("string"))


def _comparable(df: DataFrame) -> DataFrame:
    """Replace ``style`` by its sorted entry list so rows can be grouped."""
    return df.withColumn("style", F.array_sort(F.map_entries("style")))


def _restore(df: DataFrame) -> DataFrame:
    return df.withColumn("style", F.map_from_entries("style"))


def dedup_rows(reviews: DataFrame) -> DataFrame:
    """Whole-row distinct over the twelve fields; maps compare by content."""
    return _restore(_comparable(reviews.select(*REVIEW_FIELDS)).distinct()).select(*REVIEW_FIELDS)


def duplicate_summary(reviews: DataFrame) -> DataFrame:
    """One row: total rows, distinct rows and their difference."""
    grouped = (_comparable(reviews.select(*REVIEW_FIELDS))
               .groupBy(*REVIEW_FIELDS).agg(F.count(F.lit(1)).alias("n")))
    return (grouped.agg(F.sum("n").cast("long").alias("rows"),
                        F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "distinct_rows",
                    (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicates")))


def split_name(bucket: Column, train: int = 7000, validation: int = 8500) -> Column:
    """Map a 0..9999 bucket to 'train', 'validation' or 'test'."""
    return (F.when(bucket < train, F.lit("train"))
            .when(bucket < validation, F.lit("validation"))
            .otherwise(F.lit("test")))


def prepared_reviews(reviews: DataFrame, dedup: bool = True, verified_only: bool = False,
                     order: str = "summary_body") -> DataFrame:
    """The prepared review table.

    Columns: review_key, row_no, h, split, class, text, overall, verified,
    reviewText, summary.  ``order`` picks the model text ('summary_body' or
    'body_summary'); ``dedup`` can be turned off for recipes that train on
    the raw rows.
    """
    df = reviews.select(*REVIEW_FIELDS)
    df = df.where(F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0)
                  & F.col("reviewText").isNotNull() & F.col("summary").isNotNull())
    if verified_only:
        df = df.where(F.col("verified"))
    df = df.withColumn("review_key", review_key())
    df = df.repartition("review_key")
    if dedup:
        df = _comparable(df).distinct()
    if order == "summary_body":
        text = combine_text("summary", "reviewText")
    elif order == "body_summary":
        text = combine_text("reviewText", "summary")
    else:
        raise ValueError(f"order must be 'summary_body' or 'body_summary', got {order!r}")
    df = (df.withColumn("class", label_zero_based("overall"))
            .withColumn("text", text)
            .withColumn("h", h(SPLIT_SEED, F.col("review_key"))))
    w = Window.partitionBy("review_key").orderBy("text", "class", "verified", "reviewText")
    return (df.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))
              .withColumn("split", split_name(F.pmod(F.col("h"), F.lit(10000))))
              .select("review_key", "row_no", "h", "split", "class", "text", "overall",
                      "verified", "reviewText", "summary"))


def labelled_rows(reviews: DataFrame, verified_only: bool = False, body_only: bool = True) -> DataFrame:
    """Raw (not deduplicated) labelled rows for recipes that skip deduplication.

    Keeps rows with a 1-5 star class and a body; ``row_no`` still separates
    rows sharing a key, ordered by body text.
    """
    df = reviews.select(*REVIEW_FIELDS).where(F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0)
                                              & F.col("reviewText").isNotNull())
    if not body_only:
        df = df.where(F.col("summary").isNotNull())
    if verified_only:
        df = df.where(F.col("verified"))
    df = (df.withColumn("review_key", review_key())
            .withColumn("class", label_zero_based("overall"))
            .withColumn("h", h(SPLIT_SEED, F.col("review_key"))))
    w = Window.partitionBy("review_key").orderBy("reviewText", "summary", "class", "verified",
                                                 "vote", "reviewerName")
    return df.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))
