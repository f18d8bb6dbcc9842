"""Readers for the review tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve review fields, in the order the merged corpus holds them.
REVIEW_FIELDS = [
    "overall", "verified", "reviewTime", "reviewerID", "asin", "style",
    "reviewerName", "reviewText", "summary", "unixReviewTime", "vote", "image",
]

REVIEW_SCHEMA = T.StructType([
    T.StructField("overall", T.DoubleType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("style", T.MapType(T.StringType(), T.StringType())),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("vote", T.StringType()),
    T.StructField("image", T.ArrayType(T.StringType())),
])

# The four columns the models use.
MODEL_FIELDS = ["overall", "verified", "reviewText", "summary"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged review corpus with its twelve fields in canonical order."""
    return read_table(spark, data_dir, "review_corpus").select(*REVIEW_FIELDS)


def read_stop_words(spark: SparkSession, data_dir: str, list_name: str = "long") -> DataFrame:
    """Distinct words of one stop list."""
    sw = read_table(spark, data_dir, "stop_words")
    return sw.where(sw.list_name == list_name).select("word").distinct()
