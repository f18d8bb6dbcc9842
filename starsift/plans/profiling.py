"""Corpus audit and profiling queries: projections, filters, labels and counts.

Each is a single scan with partial aggregation; only the few output rows are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.functions.labels import combine_text as join_texts
from starsift.functions.labels import label_named as named, label_signed as signed
from starsift.functions.labels import label_zero_based
from starsift.operators import prepare
from starsift.operators.ordinal import with_ordinal
from starsift.plans.common import PREPARED_REVIEWS_SQL, prepared
from starsift.sources.tables import MODEL_FIELDS, REVIEW_FIELDS, read_reviews

UNUSED_FIELDS = [c for c in REVIEW_FIELDS if c not in MODEL_FIELDS]
STAR_BUCKETS = ["1", "2", "3", "4", "5", "other"]


def project_columns(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                    drop: list[str] | None = None) -> DataFrame:
    """Keep the modelling columns (or drop the named unused ones); unknown names are errors."""
    df = read_reviews(spark, data_dir)
    if drop is not None:
        missing = [c for c in drop if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
        return df.drop(*drop)
    keep = keep or MODEL_FIELDS
    missing = [c for c in keep if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*keep)


def drop_null_rows(spark: SparkSession, data_dir: str, subset: list[str] | None = None) -> DataFrame:
    """Modelling columns of rows with no null in ``subset`` (default: all four)."""
    return read_reviews(spark, data_dir).select(*MODEL_FIELDS).na.drop(subset=subset or MODEL_FIELDS)


def filter_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified-purchase reviews only; false and null are dropped."""
    return read_reviews(spark, data_dir).where(F.col("verified"))


def filter_rating(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float | None = None,
                  cls: int | None = None) -> DataFrame:
    """Reviews with lo <= overall (<= hi), or, when ``cls`` is given, of that class."""
    df = read_reviews(spark, data_dir)
    if cls is not None:
        return df.where(label_zero_based("overall") == cls)
    cond = F.col("overall") >= lo
    if hi is not None:
        cond = cond & (F.col("overall") <= hi)
    return df.where(cond)


def label_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """-1 / 0 / 1 from the stars."""
    return read_reviews(spark, data_dir).select("overall", signed("overall").alias("signed"))


def label_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """negative / neutral / positive from the stars."""
    return read_reviews(spark, data_dir).select("overall", named("overall").alias("sentiment"))


def label_mapped(spark: SparkSession, data_dir: str, base: int = 0) -> DataFrame:
    """Exact star ratings recoded to zero- or one-based classes."""
    if base not in (0, 1):
        raise ValueError("base must be 0 or 1")
    return read_reviews(spark, data_dir).select("overall", label_zero_based("overall", base).alias("label"))


def combine_text(spark: SparkSession, data_dir: str, order: str = "summary_body") -> DataFrame:
    """Summary and body joined into one model text; null if either is null."""
    parts = {"summary_body": ("summary", "reviewText", " "),
             "body_summary": ("reviewText", "summary", " "),
             "body_summary_nospace": ("reviewText", "summary", "")}
    if order not in parts:
        raise ValueError(f"order must be one of {sorted(parts)}, got {order!r}")
    a, b, sep = parts[order]
    return read_reviews(spark, data_dir).select("reviewText", "summary",
                                                join_texts(a, b, sep).alias("combined"))


def missing_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a body or a summary, once per missing field, with the reason."""
    df = read_reviews(spark, data_dir)
    reasons = F.filter(F.array(F.when(F.col("reviewText").isNull(), F.lit("no_reviewText")),
                               F.when(F.col("summary").isNull(), F.lit("no_summary"))),
                       lambda r: r.isNotNull())
    return (df.where(F.col("reviewText").isNull() | F.col("summary").isNull())
              .select(*REVIEW_FIELDS, F.explode(reasons).alias("reason")))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row distinct reviews (nulls equal, style maps by content)."""
    return prepare.dedup_rows(read_reviews(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, distinct rows and the rows that repeat an earlier one."""
    return prepare.duplicate_summary(read_reviews(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, in one aggregate unpivoted to (column, nulls)."""
    df = read_reviews(spark, data_dir)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("nulls"))
                        for c in df.columns])
    return wide.select(F.inline(entries))


def _as_text(col, dtype) -> "F.Column":
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def value_counts(spark: SparkSession, data_dir: str, column: str = "overall") -> DataFrame:
    """Frequency of each non-null value of a plain column, most frequent first, ranked."""
    df = read_reviews(spark, data_dir)
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.MapType, T.ArrayType, T.StructType)):
        raise ValueError(f"column {column!r} is not of a plain type")
    counts = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                .select(_as_text(F.col(column), dtype).alias("value"), "n"))
    ranked = with_ordinal(counts, [F.desc("n"), F.asc("value")], "_ord")
    return ranked.select("value", F.col("n").cast("long"), (F.col("_ord") + 1).cast("int").alias("rank"))


def row_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each whole modelling row, skipping rows with a null."""
    return (read_reviews(spark, data_dir).select(*MODEL_FIELDS).na.drop()
            .groupBy(*MODEL_FIELDS).agg(F.count(F.lit(1)).alias("n")))


def _star_bucket(col) -> "F.Column":
    return (F.when(col == 1.0, F.lit("1")).when(col == 2.0, F.lit("2")).when(col == 3.0, F.lit("3"))
            .when(col == 4.0, F.lit("4")).when(col == 5.0, F.lit("5")).otherwise(F.lit("other")))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage per star bucket 1..5 and 'other', empty buckets shown."""
    df = read_reviews(spark, data_dir)
    wide = df.agg(F.count(F.lit(1)).alias("total"),
                  *[F.count_if(_star_bucket(F.col("overall")) == b).alias(f"b{b}") for b in STAR_BUCKETS])
    entries = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(f"b{b}").cast("long").alias("n"))
                        for b in STAR_BUCKETS])
    out = wide.select("total", F.inline(entries))
    pct = F.coalesce(F.try_divide(F.col("n") * 100.0, F.col("total")), F.lit(0.0))
    return out.select("bucket", "n", pct.alias("pct"))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star counts rolled up into sentiment classes, with subtotals and a grand total."""
    df = read_reviews(spark, data_dir).where(F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    df = df.select(named("overall").alias("sentiment"), F.col("overall").cast("int").alias("stars"))
    return df.rollup("sentiment", "stars").agg(F.count(F.lit(1)).cast("long").alias("n"))


def verified_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified reviews as a percentage of all reviews."""
    df = read_reviews(spark, data_dir)
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("verified")).alias("verified"))
    return out.select(F.col("rows").cast("long"), F.col("verified").cast("long"),
                      F.try_divide(F.col("verified") * 100.0, F.col("rows")).alias("pct"))


def missing_text_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing bodies plus missing summaries, and the number of rows affected."""
    df = read_reviews(spark, data_dir)
    out = df.agg(F.count_if(F.col("reviewText").isNull()).alias("no_body"),
                 F.count_if(F.col("summary").isNull()).alias("no_summary"),
                 F.count_if(F.col("reviewText").isNull() | F.col("summary").isNull()).alias("missing_rows"))
    return out.select(F.col("no_body").cast("long"), F.col("no_summary").cast("long"),
                      (F.col("no_body") + F.col("no_summary")).cast("long").alias("missing_fields"),
                      F.col("missing_rows").cast("long"))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column types, class count and split sizes of the prepared table."""
    reviews = read_reviews(spark, data_dir)
    types = spark.createDataFrame(
        [("type", f.name, None, f.dataType.simpleString()) for f in reviews.schema.fields],
        "item string, name string, value bigint, value_text string")
    pr = prepared(spark, data_dir)
    stats = pr.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                    F.collect_set("class").alias("classes"))
    splits = stats.select(F.lit("split").alias("item"), F.col("split").alias("name"),
                          F.col("n").cast("long").alias("value"), F.lit(None).cast("string").alias("value_text"))
    totals = stats.agg(F.sum("n").alias("rows"),
                       F.size(F.array_distinct(F.flatten(F.collect_list("classes")))).alias("k"))
    rows = totals.select(F.inline(F.array(
        F.struct(F.lit("rows").alias("item"), F.lit("all").alias("name"),
                 F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("value"),
                 F.lit(None).cast("string").alias("value_text")),
        F.struct(F.lit("classes").alias("item"), F.lit("all").alias("name"),
                 F.greatest(F.col("k"), F.lit(0)).cast("long").alias("value"),
                 F.lit(None).cast("string").alias("value_text")))))
    return rows.unionByName(types).unionByName(splits)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n prepared reviews by (review_key, text): a top-k, not a sample."""
    pr = prepared(spark, data_dir)
    return (pr.orderBy("review_key", "text").limit(n)
              .select("review_key", "class", "text", "split"))


# Reference SQL: the four modelling columns of every row.
PROJECT_COLUMNS_SQL = "SELECT overall, verified, reviewText, summary FROM review_corpus"

# Reference SQL: modelling columns of rows with none of them null.
DROP_NULL_ROWS_SQL = """
SELECT overall, verified, reviewText, summary FROM review_corpus
WHERE overall IS NOT NULL AND verified IS NOT NULL AND reviewText IS NOT NULL AND summary IS NOT NULL
"""

# Reference SQL: verified-purchase rows.
FILTER_VERIFIED_SQL = "SELECT * FROM review_corpus WHERE verified"

# Reference SQL: rows rated at least 0 stars.
FILTER_RATING_SQL = "SELECT * FROM review_corpus WHERE overall >= 0"

# Reference SQL: -1 / 0 / 1 labels, a null rating falling to 0.
LABEL_SIGNED_SQL = """
SELECT overall, CAST(CASE WHEN overall > 3 THEN 1 WHEN overall < 3 THEN -1 ELSE 0 END AS INTEGER) AS signed
FROM review_corpus
"""

# Reference SQL: sentiment names from stars.
LABEL_NAMED_SQL = """
SELECT overall, CASE WHEN overall <= 2 THEN 'negative' WHEN overall = 3 THEN 'neutral'
                     WHEN overall >= 4 THEN 'positive' END AS sentiment
FROM review_corpus
"""

# Reference SQL: zero-based classes for exact star ratings.
LABEL_MAPPED_SQL = """
SELECT overall, CAST(CASE WHEN overall IN (1, 2) THEN 0 WHEN overall = 3 THEN 1
                          WHEN overall IN (4, 5) THEN 2 END AS INTEGER) AS label
FROM review_corpus
"""

# Reference SQL: summary and body joined by one space, null if either is null.
COMBINE_TEXT_SQL = "SELECT reviewText, summary, summary || ' ' || reviewText AS combined FROM review_corpus"

# Reference SQL: one row per (row, missing text field).
MISSING_TEXT_ROWS_SQL = """
SELECT *, 'no_reviewText' AS reason FROM review_corpus WHERE reviewText IS NULL
UNION ALL
SELECT *, 'no_summary' AS reason FROM review_corpus WHERE summary IS NULL
"""

# Reference SQL: whole-row distinct rows, style compared by its entries.
DEDUP_ROWS_SQL = """
SELECT overall, verified, reviewTime, reviewerID, asin, map_from_entries(style_entries) AS style,
       reviewerName, reviewText, summary, unixReviewTime, vote, image
FROM (SELECT DISTINCT overall, verified, reviewTime, reviewerID, asin,
                      list_sort(map_entries(style)) AS style_entries, reviewerName, reviewText, summary,
                      unixReviewTime, vote, image
      FROM review_corpus)
"""

# Reference SQL: total rows, distinct rows and their difference.
DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM ({dedup})) AS distinct_rows,
       count(*) - (SELECT count(*) FROM ({dedup})) AS duplicates
FROM review_corpus
""".format(dedup=DEDUP_ROWS_SQL)

# Reference SQL: nulls per column.
NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM review_corpus"
    for c in REVIEW_FIELDS)

# Reference SQL: frequency of each rating value, most frequent first.
VALUE_COUNTS_SQL = """
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank
FROM (SELECT CAST(overall AS VARCHAR) AS value, count(*) AS n FROM review_corpus
      WHERE overall IS NOT NULL GROUP BY overall)
"""

# Reference SQL: frequency of each complete modelling row.
ROW_VALUE_COUNTS_SQL = """
SELECT overall, verified, reviewText, summary, count(*) AS n FROM review_corpus
WHERE overall IS NOT NULL AND verified IS NOT NULL AND reviewText IS NOT NULL AND summary IS NOT NULL
GROUP BY overall, verified, reviewText, summary
"""

# Reference SQL: count and share of each star bucket, empty buckets included.
RATING_DISTRIBUTION_SQL = """
WITH b AS (SELECT CASE WHEN overall IN (1, 2, 3, 4, 5) THEN CAST(CAST(overall AS INTEGER) AS VARCHAR)
                       ELSE 'other' END AS bucket FROM review_corpus),
     names AS (SELECT * FROM (VALUES ('1'), ('2'), ('3'), ('4'), ('5'), ('other')) t(bucket))
SELECT names.bucket, count(b.bucket) AS n,
       coalesce(count(b.bucket) * 100.0 / (SELECT count(*) FROM review_corpus), 0.0) AS pct
FROM names LEFT JOIN b ON names.bucket = b.bucket GROUP BY names.bucket
"""

# Reference SQL: star counts rolled up into sentiment classes, subtotals and a total.
SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment, stars, count(*) AS n
FROM (SELECT CASE WHEN overall <= 2 THEN 'negative' WHEN overall = 3 THEN 'neutral' ELSE 'positive' END
               AS sentiment, CAST(overall AS INTEGER) AS stars
      FROM review_corpus WHERE overall IN (1, 2, 3, 4, 5))
GROUP BY ROLLUP (sentiment, stars)
"""

# Reference SQL: verified rows as a percentage of all rows.
VERIFIED_SHARE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE verified) AS verified,
       count(*) FILTER (WHERE verified) * 100.0 / count(*) AS pct
FROM review_corpus
"""

# Reference SQL: missing bodies, missing summaries, their sum and the rows affected.
MISSING_TEXT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE reviewText IS NULL) AS no_body,
       count(*) FILTER (WHERE summary IS NULL) AS no_summary,
       count(*) FILTER (WHERE reviewText IS NULL) + count(*) FILTER (WHERE summary IS NULL) AS missing_fields,
       count(*) FILTER (WHERE reviewText IS NULL OR summary IS NULL) AS missing_rows
FROM review_corpus
"""

# Reference SQL: the five prepared reviews with the smallest (review_key, text).
PREVIEW_ROWS_SQL = f"""
SELECT review_key, class, text, split FROM ({PREPARED_REVIEWS_SQL}) ORDER BY review_key, text LIMIT 5
"""
