"""Reproducible samples, splits, folds, class weights and rebalancing.

Membership depends only on hashes of each row's key (and, for rank-based
cuts, on a global order of (class, h, text)), so results do not change with
partitioning, cluster size or re-execution after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import bucket, h
from starsift.operators.ordinal import rank_within
from starsift.plans.common import PREPARED_REVIEWS_SQL, prepared

SAMPLE_SEED = "7"
# All that ranking needs: ranked rows are checkpointed, so other columns would be written for nothing.
RANKED = ["review_key", "row_no", "class", "h", "text"]


def sample_rows(pr: DataFrame, frac: float, seed: str = SAMPLE_SEED) -> DataFrame:
    """Rows with ``h(seed, review_key) % 10000 < frac * 10000``; a key's rows go together."""
    return pr.where(bucket(seed, F.col("review_key")) < F.lit(frac * 10000))


def sample_fraction(spark: SparkSession, data_dir: str, frac: float = 0.025,
                    seed: str = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of prepared reviews without replacement (2.5% or 15%)."""
    return sample_rows(prepared(spark, data_dir), frac, seed).select("review_key", "class", "text")


def two_way_split(pr: DataFrame, test_share: float = 0.25) -> DataFrame:
    """'test' when h % 10000 >= (1 - test_share) * 10000, else 'train'."""
    cut = round((1 - test_share) * 10000)
    return pr.withColumn("split", F.when(F.pmod(F.col("h"), F.lit(10000)) >= cut, F.lit("test"))
                         .otherwise(F.lit("train")))


def split_train_test(spark: SparkSession, data_dir: str, test_share: float = 0.25) -> DataFrame:
    """Two-way reproducible split with a test share of 0.2, 0.25 or 0.3."""
    if test_share not in (0.2, 0.25, 0.3):
        raise ValueError("test_share must be 0.2, 0.25 or 0.3")
    return two_way_split(prepared(spark, data_dir), test_share).select("review_key", "class", "split")


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way 70/15/15 reproducible split."""
    return prepared(spark, data_dir).select("review_key", "class", "split")


def stratified_split(pr: DataFrame, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """Within each class of n rows in (h, text) order: floor(0.7n) train, floor(0.15n) validation."""
    ranked = rank_within(pr, "class", ["h", "text", "row_no"], "_rank")
    sizes = ranked.groupBy("class").agg(F.count(F.lit(1)).alias("_n"))
    # One row per class label.
    ranked = ranked.join(F.broadcast(sizes), "class")
    # Whole numbers: 0.7 * 90 is a little less than 63 in floating point.
    n_train = F.floor(F.col("_n") * round(train * 10_000) / 10_000)
    n_val = F.floor(F.col("_n") * round(validation * 10_000) / 10_000)
    split = (F.when(F.col("_rank") < n_train, F.lit("train"))
             .when(F.col("_rank") < n_train + n_val, F.lit("validation"))
             .otherwise(F.lit("test")))
    return ranked.withColumn("split", split).drop("_rank", "_n")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 split made within each class."""
    pr = prepared(spark, data_dir).select(*RANKED)
    return stratified_split(pr).select("review_key", "class", "split")


def downsample(pr: DataFrame, frac: float = 0.21, majority: int = 2) -> DataFrame:
    """Every non-majority row, and the majority rows with h('7', key) % 10000 < frac * 10000."""
    keep = (F.col("class") != majority) | (bucket(SAMPLE_SEED, F.col("review_key")) < F.lit(frac * 10000))
    return pr.where(keep)


def downsample_majority(spark: SparkSession, data_dir: str, frac: float = 0.21) -> DataFrame:
    """A 21% reproducible sample of positive reviews, plus all others."""
    return downsample(prepared(spark, data_dir), frac).select("review_key", "class", "text")


def balanced(train: DataFrame) -> DataFrame:
    """Add ``weight = n / (K * n_class)``; weights of each class sum to n / K."""
    counts = {int(r[0]): int(r[1]) for r in train.groupBy("class").count().collect()}
    n, k = sum(counts.values()), len(counts)
    mapping = F.create_map(*[x for c, nc in counts.items() for x in (F.lit(c), F.lit(n / (k * nc)))])
    return train.withColumn("weight", mapping[F.col("class")])


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row, the class-balancing weight."""
    train = prepared(spark, data_dir).where(F.col("split") == "train")
    return balanced(train).select("review_key", "class", "weight")


def folds_with_texts(train: DataFrame, k: int = 3) -> DataFrame:
    """Each row's key, class, text and fold: rank within class by (h, text), fold = rank % k."""
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = rank_within(train.select(*RANKED), "class", ["h", "text", "row_no"], "_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("h", "_rank")


def folds(train: DataFrame, k: int = 3) -> DataFrame:
    """The fold of each row, by its key."""
    return folds_with_texts(train, k).drop("text")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Training rows assigned to k stratified cross-validation folds."""
    if k not in (2, 3, 5):
        raise ValueError("k must be 2, 3 or 5")
    train = prepared(spark, data_dir).where(F.col("split") == "train")
    return folds(train, k).select("review_key", "class", "fold")


def rebalance(train: DataFrame, frac: float = 0.21, majority: int = 2,
              shares: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """Downsample the majority, then draw other classes with replacement to fixed counts.

    With m majority rows kept, class c gets ``m * num // den`` draws; draw i is
    the class-c row of rank ``h(c-i, 'draw') % n_c`` in (h, text) order.  The
    draw list is generated by Spark (``range``) and equi-joined to the ranked
    rows, so nothing is collected.
    """
    shares = shares or {1: (4, 8), 0: (3, 8)}
    kept = train.where((F.col("class") == majority)
                       & (bucket(SAMPLE_SEED, F.col("review_key")) < F.lit(frac * 10000)))
    m = kept.count()
    others = train.where(F.col("class") != majority)
    ranked = rank_within(others.select(*RANKED), "class", ["h", "text", "row_no"], "_rank")
    sizes = {int(r[0]): int(r[1]) for r in others.groupBy("class").count().collect()}
    spark = train.sparkSession
    out = kept.select("review_key", "class", F.lit(None).cast("long").alias("draw"))
    for c, (num, den) in shares.items():
        n_draws, n_c = m * num // den, sizes.get(c, 0)
        if n_draws == 0 or n_c == 0:
            continue
        draws = spark.range(n_draws).select(
            F.col("id").alias("draw"), F.lit(c).alias("class"),
            F.pmod(h(F.concat(F.lit(f"{c}-"), F.col("id").cast("string")), F.lit("draw")),
                   F.lit(n_c)).alias("_rank"))
        picked = draws.join(ranked.where(F.col("class") == c).select("class", "_rank", "review_key"),
                            ["class", "_rank"])
        out = out.unionByName(picked.select("review_key", "class", "draw"))
    return out


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows rebalanced: 21% of positives, neutral and negative drawn with replacement."""
    train = prepared(spark, data_dir).where(F.col("split") == "train")
    return rebalance(train)


# Reference SQL: the 70/15/15 split of each prepared review.
SPLIT_TRAIN_VAL_TEST_SQL = f"SELECT review_key, class, split FROM ({PREPARED_REVIEWS_SQL})"

# Reference SQL: the two-way split with a 25% test share.
SPLIT_TRAIN_TEST_SQL = f"""
SELECT review_key, class, CASE WHEN h % 10000 >= 7500 THEN 'test' ELSE 'train' END AS split
FROM ({PREPARED_REVIEWS_SQL})
"""

# Reference SQL: a 70/15/15 split made within each class in (h, text) order.
SPLIT_STRATIFIED_SQL = f"""
SELECT review_key, class,
       CASE WHEN pos < floor(0.7 * n) THEN 'train'
            WHEN pos < floor(0.7 * n) + floor(0.15 * n) THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY class ORDER BY h, text, row_no) - 1 AS pos,
             count(*) OVER (PARTITION BY class) AS n
      FROM ({PREPARED_REVIEWS_SQL}))
"""

# Reference SQL: the reproducible 2.5% sample on the sampling hash.
SAMPLE_FRACTION_SQL = f"""
SELECT review_key, class, text FROM ({PREPARED_REVIEWS_SQL})
WHERE CAST('0x' || substr(md5('7:' || review_key), 1, 15) AS BIGINT) % 10000 < 250
"""

# Reference SQL: class-balancing weights of the training rows.
BALANCED_WEIGHTS_SQL = f"""
WITH t AS (SELECT * FROM ({PREPARED_REVIEWS_SQL}) WHERE split = 'train')
SELECT review_key, class,
       (SELECT count(*) FROM t) * 1.0 / ((SELECT count(DISTINCT class) FROM t) * count(*) OVER (PARTITION BY class))
         AS weight
FROM t
"""

# Reference SQL: three stratified folds of the training rows.
ASSIGN_FOLDS_SQL = f"""
SELECT review_key, class,
       CAST((row_number() OVER (PARTITION BY class ORDER BY h, text, row_no) - 1) % 3 AS INTEGER) AS fold
FROM ({PREPARED_REVIEWS_SQL}) WHERE split = 'train'
"""

# Reference SQL: every negative and neutral row, and 21% of the positive rows.
DOWNSAMPLE_MAJORITY_SQL = f"""
SELECT review_key, class, text FROM ({PREPARED_REVIEWS_SQL})
WHERE class <> 2 OR CAST('0x' || substr(md5('7:' || review_key), 1, 15) AS BIGINT) % 10000 < 2100
"""

# Reference SQL: kept positive training rows, then neutral and negative rows drawn with
# replacement by hashed rank.
REBALANCE_CLASSES_SQL = f"""
WITH train AS (SELECT * FROM ({PREPARED_REVIEWS_SQL}) WHERE split = 'train'),
     kept AS (SELECT review_key, class FROM train
              WHERE class = 2 AND CAST('0x' || substr(md5('7:' || review_key), 1, 15) AS BIGINT) % 10000 < 2100),
     ranked AS (SELECT review_key, class,
                       row_number() OVER (PARTITION BY class ORDER BY h, text, row_no) - 1 AS rk,
                       count(*) OVER (PARTITION BY class) AS n_c
                FROM train WHERE class IN (0, 1)),
     sizes AS (SELECT DISTINCT class, n_c FROM ranked),
     draws AS (SELECT class, unnest(range(0, (SELECT count(*) FROM kept) * num // 8)) AS draw
               FROM (VALUES (1, 4), (0, 3)) c(class, num)),
     picked AS (SELECT r.review_key, d.class, d.draw
                FROM draws d JOIN sizes s USING (class)
                JOIN ranked r ON r.class = d.class
                 AND r.rk = CAST('0x' || substr(md5(CAST(d.class AS VARCHAR) || '-' || CAST(d.draw AS VARCHAR)
                                                    || ':draw'), 1, 15) AS BIGINT) % s.n_c)
SELECT review_key, class, CAST(NULL AS BIGINT) AS draw FROM kept
UNION ALL
SELECT review_key, class, draw FROM picked
"""
