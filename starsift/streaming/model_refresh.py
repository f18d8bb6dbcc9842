"""A naive Bayes sentiment model that follows the reviews as they land.

Naive Bayes needs only counts: how often each term occurs in the texts of each class, and how
many reviews a class has.  Each micro-batch adds the counts of its new reviews to those of the
last model and saves the sum as the next one, so the model equals one trained on everything.

Three things can change what a landed line is worth, and all are settled by what was kept:

* A review is known by its file and line number.  Of several good copies the one that landed
  first counts, then the smaller line.  If an earlier copy lands late, the counts of the copy
  that it replaces are taken back.
* Reviews that are equal in all fields count once.  The number of lines that hold a review is
  kept by its digest; its text counts from the first holder on, until the last one is replaced.
* A batch that is run again after a stop starts from the model before it and overwrites its own
  folders only.

Defined results: reviews without one to five whole stars, or without a body or summary, add
nothing, but do stand in for later copies.  With no reviews at all, the model has equal priors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import combine_text, label_zero_based
from starsift.functions.text import analyze_tokens
from starsift.operators import naive_bayes as nb
from starsift.operators.persistence import NaiveBayesTextModel, complete_versions, read_meta
from starsift.sources.review_dump import KEY, LANDING_ORDER, first_good_copies, parse_lines
from starsift.sources.tables import REVIEW_FIELDS
from starsift.streaming.review_ingest import loaded_part, run_stream, write_batch

COUNTS = ["n_negative", "n_neutral", "n_positive"]
LINES = "src_file string, line_no long, landed_at timestamp, line string, part int, batch_id long"
HOLDERS = "digest string, change long, batch_id long"
# The term under which a model keeps its numbers of reviews.
REVIEWS = ""


def _digest() -> Column:
    """The same for reviews that are equal in all fields, with nulls equal and ``style`` as a set."""
    fields = [F.array_sort(F.map_entries(c)).alias(c) if c == "style" else F.col(c) for c in REVIEW_FIELDS]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def _held(parsed: DataFrame, change: int) -> DataFrame:
    """The usable reviews of parsed lines, each held by one line more or less."""
    usable = F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0) & F.col("reviewText").isNotNull() & F.col("summary").isNotNull()
    return parsed.where(usable).select(
        _digest().alias("digest"), label_zero_based("overall").alias("class"),
        combine_text("summary", "reviewText").alias("text"), F.lit(change).cast("long").alias("change"))


def count_terms(reviews: DataFrame) -> DataFrame:
    """``term`` and its occurrences in each class, for reviews with ``class``, ``text`` and a ``sign`` of 1 or -1."""
    terms = F.explode(F.array_append(analyze_tokens("text"), F.lit(REVIEWS))).alias("term")
    return reviews.select("class", "sign", terms).groupBy("term").agg(
        *[F.sum(F.when(F.col("class") == i, F.col("sign")).otherwise(0)).alias(name) for i, name in enumerate(COUNTS)])


def model_of(counts: DataFrame, alpha: float = 1.0) -> NaiveBayesTextModel:
    """The classifier that follows from a table of counts."""
    row = counts.where(F.col("term") == REVIEWS).first()
    reviews = {c: row[name] for c, name in zip(nb.CLASSES, COUNTS)} if row else {}
    sums = counts.where(F.col("term") != REVIEWS).select(
        "term", *[F.col(name).cast("double").alias(f"s{c}") for c, name in zip(nb.CLASSES, COUNTS)])
    priors = nb.log_priors(reviews, fit_prior=any(reviews.values()))
    return NaiveBayesTextModel(nb.multinomial_weights(sums, alpha), priors, alpha)


class ModelRefresh:
    """``foreachBatch`` sink that adds a micro-batch to the model in ``target_dir``."""

    def __init__(self, target_dir: str, alpha: float = 1.0):
        self.target_dir = target_dir.rstrip("/")
        self.alpha = alpha

    def _new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The parsed lines that count from now on, each with the copy that it replaces, if any."""
        new = first_good_copies(batch)
        earlier = loaded_part(batch.sparkSession, f"{self.target_dir}/lines", LINES, batch, batch_id)
        if earlier is None:
            return new.withColumn("replaced", F.lit(None).cast("struct<landed_at:timestamp,line:string>"))
        first = earlier.groupBy(*KEY).agg(F.min(F.struct(*LANDING_ORDER)).alias("replaced"))
        return (new.join(first, KEY, "left")
                .where(F.col("replaced").isNull() | (F.struct(*LANDING_ORDER) < F.col("replaced"))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{self.target_dir}/holders"
        new = self._new_lines(batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(new.select(*KEY, *LANDING_ORDER), f"{self.target_dir}/lines", batch_id)
        replaced = parse_lines(new.where("replaced IS NOT NULL").select(*KEY, "replaced.*"))
        changed = (_held(new, 1).unionByName(_held(replaced, -1)).groupBy("digest")
                   .agg(F.sum("change").alias("change"), F.first("class").alias("class"), F.first("text").alias("text"))
                   .where("change != 0").persist(StorageLevel.MEMORY_AND_DISK))
        changed.select("digest", "change").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        # Equal reviews can come from any file, so this reads all digests, but no texts.
        earlier = spark.read.schema(HOLDERS).parquet(path).where(F.col("batch_id") < batch_id)
        before = earlier.join(changed, "digest", "left_semi").groupBy("digest").agg(F.sum("change").alias("before"))
        held = F.coalesce("before", F.lit(0))
        sign = (held + F.col("change") > 0).cast("long") - (held > 0).cast("long")
        counts = count_terms(changed.join(before, "digest", "left").withColumn("sign", sign).where("sign != 0"))
        last = self._model_before(spark, batch_id)
        if last is not None:
            counts = counts.unionByName(spark.read.parquet(f"{last}/counts"))
        none = spark.range(1).select(F.lit(REVIEWS).alias("term"), *[F.lit(0).cast("long").alias(c) for c in COUNTS])
        counts = (counts.unionByName(none).groupBy("term").agg(*[F.sum(c).alias(c) for c in COUNTS])
                  .where((F.col("term") == REVIEWS) | (sum(map(F.col, COUNTS)) > 0)).persist(StorageLevel.MEMORY_AND_DISK))
        model_of(counts, self.alpha).save(f"{self.target_dir}/model", {"counts": counts}, {"batch_id": batch_id})
        for table in (counts, changed, new):
            table.unpersist()

    def _model_before(self, spark: SparkSession, batch_id: int) -> str | None:
        """The newest model that earlier batches saved."""
        versions = reversed(complete_versions(spark, f"{self.target_dir}/model"))
        return next((v for v in versions if read_meta(spark, v)["batch_id"] < batch_id), None)


def refresh_model(spark: SparkSession, landing_path: str, target_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Add all that has landed so far to the model, then stop; progress is kept in ``checkpoint_dir``."""
    run_stream(spark, landing_path, ModelRefresh(target_dir), checkpoint_dir, max_files_per_trigger)


def refreshed_model(spark: SparkSession, target_dir: str) -> NaiveBayesTextModel:
    """The current model, ready to score texts."""
    return NaiveBayesTextModel.load(spark, f"{target_dir.rstrip('/')}/model")


def model_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current model's counts: one row for each term, and one with an empty term for the reviews."""
    newest = complete_versions(spark, f"{target_dir.rstrip('/')}/model")[-1]
    return spark.read.parquet(f"{newest}/counts").select("term", *COUNTS)
