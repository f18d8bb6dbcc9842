"""Sentiment scores of newly landed reviews, kept up to date by a stream.

Each micro-batch is parsed like a whole dump and scored with a saved model.  A review is
known by its file and line number.  If several copies of it land, the good one that landed
first counts, then the smaller line, even if another copy was read and scored before it.

Scores are kept as a log with one folder for each micro-batch.  A batch leaves out reviews of
which the log already has the same or an earlier copy, and a replayed batch overwrites only its
own folder; so stops, restarts and re-deliveries change nothing.  Reading the log picks the
earliest copy of each review.  No watermark is used, so late lines count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import PROB_COLS, combine_text, label_zero_based
from starsift.operators.persistence import NaiveBayesTextModel
from starsift.sources.review_dump import KEY, LANDING_ORDER, first_good_copies
from starsift.streaming.review_ingest import loaded_part, run_stream, write_batch

SCORES = ["label", "prediction", *PROB_COLS]
LOG = ("src_file string, line_no long, landed_at timestamp, line string, label int, prediction int, "
       "p_negative double, p_neutral double, p_positive double, part int, batch_id long")


class ScoreLog:
    """``foreachBatch`` sink that scores a micro-batch with the model saved in ``model_dir``."""

    def __init__(self, target_dir: str, model_dir: str):
        self.path = f"{target_dir.rstrip('/')}/scores"
        self.model_dir = model_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reviews = first_good_copies(batch)
        earlier = loaded_part(spark, self.path, LOG, batch, batch_id)
        if earlier is not None:
            held = earlier.groupBy(*KEY).agg(F.min(F.struct(*LANDING_ORDER)).alias("_held"))
            reviews = (reviews.join(held, KEY, "left")
                       .where(F.col("_held").isNull() | (F.struct(*LANDING_ORDER) < F.col("_held"))).drop("_held"))
        docs = reviews.select(*KEY, *LANDING_ORDER, combine_text("summary", "reviewText").alias("text"),
                              label_zero_based("overall").alias("label"))
        scored = NaiveBayesTextModel.load(spark, self.model_dir).transform(docs.where("text IS NOT NULL"), KEY)
        # A review without text has no score, but it does stand in for later copies.
        unscored = docs.where("text IS NULL").select(*KEY, *LANDING_ORDER)
        write_batch(scored.select(*KEY, *LANDING_ORDER, *SCORES).unionByName(unscored, allowMissingColumns=True),
                    self.path, batch_id)


def score_landed(spark: SparkSession, landing_path: str, target_dir: str, checkpoint_dir: str, model_dir: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Score all that has landed so far, then stop; progress is kept in ``checkpoint_dir``."""
    run_stream(spark, landing_path, ScoreLog(target_dir, model_dir), checkpoint_dir, max_files_per_trigger)


def landed_scores(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row for each review with a text: its key, label, prediction and class probabilities."""
    log = spark.read.schema(LOG).parquet(f"{target_dir.rstrip('/')}/scores")
    first = log.groupBy(*KEY).agg(F.min_by(F.struct(*SCORES), F.struct(*LANDING_ORDER)).alias("s"))
    return first.where("s.prediction IS NOT NULL").select(*KEY, "s.*")
