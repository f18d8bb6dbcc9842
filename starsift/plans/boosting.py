"""Boosted-tree experiments on verified reviews."""

from __future__ import annotations

from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import PROB_COLS
from starsift.operators.persistence import fingerprint
from starsift.operators.text import Lexicon, stop_list
from starsift.plans.common import IDS, dealt_for_fit, prepared, tokenised_corpus
from starsift.plans.experiments import PROCS, evaluate, preprocess
from starsift.plans.models import boosted_model, featurize, margins_to_probs
from starsift.plans.sampling import balanced
from starsift.plans.sweep import run_sweep
from starsift.session import lasting_dir
from starsift.sources.tables import read_reviews, read_stop_words, read_table

# Learning rate, tree depth, and rounds as a multiple of the sweep's.
SETTINGS = {"default": (0.3, 6, 1), "tuned": (0.01, 10, 2)}
ABLATION = ("proc string, tuning string, weighted boolean, n_test bigint, accuracy double, f1_score double, "
            "precision double, macro_recall double, roc_auc double")


def training_ablation(spark: SparkSession, data_dir: str, rounds: int = 5, vocabulary: int = 1000,
                      out_dir: str | None = None, parallelism: int = 8) -> DataFrame:
    """Text variants x default or tuned boosting x balanced row weights or none, a metrics row for each fit.

    Finished fits are kept, by default beside the checkpoints under the name of the data and
    the parameters; a run that was stopped goes on from there.
    """
    pr = prepared(spark, data_dir, verified_only=True).persist(StorageLevel.MEMORY_AND_DISK)
    stop = stop_list(read_stop_words(spark, data_dir, "long"))
    lexicon = Lexicon(read_table(spark, data_dir, "lemma_lexicon"))
    path = out_dir or lasting_dir(
        spark, f"training-ablation-{rounds}-{vocabulary}-{fingerprint(read_reviews(spark, data_dir))}")

    @cache
    def features(proc: str) -> DataFrame:
        docs = pr.select(*IDS, "split", "class", preprocess(F.col("text"), proc, stop, lexicon).alias("text"))
        data = featurize(tokenised_corpus(docs), k=vocabulary)
        return data.select(*IDS, "split", "class", "features").persist(StorageLevel.MEMORY_AND_DISK)

    def fit(proc: str, tuning: str, weighted: bool) -> tuple:
        rate, depth, times = SETTINGS[tuning]
        data = features(proc)
        train = data.where(F.col("split") == "train")
        model = boosted_model(rounds * times, rate, depth, "weight" if weighted else None).fit(
            dealt_for_fit(balanced(train) if weighted else train, parallelism))
        scored = margins_to_probs(model.transform(data.where(F.col("split") == "test")), scale=2.0).select(
            F.lit(1).alias("_g"), F.col("class").alias("label"), F.col("prediction").cast("int").alias("prediction"), *PROB_COLS)
        m = evaluate(scored, ["_g"]).first()
        return (proc, tuning, weighted, int(m["n"]), m["accuracy"], m["f1_weighted"], m["precision_weighted"],
                m["macro_recall"], m["roc_auc"])

    fits = {f"{proc}|{tuning}|{weighted}": (lambda point=(proc, tuning, weighted): fit(*point))
            for proc in PROCS for tuning in SETTINGS for weighted in (False, True)}
    return run_sweep(spark, path, fits, ABLATION, parallelism)
