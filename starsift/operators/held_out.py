"""Naive Bayes scores of every group of rows by a model that was trained without the group.

Multinomial naive Bayes is fitted by sums, so no group needs a fit of its own: its model has
the sums of all rows less those of the group.  Only terms that a group's own rows contain are
ever looked up, so the table of differences is no larger than the terms themselves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.naive_bayes import CLASSES, argmax_first
from starsift.operators.vocabulary import join_terms


def held_out_scores(docs: DataFrame, terms: DataFrame, id_cols: list[str], group: str, alpha: float = 1.0) -> DataFrame:
    """``docs`` with ``score0``, ``score1``, ... and ``prediction``, from a model without their group.

    ``docs`` has the ids, ``group``, ``class`` and ``copies``: as how many rows it is taken out
    of its group's training rows.  ``terms`` has the same and ``term, count``.  A class without
    training rows has no score and isn't predicted; without any training rows nothing is.
    """
    def by_class(value) -> list:
        return [F.sum(F.when(F.col("class") == c, value).otherwise(0)) for c in CLASSES]

    # The terms are read once for all sums: those of all rows are the sums over the groups.
    own = terms.groupBy(group, "term").agg(
        *[x.alias(f"own{c}") for c, x in zip(CLASSES, by_class(F.col("count") * F.col("copies")))],
        *[x.alias(f"once{c}") for c, x in zip(CLASSES, by_class(F.col("count")))]).persist(StorageLevel.MEMORY_AND_DISK)
    everything = own.groupBy("term").agg(*[F.sum(f"once{c}").alias(f"all{c}") for c in CLASSES])
    left = own.join(everything, "term").select(
        group, "term", *[F.col(f"own{c}") for c in CLASSES], *[(F.col(f"all{c}") - F.col(f"own{c}")).alias(f"n{c}") for c in CLASSES])
    seen = F.greatest(*[F.col(f"n{c}") for c in CLASSES]) > 0
    # A handful of numbers for each group, from numbers for all rows and those of the group.
    totals = everything.agg(F.count("*").alias("terms"), *[F.sum(f"all{c}").alias(f"sum{c}") for c in CLASSES])
    rows = docs.agg(*[x.alias(f"rows{c}") for c, x in zip(CLASSES, by_class(F.lit(1)))])
    gone = left.groupBy(group).agg(F.count_if(~seen).alias("lost"), *[F.sum(f"own{c}").alias(f"cut{c}") for c in CLASSES])
    numbers = {**totals.first().asDict(), **rows.first().asDict()}
    known = {name: F.lit(value or 0) for name, value in numbers.items()}
    taken = docs.groupBy(group).agg(*[x.alias(f"taken{c}") for c, x in zip(CLASSES, by_class(F.col("copies")))])
    constants = taken.join(gone, group, "left").select(
        group, (known["terms"] - F.coalesce("lost", F.lit(0))).alias("size"),
        *[(known[f"sum{c}"] - F.coalesce(f"cut{c}", F.lit(0))).alias(f"tokens{c}") for c in CLASSES],
        *[(known[f"rows{c}"] - F.col(f"taken{c}")).alias(f"trained{c}") for c in CLASSES])
    weights = left.where(seen).join(constants, group).select(group, "term", *[
        F.log((F.col(f"n{c}") + alpha) / (F.col(f"tokens{c}") + alpha * F.col("size"))).alias(f"w{c}") for c in CLASSES])
    known_terms = join_terms(terms, weights, id_cols, *id_cols, "count", *[f"w{c}" for c in CLASSES], group=group)
    dots = known_terms.groupBy(*id_cols).agg(
        *[F.sum(F.col("count") * F.col(f"w{c}")).alias(f"dot{c}") for c in CLASSES])
    scored = docs.join(constants, group).join(dots, id_cols, "left")
    trained = sum((F.col(f"trained{c}") for c in CLASSES), F.lit(0))
    scores = [F.when(F.col(f"trained{c}") > 0, F.log(F.col(f"trained{c}") / trained) + F.coalesce(f"dot{c}", F.lit(0.0)))
              .alias(f"score{c}") for c in CLASSES]
    out = scored.select(*docs.columns, trained.alias("n_train"), *scores)
    best = argmax_first([F.coalesce(f"score{c}", F.lit(float("-inf"))) for c in CLASSES])
    return out.withColumn("prediction", F.when(F.col("n_train") > 0, best))
