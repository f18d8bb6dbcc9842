"""Mixing the sources of a corpus to target weights.

A source with ``T`` tokens gets a weight in proportion to ``T ** exponent``.  An exponent of 1
keeps the shares of the corpus; smaller ones lift small sources.  The exponent is found by
bisection: the smallest at which no source is repeated more than ``max_repeats`` times, or the
one at which the weights have a given entropy.

The mixture is as long as it must be for the largest source to be passed once, so no document
is lost.  Every other source fills its share of the tokens with whole passes over its documents
and part of one more, each in a random order of its own.  ``place`` says where in the mixture,
from 0 to 1, a document is drawn: any stretch of places holds the sources in their weights.
So the mixture falls into blocks of about ``BLOCK_TOKENS`` tokens, in each of which a source has
its weight's share of the tokens, give or take the length of a few documents.

The order comes from hashes, so it is the same in every run.  Where the last pass of a source
ends is found from sums over ``SLICES`` slices of its order, then inside one slice; no source
is sorted as a whole.

Defined results: tokens are words, and a text without words (or null) counts as one, so that it
keeps its place.  Rows without a source form a source.  Repeated rows are drawn together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.tables import stored
from starsift.sources.tables import read_table

MAX_REPEATS = 2.0
SLICES = 4096
SEED = 17
ENDS = 1 << 52
BLOCK_TOKENS = 10_000_000
# Exponents tried at once in each step of the bisection, and the number of steps.
INNER, STEPS = 15, 6


def count_words(text: Column) -> Column:
    """Words of a text, at least 1."""
    words = F.size(F.split(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), " "))
    return F.greatest(F.coalesce(words, F.lit(1)), F.lit(1)).cast("long")


def find_exponent(totals: DataFrame, max_repeats: float | None = MAX_REPEATS,
                  entropy: float | None = None) -> float:
    """The exponent for ``totals`` (column ``tokens``, a row per source) that meets one target.

    With ``entropy`` (in nats) it is the largest exponent whose weights have at least that much,
    or 0 if even equal weights have less.  Each step is a small sum over the sources.
    """
    largest = totals.agg(F.max("tokens")).first()[0]
    if not largest:
        return 1.0
    logs = totals.select(F.log(F.col("tokens") / F.lit(float(largest))).alias("x"))
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        points = [low + (high - low) * k / (INNER + 1) for k in range(1, INNER + 1)]
        if entropy is None:
            # Weight over share, against the largest source, is how often a source is repeated.
            found = logs.agg(*(F.max(F.exp(F.col("x") * (p - 1))) for p in points)).first()
            fits = [value <= max_repeats for value in found]
            at = fits.index(True) if True in fits else INNER
        else:
            sums = [e for p in points for e in (F.sum(F.exp(F.col("x") * p)), F.sum(F.col("x") * F.exp(F.col("x") * p)))]
            found = logs.agg(*sums, *(F.log(F.sum(F.exp(F.col("x") * p))) for p in points)).first()
            fits = [found[2 * INNER + i] - p * found[2 * i + 1] / found[2 * i] < entropy for i, p in enumerate(points)]
            at = fits.index(True) if True in fits else INNER
        low, high = ([low, *points][at], [*points, high][at])
    return high if entropy is None else low


def _order(pass_number: Column, key: Column) -> Column:
    """Where a document stands in one pass over its source: a number below ``ENDS``."""
    return F.pmod(F.xxhash64(F.lit(SEED), pass_number, key), F.lit(ENDS))


def plan_sources(measured: DataFrame, max_repeats: float | None = MAX_REPEATS,
                 entropy: float | None = None) -> DataFrame:
    """How each source is drawn, from rows ``source, key, tokens``.

    Returns ``source, tokens, weight, passes, whole, last``: the passes in all, those that are
    whole, and how far the order of the last one is followed.
    """
    totals = stored(measured.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing-totals")
    exponent = find_exponent(totals, max_repeats, entropy)
    power = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    most, all_powers = totals.agg(F.max("tokens"), F.sum(power)).first()
    # Rounded, so that a share meant to be whole isn't cut short by the last bits.
    plan = (totals.select(
        "source", "tokens", (power / F.lit(all_powers)).alias("weight"),
        F.round(F.pow(F.lit(most) / F.col("tokens"), F.lit(1 - exponent)), 9).alias("passes"))
        .withColumn("whole", F.floor("passes"))
        .withColumn("rest", (F.col("passes") - F.col("whole")) * F.col("tokens")))
    part = plan.where("rest > 0").select(F.col("source").alias("_source"), "whole", "rest")
    ordered = (measured.join(part, F.col("source").eqNullSafe(F.col("_source")))
               .select("source", "tokens", "rest", _order(F.col("whole"), F.col("key")).alias("at"))
               .withColumn("slice", F.floor(F.col("at") / (ENDS // SLICES))))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (ordered.groupBy("source", "slice").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
              .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
              .where("before < rest AND before + held >= rest")
              .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before"))
    inside = Window.partitionBy("source").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = (ordered.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
            .withColumn("sum", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .where("sum < rest").groupBy("source").agg(F.max("at").alias("last"))
            .withColumnRenamed("source", "_source"))
    return stored(plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "tokens", "weight", "passes", "whole", F.coalesce("last", F.lit(-1)).alias("last")),
                  "mixing-plan")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float | None = MAX_REPEATS, entropy: float | None = None,
                block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``docs`` with one row per draw, and the columns ``weight``, ``pass``, ``place`` and ``block``."""
    measured = stored(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("key"),
                                  count_words(F.col(text_col)).alias("tokens")), "mixing-words")
    plan = plan_sources(measured, max_repeats, entropy)
    named = plan.select(F.struct("source", "passes", "whole", "last", "weight").alias("_plan"))
    key = F.col(id_col)
    in_last = _order(F.col("_plan.whole"), key) <= F.col("_plan.last")
    times = F.col("_plan.whole") + in_last.cast("int")
    kept = [c for c in docs.columns if c not in ("weight", "pass", "place", "block")]
    blocks = math.ceil((plan.agg(F.sum(F.col("tokens") * F.col("passes"))).first()[0] or 0) / block_tokens)
    drawn = (docs.select(*kept).join(named, F.col(source_col).eqNullSafe(F.col("_plan.source")))
             .select(*kept, "_plan", F.explode(F.sequence(F.lit(0).cast("long"), times - 1)).alias("pass")))
    order = _order(F.col("pass"), key)
    # The last pass ends early, and fills just its part of the mixture.
    part = F.when(F.col("pass") < F.col("_plan.whole"), order / float(ENDS)).otherwise(
        order / (F.col("_plan.last") + 1.0) * (F.col("_plan.passes") - F.col("_plan.whole")))
    placed = drawn.select(*kept, F.col("_plan.weight").alias("weight"), "pass",
                          ((F.col("pass") + part) / F.col("_plan.passes")).alias("place"))
    return placed.withColumn("block", F.floor(F.col("place") * blocks))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draws of ``documents`` that mix its sources, none repeated more than twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
