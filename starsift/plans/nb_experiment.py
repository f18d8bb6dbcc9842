"""The naive Bayes experiment: four families tuned by cross-validation, then tested.

Verified prepared reviews are cleaned, lemmatised and stripped of stop words,
and represented by TF-IDF over the 3,000 most frequent training terms.  Each
family (multinomial, complement, Bernoulli, Gaussian) is searched by 5-fold
accuracy on the validation rows, refitted on train with its best point and
scored on test.

All four families are fitted from per-(class, term) sums: of values, of
squares, and of values above each binarising threshold.  Cross-validation
therefore needs no refits: the statistics of each fold's training part are the
validation totals minus the fold's own, and every grid point of every family
is scored in one pass, one weight column per (point, class).
"""

from __future__ import annotations

import json
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import metrics
from starsift.operators.naive_bayes import argmax_first
from starsift.operators.persistence import mark_complete, new_version
from starsift.operators.text import Lexicon, stop_list
from starsift.operators.vocabulary import join_terms
from starsift.plans.common import IDS, prepared, tokenised_corpus
from starsift.plans.naive_bayes import capped_tfidf
from starsift.plans.sampling import folds
from starsift.plans.text import morph_first
from starsift.session import output_dir
from starsift.sources.tables import read_stop_words, read_table

CLASSES = (0, 1, 2)
# Search spaces of the four families.
MULTINOMIAL_ALPHA = [1e-4, 1e-3, 0.01, 0.1, 1.0, 10.0]
COMPLEMENT_ALPHA = [0.1, 1.0, 10.0]
BERNOULLI_ALPHA = [0.001, 0.1, 1.0, 10.0]
BINARIZE = [0.0, 0.1, 0.2]
VAR_SMOOTHING = [1e-9, 1e-8, 1e-7, 1e-6]


def grid() -> list[tuple[str, dict]]:
    """Every (family, params) point, in search order."""
    pts = [("multinomial", {"alpha": a, "fit_prior": p}) for a in MULTINOMIAL_ALPHA for p in (True, False)]
    pts += [("complement", {"alpha": a, "fit_prior": p, "norm": n})
            for a in COMPLEMENT_ALPHA for p in (True, False) for n in (False, True)]
    pts += [("bernoulli", {"alpha": a, "binarize": b, "fit_prior": p})
            for a in BERNOULLI_ALPHA for b in BINARIZE for p in (True, False)]
    pts += [("gaussian", {"var_smoothing": v}) for v in VAR_SMOOTHING]
    return pts


def shares_weights(family: str, p: dict) -> bool:
    """Whether a point has the weights of the one before it: Bernoulli points differ in their priors only."""
    return family == "bernoulli" and not p["fit_prior"]


def term_stats(values: DataFrame, group: str) -> DataFrame:
    """Per (group, term): per class sums of x, of x^2 and counts of x above each threshold."""
    aggs = []
    for c in CLASSES:
        is_c = F.col("class") == c
        aggs.append(F.sum(F.when(is_c, F.col("x")).otherwise(0.0)).alias(f"s{c}"))
        aggs.append(F.sum(F.when(is_c, F.col("x") * F.col("x")).otherwise(0.0)).alias(f"q{c}"))
        for j, b in enumerate(BINARIZE):
            aggs.append(F.sum(F.when(is_c & (F.col("x") > b), 1.0).otherwise(0.0)).alias(f"b{j}_{c}"))
    return values.groupBy(group, "term").agg(*aggs)


STAT_COLS = [f"{k}{c}" for c in CLASSES for k in ("s", "q")] + \
    [f"b{j}_{c}" for c in CLASSES for j in range(len(BINARIZE))]


def point_weights(stats: DataFrame, rows: DataFrame, v: int, group: str) -> tuple[DataFrame, DataFrame]:
    """Weight columns per (group, term) and constant columns per group for every grid point.

    ``stats``: (group, term, STAT_COLS) for every vocabulary term of each group's
    training part.  ``rows``: (group, n0, n1, n2), training rows per class.
    """
    st = stats.join(F.broadcast(rows), group)
    n = {c: F.col(f"n{c}") for c in CLASSES}
    n_all = n[0] + n[1] + n[2]
    tot = F.col("s0") + F.col("s1") + F.col("s2")
    # Largest per-feature variance over all training rows (Gaussian smoothing scale).
    var_all = (F.col("q0") + F.col("q1") + F.col("q2")) / n_all - (tot / n_all) ** 2
    per_group = st.groupBy(group).agg(
        *[F.sum(f"s{c}").alias(f"class_sum{c}") for c in CLASSES], F.sum(tot).alias("grand_sum"),
        F.max(var_all).alias("maxvar"))
    st = st.join(F.broadcast(per_group), group)
    w_cols, const_aggs = [], []
    for i, (family, p) in enumerate(grid()):
        if shares_weights(family, p):
            continue
        for c in CLASSES:
            if family == "multinomial":
                a = p["alpha"]
                w_cols.append(F.log((F.col(f"s{c}") + a) / (F.col(f"class_sum{c}") + a * v)).alias(f"w{i}_{c}"))
            elif family == "complement":
                a = p["alpha"]
                comp = tot - F.col(f"s{c}")
                logged = F.log((comp + a) / (F.col("grand_sum") - F.col(f"class_sum{c}") + a * v))
                w_cols.append(logged.alias(f"l{i}_{c}"))
            elif family == "bernoulli":
                a, j = p["alpha"], BINARIZE.index(p["binarize"])
                prob = (F.col(f"b{j}_{c}") + a) / (n[c] + 2 * a)
                w_cols.append((F.log(prob) - F.log(1 - prob)).alias(f"w{i}_{c}"))
                const_aggs.append(F.sum(F.log(1 - prob)).alias(f"k{i}_{c}"))
            else:
                eps = p["var_smoothing"] * F.col("maxvar")
                mu = F.col(f"s{c}") / n[c]
                var = F.greatest(F.col(f"q{c}") / n[c] - mu * mu, F.lit(0.0)) + eps
                w_cols.append((mu / var).alias(f"w{i}_{c}"))
                w_cols.append((-0.5 / var).alias(f"v{i}_{c}"))
                const_aggs.append((-0.5 * F.sum(F.log(2 * math.pi * var) + mu * mu / var)).alias(f"k{i}_{c}"))
    weights = st.select(group, "term", *w_cols)
    # Complement weights: -logged, or logged divided by its per-class sum when normalised.
    norm_sums = [F.sum(f"l{i}_{c}").alias(f"lsum{i}_{c}") for i, (f, p) in enumerate(grid())
                 if f == "complement" for c in CLASSES]
    const_table = st.groupBy(group).agg(*const_aggs)
    lsums = weights.groupBy(group).agg(*norm_sums)
    comp_cols = []
    for i, (family, p) in enumerate(grid()):
        if family != "complement":
            continue
        for c in CLASSES:
            comp_cols.append(((F.col(f"l{i}_{c}") / F.col(f"lsum{i}_{c}")) if p["norm"]
                              else -F.col(f"l{i}_{c}")).alias(f"w{i}_{c}"))
    keep = [c for c in weights.columns if not c.startswith("l")]
    weights = weights.join(F.broadcast(lsums), group).select(*keep, *comp_cols)
    return weights, const_table.join(F.broadcast(rows), group)


def grid_hits(held_docs: DataFrame, held_values: DataFrame, weights: DataFrame, consts: DataFrame,
              group: str) -> DataFrame:
    """Per held-out row: its group, label and one predicted class per grid point (column pred{i})."""
    pts = grid()
    # The weights go to the rows: with a hundred of them beside each term, the terms are too wide to shuffle.
    j = join_terms(held_values, weights, IDS, *IDS, "x", *[w for w in weights.columns if w not in (group, "term")], group=group)
    sums = []
    for i, (family, p) in enumerate(pts):
        if shares_weights(family, p):
            continue
        for c in CLASSES:
            if family == "bernoulli":
                b = p["binarize"]
                sums.append(F.sum(F.when(F.col("x") > b, F.col(f"w{i}_{c}")).otherwise(0.0)).alias(f"d{i}_{c}"))
            elif family == "gaussian":
                sums.append(F.sum(F.col("x") * F.col(f"w{i}_{c}") + F.col("x") * F.col("x") * F.col(f"v{i}_{c}"))
                            .alias(f"d{i}_{c}"))
            else:
                sums.append(F.sum(F.col("x") * F.col(f"w{i}_{c}")).alias(f"d{i}_{c}"))
    dots = j.groupBy(*IDS).agg(*sums)
    scored = held_docs.join(dots, IDS, "left").join(F.broadcast(consts), group)
    n = {c: F.col(f"n{c}") for c in CLASSES}
    n_all = n[0] + n[1] + n[2]
    preds = []
    for i, (family, p) in enumerate(pts):
        scores, own = [], i - shares_weights(family, p)
        for c in CLASSES:
            d = F.coalesce(F.col(f"d{own}_{c}"), F.lit(0.0))
            prior = F.when(n[c] > 0, F.log(n[c] / n_all)).otherwise(F.lit(float("-inf")))
            if not p.get("fit_prior", True):
                prior = F.lit(-math.log(len(CLASSES)))
            if family == "multinomial":
                scores.append(prior + d)
            elif family == "complement":
                scores.append(d)
            else:
                scores.append(prior + F.col(f"k{own}_{c}") + d)
        preds.append(argmax_first(scores).alias(f"pred{i}"))
    return scored.select(group, "class", *preds)


def _stats_for_groups(values: DataFrame, vocab_terms: DataFrame, groups: list, group: str) -> DataFrame:
    """Every (group, vocabulary term) with the group's training-part statistics (zeros included)."""
    grid_rows = vocab_terms.withColumn(group, F.explode(F.array(*[F.lit(g) for g in groups])))
    st = grid_rows.join(values, [group, "term"], "left")
    return st.select(group, "term", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in STAT_COLS])


def save_point(path: str, i: int, vocab: DataFrame, weights: DataFrame, consts: DataFrame) -> str:
    """Save one grid point's model with its vectoriser: a row for each term with its IDF and its
    weight in each class, and the classes' training rows and constants."""
    family, p = grid()[i]
    own = i - shares_weights(family, p)
    pick = lambda df, kinds: [F.col(f"{kind}{own}_{c}").alias(f"{kind}{c}") for kind in kinds for c in CLASSES
                              if f"{kind}{own}_{c}" in df.columns]
    version = new_version(path)
    vocab.select("term", "idf").join(weights, "term").select("term", "idf", *pick(weights, "wv")) \
        .write.parquet(f"{version}/weights")
    consts.select(*[f"n{c}" for c in CLASSES], *pick(consts, "k")).write.parquet(f"{version}/classes")
    mark_complete(vocab.sparkSession, version, {"family": family, "params": p})
    return version


def naive_bayes_experiment(spark: SparkSession, data_dir: str, k: int = 5, vocabulary: int = 3000,
                           model_dir: str | None = None) -> DataFrame:
    """One row per family: best parameters, mean fold accuracy, and test accuracy and macro F1.

    The model of the family with the best test accuracy is saved with its vectoriser.
    """
    pr = prepared(spark, data_dir, verified_only=True)
    stop = stop_list(read_stop_words(spark, data_dir, "long"))
    lexicon = Lexicon(read_table(spark, data_dir, "lemma_lexicon"))
    docs = pr.select(*IDS, "split", "class", "h",
                     morph_first(F.col("text"), stop, "lemma", lexicon).alias("text"))
    corpus = tokenised_corpus(docs)
    weights, vocab = capped_tfidf(corpus, vocabulary)
    v = vocab.count()
    values = weights.select(*IDS, "split", "class", "term", F.col("weight").alias("x")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    vocab_terms = vocab.select("term")
    # Cross-validation on the validation rows: training part of fold f = all minus fold f.
    val_folds = folds(corpus.split_docs("validation"), k).select(*IDS, "class", "fold")
    val_values = values.join(val_folds.select(*IDS, "fold"), IDS)
    fold_stats = term_stats(val_values, "fold")
    totals = term_stats(val_values.withColumn("_all", F.lit(0)), "_all").drop("_all")
    parts = (vocab_terms.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
             .join(totals, "term", "left").join(fold_stats.select(
                 "fold", "term", *[F.col(c).alias(f"_f{c}") for c in STAT_COLS]), ["fold", "term"], "left")
             .select("fold", "term", *[(F.coalesce(F.col(c), F.lit(0.0)) - F.coalesce(F.col(f"_f{c}"), F.lit(0.0)))
                                       .alias(c) for c in STAT_COLS]))
    class_rows = val_folds.groupBy("class").count().collect()
    n_class = {int(r["class"]): int(r["count"]) for r in class_rows}
    fold_rows = val_folds.groupBy("fold").agg(*[F.count_if(F.col("class") == c).alias(f"f{c}") for c in CLASSES])
    rows = fold_rows.select("fold", *[(F.lit(n_class.get(c, 0)) - F.col(f"f{c}")).cast("double").alias(f"n{c}")
                                      for c in CLASSES])
    w, consts = point_weights(parts, rows, v, "fold")
    hits = grid_hits(val_folds, val_values.select(*IDS, "fold", "term", "x"), w, consts, "fold")
    pts = grid()
    acc = hits.groupBy("fold").agg(*[F.avg((F.col(f"pred{i}") == F.col("class")).cast("double")).alias(f"a{i}")
                                     for i in range(len(pts))])
    mean = acc.agg(*[F.avg(f"a{i}").alias(f"a{i}") for i in range(len(pts))]).first()
    best: dict[str, tuple[int, float]] = {}
    for i, (family, p) in enumerate(pts):
        score = float(mean[f"a{i}"])
        if family not in best or score > best[family][1]:
            best[family] = (i, score)
    # Refit every family's best point on train and score the test rows in one pass.
    train_values = values.where(F.col("split") == "train").withColumn("g", F.lit(0))
    train_stats = _stats_for_groups(term_stats(train_values, "g"), vocab_terms, [0], "g")
    all_train = corpus.split_docs("train").groupBy().agg(
        *[F.count_if(F.col("class") == c).cast("double").alias(f"n{c}") for c in CLASSES]).withColumn("g", F.lit(0))
    tw, tconsts = point_weights(train_stats, all_train, v, "g")
    test_docs = corpus.split_docs("test").select(*IDS, "class").withColumn("g", F.lit(0))
    test_values = values.where(F.col("split") == "test").select(*IDS, "term", "x").withColumn("g", F.lit(0))
    test_hits = grid_hits(test_docs, test_values, tw, tconsts, "g").persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    for family in ("gaussian", "multinomial", "bernoulli", "complement"):
        i, score = best[family]
        pred = test_hits.select(F.col("class").alias("label"), F.col(f"pred{i}").alias("prediction"),
                                F.lit(1).alias("_g"))
        m = metrics.summary_metrics(pred, ["_g"], CLASSES).first()
        out.append((family, json.dumps(pts[i][1], sort_keys=True), score, m["accuracy"], m["macro_f1"]))
    family = max(out, key=lambda row: row[3])[0]
    save_point(model_dir or output_dir(spark, "naive_bayes_experiment"), best[family][0], vocab, tw, tconsts)
    return spark.createDataFrame(out, "family string, params string, grid_score double, accuracy double, "
                                      "macro_f1 double")
