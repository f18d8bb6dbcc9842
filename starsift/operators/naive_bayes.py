"""Naive Bayes families as aggregates over long term tables.

Every family scores a document as ``const[c] + sum_t (x_t * w1[t][c] + x_t^2 * w2[t][c])``
over the document's nonzero features, which keeps scoring sparse: a term table
is joined to a weight table with one row per vocabulary term, and per-class
sums are grouped by document.  Class-wide constants (priors, the Bernoulli
absent-term mass, the Gaussian normaliser) are K numbers computed by Spark and
brought to the driver.

Fitting is additive over rows, so cross-validation subtracts fold statistics
instead of re-reading data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import PROB_COLS
from starsift.operators.vocabulary import join_terms

CLASSES = (0, 1, 2)


def class_counts(train_docs: DataFrame, label_col: str = "class") -> dict[int, int]:
    """Training rows per class (K numbers)."""
    return {int(r[0]): int(r[1]) for r in train_docs.groupBy(label_col).count().collect()}


def log_priors(counts: dict[int, int], fit_prior: bool = True, classes=CLASSES) -> dict[int, float]:
    """ln(n_c / n), or equal priors; an absent class gets minus infinity."""
    n = sum(counts.values())
    out = {}
    for c in classes:
        if not fit_prior:
            out[c] = -math.log(len(classes))
        elif counts.get(c, 0) > 0:
            out[c] = math.log(counts[c] / n)
        else:
            out[c] = float("-inf")
    return out


def class_term_sums(train_terms: DataFrame, value_col: str = "count", classes=CLASSES,
                    squares: bool = False, label_col: str = "class") -> DataFrame:
    """Per term, the sum of ``value_col`` over each class's rows: columns s0, s1, ..."""
    aggs = [F.sum(F.when(F.col(label_col) == c, F.col(value_col)).otherwise(0.0)).alias(f"s{c}")
            for c in classes]
    if squares:
        aggs += [F.sum(F.when(F.col(label_col) == c, F.col(value_col) * F.col(value_col))
                       .otherwise(0.0)).alias(f"q{c}") for c in classes]
    return train_terms.groupBy("term").agg(*aggs)


def _totals(df: DataFrame, cols: list[str]) -> list[float]:
    row = df.agg(*[F.sum(c).alias(c) for c in cols]).collect()[0]
    return [float(row[c] or 0.0) for c in cols]


def multinomial_weights(sums: DataFrame, alpha: float = 1.0, classes=CLASSES) -> DataFrame:
    """w1[t][c] = ln((N_ct + alpha) / (N_c + alpha V))."""
    v = sums.count()
    totals = _totals(sums, [f"s{c}" for c in classes])
    w1 = F.array(*[F.log((F.col(f"s{c}") + alpha) / F.lit(totals[i] + alpha * v))
                   for i, c in enumerate(classes)])
    return sums.select("term", w1.alias("w1"))


def complement_weights(sums: DataFrame, alpha: float = 1.0, norm: bool = False,
                       classes=CLASSES) -> DataFrame:
    """Weights from the counts of all other classes: -ln(M_ct / sum_t M_ct), or normalised."""
    v = sums.count()
    totals = _totals(sums, [f"s{c}" for c in classes])
    grand = sum(totals)
    total_t = sum((F.col(f"s{c}") for c in classes), F.lit(0.0))
    logs = [F.log((total_t - F.col(f"s{c}") + alpha) / F.lit(grand - totals[i] + alpha * v))
            .alias(f"l{c}") for i, c in enumerate(classes)]
    table = sums.select("term", *logs)
    if norm:
        lsum = _totals(table, [f"l{c}" for c in classes])
        w1 = F.array(*[F.col(f"l{c}") / F.lit(lsum[i]) for i, c in enumerate(classes)])
    else:
        w1 = F.array(*[-F.col(f"l{c}") for c in classes])
    return table.select("term", w1.alias("w1"))


def bernoulli_model(presence_sums: DataFrame, counts: dict[int, int], alpha: float = 1.0,
                    classes=CLASSES) -> tuple[DataFrame, dict[int, float]]:
    """p_ct = (rows of c with the term + alpha) / (n_c + 2 alpha).

    Returns the per-term weights ln p - ln(1 - p) and each class's sum over all
    terms of ln(1 - p), which scores the absent terms.
    """
    ps = [((F.col(f"s{c}") + alpha) / F.lit(counts.get(c, 0) + 2 * alpha)) for c in classes]
    table = presence_sums.select(
        "term",
        *[F.log(p).alias(f"lp{c}") for c, p in zip(classes, ps)],
        *[F.log(1 - p).alias(f"ln{c}") for c, p in zip(classes, ps)])
    absent = _totals(table, [f"ln{c}" for c in classes])
    w1 = F.array(*[F.col(f"lp{c}") - F.col(f"ln{c}") for c in classes])
    return table.select("term", w1.alias("w1")), {c: absent[i] for i, c in enumerate(classes)}


def gaussian_model(sums: DataFrame, counts: dict[int, int], var_smoothing: float = 1e-9,
                   classes=CLASSES) -> tuple[DataFrame, dict[int, float]]:
    """Per-class mean and population variance of each feature, zeros included.

    ``sums`` holds s_c (sum of x) and q_c (sum of x^2) per term.  Variances get
    ``var_smoothing`` times the largest all-row feature variance added.  Returns
    weights (w1 = m/v, w2 = -1/(2v)) and each class's constant
    ``-1/2 sum_t (ln(2 pi v) + m^2 / v)``.
    """
    n = sum(counts.values())
    s_all = sum((F.col(f"s{c}") for c in classes), F.lit(0.0))
    q_all = sum((F.col(f"q{c}") for c in classes), F.lit(0.0))
    var_all = q_all / n - (s_all / n) * (s_all / n)
    max_var = float(sums.agg(F.max(var_all)).collect()[0][0] or 0.0)
    eps = var_smoothing * max_var
    cols = []
    for c in classes:
        nc = max(counts.get(c, 0), 1)
        m = F.col(f"s{c}") / nc
        v = F.greatest(F.col(f"q{c}") / nc - m * m, F.lit(0.0)) + eps
        cols += [m.alias(f"m{c}"), v.alias(f"v{c}")]
    table = sums.select("term", *cols)
    const_terms = [(F.log(2 * math.pi * F.col(f"v{c}")) + F.col(f"m{c}") ** 2 / F.col(f"v{c}"))
                   .alias(f"k{c}") for c in classes]
    k = _totals(table.select(*const_terms), [f"k{c}" for c in classes])
    w1 = F.array(*[F.col(f"m{c}") / F.col(f"v{c}") for c in classes])
    w2 = F.array(*[-0.5 / F.col(f"v{c}") for c in classes])
    return (table.select("term", w1.alias("w1"), w2.alias("w2")),
            {c: -0.5 * k[i] for i, c in enumerate(classes)})


def _adder(i: int):
    """Fold step adding the i-th class contribution of an entry."""
    return lambda acc, e: acc + e["v"][i]


def score_terms(docs: DataFrame, terms: DataFrame, weights: DataFrame, id_cols: list[str],
                const: dict[int, float], value_col: str = "count", classes=CLASSES) -> DataFrame:
    """Joint scores per document: ``docs`` columns plus score0..scoreK-1.

    Documents with no known term keep their class constants.
    """
    has_w2 = "w2" in weights.columns
    x = F.col(value_col).cast("double")
    contribs = []
    for i, c in enumerate(classes):
        term = x * F.col("w1")[i]
        if has_w2:
            term = term + x * x * F.col("w2")[i]
        contribs.append(term)
    # Each document's terms are added in term order, so the same model scores the same
    # text to the same bits however the rows are partitioned.
    per_doc = (join_terms(terms, weights, id_cols,
                          *id_cols, F.struct(F.col("term"), F.array(*contribs).alias("v")).alias("_e"))
                .groupBy(*id_cols).agg(F.array_sort(F.collect_list("_e")).alias("_l")))
    sums = per_doc.select(*id_cols, *[
        F.aggregate("_l", F.lit(0.0), _adder(i)).alias(f"_t{c}") for i, c in enumerate(classes)])
    out = docs.join(sums, id_cols, "left")
    for c in classes:
        out = out.withColumn(f"score{c}", F.lit(const[c]) + F.coalesce(F.col(f"_t{c}"), F.lit(0.0)))
    return out.drop(*[f"_t{c}" for c in classes])


def argmax_first(cols: list[Column]) -> Column:
    """Index of the largest value, ties to the smaller index."""
    expr = None
    for i in range(len(cols)):
        cond = None
        for j in range(len(cols)):
            if j == i:
                continue
            test = cols[i] >= cols[j] if j > i else cols[i] > cols[j]
            cond = test if cond is None else cond & test
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(cols) - 1)).cast("int")


def finish_scores(scored: DataFrame, classes=CLASSES, prob_cols=PROB_COLS) -> DataFrame:
    """Add prediction (argmax, ties to the smaller class) and softmax probabilities."""
    s = [F.col(f"score{c}") for c in classes]
    top = F.greatest(*s)
    exps = [F.exp(x - top) for x in s]
    total = sum(exps[1:], exps[0])
    out = scored.withColumn("prediction", argmax_first(s))
    for name, e in zip(prob_cols, exps):
        out = out.withColumn(name, e / total)
    return out.drop(*[f"score{c}" for c in classes])
