"""Naive Bayes families and exact kNN checked against brute-force NumPy on the small tables.

The feature tables used as input (term counts and TF-IDF) are themselves checked
against reference SQL elsewhere; here dense matrices are built from them and
each model is recomputed directly from its definition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from starsift.plans import features, models, naive_bayes
from starsift.plans.common import prepared

KEY = ["review_key", "row_no"]


@pytest.fixture(scope="module")
def data(spark, small_dir):
    docs = prepared(spark, small_dir).select(*KEY, "split", "class", "h", "text").toPandas()
    bow = features.bag_of_words(spark, small_dir).toPandas()
    vocab = sorted(bow.loc[bow.split == "train", "term"].unique())
    col = {t: i for i, t in enumerate(vocab)}
    docs = docs.sort_values(KEY).reset_index(drop=True)
    row = {k: i for i, k in enumerate(zip(docs.review_key, docs.row_no))}
    x = np.zeros((len(docs), len(vocab)))
    for r in bow.itertuples():
        x[row[(r.review_key, r.row_no)], col[r.term]] = r.count
    return docs, vocab, x


def _softmax(s):
    e = np.exp(s - s.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _compare(got: pd.DataFrame, docs: pd.DataFrame, mask, scores):
    want = docs.loc[mask, KEY].copy()
    want["prediction"] = scores.argmax(axis=1)
    p = _softmax(scores)
    want["p_negative"], want["p_neutral"], want["p_positive"] = p[:, 0], p[:, 1], p[:, 2]
    m = want.merge(got, on=KEY, suffixes=("", "_got"))
    assert len(m) == len(want) == len(got)
    assert (m.prediction == m.prediction_got).all()
    for c in ("p_negative", "p_neutral", "p_positive"):
        assert np.allclose(m[c], m[c + "_got"], atol=1e-9)


def test_complement_nb(spark, small_dir, data):
    docs, vocab, x = data
    tr, te = (docs.split == "train").to_numpy(), (docs.split == "test").to_numpy()
    y = docs["class"].to_numpy()
    counts = np.stack([x[tr & (y == c)].sum(axis=0) for c in range(3)])
    comp = counts.sum(axis=0)[None, :] - counts + 1.0
    w = -np.log(comp / comp.sum(axis=1, keepdims=True))
    got = naive_bayes.nb_complement(spark, small_dir).toPandas()
    _compare(got, docs, te, x[te] @ w.T)


def test_bernoulli_nb(spark, small_dir, data):
    docs, vocab, x = data
    tr, te = (docs.split == "train").to_numpy(), (docs.split == "test").to_numpy()
    y = docs["class"].to_numpy()
    b = (x > 0).astype(float)
    n_c = np.array([(tr & (y == c)).sum() for c in range(3)], dtype=float)
    p = np.stack([(b[tr & (y == c)].sum(axis=0) + 1.0) / (n_c[c] + 2.0) for c in range(3)])
    prior = np.log(n_c / n_c.sum())
    scores = prior[None, :] + b[te] @ np.log(p).T + (1 - b[te]) @ np.log(1 - p).T
    got = naive_bayes.nb_bernoulli(spark, small_dir).toPandas()
    _compare(got, docs, te, scores)


def test_gaussian_nb(spark, small_dir, data):
    docs, vocab, x = data
    tr, te = (docs.split == "train").to_numpy(), (docs.split == "test").to_numpy()
    y = docs["class"].to_numpy()
    cf = x[tr].sum(axis=0)
    order = sorted(range(len(vocab)), key=lambda i: (-cf[i], vocab[i]))[:3000]
    keep = np.array(sorted(order))
    xk = x[:, keep]
    n = tr.sum()
    idf = np.log((1 + n) / (1 + (xk[tr] > 0).sum(axis=0))) + 1
    t = xk * idf
    norms = np.linalg.norm(t, axis=1, keepdims=True)
    t = np.divide(t, norms, out=np.zeros_like(t), where=norms > 0)
    eps = 1e-9 * t[tr].var(axis=0).max()
    scores = np.zeros((te.sum(), 3))
    n_c = np.array([(tr & (y == c)).sum() for c in range(3)], dtype=float)
    for c in range(3):
        rows = t[tr & (y == c)]
        m, v = rows.mean(axis=0), rows.var(axis=0) + eps
        scores[:, c] = np.log(n_c[c] / n_c.sum()) - 0.5 * (np.log(2 * np.pi * v) + (t[te] - m) ** 2 / v).sum(axis=1)
    got = naive_bayes.nb_gaussian(spark, small_dir).toPandas()
    # Scores reach billions, so classes closer than rounding errors can't be told apart.
    ordered = np.sort(scores, axis=1)
    clear = ordered[:, 2] - ordered[:, 1] > 1e-6 * np.abs(ordered).max(axis=1)
    shares = np.exp(scores - ordered[:, 2:])
    shares /= shares.sum(axis=1, keepdims=True)
    want = docs.loc[te, KEY].assign(want=scores.argmax(axis=1), clear=clear, n=shares[:, 0], z=shares[:, 1], p=shares[:, 2])
    m = want.merge(got, on=KEY)
    assert len(m) == te.sum() and m.clear.mean() > 0.95
    m = m[m.clear]
    assert (m.want == m.prediction).all()
    assert np.allclose(m[["n", "z", "p"]], m[["p_negative", "p_neutral", "p_positive"]], atol=1e-4)


def test_exact_knn(spark, small_dir, data):
    docs, vocab, _ = data
    w = features.tfidf(spark, small_dir).toPandas()
    col = {t: i for i, t in enumerate(vocab)}
    row = {k: i for i, k in enumerate(zip(docs.review_key, docs.row_no))}
    x = np.zeros((len(docs), len(vocab)))
    for r in w.itertuples():
        x[row[(r.review_key, r.row_no)], col[r.term]] = r.weight
    tr = np.flatnonzero((docs.split == "train").to_numpy())
    te = np.flatnonzero((docs.split == "test").to_numpy())
    # Training order for distance ties: h, then text, then row_no.
    tie = docs.iloc[tr].sort_values(["h", "text", "row_no"]).index.to_numpy()
    rank = np.empty(len(docs), dtype=int)
    rank[tie] = np.arange(len(tie))
    y = docs["class"].to_numpy()
    preds = []
    for q in te:
        d2 = np.round(np.maximum(((x[tr] - x[q]) ** 2).sum(axis=1), 0), 9)
        nn = tr[np.lexsort((rank[tr], d2))[:10]]
        votes = np.bincount(y[nn], minlength=3)
        preds.append((docs.review_key[q], docs.row_no[q], int(votes.argmax()), int(votes.max())))
    want = pd.DataFrame(preds, columns=KEY + ["prediction", "votes"])
    got = models.knn_classify(spark, small_dir).toPandas()
    m = want.merge(got, on=KEY, suffixes=("", "_got"))
    assert len(m) == len(want) == len(got)
    assert (m.prediction == m.prediction_got).all()
    assert (m.votes == m.votes_got).all()
