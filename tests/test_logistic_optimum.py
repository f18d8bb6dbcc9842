"""The softmax model sits at the optimum of C * total log-loss + 1/2 ||W||^2."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from starsift.plans.common import prepared, tokenised_corpus
from starsift.plans.models import featurize, logistic_model


def test_gradient_vanishes_at_the_fit(spark, small_dir):
    data = featurize(tokenised_corpus(prepared(spark, small_dir)))
    train = data.where(F.col("split") == "train")
    C = 1.0
    model = logistic_model(train.count(), C).fit(train)
    rows = train.select(vector_to_array("features").alias("x"), "class").collect()
    x = np.array([r["x"] for r in rows])
    y = np.eye(3)[[r["class"] for r in rows]]
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    grad_w = C * (p - y).T @ x + w
    grad_b = C * (p - y).sum(axis=0)
    scale = C * len(rows)
    assert np.abs(grad_w).max() / scale < 1e-5
    assert np.abs(grad_b).max() / scale < 1e-5
