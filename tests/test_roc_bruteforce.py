"""ROC curves and areas checked against a direct NumPy computation per curve."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from starsift.plans import scoring

PROBS = ["p_negative", "p_neutral", "p_positive"]


def curve(scores: np.ndarray, pos: np.ndarray):
    """(thresholds, fpr, tpr) from (0, 0), one point per distinct score, collinear points dropped."""
    order = np.unique(scores)[::-1]
    P, N = pos.sum(), (1 - pos).sum()
    tp = np.array([pos[scores >= s].sum() for s in order], dtype=float)
    fp = np.array([(1 - pos)[scores >= s].sum() for s in order], dtype=float)
    th = [None] + list(order)
    tp, fp = np.r_[0, tp], np.r_[0, fp]
    keep = [0]
    for i in range(1, len(tp) - 1):
        if not (tp[i] - tp[i - 1] == tp[i + 1] - tp[i] and fp[i] - fp[i - 1] == fp[i + 1] - fp[i]):
            keep.append(i)
    keep.append(len(tp) - 1)
    return [th[i] for i in keep], fp[keep] / N, tp[keep] / P


@pytest.fixture(scope="module")
def runs(spark, sf_dir):
    s = scoring.scores(spark, sf_dir).toPandas()
    return s[s.p_negative.notna()]


def test_class_curves(spark, sf_dir, runs):
    got = scoring.roc_curve_per_class(spark, sf_dir).toPandas()
    n = 0
    for (run, c), g in got.groupby(["run_id", "class"]):
        r = runs[runs.run_id == run]
        th, fpr, tpr = curve(r[PROBS[c]].to_numpy(), (r.label == c).to_numpy().astype(int))
        g = g.sort_values("point_no")
        assert len(g) == len(fpr), (run, c)
        assert np.allclose(g.fpr, fpr) and np.allclose(g.tpr, tpr)
        n += 1
    assert n > 0


def test_micro_curve_and_area(spark, sf_dir, runs):
    got = scoring.roc_micro(spark, sf_dir).toPandas()
    for run, g in got.groupby("run_id"):
        r = runs[runs.run_id == run]
        scores = np.concatenate([r[p].to_numpy() for p in PROBS])
        pos = np.concatenate([(r.label == c).to_numpy().astype(int) for c in range(3)])
        th, fpr, tpr = curve(scores, pos)
        g = g.sort_values("point_no")
        assert np.allclose(g.fpr, fpr) and np.allclose(g.tpr, tpr)
        assert np.isclose(g.auc_micro.iloc[0], np.trapezoid(tpr, fpr))


def test_macro_curve(spark, sf_dir, runs):
    got = scoring.roc_macro_curve(spark, sf_dir).toPandas()
    grid = np.linspace(0, 1, 1000)
    for run, g in got.groupby("run_id"):
        r = runs[runs.run_id == run]
        tprs = []
        for c in range(3):
            pos = (r.label == c).to_numpy().astype(int)
            if pos.sum() == 0 or pos.sum() == len(pos):
                continue
            th, fpr, tpr = curve(r[PROBS[c]].to_numpy(), pos)
            # Several points at one fpr: the highest tpr is used.
            d = pd.DataFrame({"f": fpr, "t": tpr}).groupby("f").t.max()
            tprs.append(np.interp(grid, d.index.to_numpy(), d.to_numpy()))
        mean = np.mean(tprs, axis=0)
        g = g.sort_values("grid_no")
        assert np.allclose(g.mean_tpr, mean, atol=1e-9)
        assert np.isclose(g.auc_macro_curve.iloc[0], np.trapezoid(mean, grid))
