"""Calibrated probabilities and learned vote weights against direct solutions."""

import math
import random

import numpy as np
import pytest

from matchframe.operators import blend, calibration

PREDS = "model string, fold int, match_id long, y_true int, p0 double, p1 double, p2 double"


def made_up(n=240, folds=4, seed=6):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        truth = draw.randrange(3)
        for model, skill in (("boosted", 1.2), ("forest", 0.9), ("logistic", 0.2)):
            w = [math.exp(draw.gauss(0, 1) + skill * (k == truth)) for k in range(3)]
            p = [round(x / sum(w), 2) for x in w]
            rows.append((model, i * folds // n, i, truth, *p))
    return rows


def direct_curve(points):
    """Isotonic least squares by its min-max formula: (p, value) in order."""
    xs = sorted({p for p, _ in points})
    mean = {}
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            own = [y for p, y in points if xs[i] <= p <= xs[j]]
            mean[i, j] = sum(own) / len(own)
    return xs, [max(min(mean[i, j] for j in range(k, len(xs))) for i in range(k + 1)) for k in range(len(xs))]


def test_calibration_worked_example(spark):
    rows = [("m", 0, i, y, p, 0.0, 0.0) for i, (p, y) in enumerate([(0.2, 1), (0.4, 0), (0.6, 1)])]
    curve = sorted((r.low, r.high, r.hits / r.n) for r in calibration.curves(
        spark.createDataFrame(rows + [("m", 1, 9, 0, 0.3, 0.0, 0.0)], PREDS)).where("class = 0 and fold = 1").collect())
    assert curve == [(0.2, 0.2, 0.0), (0.4, 0.6, 0.5)]


def test_calibration_equals_a_direct_fit(spark):
    rows = made_up()
    got = {(r.model, r.match_id): r for r in calibration.calibrated(spark.createDataFrame(rows, PREDS).repartition(3)).collect()}
    assert set(got) == {(r[0], r[2]) for r in rows if r[1] > 0}
    curves = {(m, f, k): direct_curve([(r[4 + k], float(r[3] == k)) for r in rows if r[0] == m and r[1] < f])
              for m in ("boosted", "logistic") for f in (1, 3) for k in range(3)}
    for r in rows:
        if (r[0], r[1], 0) in curves:
            p = [float(np.interp(r[4 + k], *curves[r[0], r[1], k])) for k in range(3)]
            p = [x / sum(p) for x in p] if sum(p) else [1 / 3] * 3
            found = got[r[0], r[2]]
            assert [found.p0, found.p1, found.p2] == pytest.approx(p, abs=1e-9)


def test_weights_have_the_least_loss(spark):
    rows = made_up()
    rows = [r for r in rows if not (r[2] == 5 and r[0] == "forest")]  # a match that one model misses doesn't count
    rows += [(m, 2, 1000, 0, float(m == "logistic"), float(m != "logistic"), 0.0) for m in ("boosted", "forest", "logistic")]
    got = {r.fold: r for r in blend.weights_backtest(spark.createDataFrame(rows, PREDS)).collect()}
    assert set(got) == {1, 2, 3, None}
    chances = {}
    for m, fold, match, y, *p in rows:
        chances.setdefault((fold, match), {})[m] = p[y] / sum(p)
    whole = [(f, [c["boosted"], c["forest"], c["logistic"]]) for (f, _), c in chances.items() if len(c) == 3]

    def loss(keep, w):
        p = np.array([p for f, p in whole if keep(f)])
        return float(-np.log(np.maximum(p @ np.array(w), 1e-15)).mean())

    for fold, r in got.items():
        def past(f, fold=fold):
            return fold is None or f < fold
        weights = [r.w_boosted, r.w_forest, r.w_logistic]
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert r.past_log_loss == pytest.approx(loss(past, weights))
        lattice = [[i / 80, j / 80, 1 - (i + j) / 80] for i in range(81) for j in range(81 - i)]
        near = [np.maximum(np.array(weights) + 1e-3 * np.array(d), 0) for d in ((1, -1, 0), (-1, 1, 0), (1, 0, -1), (-1, 0, 1), (0, 1, -1), (0, -1, 1))]
        assert r.past_log_loss <= min(loss(past, w) for w in lattice + [n / n.sum() for n in near]) + 1e-6
        if fold is not None:
            assert r.n_samples == sum(f == fold for f, _ in whole)
            assert r.learned_log_loss == pytest.approx(loss(lambda f, fold=fold: f == fold, weights))
            assert r.fixed_log_loss == pytest.approx(loss(lambda f, fold=fold: f == fold, [0.5, 0.35, 0.15]))
