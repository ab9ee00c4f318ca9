"""Vote weights learned from past folds: the blend of models with the least log-loss.

The loss is convex in the weights.  All folds' weights are sought together:
each step is one job that sums losses and their derivatives at a few points
for every fold, and the driver moves each fold's weights to the best point of
a local quadratic model, within weights that are at least 0 and sum to 1.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.vote import DEFAULT_WEIGHTS

LEAST = 1e-15
STEPS, ENOUGH = 60, 1e-9
RESULT = ("fold int, w_boosted double, w_forest double, w_logistic double, past_log_loss double, n_samples long, "
          "learned_log_loss double, fixed_log_loss double")


def true_probabilities(preds: DataFrame, models: list[str]) -> DataFrame:
    """(fold, p): each model's probability of what happened, for matches that all models predicted."""
    total = F.col("p0") + F.col("p1") + F.col("p2")
    own = F.when(F.col("y_true") == 0, F.col("p0")).when(F.col("y_true") == 1, F.col("p1")).otherwise(F.col("p2"))
    share = F.when(total > 0, own / total).otherwise(0.0)
    sides = [F.max(F.when(F.col("model") == m, share)).alias(m) for m in models]
    return preds.groupBy("match_id").agg(F.min("fold").alias("fold"), *sides).dropna(subset=models) \
        .select("fold", F.array(*models).alias("p"))


def _sums(points: list[tuple[int, float, float, np.ndarray]]):
    """Per point (number, first fold, end, weights): rows, loss, gradient and curvature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(points), 14))
        for batch in batches:
            fold = batch.column("fold").to_numpy()
            p = np.array(batch.column("p").to_pylist(), float).reshape(len(batch), -1)
            for row, (_, first, end, weights) in zip(total, points):
                own = p[(fold >= first) & (fold < end)]
                blend = np.maximum(own @ weights, LEAST)
                slope = own / blend[:, None]
                row += np.concatenate(([len(own), -np.log(blend).sum()], -slope.sum(axis=0), (slope.T @ slope).ravel()))[:14]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in points], pa.int64()), *(pa.array(c) for c in total.T)],
                                         ["point", *(f"s{i}" for i in range(14))])
    return run


def evaluate(rows: DataFrame, points: list[tuple[float, float, np.ndarray]]) -> np.ndarray:
    """Rows, mean loss, gradient and curvature at each point (first fold, end, weights)."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    numbered = [(i, *p) for i, p in enumerate(points)]
    sums = (rows.mapInArrow(_sums(numbered), "point long, " + ", ".join(f"s{i} double" for i in range(14)))
            .groupBy("point").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(14)]).sort("point").collect())
    found = np.array([list(r)[1:] for r in sums])
    found[:, 1:] /= np.maximum(found[:, :1], 1)
    return found


def quadratic_step(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """The best weights (at least 0, sum 1) for the quadratic model around ``weights``."""
    n = len(weights)
    linear = gradient - curvature @ weights
    best, least = weights, 0.0
    for size in range(1, n + 1):
        for kept in map(list, combinations(range(n), size)):
            system = np.zeros((size + 1, size + 1))
            system[:size, :size] = curvature[np.ix_(kept, kept)] + 1e-12 * np.eye(size)
            system[size, :size] = system[:size, size] = 1
            x = np.zeros(n)
            x[kept] = np.linalg.lstsq(system, np.append(-linear[kept], 1), rcond=None)[0][:size]
            if x.min() < -1e-12:
                continue
            x = np.maximum(x, 0) / np.maximum(x, 0).sum()
            move = x - weights
            value = gradient @ move + 0.5 * move @ curvature @ move
            if value < least:
                best, least = x, value
    return best


def best_weights(rows: DataFrame, spans: list[tuple[float, float]], n: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Weights with the least mean log-loss over each span of folds, and that loss."""
    lattice = [np.array([i, j, 8 - i - j]) / 8 for i in range(9) for j in range(9 - i)]
    candidates = [lattice for _ in spans]
    weights, losses = np.full((len(spans), n), 1 / n), np.full(len(spans), np.inf)
    for _ in range(STEPS):
        flat = [(*span, w) for span, points in zip(spans, candidates) for w in points]
        found, at, done = evaluate(rows, flat), 0, True
        for i, points in enumerate(candidates):
            own = found[at:at + len(points)]
            at += len(points)
            k = own[:, 1].argmin()
            if own[k, 1] <= losses[i]:
                weights[i], losses[i] = points[k], own[k, 1]
            else:
                candidates[i] = [weights[i]]
                continue
            gradient, curvature = own[k, 2:2 + n], own[k, 2 + n:].reshape(n, n)
            move = quadratic_step(weights[i], gradient, curvature) - weights[i]
            done &= -(gradient @ move) < ENOUGH
            candidates[i] = [weights[i] + move * 0.5**s for s in range(12)] + [weights[i]]
        if done:
            break
    return weights, losses


def weights_backtest(preds: DataFrame, fixed: Mapping[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Per fold but the lowest: weights learned from all lower folds, tested on this one; fold null: from all folds."""
    models = list(fixed)
    rows = true_probabilities(preds, models).cache()
    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    later = folds[1:]
    weights, past = best_weights(rows, [(-np.inf, f) for f in [*later, np.inf]])
    own = [(f, f + 1, w) for f, w in zip(later, weights)] + [(f, f + 1, np.array(list(fixed.values()))) for f in later]
    tests = evaluate(rows, own) if own else np.zeros((0, 2))
    rows.unpersist()
    out = [(f, *w.tolist(), float(loss), int(a[0]), float(a[1]), float(b[1]))
           for f, w, loss, a, b in zip(later, weights, past, tests, tests[len(later):])]
    out.append((None, *weights[-1].tolist(), float(past[-1]), None, None, None))
    return preds.sparkSession.createDataFrame(out, RESULT)
