"""Calibrated probabilities: per model and class, a non-decreasing curve learned from earlier folds."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1, 2)
PARTS = 50  # ranges of probability that are pooled apart first
CURVE = ["model", "class", "fold"]
_BLOCKS = "model string, class int, fold int, low double, high double, n double, hits double"


def _pool(rows: pa.Table) -> pa.Table:
    """Merge neighbouring blocks until their shares of hits rise (least squares for a non-decreasing curve)."""
    rows = rows.sort_by("low")
    out: list[list[float]] = []
    for low, high, n, hits in zip(*(rows.column(c).to_pylist() for c in ("low", "high", "n", "hits"))):
        while out and out[-1][3] * n >= hits * out[-1][2]:
            low, _, before, hits_before = out.pop()
            n, hits = n + before, hits + hits_before
        out.append([low, high, n, hits])
    table = {c: [rows.column(c)[0].as_py()] * len(out) for c in CURVE}
    table |= {c: [b[i] for b in out] for i, c in enumerate(("low", "high", "n", "hits"))}
    return pa.table(table, schema=pa.schema([("model", pa.string()), ("class", pa.int32()), ("fold", pa.int32()),
                                             *((c, pa.float64()) for c in ("low", "high", "n", "hits"))]))


def curves(preds: DataFrame) -> DataFrame:
    """Blocks (low, high, n, hits) of each model's, class's and fold's curve, learned from all lower folds."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folds = sorted(r["fold"] for r in preds.select("fold").distinct().collect())
    rows = preds.select("model", "fold", F.inline(F.array(*[
        F.struct(F.lit(k).alias("class"), F.col(f"p{k}").alias("low"), (F.col("y_true") == k).cast("double").alias("hit"))
        for k in CLASSES])))
    counted = rows.groupBy("model", "class", "fold", "low").agg(F.count("*").alias("n"), F.sum("hit").alias("hits"))
    later = F.filter(F.array(*map(F.lit, folds)), lambda f: f > F.col("fold"))
    known = (counted.withColumn("fold", F.explode(later)).groupBy(*CURVE, "low")
             .agg(F.sum("n").cast("double").alias("n"), F.sum("hits").alias("hits")).withColumn("high", F.col("low")))
    # Blocks that merge within a range also merge in the whole, so ranges can go first.
    part = F.floor(F.col("low") * PARTS).alias("part")
    return known.groupBy(*CURVE, part).applyInArrow(_pool, _BLOCKS).groupBy(*CURVE).applyInArrow(_pool, _BLOCKS)


def _apply(found: dict[tuple[str, int], dict[int, tuple[np.ndarray, np.ndarray]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch.column("model").to_pylist(), batch.column("fold").to_pylist()))
            out = np.zeros((len(batch), len(CLASSES)))
            for key in set(keys):
                own = np.array([k == key for k in keys], bool)
                for k in CLASSES:
                    out[own, k] = np.interp(batch.column(f"p{k}").to_numpy()[own], *found[key][k])
            total = out.sum(axis=1, keepdims=True)
            out = np.where(total > 0, out / np.where(total > 0, total, 1), 1 / len(CLASSES))
            columns = {c: batch.column(c) for c in ("model", "fold", "match_id", "y_true")}
            columns |= {f"p{k}": pa.array(out[:, k]) for k in CLASSES}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def calibrated(preds: DataFrame) -> DataFrame:
    """(model, fold, match_id, y_true, p0, p1, p2) of every fold but the lowest, calibrated.

    A fold's outcomes affect only higher folds.  Between learned probabilities
    the curve is a straight line, outside them it keeps its end value.  The
    curves come to the driver: their blocks grow with about the cube root of
    the rows.
    """
    found: dict[tuple[str, int], dict[int, list]] = {}
    for r in curves(preds).sort("low").collect():
        points = found.setdefault((r["model"], r["fold"]), {}).setdefault(r["class"], [])
        points += [(x, r["hits"] / r["n"]) for x in sorted({r["low"], r["high"]})]
    arrays = {key: {k: tuple(np.array(p).T) for k, p in classes.items()} for key, classes in found.items()}
    known = preds.join(F.broadcast(preds.sparkSession.createDataFrame(list(arrays) or [("", 0)], "model string, fold int")),
                       ["model", "fold"], "left_semi")
    return known.select("model", "fold", "match_id", "y_true", "p0", "p1", "p2").mapInArrow(
        _apply(arrays), "model string, fold int, match_id long, y_true int, p0 double, p1 double, p2 double")


def reliability(preds: DataFrame) -> DataFrame:
    """Per model, class and tenth of probability: rows, mean probability and observed share."""
    rows = preds.select("model", F.inline(F.array(*[
        F.struct(F.lit(k).alias("class"), F.col(f"p{k}").alias("p"), (F.col("y_true") == k).cast("double").alias("hit"))
        for k in CLASSES])))
    return rows.groupBy("model", "class", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("tenth")).agg(
        F.count("*").alias("n"), F.avg("p").alias("mean_probability"), F.avg("hit").alias("observed_share"))
