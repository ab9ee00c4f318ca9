"""Evaluation, validation, preparation and report jobs: (spark, root).

They read ``backtest_predictions``, ``feature_rows`` and
``selector_importance`` from ``root``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import blend, calibration, drift, evaluate, matrix, prepare, selection, summaries, validation, vote
from matchframe.session import load_table, work_path


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "backtest_predictions")


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "feature_rows")


def importance(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "selector_importance")


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.model_metrics(predictions(spark, root)).select("model", "accuracy", "n_samples")


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.model_metrics(predictions(spark, root)).select("model", "log_loss")


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.model_metrics(predictions(spark, root)).select("model", "brier_score")


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.class_report(predictions(spark, root))


def fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.fold_metrics(predictions(spark, root))


def _written(spark: SparkSession, df: DataFrame, name: str) -> None:
    df.write.parquet(work_path(spark, name, uuid.uuid4().hex))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Models side by side; the metrics of every model and fold are written beside it."""
    preds = predictions(spark, root)
    _written(spark, evaluate.fold_metrics(preds), "fold_metrics")
    return evaluate.model_comparison(preds)


def soft_vote(spark: SparkSession, root: str) -> DataFrame:
    return vote.soft_vote(predictions(spark, root))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    return selection.top_features(importance(spark, root))


def survivor_intersection(spark: SparkSession, root: str) -> DataFrame:
    return selection.survivor_intersection(importance(spark, root))


def leakage_drop(spark: SparkSession, root: str) -> DataFrame:
    return matrix.leakage_drop(feature_rows(spark, root))


def dead_column_prune(spark: SparkSession, root: str) -> DataFrame:
    """Which columns are dropped; the matrix without them is written."""
    df = feature_rows(spark, root)
    report = matrix.dead_columns(df).cache()
    _written(spark, matrix.prune_dead_columns(df, report), "pruned_matrix")
    return report


def target_distribution(spark: SparkSession, root: str) -> DataFrame:
    return summaries.target_distribution(feature_rows(spark, root))


def numeric_features(spark: SparkSession, root: str) -> DataFrame:
    return matrix.numeric_features(feature_rows(spark, root))


def chronological_index(spark: SparkSession, root: str) -> DataFrame:
    return validation.chronological_index(feature_rows(spark, root)).select("match_id", "idx")


def _folds(spark: SparkSession, root: str, **plan) -> DataFrame:
    rows = feature_rows(spark, root).select("match_id", "date").where("date is not null")
    fold_plan = validation.FoldPlan(n=rows.count(), **plan)
    return validation.assign_folds(validation.chronological_index(rows), fold_plan)


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    return _folds(spark, root).select("fold", "role", "match_id")


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    return validation.fold_summary(_folds(spark, root))


def _training(spark: SparkSession, root: str):
    df = feature_rows(spark, root)
    return df, matrix.training_columns(df)


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    df, cols = _training(spark, root)
    return prepare.median_impute(df, cols).select("match_id", *cols)


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    df, cols = _training(spark, root)
    return prepare.median_impute(df, cols, approx=True).select("match_id", *cols)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    df, cols = _training(spark, root)
    imputed = prepare.median_impute(df, cols).select("match_id", *cols)
    return prepare.standardize(imputed, cols)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return prepare.class_weights(feature_rows(spark, root).select("match_id", "target")) \
        .select("match_id", "target", "weight")


def scoring_alignment(spark: SparkSession, root: str) -> DataFrame:
    df, cols = _training(spark, root)
    imputed = prepare.median_impute(df, cols).select("match_id", *cols)
    stats = prepare.moments(imputed, cols)
    return prepare.align(df, cols, stats).select("match_id", "features")


def vote_weights_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The vote's weights learned from past folds, tested on the next one."""
    return blend.weights_backtest(predictions(spark, root))


def calibrated_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated probabilities; they and reliability tables before and after are written."""
    preds = predictions(spark, root)
    out = work_path(spark, "calibration", uuid.uuid4().hex)
    path = os.path.join(out, "predictions")
    calibration.calibrated(preds).write.parquet(path)
    done = spark.read.parquet(path)
    before = preds.join(done.select("model", "match_id"), ["model", "match_id"], "left_semi")
    for name, df in (("before", before), ("after", done)):
        calibration.reliability(df).write.parquet(os.path.join(out, f"reliability_{name}"))
    return done


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input and the outcomes of a season lie from all earlier seasons."""
    rows = feature_rows(spark, root)
    return drift.feature_drift(rows, [*matrix.training_columns(rows), "target"])
