"""Selection, training, backtest and scoring jobs: each takes (spark, root).

They read ``feature_rows`` from ``root``.  Jobs that store models or
tables write below the shared checkpoint folder (``spark.checkpoint.dir``)
in a fresh folder per call.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.jobs import features as feature_jobs
from matchframe.operators import forecast, matrix, standings, validation
from matchframe.plans import features as feature_plan
from matchframe.plans import training, tuning
from matchframe.session import load_table, work_path

# Seasons before this one train the single-split models; this one is scored.
HOLDOUT_SEASON = 2025

FIT_PARALLELISM = 10


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "feature_rows")


def _folder(spark: SparkSession, name: str) -> str:
    return work_path(spark, name, uuid.uuid4().hex)


def _training_input(spark: SparkSession, root: str):
    df = _rows(spark, root)
    return df, matrix.training_columns(df)


def _importance(spark: SparkSession, root: str, selector) -> DataFrame:
    df = _rows(spark, root)
    features = matrix.selection_columns(df)
    rows = training.sized(df.select("match_id", "target", *features), df.count()).cache()
    data = training.prepared(rows, features, rows)[0].cache()
    report = selector(data, features)
    data.unpersist()
    rows.unpersist()
    return report


def l1_selection(spark: SparkSession, root: str) -> DataFrame:
    return _importance(spark, root, training.l1_importance)


def gain_selection(spark: SparkSession, root: str) -> DataFrame:
    return _importance(spark, root, training.gain_importance)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Importance report; the pruned matrix and the report are written too."""
    df = _rows(spark, root)
    report = training.select_features(df).cache()
    out = _folder(spark, "selection")
    report.write.mode("overwrite").parquet(os.path.join(out, "importance"))
    training.pruned_matrix(df, report).write.mode("overwrite").parquet(
        os.path.join(out, "pruned_matrix"))
    report.unpersist()
    return spark.read.parquet(os.path.join(out, "importance"))


def _single(spark: SparkSession, root: str, name: str) -> DataFrame:
    df, features = _training_input(spark, root)
    season = F.col("season")
    return training.single_split(df, features, name, season < HOLDOUT_SEASON,
                                 season == HOLDOUT_SEASON)


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, "boosted")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, "forest")


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _single(spark, root, "logistic")


def _backtest(spark: SparkSession, root: str, out: str) -> DataFrame:
    df, features = _training_input(spark, root)
    plan = validation.FoldPlan(n=df.count())
    return training.walk_forward(df, features, plan, parallelism=FIT_PARALLELISM,
                                 out=os.path.join(out, "backtest_predictions"))


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _backtest(spark, root, _folder(spark, "backtest"))


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Backtest, report tables, refit on all rows and store the models."""
    out = _folder(spark, "training")
    preds = _backtest(spark, root, out)
    tables = training.evaluation_tables(preds)
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(out, name))
    metrics = spark.read.parquet(os.path.join(out, "fold_metrics"))
    df, features = _training_input(spark, root)
    n_folds = preds.select("fold").distinct().count()
    training.refit_and_store(spark, df, features, os.path.join(out, "models"),
                             metrics=metrics, n_folds=n_folds)
    return metrics


def tune_models(spark: SparkSession, root: str) -> DataFrame:
    """Settings of the three models compared on five folds; the best of each is refitted on all rows and stored.

    The validation predictions of every setting are written beside the models.
    """
    out = _folder(spark, "tuning")
    df, features = _training_input(spark, root)
    plan = validation.FoldPlan(n=df.count(), n_splits=5)
    preds = tuning.setting_predictions(df, features, plan, os.path.join(out, "predictions"), parallelism=FIT_PARALLELISM)
    path = os.path.join(out, "comparison")
    tuning.compare_settings(preds).write.parquet(path)
    comparison = spark.read.parquet(path)
    training.refit_and_store(spark, df, features, os.path.join(out, "models"),
                             tuning.chosen_settings(comparison), n_folds=plan.folds)
    return comparison


def _stored(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    df, features = _training_input(spark, root)
    store = os.path.join(_folder(spark, "models"), "store")
    training.refit_and_store(spark, df, features, store)
    return store, df


def batch_predict(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Score every row with the models that a training run stored in ``store_root``.

    Without a store, the models are fitted on all rows and stored first.
    """
    if store_root is None:
        store_root, df = _stored(spark, root)
    else:
        df = _rows(spark, root)
    return training.batch_predict(training.ModelStore(spark, store_root), df)


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Score all rows from the store twice (two loads) and flag agreement."""
    store_root, df = _stored(spark, root)
    first = training.batch_predict(training.ModelStore(spark, store_root), df)
    second = training.batch_predict(training.ModelStore(spark, store_root), df)
    a = first.select("match_id", F.explode("per_model").alias("model", "p"))
    b = second.select("match_id", F.explode("per_model").alias("model", "p_reloaded"))
    return (a.join(b, ["match_id", "model"])
            .select("model", "match_id", F.col("p")[0].alias("p0"), F.col("p")[1].alias("p1"),
                    F.col("p")[2].alias("p2"),
                    (F.col("p") == F.col("p_reloaded")).alias("identical")))


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    store_root, _ = _stored(spark, root)
    return training.model_catalog(spark, store_root)


def fixture_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Home, draw and away probabilities for every unplayed fixture.

    The three models are fitted on the stored matrix and stored; the
    fixtures' pre-match features come from the match table (each side's
    state after its latest played match) and are scored with the soft vote.
    """
    store_root, _ = _stored(spark, root)
    fixtures = feature_jobs.fixture_features(spark, root)
    return training.batch_predict(training.ModelStore(spark, store_root), fixtures)


def season_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every league's final table of the latest season: expected points and chances of the top and last places.

    Postponed matches have no new date yet.  They are taken to follow the last
    played match one day apart, so both sides come with all their results.
    """
    matches = feature_jobs.matches(spark, root)
    played = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    latest = matches.agg(F.max("season").alias("season"), F.max(F.when(played, F.col("date"))).alias("date")).first()
    current = matches.where(F.col("season") == latest["season"])
    waiting = current.where(~played & (F.col("date") <= latest["date"]))
    order = Window.partitionBy("league").orderBy("date", "match_id")
    moved = waiting.select("match_id", (F.lit(latest["date"]) + F.make_dt_interval(F.row_number().over(order))).alias("moved"))
    dated = matches.join(moved, "match_id", "left").withColumn("date", F.coalesce("moved", "date")).drop("moved")

    left = current.where(~played).select("match_id", "league")
    rows = feature_plan.feature_matrix(dated, feature_jobs.absences(spark, root), played_only=False).join(
        left.select("match_id"), "match_id", "left_semi")
    store_root, _ = _stored(spark, root)
    path = os.path.join(_folder(spark, "forecast"), "match_probabilities")
    total = F.col("p_home") + F.col("p_draw") + F.col("p_away")
    (training.batch_predict(training.ModelStore(spark, store_root), rows).join(left, "match_id")
     .select("league", "match_id", "home_team", "away_team",
             *[(F.col(p) / total).alias(p) for p in ("p_home", "p_draw", "p_away")]).write.parquet(path))
    return forecast.season_forecast(standings.league_table(current), spark.read.parquet(path))
