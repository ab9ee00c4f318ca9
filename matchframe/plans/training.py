"""Selection, walk-forward backtest, refit, model store and batch scoring.

The feature matrix is prepared with statistics fitted only on the rows a
model may see: per walk-forward fold, the medians and moments of that
fold's training rows, all folds in one grouped aggregation each.  Boosted
trees of all folds are fitted side by side; each other (model, fold) fit is
its own distributed MLlib job.  Independent fits are submitted from a small
thread pool so that they share the cluster, as MLlib's own tuning estimators do.  Predictions of every fold are written
once to a table, and all metrics are aggregations over that table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import evaluate, matrix, models, prepare, selection, validation, vote
from matchframe.operators.reshape import OUTCOME_LABELS
from matchframe.session import as_instants, utc_instant

ID_COLUMNS = ("match_id", "date", "target")


# -- preparation -----------------------------------------------------------

def prepared(df: DataFrame, features: Sequence[str], fit_on: DataFrame) -> tuple[DataFrame, dict]:
    """Impute and scale ``df`` with statistics of ``fit_on``; the statistics too."""
    med = prepare.medians(fit_on, features)
    imputed_fit = prepare.impute(fit_on, features, med)
    mom = prepare.moments(imputed_fit, features)
    out = prepare.scale(prepare.impute(df, features, med), features, mom)
    return out, {"medians": med, "moments": mom}


def fold_statistics(assigned: DataFrame, data: DataFrame, features: Sequence[str]) -> dict[int, dict]:
    """Medians and moments of each fold's training rows.

    Training rows are repeated once per fold they belong to, so the grouped
    aggregations see each fold's rows and nothing later.  The result is one
    small row per fold.
    """
    train = (assigned.filter(F.col("role") == "train").select("fold", "match_id")
             .join(data, "match_id"))
    train = prepare.as_doubles(train, features)
    med = prepare.medians_by(train, features, F.col("fold"))
    fill = F.col("fold")
    imputed = train.withColumns({
        c: prepare.fill_column(F.col(c), prepare.per_group(fill, {f: m[c] for f, m in med.items()}))
        for c in features})
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"a{i}"), F.stddev_pop(c).alias(f"s{i}")]
    mom_rows = imputed.groupBy("fold").agg(*aggs).collect()
    stats = {}
    for r in mom_rows:
        mom = {}
        for i, c in enumerate(features):
            dev = r[f"s{i}"]
            mom[c] = (float(r[f"a{i}"] or 0.0), float(dev) if dev else 1.0)
        stats[r["fold"]] = {"medians": med[r["fold"]], "moments": mom}
    return stats


def apply_statistics(df: DataFrame, features: Sequence[str], stats: dict) -> DataFrame:
    return prepare.scale(prepare.impute(df, features, stats["medians"]), features, stats["moments"])


# -- fitting ---------------------------------------------------------------

ROWS_PER_PARTITION = 50_000
LEAST_ROWS = 5_000  # with fewer, starting a task costs more than its share of a fit


def sized(df: DataFrame, rows: int) -> DataFrame:
    """Partitions by row count, as every step of a fit starts a task for each.

    A file with one row group is read into one partition, however many rows
    it has; fits would run on one core.  So there is a partition for every
    core, too, unless they would be tiny.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-rows // ROWS_PER_PARTITION), min(cores, -(-rows // LEAST_ROWS)))
    return df.repartition(parts) if parts > 1 else df.coalesce(1)


def _fit_and_score(name, train, score, features, settings) -> DataFrame:
    if name in ("forest", "logistic"):
        train = prepare.class_weights(train)
    model = models.fit(name, train, features, settings)
    return model.predict(score)


class FoldRows:
    """Training and validation rows of walk-forward folds, prepared with each fold's own statistics.

    Positions are computed once and cached; a fold's rows are then a range
    filter on the position, with no join against the membership table.
    """

    def __init__(self, data: DataFrame, features: Sequence[str], plan: validation.FoldPlan):
        self.features = list(features)
        self.indexed = sized(validation.chronological_index(data.select(*ID_COLUMNS, *features)), plan.n) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        assigned = validation.assign_folds(self.indexed.select("match_id", "idx"), plan)
        self.stats = fold_statistics(assigned, data, features)
        self.bounds = {b[0]: b[2:] for b in plan.bounds()}

    def training(self, fold: int) -> DataFrame:
        """The fold's training rows, in as many partitions as its share of the cores.

        Folds are fitted side by side.  Every partition of a forest's rows sums and
        shuffles all of its nodes, so more partitions than that only add work.
        """
        end = self.bounds[fold][0]
        cores = self.indexed.sparkSession.sparkContext.defaultParallelism
        parts = max(-(-end // ROWS_PER_PARTITION), -(-cores // len(self.bounds)))
        rows = self.indexed.filter(F.col("idx") < end).coalesce(parts)
        return apply_statistics(rows, self.features, self.stats[fold])

    def all_training(self) -> DataFrame:
        """The training rows of every fold, with its number in ``fold``."""
        return reduce(DataFrame.unionAll, [self.training(f).withColumn("fold", F.lit(f)) for f in self.bounds])

    def predictions(self, fold: int, model: models.FittedModel) -> DataFrame:
        """The fold's validation rows scored by ``model``."""
        _, start, end = self.bounds[fold]
        rows = self.indexed.filter((F.col("idx") >= start) & (F.col("idx") < end))
        return model.predict(apply_statistics(rows, self.features, self.stats[fold])).select(
            F.lit(model.name).alias("model"), F.lit(fold).cast("int").alias("fold"), "match_id",
            F.col("target").cast("int").alias("y_true"), "y_pred", "p0", "p1", "p2")


def walk_forward(data: DataFrame, features: Sequence[str], plan: validation.FoldPlan,
                 model_names: Sequence[str] = models.MODEL_NAMES,
                 settings: models.ModelSettings | None = None,
                 parallelism: int = 4, out: str | None = None) -> DataFrame:
    """Predictions ``(model, fold, match_id, y_true, y_pred, p0, p1, p2)``.

    ``data`` holds match_id, date, target and the feature columns.  With
    ``out`` the predictions are written there, the cached positions are
    released and the written table is returned.
    """
    settings = settings or models.ModelSettings()
    rows = FoldRows(data, features, plan)

    def task(name: str, fold: int | None) -> list[DataFrame]:
        if name == "boosted":
            fitted = models.boosted_models(rows.all_training(), features, settings.boosted, "fold")
            return [rows.predictions(f, fitted[f]) for f in rows.bounds]
        train = prepare.class_weights(rows.training(fold))
        return [rows.predictions(fold, models.fit(name, train, features, settings))]

    jobs = [(name, fold) for name in model_names for fold in ([None] if name == "boosted" else rows.bounds)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        preds = reduce(DataFrame.unionByName, [part for found in pool.map(lambda j: task(*j), jobs) for part in found])
    if out is None:
        return preds
    preds.write.mode("overwrite").parquet(out)
    rows.indexed.unpersist()
    return data.sparkSession.read.parquet(out)


def single_split(data: DataFrame, features: Sequence[str], name: str, train_filter,
                 score_filter, settings: models.ModelSettings | None = None) -> DataFrame:
    """Fit on the rows of ``train_filter`` and score those of ``score_filter``."""
    settings = settings or models.ModelSettings()
    base = data.select(*ID_COLUMNS, *features)
    train_rows = base.filter(train_filter)
    train_rows = sized(train_rows, train_rows.count())
    train, stats = prepared(train_rows, features, train_rows)
    score = apply_statistics(base.filter(score_filter), features, stats)
    return _fit_and_score(name, train, score, features, settings) \
        .select("match_id", "p0", "p1", "p2", "y_pred")


# -- model store -----------------------------------------------------------

def refit_and_store(spark: SparkSession, data: DataFrame, features: Sequence[str], root: str,
                    settings: models.ModelSettings | None = None,
                    metrics: DataFrame | None = None, n_folds: int = 0,
                    model_names: Sequence[str] = models.MODEL_NAMES,
                    parallelism: int = 3) -> None:
    """Fit every model on all rows and store models, preparation and metadata.

    Layout: ``<root>/<model>/part_0``, ``<root>/preparation``
    (feature order, medians, means, deviations) and ``<root>/metadata``.
    """
    settings = settings or models.ModelSettings()
    n_rows = data.count()
    base = sized(data.select(*ID_COLUMNS, *features), n_rows).cache()
    train, stats = prepared(base, features, base)
    train = train.cache()

    def one(name: str):
        t = prepare.class_weights(train) if name in ("forest", "logistic") else train
        model = models.fit(name, t, features, settings)
        models.save(spark, model, os.path.join(root, name))
        return name, model.present

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        present = dict(pool.map(one, model_names))
    train.unpersist()
    base.unpersist()
    prep_rows = [(i, c, stats["medians"][c], stats["moments"][c][0], stats["moments"][c][1])
                 for i, c in enumerate(features)]
    spark.createDataFrame(prep_rows, "position int, feature string, median double, "
                          "mean double, deviation double") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "preparation"))
    saved_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    meta = spark.createDataFrame(
        [(n, len(features), n_rows, n_folds, saved_at, list(present[n])) for n in model_names],
        "model string, n_features int, n_training_samples bigint, n_cv_folds int, "
        "saved_at timestamp, classes array<int>")
    if metrics is not None:
        pooled = metrics.filter(F.col("fold").isNull()).select(
            "model", "accuracy", "log_loss", "brier_score")
        meta = meta.join(pooled, "model", "left")
    else:
        meta = meta.withColumns({m: F.lit(None).cast("double")
                                 for m in ("accuracy", "log_loss", "brier_score")})
    meta.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "metadata"))


class ModelStore:
    """Models, preparation statistics and metadata loaded from a store root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        prep = spark.read.parquet(os.path.join(root, "preparation")).orderBy("position").collect()
        self.features = [r["feature"] for r in prep]
        self.medians = {r["feature"]: r["median"] for r in prep}
        self.moments = {r["feature"]: (r["mean"], r["deviation"]) for r in prep}
        meta = spark.read.parquet(os.path.join(root, "metadata")).collect()
        self.models = {r["model"]: models.load(spark, r["model"], os.path.join(root, r["model"]),
                                               self.features, r["classes"]) for r in meta}

    def align(self, df: DataFrame, fill: str = "median") -> DataFrame:
        """Scoring inputs in training order with the stored statistics."""
        values = self.medians if fill == "median" else None
        return prepare.align(df, self.features, self.moments, values)


def batch_predict(store: ModelStore, df: DataFrame,
                  weights: Mapping[str, float] = vote.DEFAULT_WEIGHTS,
                  fill: str = "median") -> DataFrame:
    """One row per input row: blended probabilities, outcome, confidence and
    per-model probabilities.  Narrow transforms only; no shuffle."""
    aligned = store.align(df.select("match_id", "home_team", "away_team", *[
        c for c in store.features if c in df.columns]), fill)
    aligned = aligned.select("match_id", "home_team", "away_team",
                             *[F.col("features")[i].alias(c) for i, c in enumerate(store.features)])
    scored = aligned
    names = [n for n in weights if n in store.models]
    for name in names:
        model = store.models[name]
        scored = model.predict(scored).withColumnsRenamed(
            {f"p{k}": f"__{name}_p{k}" for k in range(3)}).drop("y_pred")
    blend = [sum((F.col(f"__{n}_p{k}") * F.lit(weights[n]) for n in names[1:]),
                 F.col(f"__{names[0]}_p{k}") * F.lit(weights[names[0]])) for k in range(3)]
    per_model = F.create_map(*[x for n in names for x in (
        F.lit(n), F.array(*[F.bround(F.col(f"__{n}_p{k}"), 4) for k in range(3)]))])
    cols = vote.vote_columns(blend)
    return scored.select("match_id", "home_team", "away_team",
                         *[c.alias(n) for n, c in cols.items()], per_model.alias("per_model"))


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Stored models with path, size in MB and metadata.

    File sizes come from a ``binaryFile`` listing that reads no contents;
    the preparation and metadata artifacts are left out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length"))
    rel = F.regexp_extract(F.col("path"), r"^(?:file:)?.*?/([^/]+)/part_\d+/", 1)
    sizes = (files.withColumn("name", rel).filter(F.col("name") != "")
             .groupBy("name").agg(F.round(F.sum("length") / (1024.0 * 1024.0), 4).alias("size_mb")))
    meta = as_instants(spark.read.parquet(os.path.join(root, "metadata")))
    return (sizes.join(meta, sizes["name"] == meta["model"], "left")
            .select("name", F.concat(F.lit(root.rstrip("/") + "/"), F.col("name")).alias("path"),
                    "size_mb", "accuracy", "log_loss", "brier_score", "n_features",
                    "n_training_samples", "n_cv_folds", "saved_at"))


# -- feature selection -----------------------------------------------------

def live_candidates(df: DataFrame) -> list[str]:
    """Selection-rule columns that are neither all-null nor constant."""
    candidates = matrix.selection_columns(df)
    report = matrix.dead_columns(df.select(*candidates)).filter(~F.col("dropped")).collect()
    live = {r["column"] for r in report}
    return [c for c in candidates if c in live]


def l1_importance(data: DataFrame, features: Sequence[str], C: float = 0.1,
                  max_iter: int = 5000, threshold: float = 1e-8) -> DataFrame:
    """L1 multinomial logistic fit: largest absolute coefficient per feature."""
    from pyspark.ml.classification import LogisticRegression

    n = data.count()
    vec = models.assemble(data, features).select(models.VECTOR,
                                                 F.col("target").cast("double").alias("label"))
    lr = LogisticRegression(featuresCol=models.VECTOR, labelCol="label", family="multinomial",
                            elasticNetParam=1.0, regParam=1.0 / (C * n), maxIter=max_iter,
                            tol=1e-10, standardization=False)
    fitted = lr.fit(vec)
    coef = fitted.coefficientMatrix.toArray()
    rows = []
    for j, c in enumerate(features):
        imp = float(max(abs(coef[k][j]) for k in range(coef.shape[0])))
        rows.append((c, "lasso", round(imp, 6), imp > threshold))
    return data.sparkSession.createDataFrame(
        rows, "feature string, method string, importance double, kept boolean")


def gain_importance(data: DataFrame, features: Sequence[str], rounds: int = 100,
                    depth: int = 4, rate: float = 0.1, threshold: float = 0.01,
                    seed: int = 42) -> DataFrame:
    """Total split gain in boosted trees, relative to the best feature."""
    params = models.BoostedParams(rounds=rounds, depth=depth, rate=rate, row_sample=1.0, column_sample=1.0,
                                  min_weight=1.0, l1=0.0, l2=1.0, seed=seed)
    fitted = models.fit("boosted", data, features, models.ModelSettings(boosted=params))
    total = fitted.model.total_gain(len(features)).tolist()
    best = max(total) or 1.0
    rows = [(c, "shap_proxy", round(total[j] / best, 6), total[j] / best >= threshold)
            for j, c in enumerate(features)]
    return data.sparkSession.createDataFrame(
        rows, "feature string, method string, importance double, kept boolean")


def select_features(df: DataFrame, cutoff: dt.datetime | None = None, use_l1: bool = True,
                    use_gain: bool = True) -> DataFrame:
    """Importance report with ``selected`` for the final feature set.

    Candidates are live selection-rule columns; rows before ``cutoff``
    (all rows by default) fit the imputation, scaling and both selectors.
    """
    features = live_candidates(df)
    rows = df if cutoff is None else df.filter(F.col("date") < utc_instant(cutoff))
    rows = sized(rows.select("match_id", "target", *features), rows.count()).cache()
    data, _ = prepared(rows, features, rows)
    data = data.cache()
    reports = []
    if use_l1:
        reports.append(l1_importance(data, features))
    if use_gain:
        reports.append(gain_importance(data, features))
    data.unpersist()
    rows.unpersist()
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    report = report.withColumn("run_id", F.lit(0).cast("bigint")).cache()
    chosen = selection.survivor_intersection(report).select("feature").withColumn("selected", F.lit(True))
    return (report.join(chosen, "feature", "left")
            .select("feature", "method", "importance", "kept",
                    F.coalesce(F.col("selected"), F.lit(False)).alias("selected")))


def pruned_matrix(df: DataFrame, report: DataFrame) -> DataFrame:
    """Identifiers, target and the selected features in name order."""
    chosen = sorted({r["feature"] for r in report.filter("selected").select("feature").collect()})
    ids = [c for c in matrix.MATRIX_IDENTIFIERS if c in df.columns]
    return df.select(*ids, "target", *chosen)


def outcome_labels() -> tuple[str, ...]:
    return OUTCOME_LABELS


def evaluation_tables(preds: DataFrame) -> dict[str, DataFrame]:
    return {
        "fold_metrics": evaluate.fold_metrics(preds),
        "class_report": evaluate.class_report(preds),
        "model_comparison": evaluate.model_comparison(preds),
    }
