"""Metrics, class report, soft vote, preparation and selection reports."""

import itertools
import random

from pyspark.sql import functions as F

from matchframe.operators import prepare

PRED_DDL = ("model string, fold int, match_id bigint, y_true int, y_pred int, "
            "p0 double, p1 double, p2 double")


def test_median_impute_and_population_scaling(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None),
                                (6, float("inf"))], "match_id int, x double")
    med = prepare.medians(df.filter("match_id <= 5"), ["x"])
    assert med["x"] == 2.5
    imputed = {r["match_id"]: r["x"] for r in prepare.impute(df, ["x"], med).collect()}
    assert imputed[5] == 2.5 and imputed[6] == 0.0
    four = df.filter("match_id <= 4")
    stats = prepare.moments(four, ["x"])
    assert abs(stats["x"][1] - 3.5355339) < 1e-6
    const = spark.createDataFrame([(1, 4.0), (2, 4.0)], "match_id int, x double")
    assert prepare.moments(const, ["x"])["x"] == (4.0, 1.0)


def test_exact_medians_by_group(spark):
    rng = random.Random(5)
    rows = [(g, rng.gauss(0, 1) if i % 9 else None, float(rng.randrange(3)), None,
             rng.choice([float("inf"), float("nan"), 1.0]))
            for g, n in ((0, 30_001), (1, 30_000), (2, 2), (3, 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, fine double, coarse double, none double, odd double")
    columns = ["fine", "coarse", "none", "odd"]
    want = {r["g"]: r for r in df.groupBy("g").agg(*[F.median(c).alias(c) for c in columns]).collect()}
    for g, found in prepare.medians_by(df, columns, F.col("g")).items():
        assert repr(found) == repr({c: want[g][c] for c in columns})
    assert prepare.medians(df.limit(0), columns) == dict.fromkeys(columns)


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([0, 0, 0, 1, 2, 2])],
                               "match_id int, target int")
    w = prepare.class_weights(df).groupBy("target").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 2.0) < 1e-12 for r in w)
    plan = prepare.class_weights(df)._jdf.queryExecution().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_approximate_median_rank_tolerance(spark):
    rng = random.Random(9)
    values = [rng.lognormvariate(0, 1) for _ in range(20000)]
    rows = [(i, None if i % 10 == 0 else v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "match_id int, x double")
    filled = {r["match_id"]: r["x"] for r in prepare.median_impute(df, ["x"], approx=True).collect()}
    fill = filled[0]
    present = sorted(v for i, v in rows if v is not None)
    n = len(present)
    rank = sum(1 for v in present if v < fill)
    assert abs(rank - (n - 1) / 2) <= 0.001 * n
    assert all(filled[i] == v for i, v in rows if v is not None)
