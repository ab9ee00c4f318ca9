"""Model invariants on a small made-up matrix with a planted signal."""

import datetime as dt
import glob
import random

import pytest
from matchframe.plans import training


@pytest.fixture(scope="module")
def matrix(spark):
    rng = random.Random(11)
    rows = []
    base = dt.datetime(2020, 8, 1, 15)
    for i in range(400):
        strength = rng.gauss(0, 1)
        u = strength + rng.gauss(0, 0.7)
        target = 0 if u > 0.35 else (2 if u < -0.35 else 1)
        noise = rng.gauss(0, 1)
        rows.append((i, base + dt.timedelta(days=i // 4), "H", "A", target, strength,
                     None if i % 7 == 0 else noise, 1.0, i % 2 == 0))
    return spark.createDataFrame(rows, "match_id bigint, date timestamp, home_team string, "
                                       "away_team string, target int, signal double, "
                                       "noise double, constant double, flag boolean")


FEATURES = ["signal", "noise", "constant", "flag"]


def test_selectors_find_the_planted_feature(spark, matrix):
    data, _ = training.prepared(matrix, FEATURES, matrix)
    l1 = {r["feature"]: r for r in training.l1_importance(data, FEATURES).collect()}
    assert l1["signal"]["kept"] and not l1["constant"]["kept"]
    gain = {r["feature"]: r for r in training.gain_importance(data, FEATURES, rounds=10).collect()}
    assert gain["signal"]["importance"] == 1.0 and gain["constant"]["importance"] == 0.0


def test_fits_use_every_core_when_a_table_is_read_into_one_partition(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = 5_000 * cores
    one = spark.range(rows).coalesce(1)
    assert training.sized(one, rows).rdd.getNumPartitions() == cores
    assert training.sized(spark.range(900), 900).rdd.getNumPartitions() == 1
