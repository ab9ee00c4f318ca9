"""Feature drift against empirical distributions computed directly."""

import random

import pytest

from matchframe.operators import drift


def direct(past, now):
    past, now = ([x for x in v if x is not None and x == x] for v in (past, now))
    if not past or not now:
        return None
    return max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in past) / len(past)) for x in past + now)


def test_worked_example(spark):
    rows = spark.createDataFrame([(1, x) for x in (1, 2, 3, 4)] + [(2, x) for x in (3, 4, 4)], "season int, x int")
    assert [tuple(r) for r in drift.feature_drift(rows, ["x"]).collect()] == [("x", 2, 3, 0.0, 0.0, 0.5)]


def test_equals_direct_distances(spark):
    r = random.Random(4)
    odd = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0]
    rows = [(s, r.choice(odd + [r.gauss(s % 3, 1) for _ in range(9)]), r.random() < 0.2 * s, None if s < 3 else 1.5)
            for s in range(5) for _ in range(60)]
    got = drift.feature_drift(spark.createDataFrame(rows, "season int, a double, b boolean, c double").repartition(5), ["a", "b", "c"])
    got = {(x.feature, x.season): x for x in got.collect()}
    assert len(got) == 3 * 4
    for i, name in enumerate("abc", start=1):
        for s in range(1, 5):
            now, past = [x[i] for x in rows if x[0] == s], [x[i] for x in rows if x[0] < s]
            row = got[name, s]
            assert row.n == 60
            assert row.distance == (None if direct(past, now) is None else pytest.approx(direct(past, now)))
            assert row.null_share == pytest.approx(sum(x is None or x != x for x in now) / len(now))
            assert row.past_null_share == pytest.approx(sum(x is None or x != x for x in past) / len(past))


def test_single_season_and_no_rows(spark):
    for rows in ([], [(1, 2.0)]):
        assert drift.feature_drift(spark.createDataFrame(rows, "season int, x double"), ["x"]).collect() == []
