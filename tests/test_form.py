"""Per-team history features against worked examples and a pandas reference."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import day, plan_of
from matchframe.functions.ema import add_ema_states, carry_before
from matchframe.operators import form, reshape

# One team T at home in six matches: W, L, D, W, W, L with a gapped xG series.
WORKED = [
    (1, day(0), "T", "O1", 2, 0, None, None),
    (2, day(7), "T", "O2", 0, 1, 1.0, 0.5),
    (3, day(14), "T", "O3", 1, 1, None, None),
    (4, day(21), "T", "O4", 3, 1, 2.0, 1.0),
    (5, day(28), "T", "O5", 1, 0, None, None),
    (6, day(35), "T", "O6", 0, 2, 0.5, 0.2),
]


def team_table(matches):
    rows = form.team_features(reshape.team_rows(matches))
    return {r["match_id"]: r for r in rows.filter(F.col("team") == "T").collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < tol


@pytest.fixture
def worked(make_matches):
    return team_table(make_matches(WORKED))


def series(rows, col):
    return [rows[i][col] for i in range(1, 7)]


def test_ema_points_spans(worked):
    short = [None, 3.0, 1.2, 1.105263, 1.892308, 2.317536]
    long = [None, 3.0, 1.35, 1.209302, 1.799257, 2.143958]
    assert all(close(a, b) for a, b in zip(series(worked, "ema_points_short"), short))
    assert all(close(a, b) for a, b in zip(series(worked, "ema_points_long"), long))


def test_runs(worked):
    assert series(worked, "current_streak_length") == [0, 1, 1, 1, 1, 2]
    assert series(worked, "is_on_winning_streak") == [0, 1, 0, 0, 1, 2]
    assert series(worked, "unbeaten_run") == [0, 1, 0, 1, 2, 3]


def test_gapped_and_observed_xg(worked):
    gapped = [None, None, 1.0, 1.0, 1.692308, 1.692308]
    observed = [None, None, None, 1.0, None, 1.6]
    assert all(close(a, b) for a, b in zip(series(worked, "ema_xg"), gapped))
    assert all(close(a, b) for a, b in zip(series(worked, "ema_xg_for"), observed))


def test_unplayed_fixture_gets_latest_state(make_matches):
    rows = WORKED + [(7, day(42), "O7", "T", None, None)]
    t = team_table(make_matches(rows))
    assert close(t[7]["ema_points_short"], 1.470677)  # state after the six played rows
    assert t[7]["current_streak_length"] == 1
    assert t[7]["unbeaten_run"] == 0


def test_own_outcome_does_not_leak(make_matches):
    base = team_table(make_matches(WORKED))
    changed = [r if r[0] != 4 else (4, day(21), "T", "O4", 0, 5, 3.0, 2.0) for r in WORKED]
    after = team_table(make_matches(changed))
    for col in form.FORM_COLUMNS + form.RUN_COLUMNS + ("ema_xg_for", "days_rest"):
        assert close(base[4][col], after[4][col]), col
        assert close(base[3][col], after[3][col]), col


def pandas_ema(values, span):
    """Normalised exponential mean of earlier values (nulls age the history)."""
    s = pd.Series(values, dtype="float64")
    return s.ewm(span=span, adjust=True, ignore_na=False, min_periods=1).mean().shift(1)


def test_ema_matches_pandas_with_gaps(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for team in ("A", "B"):
        n = 700 if team == "A" else 40
        vals = [None if rng.random() < 0.3 or 200 <= i < 500 else rng.uniform(0, 3)
                for i in range(n)]
        for span in (5, 10):
            ref = pandas_ema(vals, span)
            for i in range(n):
                expected[(team, i, span)] = None if pd.isna(ref[i]) else float(ref[i])
        rows += [(team, i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "team string, i int, x double")
    df = add_ema_states(df, {"s5": ("x", 5), "s10": ("x", 10)}, ["team"], ["i"])
    df = df.withColumns({"e5": carry_before("s5", ["team"], ["i"]),
                         "e10": carry_before("s10", ["team"], ["i"])})
    for r in df.collect():
        for span, col in ((5, "e5"), (10, "e10")):
            want, got = expected[(r["team"], r["i"], span)], r[col]
            if want is None:
                assert got is None
            else:
                assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)


def test_team_history_takes_four_sorts(make_matches):
    rows = form.team_features(reshape.team_rows(make_matches([(1, day(0), "A", "B", 1, 0)])))
    assert plan_of(rows).count("Sort [") == 4
