"""The whole feature matrix: no leakage, fixed core columns, hygiene."""

import random

from conftest import day
from matchframe.operators import matrix


def league(seed=5, n_teams=6, rounds=6):
    rng = random.Random(seed)
    teams = [f"T{i}" for i in range(n_teams)]
    rows, mid = [], 1
    for r in range(rounds):
        order = teams[:]
        rng.shuffle(order)
        for j in range(0, n_teams, 2):
            xg = (round(rng.uniform(0, 3), 2), round(rng.uniform(0, 3), 2)) if rng.random() < 0.6 else (None, None)
            rows.append((mid, day(4 * r, hour=12 + j), order[j], order[j + 1],
                         rng.randrange(4), rng.randrange(3), *xg))
            mid += 1
    return rows


def test_dead_columns_and_leakage_drop(spark):
    df = spark.createDataFrame(
        [(1, "L", 0, None, 1.0, 2.0, 5), (2, "L", 1, None, 1.0, float("inf"), 6)],
        "match_id bigint, league string, target int, empty double, constant double, "
        "live double, home_points int")
    report = {r["column"]: r["dropped"] for r in matrix.dead_columns(df).collect()}
    assert report == {"match_id": False, "league": False, "target": False, "empty": True,
                      "constant": True, "live": False, "home_points": False}
    assert matrix.leakage_drop(df).columns == ["match_id", "league", "target", "empty",
                                               "constant", "live"]


def test_numeric_feature_rules(spark):
    df = spark.createDataFrame(
        [(1, "L", 0, 1.5, "3", "late", True, 4, "W"), (2, "L", 1, None, None, "mid", False, 5, "L")],
        "match_id bigint, league string, target int, form double, matchweek_text string, "
        "season_phase string, flag boolean, match_idx int, result string")
    got = {(r["rule"], r["column"]) for r in matrix.numeric_features(df).collect()}
    assert got == {("training", "form"), ("training", "flag"), ("training", "match_idx"),
                   ("selection", "form"), ("selection", "flag"),
                   ("selection", "matchweek_text")}
