"""Elo ratings, season forecasts and live league tables against plain Python."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest
from conftest import MATCH_DDL, day

from matchframe.operators import elo
from matchframe.streaming.league_table import LeagueTableStream


def test_elo_worked_example(make_matches):
    rows = elo.elo_ratings(make_matches([(1, day(0), "A", "B", 1, 0), (2, day(7), "A", "B", 1, 1), (3, day(9), "B", "A", None, None),
                                         (4, day(14), "B", "A", 0, 0)])).orderBy("match_id").collect()
    assert [(round(r.home_elo, 3), round(r.away_elo, 3)) for r in rows] == [
        (1500, 1500), (1510, 1490), (1490.575, 1509.425), (1490.575, 1509.425)]


def test_elo_equals_one_pass_over_all_matches(spark):
    draw = random.Random(8)
    # Teams 8 and 30 play in two leagues, so these can't be rated apart.
    leagues = {"L1": range(0, 9), "L2": range(8, 14), "L3": range(20, 25), "L4": range(30, 34), "L5": [30, 40, 41]}
    rows = []
    for i in range(600):
        league = draw.choice(list(leagues))
        home, away = draw.sample(list(leagues[league]), 2)
        goals = (None, None) if draw.random() < 0.1 else (draw.randrange(4), draw.randrange(4))
        rows.append((i, league, 2022, day(draw.randrange(200)), f"T{home}", f"T{away}", *goals, None, None, True, None, day(300)))
    ratings, want = defaultdict(lambda: 1500.0), {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        h, a = ratings[r[4]], ratings[r[5]]
        want[r[0]] = (h, a)
        if r[6] is not None:
            gain = 20 * ((r[6] > r[7]) + 0.5 * (r[6] == r[7]) - 1 / (1 + 10 ** ((a - h) / 400)))
            ratings[r[4]], ratings[r[5]] = h + gain, a - gain
    matches = spark.createDataFrame(rows, MATCH_DDL)
    pools = {r.league: r.pool for r in elo.league_groups(matches).collect()}
    assert pools == {"L1": "L1", "L2": "L1", "L3": "L3", "L4": "L4", "L5": "L4"}
    got = {r.match_id: (r.home_elo, r.away_elo) for r in elo.elo_ratings(matches).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def deliveries():
    def row(i, home, away, hg, ag, loaded):
        return (i, "L", 2022, day(i), home, away, hg, ag, None, None, hg is not None, None, dt.datetime(2023, 1, loaded))
    return [[row(1, "A", "B", 2, 0, 5), row(2, "B", "C", None, None, 1), row(3, "C", "A", 1, 1, 2)],
            # A correction, an older delivery that comes late, and a repeat.
            [row(1, "A", "B", 0, 0, 6), row(3, "C", "A", 9, 0, 1), row(2, "B", "C", None, None, 1)],
            [row(1, "A", "B", 2, 0, 5), row(2, "B", "C", 0, 3, 9)]]


def test_files_landed_together_are_one_batch_of_the_live_table(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    for batch in deliveries():
        spark.createDataFrame(batch, MATCH_DDL).coalesce(1).write.mode("append").parquet(landing)
    stream = LeagueTableStream(landing, f"{scratch_dir}/out")
    stream.run(spark).awaitTermination()
    assert len(os.listdir(stream.changes)) == 1
    assert {r.team: r.points for r in stream.table(spark).collect()} == {"C": 4, "A": 2, "B": 1}
