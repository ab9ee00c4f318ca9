"""Elo ratings: each side's strength before a match, from all earlier results.

A rating depends on both teams' earlier matches, so matches of teams that are
linked by any chain of meetings must be taken in order.  Leagues that share no
team are independent and run side by side.  A task reads its matches in order
and holds one rating for each team, never the matches themselves.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import checkpoint_root

START, STEP, SPREAD = 1500.0, 20.0, 400.0


def league_groups(matches: DataFrame) -> DataFrame:
    """(league, pool): leagues that are linked by shared teams have the same pool."""
    checkpoint_root(matches.sparkSession)
    sides = matches.select("league", F.explode(F.array("home_team", "away_team")).alias("team")).distinct().checkpoint()
    pools = sides.select("league", F.col("league").alias("pool")).distinct()
    while True:
        # A league takes the smallest pool that any of its teams has.
        least = sides.join(pools, "league").groupBy("team").agg(F.min("pool").alias("pool"))
        new = sides.join(least, "team").groupBy("league").agg(F.min("pool").alias("pool")).checkpoint()
        if new.join(pools, ["league", "pool"], "left_anti").isEmpty():
            return new
        pools = new


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pool, ratings = None, None
    for batch in batches:
        before = []
        for own, home, away, scored, conceded in zip(*(batch.column(c).to_pylist() for c in (
                "pool", "home_team", "away_team", "home_goals", "away_goals"))):
            if own != pool or ratings is None:
                pool, ratings = own, defaultdict(lambda: START)
            h, a = ratings[home], ratings[away]
            before.append((h, a))
            if scored is not None and conceded is not None:
                gain = STEP * ((scored > conceded) + 0.5 * (scored == conceded) - 1 / (1 + 10 ** ((a - h) / SPREAD)))
                ratings[home], ratings[away] = h + gain, a - gain
        yield pa.RecordBatch.from_arrays(
            [batch.column("match_id"), *(pa.array([x[i] for x in before], pa.float64()) for i in (0, 1))],
            ["match_id", "home_elo", "away_elo"])


def elo_ratings(matches: DataFrame) -> DataFrame:
    """(match_id, home_elo, away_elo) just before every match, played or not."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = matches.select("match_id", "league", "date", "home_team", "away_team", "home_goals", "away_goals")
    return (rows.join(league_groups(matches), "league").repartition("pool").sortWithinPartitions("pool", "date", "match_id")
            .mapInArrow(_rate, "match_id long, home_elo double, away_elo double"))
