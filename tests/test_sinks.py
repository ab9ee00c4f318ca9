"""Season-partitioned refresh and whole-table snapshots."""

import os

from matchframe.sources import sinks

DDL = "match_id bigint, season int, home_goals int"


def rows(df):
    return sorted(tuple(r) for r in df.select("match_id", "season", "home_goals").collect())


def test_refresh_replaces_one_season_and_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "matches")
    stored = spark.createDataFrame([(1, 2023, 1), (2, 2024, 2), (3, 2025, 3)], DDL)
    sinks.write_seasons(stored, path)
    fresh = spark.createDataFrame([(3, 2025, 4), (4, 2025, 0)], DDL)
    once = rows(sinks.season_refresh(spark, fresh, path))
    twice = rows(sinks.season_refresh(spark, fresh, path))
    assert once == twice == [(1, 2023, 1), (2, 2024, 2), (3, 2025, 4), (4, 2025, 0)]
    empty = rows(sinks.season_refresh(spark, fresh.limit(0), path))
    assert empty == once


def test_snapshot_overwrites_completely(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snapshot")
    schema = "team string, n bigint"
    sinks.write_snapshot(spark.createDataFrame([("A", 1), ("B", 2)], schema), path, fmt="csv")
    sinks.write_snapshot(spark.createDataFrame([("C", 3)], schema), path, fmt="csv")
    back = sinks.read_snapshot(spark, path, fmt="csv", schema=schema).collect()
    assert [tuple(r) for r in back] == [("C", 3)]
