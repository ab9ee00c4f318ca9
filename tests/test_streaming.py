"""Streaming fixture-state table: upsert, restart and replay."""

import datetime as dt
import json
import os

from matchframe import schemas
from matchframe.streaming.feed_stream import FeedStream, run_to_completion


def landed_file(spark, folder, name, rows):
    df = spark.createDataFrame(rows, schemas.FEED_PAYLOADS)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def fixtures_body(goals_home, status):
    return json.dumps({"errors": [], "response": [{
        "fixture": {"id": 9, "date": "2023-01-07T15:00:00+00:00", "status": {"short": status},
                    "venue": {"name": "Park"}},
        "league": {"round": "R1"},
        "teams": {"home": {"id": 1, "name": "A "}, "away": {"id": 2, "name": "B"}},
        "goals": {"home": goals_home, "away": 0}}]})


def test_restart_and_replay_keep_latest_state(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    t = dt.datetime(2023, 1, 7, 12)
    landed_file(spark, landing, "a", [
        (1, "fixtures", "L1", 2022, None, t, fixtures_body(None, "NS")),
        (2, "fixtures", "L1", 2022, None, t, "{broken")])
    stream = FeedStream(os.path.join(landing, "*"), os.path.join(scratch_dir, "out"))
    first = run_to_completion(spark, stream).collect()
    assert [(r["fixture_id"], r["status"], r["home_team"]) for r in first] == [(9, "NS", "A")]
    landed_file(spark, landing, "b", [
        (3, "fixtures", "L1", 2022, None, t + dt.timedelta(hours=5), fixtures_body(2, "FT"))])
    second = run_to_completion(spark, stream).collect()
    assert [(r["status"], r["home_goals"]) for r in second] == [("FT", 2)]
    # A late replay of the old delivery must not win over the newer one.
    landed_file(spark, landing, "c", [
        (1, "fixtures", "L1", 2022, None, t, fixtures_body(None, "NS"))])
    third = run_to_completion(spark, stream).collect()
    assert [(r["status"], r["home_goals"]) for r in third] == [("FT", 2)]
    assert run_to_completion(spark, stream).collect() == third
    assert [r["payload_id"] for r in stream.rejected(spark).collect()] == [2]


def test_many_small_files_take_one_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    t = dt.datetime(2023, 1, 7, 12)
    for i in range(3):
        landed_file(spark, landing, f"f{i}", [
            (i, "fixtures", "L1", 2022, None, t + dt.timedelta(hours=i), fixtures_body(i, "1H"))])
    stream = FeedStream(os.path.join(landing, "*"), os.path.join(scratch_dir, "out"))
    assert [r["home_goals"] for r in run_to_completion(spark, stream).collect()] == [2]
    assert len(os.listdir(stream.updates)) == 1
