"""Text parsers for scores, attendance, kickoff times and calendar labels."""

import datetime as dt

from pyspark.sql import functions as F

from matchframe.functions import parsing


def test_scores(spark):
    df = spark.createDataFrame([("2–1",), ("2 - 1",), ("(4) 1–1 (3)",), ("",), (None,),
                                ("1–2–3",), ("3—0",), (" 10 – 0 ",)], "s string")
    home, away = parsing.score_goals(F.col("s"))
    got = [(r[0], r[1]) for r in df.select(home, away).collect()]
    assert got == [(2, 1), (2, 1), (None, None), (None, None), (None, None),
                   (None, None), (3, 0), (10, 0)]


def test_attendance(spark):
    df = spark.createDataFrame([("60,704",), ("-5",), ("",), (None,), (" 1,200 ",), ("n/a",)],
                               "s string")
    got = [r[0] for r in df.select(parsing.attendance(F.col("s"))).collect()]
    assert got == [60704, None, None, None, 1200, None]


def test_kickoff_utc(spark):
    df = spark.createDataFrame([("2016-08-11T21:00:00+01:00",), ("2016-08-11",), ("TBD",),
                                (None,), ("2019-13-40T10:00:00+00:00",)], "s string")
    got = [r[0] for r in df.select(parsing.kickoff_utc(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2016, 8, 11, 20, 0)
    assert got[1] == dt.datetime(2016, 8, 11, 0, 0)
    assert got[2:] == [None, None, None]


def test_side_xg_last_entry_wins(spark):
    stats = [(1, [("Shots", "3"), ("expected_goals", "1.2")]),
             (2, [("Expected_Goals", "0.4"), ("expected_goals", "n/a")]),
             (1, [("EXPECTED_GOALS", "2.5")])]
    df = spark.createDataFrame(
        [(stats, 1, 2)],
        "stats array<struct<team_id:bigint,statistics:array<struct<type:string,value:string>>>>, "
        "h bigint, a bigint")
    r = df.select(parsing.side_xg(F.col("stats"), F.col("h")),
                  parsing.side_xg(F.col("stats"), F.col("a"))).collect()[0]
    assert r[0] == 2.5 and r[1] is None


def test_kickoff_needs_a_full_date(spark):
    df = spark.createDataFrame([("15:00",), ("2019",), ("2019-05",)], "s string")
    assert [r[0] for r in df.select(parsing.kickoff_utc(F.col("s"))).collect()] == [None] * 3
