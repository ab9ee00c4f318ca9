"""Congestion windows and rest days at their boundaries."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import day
from matchframe import session
from matchframe.operators import form, reshape


def rows_for(make_matches, dates):
    ms = [(i + 1, d, "T", f"O{i}", 1, 0) for i, d in enumerate(dates)]
    out = form.schedule_features(reshape.team_rows(make_matches(ms)))
    return {r["match_id"]: r for r in out.filter(F.col("team") == "T").collect()}


def test_seven_day_window_is_closed_at_start(make_matches):
    t = rows_for(make_matches, [day(0), day(2), day(4), day(7)])
    assert [t[i]["extreme_congestion"] for i in range(1, 5)] == [False, False, False, True]
    t = rows_for(make_matches, [day(0), day(2), day(4), day(7, second=1)])
    assert t[4]["extreme_congestion"] is False


def test_fourteen_day_window(make_matches):
    t = rows_for(make_matches, [day(0), day(3), day(6), day(9), day(12), day(14)])
    assert t[6]["heavy_congestion_14d"] is True
    assert t[5]["heavy_congestion_14d"] is False


def test_rest_days_and_short_turnaround(make_matches):
    start = dt.datetime(2022, 9, 3, 15)
    t = rows_for(make_matches, [start, start + dt.timedelta(hours=72),
                                start + dt.timedelta(hours=143)])
    assert t[1]["days_rest"] is None and t[1]["short_turnaround"] is False
    assert t[2]["days_rest"] == 3.0 and t[2]["short_turnaround"] is False
    assert abs(t[3]["days_rest"] - 2.958333) < 1e-6 and t[3]["short_turnaround"] is True
