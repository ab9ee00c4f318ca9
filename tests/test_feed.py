"""Feed payload envelopes, fixtures, statistics, injuries and standings."""

import datetime as dt
import json

from pyspark.sql import functions as F

from matchframe.sources import aliases as alias_ops
from matchframe.sources import feed

T0 = dt.datetime(2023, 1, 1)
DDL = ("payload_id bigint, endpoint string, league string, season int, fixture_id bigint, "
       "fetched_at timestamp, body string")


def body(response, errors=None):
    return json.dumps({"get": "x", "errors": [] if errors is None else errors,
                       "results": len(response), "response": response})


def fixture(fid, home, away, hg, ag, status="FT", date="2022-08-06T15:00:00+01:00"):
    return {"fixture": {"id": fid, "date": date, "status": {"short": status},
                        "venue": {"name": "Park"}},
            "league": {"round": "R1"},
            "teams": {"home": {"id": 10, "name": home}, "away": {"id": 20, "name": away}},
            "goals": {"home": hg, "away": ag}}


def payloads(spark):
    # Made-up payloads for the test, including an error envelope and a truncated body.
    rows = [
        (1, "fixtures", "L1", 2022, None, T0, body([fixture(100, " Alpha ", "Beta", 2, 1),
                                                    fixture(101, "Beta", "Alpha", None, None, "NS")])),
        (2, "fixtures", "L1", 2022, None, T0, body([], errors={"token": "bad"})),
        (3, "fixtures", "L1", 2022, None, T0, '{"errors":[],"response":[{"fixture":'),
        (4, "fixtures/statistics", "L1", 2022, 100, T0, body([
            {"team": {"id": 10}, "statistics": [{"type": "expected_goals", "value": "1.5"}]},
            {"team": {"id": 20}, "statistics": [{"type": "Expected_Goals", "value": None}]}])),
        (5, "injuries", "L1", 2022, None, T0, body([
            {"team": {"name": "Beta"}, "player": {"id": 7, "name": "P", "type": "Knock", "reason": None}}], {})),
        (6, "standings", "L1", 2022, None, T0, body([{"league": {"standings": [[
            {"rank": 1, "team": {"name": "Alpha"}, "points": 3, "goalsDiff": 1, "form": "W",
             "all": {"played": 1, "win": 1, "draw": 0, "lose": 0, "goals": {"for": 2, "against": 1}}}],
            [{"rank": 1, "team": {"name": "Beta"}, "points": 0, "goalsDiff": -1,
              "all": {"played": 1, "win": 0, "draw": 0, "lose": 1, "goals": {"for": 1, "against": 2}}}]]}}])),
    ]
    return spark.createDataFrame(rows, DDL)


def test_envelopes_and_rejects(spark):
    p = payloads(spark)
    reasons = {r["payload_id"]: r["reason"] for r in feed.rejects(p).collect()}
    assert reasons == {2: "feed_error", 3: "invalid_json"}
    rows = feed.envelope_rows(p).collect()
    assert sorted((r["payload_id"], r["position"]) for r in rows) == \
        [(1, 0), (1, 1), (4, 0), (4, 1), (5, 0), (6, 0)]


def test_fixtures_and_xg(spark):
    p = payloads(spark)
    fx = {r["fixture_id"]: r for r in feed.fixtures_flatten(p, None).collect()}
    assert fx[100]["home_team"] == "Alpha" and fx[100]["date"] == dt.datetime(2022, 8, 6, 14)
    assert fx[101]["home_goals"] is None and fx[101]["status"] == "NS"
    xg = feed.xg_fixtures_flatten(p, None).collect()
    assert len(xg) == 1
    assert (xg[0]["home_xg"], xg[0]["away_xg"], xg[0]["understat_match_id"]) == (1.5, None, 100)


def test_injuries_and_standings(spark):
    p = payloads(spark)
    inj = feed.injuries_flatten(p, None).collect()
    assert [(r["team"], r["player_id"], r["fetch_timestamp"]) for r in inj] == [("Beta", 7, T0)]
    st = sorted((r["group_no"], r["team"], r["goals_for"], r["form"])
                for r in feed.standings_flatten(p, None).collect())
    assert st == [(0, "Alpha", 2, "W"), (1, "Beta", 1, None)]


def test_alias_lookup_latest_entry_wins(spark):
    aliases = spark.createDataFrame(
        [(1, "Alpha", {"feed": "A"}), (2, "Alpha B", {"feed": "A"}), (3, "Gamma", {"feed": ""}),
         (4, "Delta", {"site": "D"})],
        "entry_no bigint, team string, aliases map<string,string>")
    dim = {r["alias"]: r["team"] for r in alias_ops.team_alias_dim(aliases, "feed").collect()}
    assert dim == {"A": "Alpha B"}
    names = spark.createDataFrame([(" A\t",), ("Zed",)], "raw_name string")
    rep = {r["raw_name"]: (r["team"], r["mapped"]) for r in
           alias_ops.name_report(names, aliases, "feed").collect()}
    assert rep == {" A\t": ("Alpha B", True), "Zed": ("Zed", False)}


def test_upcoming_fixtures_per_league(spark):
    p = payloads(spark)
    fx = feed.fixtures_flatten(p, None)
    out = feed.upcoming_fixtures(fx, F.lit(dt.datetime(2022, 8, 1)).cast("timestamp"), 1).collect()
    assert [(r["league"], r["rank"], r["fixture_id"]) for r in out] == [("L1", 1, 100)]
