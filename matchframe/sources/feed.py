"""Feed payloads: envelopes, fixtures, statistics, injuries, standings.

Each payload row holds a JSON body ``{get, parameters, errors, results,
paging, response: [...]}``.  Bodies are parsed with ``from_json`` against
declared schemas; ``errors`` is read as text so that both ``[]`` and ``{}``
parse, and invalid JSON is caught through the corrupt-record column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions import parsing
from matchframe.sources import aliases as alias_ops

ENVELOPE = "errors string, response array<string>, _corrupt_record string"
EMPTY_ERRORS = ("[]", "{}")

FIXTURE = (
    "fixture struct<id:bigint, date:string, status:struct<short:string>, venue:struct<name:string>>, "
    "league struct<round:string>, "
    "teams struct<home:struct<id:bigint,name:string>, away:struct<id:bigint,name:string>>, "
    "goals struct<home:int, away:int>")
STATISTICS = "team struct<id:bigint>, statistics array<struct<type:string, value:string>>"
INJURY = ("team struct<name:string>, "
          "player struct<id:bigint, name:string, type:string, reason:string>")
STANDING_ROW = ("struct<rank:int, team:struct<name:string>, points:int, goalsDiff:int, form:string, "
                "all:struct<played:int, win:int, draw:int, lose:int, "
                "goals:struct<for:int, against:int>>>")
STANDINGS = f"league struct<standings:array<array<{STANDING_ROW}>>>"

PAYLOAD_KEYS = ("payload_id", "endpoint", "league", "season", "fixture_id", "fetched_at")


def parse_envelopes(payloads: DataFrame) -> DataFrame:
    """Payloads with the raw response and the reason why one can't be used; parsed payloads stay as they are."""
    if "reason" in payloads.columns:
        return payloads
    env = F.from_json(F.col("body"), ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt_record"})
    df = payloads.withColumn("__env", env)
    # The parsers stop after the first JSON value, so a body with more text
    # behind it only shows as invalid inside brackets.
    alone = [F.try_parse_json(F.concat(F.lit(a), F.col("body"), F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}"))]
    invalid = (F.col("__env._corrupt_record").isNotNull() | F.col("__env").isNull()
               | alone[0].isNull() | alone[1].isNull())
    errors = F.col("__env.errors")
    bad_errors = errors.isNotNull() & ~errors.isin(*EMPTY_ERRORS)
    reason = F.when(invalid, F.lit("invalid_json")).when(bad_errors, F.lit("feed_error"))
    return df.select(*PAYLOAD_KEYS, F.col("__env.response").alias("response"),
                     reason.alias("reason"))


def rejects(payloads: DataFrame) -> DataFrame:
    """payload_id and reason of every invalid or error payload."""
    return (parse_envelopes(payloads).filter(F.col("reason").isNotNull())
            .select("payload_id", "endpoint", "league", "season", "reason"))


def envelope_rows(payloads: DataFrame) -> DataFrame:
    """One row per response element of every good payload (JSON text)."""
    good = parse_envelopes(payloads).filter(F.col("reason").isNull())
    return good.select(*PAYLOAD_KEYS, F.posexplode("response").alias("position", "element")) \
        .withColumn("position", F.col("position").cast("int"))


def elements(payloads: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Envelope rows of one endpoint with the element parsed as ``e``."""
    rows = envelope_rows(payloads.filter(F.col("endpoint") == endpoint))
    return rows.withColumn("e", F.from_json("element", schema))


def fixtures_flatten(payloads: DataFrame, aliases: DataFrame | None, source: str = "feed") -> DataFrame:
    """Typed fixture rows; teams canonical when an alias table is given."""
    e = F.col("e")
    df = elements(payloads, "fixtures", FIXTURE).select(
        "payload_id", "league", "season", "fetched_at", "position",
        e["fixture"]["id"].alias("fixture_id"),
        parsing.kickoff_utc(e["fixture"]["date"]).alias("date"),
        e["teams"]["home"]["name"].alias("home_team"),
        e["teams"]["away"]["name"].alias("away_team"),
        e["teams"]["home"]["id"].alias("home_team_id"),
        e["teams"]["away"]["id"].alias("away_team_id"),
        e["goals"]["home"].alias("home_goals"),
        e["goals"]["away"].alias("away_goals"),
        F.coalesce(e["fixture"]["status"]["short"], F.lit("")).alias("status"),
        F.coalesce(e["fixture"]["venue"]["name"], F.lit("")).alias("venue"),
        F.coalesce(e["league"]["round"], F.lit("")).alias("round"))
    if aliases is None:
        return df.withColumns({c: alias_ops.strip(F.col(c)) for c in ("home_team", "away_team")})
    return alias_ops.normalize(df, ["home_team", "away_team"], aliases, source)


FIXTURE_COLUMNS = ("payload_id", "fixture_id", "league", "season", "date", "home_team", "away_team",
                   "home_goals", "away_goals", "status", "venue", "round")


def latest_per(df: DataFrame, key: str, order: Sequence[str] = ("fetched_at", "payload_id")) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple.

    ``max_by`` aggregates partially before the shuffle on ``key``.
    """
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__r"))
            .select(key, "__r.*"))


def finished_fixtures(fixtures: DataFrame, league: str | None = None, season: int | None = None,
                      statuses: Sequence[str] = ("FT",)) -> DataFrame:
    """Fixtures of one league and season whose status is in ``statuses``."""
    df = fixtures.filter(F.col("status").isin(*statuses))
    if league is not None:
        df = df.filter(F.col("league") == league)
    if season is not None:
        df = df.filter(F.col("season") == season)
    return df


def statistics_by_fixture(payloads: DataFrame) -> DataFrame:
    """Per fixture id, the statistics of its latest good statistics payload."""
    good = parse_envelopes(payloads.filter(F.col("endpoint") == "fixtures/statistics")) \
        .filter(F.col("reason").isNull() & F.col("fixture_id").isNotNull())
    elements = F.transform(F.col("response"), lambda s: F.from_json(s, STATISTICS))
    stats = F.transform(elements, lambda e: F.struct(
        e["team"]["id"].alias("team_id"), e["statistics"].alias("statistics")))
    parsed = good.select("fixture_id", "fetched_at", "payload_id", stats.alias("stats"))
    return latest_per(parsed, "fixture_id").select("fixture_id", "stats")


def fixture_stats_join(fixtures: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each fixture (latest delivery) with its statistics array, if any."""
    left = latest_per(fixtures.select("fixture_id", "home_team_id", "away_team_id",
                                      "fetched_at", "payload_id"), "fixture_id")
    return (left.join(statistics_by_fixture(payloads), "fixture_id", "left")
            .select("fixture_id", "home_team_id", "away_team_id", "stats"))


def xg_fixtures_flatten(payloads: DataFrame, aliases: DataFrame | None, source: str = "feed") -> DataFrame:
    """Finished fixtures with expected goals from the statistics payloads."""
    fixtures = finished_fixtures(fixtures_flatten(payloads, aliases, source))
    latest = latest_per(fixtures, "fixture_id")
    stats = statistics_by_fixture(payloads)
    df = latest.join(stats, "fixture_id", "left")
    return df.select(
        "date", "home_team", "away_team", "home_goals", "away_goals",
        parsing.side_xg(F.col("stats"), F.col("home_team_id")).alias("home_xg"),
        parsing.side_xg(F.col("stats"), F.col("away_team_id")).alias("away_xg"),
        F.lit(True).alias("is_result"),
        F.col("fixture_id").alias("understat_match_id"),
        F.col("season").cast("int").alias("season"))


def xg_stat_extract(joined: DataFrame) -> DataFrame:
    return joined.select(
        "fixture_id",
        parsing.side_xg(F.col("stats"), F.col("home_team_id")).alias("home_xg"),
        parsing.side_xg(F.col("stats"), F.col("away_team_id")).alias("away_xg"))


def injuries_flatten(payloads: DataFrame, aliases: DataFrame | None, source: str = "feed") -> DataFrame:
    e = F.col("e")
    df = elements(payloads, "injuries", INJURY).select(
        "payload_id", "position", "league", "season",
        e["team"]["name"].alias("team"),
        e["player"]["name"].alias("player_name"),
        e["player"]["id"].alias("player_id"),
        e["player"]["type"].alias("injury_type"),
        e["player"]["reason"].alias("reason"),
        F.col("fetched_at").alias("fetch_timestamp"))
    if aliases is None:
        return df
    return alias_ops.normalize(df, ["team"], aliases, source)


def standings_flatten(payloads: DataFrame, aliases: DataFrame | None, source: str = "feed") -> DataFrame:
    """One row per team standing of the latest payload per (league, season)."""
    good = parse_envelopes(payloads.filter(F.col("endpoint") == "standings")) \
        .filter(F.col("reason").isNull())
    w = Window.partitionBy("league", "season")
    latest = (good.withColumn("__best", F.max(F.struct("fetched_at", "payload_id")).over(w))
              .filter(F.struct("fetched_at", "payload_id") == F.col("__best")))
    elements = latest.select("league", "season", F.explode("response").alias("element"))
    groups = elements.select(
        "league", "season",
        F.posexplode(F.from_json("element", STANDINGS)["league"]["standings"]).alias("group_no", "rows"))
    rows = groups.select("league", "season", F.col("group_no").cast("int"), F.explode("rows").alias("r"))
    r = F.col("r")
    df = rows.select(
        "league", "season", "group_no",
        r["rank"].alias("rank"), r["team"]["name"].alias("team"), r["points"].alias("points"),
        r["all"]["played"].alias("played"), r["all"]["win"].alias("wins"),
        r["all"]["draw"].alias("draws"), r["all"]["lose"].alias("losses"),
        r["all"]["goals"]["for"].alias("goals_for"),
        r["all"]["goals"]["against"].alias("goals_against"),
        r["goalsDiff"].alias("goal_diff"), r["form"].alias("form"))
    if aliases is None:
        return df
    return alias_ops.normalize(df, ["team"], aliases, source)


def upcoming_fixtures(fixtures: DataFrame, as_of: Column, n: int = 10) -> DataFrame:
    """The next ``n`` fixtures per league strictly after ``as_of``."""
    latest = latest_per(fixtures, "fixture_id")
    ahead = latest.filter(F.col("date").isNotNull() & (F.col("date") > as_of))
    w = Window.partitionBy("league").orderBy("date", "fixture_id")
    return (ahead.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("league", "rank", "fixture_id", "date", "home_team", "away_team",
                    "status", "venue", "round"))
