"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, MapType, StringType, StructField,
    StructType, TimestampType,
)

_PRIMITIVES = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "string": StringType(), "boolean": BooleanType(), "timestamp": TimestampType(),
    "map<string,string>": MapType(StringType(), StringType()),
}


def flat_schema(ddl: str) -> StructType:
    """A flat ``name type, ...`` schema built without a running session."""
    fields = []
    for part in ddl.split(", "):
        name, dtype = part.strip().split(" ", 1)
        fields.append(StructField(name, _PRIMITIVES[dtype.strip()], True))
    return StructType(fields)

MATCH_RESULTS = flat_schema(
    "match_id bigint, league string, season int, date timestamp, "
    "home_team string, away_team string, home_goals int, away_goals int, "
    "home_xg double, away_xg double, is_result boolean, "
    "feed_fixture_id bigint, loaded_at timestamp")

REQUIRED_MATCH_COLUMNS = ("date", "home_team", "away_team", "home_goals", "away_goals")

PLAYER_ABSENCES = flat_schema(
    "team string, player_name string, player_id bigint, injury_type string, "
    "reason string, position string, league string, season int, "
    "fetch_timestamp timestamp")

RESULTS_PAGES = flat_schema(
    "page_id bigint, season int, league string, fetched_at timestamp, html string")

FEED_PAYLOADS = flat_schema(
    "payload_id bigint, endpoint string, league string, season int, "
    "fixture_id bigint, fetched_at timestamp, body string")

TEAM_ALIASES = flat_schema(
    "entry_no bigint, team string, aliases map<string,string>")

PREDICTIONS = flat_schema(
    "model string, fold int, match_id bigint, y_true int, y_pred int, "
    "p0 double, p1 double, p2 double")

IMPORTANCE = flat_schema(
    "run_id bigint, feature string, method string, importance double, kept boolean")

# Columns that identify a match or carry its outcome; never model inputs.
IDENTIFIERS = (
    "date", "home_team", "away_team", "season", "matchweek", "venue", "referee",
    "attendance", "home_goals", "away_goals", "home_xg", "away_xg",
    "understat_match_id", "is_result", "fixture_id", "round", "status",
    "fetch_timestamp", "match_id", "league", "target",
)

# Model inputs of the stored ``feature_rows`` matrix (numeric and boolean
# columns that are not identifiers), in table order.
FEATURE_ROWS_TRAINING = (
    "home_ema_points_short", "away_ema_points_short", "diff_ema_points_short",
    "home_ema_points_long", "away_ema_points_long", "diff_ema_points_long",
    "home_ema_goals_scored", "away_ema_goals_scored", "home_ema_goals_conceded",
    "away_ema_goals_conceded", "home_ema_xg", "away_ema_xg", "xg_diff_advantage",
    "h2h_home_team_win_pct", "h2h_away_team_win_pct", "h2h_draw_pct", "h2h_avg_total_goals",
    "h2h_days_since_last", "home_days_rest", "away_days_rest", "squad_strength_ratio",
    "missing_xg_impact_diff", "overperformance_diff", "home_current_streak_length",
    "away_unbeaten_run", "h2h_matches_played", "home_extreme_congestion",
    "heavy_congestion_diff", "is_festive_period",
)
