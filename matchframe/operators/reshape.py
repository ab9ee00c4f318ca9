"""Match <-> team-row reshaping and the outcome label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOME_WIN, DRAW, AWAY_WIN = 0, 1, 2
OUTCOME_LABELS = ("Home Win", "Draw", "Away Win")


def team_rows(matches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one from each side's point of view.

    ``played`` is true when both goals are known; points (3/1/0) and result
    (W/D/L) are set only then.  ``has_xg`` is true when the side's xg or xga
    is known.  One ``inline`` over a two-element array keeps it a single
    narrow projection.  ``carry`` names match columns passed through.
    """
    def side(is_home: bool):
        me, op = ("home", "away") if is_home else ("away", "home")
        return F.struct(
            F.col("match_id").alias("match_id"),
            F.col(f"{me}_team").alias("team"),
            F.col(f"{op}_team").alias("opponent"),
            F.col("date").alias("date"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{me}_goals").alias("goals_scored"),
            F.col(f"{op}_goals").alias("goals_conceded"),
            F.col(f"{me}_xg").alias("xg"),
            F.col(f"{op}_xg").alias("xga"),
            *[F.col(c).alias(c) for c in carry],
        )

    rows = matches.select(F.inline(F.array(side(True), side(False))))
    gs, gc = F.col("goals_scored"), F.col("goals_conceded")
    played = gs.isNotNull() & gc.isNotNull()
    return rows.withColumns({
        "points": F.when(played, F.when(gs > gc, 3).when(gs == gc, 1).otherwise(0)),
        "result": F.when(played, F.when(gs > gc, "W").when(gs == gc, "D").otherwise("L")),
        "played": played,
        "has_xg": F.col("xg").isNotNull() | F.col("xga").isNotNull(),
    })


def outcome(home_goals, away_goals):
    return (F.when(home_goals > away_goals, HOME_WIN)
            .when(home_goals == away_goals, DRAW)
            .otherwise(AWAY_WIN))


def outcome_target(matches: DataFrame) -> DataFrame:
    """Played matches with ``target`` 0 home win, 1 draw, 2 away win."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    return (matches.filter(hg.isNotNull() & ag.isNotNull())
            .withColumn("target", outcome(hg, ag).cast("int")))


# Reference SQL (DuckDB) over ``match_results``: the current delivery of
# each match, as the match scan keeps it.
CURRENT_MATCHES_SQL = """
SELECT match_id, league, season, date, home_team, away_team, home_goals, away_goals,
       CASE WHEN isnan(home_xg) THEN NULL ELSE home_xg END AS home_xg,
       CASE WHEN isnan(away_xg) THEN NULL ELSE away_xg END AS away_xg,
       is_result, feed_fixture_id, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) AS rn
      FROM match_results) WHERE rn = 1
"""

TEAM_ROWS_SQL = f"""
WITH m AS ({CURRENT_MATCHES_SQL}),
s AS (
  SELECT match_id, home_team AS team, away_team AS opponent, date, TRUE AS is_home,
         home_goals AS goals_scored, away_goals AS goals_conceded, home_xg AS xg, away_xg AS xga FROM m
  UNION ALL
  SELECT match_id, away_team, home_team, date, FALSE,
         away_goals, home_goals, away_xg, home_xg FROM m)
SELECT match_id, team, opponent, date, is_home, goals_scored, goals_conceded, xg, xga,
       CASE WHEN goals_scored IS NULL OR goals_conceded IS NULL THEN NULL
            WHEN goals_scored > goals_conceded THEN 3 WHEN goals_scored = goals_conceded THEN 1 ELSE 0 END AS points,
       CASE WHEN goals_scored IS NULL OR goals_conceded IS NULL THEN NULL
            WHEN goals_scored > goals_conceded THEN 'W' WHEN goals_scored = goals_conceded THEN 'D' ELSE 'L' END AS result,
       goals_scored IS NOT NULL AND goals_conceded IS NOT NULL AS played,
       xg IS NOT NULL OR xga IS NOT NULL AS has_xg
FROM s
"""

OUTCOME_TARGET_SQL = f"""
SELECT match_id,
       CAST(CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals = away_goals THEN 1 ELSE 2 END AS INT) AS target
FROM ({CURRENT_MATCHES_SQL}) m
WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
"""
