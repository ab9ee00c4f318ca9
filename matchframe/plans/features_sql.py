"""Reference SQL (DuckDB) for the match-level feature tables.

Composed from the per-feature reference queries, each written from the
definitions: team features are joined back to the match per side, then the
head-to-head, calendar and squad columns are added.  Views:
``match_results`` and ``player_absences``.
"""

from __future__ import annotations

from matchframe.operators import form_sql, h2h, squad
from matchframe.operators.reshape import CURRENT_MATCHES_SQL

# Per-team features and the reference query that gives each of them.
_TEAM_SOURCES = {
    "ep": (form_sql.EMA_POINTS_SQL, ("ema_points_short", "ema_points_long")),
    "eg": (form_sql.EMA_GOALS_SQL, ("ema_goals_scored", "ema_goals_conceded")),
    "ex": (form_sql.EMA_XG_GAPPED_SQL, ("ema_xg", "ema_xga")),
    "thr": (form_sql.ATTACKING_THREAT_SQL, ("rolling_attacking_threat",)),
    "sl": (form_sql.STREAK_LENGTH_SQL, ("current_streak_length",)),
    "ws": (form_sql.WINNING_STREAK_SQL, ("is_on_winning_streak",)),
    "ur": (form_sql.UNBEATEN_RUN_SQL, ("unbeaten_run",)),
    "eo": (form_sql.EMA_XG_OBSERVED_SQL, ("ema_xg_for", "defensive_ema_xga", "xg_differential")),
    "xo": (form_sql.XG_OVERPERFORMANCE_SQL, ("xg_overperformance", "defensive_overperformance")),
    "c7": (form_sql.CONGESTION_7D_SQL, ("extreme_congestion",)),
    "c14": (form_sql.CONGESTION_14D_SQL, ("heavy_congestion_14d",)),
    "rd": (form_sql.REST_DAYS_SQL, ("days_rest", "short_turnaround")),
}

# Home-minus-away differences: output name -> per-side feature.
_DIFFERENCES = {
    "diff_ema_points_short": "ema_points_short",
    "diff_ema_points_long": "ema_points_long",
    "diff_ema_goals_scored": "ema_goals_scored",
    "diff_ema_goals_conceded": "ema_goals_conceded",
    "diff_ema_xg": "ema_xg",
    "diff_ema_xga": "ema_xga",
    "diff_rolling_attacking_threat": "rolling_attacking_threat",
    "xg_diff_advantage": "xg_differential",
    "defensive_vulnerability_diff": "defensive_ema_xga",
    "overperformance_diff": "xg_overperformance",
}
_FLAG_DIFFERENCES = {
    "congestion_disadvantage_diff": "extreme_congestion",
    "heavy_congestion_diff": "heavy_congestion_14d",
}


def _team_features(names) -> tuple[str, list[str]]:
    ctes, cols, joins = [], [], []
    first = None
    for alias, (sql, features) in _TEAM_SOURCES.items():
        if not set(features) & set(names):
            continue
        ctes.append(f"{alias} AS ({sql})")
        cols += [f"{alias}.{c}" for c in features if c in names]
        if first is None:
            first = alias
        else:
            joins.append(f"JOIN {alias} ON {alias}.match_id = {first}.match_id AND {alias}.team = {first}.team")
    body = (f"tf AS (SELECT {first}.match_id, {first}.team, {', '.join(cols)} FROM {first} "
            + " ".join(joins) + ")")
    return ",\n".join(ctes + [body]), [c.split(".")[1] for c in cols]


def _differences() -> list[str]:
    out = [f"h.{f} - a.{f} AS {name}" for name, f in _DIFFERENCES.items()]
    out += [f"CAST(h.{f} AS INTEGER) - CAST(a.{f} AS INTEGER) AS {name}"
            for name, f in _FLAG_DIFFERENCES.items()]
    return out


def _form_differentials_sql() -> str:
    needed = set(_DIFFERENCES.values()) | set(_FLAG_DIFFERENCES.values())
    ctes, _ = _team_features(needed)
    return f"""
WITH m AS ({CURRENT_MATCHES_SQL}),
{ctes}
SELECT m.match_id, {', '.join(_differences())}
FROM m JOIN tf h ON h.match_id = m.match_id AND h.team = m.home_team
       JOIN tf a ON a.match_id = m.match_id AND a.team = m.away_team
"""


FORM_DIFFERENTIALS_SQL = _form_differentials_sql()

_H2H_COLUMNS = ("h2h_matches_played", "h2h_home_team_win_pct", "h2h_away_team_win_pct",
                "h2h_draw_pct", "h2h_avg_total_goals", "h2h_home_team_avg_goals",
                "h2h_away_team_avg_goals")
_SQUAD_COLUMNS = ("home_total_unavailable", "away_total_unavailable", "home_missing_xg_percent",
                  "away_missing_xg_percent", "home_squad_strength_index",
                  "away_squad_strength_index", "missing_xg_impact_diff",
                  "missing_defense_impact_diff", "squad_strength_ratio")


def _feature_matrix_sql() -> str:
    all_features = [f for _, fs in _TEAM_SOURCES.values() for f in fs]
    ctes, names = _team_features(all_features)
    sides = [f"{p[0]}.{c} AS {p}_{c}" for c in names for p in ("home", "away")]
    h2h_cols = [f"hs.{c}" for c in _H2H_COLUMNS]
    squad_cols = [f"sq.{c}" for c in _SQUAD_COLUMNS]
    return f"""
WITH m AS ({CURRENT_MATCHES_SQL}),
{ctes},
hs AS ({h2h.H2H_STATS_SQL}),
hr AS ({h2h.H2H_RECENCY_SQL}),
sq AS ({squad.SQUAD_SIDES_SQL})
SELECT m.match_id, m.league, m.season, m.date, m.home_team, m.away_team,
       CAST(CASE WHEN m.home_goals > m.away_goals THEN 0 WHEN m.home_goals = m.away_goals THEN 1
                 ELSE 2 END AS INTEGER) AS target,
       {', '.join(sides)},
       {', '.join(_differences())},
       {', '.join(h2h_cols)}, hr.h2h_days_since_last,
       isodow(m.date) IN (2, 3, 4) AS home_is_midweek, isodow(m.date) IN (2, 3, 4) AS away_is_midweek,
       CASE WHEN month(m.date) <= 3 THEN 'late' WHEN month(m.date) <= 5 THEN 'final'
            WHEN month(m.date) <= 10 THEN 'early' ELSE 'mid' END AS season_phase,
       (month(m.date) = 12 AND day(m.date) >= 26) OR (month(m.date) = 1 AND day(m.date) <= 3)
         AS is_festive_period,
       sq.home_missing_defensive_percent, sq.away_missing_defensive_percent,
       {', '.join(squad_cols)}
FROM m JOIN tf h ON h.match_id = m.match_id AND h.team = m.home_team
       JOIN tf a ON a.match_id = m.match_id AND a.team = m.away_team
       JOIN hs ON hs.match_id = m.match_id
       JOIN hr ON hr.match_id = m.match_id
       JOIN sq ON sq.match_id = m.match_id
WHERE m.home_goals IS NOT NULL AND m.away_goals IS NOT NULL
"""


FEATURE_MATRIX_SQL = _feature_matrix_sql()

XG_DIFFERENTIALS_SQL = f"""
SELECT match_id, xg_diff_advantage, defensive_vulnerability_diff, overperformance_diff
FROM ({FORM_DIFFERENTIALS_SQL}) d
"""

CONGESTION_DIFFERENTIALS_SQL = f"""
SELECT match_id, congestion_disadvantage_diff, heavy_congestion_diff
FROM ({FORM_DIFFERENTIALS_SQL}) d
"""

SQUAD_DIFFERENTIALS_SQL = f"""
SELECT match_id, missing_xg_impact_diff, missing_defense_impact_diff, squad_strength_ratio
FROM ({squad.SQUAD_SIDES_SQL}) s
"""


def _side_feature_join_sql() -> str:
    all_features = [f for _, fs in _TEAM_SOURCES.values() for f in fs]
    ctes, names = _team_features(all_features)
    sides = [f"{p[0]}.{c} AS {p}_{c}" for c in names for p in ("home", "away")]
    return f"""
WITH m AS ({CURRENT_MATCHES_SQL}),
{ctes}
SELECT m.match_id, {', '.join(sides)}
FROM m JOIN tf h ON h.match_id = m.match_id AND h.team = m.home_team
       JOIN tf a ON a.match_id = m.match_id AND a.team = m.away_team
"""


SIDE_FEATURE_JOIN_SQL = _side_feature_join_sql()

# Unplayed fixtures: the matrix's columns without the target.
FIXTURE_FEATURES_SQL = (
    FEATURE_MATRIX_SQL
    .replace("""       CAST(CASE WHEN m.home_goals > m.away_goals THEN 0 WHEN m.home_goals = m.away_goals THEN 1
                 ELSE 2 END AS INTEGER) AS target,
""", "")
    .replace("WHERE m.home_goals IS NOT NULL AND m.away_goals IS NOT NULL",
             "WHERE m.home_goals IS NULL OR m.away_goals IS NULL"))
