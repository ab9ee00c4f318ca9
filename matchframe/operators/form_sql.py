"""Reference SQL (DuckDB) for the per-team history features.

Written from the definitions with self-joins and explicit powers, so it
shares nothing with the window recipes of ``form``: a team row's history is
the set of the team's earlier played rows, numbered ``rp`` from 0, and
``k`` is how many of them precede the row.  Views: ``match_results``.
"""

from __future__ import annotations

from matchframe.operators.reshape import CURRENT_MATCHES_SQL, TEAM_ROWS_SQL

_SHORT_Q = 2.0 / 3.0  # decay of span 5: 1 - 2 / (5 + 1)
_LONG_Q = 9.0 / 11.0  # decay of span 10: 1 - 2 / (10 + 1)

_HISTORY = f"""
WITH t AS ({TEAM_ROWS_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, match_id) - 1 AS rp
      FROM t WHERE played),
k AS (SELECT match_id, team, date, played, has_xg,
             coalesce(sum(CASE WHEN played THEN 1 ELSE 0 END) OVER (
               PARTITION BY team ORDER BY date, match_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
      FROM t)
"""


def _ema(expr: str, q: float, alias: str) -> str:
    w = f"power({q!r}, k.k - 1 - p.rp)"
    return (f"sum(CASE WHEN ({expr}) IS NOT NULL THEN {w} * ({expr}) END) / "
            f"sum(CASE WHEN ({expr}) IS NOT NULL THEN {w} END) AS {alias}")


def _played_ema(columns: list[tuple[str, float, str]]) -> str:
    aggs = ",\n       ".join(_ema(e, q, a) for e, q, a in columns)
    return f"""{_HISTORY}
SELECT k.match_id, k.team,
       {aggs}
FROM k LEFT JOIN p ON p.team = k.team AND p.rp < k.k
GROUP BY k.match_id, k.team
"""


EMA_POINTS_SQL = _played_ema([("p.points", _SHORT_Q, "ema_points_short"),
                              ("p.points", _LONG_Q, "ema_points_long")])

EMA_GOALS_SQL = _played_ema([("p.goals_scored", _SHORT_Q, "ema_goals_scored"),
                             ("p.goals_conceded", _SHORT_Q, "ema_goals_conceded")])

EMA_XG_GAPPED_SQL = _played_ema([("p.xg", _SHORT_Q, "ema_xg"), ("p.xga", _SHORT_Q, "ema_xga")])

ATTACKING_THREAT_SQL = _played_ema([
    ("0.4 * p.goals_scored + 0.6 * coalesce(p.xg, p.goals_scored)", _SHORT_Q,
     "rolling_attacking_threat")])

# Only played rows with xG form the history, and only they carry values.
_OBSERVED = f"""
WITH t AS ({TEAM_ROWS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, match_id) - 1 AS rp
      FROM t WHERE played AND has_xg),
e AS (
  SELECT a.match_id, a.team,
         {_ema("p.xg", _SHORT_Q, "ema_xg_for").replace("k.k", "a.rp")},
         {_ema("p.xga", _SHORT_Q, "defensive_ema_xga").replace("k.k", "a.rp")},
         {_ema("p.goals_scored", _SHORT_Q, "ema_gs").replace("k.k", "a.rp")},
         {_ema("p.goals_conceded", _SHORT_Q, "ema_gc").replace("k.k", "a.rp")}
  FROM o a LEFT JOIN o p ON p.team = a.team AND p.rp < a.rp
  GROUP BY a.match_id, a.team)
"""

EMA_XG_OBSERVED_SQL = f"""{_OBSERVED}
SELECT t.match_id, t.team, e.ema_xg_for, e.defensive_ema_xga,
       e.ema_xg_for - e.defensive_ema_xga AS xg_differential
FROM t LEFT JOIN e ON e.match_id = t.match_id AND e.team = t.team
"""

XG_OVERPERFORMANCE_SQL = f"""{_OBSERVED}
SELECT t.match_id, t.team, e.ema_gs - e.ema_xg_for AS xg_overperformance,
       e.defensive_ema_xga - e.ema_gc AS defensive_overperformance
FROM t LEFT JOIN e ON e.match_id = t.match_id AND e.team = t.team
"""

_RUNS = f"""{_HISTORY},
l AS (SELECT k.*, p.result AS last_result FROM k LEFT JOIN p ON p.team = k.team AND p.rp = k.k - 1),
b AS (SELECT l.match_id, l.team, l.k, l.last_result,
             max(CASE WHEN p.result <> l.last_result THEN p.rp END) AS last_change,
             max(CASE WHEN p.result = 'L' THEN p.rp END) AS last_loss
      FROM l LEFT JOIN p ON p.team = l.team AND p.rp < l.k
      GROUP BY l.match_id, l.team, l.k, l.last_result)
"""

STREAK_LENGTH_SQL = f"""{_RUNS}
SELECT match_id, team,
       CAST(CASE WHEN k = 0 THEN 0 ELSE k - 1 - coalesce(last_change, -1) END AS INTEGER)
         AS current_streak_length
FROM b
"""

WINNING_STREAK_SQL = f"""{_RUNS}
SELECT match_id, team,
       CAST(CASE WHEN last_result = 'W' THEN k - 1 - coalesce(last_change, -1) ELSE 0 END AS INTEGER)
         AS is_on_winning_streak
FROM b
"""

UNBEATEN_RUN_SQL = f"""{_RUNS}
SELECT match_id, team, CAST(k - 1 - coalesce(last_loss, -1) AS INTEGER) AS unbeaten_run
FROM b
"""


def _congestion(days: int, minimum: int, alias: str) -> str:
    return f"""
WITH t AS ({TEAM_ROWS_SQL})
SELECT a.match_id, a.team, count(b.match_id) >= {minimum} AS {alias}
FROM t a LEFT JOIN t b
  ON b.team = a.team AND b.date >= a.date - INTERVAL {days} DAY AND b.date < a.date
GROUP BY a.match_id, a.team
"""


CONGESTION_7D_SQL = _congestion(7, 3, "extreme_congestion")
CONGESTION_14D_SQL = _congestion(14, 5, "heavy_congestion_14d")

REST_DAYS_SQL = f"""
WITH t AS ({TEAM_ROWS_SQL}),
g AS (SELECT a.match_id, a.team, a.date, max(b.date) AS prev
      FROM t a LEFT JOIN t b ON b.team = a.team
        AND (b.date < a.date OR (b.date = a.date AND b.match_id < a.match_id))
      GROUP BY a.match_id, a.team, a.date)
SELECT match_id, team,
       (epoch_us(date) - epoch_us(prev)) / 86400000000.0 AS days_rest,
       coalesce(epoch_us(date) - epoch_us(prev) < CAST(259200000000 AS BIGINT), FALSE) AS short_turnaround
FROM g
"""

SEASON_PHASE_SQL = f"""
SELECT match_id, CASE WHEN month(date) <= 3 THEN 'late' WHEN month(date) <= 5 THEN 'final'
                      WHEN month(date) <= 10 THEN 'early' ELSE 'mid' END AS season_phase
FROM ({CURRENT_MATCHES_SQL}) m
"""

FESTIVE_FLAG_SQL = f"""
SELECT match_id, (month(date) = 12 AND day(date) >= 26) OR (month(date) = 1 AND day(date) <= 3)
                 AS is_festive_period
FROM ({CURRENT_MATCHES_SQL}) m
"""

MIDWEEK_FLAG_SQL = f"""
SELECT match_id, isodow(date) IN (2, 3, 4) AS home_is_midweek, isodow(date) IN (2, 3, 4) AS away_is_midweek
FROM ({CURRENT_MATCHES_SQL}) m
"""

SEASON_XG_TOTALS_SQL = f"""
WITH m AS ({CURRENT_MATCHES_SQL}),
s AS (SELECT season, home_team AS team, home_xg AS xg, away_xg AS xga FROM m
      WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
      UNION ALL
      SELECT season, away_team, away_xg, home_xg FROM m
      WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL)
SELECT season, team, count(*) AS matches_played,
       round_even(coalesce(sum(xg), 0), 2) AS xg_total, round_even(coalesce(sum(xga), 0), 2) AS xga_total
FROM s GROUP BY season, team
"""

XG_COVERAGE_SQL = f"""
SELECT count(*) AS n_matches, count(home_xg) AS n_with_xg, count(home_xg) > 0 AS has_xg
FROM ({CURRENT_MATCHES_SQL}) m
"""
