"""Reference SQL (DuckDB) for the merged match table and the stored sources.

Composed from the page and feed reference queries.  Views:
``results_pages``, ``feed_payloads`` and ``team_aliases``.
"""

from __future__ import annotations

from matchframe.sources import feed_sql, pages_sql

SOURCE_MERGE_SQL = f"""
WITH pr AS ({pages_sql.RESULTS_WITH_PAGE_SQL}),
latest_page AS (
  SELECT arg_max(page_id, (fetched_at, page_id)) AS page_id FROM pr GROUP BY league, season),
lp AS (SELECT pr.* FROM pr JOIN latest_page USING (page_id)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, home_team, away_team
                                                  ORDER BY row_no) AS rn FROM lp) WHERE rn = 1),
x AS ({feed_sql.XG_FIXTURES_FLATTEN_SQL}),
xr AS (
  SELECT CAST(date AS DATE) AS day, home_team, away_team,
         arg_max(home_xg, understat_match_id) AS home_xg,
         arg_max(away_xg, understat_match_id) AS away_xg,
         max(understat_match_id) AS understat_match_id
  FROM x GROUP BY CAST(date AS DATE), home_team, away_team)
SELECT l.date, l.home_team, l.away_team, l.home_goals, l.away_goals, xr.home_xg, xr.away_xg,
       xr.understat_match_id, l.season
FROM l LEFT JOIN xr ON xr.day = CAST(l.date AS DATE) AND xr.home_team = l.home_team
                   AND xr.away_team = l.away_team
"""

# The full run writes the merged table; refreshing the latest season from the
# same landed data leaves it unchanged.
INGEST_FULL_SQL = SOURCE_MERGE_SQL
INGEST_INCREMENTAL_SQL = SOURCE_MERGE_SQL

SEASON_UNION_SQL = f"""
SELECT season, date, home_team, away_team, home_goals, away_goals, attendance, referee
FROM ({pages_sql.HTML_RESULTS_SQL}) r
"""

RAW_SEASON_SINK_SQL = f"""
SELECT 'html' AS source, season, date, home_team, away_team, home_goals, away_goals
FROM ({pages_sql.HTML_RESULTS_SQL}) h
UNION ALL
SELECT 'xg', season, date, home_team, away_team, home_goals, away_goals
FROM ({feed_sql.XG_FIXTURES_FLATTEN_SQL}) x
UNION ALL
SELECT 'fixtures', season, date, home_team, away_team, home_goals, away_goals
FROM ({feed_sql.FIXTURES_FLATTEN_SQL}) f
"""
