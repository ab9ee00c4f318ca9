"""Reference SQL (DuckDB) for the feed payload parsers.

Written with DuckDB's JSON functions, independently of the ``from_json``
schemas of ``feed``.  Views: ``feed_payloads`` and ``team_aliases``.
"""

from __future__ import annotations

# Outer white space as Unicode defines it (what ``aliases.strip`` removes).
_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _canon(x: str, alias: str) -> str:
    return f"coalesce({alias}.team, {_strip(x)})"


# Good payloads (valid JSON; errors absent, null, [] or {}) and their elements.
_ELEMENTS = """
WITH good AS (
  SELECT * FROM feed_payloads
  WHERE json_valid(body)
    AND (json_extract(body, '$.errors') IS NULL OR json_type(body, '$.errors') = 'NULL'
         OR (json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') = 0)
         OR (json_type(body, '$.errors') = 'OBJECT' AND len(json_keys(body, '$.errors')) = 0))),
el AS (
  SELECT payload_id, endpoint, league, season, fixture_id, fetched_at,
         CAST(i AS INTEGER) AS position, json_extract(body, '$.response[' || i || ']') AS e
  FROM good, range(CAST(coalesce(json_array_length(body, '$.response'), 0) AS BIGINT)) r(i)
  WHERE json_type(body, '$.response') = 'ARRAY')
"""

_FEED_ALIASES = f"""
feed_alias AS (
  SELECT {_strip("aliases['feed']")} AS k, arg_max(team, entry_no) AS team FROM team_aliases
  WHERE {_strip("aliases['feed']")} IS NOT NULL AND {_strip("aliases['feed']")} <> ''
  GROUP BY {_strip("aliases['feed']")})
"""

_KICKOFF = ("CAST(TRY_CAST(json_extract_string(e, '$.fixture.date') AS TIMESTAMPTZ) AS TIMESTAMP)")

_FIXTURES = _ELEMENTS + "," + _FEED_ALIASES + f""",
fx AS (
  SELECT payload_id, league, season, fetched_at,
         CAST(json_extract(e, '$.fixture.id') AS BIGINT) AS fixture_id,
         {_KICKOFF} AS date,
         json_extract_string(e, '$.teams.home.name') AS hn,
         json_extract_string(e, '$.teams.away.name') AS an,
         TRY_CAST(json_extract(e, '$.goals.home') AS INTEGER) AS home_goals,
         TRY_CAST(json_extract(e, '$.goals.away') AS INTEGER) AS away_goals,
         coalesce(json_extract_string(e, '$.fixture.status.short'), '') AS status,
         coalesce(json_extract_string(e, '$.fixture.venue.name'), '') AS venue,
         coalesce(json_extract_string(e, '$.league.round'), '') AS round
  FROM el WHERE endpoint = 'fixtures'),
flat AS (
  SELECT payload_id, fixture_id, league, season, fetched_at, date,
         {_canon('hn', 'h')} AS home_team, {_canon('an', 'a')} AS away_team,
         home_goals, away_goals, status, venue, round
  FROM fx LEFT JOIN feed_alias h ON h.k = {_strip('hn')}
          LEFT JOIN feed_alias a ON a.k = {_strip('an')})
"""

FIXTURES_FLATTEN_SQL = _FIXTURES + """
SELECT payload_id, fixture_id, league, season, date, home_team, away_team, home_goals,
       away_goals, status, venue, round
FROM flat
"""

FINISHED_FIXTURES_SQL = _FIXTURES + """
SELECT payload_id, fixture_id, date, home_team, away_team, home_goals, away_goals, status
FROM flat WHERE status = 'FT'
"""

# Ten fixtures per league after 2026-01-18 00:00 UTC, latest delivery per fixture.
UPCOMING_FIXTURES_SQL = _FIXTURES + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
                                                ORDER BY fetched_at DESC, payload_id DESC) AS rn
                 FROM flat) WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league ORDER BY date, fixture_id) AS rank
  FROM latest WHERE date IS NOT NULL AND date > TIMESTAMP '2026-01-18 00:00:00')
SELECT league, CAST(rank AS INTEGER) AS rank, fixture_id, date, home_team, away_team, status,
       venue, round
FROM ranked WHERE rank <= 10
"""

KICKOFF_UTC_SQL = _ELEMENTS + f"""
SELECT payload_id, CAST(json_extract(e, '$.fixture.id') AS BIGINT) AS fixture_id,
       {_KICKOFF} AS kickoff
FROM el WHERE endpoint = 'fixtures'
"""

INJURIES_FLATTEN_SQL = _ELEMENTS + "," + _FEED_ALIASES + f""",
inj AS (
  SELECT payload_id, position, fetched_at, json_extract_string(e, '$.team.name') AS tn,
         json_extract_string(e, '$.player.name') AS player_name,
         TRY_CAST(json_extract(e, '$.player.id') AS BIGINT) AS player_id,
         json_extract_string(e, '$.player.type') AS injury_type,
         json_extract_string(e, '$.player.reason') AS reason
  FROM el WHERE endpoint = 'injuries')
SELECT payload_id, position, {_canon('tn', 't')} AS team, player_name, player_id, injury_type,
       reason, fetched_at AS fetch_timestamp
FROM inj LEFT JOIN feed_alias t ON t.k = {_strip('tn')}
"""

STANDINGS_FLATTEN_SQL = _ELEMENTS + "," + _FEED_ALIASES + f""",
latest AS (
  SELECT * FROM el WHERE endpoint = 'standings' AND payload_id IN (
    SELECT payload_id FROM (
      SELECT payload_id, row_number() OVER (PARTITION BY league, season
                                            ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM good WHERE endpoint = 'standings') WHERE rn = 1)),
grp AS (
  SELECT league, season, CAST(g AS INTEGER) AS group_no,
         json_extract(e, '$.league.standings[' || g || ']') AS rows_json
  FROM latest, range(CAST(coalesce(json_array_length(e, '$.league.standings'), 0) AS BIGINT)) r(g)),
row_ AS (
  SELECT league, season, group_no, json_extract(rows_json, '$[' || j || ']') AS r
  FROM grp, range(CAST(coalesce(json_array_length(rows_json), 0) AS BIGINT)) q(j))
SELECT league, season, group_no,
       TRY_CAST(json_extract(r, '$.rank') AS INTEGER) AS rank,
       {_canon("json_extract_string(r, '$.team.name')", 't')} AS team,
       TRY_CAST(json_extract(r, '$.points') AS INTEGER) AS points,
       TRY_CAST(json_extract(r, '$.all.played') AS INTEGER) AS played,
       TRY_CAST(json_extract(r, '$.all.win') AS INTEGER) AS wins,
       TRY_CAST(json_extract(r, '$.all.draw') AS INTEGER) AS draws,
       TRY_CAST(json_extract(r, '$.all.lose') AS INTEGER) AS losses,
       TRY_CAST(json_extract(r, '$.all.goals.for') AS INTEGER) AS goals_for,
       TRY_CAST(json_extract(r, '$.all.goals.against') AS INTEGER) AS goals_against,
       TRY_CAST(json_extract(r, '$.goalsDiff') AS INTEGER) AS goal_diff,
       json_extract_string(r, '$.form') AS form
FROM row_ LEFT JOIN feed_alias t ON t.k = {_strip("json_extract_string(r, '$.team.name')")}
"""


def _xg_sql(fixtures: str) -> str:
    """Per latest fixture row of ``fixtures``: the last expected-goals entry
    of each side in the fixture's latest good statistics payload."""
    return f""",
fxl AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
                                                ORDER BY fetched_at DESC, payload_id DESC) AS rn
                 FROM {fixtures}) WHERE rn = 1),
sp AS (
  SELECT payload_id, fixture_id FROM (
    SELECT payload_id, fixture_id, row_number() OVER (PARTITION BY fixture_id
                                                       ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM good WHERE endpoint = 'fixtures/statistics' AND fixture_id IS NOT NULL) WHERE rn = 1),
ent AS (
  SELECT sp.fixture_id, el.position, k, TRY_CAST(json_extract(el.e, '$.team.id') AS BIGINT) AS team_id,
         json_extract_string(el.e, '$.statistics[' || k || '].type') AS type,
         json_extract_string(el.e, '$.statistics[' || k || '].value') AS value
  FROM sp JOIN el ON el.payload_id = sp.payload_id,
       range(CAST(coalesce(json_array_length(el.e, '$.statistics'), 0) AS BIGINT)) r(k)),
pick AS (
  SELECT fxl.fixture_id, ent.team_id = fxl.hid AS is_home, ent.team_id = fxl.aid AS is_away,
         ent.value, ent.position, ent.k
  FROM fxl JOIN ent ON ent.fixture_id = fxl.fixture_id
  WHERE lower(ent.type) = 'expected_goals'),
hx AS (SELECT fixture_id, value FROM (
         SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY position DESC, k DESC) AS rn
         FROM pick WHERE is_home) WHERE rn = 1),
ax AS (SELECT fixture_id, value FROM (
         SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY position DESC, k DESC) AS rn
         FROM pick WHERE is_away) WHERE rn = 1),
xg AS (
  SELECT fxl.*, TRY_CAST(hx.value AS DOUBLE) AS home_xg, TRY_CAST(ax.value AS DOUBLE) AS away_xg
  FROM fxl LEFT JOIN hx ON hx.fixture_id = fxl.fixture_id LEFT JOIN ax ON ax.fixture_id = fxl.fixture_id)
"""


_FIXTURE_IDS = """,
ids AS (
  SELECT payload_id, fetched_at, CAST(json_extract(e, '$.fixture.id') AS BIGINT) AS fixture_id,
         TRY_CAST(json_extract(e, '$.teams.home.id') AS BIGINT) AS hid,
         TRY_CAST(json_extract(e, '$.teams.away.id') AS BIGINT) AS aid
  FROM el WHERE endpoint = 'fixtures')"""

XG_STAT_EXTRACT_SQL = _ELEMENTS + _FIXTURE_IDS + _xg_sql("ids") + """
SELECT fixture_id, home_xg, away_xg FROM xg
"""

_FINISHED_WITH_IDS = """,
fin AS (
  SELECT flat.*, ids.hid, ids.aid FROM flat
  JOIN ids ON ids.payload_id = flat.payload_id AND ids.fixture_id = flat.fixture_id
  WHERE flat.status = 'FT')"""

XG_FIXTURES_FLATTEN_SQL = _FIXTURES + _FIXTURE_IDS + _FINISHED_WITH_IDS + _xg_sql("fin") + """
SELECT date, home_team, away_team, home_goals, away_goals, home_xg, away_xg, TRUE AS is_result,
       fixture_id AS understat_match_id, season
FROM xg
"""

API_ENVELOPE_ROWS_SQL = _ELEMENTS + """
SELECT payload_id, endpoint, league, season, fixture_id, fetched_at, position,
       CAST(e AS VARCHAR) AS element
FROM el
"""

# The streamed fixture-state table equals the latest element per fixture id
# over all good fixtures payloads (feed spellings, outer white space removed).
FEED_STREAM_INGEST_SQL = _ELEMENTS + f""",
fx AS (
  SELECT payload_id, position, fetched_at,
         CAST(json_extract(e, '$.fixture.id') AS BIGINT) AS fixture_id,
         {_KICKOFF} AS date,
         {_strip("json_extract_string(e, '$.teams.home.name')")} AS home_team,
         {_strip("json_extract_string(e, '$.teams.away.name')")} AS away_team,
         TRY_CAST(json_extract(e, '$.goals.home') AS INTEGER) AS home_goals,
         TRY_CAST(json_extract(e, '$.goals.away') AS INTEGER) AS away_goals,
         coalesce(json_extract_string(e, '$.fixture.status.short'), '') AS status,
         coalesce(json_extract_string(e, '$.fixture.venue.name'), '') AS venue,
         coalesce(json_extract_string(e, '$.league.round'), '') AS round
  FROM el WHERE endpoint = 'fixtures')
SELECT fixture_id, date, home_team, away_team, home_goals, away_goals, status, venue, round,
       fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id
                                   ORDER BY fetched_at DESC, payload_id DESC, position DESC) AS rn
      FROM fx WHERE fixture_id IS NOT NULL) WHERE rn = 1
"""

FIXTURE_STATS_JOIN_SQL = _ELEMENTS + _FIXTURE_IDS + """,
fl AS (
  SELECT fixture_id, hid, aid FROM (
    SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM ids) WHERE rn = 1),
sp AS (
  SELECT payload_id, fixture_id FROM (
    SELECT payload_id, fixture_id, row_number() OVER (PARTITION BY fixture_id
                                                       ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM good WHERE endpoint = 'fixtures/statistics' AND fixture_id IS NOT NULL) WHERE rn = 1),
st AS (
  SELECT sp.fixture_id,
         list(struct_pack(team_id := TRY_CAST(json_extract(el.e, '$.team.id') AS BIGINT),
                          statistics := json_transform(json_extract(el.e, '$.statistics'),
                                                       '[{"type":"VARCHAR","value":"VARCHAR"}]'))
              ORDER BY el.position) AS stats
  FROM sp JOIN el ON el.payload_id = sp.payload_id
  GROUP BY sp.fixture_id)
SELECT fl.fixture_id, fl.hid AS home_team_id, fl.aid AS away_team_id, st.stats
FROM fl LEFT JOIN st ON st.fixture_id = fl.fixture_id
"""
