"""Reference SQL (DuckDB) for the results-page queries.

An independent reading of the pages with regular expressions instead of an
HTML parser: the schedule table is chosen by id (``sched_NNNN-NNNN``) or
class (``stats_table``), split into head and body rows and cells, and the
same row rules apply.  Views: ``results_pages`` and ``team_aliases``.
"""

from __future__ import annotations

# Outer white space as Unicode defines it.
_WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(x: str) -> str:
    """Cell text: tags removed, the ampersand entity decoded, outer space removed."""
    return _strip(f"replace(regexp_replace({x}, '<[^>]+>', '', 'g'), '&amp;', '&')")


_CELLS = r"'(?s)<t[hd]\b[^>]*>(.*?)</t[hd]>'"

_RECORDS = f"""
WITH t AS (
  SELECT page_id, season, league, fetched_at,
         regexp_extract_all(html, '(?s)<table\\b([^>]*)>.*?</table>', 1) AS attrs,
         regexp_extract_all(html, '(?s)<table\\b[^>]*>(.*?)</table>', 1) AS bodies
  FROM results_pages),
c AS (
  SELECT *, coalesce(
           list_filter(range(1, len(attrs) + 1),
                       lambda i: regexp_matches(regexp_extract(attrs[i], 'id="([^"]*)"', 1),
                                                'sched_[0-9]{{4}}-[0-9]{{4}}'))[1],
           list_filter(range(1, len(attrs) + 1),
                       lambda i: list_contains(string_split(regexp_extract(attrs[i], 'class="([^"]*)"', 1), ' '),
                                               'stats_table'))[1]) AS k
  FROM t),
b AS (
  SELECT page_id, season, league, fetched_at, bodies[k] AS body FROM c
  WHERE k IS NOT NULL AND regexp_matches(bodies[k], '<thead\\b') AND regexp_matches(bodies[k], '<tbody\\b')),
h AS (
  SELECT page_id, season, league, fetched_at,
         list_transform(regexp_extract_all(regexp_extract(body, '(?s)<thead\\b[^>]*>(.*?)</thead>', 1), {_CELLS}, 1),
                        lambda x: {_text('x')}) AS headers,
         regexp_extract(body, '(?s)<tbody\\b[^>]*>(.*?)</tbody>', 1) AS tbody
  FROM b),
r AS (
  SELECT page_id, season, league, fetched_at, headers,
         regexp_extract_all(tbody, '(?s)<tr\\b([^>]*)>.*?</tr>', 1) AS row_attrs,
         regexp_extract_all(tbody, '(?s)<tr\\b[^>]*>(.*?)</tr>', 1) AS row_bodies
  FROM h),
rows AS (
  SELECT page_id, season, league, fetched_at, headers, CAST(i - 1 AS INTEGER) AS row_no,
         regexp_extract(row_attrs[i], 'class="([^"]*)"', 1) AS cls,
         list_transform(regexp_extract_all(row_bodies[i], {_CELLS}, 1), lambda x: {_text('x')}) AS cells
  FROM r, range(1, len(row_bodies) + 1) q(i)),
kept AS (
  SELECT *, list_transform(range(1, least(len(headers), len(cells)) + 1),
                           lambda j: struct_pack(k := headers[j], v := cells[j], j := j)) AS pairs
  FROM rows
  WHERE NOT (cls LIKE '%spacer%' OR cls LIKE '%thead%' OR cls LIKE '%partial_table%')
    AND len(cells) >= 5),
rec AS (
  SELECT page_id, season, league, fetched_at, row_no,
         map_from_entries(list_transform(
           list_filter(pairs, lambda p: NOT list_contains(
               list_transform(list_filter(pairs, lambda q: q.j > p.j), lambda q: q.k), p.k)),
           lambda p: struct_pack(key := p.k, value := p.v))) AS record
  FROM kept)
"""

HTML_FIXTURE_ROWS_SQL = _RECORDS + """
SELECT page_id, row_no, record FROM rec WHERE coalesce(record['Score'], '') LIKE '%–%'
"""

# Standard fields and the header names that may carry them, in order.
_CANDIDATES = {
    "date": ("date",), "home": ("home", "squad_home"), "score": ("score",),
    "away": ("away", "squad_away"), "attendance": ("attendance", "attend"),
    "venue": ("venue",), "referee": ("referee", "ref"), "wk": ("wk", "week", "matchweek"),
}


def _field(name: str) -> str:
    found = [f"list_filter(map_entries(record), lambda e: lower(e.key) = '{c}')[1].value"
             for c in _CANDIDATES[name]]
    return (found[0] if len(found) == 1 else f"coalesce({', '.join(found)})") + f" AS {name}"


_FIELDS = _RECORDS + f""",
fields AS (
  SELECT page_id, season, league, fetched_at, row_no, {', '.join(_field(n) for n in _CANDIDATES)}
  FROM rec WHERE coalesce(record['Score'], '') LIKE '%–%')
"""

HEADER_RESOLVE_SQL = _FIELDS + """
SELECT page_id, row_no, date, home, score, away, attendance, venue, referee, wk FROM fields
"""

_INT = f"^{_WS}*([+-]?[0-9]+){_WS}*$"


def _goals(side: int) -> str:
    parts = [f"CASE WHEN len(string_split(score, '{s}')) = 2 THEN string_split(score, '{s}') END"
             for s in ("–", "-", "—")]
    chosen = f"coalesce({', '.join(parts)})"
    ok = f"(regexp_matches({chosen}[1], '{_INT}') AND regexp_matches({chosen}[2], '{_INT}'))"
    return (f"CASE WHEN {ok} THEN TRY_CAST(regexp_extract({chosen}[{side}], '{_INT}', 1) AS INTEGER) END")


def _attendance(x: str) -> str:
    cleaned = _strip(f"replace({x}, ',', '')")
    return f"CASE WHEN regexp_matches({cleaned}, '^[0-9]+$') THEN TRY_CAST({cleaned} AS INTEGER) END"


SCORE_COLUMNS_SQL = _FIELDS + f"""
SELECT page_id, row_no, {_goals(1)} AS home_goals, {_goals(2)} AS away_goals FROM fields
"""

ATTENDANCE_COLUMN_SQL = _FIELDS + f"""
SELECT page_id, row_no, {_attendance('attendance')} AS attendance FROM fields
"""

_SITE_ALIASES = f"""
site_alias AS (
  SELECT {_strip("aliases['site']")} AS k, arg_max(team, entry_no) AS team FROM team_aliases
  WHERE {_strip("aliases['site']")} IS NOT NULL AND {_strip("aliases['site']")} <> ''
  GROUP BY {_strip("aliases['site']")})
"""

_RESULTS = _FIELDS + "," + _SITE_ALIASES + f""",
typed AS (
  SELECT page_id, row_no, league, fetched_at,
         CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS TIMESTAMP) AS date,
         home, away, {_goals(1)} AS home_goals, {_goals(2)} AS away_goals, venue,
         {_attendance('attendance')} AS attendance, wk AS matchweek, referee, season
  FROM fields)
SELECT page_id, row_no, league, fetched_at, date, coalesce(h.team, {_strip('home')}) AS home_team,
       coalesce(a.team, {_strip('away')}) AS away_team, home_goals, away_goals, venue, attendance,
       matchweek, referee, season
FROM typed LEFT JOIN site_alias h ON h.k = {_strip('home')}
           LEFT JOIN site_alias a ON a.k = {_strip('away')}
WHERE date IS NOT NULL
"""

# Typed results with the page's league and fetch time, for merging.
RESULTS_WITH_PAGE_SQL = _RESULTS

HTML_RESULTS_SQL = f"""
SELECT page_id, row_no, date, home_team, away_team, home_goals, away_goals, venue, attendance,
       matchweek, referee, season
FROM ({_RESULTS}) r
"""

TEAM_NORMALIZE_SQL = _FIELDS + "," + _SITE_ALIASES + f""",
names AS (SELECT home AS raw_name FROM fields UNION SELECT away FROM fields)
SELECT raw_name, coalesce(s.team, {_strip('raw_name')}) AS team, s.team IS NOT NULL AS mapped
FROM names LEFT JOIN site_alias s ON s.k = {_strip('raw_name')}
WHERE raw_name IS NOT NULL
"""
