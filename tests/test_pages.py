"""Schedule-table extraction and typed results from made-up pages."""

import datetime as dt
import random

from matchframe.plans import ingest
from matchframe.sources import pages

# Made-up page for the test: an unrelated stats table first, header variants,
# a spacer row, a repeated header row, a short row and an unplayed match.
PAGE = """<html><body>
<table class="stats_table" id="standings"><thead><tr><th>Rk</th></tr></thead>
<tbody><tr><td>1</td><td>2</td><td>3</td><td>4</td><td>5 – 1</td></tr></tbody></table>
<table class="stats_table sortable" id="sched_2022-2023_1">
<thead><tr><th>Wk</th><th>Date</th><th>Squad_Home</th><th>Score</th><th>Squad_Away</th>
<th>Attend</th><th>Venue</th><th>Ref</th></tr></thead>
<tbody>
<tr><th>1</th><td>2022-08-06</td><td>  Alpha FC </td><td>2&ndash;1</td><td>Beta</td><td>60,704</td><td>Park</td><td>R. Ref</td></tr>
<tr class="spacer"><td></td><td></td><td></td><td></td><td></td></tr>
<tr class="thead"><th>Wk</th><th>Date</th><th>Home</th><th>Score</th><th>Away</th></tr>
<tr><th>1</th><td>2022-08-07</td><td>Gamma</td><td>(4) 1–1 (3)</td><td>Delta &amp; Co</td><td>-5</td><td>Ground</td><td></td></tr>
<tr><td>2</td><td>TBD</td><td>Alpha FC</td><td>0–0</td><td>Gamma</td><td></td><td>Park</td><td>X</td></tr>
<tr><td>2</td><td>2022-08-13</td><td>Beta</td><td>1–0</td></tr>
<tr><td>3</td><td>2022-08-20</td><td>Beta</td><td></td><td>Gamma</td><td></td><td>Park</td><td>X</td></tr>
</tbody></table></body></html>"""

NO_BODY = '<table id="sched_2022-2023_1"><thead><tr><th>Score</th></tr></thead><tr><td>1–0</td></tr></table>'


def test_schedule_records():
    recs = pages.schedule_records(PAGE)
    assert [n for n, _ in recs] == [0, 3, 4]
    first = recs[0][1]
    assert first["Squad_Home"] == "Alpha FC" and first["Score"] == "2–1"
    assert recs[1][1]["Squad_Away"] == "Delta & Co"
    assert pages.schedule_records(NO_BODY) == []
    assert pages.schedule_records("") == []


def test_results_rows(spark):
    df = spark.createDataFrame([(7, 2022, "L1", dt.datetime(2023, 6, 1), PAGE)],
                               "page_id bigint, season int, league string, fetched_at timestamp, html string")
    aliases = spark.createDataFrame(
        [(1, "Alpha", {"site": "Alpha FC"}), (2, "Delta", {"site": "Delta & Co "})],
        "entry_no bigint, team string, aliases map<string,string>")
    rows = pages.html_results(pages.html_fixture_rows(df), aliases).orderBy("row_no").collect()
    assert [r["row_no"] for r in rows] == [0, 3]
    a, b = rows
    assert (a["home_team"], a["away_team"], a["home_goals"], a["away_goals"]) == ("Alpha", "Beta", 2, 1)
    assert (a["attendance"], a["matchweek"], a["referee"], a["season"]) == (60704, "1", "R. Ref", 2022)
    assert a["date"] == dt.datetime(2022, 8, 6)
    assert (b["away_team"], b["home_goals"], b["attendance"]) == ("Delta", None, None)


# Pieces of markup made up for the test, many of them broken on purpose.
PIECES = """<table>|<table id="sched_2020-2021">|<TABLE class='stats_table x'>|<thead>|</thead>|<tbody>|</tbody>|</table>|<tr>
<tr class=thead>|<tr class="a&amp;b" class>|<tr class="x"/>|</tr>|<td>|<td/>|</td>|</td x="1">|<td a = "1">|<td a="1"b="2">|<td a="
<th scope="col" data-x>|</th >|1 – 2| x &amp; y|&lt|<|< b|<br/>|<a href=/x/y>|<a href=x/>|</a>|<!-- <td>z</td> -->|<!-->|<!-- a -- b -->
<!DOCTYPE html>|<![CDATA[x]]>|<?pi x>|<script>if(a<b)"<td>"</script>|<script src="x">|</script>|<style>td{}</style >|<script/>|"|>|</>
""".replace("\n", "|").split("|")


def test_plain_markup_is_read_as_the_parser_reads_it():
    draw = random.Random(1)
    for _ in range(5000):
        page = "<table><tbody><tr><td>" + "".join(draw.choices(PIECES, k=draw.randint(1, 14))) + "</td></tr></tbody></table>"
        fast, parser = pages._ScheduleScan(), pages._ScheduleScan()
        fast.read(page)
        parser.feed(page)
        parser.close()
        a, b = ([(t.id, t.classes, t.has_thead, t.has_tbody, t.headers, t.rows) for t in s.tables] for s in (fast, parser))
        assert a == b, page


def test_plain_pages_never_reach_the_parser(monkeypatch):
    fed = []
    monkeypatch.setattr(pages._ScheduleScan, "feed", lambda self, data: fed.append(data))
    assert len(pages.schedule_records(PAGE)) == 3
    assert fed == [""]


def test_names_of_both_sides_come_from_one_parse(spark):
    df = spark.createDataFrame([(7, 2022, "L1", dt.datetime(2023, 6, 1), PAGE)],
                               "page_id bigint, season int, league string, fetched_at timestamp, html string")
    aliases = spark.createDataFrame([(1, "Alpha", {"site": "Alpha FC"})], "entry_no bigint, team string, aliases map<string,string>")
    report = ingest.name_report(pages.html_fixture_rows(df), aliases)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {(r.team, r.mapped) for r in report.collect()} == {("Alpha", True), ("Beta", False), ("Gamma", False), ("Delta & Co", False)}
