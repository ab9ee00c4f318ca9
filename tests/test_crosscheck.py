"""Checks across sources against plain Python over the stored tables."""

from collections import defaultdict

from matchframe.jobs import ingestion as jobs
from matchframe.plans import crosscheck
from matchframe.sources import feed, pages


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_name_candidates_equal_a_comparison_with_every_team(spark, sf001):
    landed = jobs.landed(spark, sf001)
    # Made-up aliases: short names, repeated letters, doubled spaces and other scripts.
    extra = spark.createDataFrame([(9000 + i, t, {"site": "?"}) for i, t in enumerate(
        ["Ab", "Aba", "aaaa aaaa", "Északi  Vasutas SC", "Nord", "Nort", "Bremorickaka City", "Aldmorlinmerka Albian"])],
        landed.aliases.schema)
    landed.aliases = landed.aliases.where("entry_no % 5 != 0").unionByName(extra)
    teams = [r.team for r in landed.aliases.select("team").distinct().collect()]
    got = crosscheck.team_name_candidates(landed).collect()
    assert len(got) == len({(r.source, r.name) for r in got}) == crosscheck.unknown_names(landed).count() > 50
    for r in got:
        name = " ".join(r.name.lower().split())
        scores = defaultdict(list)
        for team in teams:
            other = " ".join(team.lower().split()[:len(name.split())])
            scores[1 - distance(name, other) / max(len(name), len(other))].append(team)
        best = max(scores)
        if best >= 0.7:
            assert r.teams == sorted(scores[best], key=str.encode) and abs(r.similarity - best) < 1e-12
        else:
            assert r.teams == [] and r.similarity is None
    assert {len(r.teams) for r in got} >= {0, 1}


def test_few_names_and_teams_are_compared_in_many_tasks(spark):
    texts = [f"team {i:03d}" for i in range(300)]
    names = spark.createDataFrame([(t, 2) for t in texts], "text string, words int")
    found = crosscheck._similar(names, names.withColumnRenamed("text", "other"))
    sizes = found.rdd.glom().map(len).collect()
    assert sum(sizes) == sum(1 - distance(a, b) / 8 >= 0.7 for a in texts for b in texts)
    assert max(sizes) < sum(sizes) / 4


def test_score_crosscheck_equals_plain_grouping(spark, sf001):
    landed = jobs.landed(spark, sf001)
    newest = {}
    for p in landed.pages.select("league", "season", "fetched_at", "page_id").collect():
        newest[p.league, p.season] = max(newest.get((p.league, p.season), (p.fetched_at, p.page_id)), (p.fetched_at, p.page_id))
    records = pages.html_fixture_rows(landed.pages.where(landed.pages.page_id.isin([i for _, i in newest.values()])))
    fixtures = {}
    for r in feed.fixtures_flatten(landed.payloads, landed.aliases, "feed").collect():
        if r.fixture_id is not None:
            held = fixtures.get(r.fixture_id)
            if held is None or (r.fetched_at, r.payload_id) > (held.fetched_at, held.payload_id):
                fixtures[r.fixture_id] = r
    sources = [("table", [r for r in jobs.match_table(spark, sf001).collect() if None not in (r.home_goals, r.away_goals)]),
               ("pages", pages.html_results(records, landed.aliases, "site").collect()),
               ("feed", [r for r in fixtures.values() if r.status in ("FT", "AET", "PEN")])]
    found, scores = defaultdict(set), defaultdict(set)
    for source, rows in sources:
        for r in rows:
            if r.date is not None:
                key = (r.date.date(), r.home_team, r.away_team)
                found[key].add(source)
                if None not in (r.home_goals, r.away_goals):
                    scores[key].add(f"{r.home_goals}-{r.away_goals}")
    got = jobs.score_crosscheck(spark, sf001).collect()
    assert len(got) == len(found)
    for r in got:
        key = (r.day, r.home_team, r.away_team)
        assert {s for s in ("table", "pages", "feed") if r[f"in_{s}"]} == found[key]
        assert r.scores == sorted(scores[key]) and r.conflict == (len(scores[key]) > 1)
