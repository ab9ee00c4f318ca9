"""Optional scans, season union and the full / incremental ingestion runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from matchframe import schemas
from matchframe.jobs import ingestion
from matchframe.plans import ingest as plan
from matchframe.sources import matches


def test_missing_optional_table_is_empty_with_schema(spark, scratch_dir):
    df = matches.scan_optional_table(spark, os.path.join(scratch_dir, "absent"),
                                     schemas.PLAYER_ABSENCES)
    assert df.count() == 0 and df.schema == schemas.PLAYER_ABSENCES


def test_season_union_keeps_repeats_and_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, referee string")
    b = spark.createDataFrame([(2, 7)], "k int, attendance int")
    out = plan.season_union([a, b], [2021, 2022]).orderBy("k").collect()
    assert [(r["k"], r["season"], r["referee"], r["attendance"]) for r in out] == \
        [(1, 2021, "x", None), (1, 2021, "x", None), (2, 2022, None, 7)]


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_refresh_is_idempotent(spark, sf0001, scratch_dir):
    src = ingestion.landed(spark, sf0001)
    as_of = F.lit(dt.datetime(2026, 1, 18)).cast("timestamp")
    full = table(plan.ingest(spark, src, scratch_dir, as_of))
    latest = src.pages.agg(F.max("season")).first()[0]
    once = table(plan.ingest(spark, src, scratch_dir, as_of, season=latest))
    twice = table(plan.ingest(spark, src, scratch_dir, as_of, season=latest))
    assert once == twice == full
    assert any(r[-1] == latest for r in full) and any(r[-1] != latest for r in full)
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert rejects.filter(F.col("source") == "feed").count() > 0
    # A refresh whose pages are missing leaves the stored season alone.
    src.pages = src.pages.limit(0)
    assert table(plan.ingest(spark, src, scratch_dir, as_of, season=latest)) == full


def test_bad_records_are_listed_and_stop_nothing(spark, scratch_dir):
    # Pages and bodies made up for the test, most of them broken on purpose.
    good = ('<table id="sched_2022-2023_1"><thead><tr><th>Date</th><th>Home</th><th>Score</th><th>Away</th><th>Venue</th></tr></thead>'
            '<tbody><tr><td>2022-09-03</td><td>A</td><td>2–1</td><td>B</td><td>V</td></tr></tbody></table>')
    at = dt.datetime(2023, 1, 1)
    pages = spark.createDataFrame([(1, 2022, "L", at, good), (2, 2022, "L", at, "<![foo[x]]>" + good), (3, 2022, "L", at, "<p>"),
                                   (4, 2022, "L", at, good.replace("tbody", "div"))],
                                  "page_id bigint, season int, league string, fetched_at timestamp, html string")
    bodies = ['{"errors":[],"response":[]}', '{"errors":[],"response":[]} more', '{"errors":{"a":1}}', "", '{"errors":', '{"response":[]}{}']
    payloads = spark.createDataFrame([(i, "fixtures", "L", 2022, None, at, b) for i, b in enumerate(bodies)],
                                     "payload_id bigint, endpoint string, league string, season int, fixture_id bigint, "
                                     "fetched_at timestamp, body string")
    got = {(r.source, r.record_id): r.reason for r in plan.all_rejects(plan.Landed(pages, payloads, None)).collect()}
    assert got == {("pages", 3): "no_table", ("pages", 4): "no_table", ("feed", 1): "invalid_json", ("feed", 2): "feed_error",
                   ("feed", 3): "invalid_json", ("feed", 4): "invalid_json", ("feed", 5): "invalid_json"}


def test_missing_source_is_noted_and_stops_nothing(spark, sf0001, scratch_dir):
    names = ("results_pages", "feed_payloads", "team_aliases")
    for missing, source in (("feed_payloads", "feed"), ("results_pages", "pages")):
        root, out = f"{scratch_dir}/without-{missing}", f"{scratch_dir}/out-{missing}"
        for name in names:
            if name != missing:
                spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
        src = ingestion.available(spark, root)
        rows = plan.ingest(spark, src, out, ingestion.as_of_literal())
        assert rows.count() > 0
        rejects = spark.read.parquet(f"{out}/rejects").collect()
        assert [(r.source, r.reason) for r in rejects if r.record_id is None] == [(source, "PATH_NOT_FOUND")]
        assert {r.source for r in rejects} == {"pages", "feed"}
        standings = spark.read.parquet(f"{out}/standings").count()
        assert (standings > 0) == (source == "pages")


def test_default_instant_ignores_the_machine_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = spark.range(1).select(F.unix_micros(ingestion.as_of_literal())).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == 1768694400 * 10**6
