"""Ingestion jobs over a folder of landed tables: each takes (spark, root).

``root`` holds ``results_pages``, ``feed_payloads``, ``team_aliases`` and
``match_results`` as Parquet.  Jobs that write (sinks, refreshes, the full
and incremental ingestion) write below the shared checkpoint folder named
by ``spark.checkpoint.dir``, in a fresh folder per call, and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import schemas
from matchframe.functions import parsing
from matchframe.jobs.features import absences as absence_table
from matchframe.jobs.features import matches as match_table
from matchframe.operators import squad
from matchframe.plans import crosscheck
from matchframe.plans import ingest as plan
from matchframe.session import load_table, utc_instant, work_path
from matchframe.sources import aliases as alias_ops
from matchframe.sources import feed, pages, sinks

# Upcoming fixtures are those after this instant unless a caller says otherwise.
DEFAULT_AS_OF = dt.datetime(2026, 1, 18, 0, 0)


def landed(spark: SparkSession, root: str) -> plan.Landed:
    return plan.Landed(
        pages=load_table(spark, root, "results_pages"),
        payloads=load_table(spark, root, "feed_payloads"),
        aliases=load_table(spark, root, "team_aliases"))


def available(spark: SparkSession, root: str) -> plan.Landed:
    """As ``landed``, but a table that is missing or unreadable counts as empty and is noted as failed."""
    failed: dict[str, str] = {}
    tables = [plan.tried(lambda name=name: load_table(spark, root, name), spark.createDataFrame([], schema), source, failed)
              for source, name, schema in (("pages", "results_pages", schemas.RESULTS_PAGES),
                                           ("feed", "feed_payloads", schemas.FEED_PAYLOADS),
                                           ("aliases", "team_aliases", schemas.TEAM_ALIASES))]
    return plan.Landed(*tables, failed)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return pages.html_fixture_rows(load_table(spark, root, "results_pages"))


def _run_folder(spark: SparkSession, name: str) -> str:
    return work_path(spark, name, uuid.uuid4().hex)


def as_of_literal(as_of: dt.datetime = DEFAULT_AS_OF):
    return utc_instant(as_of)


# -- results pages ---------------------------------------------------------

def html_fixture_rows(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select("page_id", "row_no", "record")


def header_resolve(spark: SparkSession, root: str) -> DataFrame:
    return pages.header_resolve(_records(spark, root)).select(
        "page_id", "row_no", "date", "home", "score", "away", "attendance", "venue",
        "referee", "wk")


def score_columns(spark: SparkSession, root: str) -> DataFrame:
    fields = pages.header_resolve(_records(spark, root))
    home, away = parsing.score_goals(F.col("score"))
    return fields.select("page_id", "row_no", home.alias("home_goals"), away.alias("away_goals"))


def attendance_column(spark: SparkSession, root: str) -> DataFrame:
    fields = pages.header_resolve(_records(spark, root))
    return fields.select("page_id", "row_no",
                         parsing.attendance(F.col("attendance")).alias("attendance"))


def html_results(spark: SparkSession, root: str) -> DataFrame:
    src = landed(spark, root)
    return pages.html_results(pages.html_fixture_rows(src.pages), src.aliases, "site") \
        .select(*pages.RESULT_COLUMNS)


def team_alias_dim(spark: SparkSession, root: str, source: str = "site") -> DataFrame:
    return alias_ops.team_alias_dim(load_table(spark, root, "team_aliases"), source)


def team_normalize(spark: SparkSession, root: str, source: str = "site") -> DataFrame:
    src = landed(spark, root)
    return plan.name_report(pages.html_fixture_rows(src.pages), src.aliases, source)


def season_union(spark: SparkSession, root: str) -> DataFrame:
    """html_results of each season computed as its own batch, appended by name."""
    src = landed(spark, root)
    seasons = sorted(r["season"] for r in src.pages.select("season").distinct().collect())
    batches = []
    for season in seasons:
        batch_pages = src.pages.filter(F.col("season") == season)
        rows = pages.html_results(pages.html_fixture_rows(batch_pages), src.aliases, "site")
        batches.append(rows.drop("season"))
    return plan.season_union(batches, seasons).select(
        "season", "date", "home_team", "away_team", "home_goals", "away_goals", "attendance",
        "referee")


# -- feed payloads ---------------------------------------------------------

def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "feed_payloads")


def api_envelope_rows(spark: SparkSession, root: str) -> DataFrame:
    """The elements of all good payloads; the rejected payloads are written with their reasons."""
    out = _run_folder(spark, "envelopes")
    envelopes = feed.parse_envelopes(_payloads(spark, root))
    sinks.write_snapshot(envelopes, os.path.join(out, "parsed"))
    parsed = sinks.read_snapshot(spark, os.path.join(out, "parsed"))
    sinks.write_snapshot(feed.rejects(parsed), os.path.join(out, "rejects"))
    return feed.envelope_rows(parsed)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed page and payload that ingestion cannot use, with the reason."""
    return plan.all_rejects(landed(spark, root))


def kickoff_utc(spark: SparkSession, root: str) -> DataFrame:
    e = F.col("e")
    rows = feed.elements(_payloads(spark, root), "fixtures", feed.FIXTURE)
    return rows.select("payload_id", e["fixture"]["id"].alias("fixture_id"),
                       parsing.kickoff_utc(e["fixture"]["date"]).alias("kickoff"))


def fixtures_flatten(spark: SparkSession, root: str) -> DataFrame:
    src = landed(spark, root)
    return feed.fixtures_flatten(src.payloads, src.aliases, "feed").select(*feed.FIXTURE_COLUMNS)


def finished_fixtures(spark: SparkSession, root: str, league: str | None = None,
                      season: int | None = None, statuses=("FT",)) -> DataFrame:
    src = landed(spark, root)
    fixtures = feed.fixtures_flatten(src.payloads, src.aliases, "feed")
    return feed.finished_fixtures(fixtures, league, season, statuses).select(
        "payload_id", "fixture_id", "date", "home_team", "away_team", "home_goals",
        "away_goals", "status")


def fixture_stats_join(spark: SparkSession, root: str) -> DataFrame:
    payloads = _payloads(spark, root)
    return feed.fixture_stats_join(feed.fixtures_flatten(payloads, None), payloads)


def xg_stat_extract(spark: SparkSession, root: str) -> DataFrame:
    payloads = _payloads(spark, root)
    return feed.xg_stat_extract(feed.fixture_stats_join(feed.fixtures_flatten(payloads, None),
                                                        payloads))


def xg_fixtures_flatten(spark: SparkSession, root: str) -> DataFrame:
    src = landed(spark, root)
    return feed.xg_fixtures_flatten(src.payloads, src.aliases, "feed")


def injuries_flatten(spark: SparkSession, root: str) -> DataFrame:
    src = landed(spark, root)
    return feed.injuries_flatten(src.payloads, src.aliases, "feed").select(
        "payload_id", "position", "team", "player_name", "player_id", "injury_type", "reason",
        "fetch_timestamp")


def standings_flatten(spark: SparkSession, root: str) -> DataFrame:
    src = landed(spark, root)
    return feed.standings_flatten(src.payloads, src.aliases, "feed")


def upcoming_fixtures(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      n: int = 10) -> DataFrame:
    src = landed(spark, root)
    fixtures = feed.fixtures_flatten(src.payloads, src.aliases, "feed")
    return feed.upcoming_fixtures(fixtures, as_of_literal(as_of), n)


# -- merge and sinks -------------------------------------------------------

def source_merge(spark: SparkSession, root: str) -> DataFrame:
    src, extracted = plan.parsed_once(landed(spark, root), _run_folder(spark, "merge"))
    parsed = plan.parsed_sources(src, extracted.where("record is not null"))
    return plan.source_merge(parsed["html"], parsed["xg"])


def raw_season_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the three parsed sources per season, then read their common columns back."""
    src = plan.parsed_sources(landed(spark, root))
    out = _run_folder(spark, "raw_sources")
    stored = {"html": src["html"], "xg": src["xg"], "fixtures": src["fixtures"]}
    sinks.raw_season_sink(stored, out)
    back = sinks.read_raw_sources(spark, out, list(stored))
    return back.select("source", "season", "date", "home_team", "away_team", "home_goals",
                       "away_goals")


def snapshot_sink(spark: SparkSession, root: str) -> DataFrame:
    """Availability written as a whole-table snapshot (CSV with header), read back."""
    out = _run_folder(spark, "availability")
    summary = squad.availability_summary(absence_table(spark, root))
    sinks.write_snapshot(summary, out, fmt="csv")
    schema = "team string, injured_count bigint, suspended_count bigint, total_unavailable bigint"
    return sinks.read_snapshot(spark, out, fmt="csv", schema=schema)


def season_refresh(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Store the match table by season, then replace one season from a fresh batch."""
    stored = match_table(spark, root).select(*sinks.REFRESH_COLUMNS)
    if season is None:
        season = stored.agg(F.max("season")).first()[0]
    out = _run_folder(spark, "matches")
    sinks.write_seasons(stored, out)
    fresh = match_table(spark, root).filter(F.col("season") == season) \
        .select(*sinks.REFRESH_COLUMNS)
    return sinks.season_refresh(spark, fresh, out).select(*sinks.REFRESH_COLUMNS)


def ingest_full(spark: SparkSession, root: str) -> DataFrame:
    out = _run_folder(spark, "ingest")
    return plan.ingest(spark, available(spark, root), out, as_of_literal())


def ingest_incremental(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """A full load into a store, then the daily refresh of one season."""
    src = landed(spark, root)
    out = _run_folder(spark, "ingest")
    plan.ingest(spark, src, out, as_of_literal())
    if season is None:
        season = src.pages.agg(F.max("season")).first()[0]
    return plan.ingest(spark, src, out, as_of_literal(), season=season)


# -- checks across sources -------------------------------------------------

def score_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Every played match across the stored table, the pages and the feed, with conflicting scores."""
    return crosscheck.score_crosscheck(match_table(spark, root), landed(spark, root))


def team_name_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The canonical teams that unknown names most likely mean."""
    return crosscheck.team_name_candidates(landed(spark, root))
