"""Landed pages and feed payloads -> clean match table and snapshots.

The full run parses every season; the incremental run parses one season
and replaces only that season's partitions.  A bad source never stops the
run: invalid or error payloads, pages without a schedule table and sources
that can't be read at all land in a rejects table with a reason.  Every page
and every payload is parsed once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import squad, summaries
from matchframe.sources import aliases as alias_ops
from matchframe.sources import feed, pages, sinks

MATCH_COLUMNS = ("date", "home_team", "away_team", "home_goals", "away_goals",
                 "home_xg", "away_xg", "understat_match_id", "season")


def source_merge(results: DataFrame, xg: DataFrame) -> DataFrame:
    """Page results LEFT JOIN feed xG on calendar day and both teams.

    Date and goals come from the pages.  With no xG rows the pages are
    returned with null xG; with no page rows the xG table is returned
    whole, with its own columns.
    """
    left = pages.latest_fetch(results)
    if xg.isEmpty():
        return left.select(*[c if c in left.columns else F.lit(None).alias(c) for c in MATCH_COLUMNS]) \
            .select(*[F.col(c).cast(t) for c, t in _MATCH_TYPES.items()])
    if left.isEmpty():
        return xg
    right = (xg.withColumn("__day", F.to_date("date"))
             .groupBy("__day", "home_team", "away_team")
             .agg(F.max_by(F.struct("home_xg", "away_xg", "understat_match_id"),
                           "understat_match_id").alias("x"))
             .select("__day", "home_team", "away_team", "x.*"))
    merged = (left.withColumn("__day", F.to_date("date"))
              .join(right, ["__day", "home_team", "away_team"], "left"))
    return merged.select(*[F.col(c).cast(t) for c, t in _MATCH_TYPES.items()])


_MATCH_TYPES = {
    "date": "timestamp", "home_team": "string", "away_team": "string",
    "home_goals": "int", "away_goals": "int", "home_xg": "double", "away_xg": "double",
    "understat_match_id": "bigint", "season": "int",
}


@dataclass
class Landed:
    """The landed inputs of one ingestion run."""

    pages: DataFrame
    payloads: DataFrame
    aliases: DataFrame
    failed: dict[str, str] = field(default_factory=dict)  # sources that can't be read, with the reason


def tried(read: Callable[[], DataFrame], empty: DataFrame, source: str, failed: dict[str, str]) -> DataFrame:
    """What ``read`` gives; if it fails, ``empty``, and the reason goes to ``failed``."""
    try:
        return read()
    except PySparkException as error:
        failed[source] = error.getCondition() or type(error).__name__
        return empty


def parsed_sources(landed: Landed, records: DataFrame | None = None) -> dict[str, DataFrame]:
    """Page records, typed page results, feed fixtures and feed xG rows.

    ``records`` are the extracted page records when a caller already holds
    them (extraction is the costly Python step, so it should run once).
    """
    if records is None:
        records = pages.html_fixture_rows(landed.pages)
    results = pages.html_results(records, landed.aliases, "site")
    fixtures = feed.fixtures_flatten(landed.payloads, landed.aliases, "feed")
    xg = feed.xg_fixtures_flatten(landed.payloads, landed.aliases, "feed")
    return {"records": records, "html": results, "fixtures": fixtures, "xg": xg}


def all_rejects(landed: Landed, extracted: DataFrame | None = None) -> DataFrame:
    """(source, record_id, league, season, reason) of every page and payload that cannot be used.

    A source that failed as a whole has one row without a record.
    """
    if extracted is None:
        extracted = pages.extracted(landed.pages)
    bad = feed.rejects(landed.payloads).select(
        F.lit("feed").alias("source"), F.col("payload_id").alias("record_id"), "league", "season", "reason")
    bad = bad.unionAll(extracted.where("record is null").select(
        F.lit("pages"), "page_id", "league", "season", F.lit("no_table")))
    for source, reason in landed.failed.items():
        none = F.lit(None)
        bad = bad.unionAll(bad.sparkSession.range(1).select(
            F.lit(source), none.cast("long"), none.cast("string"), none.cast("int"), F.lit(reason)))
    return bad


def current_absences(landed: Landed, season: int | None = None) -> DataFrame:
    inj = feed.injuries_flatten(landed.payloads, landed.aliases, "feed")
    if season is not None:
        inj = inj.filter(F.col("season") == season)
    return inj.withColumn("position", F.lit(None).cast("string"))


def name_report(records: DataFrame, aliases: DataFrame, source: str = "site") -> DataFrame:
    """Every distinct raw home or away name of the page records, mapped or not."""
    raw = pages.header_resolve(records).select(F.explode(F.array("home", "away")).alias("raw_name"))
    return alias_ops.name_report(raw, aliases, source)


def unmapped_names(landed: Landed, records: DataFrame) -> DataFrame:
    return name_report(records, landed.aliases, "site").filter(~F.col("mapped"))


def season_union(batches: list[DataFrame], seasons: list[int]) -> DataFrame:
    """Append per-season batches by column name, each tagged with its season.

    Duplicates are kept and a column missing from a batch is null there.
    """
    out = None
    for batch, season in zip(batches, seasons):
        tagged = batch.withColumn("season", F.lit(int(season)).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no batches to append")
    return out


def parsed_once(landed: Landed, out: str, suffix: str = "") -> tuple[Landed, DataFrame]:
    """Write the pages' records and the payloads' parsed envelopes, so that every later step reads them back.

    A source that fails on the way counts as empty.
    """
    spark, failed = landed.pages.sparkSession, dict(landed.failed)

    def written(df: DataFrame, name: str, source: str) -> DataFrame:
        def run() -> DataFrame:
            path = os.path.join(out, f"{name}{suffix}")
            df.write.mode("overwrite").parquet(path)
            return sinks.read_snapshot(spark, path)
        return tried(run, spark.createDataFrame([], df.schema), source, failed)
    extracted = written(pages.extracted(landed.pages), "_page_records", "pages")
    envelopes = written(feed.parse_envelopes(landed.payloads), "_envelopes", "feed")
    return Landed(landed.pages, envelopes, landed.aliases, failed), extracted


def ingest(spark: SparkSession, landed: Landed, out: str, as_of: Column,
           season: int | None = None, upcoming: int = 10) -> DataFrame:
    """Parse, merge and write every output under ``out``.

    With ``season`` set, only that season's pages and payloads are read
    and only that season's partitions of the matches and season-xG tables
    are replaced; the snapshots are rewritten whole.  Returns the stored
    matches table.
    """
    if season is not None:
        landed = Landed(landed.pages.filter(F.col("season") == season),
                        landed.payloads.filter(F.col("season") == season), landed.aliases, landed.failed)
    landed, extracted = parsed_once(landed, out, "" if season is None else f"_{season}")
    records = extracted.where("record is not null")
    src = parsed_sources(landed, records)
    matches_path = os.path.join(out, "matches")
    # A refresh without page results leaves the stored season as it is.
    if season is None or not src["html"].isEmpty():
        matches = source_merge(src["html"], src["xg"]).select(
            *[F.col(c).cast(t) for c, t in _MATCH_TYPES.items()])
        sinks.write_seasons(matches, matches_path, order=("date", "home_team"))
    # Season totals read the written seasons back instead of merging again.
    stored = sinks.read_seasons(spark, matches_path)
    if season is not None:
        stored = stored.filter(F.col("season") == season)
    keyed = stored.withColumn("match_id", F.xxhash64("date", "home_team", "away_team"))
    sinks.write_seasons(summaries.season_xg_totals(keyed), os.path.join(out, "season_xg"))
    absences = current_absences(landed, season)
    sinks.write_snapshot(squad.availability_summary(absences), os.path.join(out, "availability"))
    sinks.write_snapshot(feed.standings_flatten(landed.payloads, landed.aliases, "feed"),
                         os.path.join(out, "standings"))
    sinks.write_snapshot(feed.upcoming_fixtures(src["fixtures"], as_of, upcoming),
                         os.path.join(out, "upcoming"))
    sinks.write_snapshot(all_rejects(landed, extracted), os.path.join(out, "rejects"))
    sinks.write_snapshot(unmapped_names(landed, src["records"]),
                         os.path.join(out, "unmapped_names"))
    return sinks.read_seasons(spark, matches_path).select(*MATCH_COLUMNS)
