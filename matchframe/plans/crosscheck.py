"""Checks across sources: scores that disagree or are missing, and names that no alias explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.plans.ingest import Landed
from matchframe.sources import aliases as alias_ops
from matchframe.sources import feed, pages

FINISHED = ("FT", "AET", "PEN")
SOURCES = ("table", "pages", "feed")
LIKE = 0.7  # least similarity of a name and a team
MARKS = 4


def latest_pages(landed: DataFrame) -> DataFrame:
    """The latest fetched page of each league and season; the larger id of equals."""
    newest = landed.groupBy("league", "season").agg(F.max(F.struct("fetched_at", "page_id")).alias("p"))
    return landed.join(newest.select(F.col("p.page_id").alias("page_id")), "page_id", "left_semi")


def score_crosscheck(matches: DataFrame, landed: Landed) -> DataFrame:
    """One row per day and pairing in any source: where it was found, its scores, and whether they conflict."""
    goals = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    feed_rows = feed.latest_per(feed.fixtures_flatten(landed.payloads, landed.aliases, "feed"), "fixture_id")
    found = {
        "table": matches.where(goals),
        "pages": pages.html_results(pages.html_fixture_rows(latest_pages(landed.pages)), landed.aliases, "site"),
        "feed": feed_rows.where(F.col("status").isin(*FINISHED)),
    }
    rows = None
    for source, df in found.items():
        part = df.where("date is not null").select(
            F.to_date("date").alias("day"), "home_team", "away_team", F.lit(source).alias("source"),
            F.when(goals, F.concat_ws("-", F.col("home_goals").cast("string"), F.col("away_goals").cast("string"))).alias("score"))
        rows = part if rows is None else rows.unionByName(part)
    return (rows.groupBy("day", "home_team", "away_team")
            .agg(*[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in SOURCES],
                 F.array_sort(F.collect_set("score")).alias("scores"))
            .withColumn("conflict", F.size("scores") > 1))


def unknown_names(landed: Landed) -> DataFrame:
    """(source, name): distinct stripped names that neither the alias table nor the list of teams has."""
    records = pages.header_resolve(pages.html_fixture_rows(landed.pages))
    fixtures = feed.elements(landed.payloads, "fixtures", feed.FIXTURE)
    names = {"site": records.select(F.explode(F.array("home", "away")).alias("name")),
             "feed": fixtures.select(F.explode(F.array("e.teams.home.name", "e.teams.away.name")).alias("name"))}
    out = None
    for source, df in names.items():
        stripped = df.select(alias_ops.strip(F.col("name")).alias("name")).where("name != ''").distinct()
        known = alias_ops.lookup(landed.aliases, source).select(F.col("key").alias("name"))
        left = stripped.join(known.union(landed.aliases.select("team")), "name", "left_anti") \
            .select(F.lit(source).alias("source"), "name")
        out = left if out is None else out.unionByName(left)
    return out


def _plain(name: Column) -> Column:
    """Lower case with single spaces between words."""
    return F.lower(F.regexp_replace(alias_ops.strip(name), r"(?U)\s+", " "))


def _pairs_of_letters(text: Column) -> Column:
    padded = F.concat(F.lit("\u0001"), text, F.lit("\u0002"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(text) + 1), lambda i: F.substr(padded, i, F.lit(2))))


def _marked(texts: DataFrame, text: str) -> DataFrame:
    """Add the text's length and ``MARKS`` numbers whose bits stand for its letter pairs."""
    bits = F.transform(_pairs_of_letters(F.col(text)), lambda pair: F.pmod(F.hash(pair), F.lit(64 * MARKS)))

    def mark(i: int) -> Column:
        own = F.transform(F.filter(bits, lambda b: F.floor(b / 64) == i), lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), b % 64))
        return F.aggregate(own, F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y))
    return texts.withColumns({f"{text}_size": F.char_length(text)} | {f"{text}_{i}": mark(i) for i in range(MARKS)})


def _similar(names: DataFrame, teams: DataFrame) -> DataFrame:
    """(text, words, other, similarity) of every similar name and team text with equal ``words``.

    One edit takes away at most two letter pairs of either text and adds at
    most two, so counting the bits that differ rules out most pairs before
    the edits are counted.  Names are dealt into blocks, each compared with
    all teams.
    """
    blocks = 8 * names.sparkSession.sparkContext.defaultParallelism
    a = _marked(names, "text").withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int"))
    b = _marked(teams, "other").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    longer = F.greatest("text_size", "other_size")
    edits = F.floor((1 - LIKE) * longer + 1e-9).cast("int")

    def missing(x: str, y: str) -> Column:
        return sum((F.bit_count(F.col(f"{x}_{i}").bitwiseAND(F.bitwise_not(f"{y}_{i}"))) for i in range(1, MARKS)),
                   F.bit_count(F.col(f"{x}_0").bitwiseAND(F.bitwise_not(f"{y}_0"))))
    near = (F.abs(F.col("text_size") - F.col("other_size")) <= edits) & \
        (missing("text", "other") <= 2 * edits) & (missing("other", "text") <= 2 * edits)
    distance = F.call_function("levenshtein", F.col("text"), F.col("other"), edits)  # -1 for more edits
    return (a.repartition(blocks, "words", "block").join(b.repartition(blocks, "words", "block"), ["words", "block"])
            .where(near & (distance >= 0)).select("text", "words", "other", (1 - distance / longer).alias("similarity")))


def team_name_candidates(landed: Landed) -> DataFrame:
    """(source, name, teams, similarity): the most similar canonical teams of every unknown name.

    A team is cut to as many words as the name has.
    """
    names = unknown_names(landed).withColumn("text", _plain(F.col("name"))) \
        .withColumn("words", F.size(F.split("text", " "))).cache()
    counts = [r["words"] for r in names.select("words").distinct().collect()]
    teams = (landed.aliases.select("team").distinct().withColumn("words", F.explode(F.array(*map(F.lit, counts or [1]))))
             .withColumn("other", F.array_join(F.slice(F.split(_plain(F.col("team")), " "), F.lit(1), F.col("words")), " ")))
    similar = _similar(names.select("text", "words").distinct(), teams.select("other", "words").distinct())
    best = F.max("similarity").over(Window.partitionBy("text", "words"))
    found = (similar.withColumn("best", best).where(F.col("similarity") == F.col("best"))
             .join(teams, ["other", "words"])
             .groupBy("text", "words").agg(F.array_sort(F.collect_set("team")).alias("teams"), F.max("similarity").alias("similarity")))
    return names.join(found, ["text", "words"], "left").select(
        "source", "name", F.coalesce("teams", F.array().cast("array<string>")).alias("teams"), "similarity")
