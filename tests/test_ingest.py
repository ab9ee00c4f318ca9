"""Landed pages and payloads parse back to the matches they were rendered from."""

from pyspark.sql import functions as F

from matchframe.jobs import features, ingestion


def test_merged_pages_round_trip_to_match_table(spark, sf001):
    merged = ingestion.source_merge(spark, sf001).withColumn("day", F.to_date("date"))
    truth = (features.matches(spark, sf001)
             .select(F.to_date("date").alias("day"), "home_team", "away_team",
                     F.col("home_goals").alias("true_home"), F.col("away_goals").alias("true_away"),
                     F.col("home_xg").alias("true_xg")))
    # Spellings missing from the alias file stay unmapped (and are reported);
    # the round trip is checked on rows whose names are known teams.
    known = truth.select(F.col("home_team").alias("t")).union(truth.select("away_team")).distinct()
    merged = (merged.join(known.withColumnRenamed("t", "home_team"), "home_team", "left_semi")
              .join(known.withColumnRenamed("t", "away_team"), "away_team", "left_semi"))
    joined = merged.join(truth, ["day", "home_team", "away_team"], "left")
    stats = joined.agg(
        F.count("*").alias("n"),
        F.count("true_home").alias("found"),
        F.count_if(F.col("home_goals").isNotNull()).alias("scored"),
        F.count_if((F.col("home_goals") == F.col("true_home"))
                   & (F.col("away_goals") == F.col("true_away"))).alias("same_score"),
        F.count_if(F.col("home_xg").isNotNull() & F.col("true_xg").isNotNull()).alias("with_xg"),
        F.count_if(F.abs(F.col("home_xg") - F.col("true_xg")) < 1e-9).alias("same_xg"),
    ).first()
    assert stats["n"] > 1000
    assert stats["found"] >= 0.99 * stats["n"]
    assert stats["same_score"] >= 0.97 * stats["scored"]
    # Where the feed gives an xG value, it is the match table's value.
    assert stats["with_xg"] > 0 and stats["same_xg"] >= 0.97 * stats["with_xg"]


def test_feed_fixtures_round_trip(spark, sf001):
    fx = ingestion.xg_fixtures_flatten(spark, sf001)
    truth = features.matches(spark, sf001).filter(F.col("feed_fixture_id").isNotNull())
    joined = fx.join(truth, fx["understat_match_id"] == truth["feed_fixture_id"])
    stats = joined.agg(
        F.count("*").alias("n"),
        F.count_if((fx["home_team"] == truth["home_team"]) & (fx["away_team"] == truth["away_team"])).alias("teams"),
        F.count_if(fx["home_xg"] == truth["home_xg"]).alias("xg"),
        F.count_if(fx["home_xg"].isNotNull() & truth["home_xg"].isNotNull()).alias("both_xg"),
    ).first()
    assert stats["n"] > 100
    assert stats["teams"] >= 0.97 * stats["n"]
    # Fixtures without a statistics payload have no feed xG; the rest agree.
    assert stats["both_xg"] > 100 and stats["xg"] >= 0.97 * stats["both_xg"]
