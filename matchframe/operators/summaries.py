"""Small whole-table summaries: season xG totals, xG coverage, outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.reshape import team_rows


def season_xg_totals(matches: DataFrame) -> DataFrame:
    """Per (season, team): played matches and total xG for and against.

    Every played match counts, with or without xG; an all-null sum is 0.
    Team rows aggregate partially before the shuffle on (season, team).
    """
    rows = team_rows(matches, carry=("season",))
    return (rows.filter("played")
            .groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("matches_played"),
                 F.bround(F.coalesce(F.sum("xg"), F.lit(0.0)), 2).alias("xg_total"),
                 F.bround(F.coalesce(F.sum("xga"), F.lit(0.0)), 2).alias("xga_total")))


def xg_coverage(matches: DataFrame) -> DataFrame:
    """One row: matches, matches with home xG, and whether any has it."""
    return (matches.agg(F.count(F.lit(1)).alias("n_matches"),
                        F.count("home_xg").alias("n_with_xg"))
            .withColumn("has_xg", F.col("n_with_xg") > 0))


def target_distribution(matrix: DataFrame) -> DataFrame:
    """Rows and percentage per outcome class (1 place)."""
    counts = matrix.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the unpartitioned window sees at most three rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pct", F.bround(100.0 * F.col("n") / total, 1))


# Reference SQL (DuckDB) over ``feature_rows``.
TARGET_DISTRIBUTION_SQL = """
SELECT target, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM feature_rows GROUP BY target
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT target, count(*) AS nc FROM feature_rows GROUP BY target),
t AS (SELECT sum(nc) AS n, count(*) AS k FROM c)
SELECT f.match_id, f.target, t.n / (t.k * c.nc) AS weight
FROM feature_rows f JOIN c ON c.target = f.target JOIN t ON TRUE
"""
