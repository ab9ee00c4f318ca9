"""Feature jobs over a folder of tables: each takes (spark, root).

``root`` is a folder holding ``match_results.parquet`` and
``player_absences.parquet``.  Each job returns one published table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import schemas
from matchframe.functions import calendar
from matchframe.operators import elo, form, h2h, luck, reshape, squad, summaries
from matchframe.plans import features as plan
from matchframe.session import load_table, work_path
from matchframe.sources import matches as src
from matchframe.sources.files import read_numbered

MATCH_COLUMNS = [f.name for f in schemas.MATCH_RESULTS.fields]


def _path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def matches(spark: SparkSession, root: str) -> DataFrame:
    return src.scan_matches(spark, _path(root, "match_results")).select(*MATCH_COLUMNS)


def absences(spark: SparkSession, root: str) -> DataFrame:
    return src.scan_optional_table(spark, _path(root, "player_absences"), schemas.PLAYER_ABSENCES)


def _team_table(spark, root, step, columns) -> DataFrame:
    current = matches(spark, root)
    rows = form.by_team(reshape.team_rows(current), 2 * current.count())
    return step(rows).select("match_id", "team", *columns)


def scan_matches(spark: SparkSession, root: str) -> DataFrame:
    return matches(spark, root)


def scan_optional_table(spark: SparkSession, root: str) -> DataFrame:
    return absences(spark, root)


def team_match_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return reshape.team_rows(matches(spark, root))


def outcome_target(spark: SparkSession, root: str) -> DataFrame:
    return reshape.outcome_target(matches(spark, root)).select("match_id", "target")


def ema_points(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.form_features, ["ema_points_short", "ema_points_long"])


def ema_goals(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.form_features, ["ema_goals_scored", "ema_goals_conceded"])


def ema_xg_gapped(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.form_features, ["ema_xg", "ema_xga"])


def attacking_threat(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.form_features, ["rolling_attacking_threat"])


def streak_length(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.run_features, ["current_streak_length"])


def winning_streak(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.run_features, ["is_on_winning_streak"])


def unbeaten_run(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.run_features, ["unbeaten_run"])


def ema_xg_observed(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.observed_xg_features,
                       ["ema_xg_for", "defensive_ema_xga", "xg_differential"])


def xg_overperformance(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.observed_xg_features,
                       ["xg_overperformance", "defensive_overperformance"])


def congestion_7d(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.schedule_features, ["extreme_congestion"])


def congestion_14d(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.schedule_features, ["heavy_congestion_14d"])


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    return _team_table(spark, root, form.schedule_features, ["days_rest", "short_turnaround"])


def h2h_prior_meetings(spark: SparkSession, root: str) -> DataFrame:
    return h2h.prior_meetings(matches(spark, root))


def h2h_stats(spark: SparkSession, root: str) -> DataFrame:
    df = h2h.with_prior_meetings(matches(spark, root))
    return df.select("match_id", *[c.alias(n) for n, c in h2h.h2h_stats_columns().items()])


def h2h_recency(spark: SparkSession, root: str) -> DataFrame:
    df = h2h.with_prior_meetings(matches(spark, root))
    return df.select("match_id", h2h.h2h_recency_column().alias("h2h_days_since_last"))


def season_phase(spark: SparkSession, root: str) -> DataFrame:
    return matches(spark, root).select(
        "match_id", calendar.season_phase(F.col("date")).alias("season_phase"))


def festive_flag(spark: SparkSession, root: str) -> DataFrame:
    return matches(spark, root).select(
        "match_id", calendar.is_festive(F.col("date")).alias("is_festive_period"))


def midweek_flag(spark: SparkSession, root: str) -> DataFrame:
    flag = calendar.is_midweek(F.col("date"))
    return matches(spark, root).select(
        "match_id", flag.alias("home_is_midweek"), flag.alias("away_is_midweek"))


def form_differentials(spark: SparkSession, root: str) -> DataFrame:
    return plan.form_differentials(matches(spark, root))


def season_xg_totals(spark: SparkSession, root: str) -> DataFrame:
    return summaries.season_xg_totals(matches(spark, root))


def xg_coverage(spark: SparkSession, root: str) -> DataFrame:
    return summaries.xg_coverage(matches(spark, root))


def position_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = read_numbered(spark, _path(root, "player_absences"))
    return squad.position_weights(rows).select(
        "row_no", "team", "player_name", "position", "attack_weight", "defence_weight")


def availability_summary(spark: SparkSession, root: str) -> DataFrame:
    return squad.availability_summary(absences(spark, root))


def squad_impact(spark: SparkSession, root: str) -> DataFrame:
    return squad.squad_impact(absences(spark, root))


def squad_join(spark: SparkSession, root: str) -> DataFrame:
    a = absences(spark, root)
    df = squad.squad_join(matches(spark, root), squad.squad_impact(a), not a.isEmpty())
    return df.select("match_id", *squad.SQUAD_COLUMNS)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the matrix with its target distribution and dead-column
    report; return the written matrix."""
    out = work_path(spark, "feature_matrix", uuid.uuid4().hex)
    return plan.write_feature_matrix(spark, matches(spark, root), absences(spark, root), out)


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    """Pre-match features of every unplayed fixture: the scoring input.

    Each side carries the state after its latest played match; the
    head-to-head record covers the pair's played meetings before it.
    """
    fm = plan.feature_matrix(matches(spark, root), absences(spark, root), played_only=False)
    return fm.filter(F.col("target").isNull()).drop("target")


def xg_differentials(spark: SparkSession, root: str) -> DataFrame:
    return plan.form_differentials(matches(spark, root)).select(
        "match_id", "xg_diff_advantage", "defensive_vulnerability_diff", "overperformance_diff")


def congestion_differentials(spark: SparkSession, root: str) -> DataFrame:
    return plan.form_differentials(matches(spark, root)).select(
        "match_id", "congestion_disadvantage_diff", "heavy_congestion_diff")


def squad_differentials(spark: SparkSession, root: str) -> DataFrame:
    a = absences(spark, root)
    df = squad.squad_join(matches(spark, root), squad.squad_impact(a), not a.isEmpty())
    return df.select("match_id", "missing_xg_impact_diff", "missing_defense_impact_diff",
                     "squad_strength_ratio")


def side_feature_join(spark: SparkSession, root: str) -> DataFrame:
    """Every team feature put back on its match as home_ and away_ columns."""
    return plan.sides(plan.team_history(matches(spark, root)), plan.TEAM_FEATURES)


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide feature matrix that selection and training read."""
    return load_table(spark, root, "feature_rows")


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Both sides' Elo ratings just before every match."""
    return elo.elo_ratings(matches(spark, root))


def expected_points(spark: SparkSession, root: str) -> DataFrame:
    """Each team's points in a season beside those that its expected goals would have earned."""
    return luck.expected_points(matches(spark, root))
