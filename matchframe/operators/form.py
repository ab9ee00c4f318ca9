"""Per-team history features over team rows, from earlier matches only.

All features are computed in one pass over the team-row table after a
single hash shuffle on ``team``.  Every window below partitions by ``team``
(alone or with a block of its rows), so that one exchange satisfies them all.
Each sort holds all rows of a task, so windows of the same order follow each
other.  History runs across seasons.

Populations:
  * played rows feed the form averages, streaks and runs;
  * played rows with any xG (``observed``) feed the observed-xG averages;
  * every row (played or not) feeds the schedule features.
Each state is computed *through* a population row and then carried to the
next row of the team, so unplayed fixtures receive the
state after the latest played match, and no row sees its own outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.ema import add_emas_before, carry_before
from matchframe.session import partition_by

ORDER = ("date", "match_id")

SHORT_SPAN = 5
LONG_SPAN = 10

FORM_COLUMNS = (
    "ema_points_short", "ema_points_long", "ema_goals_scored",
    "ema_goals_conceded", "ema_xg", "ema_xga", "rolling_attacking_threat",
)
RUN_COLUMNS = ("current_streak_length", "is_on_winning_streak", "unbeaten_run")
OBSERVED_XG_COLUMNS = (
    "ema_xg_for", "defensive_ema_xga", "xg_differential",
    "xg_overperformance", "defensive_overperformance",
)
SCHEDULE_COLUMNS = (
    "extreme_congestion", "heavy_congestion_14d", "days_rest", "short_turnaround",
)


def by_team(rows: DataFrame, n: int | None = None) -> DataFrame:
    """Hash-partition team rows once, ``n`` rows in all; every later window reuses it."""
    return partition_by(rows, ["team"], n)


def form_features(rows: DataFrame, short_span: float = SHORT_SPAN,
                  long_span: float = LONG_SPAN) -> DataFrame:
    """Add the exponential form averages of ``FORM_COLUMNS``.

    Averages run over the team's played rows; ``ema_xg``/``ema_xga`` treat a
    played match without xG as a gap that still ages the history.
    """
    played = F.col("played")
    gs = F.col("goals_scored")
    rows = rows.withColumns({
        "__pts": F.when(played, F.col("points")),
        "__gs": F.when(played, gs),
        "__gc": F.when(played, F.col("goals_conceded")),
        "__xg": F.when(played, F.col("xg")),
        "__xga": F.when(played, F.col("xga")),
        "__thr": F.when(played, 0.4 * gs + 0.6 * F.coalesce(F.col("xg"), gs)),
    })
    rows = add_emas_before(rows, {
        "ema_points_short": ("__pts", short_span),
        "ema_points_long": ("__pts", long_span),
        "ema_goals_scored": ("__gs", short_span),
        "ema_goals_conceded": ("__gc", short_span),
        "ema_xg": ("__xg", short_span),
        "ema_xga": ("__xga", short_span),
        "rolling_attacking_threat": ("__thr", short_span),
    }, ["team"], ORDER, played)
    return rows.drop("__pts", "__gs", "__gc", "__xg", "__xga", "__thr")


def run_features(rows: DataFrame) -> DataFrame:
    """Streak of equal results, winning streak and unbeaten run before each row.

    Gaps and islands over the played population: a run starts where the
    result changes; the state after each played match is carried forward.
    """
    running = Window.partitionBy("team").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    played, res = F.col("played"), F.col("result")
    rows = rows.withColumn("__rn", F.when(played, F.count_if(played).over(running)))
    prev = carry_before("result", ["team"], ORDER)
    rows = rows.withColumn("__chg", F.when(played, prev.isNull() | (prev != res)))
    rows = rows.withColumns({
        "__start": F.max(F.when(F.col("__chg"), F.col("__rn"))).over(running),
        "__loss": F.max(F.when(res == "L", F.col("__rn"))).over(running),
    })
    run = F.col("__rn") - F.col("__start") + 1
    rows = rows.withColumns({
        "__run": F.when(played, run),
        "__win": F.when(played, F.when(res == "W", run).otherwise(0)),
        "__unb": F.when(played, F.col("__rn") - F.coalesce(F.col("__loss"), F.lit(0))),
    })
    rows = rows.withColumns({
        "current_streak_length": F.coalesce(carry_before("__run", ["team"], ORDER), F.lit(0)).cast("int"),
        "is_on_winning_streak": F.coalesce(carry_before("__win", ["team"], ORDER), F.lit(0)).cast("int"),
        "unbeaten_run": F.coalesce(carry_before("__unb", ["team"], ORDER), F.lit(0)).cast("int"),
    })
    return rows.drop("__rn", "__chg", "__start", "__loss", "__run", "__win", "__unb")


def observed_xg_features(rows: DataFrame, span: float = SHORT_SPAN) -> DataFrame:
    """Averages over only the played matches that carry xG, shown on them.

    Rows without xG neither add nor age; other rows get nulls.
    """
    obs = F.col("played") & F.col("has_xg")
    rows = rows.withColumn("__obs", obs)
    rows = rows.withColumns({
        "__oxg": F.when(obs, F.col("xg")), "__oxga": F.when(obs, F.col("xga")),
        "__ogs": F.when(obs, F.col("goals_scored")),
        "__ogc": F.when(obs, F.col("goals_conceded")),
    })
    names = ("oxg", "oxga", "ogs", "ogc")
    rows = add_emas_before(rows, {f"__s_{n}": (f"__{n}", span) for n in names}, ["team"], ORDER, F.col("__obs"))
    rows = rows.withColumns({f"__c_{n}": F.when(F.col("__obs"), F.col(f"__s_{n}")) for n in names})
    rows = rows.withColumns({
        "ema_xg_for": F.col("__c_oxg"),
        "defensive_ema_xga": F.col("__c_oxga"),
    })
    rows = rows.withColumns({
        "xg_differential": F.col("ema_xg_for") - F.col("defensive_ema_xga"),
        "xg_overperformance": F.col("__c_ogs") - F.col("ema_xg_for"),
        "defensive_overperformance": F.col("defensive_ema_xga") - F.col("__c_ogc"),
    })
    tmp = [c for c in rows.columns if c.startswith("__")]
    return rows.drop(*tmp)


def schedule_features(rows: DataFrame, short_days: int = 7, short_min: int = 3,
                      long_days: int = 14, long_min: int = 5,
                      turnaround_hours: float = 72.0) -> DataFrame:
    """Congestion counts and rest days over all of a team's rows.

    A match counts towards congestion when it lies in [t - days, t): the
    range frame over the kickoff time ends one microsecond before t.
    """
    def congested(days: int):
        return F.expr(
            "count(1) OVER (PARTITION BY team ORDER BY date RANGE BETWEEN "
            f"INTERVAL '{int(days)} 00:00:00' DAY TO SECOND PRECEDING AND "
            "INTERVAL '0 00:00:00.000001' DAY TO SECOND PRECEDING)")

    w = Window.partitionBy("team").orderBy(*ORDER)
    gap_us = F.unix_micros(F.col("date")) - F.unix_micros(F.lag("date").over(w))
    rows = rows.withColumn("__gap", gap_us)
    rows = rows.withColumns({
        "extreme_congestion": congested(short_days) >= short_min,
        "heavy_congestion_14d": congested(long_days) >= long_min,
        "days_rest": F.col("__gap") / 86_400_000_000.0,
        "short_turnaround": F.coalesce(
            F.col("__gap") < F.lit(int(turnaround_hours * 3_600_000_000)), F.lit(False)),
    })
    return rows.drop("__gap")


def team_features(rows: DataFrame, n: int | None = None) -> DataFrame:
    """All per-team history features on the team-row table of ``n`` rows."""
    rows = by_team(rows, n)
    rows = schedule_features(rows)
    rows = run_features(rows)
    rows = form_features(rows)
    return observed_xg_features(rows)
