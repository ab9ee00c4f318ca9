"""Points earned against the points that expected goals would have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CERTAIN = 40.0  # deviations between two means beyond which the higher one always wins


def _chances(home: Column, away: Column) -> Column:
    """(home win, draw) for independent Poisson counts with these means.

    The sum runs over every count up to 12 deviations and 30 goals above the
    higher mean; what lies beyond is less than a double can hold beside 1.
    """
    def share(mean: Column, count: Column, log_factorial: Column) -> Column:
        return F.when(mean == 0, F.when(count == 0, 1.0).otherwise(0.0)).otherwise(
            F.exp(count * F.log(mean) - mean - log_factorial))

    def step(sums: Column, count: Column) -> Column:
        log_factorial = sums["log_factorial"] + F.log(F.greatest(count, F.lit(1)))
        h, a = share(home, count, log_factorial), share(away, count, log_factorial)
        return F.struct(log_factorial.alias("log_factorial"), (sums["below"] + a).alias("below"),
                        (sums["win"] + h * sums["below"]).alias("win"), (sums["draw"] + h * a).alias("draw"))

    most = F.greatest(home, away)
    start = F.struct(*[F.lit(0.0).alias(x) for x in ("log_factorial", "below", "win", "draw")])
    summed = F.aggregate(F.sequence(F.lit(0), F.ceil(most + 12 * F.sqrt(most) + 30).cast("int")), start, step,
                         lambda sums: F.struct(sums["win"].alias("win"), sums["draw"].alias("draw")))
    clear = F.abs(home - away) > CERTAIN * F.sqrt(home + away) + CERTAIN
    return F.when(clear, F.struct((home > away).cast("double").alias("win"), F.lit(0.0).alias("draw"))).otherwise(summed)


def expected_points(matches: DataFrame) -> DataFrame:
    """Per league, season and team: matches, points, expected points and their difference.

    Only matches with both goals and two finite expected-goal values of at
    least 0 count.  Goals are taken as independent Poisson counts.
    """
    hx, ax, hg, ag = (F.col(c) for c in ("home_xg", "away_xg", "home_goals", "away_goals"))
    usable = hg.isNotNull() & ag.isNotNull()
    for xg in (hx, ax):
        usable = usable & (xg >= 0) & (xg < float("inf"))  # NaN sorts above infinity
    rows = matches.where(usable).withColumn("chance", _chances(hx, ax))
    win, draw = F.col("chance.win"), F.col("chance.draw")

    def side(team: str, own: Column, other: Column, chance: Column) -> Column:
        points = F.when(own > other, 3).when(own == other, 1).otherwise(0)
        return F.struct(F.col(team).alias("team"), points.alias("points"), (3 * chance + draw).alias("expected"))
    sides = rows.select("league", "season", F.inline(F.array(
        side("home_team", hg, ag, win), side("away_team", ag, hg, F.greatest(1 - win - draw, F.lit(0.0))))))
    return (sides.groupBy("league", "season", "team")
            .agg(F.count("*").alias("matches"), F.sum("points").alias("points"), F.sum("expected").alias("expected_points"))
            .withColumn("luck", F.col("points") - F.col("expected_points")))


# Reference SQL (DuckDB): a double sum over all scores of up to 99 goals a side.
EXPECTED_POINTS_SQL = """
WITH current AS (
  SELECT * FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC) = 1),
usable AS (
  SELECT * FROM current WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
    AND isfinite(home_xg) AND isfinite(away_xg) AND home_xg >= 0 AND away_xg >= 0),
means AS (SELECT DISTINCT home_xg AS mean FROM usable UNION SELECT DISTINCT away_xg FROM usable),
shares AS (
  SELECT mean, k, CASE WHEN mean = 0 THEN (k = 0)::INT ELSE exp(k * ln(mean) - mean - lgamma(k + 1)) END AS p
  FROM means, range(100) r(k)),
totals AS (SELECT *, sum(p) OVER (PARTITION BY mean ORDER BY k) - p AS below FROM shares),
pairs AS (SELECT DISTINCT home_xg, away_xg FROM usable),
chances AS (
  SELECT home_xg, away_xg, sum(h.p * a.below) AS home, sum(a.p * h.below) AS away, sum(h.p * a.p) AS draw
  FROM pairs JOIN totals h ON h.mean = home_xg JOIN totals a ON a.mean = away_xg AND a.k = h.k GROUP BY ALL),
sides AS (
  SELECT league, season, home_team AS team, 3 * home + draw AS expected,
    CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS points
  FROM usable JOIN chances USING (home_xg, away_xg)
  UNION ALL
  SELECT league, season, away_team, 3 * away + draw,
    CASE WHEN away_goals > home_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END
  FROM usable JOIN chances USING (home_xg, away_xg))
SELECT league, season, team, count(*) AS matches, sum(points)::BIGINT AS points, sum(expected) AS expected_points,
  sum(points) - sum(expected) AS luck
FROM sides GROUP BY ALL
"""
