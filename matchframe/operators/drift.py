"""How far features and outcomes have moved from earlier seasons."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.session import work_path


def feature_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature and season, but for the first: null shares, and the distance from all earlier seasons.

    The distance is the largest gap between the two cumulative distributions
    (Kolmogorov-Smirnov); NaN counts as null.  Equal values are counted first.
    The counts are then sorted by range over all tasks and added up within each
    range, on top of the totals of the ranges before it, so no task holds a
    whole feature.
    """
    spark = rows.sparkSession
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect())
    if len(seasons) < 2:
        return spark.createDataFrame([], "feature string, season int, n bigint, null_share double, "
                                         "past_null_share double, distance double")
    per = [f"s{i}" for i in range(len(seasons))]
    values = rows.select("season", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in features])))
    counts = values.groupBy("feature", "value").agg(
        *[F.count(F.when(F.col("season") == s, 1)).alias(c) for c, s in zip(per, seasons)])
    path = work_path(spark, "feature_drift", uuid.uuid4().hex)
    (counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id())
     .write.parquet(path))
    counts = spark.read.parquet(path)

    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"{c}_known") for c in per],
        *[F.sum(c).alias(f"{c}_all") for c in per])
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.where(known).groupBy("feature", "range").agg(*[F.sum(c).alias(c) for c in per]).select(
        "feature", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in per])
    # The totals have one row per feature, so every task can hold them.
    within = Window.partitionBy("feature", "range").orderBy("value")
    reached = counts.where(known).join(ranges, ["feature", "range"]).join(F.broadcast(totals), "feature").select(
        "feature", *[(F.sum(c).over(within) + F.col(f"{c}_before")).alias(c) for c in per], *[f"{c}_known" for c in per])

    def total(columns: Sequence[str]):
        return sum((F.col(c) for c in columns[1:]), F.col(columns[0]))

    later = range(1, len(seasons))
    gaps = reached.groupBy("feature").agg(*[
        F.max(F.abs(F.try_divide(F.col(per[i]), F.col(f"{per[i]}_known"))
                    - F.try_divide(total(per[:i]), total([f"{c}_known" for c in per[:i]])))).alias(f"gap{i}") for i in later])

    def null_share(columns: Sequence[str]):
        every = total([f"{c}_all" for c in columns])
        return (every - total([f"{c}_known" for c in columns])) / every
    return totals.join(gaps, "feature", "left").select("feature", F.inline(F.array(*[F.struct(
        F.lit(seasons[i]).cast("int").alias("season"), F.col(f"{per[i]}_all").alias("n"),
        null_share([per[i]]).alias("null_share"), null_share(per[:i]).alias("past_null_share"),
        F.col(f"gap{i}").alias("distance")) for i in later])))
