"""Session helpers: time zone, table loading and checkpoint location."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


TASK_ROWS = 200_000


def use_utc(spark: SparkSession) -> None:
    """All kickoff and fetch times are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc_instant(moment: dt.datetime) -> Column:
    """A literal instant, whatever the machine's time zone; without a zone, ``moment`` is UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat(sep=" ") + " UTC").cast("timestamp")


def as_instants(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamps to session-zone (UTC) instants.

    Parquet written without a zone loads as TIMESTAMP_NTZ; the library works
    in TIMESTAMP so that ``unix_micros`` and instant arithmetic apply.
    """
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with timestamps as UTC instants."""
    use_utc(spark)
    return as_instants(spark.read.parquet(os.path.join(root, f"{name}.parquet")))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it.  The
    setting belongs to the cluster; this helper only reads it and registers
    it with the SparkContext.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for job-owned tables."""
    return os.path.join(checkpoint_root(spark), *parts)


def partition_by(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` together, in more partitions for more ``rows``.

    Sorts and windows that follow hold a partition's rows in memory, so a task
    gets about ``TASK_ROWS`` of them however large the table is.
    """
    parts = -(-(rows or 0) // TASK_ROWS)
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, *keys)
    return df.repartition(*keys)


def spread(df: DataFrame) -> DataFrame:
    """At least one partition per core for a CPU-heavy step.

    Only an input that scans into fewer partitions than the cluster has
    cores is repartitioned; a well-split input is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
