"""Writers: per-source season tables, whole snapshots, season refresh.

All writes are Parquet.  Season tables are partitioned by ``season`` and
refreshed with dynamic partition overwrite, so a refresh replaces only the
seasons present in the batch and is idempotent on rerun: rewriting a
season with the same rows gives the same table, and an interrupted write
is repaired by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import as_instants

# Columns of a stored match table that a season refresh replaces.
REFRESH_COLUMNS = ("match_id", "season", "date", "home_team", "away_team", "home_goals",
                   "away_goals", "home_xg", "away_xg")


def write_seasons(df: DataFrame, path: str, order: tuple[str, ...] = ()) -> None:
    """Replace the seasons present in ``df`` under ``path``; keep the rest.

    With ``order``, each season's rows are in that order across its files.
    """
    if order:
        df = df.repartitionByRange("season", *order).sortWithinPartitions("season", *order)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("season")
     .parquet(path))


def read_seasons(spark: SparkSession, path: str) -> DataFrame:
    return as_instants(spark.read.parquet(path)).withColumn("season", F.col("season").cast("int"))


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a whole output table with the latest snapshot."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
    return as_instants(reader.load(path))


def raw_season_sink(sources: dict[str, DataFrame], root: str) -> None:
    """Write each parsed source to ``root/<source>``, partitioned by season, in place of what is there."""
    for name, df in sources.items():
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("season")
         .parquet(os.path.join(root, name)))


def read_raw_sources(spark: SparkSession, root: str, names) -> DataFrame:
    """Union of the stored sources with a ``source`` column."""
    out = None
    for name in names:
        df = read_seasons(spark, os.path.join(root, name)).withColumn("source", F.lit(name))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def season_refresh(spark: SparkSession, fresh: DataFrame, path: str) -> DataFrame:
    """Replace the seasons of ``fresh`` in the table at ``path``.

    Seasons absent from ``fresh`` stay exactly as stored; an empty batch
    changes nothing.
    """
    write_seasons(fresh, path)
    return read_seasons(spark, path)


def _season_refresh_sql() -> str:
    from matchframe.operators.reshape import CURRENT_MATCHES_SQL

    cols = ", ".join(REFRESH_COLUMNS)
    return f"SELECT {cols} FROM ({CURRENT_MATCHES_SQL}) m"


# Reference SQL (DuckDB): refreshing the latest season from the current
# deliveries leaves the stored table equal to the current deliveries.
SEASON_REFRESH_SQL = _season_refresh_sql()
