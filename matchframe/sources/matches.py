"""Readers for the match table and optional side tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe import schemas
from matchframe.session import as_instants, use_utc


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """NaN sorts above every number in Spark; treat it as missing."""
    return df.withColumns({
        c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns if c in df.columns
    })


def check_required(df: DataFrame, required=schemas.REQUIRED_MATCH_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"match table lacks required columns: {missing}")


def current_matches(df: DataFrame) -> DataFrame:
    """One row per match_id: the delivery with the latest ``loaded_at``.

    ``max_by`` aggregates partially on the map side, so repeated deliveries
    collapse before the shuffle on ``match_id``.
    """
    check_required(df)
    cols = [c for c in df.columns if c != "match_id"]
    latest = (df.groupBy("match_id")
              .agg(F.max_by(F.struct(*cols), F.col("loaded_at")).alias("m"))
              .select("match_id", "m.*"))
    return nan_to_null(latest, ["home_xg", "away_xg"])


def scan_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the match table (Parquet), check it and keep current rows."""
    use_utc(spark)
    raw = as_instants(spark.read.parquet(path))
    check_required(raw)
    return current_matches(raw)


def scan_optional_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet side table; a path that does not exist gives no rows.

    Only a missing path is forgiven; any other read error propagates.
    """
    use_utc(spark)
    try:
        df = as_instants(spark.read.parquet(path))
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or \
                "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# Reference SQL (DuckDB): the side table as declared, every row kept.
SCAN_OPTIONAL_TABLE_SQL = """
SELECT team, player_name, player_id, injury_type, reason, position, league, season, fetch_timestamp
FROM player_absences
"""
