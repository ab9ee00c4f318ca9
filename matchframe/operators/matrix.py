"""Hygiene of a wide feature matrix: leakage, dead columns, model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from matchframe.schemas import IDENTIFIERS

# A match's own outcome columns, per side; they must never be features.
OWN_OUTCOME = ("goals_scored", "goals_conceded", "points", "xg_hf", "xga", "xg_af",
               "match_idx", "result")
LEAKED = tuple(f"{side}_{c}" for side in ("home", "away") for c in OWN_OUTCOME)

# Columns that describe a match rather than measure it.
MATRIX_IDENTIFIERS = ("match_id", "league", "season", "date", "home_team", "away_team", "matchweek")

# Bookkeeping columns never offered to feature selection.
NOT_SELECTABLE = ("match_idx", "is_home", "result", "merge_date")


def leakage_drop(df: DataFrame) -> DataFrame:
    """Drop repeated column names (after the first) and own-outcome columns."""
    names = df.columns
    keep, seen = [], set()
    for i, n in enumerate(names):
        if n in seen or n in LEAKED:
            seen.add(n)
            continue
        seen.add(n)
        keep.append(i)
    temp = [f"__c{i}" for i in range(len(names))]
    return df.toDF(*temp).select(*[F.col(temp[i]).alias(names[i]) for i in keep])


def dead_columns(df: DataFrame, identifiers=MATRIX_IDENTIFIERS, target: str = "target") -> DataFrame:
    """One row per column: ``dropped`` when all-null, or a feature with at
    most one distinct non-null value (NaN and infinities count as values).

    One aggregation computes count, min and max of every column; a
    constant column has min equal to max.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"n{i}"), F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        empty = F.col(f"n{i}") == 0
        if c in identifiers or c == target:
            dropped = empty
        else:
            dropped = empty | F.coalesce(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(True))
        rows.append(F.struct(F.lit(c).alias("column"), dropped.alias("dropped")))
    return stats.select(F.inline(F.array(*rows)))


def prune_dead_columns(df: DataFrame, report: DataFrame) -> DataFrame:
    """The matrix without the columns the report marks as dropped.

    The report has one row per column, so collecting it is bounded by the
    schema, not by the data.
    """
    dropped = [r["column"] for r in report.filter("dropped").select("column").collect()]
    return df.drop(*dropped)


def _is_numeric(dt) -> bool:
    return isinstance(dt, (NumericType, BooleanType))


def numeric_features(df: DataFrame, extra_identifiers=("match_id", "league", "target")) -> DataFrame:
    """Model input columns under the selection rule and the training rule.

    Selection also accepts strings whose non-null values all parse as
    numbers; that needs one aggregation over the string columns only.
    """
    ids = set(IDENTIFIERS) | set(extra_identifiers)
    fields = [f for f in df.schema.fields if f.name not in ids]
    training = [f.name for f in fields if _is_numeric(f.dataType)]
    selectable = [f for f in fields if f.name not in NOT_SELECTABLE]
    strings = [f.name for f in selectable if isinstance(f.dataType, StringType)]
    parses = {}
    if strings:
        row = df.agg(*[
            F.bool_and(F.col(s).isNull() | F.col(s).try_cast("double").isNotNull()).alias(s)
            for s in strings]).first()
        parses = {s: bool(row[s]) if row[s] is not None else True for s in strings}
    selection = [f.name for f in selectable
                 if _is_numeric(f.dataType) or parses.get(f.name, False)]
    spark = df.sparkSession
    rows = [("selection", c) for c in selection] + [("training", c) for c in training]
    return spark.createDataFrame(rows, "rule string, column string")


def training_columns(df: DataFrame, extra_identifiers=("match_id", "league", "target")) -> list[str]:
    ids = set(IDENTIFIERS) | set(extra_identifiers)
    return [f.name for f in df.schema.fields if f.name not in ids and _is_numeric(f.dataType)]


def selection_columns(df: DataFrame) -> list[str]:
    rows = numeric_features(df).filter(F.col("rule") == "selection").collect()
    return [r["column"] for r in rows]


# Reference SQL (DuckDB): the stored matrix carries no repeated or
# own-outcome columns, so every row and column stays.
LEAKAGE_DROP_SQL = "SELECT * FROM feature_rows"


def _dead_columns_sql() -> str:
    from matchframe.schemas import FEATURE_ROWS_TRAINING

    columns = list(MATRIX_IDENTIFIERS) + ["target"] + list(FEATURE_ROWS_TRAINING) + ["season_phase"]
    parts = []
    for c in columns:
        if c in MATRIX_IDENTIFIERS or c == "target":
            rule = f"count({c}) = 0"
        else:
            rule = f"count({c}) = 0 OR coalesce(min({c}) = max({c}), TRUE)"
        parts.append(f"SELECT '{c}' AS \"column\", {rule} AS dropped FROM feature_rows")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) over the declared columns of ``feature_rows``.
DEAD_COLUMN_PRUNE_SQL = _dead_columns_sql()
