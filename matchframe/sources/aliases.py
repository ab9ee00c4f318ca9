"""Team alias dimension and canonical team names.

The alias table has one row per canonical team with a map from source
(``site``, ``feed``, ``short``) to that source's spelling.  It is small --
bounded by the number of teams, not by matches -- so the lookups below are
left to AQE, which broadcasts them once it has measured their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outer white space as str.strip() sees it: Unicode white space, including
# no-break spaces, tabs and newlines.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove outer Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def team_alias_dim(aliases: DataFrame, source: str) -> DataFrame:
    """(alias, team) for one source: alias exactly as stored.

    Entries without that source or with an empty alias add nothing; when
    several entries give the same alias, the largest ``entry_no`` wins.
    """
    spelled = (aliases.select("entry_no", "team", F.col("aliases")[source].alias("alias"))
               .filter(F.col("alias").isNotNull() & (F.col("alias") != "")))
    return (spelled.groupBy("alias")
            .agg(F.max_by("team", "entry_no").alias("team")))


def lookup(aliases: DataFrame, source: str) -> DataFrame:
    """(key, team): stripped alias -> canonical team, later entries winning."""
    spelled = (aliases.select("entry_no", "team", strip(F.col("aliases")[source]).alias("key"))
               .filter(F.col("key").isNotNull() & (F.col("key") != "")))
    return spelled.groupBy("key").agg(F.max_by("team", "entry_no").alias("team"))


def normalize(df: DataFrame, columns: list[str], aliases: DataFrame, source: str) -> DataFrame:
    """Replace team spellings in ``columns`` by canonical names.

    A name is stripped and looked up case-sensitively; an unknown name
    passes through stripped.
    """
    table = lookup(aliases, source)
    for c in columns:
        key = f"__key_{c}"
        side = table.select(F.col("key").alias(key), F.col("team").alias(f"__team_{c}"))
        df = (df.withColumn(key, strip(F.col(c)))
              .join(side, key, "left")
              .withColumn(c, F.coalesce(F.col(f"__team_{c}"), F.col(key)))
              .drop(key, f"__team_{c}"))
    return df


def name_report(raw_names: DataFrame, aliases: DataFrame, source: str) -> DataFrame:
    """One row per distinct raw name: raw_name, team, mapped."""
    table = lookup(aliases, source)
    names = raw_names.select(F.col("raw_name")).filter(F.col("raw_name").isNotNull()).distinct()
    return (names.withColumn("key", strip(F.col("raw_name")))
            .join(table, "key", "left")
            .select("raw_name", F.coalesce(F.col("team"), F.col("key")).alias("team"),
                    F.col("team").isNotNull().alias("mapped")))


# Reference SQL (DuckDB) over ``team_aliases`` for the pages' spelling.
TEAM_ALIAS_DIM_SQL = """
SELECT alias, arg_max(team, entry_no) AS team
FROM (SELECT entry_no, team, aliases['site'] AS alias FROM team_aliases) a
WHERE alias IS NOT NULL AND alias <> ''
GROUP BY alias
"""
