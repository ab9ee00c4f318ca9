"""Model input preparation: imputation, scaling, class weights, alignment.

Statistics (medians, means, deviations, class counts) are computed in one
aggregation each and come back to the driver as a single row per call --
bounded by the number of feature columns, not by the data -- and are then
applied as literals in a narrow projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

INF, NEG_INF = float("inf"), float("-inf")
APPROX_ACCURACY = 10_000


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Feature columns as doubles (booleans become 0/1)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({
        c: (F.col(c).cast("int") if isinstance(types.get(c), BooleanType) else F.col(c)).cast("double")
        for c in columns
    })


def medians(df: DataFrame, columns: Sequence[str], approx: bool = False) -> dict[str, float | None]:
    """Median of non-null values per column (exact, or approximate)."""
    if not columns:
        return {}
    if not approx:
        return medians_by(df, columns, F.lit(0)).get(0, dict.fromkeys(columns))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, APPROX_ACCURACY).alias(c)
                   for c in columns]).first()
    return {c: row[c] for c in columns}


def medians_by(df: DataFrame, columns: Sequence[str], group: Column) -> dict[int, dict[str, float | None]]:
    """Exact medians per column within few groups, without a column's values in one task.

    A sketch gives two values close around each median and one aggregation
    their exact ranks.  Where both middle ranks fall on one of those values,
    that is the median; otherwise only the values between them are ranked.
    """
    df = df.select(group.alias("g"), *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    near = [0.5 - 2 / APPROX_ACCURACY, 0.5 + 2 / APPROX_ACCURACY]
    around = {r["g"]: r for r in df.groupBy("g").agg(*[
        F.percentile_approx(f"c{i}", near, APPROX_ACCURACY).alias(f"c{i}") for i in range(len(columns))]).collect()}

    def bound(i: int, side: int) -> Column:
        return per_group(F.col("g"), {g: r[f"c{i}"][side] if r[f"c{i}"] else None for g, r in around.items()})

    if not around:
        return {}
    ranks = df.groupBy("g").agg(*[agg for i in range(len(columns)) for agg in (
        F.count(f"c{i}").alias(f"n{i}"), F.count_if(F.col(f"c{i}") < bound(i, 0)).alias(f"below{i}"),
        F.count_if(F.col(f"c{i}") <= bound(i, 1)).alias(f"upto{i}"))]).collect()
    out: dict[int, dict[str, float | None]] = {r["g"]: dict.fromkeys(columns) for r in ranks}
    unsettled = []  # group, column, lowest and highest value to rank, ranks from there
    for r in ranks:
        for i, c in enumerate(columns):
            n, below = r[f"n{i}"], r[f"below{i}"]
            if not n:
                continue
            low, high = around[r["g"]][f"c{i}"]
            first, last = (n - 1) // 2 + 1, n // 2 + 1
            if not below < first <= last <= r[f"upto{i}"]:
                low, high, below = float("-inf"), float("nan"), 0  # NaN is the largest double
            if low == high:
                out[r["g"]][c] = low
            else:
                unsettled.append((r["g"], i, low, high, first - below, last - below))
    if not unsettled:
        return out
    inside = F.array(*[
        F.when((F.col("g") == g) & F.col(f"c{i}").between(low, high),
               F.struct(F.lit(i).alias("i"), F.col(f"c{i}").alias("x"), F.lit(first).alias("first"),
                        F.lit(last).alias("last")))
        for g, i, low, high, first, last in unsettled])
    counted = (df.select("g", F.explode(F.filter(inside, lambda v: v.isNotNull())).alias("v"))
               .groupBy("g", "v.i", "v.x", "v.first", "v.last").count())
    upto = F.sum("count").over(Window.partitionBy("g", "i").orderBy("x"))
    middle = (counted.withColumn("upto", upto)
              .where((F.col("upto") >= F.col("first")) & (F.col("upto") - F.col("count") < F.col("last")))
              .groupBy("g", "i").agg((F.min("x") * 0.5 + F.max("x") * 0.5).alias("median")))
    for r in middle.collect():
        out[r["g"]][columns[r["i"]]] = r["median"]
    return out


def per_group(group: Column, values: Mapping[int, float | None]) -> Column:
    """The value of each row's group as a literal; null for other groups."""
    expr = F.lit(None).cast("double")
    for g, v in values.items():
        expr = F.when(group == g, F.lit(None if v is None else float(v)).cast("double")).otherwise(expr)
    return expr


def fill_column(x: Column, value: Column) -> Column:
    """Null -> ``value``; then +/-inf -> 0; anything left -> 0."""
    filled = F.coalesce(x, value)
    finite = F.when(filled.isin(INF, NEG_INF), F.lit(0.0)).otherwise(filled)
    return F.coalesce(finite, F.lit(0.0))


def _fill(x: Column, value) -> Column:
    return fill_column(x, F.lit(None if value is None else float(value)).cast("double"))


def impute(df: DataFrame, columns: Sequence[str], fill: Mapping[str, float | None]) -> DataFrame:
    """Null -> fill value; then +/-inf -> 0; anything left -> 0."""
    df = as_doubles(df, columns)
    return df.withColumns({c: _fill(F.col(c), fill.get(c)) for c in columns})


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (deviation 0 becomes 1)."""
    if not columns:
        return {}
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
        dev = row[f"s{i}"]
        out[c] = (float(mean), float(dev) if dev else 1.0)
    return out


def scale(df: DataFrame, columns: Sequence[str], stats: Mapping[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({
        c: (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in columns
    })


def median_impute(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None,
                  approx: bool = False) -> DataFrame:
    """Impute with medians fitted on ``fit_on`` (default: all rows)."""
    med = medians(fit_on if fit_on is not None else df, columns, approx)
    return impute(df, columns, med)


def standardize(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """z-scores with statistics fitted on ``fit_on`` (default: all rows)."""
    stats = moments(fit_on if fit_on is not None else df, columns)
    return scale(df, columns, stats)


def class_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """``weight`` = n / (k * n_c) for each row's class c, as literals; null without a class."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    return df.withColumn("weight", per_group(F.col(label), {
        c: n / (len(counts) * n_c) for c, n_c in counts.items() if c is not None}))


def align(df: DataFrame, features: Sequence[str], stats: Mapping[str, tuple[float, float]],
          fill: Mapping[str, float | None] | None = None, out: str = "features") -> DataFrame:
    """Scoring inputs in training order: absent or null -> fill (0 by
    default, or the stored medians), infinities -> 0, then stored scaling.
    """
    present = set(df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    values = []
    for c in features:
        if c in present:
            x = F.col(c)
            if isinstance(types[c], BooleanType):
                x = x.cast("int")
            x = x.cast("double")
        else:
            x = F.lit(None).cast("double")
        value = (fill or {}).get(c, 0.0)
        x = _fill(x, 0.0 if value is None else value)
        mean, dev = stats.get(c, (0.0, 1.0))
        values.append((x - F.lit(mean)) / F.lit(dev))
    return df.withColumn(out, F.array(*values))


def _impute_sql(columns) -> str:
    def x(c):
        return f"CAST(CAST({c} AS INTEGER) AS DOUBLE)" if c in _BOOLEAN_ROWS else f"CAST({c} AS DOUBLE)"
    meds = ", ".join(f"median({x(c)}) AS m_{c}" for c in columns)
    fills = ",\n       ".join(
        f"coalesce(CASE WHEN isinf(coalesce({x(c)}, md.m_{c})) THEN 0.0 "
        f"ELSE coalesce({x(c)}, md.m_{c}) END, 0.0) AS {c}" for c in columns)
    return f"""
WITH md AS (SELECT {meds} FROM feature_rows)
SELECT match_id,
       {fills}
FROM feature_rows JOIN md ON TRUE
"""


_BOOLEAN_ROWS = ("home_extreme_congestion", "is_festive_period")


def _standardize_sql(columns) -> str:
    stats = ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in columns)
    z = ",\n       ".join(
        f"({c} - st.a_{c}) / CASE WHEN coalesce(st.s_{c}, 0) = 0 THEN 1.0 ELSE st.s_{c} END AS {c}"
        for c in columns)
    return f"""
WITH imp AS ({_impute_sql(columns)}),
st AS (SELECT {stats} FROM imp)
SELECT match_id,
       {z}
FROM imp JOIN st ON TRUE
"""


def _reference_sql():
    from matchframe.schemas import FEATURE_ROWS_TRAINING

    return _impute_sql(FEATURE_ROWS_TRAINING), _standardize_sql(FEATURE_ROWS_TRAINING)


# Reference SQL (DuckDB) over ``feature_rows``: exact medians of all rows,
# then population scaling of the imputed values.
MEDIAN_IMPUTE_SQL, STANDARDIZE_SQL = _reference_sql()


def _scoring_alignment_sql(columns) -> str:
    def x(c):
        return f"CAST(CAST({c} AS INTEGER) AS DOUBLE)" if c in _BOOLEAN_ROWS else f"CAST({c} AS DOUBLE)"
    stats = ", ".join(f"avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}" for c in columns)
    z = ", ".join(
        f"(coalesce(CASE WHEN isinf({x(c)}) THEN 0.0 ELSE {x(c)} END, 0.0) - st.a_{c}) / "
        f"CASE WHEN coalesce(st.s_{c}, 0) = 0 THEN 1.0 ELSE st.s_{c} END" for c in columns)
    return f"""
WITH imp AS ({_impute_sql(columns)}),
st AS (SELECT {stats} FROM imp)
SELECT f.match_id, [{z}] AS features
FROM feature_rows f JOIN st ON TRUE
"""


def _alignment_reference():
    from matchframe.schemas import FEATURE_ROWS_TRAINING

    return _scoring_alignment_sql(FEATURE_ROWS_TRAINING)


# Reference SQL (DuckDB): zero fill, then the scaling of the median-imputed rows.
SCORING_ALIGNMENT_SQL = _alignment_reference()
