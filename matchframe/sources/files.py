"""File-position numbering of Parquet rows without a driver round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.session import as_instants, use_utc


def read_numbered(spark: SparkSession, path: str, name: str = "row_no") -> DataFrame:
    """Read Parquet at ``path`` adding a 0-based position across its files.

    Each row keeps its in-file index from the file metadata; a per-file
    offset comes from a window over the (small) table of file row counts,
    one row per file, so no row passes through the driver.
    """
    use_utc(spark)
    raw = spark.read.parquet(path)
    cols = raw.columns
    df = as_instants(raw.select(
        *cols,
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.row_index").alias("__idx")))
    counts = df.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (df.join(offsets.select("__file", "__off"), "__file")
            .withColumn(name, (F.col("__off") + F.col("__idx")).cast("bigint"))
            .select(name, *cols))
