"""Landed Parquet files as a stream, taken in batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchframe.session import as_instants

BATCH_BYTES = 512 * 1024 * 1024


def landed(spark: SparkSession, schema: StructType, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the files that match ``path``, with timestamps as UTC instants.

    A batch takes files of ``BATCH_BYTES`` together, so many small files cost
    few batches; ``files_per_trigger`` sets a number of files instead.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return as_instants(spark.readStream.schema(schema).option(*limit).parquet(path))
