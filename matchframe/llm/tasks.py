"""Helpers that the text operators share: shipped code, Arrow columns, tables."""

from __future__ import annotations

import os
import sys
import uuid

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from matchframe.session import work_path


def ship() -> None:
    """Let this package's functions travel inside the tasks.

    Executors then need numpy and pyarrow, but no copy of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__.rsplit(".", 1)[0]])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks that
    read the table.  Every call takes a fresh folder.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column without copying; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return at.astype(np.int64), raw


def slices(sizes: np.ndarray, most: int):
    """Consecutive (start, end) row ranges of at most ``most`` bytes, one row at least."""
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and held + n > most:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield start, len(sizes)


_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd base and of its inverse modulo 2**64, for rolling hashes."""
    if len(_powers.get("up", ())) < n:
        _powers["up"] = np.cumprod(np.full(n, _BASE, np.uint64))
        _powers["down"] = np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    return _powers["up"], _powers["down"]
