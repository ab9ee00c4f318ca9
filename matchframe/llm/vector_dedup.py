"""Near-duplicate vectors by cosine, within equal labels.

Equal vectors are merged first.  Each remaining vector is rotated by sign
flips and fast Hadamard transforms, and its largest coordinate names the
vertex of the cross-polytope that it is nearest to.  ``HASHES`` of those
vertices are a bucket, and there are ``TABLES`` independent tables of buckets.
A vector also goes to the buckets that its runner-up vertices give, so that
neighbours on either side of a border meet.  Vectors that share a bucket are
compared in full precision, block by block, and a pair counts in the first
bucket that it shares, so nothing has to be emitted per pair.

Buckets with more than ``CELL_ROWS`` vectors are split into groups, and each
pair of groups becomes a cell of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.components import components
from matchframe.llm.tasks import ship, stored

COSINE = 0.93
TABLES = 12
HASHES = 2
CELL_ROWS = 4000
SMALL = 32      # rows of a cell that is compared together with others
PAIRS = 4096    # pairs compared at once there
SEED = 7

UNITS = "vec_id long, label string, vector binary"
BUCKETS = "vec_id long, label string, copies long, vector binary, buckets array<long>"
CELL = ["length", "label", "bucket", "i", "j"]
LINKS = "vec_id long, linked long, reached long"


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled vectors; those that are null, zero or not finite are left out."""
    for batch in batches:
        ids, labels, units = [], [], []
        for i, values in enumerate(batch.column("embedding")):
            if not values.is_valid or values.values.null_count or not len(values.values):
                continue
            x = np.asarray(values.values, np.float64)
            size = np.abs(x).max()
            if not np.isfinite(size) or size == 0:
                continue
            x = x / size
            ids.append(i)
            units.append((x / np.linalg.norm(x)).tobytes())
        row = pa.array(ids, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(row), batch.column("label").take(row), pa.array(units, pa.binary())],
            ["vec_id", "label", "vector"])


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Unscaled Hadamard transform of the rows; their length is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), -1)
        step *= 2
    return x


def buckets(x: np.ndarray, tables: int = TABLES, hashes: int = HASHES) -> np.ndarray:
    """Per row and table: its bucket and those with one vertex replaced by the runner-up."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    padded = np.zeros((len(x), size))
    padded[:, :x.shape[1]] = x
    random = np.random.default_rng(SEED)
    out = np.empty((len(x), tables, hashes + 1), np.int64)
    for table in range(tables):
        best, second = [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice((-1.0, 1.0), size))
            top = np.argsort(np.abs(turned), axis=1)[:, -2:]
            side = np.take_along_axis(turned, top, 1) < 0
            vertex = 2 * top + side
            best.append(vertex[:, 1])
            second.append(vertex[:, 0])
        for variant in range(hashes + 1):
            key = np.full(len(x), table, np.int64)
            for i in range(hashes):
                key = key * (2 * size) + (second[i] if variant == i + 1 else best[i])
            out[:, table, variant] = key
    return out.reshape(len(x), -1)


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list = [None] * len(batch)
        vectors = [np.frombuffer(v, np.float64) for v in batch.column("vector").to_pylist()]
        for length in {len(v) for v in vectors}:
            rows = [i for i, v in enumerate(vectors) if len(v) == length]
            for i, keys in zip(rows, buckets(np.stack([vectors[i] for i in rows]))):
                found[i] = keys
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("vec_id", "label", "copies", "vector")), pa.array(found, pa.list_(pa.int64()))],
            ["vec_id", "label", "copies", "vector", "buckets"])


def _starts(rows: pa.Table) -> np.ndarray:
    """Whether each row begins a cell; the rows are sorted by cell."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in CELL:
        column = rows.column(name).combine_chunks()
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
    return new


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows again, cut only between cells, with their ``_starts``."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        new = _starts(held)
        last = int(np.flatnonzero(new)[-1]) if len(new) else 0
        if last:
            yield held.slice(0, last), new[:last]
            held = held.slice(last)
    if held is not None and len(held):
        yield held, _starts(held)


def _met_before(keys_a: np.ndarray, keys_b: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether each pair of rows also shares a bucket with a smaller key."""
    return ((keys_a[:, :, None] == keys_b[:, None, :]) & (keys_a < bucket[:, None])[:, :, None]).any(axis=(1, 2))


def _small_cells(cell: np.ndarray, rows: dict[str, np.ndarray]) -> Iterator[tuple]:
    """Links (id, linked copies, linked id) within all cells at once; ``cell`` numbers the rows' cells."""
    ids, copies, x, keys = (rows[c] for c in ("vec_id", "copies", "vector", "buckets"))
    for apart in range(1, len(cell)):
        first = np.flatnonzero(cell[apart:] == cell[:-apart])
        if not len(first):
            break
        for start in range(0, len(first), PAIRS):
            a = first[start:start + PAIRS]
            b = a + apart
            near = (np.einsum("ij,ij->i", x[a], x[b]) >= COSINE) & (
                (rows["i"][a] == rows["j"][a]) | (rows["part"][a] != rows["part"][b]))
            a, b = a[near], b[near]
            new = ~_met_before(keys[a], keys[b], rows["bucket"][a])
            a, b = a[new], b[new]
            yield ids[a], copies[b], ids[b]
            yield ids[b], copies[a], ids[a]


def _large_cell(rows: dict[str, np.ndarray]) -> tuple:
    """(id, linked copies, smallest id reached within the cell) of a cell's linked rows."""
    ids, copies, x, keys, part = (rows[c] for c in ("vec_id", "copies", "vector", "buckets", "part"))
    i, j, bucket = rows["i"][0], rows["j"][0], rows["bucket"][0]
    own, other = np.flatnonzero(part == i), np.flatnonzero(part == j)
    # Which smaller keys each row has, of those that several rows have.
    values, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    column = np.cumsum(told := (values < bucket) & (count > 1)) - 1
    place = place.reshape(keys.shape)
    row, at = np.nonzero(told[place])
    earlier = np.zeros((len(ids), max(1, told.sum())), np.float32)
    earlier[row, column[place[row, at]]] = 1

    linked, root = np.zeros(len(ids), np.int64), ids.copy()
    for start in range(0, len(own), 512):
        block = own[start:start + 512]
        near = x[block] @ x[other].T >= COSINE
        near &= ids[block][:, None] != ids[other][None, :]
        if not near.any():
            continue
        near &= earlier[block] @ earlier[other].T == 0
        linked[block] += near @ copies[other]
        if i != j:
            linked[other] += copies[block] @ near
        for k in np.flatnonzero(near.any(axis=1)):
            roots = root[other[near[k]]]
            if (roots != root[block[k]]).any():
                joined = np.append(np.unique(roots), root[block[k]])
                root[np.isin(root, joined)] = joined.min()
    found = linked > 0
    return ids[found], linked[found], root[found]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell; rows arrive sorted by cell."""
    for table, new in _whole_cells(batches):
        length = table.column("length").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(length)) + 1).tolist(), len(table)]
        for begin, end in zip(edges, edges[1:]):
            part = table.slice(begin, end - begin).combine_chunks()
            rows = {c: part.column(c).to_numpy() for c in ("vec_id", "copies", "bucket", "part", "i", "j")}
            rows["vector"] = np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(len(part), -1)
            rows["buckets"] = pc.list_flatten(part.column("buckets")).to_numpy().reshape(len(part), -1)
            cell = np.cumsum(new[begin:end]) - 1
            sizes = np.bincount(cell)
            small = sizes[cell] <= SMALL
            found = list(_small_cells(cell[small], {c: v[small] for c, v in rows.items()}))
            stops = np.cumsum(sizes)
            for k in np.flatnonzero(sizes > SMALL):
                found.append(_large_cell({c: v[stops[k] - sizes[k]:stops[k]] for c, v in rows.items()}))
            for links in found:
                if len(links[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in links], ["vec_id", "linked", "reached"])


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors are linked if their labels are equal and not null and their
    cosine is at least ``COSINE``.  Vectors that are null, empty, zero or hold
    null or non-finite values link with nothing; so do vectors of different
    lengths, and rows without an id, which have no component and are kept.
    Repeated ids count as one vector, the first of its values.
    """
    ship()
    ids = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    units = (ids.where("vec_id is not null and label is not null").mapInArrow(_unit_rows, UNITS)
             .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*"))
    units = stored(units, "units")
    merged = units.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    placed = stored(merged.select("vec_id", "label", "copies", "vector").mapInArrow(_hash_rows, BUCKETS), "buckets")
    sizes = (placed.select("label", F.explode("buckets").alias("bucket")).groupBy("label", "bucket").count()
             .where("count > 1").select("label", "bucket", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts")))
    # Only ids are dealt out until the cells are known; then each cell's vectors meet once.
    cells = (placed.select("vec_id", "label", F.explode("buckets").alias("bucket")).join(sizes, ["label", "bucket"])
             .withColumn("part", F.pmod(F.hash("vec_id"), "parts"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("vec_id", "bucket", "part", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j")))
    rows = cells.join(placed.withColumn("length", F.length("vector")), "vec_id")
    links = stored(rows.repartition(*CELL).sortWithinPartitions(*CELL)
                   .select(*CELL, "part", "vec_id", "copies", "vector", "buckets")
                   .mapInArrow(_compare, LINKS), "vector-links")
    grouped = components(links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    first = (merged.join(links.groupBy("vec_id").agg(F.sum("linked").alias("linked")), "vec_id", "left")
             .join(grouped.withColumnRenamed("id", "vec_id"), "vec_id", "left")
             .select("label", "vector", F.col("vec_id").alias("first"), "copies", "linked", "component"))
    of = (units.join(first, ["label", "vector"])
          .select("vec_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n"),
                  F.coalesce("component", "first").alias("c")))
    component = F.coalesce("c", "vec_id")
    return ids.select("vec_id").join(of, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
