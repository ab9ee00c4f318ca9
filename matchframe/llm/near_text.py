"""Near-duplicate documents: word shingles, compact signatures, exact confirmation.

A document is its set of ``SHINGLE``-word shingles.  Its signature has
``CHUNKS * LANES`` lanes, each ``LANE_BITS`` bits of one minimum hash, so the
share of equal lanes estimates the share of common shingles.  Candidate pairs
come from a multi-index Hamming join: the lanes are split into chunks, and
every chunk is filed once for each way to leave ``ERRORS`` of its lanes out.
By the pigeonhole principle two signatures that differ in at most
``CHUNKS * (ERRORS + 1) - 1`` lanes meet in some bucket.  Pairs with exactly
the required share of common shingles differ in a quarter of the lanes, far
below that.

Links are confirmed on the full sets, without listing all pairs of a group:
in each of a few rounds, every document is compared with one other member of
a bucket, and confirmed links are merged into components.  What is left are
buckets that still hold several components; there, every pair of documents
from different components is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.components import components
from matchframe.llm.tasks import powers, ship, slices, stored, text_bytes

SHINGLE = 5
SIMILAR = (75, 100)  # common shingles to all shingles, at least
CHUNKS, LANES, ERRORS, LANE_BITS = 12, 4, 1, 16
MOST_APART = 26      # lanes; one just similar pair in 100,000 has more
STAR_ROUNDS = 2
BLOCK = 200          # queries that are compared at once
PIECE = 1 << 20

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, chunks array<long>"

_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of texts that lie one after another in ``data``."""
    data = _LOWER[data]
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(0x51ED27)) * up[:len(data)], out=total[1:])
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = np.concatenate(([0], ends[:-1]))
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    # A word ends before the next space or text.
    stops = np.union1d(np.flatnonzero(~inside), ends)
    last = stops[np.searchsorted(stops, first, side="right")] if len(first) else first
    words = _mix((total[last] - total[first]) * down[first])
    until = np.searchsorted(first, ends)  # words up to the end of each text
    size = max(0, len(words) - SHINGLE + 1)
    full = np.zeros(size, np.uint64)
    for i in range(SHINGLE):
        full = _mix(full + words[i:i + size] + np.uint64(i + 1))
    out, start = [], 0
    for stop in until.tolist():
        if stop - start >= SHINGLE:
            out.append(np.unique(full[start:stop - SHINGLE + 1]))
        elif stop > start:
            one = np.full(1, stop - start, np.uint64) << np.uint64(56)
            for i in range(start, stop):
                one = _mix(one + words[i] + np.uint64(1))
            out.append(one)
        else:
            out.append(np.zeros(0, np.uint64))
        start = stop
    return out


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    offsets, raw = text_bytes(batch.column("text"))
    for i, j in slices(np.diff(offsets), PIECE):
        yield from shingle_sets(raw[offsets[i]:offsets[j]], offsets[i + 1:j + 1] - offsets[i])


def _lane_keys() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    keys = random.integers(0, 2**63, (2, CHUNKS * LANES), np.int64).astype(np.uint64)
    return keys[0], keys[1] * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, keys: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The lanes, one 64-bit integer for each chunk."""
    flips, factors = keys
    least = np.full(len(flips), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        least = np.minimum(least, ((shingles[i:i + 2048] ^ flips[:, None]) * factors[:, None]).min(axis=1))
    lanes = (_mix(least) & np.uint64((1 << LANE_BITS) - 1)).reshape(CHUNKS, LANES)
    return (lanes << (np.arange(LANES, dtype=np.uint64) * np.uint64(LANE_BITS))).sum(axis=1, dtype=np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = _lane_keys()
    for batch in batches:
        counts, a, b, chunks = [], [], [], []
        for shingles in _sets(batch):
            counts.append(len(shingles))
            a.append(shingles.sum(dtype=np.uint64))
            b.append(_mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64))
            chunks.append(signature(shingles, keys).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
             pa.array(np.array(b, np.uint64).view(np.int64)), pa.array(chunks, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "chunks"])


def _buckets(chunks: Column) -> Column:
    """The chunks' keys: every choice of lanes to keep, marked with chunk and choice."""
    lane = (1 << LANE_BITS) - 1
    keys = []
    for chunk in range(CHUNKS):
        for choice, kept in enumerate(combinations(range(LANES), LANES - ERRORS)):
            mask = sum(lane << (LANE_BITS * i) for i in kept)
            mask -= (mask >> 63) << 64
            keys.append(F.xxhash64(chunks[chunk].bitwiseAND(F.lit(mask)), F.lit(chunk * 100 + choice)))
    return F.array(*keys)


def lanes_apart(a: Column, b: Column) -> Column:
    """Number of lanes in which two signatures differ."""
    ones = sum(1 << (LANE_BITS * i) for i in range(LANES))
    total = F.lit(0)
    for chunk in range(CHUNKS):
        x = a[chunk].bitwiseXOR(b[chunk])
        for shift in (8, 4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total = total + F.bit_count(x.bitwiseAND(F.lit(ones)))
    return total


def _common(queries: list[np.ndarray]):
    """A function that counts each query's common shingles with a set."""
    values = np.concatenate([*queries, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]

    def count(shingles: np.ndarray) -> np.ndarray:
        first, stop = (np.searchsorted(values, shingles, side=side) for side in ("left", "right"))
        sizes = stop - first
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(owner[at], minlength=len(queries))
    return count


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar pairs; rows (block, query, doc_id, text) arrive with each block's queries first."""
    block, ids, sets, count = None, [], [], None
    for batch in batches:
        out = []
        for b, query, doc, shingles in zip(*(batch.column(c).to_pylist() for c in ("block", "query", "doc_id")),
                                           _sets(batch)):
            if b != block:
                block, ids, sets, count = b, [], [], None
            if query:
                ids.append(doc)
                sets.append(shingles)
                continue
            if count is None:
                count, sizes = _common(sets), np.array([len(x) for x in sets])
            if not ids:
                continue
            common = count(shingles)
            similar = SIMILAR[1] * common >= SIMILAR[0] * (sizes + len(shingles) - common)
            out.extend((ids[i], doc) for i in np.flatnonzero(similar) if ids[i] != doc)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["a", "b"])


def _within_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (block, query, doc_id, chunks) whose signature is near one of the block's queries."""
    block, ids, lanes, held = None, [], [], None
    for batch in batches:
        keep = []
        for b, query, doc, chunks in zip(*(batch.column(c).to_pylist() for c in ("block", "query", "doc_id", "chunks"))):
            if b != block:
                block, ids, lanes, held = b, [], [], None
            own = np.array(chunks, np.int64).view(np.uint16)
            keep.append(query)
            if query:
                ids.append(doc)
                lanes.append(own)
            elif ids:
                if held is None:
                    held, names = np.stack(lanes), np.array(ids)
                keep[-1] = bool((((held != own).sum(axis=1) <= MOST_APART) & (names != doc)).any())
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("block", "query", "doc_id")],
                                         ["block", "query", "doc_id"]).filter(pa.array(keep, pa.bool_()))


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block", F.col("query").cast("int").desc())


def _confirmed(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the queries of a block and its other documents (block, query, doc_id)."""
    return (_by_block(rows.join(texts, "doc_id").select("block", "query", "doc_id", "text"))
            .mapInArrow(_confirm, "a long, b long"))


def _star(members: DataFrame, step: int, chunks: DataFrame) -> DataFrame:
    """Every document with the nearest of its buckets' centres that lie in other components."""
    rank = F.xxhash64("doc_id", F.lit(step)) if step else F.col("doc_id")
    centres = (members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min_by(F.struct("doc_id", "component"), rank).alias("centre")).where("low < high"))
    apart = lanes_apart(F.col("chunks"), F.col("chunks_of_root"))
    pairs = (members.join(centres.select("bucket", "centre"), "bucket").where("component != centre.component")
             .select("doc_id", F.col("centre.doc_id").alias("root")).distinct()
             .join(chunks, "doc_id")
             .join(chunks.select(F.col("doc_id").alias("root"), F.col("chunks").alias("chunks_of_root")), "root")
             .select("doc_id", "root", apart.alias("apart")).where(F.col("apart") <= MOST_APART)
             .groupBy("doc_id").agg(F.min_by("root", F.struct("apart", "root")).alias("block")))
    pairs = stored(pairs, "pairs")
    return pairs.select("block", F.lit(False).alias("query"), "doc_id").unionAll(
        pairs.select("block", F.lit(True), "block").distinct())


def _rest(members: DataFrame, chunks: DataFrame) -> DataFrame:
    """Blocks of queries with all documents that share a bucket with one of them."""
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("kinds"))
               .where("kinds > 1").select("bucket", "top"))
    mixed = stored(members.join(largest, "bucket"), "mixed")
    outside = mixed.where("component != top.component")
    # Queries near the same component share blocks.
    near = outside.groupBy("doc_id").agg(F.max("top").alias("top")).select("doc_id", F.col("top.component").alias("near"))
    parts = near.groupBy("near").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    queries = stored(near.join(parts, "near").select(
        "doc_id", F.xxhash64("near", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block")), "queries")
    wanted = outside.join(queries, "doc_id").groupBy("bucket").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    # Near copies share many buckets, and these mostly want the same blocks.
    rows = (mixed.join(wanted, "bucket").groupBy("doc_id")
            .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"))
            .select(F.explode("blocks").alias("block"), F.lit(False).alias("query"), "doc_id")
            .unionAll(queries.select("block", F.lit(True), "doc_id")))
    return stored(_by_block(rows.join(chunks, "doc_id").select("block", "query", "doc_id", "chunks"))
                  .mapInArrow(_within_reach, "block long, query boolean, doc_id long"), "reach")


def _merged(before: DataFrame | None, links: DataFrame) -> DataFrame:
    """(id, component) of all linked documents so far."""
    if before is not None:
        links = links.unionAll(before.select(F.col("id").alias("a"), F.col("component").alias("b")))
    return stored(components(links), "components")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Two documents are linked if they share at least ``SIMILAR`` of their
    shingles.  Fewer than ``SHINGLE`` words count as one shingle; documents
    without words link with nothing.  Rows without an id have no component
    and are kept.  Repeated ids count as one document, the one with the
    smallest set; other columns are ignored.
    """
    ship()
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(ids.mapInArrow(_sketch, SKETCH), "sketches")
    whole = ["n_shingles", "set_a", "set_b"]
    # Equal sets are one class, which its smallest id stands for.
    single = (sketches.where("doc_id is not null and n_shingles > 0").groupBy("doc_id")
              .agg(F.min(F.struct(*whole, "chunks")).alias("s")).select("doc_id", "s.*"))
    classes = stored(single.groupBy(*whole).agg(F.min("doc_id").alias("doc_id"), F.first("chunks").alias("chunks")),
                     "classes")
    filed = classes.select("doc_id", F.explode(_buckets(F.col("chunks"))).alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    filed = stored(filed.join(shared, "bucket"), "filed")
    texts = stored(ids.join(filed.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    chunks = classes.select("doc_id", "chunks")

    grouped = None
    for step in range(STAR_ROUNDS + 1):
        if grouped is None:
            members = filed.withColumn("component", F.col("doc_id"))
        else:
            members = filed.join(grouped.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
                .withColumn("component", F.coalesce("component", "doc_id"))
        rows = _star(members, step, chunks) if step < STAR_ROUNDS else _rest(members, chunks)
        links = None if rows.where("not query").isEmpty() else stored(_confirmed(rows, texts), "confirmed")
        if links is not None and not links.isEmpty():
            grouped = _merged(grouped, links)

    if grouped is None:
        grouped = classes.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("component")).limit(0)
    classed = classes.select(*whole, F.col("doc_id").alias("first")).join(
        grouped.withColumnRenamed("id", "first"), "first", "left").withColumn("c", F.coalesce("component", "first"))
    found = single.select("doc_id", *whole).join(classed, whole).select("doc_id", "c")
    component = F.coalesce("c", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every component, with all its columns; the smallest id stays."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
