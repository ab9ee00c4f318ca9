"""Exact removal of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would answer which strings repeat, and the
column-wise construction of one inserts a symbol of every document per round:
as many dependent passes as the longest document has bytes.  Here a cheap
exact filter first narrows the corpus to short aligned excerpts, and the
column-wise construction runs over those, so its rounds are bounded by the
excerpt length whatever the document length.

1. Every window of ``WINDOW`` bytes has an anchor: its least-hashed gram of
   ``GRAM`` bytes.  Equal windows have equal anchors at equal offsets, so only
   windows whose anchor occurs again can repeat.  Neighbouring windows mostly
   share their anchor; one row describes such a region.
2. Regions that are equal as a whole are repeats; counting settles them.
3. Regions that share an anchor but differ somewhere go to
   ``repeated_windows``: excerpts aligned at their anchor, one symbol of each
   inserted per round from right to left, keeping their sorted order and the
   common prefix of neighbours in that order (a positional Burrows-Wheeler
   transform).  The columns lie in a file that the rounds read in sequence
   once they outgrow a buffer.

A frequent phrase gives one anchor to excerpts of very many documents.  Equal
windows share more than the anchor, though: those that start within a narrow
range of distances before it have all bytes between in common.  Groups of more
than ``GROUP`` excerpts are split by these bytes, range by range, until they
are small or equal as a whole.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.tasks import powers, ship, slices, stored, text_bytes

WINDOW = 400
GRAM = 100
PIECE = 1 << 20      # bytes hashed at once
POSITION_BITS = 22   # positions within a piece and its overlap
PAD = 0xFF           # never a byte of UTF-8
IN_MEMORY = 64 << 20
GROUP = 20_000       # excerpts compared at once
RANGES = 8           # ranges of distances that a larger group is split into

ANCHORS = "doc_id long, text_key long, anchor long, region long, first long, last long, at long"
EXCERPTS = "doc_id long, text_key long, anchor long, first long, at long, copies long, excerpt binary"
SPANS = "doc_id long, text_key long, first long, last long"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from each position on."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(0x51ED27)) * up[:len(data)], out=total[1:])
    h = (total[gram:] - total[:-gram]) * down[:len(data) - gram + 1]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from two running minima per block."""
    n = len(x) - width + 1
    blocks = np.full((-(-len(x) // width) * width,), np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def regions(data: np.ndarray, ends: np.ndarray, window: int = WINDOW, gram: int = GRAM):
    """(anchor hash, anchor position, first window, last window) of every region.

    ``data`` holds texts one after another and ``ends`` where each ends;
    windows never cross an end.
    """
    if len(data) < window:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    hashes = _gram_hashes(data, gram)
    low = np.uint64((1 << POSITION_BITS) - 1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_sliding_min(ranked, window - gram + 1) & low).astype(np.int64)
    # A window is valid unless it starts in the last window-1 bytes of a text.
    edge = np.zeros(len(data) + 1, np.int32)
    starts = np.concatenate(([0], ends[:-1]))
    np.add.at(edge, np.maximum(starts, ends - window + 1), 1)
    np.add.at(edge, ends, -1)
    valid = np.flatnonzero(np.cumsum(edge[:len(chosen)]) == 0)
    if not len(valid):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    at = chosen[valid]
    new = np.flatnonzero(np.diff(at, prepend=-1))
    at = at[new]
    return hashes[at], at, valid[new], valid[np.append(new[1:], len(valid)) - 1]


def _find_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, raw = text_bytes(batch.column("text"))
        ids, keys = batch.column("doc_id"), batch.column("text_key")
        # Long texts are cut into pieces that overlap by a window less a byte.
        rows, begins, sizes = [], [], []
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            for begin in range(start, max(end - WINDOW + 1, start), PIECE):
                rows.append(row)
                begins.append(begin)
                sizes.append(min(end, begin + PIECE + WINDOW - 1) - begin)
        rows, begins, sizes = (np.array(x, np.int64) for x in (rows, begins, sizes))
        for i, j in slices(sizes, PIECE):
            data = np.concatenate([raw[b:b + n] for b, n in zip(begins[i:j].tolist(), sizes[i:j].tolist())])
            ends = np.cumsum(sizes[i:j])
            hashes, at, first, last = regions(data, ends)
            if not len(at):
                continue
            piece = np.searchsorted(ends, first, side="right")
            shift = (begins[i:j] - offsets[rows[i:j]] - (ends - sizes[i:j]))[piece]
            view = memoryview(data.tobytes())
            digest = xxhash.xxh3_64_intdigest
            whole = np.fromiter((digest(view[a:b]) for a, b in zip(first.tolist(), (last + WINDOW).tolist())),
                                np.uint64, len(first))
            row = pa.array(rows[i:j][piece])
            yield pa.RecordBatch.from_arrays(
                [ids.take(row), keys.take(row), pa.array(hashes.view(np.int64)), pa.array(whole.view(np.int64)),
                 pa.array(first + shift), pa.array(last + shift), pa.array(at + shift)],
                ["doc_id", "text_key", "anchor", "region", "first", "last", "at"])


def _cut_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, raw = text_bytes(batch.column("text"))
        wanted = batch.column("wanted")
        row = np.repeat(np.arange(len(batch)), np.diff(np.asarray(wanted.offsets)))
        parts = wanted.flatten()
        first, last = (np.asarray(parts.field(x)) for x in ("first", "last"))
        begin = (offsets[row] + first).tolist()
        end = (offsets[row] + last + WINDOW).tolist()
        row = pa.array(row)
        for i in range(0, len(begin), 20_000):
            part = slice(i, i + 20_000)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row[part]), batch.column("text_key").take(row[part]),
                 parts.field("anchor")[part], parts.field("first")[part], parts.field("at")[part],
                 parts.field("copies")[part],
                 pa.array([raw[a:b].tobytes() for a, b in zip(begin[part], end[part])], pa.binary())],
                ["doc_id", "text_key", "anchor", "first", "at", "copies", "excerpt"])


def repeated_windows(excerpts: list[bytes], lead: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> np.ndarray:
    """Which windows of each excerpt occur in another one at the same distance to the anchor.

    ``lead`` is the anchor's position in each excerpt.  The result has a row
    per excerpt and a column per window start, the last one at the anchor.
    """
    left, right = window - gram, window
    count = len(excerpts)
    width = left + right
    if count * width > IN_MEMORY:
        with tempfile.TemporaryFile() as file:
            return _rounds(np.memmap(file, np.uint8, "w+", shape=(width, count)), excerpts, lead, left, window)
    return _rounds(np.empty((width, count), np.uint8), excerpts, lead, left, window)


def _rounds(columns: np.ndarray, excerpts: list[bytes], lead: np.ndarray, left: int, window: int) -> np.ndarray:
    width, count = columns.shape
    for i in range(0, count, 4096):
        part = np.full((min(4096, count - i), width), PAD, np.uint8)
        for k, text in enumerate(excerpts[i:i + 4096]):
            begin = left - int(lead[i + k])
            part[k, begin:begin + len(text)] = np.frombuffer(text, np.uint8)
        columns[:, i:i + len(part)] = part.T
    found = np.zeros((left + 1, count), bool)
    order = np.arange(count)
    common = np.zeros(count + 1, np.int32)  # of each excerpt and the one before it in order
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != PAD)) + 1
        after = np.zeros(count + 1, np.int32)
        if len(same):
            between = np.empty(2 * len(same), np.int64)
            between[0::2] = moved[same - 1] + 1
            between[1::2] = moved[same] + 1
            after[same] = np.minimum.reduceat(common, between)[0::2] + 1
        order, common = order[moved], after
        if column <= left:
            found[column, order[np.maximum(common[:-1], common[1:]) >= window]] = True
    return found.T


def _search_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search excerpts that come sorted by anchor, a few whole groups at a time."""
    held, rows = [], 0
    for batch in batches:
        if not len(batch):
            continue
        anchors = np.asarray(batch.column("anchor"))
        start = int(np.searchsorted(anchors, anchors[-1]))  # of the last group, which may go on
        if rows + start >= GROUP and (start or anchors[0] != held[-1].column("anchor")[-1].as_py()):
            yield _search_groups(held + [batch.slice(0, start)])
            held, rows, batch = [], 0, batch.slice(start)
        held.append(batch)
        rows += len(batch)
    if held:
        yield _search_groups(held)


def _search_groups(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    first, at = (np.asarray(table.column(x).combine_chunks()) for x in ("first", "at"))
    found = repeated_windows(table.column("excerpt").to_pylist(), at - first)
    # Excerpts that stand for several equal regions are settled already.
    found[np.asarray(table.column("copies").combine_chunks()) > 1] = False
    edges = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
    row, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    origin = at[row] - (WINDOW - GRAM)
    ids, keys = (table.column(x).combine_chunks().take(pa.array(row)) for x in ("doc_id", "text_key"))
    return pa.RecordBatch.from_arrays([ids, keys, pa.array(origin + begin), pa.array(origin + end - 1)],
                                      ["doc_id", "text_key", "first", "last"])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, raw = text_bytes(batch.column("text"))
        spans = batch.column("spans")
        bounds = np.asarray(spans.offsets).tolist()
        parts = spans.values
        first, last = (np.asarray(parts.field(x)) for x in ("first", "last"))
        removed, count, digests = [], [], []
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            text = raw[start:end]
            own = slice(bounds[row], bounds[row + 1])
            if own.start == own.stop or not spans[row].is_valid:
                removed.append(0)
                count.append(0)
                digests.append(hashlib.sha256(text).hexdigest())
                continue
            order = np.argsort(first[own], kind="stable")
            begin, stop = first[own][order], np.maximum.accumulate(last[own][order] + WINDOW)
            new = np.flatnonzero(np.append(True, begin[1:] > stop[:-1]))
            begin, stop = begin[new], stop[np.append(new[1:], len(stop)) - 1]
            digest, kept = hashlib.sha256(), 0
            for a, b in zip(begin.tolist(), stop.tolist()):
                digest.update(text[kept:a])
                kept = b
            digest.update(text[kept:])
            removed.append(int((stop - begin).sum()))
            count.append(len(begin))
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
             pa.array(count, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def _excerpts(keyed: DataFrame, kinds: DataFrame) -> DataFrame:
    """The bytes of one region of each kind."""
    wanted = (kinds.select("one.*", "anchor", "copies").groupBy("doc_id", "text_key")
              .agg(F.collect_list(F.struct("anchor", "first", "last", "at", "copies")).alias("wanted")))
    texts = keyed.join(wanted.withColumnsRenamed({"doc_id": "id", "text_key": "key"}),
                       F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    # Rows that repeat as a whole give their excerpt once.
    return texts.select("doc_id", "text_key", "text", "wanted").mapInArrow(_cut_excerpts, EXCERPTS)


def _search(excerpts: DataFrame) -> DataFrame:
    return excerpts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search_excerpts, SPANS)


def _narrowed(excerpts: DataFrame) -> DataFrame:
    """Every excerpt once per range of distances from window start to anchor, cut to the windows of that range.

    ``near`` and ``far`` bound the distances so far.  The new anchor hashes all
    bytes that the windows of a range have in common.
    """
    first, at, near, far, low, high, begin, end = (
        F.col(x) for x in ("first", "at", "near", "far", "low", "high", "begin", "end"))

    def cut(start, length):
        return F.col("excerpt").substr((start - first + 1).cast("int"), length.cast("int"))
    step = F.ceil((far - near + 1) / RANGES)
    return (
        excerpts.withColumn("low", F.explode(F.sequence(near, far, step)))
        .withColumn("high", F.least(low + step - 1, far))
        .withColumn("begin", F.greatest(first, at - high))
        .withColumn("end", F.least(first + F.length("excerpt") - WINDOW, at - low))
        .where(begin <= end)
        .select("doc_id", "text_key", F.xxhash64("anchor", "low", cut(at - low, WINDOW - high + low)).alias("anchor"),
                begin.alias("first"), end.alias("last"), "at", low.alias("near"), high.alias("far"),
                cut(begin, end - begin + WINDOW).alias("excerpt"))
        .withColumn("region", F.xxhash64("excerpt"))
    )


def _search_large(excerpts: DataFrame) -> DataFrame:
    """Repeats among excerpts whose groups are too large for one task."""
    left = excerpts.withColumns({"near": F.lit(0).cast("long"), "far": F.lit(WINDOW - GRAM).cast("long")})
    spans = None
    while True:
        parts = stored(_narrowed(left), "parts")
        kinds = stored(parts.groupBy("anchor", "region").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "text_key", "first", "at", "near", "far", "excerpt")).alias("one")), "kinds")
        groups = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "groups")
        kinds_left = kinds.select("anchor", "copies", "one.*").join(groups, "anchor")
        found = parts.join(kinds.where("copies > 1").select("anchor", "region"), ["anchor", "region"], "left_semi").select(
            "doc_id", "text_key", "first", "last").unionAll(_search(kinds_left.where(F.col("n") <= GROUP)))
        spans = spans.unionAll(found) if spans else found
        # Ends at single distances at the latest: their windows are equal or have different anchors.
        if groups.where(F.col("n") > GROUP).isEmpty():
            return spans
        left = kinds_left.where(F.col("n") > GROUP)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, last): windows that start elsewhere too.

    ``first`` and ``last`` bound the start positions of neighbouring windows;
    each covers ``WINDOW`` bytes.  ``text_key`` hashes the text, so that rows
    with null or repeated ids keep their own spans.
    """
    ship()
    keyed = _keyed(docs)
    anchors = stored(keyed.mapInArrow(_find_regions, ANCHORS), "anchors")
    # Text that repeats one word gives an anchor to most of its regions.  Spark splits such a key
    # in a join of tables as read, but not in one with the result of an aggregation.
    again = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("region").alias("a"),
                                                 F.max("region").alias("b"))
                   .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "again")
    candidates = stored(anchors.join(again, "anchor"), "regions")
    mixed = candidates.where("mixed")
    kinds = stored(mixed.groupBy("anchor", "region").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "first", "last", "at")).alias("one")), "kinds")
    spans = candidates.where("not mixed").select("doc_id", "text_key", "first", "last").unionAll(
        mixed.join(kinds.where("copies > 1").select("anchor", "region"), ["anchor", "region"], "left_semi")
        .select("doc_id", "text_key", "first", "last"))
    large = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > GROUP).select("anchor"), "large")
    if large.isEmpty():
        return spans.unionAll(_search(_excerpts(keyed, kinds)))
    return (spans.unionAll(_search(_excerpts(keyed, kinds.join(large, "anchor", "left_anti"))))
            .unionAll(_search_large(_excerpts(keyed, kinds.join(large, "anchor", "left_semi")))))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Size and hash of every document without its repeated strings.

    A byte goes if a ``WINDOW``-byte string that covers it also starts
    anywhere else, in this document or another.  A null text counts as empty,
    and texts shorter than a window stay whole.  Rows count one by one:
    repeated rows are copies of each other.  Other columns are ignored.
    """
    spans = (repeated_spans(docs).groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
             .withColumnsRenamed({"doc_id": "id", "text_key": "key"}))
    joined = _keyed(docs).join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
                               "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(_finish, RESULT)
