"""Finding passages of evaluation items in a corpus.

An item is covered by its windows: ``WINDOW`` consecutive words, or all words
of a shorter item.  A document that holds a window holds the window's rarest
word, so each window is filed under that one necessary word, with the word's
place in the window.  Documents look their words up, the place and the
window's length bound where a match can lie, and the words there are compared
one by one.  Rarity is counted over the whole corpus.

The items are the small side.  They are handled in blocks of a fixed number of
words, so what a task holds does not grow with their number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.tasks import ship, text_bytes

WINDOW = 10
BLOCK_WORDS = 2_000_000

# A-Z become a-z; ASCII characters other than letters and digits separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

FOUND = "doc_id long, text_key long, n_words long, ranges array<struct<first: int, last: int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    offsets, raw = text_bytes(batch.column("text"))
    view = memoryview(raw)
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield bytes(view[start:end])


def _count_words(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in _texts(batch):
                total.update(vocabulary.value.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])
    return count


def windows(items: list[tuple[str, str | None]], window: int = WINDOW) -> dict[tuple[bytes, ...], list[str]]:
    """Every window's words and the ids of the items that hold it."""
    found: dict[tuple[bytes, ...], list[str]] = {}
    for item, text in items:
        words = words_of((text or "").encode())
        size = min(window, len(words))
        for part in {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else ():
            found.setdefault(part, []).append(item)
    return found


def file_windows(found: dict[tuple[bytes, ...], list[str]], frequency: dict[bytes, int]):
    """necessary word -> [(its place, window, items)]; equal frequencies go by the word."""
    filed: dict[bytes, list] = {}
    for part, items in found.items():
        rarest = min(part, key=lambda w: (frequency.get(w, 0), w))
        filed.setdefault(rarest, []).append((part.index(rarest), list(part), items))
    return filed


def search(words: list[bytes], filed: dict[bytes, list]) -> tuple[list[tuple[int, int]], set[str]]:
    """Disjoint (first, last) ranges of hit words, and the items found."""
    spans, items = [], set()
    if filed.keys().isdisjoint(words):
        return [], items
    for at, word in enumerate(words):
        for place, part, owners in filed.get(word, ()):
            start = at - place
            if start >= 0 and start + len(part) <= len(words) and words[start:start + len(part)] == part:
                spans.append((start, start + len(part) - 1))
                items.update(owners)
    ranges: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if ranges and first <= ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], max(last, ranges[-1][1]))
        else:
            ranges.append((first, last))
    return ranges, items


def _search_documents(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed = index.value
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        for batch in batches:
            counts, ranges, items = [], [], []
            for text in _texts(batch):
                words = words_of(text)
                hit, owners = search(words, filed)
                counts.append(len(words))
                ranges.append([{"first": a, "last": b} for a, b in hit])
                items.append(list(owners))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(ranges, kind), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "text_key", "n_words", "ranges", "items"])
    return run


def item_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: n_words, the ranges of words hit by an item's window, the items' ids.

    Null texts have no words, items without words no windows, and items with a
    null id are left out.  Repeated rows give repeated results; other columns
    are ignored.
    """
    ship()
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    items = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (2 * BLOCK_WORDS)  # a word and its separator take two characters at least
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else items
        found = windows([tuple(r) for r in part.collect()])
        vocabulary = spark.sparkContext.broadcast(frozenset(w for p in found for w in p))
        counted = (texts.select("text").mapInArrow(_count_words(vocabulary), "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")))
        frequency = {bytes(r.word): r.n for r in counted.collect()}
        index = spark.sparkContext.broadcast(file_windows(found, frequency))
        here = texts.mapInArrow(_search_documents(index), FOUND)
        if result is None:
            result = here
            continue
        more = (here.where("size(items) > 0").dropDuplicates(["doc_id", "text_key"])
                .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"),
                        F.col("ranges").alias("more"), F.col("items").alias("others")))
        result = result.join(
            more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left",
        ).select("doc_id", "text_key", "n_words",
                 F.concat("ranges", F.coalesce("more", F.array().cast("array<struct<first:int,last:int>>"))).alias("ranges"),
                 F.concat("items", F.coalesce("others", F.array().cast("array<string>"))).alias("items"))
    return result


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words hit, items found and a verdict for every document."""
    hit = F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(r["first"], r["last"]))))
    ids = F.array_sort(F.array_distinct("items"))
    return item_passages(docs, items).select(
        "doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no item's window, with all their columns."""
    found = (item_passages(docs, items).where("size(ranges) > 0")
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")),
                     "left_anti")
