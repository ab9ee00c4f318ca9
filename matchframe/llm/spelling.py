"""Spelling variants: frequent words that differ by one character from a far more frequent one.

The words' prefixes are nodes of a trie, their suffixes nodes of a second trie
over the reversed words.  Nodes are numbered, so a word with one position left
out is a pair of integers: the node before the position and the node behind
it.  Equal pairs of two words mean that they differ in that position alone.  A
pair that equals another word cut in two, with nothing left out, means that one
character was inserted.  Joining the pairs finds all neighbours and no others.

A trie is numbered in one pass over the sorted words: a word shares the nodes
of its common prefix with the word before, and the rest are new.  Tasks number
their ranges apart; nodes that several ranges share are prefixes of a bound
between two ranges, and are numbered by these bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.tasks import ship, stored

RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 6, 5
TIMES = 5            # a form is so many times as frequent as its variant
RANGE_WORDS = 50_000  # words that a task numbers as one range, about
MOST_RANGES = 2_000


def lower(text: Column) -> Column:
    """Only A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frequent_words(docs: DataFrame) -> DataFrame:
    """(word, n): words of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times."""
    words = docs.select(F.explode(F.regexp_extract_all(lower(F.col("text")), F.lit(RUN), F.lit(0))).alias("word"))
    return (words.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def _number(bounds: list[str]):
    """Number the nodes of each word of a range; rows (part, word, key) arrive sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Nodes on the way to a bound belong to the first bound that they lead to.
        shared: dict[str, int] = {"": 0}
        for bound in bounds:
            for end in range(1, len(bound) + 1):
                shared.setdefault(bound[:end], -len(shared))
        longest = max(map(len, bounds), default=0)
        part, last, nodes, free, rank = None, "", np.zeros(1, np.int64), 0, 0
        for batch in batches:
            out, ranks = [], []
            for p, word in zip(batch.column("part").to_pylist(), batch.column("key").to_pylist()):
                if p != part:
                    part, last, nodes, free, rank = p, "", np.zeros(1, np.int64), (p << 40) + 1, p << 40
                kept = len(commonprefix((last, word)))
                new = np.arange(free, free + len(word) - kept)
                free += len(new)
                for end in range(kept + 1, min(len(word), longest) + 1):
                    node = shared.get(word[:end])
                    if node is None:
                        break
                    new[end - kept - 1] = node
                nodes = np.concatenate((nodes[:kept + 1], new))
                last = word
                rank += 1
                out.append(nodes)
                ranks.append(rank)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ranks, pa.int64()),
                                              pa.array(out, pa.list_(pa.int64()))], ["word", "rank", "nodes"])
    return run


def trie_nodes(words: DataFrame, key: Column) -> DataFrame:
    """(word, rank, nodes): trie nodes of each prefix of ``key``, from the empty one on, and the key's place in order."""
    keyed = words.select("word", key.alias("key"))
    ranges = min(MOST_RANGES, keyed.count() // RANGE_WORDS)
    # A bounded sample of words parts them into ranges.
    drawn = keyed.select(F.left("key", F.lit(32)).alias("key"), F.xxhash64("key").alias("h")).sort("h").limit(20 * ranges)
    bounds = sorted({r["key"] for r in drawn.collect()})[10::20]
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("key"))) if bounds else F.lit(0)
    return (keyed.withColumn("part", part.cast("long")).repartition("part").sortWithinPartitions("part", "key")
            .mapInArrow(_number(bounds), "word string, rank long, nodes array<long>"))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n) of every word (word, n): its near words' number and the most frequent of them."""
    ship()
    ahead = trie_nodes(words, F.col("word")).withColumnRenamed("nodes", "ahead")
    behind = trie_nodes(words, F.reverse("word")).select("word", F.col("nodes").alias("behind"))
    tries = stored(words.join(ahead, "word").join(behind, "word"), "tries")
    size, letters = F.size("ahead") - 1, F.split("word", "")

    def cut(i: Column) -> Column:
        return F.struct(
            F.col("ahead")[i].alias("before"), F.col("behind")[size - i].alias("whole"),
            F.when(i < size, F.col("behind")[size - i - 1]).alias("after"),
            # Leaving out a repeated character gives the same word as leaving out the one before.
            ((i == 0) | (F.get(letters, i) != F.get(letters, i - 1))).alias("first"))

    # Better neighbours sort first: more frequent, then earlier in code-point order.
    own = F.struct((-F.col("n")).alias("less"), F.col("rank").alias("form"))
    cuts = tries.select("rank", own.alias("own"), F.inline(F.transform(F.sequence(F.lit(0), size), cut)))
    left_out = cuts.where("after is not null")

    # Replaced: all words of a pair are neighbours; each one's best is the pair's first, or its second.
    group = Window.partitionBy("before", "after")
    best, rest = F.first("own").over(group.orderBy("own")), F.lead("own").over(group.orderBy("own"))
    replaced = left_out.select("rank", (F.count("*").over(group) - 1).alias("near"),
                               F.when(best == F.col("own"), rest).otherwise(best).alias("best")).where("near > 0")
    # Inserted: at most one word is whole for a pair.
    whole = cuts.select("before", F.col("whole").alias("after"), F.col("rank").alias("short"), F.col("own").alias("best"))
    inserted = left_out.where("first").join(whole, ["before", "after"])
    one = F.lit(1).cast("long")
    found = (replaced.unionAll(inserted.select("rank", one, "best")).unionAll(inserted.select("short", one, "own"))
             .groupBy("rank").agg(F.sum("near").alias("near"), F.min("best").alias("best")))
    names = tries.select(F.col("rank").alias("best_rank"), F.col("word").alias("form"))
    return (tries.select("word", "n", "rank").join(found, "rank", "left")
            .withColumn("best_rank", F.col("best.form")).join(names, "best_rank", "left")
            .select("word", "n", F.coalesce("near", F.lit(0)).alias("n_near"), "form", (-F.col("best.less")).alias("form_n")))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms (word, form)."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        if step.where("moved").isEmpty():
            return step.drop("moved")
        reached = step.drop("moved")


def spelling_groups(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word in the texts.

    Words are runs of Latin letters, with A-Z in lower case.  Two words are
    near if one inserted, deleted or replaced character makes them equal.  A
    word's form is its most frequent near word, the first in code-point order
    of equals, if that is at least ``TIMES`` as frequent; following the forms
    leads to the root, which is the word itself if it has no form.

    Null and empty texts have no words; only ``text`` is read, and repeated
    rows count each time.
    """
    near = neighbours(stored(frequent_words(docs), "words"))
    clear = F.col("form_n") >= TIMES * F.col("n")
    near = stored(near.withColumns({c: F.when(clear, F.col(c)) for c in ("form", "form_n")}), "near")
    ends = roots(near.where("form is not null"))
    return near.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
