"""Allow and block decisions for URLs: written rules first, then a list of hosts.

The list is tested with a cascade of Bloom filters.  The first level encodes
the listed keys; the next encodes the other keys of the corpus that the first
takes for listed; the next the listed keys that this one takes for unlisted;
and so on until no key is mistaken.  Because the levels are built against
every key of the corpus, the answer is exact for all of them, without a join.

A filter holds a fixed number of keys at most.  A longer list is split by hash
into several cascades, and a key is tested by the one that it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.tasks import ship, stored

KEYS_PER_CASCADE = 20_000_000
KEYS_AT_HAND = 200_000  # so few undecided keys are separated without further jobs

# Words in a host's labels that mark advertising, tracking and spam hosts.
UNWANTED_HOST_WORDS = (
    "ad", "ads", "adserver", "adult", "banner", "banners", "bet", "betting", "bonus", "casino", "cheap", "click",
    "clicks", "counter", "coupons", "doubleclick", "free-money", "gambling", "loan", "loans", "lottery", "pills",
    "pixel", "poker", "popup", "porn", "promo", "replica", "spam", "spyware", "telemetry", "track", "tracker",
    "tracking", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(text, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(found)
    return found


@dataclass
class Level:
    words: np.ndarray  # 64 bits each
    hashes: int

    def positions(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        return _positions(a, b, depth, self.hashes, 64 * len(self.words))

    def holds(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        at = self.positions(a, b, depth)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def _positions(a: np.ndarray, b: np.ndarray, depth: int, hashes: int, bits: int) -> np.ndarray:
    """Bit positions of keys with the hashes ``a`` and ``b``, other ones at each depth."""
    with np.errstate(over="ignore"):
        a = (a.astype(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15 * (depth + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        a ^= a >> np.uint64(32)
        steps = np.arange(hashes, dtype=np.uint64)[:, None]
        return (a + steps * (b.astype(np.uint64) | np.uint64(1))) % np.uint64(bits)


def in_cascade(levels: Sequence[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Listed or not: the first level that lacks a key decides."""
    listed = np.zeros(len(a), bool)
    open_ = np.arange(len(a))
    for depth, level in enumerate(levels):
        held = level.holds(a[open_], b[open_], depth)
        listed[open_[~held]] = depth % 2 == 1
        open_ = open_[held]
    listed[open_] = len(levels) % 2 == 1
    return listed


def _set_bits(depth: int, hashes: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_positions(np.asarray(batch.column("a")), np.asarray(batch.column("b")), depth, hashes, bits))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            if len(word):
                value = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
                yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(value.view(np.int64))],
                                                 ["word", "value"])
    return run


def _shape(inside: int, outside: int, depth: int) -> tuple[int, int]:
    """Hashes per key and 64-bit words of a level; the first one misses rarely, the others half the time."""
    miss = min(0.5, inside / max(1, outside) * math.sqrt(0.5)) if depth == 0 else 0.5
    hashes = max(1, round(math.log2(1 / miss)))
    return hashes, max(1, math.ceil(inside * hashes / math.log(2) / 64))


def _encode(keys: DataFrame, hashes: int, words: int, depth: int) -> Level:
    parts = (keys.select("a", "b").mapInArrow(_set_bits(depth, hashes, 64 * words), "word long, value long")
             .groupBy("word").agg(F.bit_or("value").alias("value")).toPandas())
    filled = np.zeros(words, np.uint64)
    filled[parts["word"].to_numpy(np.int64)] = parts["value"].to_numpy(np.int64).view(np.uint64)
    return Level(filled, hashes)


def _mistaken(levels: list[Level]):
    depth = len(levels) - 1

    @F.pandas_udf("boolean")
    def held(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(levels[-1].holds(a.to_numpy(), b.to_numpy(), depth))
    return held("a", "b")


def _cascade(keys: DataFrame) -> list[Level]:
    """Levels that separate the listed keys of ``keys`` (a, b, listed) from the others."""
    sides = [keys.where("listed"), keys.where("not listed")]
    counts = [side.count() for side in sides]
    levels: list[Level] = []
    while counts[len(levels) % 2] and sum(counts) > KEYS_AT_HAND:
        depth = len(levels)
        inside, outside = depth % 2, (depth + 1) % 2
        levels.append(_encode(sides[inside], *_shape(counts[inside], counts[outside], depth), depth))
        sides[outside] = sides[outside].where(_mistaken(list(levels)))
        counts[outside] = sides[outside].count()
    return _rest(levels, sides) if counts[len(levels) % 2] else levels


def _rest(levels: list[Level], sides: list[DataFrame]) -> list[Level]:
    """The remaining levels, for the few keys that are still undecided."""
    held = [tuple(side.select("a", "b").toPandas()[c].to_numpy(np.int64) for c in ("a", "b")) for side in sides]
    while len(held[len(levels) % 2][0]):
        depth = len(levels)
        inside, outside = held[depth % 2], held[(depth + 1) % 2]
        hashes, words = _shape(len(inside[0]), len(outside[0]), depth)
        level = Level(np.zeros(words, np.uint64), hashes)
        at = level.positions(*inside, depth).ravel()
        np.bitwise_or.at(level.words, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        levels.append(level)
        mistaken = level.holds(*outside, depth)
        held[(depth + 1) % 2] = tuple(x[mistaken] for x in outside)
    return levels


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def membership(universe: DataFrame, listed: DataFrame):
    """A column function that tells whether a key of ``universe`` is in ``listed``.

    Both have one column, ``key``.  Exact for every key of the universe; null
    keys are not listed.
    """
    ship()
    keys = (universe.select("key", F.lit(False).alias("listed"))
            .unionAll(listed.select("key", F.lit(True).alias("listed"))).where("key is not null")
            .groupBy("key").agg(F.max("listed").alias("listed")))
    a, b = _hashes(F.col("key"))
    keys = stored(keys.select(a.alias("a"), b.alias("b"), "listed"), "keys")
    total = keys.where("listed").count()
    shards = 1 + total // KEYS_PER_CASCADE
    shard = F.pmod(F.col("b"), F.lit(shards))
    context = universe.sparkSession.sparkContext
    # Plain values travel to executors that have no copy of this package.
    cascades = [context.broadcast([(level.words, level.hashes) for level in
                                   _cascade(keys.where(shard == s) if shards > 1 else keys)]) for s in range(shards)]

    def tester(levels):
        @F.pandas_udf("boolean")
        def test(a: pd.Series, b: pd.Series) -> pd.Series:
            return pd.Series(in_cascade([Level(*x) for x in levels.value], a.to_numpy(), b.to_numpy()))
        return test

    def listed_key(key: Column) -> Column:
        a, b = _hashes(key)
        answers = [tester(levels)(a, b) for levels in cascades]
        result = answers[-1]
        for s in range(shards - 1):
            result = F.when(F.pmod(b, F.lit(shards)) == s, answers[s]).otherwise(result)
        return key.isNotNull() & result
    return listed_key


def unwanted_hosts(hosts: DataFrame) -> DataFrame:
    """The hosts (column ``key``) with a label, or a hyphenated part of one, among the unwanted words."""
    words = F.split("key", "[.-]")
    return hosts.where(F.arrays_overlap(words, F.array(*[F.lit(w) for w in UNWANTED_HOST_WORDS]))).select("key")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page's url.

    The longest fitting rule decides; without one the host is blocked if it is
    listed (by default: if its name marks it as unwanted) and allowed otherwise.
    Null urls have an empty host and path and are allowed; other columns are
    ignored, and repeated rows are judged one by one.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    hosts = split.select(F.col("host").alias("key")).distinct()
    is_listed = membership(hosts, unwanted_hosts(hosts) if listed is None else listed)
    judged = split.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id", "host", "path", "best.rule",
        F.coalesce("best.verdict", F.when(is_listed(F.col("host")), "block").otherwise("allow")).alias("verdict"))
