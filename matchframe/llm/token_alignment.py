"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes.

Every text is encoded by a byte-level vocabulary (A) and a sentence-piece
vocabulary (B).  Both token rows cover the same bytes, so they can be merged
like two sorted lists: two tokens that overlap are linked, the one that ends
first is left behind, and where both end there is a cut between groups.

All texts of a batch are merged in lockstep: one vector holds a pair of
pointers for each text, each step links all pairs, moves the pointers and
drops the texts that are done.  A long text is merged from several starting
points at once, so that it doesn't keep the others waiting.

How often a pair of ids is linked is counted over the whole corpus, by
documents.  Each document is then rated by these counts.  The table of pairs
goes to the tasks in slices of bounded size, one pass over the stored tokens
for each slice.

No token of either side holds white space behind another character, but for a
carriage return.  So white space with the word behind it is encoded on its own,
and remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from matchframe.llm.tasks import ship, slices, stored, text_bytes

PART = 256              # A tokens that one pair of pointers walks over
PIECE = 1 << 20         # bytes of text that are merged at once
HELD_PAIRS = 1 << 20    # pairs that a task counts before it passes them on
SLICE_PAIRS = 1 << 21   # pairs that are sent to the tasks at once
ID_BITS = 20            # a pair of ids is one number, A's above B's

REMEMBERED = 300_000
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:\r[{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"
TOKENS = COUNTS + ", pairs array<long>, held array<long>"
SUMS = ("n_best", "count_sum")


class ByteTokens:
    """Encoder for a byte-level vocabulary file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("only plain byte-level vocabularies in merge order can be read")
        # Bytes that can't be shown are written as the characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - shown))}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.surface = [b""] * (max(ranks.values()) + 1)
        for surface, i in ranks.items():
            self.surface[i] = surface
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, units: list[str]) -> list[list[int]]:
        return list(map(self.encoding.encode_ordinary, units))


class PieceTokens:
    """Encoder for a sentence-piece model file that keeps texts as they are."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = model_format.ModelProto.FromString(self.model.serialized_model_proto()).normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models that keep the text as it is can be read")
        self.surface = []
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i).replace("▁", " ")
            if self.model.is_byte(i):
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                self.surface.append(b"")
            elif re.search(f"[^{WHITE}](?!\r)[{WHITE}]|\n", piece):
                raise ValueError("a piece holds white space after another character")
            else:
                self.surface.append(piece.encode())

    def encode(self, units: list[str]) -> list[list[int]]:
        """Ids of parts of texts; a line break in front takes up the space that the model adds."""
        return [ids[2:] for ids in self.model.encode(["\n" + unit for unit in units], num_threads=1)]


def merge(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray):
    """Links (index in A, index in B) of overlapping tokens, and the tokens of each side that end a group.

    The tokens of all texts lie one after another; ``ends_*`` are the offsets
    of their ends in the joined bytes and ``first_a`` the index of each
    text's first A token.
    """
    cuts = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    i = np.union1d(first_a, np.arange(0, len(ends_a), PART))
    i = i[i < len(ends_a)]
    stop = np.append(i[1:], len(ends_a))
    # The B token that holds the first byte of the A token.
    j = np.searchsorted(ends_b, np.append(0, ends_a)[i], side="right")
    linked_a, linked_b = [i[:0]], [j[:0]]
    while len(i):
        linked_a.append(i)
        linked_b.append(j)
        end_a, end_b = ends_a[i], ends_b[j]
        both = end_a == end_b
        cuts[0][i[both]] = cuts[1][j[both]] = True
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return np.concatenate(linked_a), np.concatenate(linked_b), *cuts


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order with their summed counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class Aligner:
    """Both vocabularies and what is needed to align a batch of texts."""

    def __init__(self, a: str, b: str):
        self.a, self.b = ByteTokens(a), PieceTokens(b)
        self.sizes = [np.array([len(s) for s in v.surface]) for v in (self.a, self.b)]
        ids = np.arange(max(map(len, self.sizes))).astype("S")
        self.digits = ids.view(np.uint8).reshape(len(ids), -1)
        self.written = np.char.str_len(ids) + 1
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Each text's ids of both vocabularies, as little-endian 32-bit integers."""
        units = [UNIT.findall(" " + text) if text else [] for text in texts]
        if len(self.known[0]) > REMEMBERED:
            for known in self.known:
                known.clear()
        new = list(set().union(*units).difference(self.known[0]))
        for side, known in zip((self.a, self.b), self.known):
            ids = side.encode(new)
            data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = list(accumulate(4 * len(x) for x in ids))
            known.update(zip(new, [data[i:j] for i, j in zip([0, *ends], ends)]))
        return tuple([b"".join(map(known.__getitem__, parts)) for parts in units] for known in self.known)

    def tokens(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """As ``encode``; no ids for a text that one vocabulary doesn't cover byte by byte."""
        both = self.encode(texts)
        expected = [len(text.encode()) + 1 if text else 0 for text in texts]
        # Only unknown characters and those that stand for a space are changed, and that changes the length.
        covered = np.ones(len(texts), bool)
        for ids, sizes in zip(both, self.sizes):
            flat, upto = _joined(ids)
            covered &= np.diff(np.append(0, np.cumsum(sizes[flat]))[upto], prepend=0) == expected
        return tuple([x if whole else b"" for x, whole in zip(ids, covered.tolist())] for ids in both)

    def links(self, a: np.ndarray, b: np.ndarray, upto_a: np.ndarray):
        """``merge`` for the ids of texts that lie one after another."""
        return merge(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), np.append(0, upto_a))

    def groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, upto: np.ndarray) -> list[bytes]:
        """Each text's groups as decimal ids: A's before a bar, B's behind it, semicolons between groups.

        ``upto`` is the number of tokens of both sides up to each text's end.
        """
        before_b = np.append(0, np.flatnonzero(cut_b) + 1)[np.cumsum(cut_a) - cut_a]
        before_a = (np.flatnonzero(cut_a) + 1)[np.cumsum(cut_b) - cut_b]
        width = self.digits.shape[1]
        out = np.zeros((len(a) + len(b), width + 1), np.uint8)
        sizes = np.zeros(len(out), np.int64)
        for ids, at, last, mark in ((a, np.arange(len(a)) + before_b, cut_a, "|"),
                                    (b, np.arange(len(b)) + before_a, cut_b, ";")):
            out[at, :width] = self.digits[ids]
            out[at, width] = np.where(last, ord(mark), ord(","))
            sizes[at] = self.written[ids]
        ends = np.append(0, np.cumsum(sizes))[upto].tolist()
        data = out[out > 0].tobytes()
        return [data[i:max(i, j - 1)] for i, j in zip([0, *ends], ends)]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(names: tuple[str, str]) -> Aligner:
    if names not in _aligners:
        _aligners[names] = Aligner(*map(SparkFiles.get, names))
    return _aligners[names]


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and their number up to each text's end."""
    return np.frombuffer(b"".join(parts), "<u4").astype(np.int64), np.cumsum([len(p) // 4 for p in parts], dtype=np.int64)


def _align(names: tuple[str, str]):
    schema = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                        ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.binary()), ("b", pa.binary()),
                        ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))])

    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                           for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(names)
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for start, end in slices(np.diff(text_bytes(batch.column("text"))[0]), PIECE):
                part, n = batch.slice(start, end - start), end - start
                ids_a, ids_b = aligner.tokens(part.column("text").to_pylist())
                (a, upto_a), (b, upto_b) = _joined(ids_a), _joined(ids_b)
                at_a, at_b, cut_a, cut_b = aligner.links(a, b, upto_a)
                doc = np.repeat(np.arange(n), np.diff(upto_a, prepend=0))
                yield rows(
                    n, doc_id=part.column("doc_id"), n_a=np.diff(upto_a, prepend=0), n_b=np.diff(upto_b, prepend=0),
                    n_groups=np.bincount(doc[cut_a], minlength=n), n_links=np.bincount(doc[at_a], minlength=n),
                    groups_sha256=[hashlib.sha256(g).hexdigest() if g else ""
                                   for g in aligner.groups(a, b, cut_a, cut_b, upto_a + upto_b)],
                    a=ids_a, b=ids_b)
                # A document counts once for each of its pairs.
                once = np.sort((a[at_a] << ID_BITS | b[at_b]) * n + doc[at_a])
                once = once[np.diff(once, prepend=-1) > 0] // n
                codes, counts = _summed(np.append(codes, once), np.append(counts, np.ones(len(once), np.int64)))
                if len(codes) > HELD_PAIRS:
                    yield rows(1, pairs=[codes], held=[counts])
                    codes, counts = codes[:0], counts[:0]
        if len(codes):
            yield rows(1, pairs=[codes], held=[counts])
    return run


def _rate(names: tuple[str, str], shared: Broadcast):
    """Add one slice of the pairs to each document's sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(names)
        codes, counts, best = shared.value
        for batch in batches:
            for start, end in slices(pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False), PIECE):
                part, n = batch.slice(start, end - start), end - start
                (a, upto), (b, _) = (_joined(part.column(c).to_pylist()) for c in "ab")
                at_a, at_b, _, _ = aligner.links(a, b, upto)
                wanted = a[at_a] << ID_BITS | b[at_b]
                at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                known = codes[at] == wanted
                doc, at = np.repeat(np.arange(n), np.diff(upto, prepend=0))[at_a][known], at[known]
                sums = {"n_best": np.bincount(doc[best[at]], minlength=n),
                        "count_sum": np.bincount(doc, counts[at], n).astype(np.int64)}
                yield pa.RecordBatch.from_arrays(
                    [pc.add(part.column(c), pa.array(sums[c])) if c in sums else part.column(c) for c in part.schema.names],
                    part.schema.names)
    return run


def pair_counts(tokens: DataFrame) -> DataFrame:
    """(pair, n, best): documents that link the two ids, and whether no other B id has more for the A id."""
    counted = (tokens.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "held")).alias("p"))
               .groupBy("p.pairs").agg(F.sum("p.held").alias("n")))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pairs", ID_BITS)))
    return counted.select(F.col("pairs").alias("pair"), "n", (F.col("n") == most).alias("best"))


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Every document's alignment between vocabulary file ``a`` (bytes) and ``b`` (sentence pieces).

    Gives the tokens of both sides, the groups between common ends and their
    hash, the links between overlapping tokens, how many links are the A id's
    most frequent ones in the corpus (``n_best``), and the links' summed
    frequencies (``count_sum``).  Ids are kept as little-endian 32-bit
    integers in ``a`` and ``b``.

    Null and empty texts, and those that a vocabulary can't give back byte by
    byte, have no tokens: all numbers are 0 and the hash is empty.  Rows with
    null or repeated ids are treated like any other; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    for path in (a, b):
        context.addFile(path)
    ship()
    names = os.path.basename(a), os.path.basename(b)
    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(names), TOKENS), "tokens")
    pairs = stored(pair_counts(tokens), "pairs")
    rated = tokens.where("pairs is null").drop("pairs", "held").withColumns({c: F.lit(0).cast("long") for c in SUMS})
    parts = -(-pairs.count() // SLICE_PAIRS)
    for k in range(parts):
        part = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == k).sort("pair").toArrow()
        shared = context.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "n", "best")))
        rated = rated.mapInArrow(_rate(names, shared), rated.schema)
    return rated
