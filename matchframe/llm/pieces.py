"""Exact encoding and decoding with a merge-type sentence-piece vocabulary.

The vocabulary merges neighbouring pieces by rank.  Two facts give every
prefix of a text exactly one last piece: cutting an encoding between two
pieces leaves the encoding of the prefix, and a row of pieces is an encoding
exactly if each neighbouring pair is one.  So a table over the prefixes is
filled from left to right.  An automaton over the vocabulary gives the pieces
that end at a position, and the one that is compatible with the last piece
before it is the entry.  Reading the table from the end backwards gives the ids.

No piece holds a space after another character, so a run of spaces with the
word behind it is encoded on its own, and frequent ones are remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from matchframe.llm.tasks import ship

SPACE = "▁"
REMEMBERED = 300_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceTable:
    """Encoder and decoder for one model file."""

    def __init__(self, path: str):
        model = model_format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        norm = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces
                or not norm.escape_whitespaces or not norm.add_dummy_prefix
                or {p.type for p in model.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only merge-type models that keep the text as it is can be read")
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.surface: list[bytes] = []
        self.bytes = [0] * 256
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        for i, piece in enumerate(model.pieces):
            if piece.type == BYTE:
                value = int(piece.piece[3:5], 16)
                self.bytes[value] = i
                self.surface.append(bytes([value]))
            elif piece.type == NORMAL:
                text = piece.piece.replace(SPACE, " ")
                if " " in text.lstrip(" "):
                    raise ValueError("a piece holds a space after another character")
                self.ids[text], self.score[text] = i, piece.score
                self.surface.append(text.encode())
            else:
                self.surface.append(b"" if piece.type == CONTROL else " ⁇ ".encode())
        # Characters that no longer piece holds are encoded on their own.
        alone = "" if any("\n" in p for p in self.ids) else "\n"
        self.unit = re.compile(rf" +[^ {alone}]*|[^ {alone}]+" + ("|\n" if alone else ""))
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, parts: list[str]) -> list[str]:
        """Merge the best-ranked neighbours, the leftmost of equals, until none is a piece."""
        score = self.score
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                rank = score.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart, and whole, beside each other."""
        key = (left, right)
        answer = self.pairs.get(key)
        if answer is None:
            if len(self.pairs) >= 2 * REMEMBERED:
                self.pairs.clear()
            parts = [right] if not left else [left, right]
            answer = self.pairs[key] = self._merged(list(left + right)) == parts
        return answer

    def _encode_unit(self, text: str) -> bytes:
        ends: list[list[str]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ends[end].append(piece)
        last: list[str] = []
        for end, pieces in enumerate(ends):
            for piece in pieces:
                before = end - len(piece)
                if self._compatible(last[before] if before >= 0 else "", piece):
                    last.append(piece)
                    break
            else:
                last.append(text[end])  # not in the vocabulary: bytes
        ids: list[int] = []
        at = len(text)
        while at:
            piece = last[at - 1]
            i = self.ids.get(piece)
            if i is None:
                ids.extend(self.bytes[b] for b in reversed(piece.encode()))
            else:
                ids.append(i)
            at -= len(piece)
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids with the begin and end id, as little-endian 32-bit integers."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        parts = [np.array([self.begin], "<u4").tobytes()]
        if text:
            for unit in self.unit.findall(" " + text.replace(SPACE, " ")):
                ids = known.get(unit)
                if ids is None:
                    ids = self._encode_unit(unit)
                    if len(unit) < 64:
                        known[unit] = ids
                parts.append(ids)
        parts.append(np.array([self.end], "<u4").tobytes())
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, without the space put before its first word."""
        data = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data[data[:1] == b" ":].decode("utf-8", "replace")


_tables: dict[str, PieceTable] = {}


def _table(name: str) -> PieceTable:
    if name not in _tables:
        _tables[name] = PieceTable(SparkFiles.get(name))
    return _tables[name]


def _encode_batches(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(name)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([table.encode(t.as_py() or "") for t in part.column("text")], pa.large_binary())],
                    ["doc_id", "ids"])
    return run


def _digest_batches(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(name)
        for batch in batches:
            ids = [table.encode(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                 pa.array([hashlib.sha256(table.decode(x).encode()).hexdigest() for x in ids])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _share_model(docs: DataFrame, model: str) -> str:
    docs.sparkSession.sparkContext.addFile(model)
    ship()
    return os.path.basename(model)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids): every text's ids as little-endian 32-bit integers.

    A null text counts as empty and gives the begin and end id.  Rows with
    null or repeated ids are encoded like any other; other columns are ignored.
    """
    name = _share_model(docs, model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _encode_batches(name), "doc_id long, ids binary")


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """Number and hash of every text's ids, and the hash of the text decoded from them."""
    name = _share_model(docs, model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_digest_batches(name), RESULT)
