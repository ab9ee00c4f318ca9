"""Document fingerprints that follow edit distance: minimum hashes that keep the order of the text.

A text is the row of its ``K``-character strings, each numbered by its
occurrence, so that repeats count.  Every lane of the fingerprint orders them
in its own random way, takes the first ``TUPLE`` of them, puts these back into
text order and hashes the result.  Two texts agree in a lane if they share the
same strings in the same order, which gets less likely with every edit and
with every passage that moves; the share of equal lanes is their likeness.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.llm.tasks import ship

K, TUPLE, LANES = 4, 2, 64
BLOCK = 2048  # strings that are ordered at once

_FACTORS = np.random.default_rng(29).integers(0, 2**31, (LANES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_EVERY = np.arange(LANES)
_LAST = np.iinfo(np.uint32).max


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _strings(text: str) -> np.ndarray:
    """Hashes of all strings of ``K`` characters; a shorter text is one string."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    size = min(K, len(points))
    h = np.zeros(len(points) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + points[i:i + len(h)]
    return _mix(h)


def _numbered(h: np.ndarray) -> np.ndarray:
    """The hashes again, different for each occurrence of a string."""
    # Sorting hash and place as one number keeps equal strings in text order.
    places = np.uint64((1 << len(h).bit_length()) - 1)
    at = np.arange(len(h), dtype=np.uint64)
    ordered = np.sort(h & ~places | at)
    order, ordered = ordered & places, ordered & ~places
    first = np.maximum.accumulate(np.where(np.append(True, ordered[1:] != ordered[:-1]), at, np.uint64(0)))
    occurrence = np.empty_like(at)
    occurrence[order.astype(np.int64)] = at - first
    return ((h + occurrence * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(32)).astype(np.uint32)


def lanes(text: str) -> np.ndarray:
    """The fingerprint as one 16-bit number for each lane."""
    h = _strings(text)
    if not len(h):
        return np.zeros(LANES, np.uint16)
    numbered = _numbered(h)
    # Places in the lanes' orders and in the text, of the strings that come first in each block.
    least, where = [], []
    for start in range(0, len(h), BLOCK):
        places = numbered[start:start + BLOCK] * _FACTORS
        for _ in range(min(TUPLE, places.shape[1])):
            at = places.argmin(axis=1)
            least.append(places[_EVERY, at])
            where.append(at + start)
            places[_EVERY, at] = _LAST
    least, where = np.array(least), np.array(where)
    if len(least) > TUPLE:
        where = np.take_along_axis(where, np.argsort(least, axis=0, kind="stable")[:TUPLE], 0)
    out = np.zeros(LANES, np.uint64)
    for at in np.sort(where, axis=0):
        out = _mix(out * np.uint64(3) + h[at])
    return (out >> np.uint64(48)).astype(np.uint16)


def fingerprint(text: Column) -> Column:
    """Every text's fingerprint in hexadecimal digits, four for each lane.

    Equal texts have equal fingerprints.  A null text counts as empty.
    """
    ship()

    def digits(texts: pa.Array) -> pa.Array:
        return pa.array([lanes(t.as_py() or "").astype(">u2").tobytes().hex() for t in texts], pa.string())
    return F.arrow_udf(digits, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal lanes of two fingerprints, 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(LANES - 1)),
                    lambda i: F.substr(a, i * 4 + 1, F.lit(4)) == F.substr(b, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(LANES))
