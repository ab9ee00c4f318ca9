import random

import numpy as np

from matchframe.llm import vector_dedup as vd
from matchframe.llm.components import components


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    r = random.Random(9)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(129, 5)]
    links += [(r.randint(200, 400), r.randint(200, 400)) for _ in range(120)]
    frame = spark.createDataFrame([*links, (7, 7), (None, 3)], "a long, b long")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {x.id: x.component for x in components(frame).collect()} == smallest_reachable(nodes, [l for l in links])
    assert components(frame.limit(0)).count() == 0


def test_recall_at_the_threshold():
    r = np.random.default_rng(1)
    a, noise = r.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(1, keepdims=True) * a
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    b = vd.COSINE * a + np.sqrt(1 - vd.COSINE ** 2) * noise
    met = [bool(set(x) & set(y)) for x, y in zip(vd.buckets(a), vd.buckets(b))]
    assert np.mean(met) >= 0.95


def cell_rows(x, ids):
    n = len(ids)
    zeros = np.zeros(n, np.int64)
    return {"vec_id": np.array(ids), "copies": zeros + 1, "vector": x, "part": zeros, "i": zeros, "j": zeros,
            "bucket": zeros + 5, "buckets": np.tile([5], (n, 1))}


def test_chain_whose_inner_link_joins_two_smaller_ids():
    # On a circle, each vector is linked only to its neighbours: 1 - 10 - 11 - 2.
    turn = np.arange(4) * 0.3
    rows = cell_rows(np.stack([np.cos(turn), np.sin(turn)], 1), [1, 10, 11, 2])
    ids, linked, reached = vd._large_cell(rows)
    assert dict(zip(ids.tolist(), linked.tolist())) == {1: 1, 10: 2, 11: 2, 2: 1}
    assert set(reached.tolist()) == {1}
    pairs = {(a, b) for x, _, y in vd._small_cells(np.zeros(4, int), rows) for a, b in zip(x.tolist(), y.tolist())}
    assert pairs == {(1, 10), (10, 1), (10, 11), (11, 10), (11, 2), (2, 11)}


def test_matches_brute_force(spark, monkeypatch):
    r = np.random.default_rng(2)
    rows = []
    for centre in r.normal(size=(12, 16)):
        for _ in range(8):
            rows.append((centre + r.normal(size=16) * r.choice([0.01, 0.15])).astype(np.float32).tolist())
    rows += [rows[0]] * 5 + [[0.0] * 16, None, [], [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    labels = [i // 40 for i in range(len(rows))]
    labels[3] = None
    table = [(i, v, l, 1) for i, (v, l) in enumerate(zip(rows, labels))] + [(None, rows[0], 0, 1)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, copies int")

    def unit(v):
        x = np.array([np.nan if y is None else y for y in v or [0.0]], float)
        return x / np.linalg.norm(x) if np.isfinite(x).all() and x.any() else None
    units = [unit(v) for v in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if labels[i] is not None and labels[i] == labels[j] and units[i] is not None and units[j] is not None
             and len(units[i]) == len(units[j]) and units[i] @ units[j] >= vd.COSINE]
    expected = smallest_reachable(range(len(rows)), links)
    for size, small in ((vd.CELL_ROWS, vd.SMALL), (3, vd.SMALL), (3, 1), (vd.CELL_ROWS, 1)):
        monkeypatch.setattr(vd, "CELL_ROWS", size)
        monkeypatch.setattr(vd, "SMALL", small)
        got = {x.vec_id: x for x in vd.near_duplicates(frame).collect()}
        found = sum(got[i].n_links for i in range(len(rows)))
        assert 0.9 * 2 * len(links) <= found <= 2 * len(links)
        assert sum(got[i].component_id == expected[i] for i in expected) >= 0.97 * len(rows)
        assert got[None].component_id is None and got[None].kept
    assert vd.near_duplicates(frame.limit(0)).count() == 0
