"""Expected points against worked values and a double sum over scores."""

import math

import pytest

from matchframe.operators import luck
from conftest import day


def chances(h, a, most=80):
    def share(mean, k):
        return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
    win = sum(share(h, i) * share(a, j) for i in range(most) for j in range(i))
    return win, sum(share(h, i) * share(a, i) for i in range(most))


def test_expected_points(spark, make_matches):
    nan, inf = float("nan"), float("inf")
    rows = [(1, day(0), "A", "B", 0, 1, 1.0, 0.0), (2, day(7), "B", "C", 2, 2, 1.7, 2.4), (3, day(9), "C", "A", 3, 1, 0.0, 0.0),
            (4, day(10), "A", "C", 1, 0, nan, 1.0), (5, day(11), "A", "C", 1, 0, inf, 1.0), (6, day(12), "A", "C", 1, 0, -1.0, 1.0),
            (7, day(13), "A", "C", 1, 0, None, 1.0), (8, day(14), "A", "C", None, None, 1.0, 1.0)]
    got = {r.team: r for r in luck.expected_points(make_matches(rows)).collect()}
    win, draw = chances(1.7, 2.4)
    assert got["A"].expected_points == pytest.approx(2.264241 - 0.0 + 1, abs=1e-6)
    assert got["B"].expected_points == pytest.approx(0.367879 + 3 * win + draw, abs=1e-6)
    assert got["C"].expected_points == pytest.approx(3 * (1 - win - draw) + draw + 1, abs=1e-9)
    assert [(t, got[t].matches, got[t].points) for t in "ABC"] == [("A", 2, 0), ("B", 2, 4), ("C", 2, 4)]
    assert got["B"].luck == pytest.approx(4 - got["B"].expected_points)


def test_means_of_any_size(spark, make_matches):
    rows = [(1, day(0), "A", "B", 0, 1, 1e12, 3.0), (2, day(1), "C", "D", 0, 1, 900.0, 900.0)]
    got = {r.team: r.expected_points for r in luck.expected_points(make_matches(rows)).collect()}
    assert (got["A"], got["B"]) == (3.0, 0.0)
    assert got["C"] == pytest.approx(got["D"], abs=1e-9)
