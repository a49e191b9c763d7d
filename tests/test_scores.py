"""Chances of two log-normal scores, against a plain double sum."""

import numpy as np
import pytest

from duelstat.functions import scores


def plain(limit, first, second, sign):
    """Sum of the joint density over a fine grid of both normal variables."""
    z = np.linspace(-7, 7, 2801)
    weight = np.exp(-z ** 2 / 2) / np.exp(-z ** 2 / 2).sum()
    a, b = (np.exp(m + s * z) - 1 for m, s in (first, second))
    return sum(w * weight[a + sign * y > limit].sum() for w, y in zip(weight, b))


@pytest.mark.parametrize("sign", [-1, 1])
def test_chances_and_medians_agree_with_a_plain_sum(sign):
    cases = [((3.3, 0.5), (3.0, 0.6), 3.5), ((2.0, 0.3), (3.9, 0.4), -20.5), ((3.0, 1.2), (3.0, 0.2), 45.0), ((3.2, 0.05), (3.2, 0.05), 0.5)]
    first, second = (np.array([c[i] for c in cases]) for i in (0, 1))
    found = scores.chance_above(np.array([c[2] for c in cases]), first, second, sign)
    assert found == pytest.approx([plain(limit, a, b, sign) for a, b, limit in cases], abs=0.005)
    medians = scores.median_score(first, second, sign)
    assert [plain(m, a, b, sign) for m, (a, b, _) in zip(medians, cases)] == pytest.approx([0.5] * 4, abs=0.005)


def test_a_higher_line_never_raises_the_chance():
    lines = np.linspace(-5, 200, 500)
    sides = np.tile([3.1, 0.5], (500, 1))
    for sign in (-1, 1):
        found = scores.chance_above(lines, sides, sides, sign)
        assert (np.diff(found) <= 1e-15).all() and 0 <= found.min() and found.max() <= 1 + 1e-9


def test_equal_sides_are_even():
    sides = np.array([[3.0, 0.5]])
    assert scores.median_score(sides, sides, -1) == pytest.approx([0], abs=1e-6)


def test_lines_may_be_missing(spark):
    rows = spark.createDataFrame([(None, 3.0, 0.5, 3.0, 0.5), (0.0, 3.0, 0.5, 3.0, 0.5)], "line double, a double, b double, c double, d double")
    found = rows.select(scores.margin_above("line", "a", "b", "c", "d").alias("p")).collect()
    assert found[0].p is None and found[1].p == pytest.approx(0.5)
