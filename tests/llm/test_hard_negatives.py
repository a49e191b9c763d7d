"""Hard negatives on small made-up vectors, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from duelstat.llm import hard_negatives
from duelstat.llm.hard_negatives import mine_hard_negatives

SHAPE = "vec_id long, embedding array<double>, label int, id string, anchor string, vector string"


def brute_force(vectors, labels, anchors, positives=5, negatives=3):
    found = set()
    for a in anchors:
        score = vectors @ vectors[a]
        order = sorted((i for i in range(len(vectors)) if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:negatives], 1)}
    return found


def mined(spark, vectors, labels, extra=(), **options):
    rows = [(i, v.astype(float).tolist(), int(l), "x", "x", "x") for i, (v, l) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows + [(*e, "x", "x", "x") for e in extra], SHAPE)
    return [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 5 == 0, **options).collect()]


@pytest.mark.parametrize("spread", [1, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "TREE", 16)
    monkeypatch.setattr(hard_negatives, "HELD", 50)
    rng = np.random.default_rng(spread)
    vectors = np.repeat(rng.integers(-100, 100, (30, 6)), 10, axis=0) + rng.integers(-spread, spread + 1, (300, 6))
    vectors[20:60] = vectors[20]
    vectors[70] = 0
    labels = rng.integers(0, 4, 300)
    extra = [(1000, None, 1), (1005, [1.0] * 6, None), (1010, [float("nan")] * 6, 1), (1015, [None] * 6, 1), (None, [9.0] * 6, 1), (1020, [], 2), (1025, [5.0] * 3, 2), (0, vectors[0].astype(float).tolist(), int(labels[0]))]
    found = mined(spark, vectors, labels, extra, block=600)
    assert len(found) == len(set(found)) and set(found) == brute_force(vectors, labels, range(0, 300, 5))


def test_close_anchors_rule_out_most_candidates():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(2, 16)) * 100
    anchors, vectors = centres[0] + rng.normal(size=(50, 16)), np.concatenate([centres[0] + rng.normal(size=(50, 16)), centres[1] + rng.normal(size=(950, 16))])
    scores = anchors @ vectors.T
    limits = np.stack([scores[:, :50].min(1), np.full(50, np.inf)], 1)
    scored = 0
    for node, near, found in hard_negatives.scores_in_reach(hard_negatives.spanning_tree(anchors), anchors, vectors, limits):
        assert set(np.flatnonzero(scores[node] >= limits[node, 0])) <= set(near) and np.allclose(found, scores[node, near])
        scored += len(near)
    assert scored < 0.1 * scores.size


def test_the_tree_spans_all_anchors_at_least_length():
    points = np.array([[0.0], [1], [3], [3], [10]])
    tree = hard_negatives.spanning_tree(points)
    assert sorted(n for n, _, _ in tree) == [0, 1, 2, 3, 4] and tree[0][1] == -1
    assert sum(d for _, p, d in tree if p >= 0) == pytest.approx(10, abs=1e-3)


def test_tables_without_pairs(spark):
    ones = np.ones((6, 2))
    assert mined(spark, ones[:0], []) == [] and mined(spark, ones, range(6)) == [] and mined(spark, ones, [1] * 6) == []
