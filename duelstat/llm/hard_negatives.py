"""Mine hard negatives: vectors of another label that score almost as high as an anchor's best matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelstat.session import stage_table

#: Anchors under one spanning tree, and candidates whose bounds are held at a time.
TREE = 1024
HELD = 4096
#: Parts of a small table, so that several cores share the work.
LEAST_PARTS = 8

FOUND = "anchor long, wish int, id long, score double"


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """Anchors with their parent and their distance from it, each after its parent, along a minimum spanning tree.

    Distances are rounded up, so that bounds made from them hold.
    """
    square = np.einsum("ij,ij->i", anchors, anchors)
    nearest, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    left, tree = np.ones(len(anchors), bool), []
    for _ in anchors:
        node = int(np.flatnonzero(left)[np.argmin(nearest[left])])
        left[node] = False
        tree.append((node, int(parent[node]), float(np.sqrt(nearest[node]))))
        apart = np.maximum(square + square[node] - 2 * (anchors @ anchors[node]), 0) + 1e-12 * (square + square[node])
        closer = left & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], node
    return tree


def scores_in_reach(tree: list[tuple[int, int, float]], anchors: np.ndarray, vectors: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the vectors whose score can lie within its ``limits``, and those scores.

    By Cauchy and Schwarz, a vector's score moves from parent to child by at most their distance times the
    vector's norm. Only vectors whose bounds overlap the limits are scored; the others pass their wider bounds on.
    ``limits`` may change between steps.
    """
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * (1 + 1e-12)
    low, high = np.empty((2, len(anchors), len(vectors)))
    for node, parent, distance in tree:
        if parent < 0:
            low[node], high[node] = -np.inf, np.inf
            near = np.arange(len(vectors))
        else:
            low[node], high[node] = low[parent] - distance * norms, high[parent] + distance * norms
            near = np.flatnonzero((high[node] >= limits[node, 0]) & (low[node] <= limits[node, 1]))
        scores = (vectors @ anchors[node])[near] if 2 * len(near) > len(vectors) else vectors[near] @ anchors[node]
        low[node, near] = high[node, near] = scores
        yield node, near, scores


def best_in_ranges(
    anchors: np.ndarray, anchor_labels: np.ndarray, anchor_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray,
    vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, same: bool, count: int,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Anchor, range, ids and scores of the ``count`` best vectors within each anchor's score ranges.

    ``lows`` and ``highs`` hold a row per anchor and a column per range; a range from infinity up is none. Only vectors
    of the anchor's own label count if ``same``, else only others. Ties go to the smaller id.
    """
    for top in range(0, len(anchors), TREE):
        own = slice(top, top + TREE)
        tree, low, high = spanning_tree(anchors[own]), lows[own].copy(), highs[own]
        none = np.empty(0, np.int64), np.empty(0)
        best = [[none] * low.shape[1] for _ in low]
        for start in range(0, len(vectors), HELD):
            part = slice(start, start + HELD)
            limits = np.stack([low.min(1), high.max(1)], 1)
            for node, near, scores in scores_in_reach(tree, anchors[own], vectors[part], limits):
                fits = (scores >= limits[node, 0]) & (scores <= limits[node, 1])
                near, scores = start + near[fits], scores[fits]
                fits = ((labels[near] == anchor_labels[top + node]) == same) & (ids[near] != anchor_ids[top + node])
                near, scores = ids[near[fits]], scores[fits]
                if not len(near):
                    continue
                for wish in range(low.shape[1]):
                    fits = (scores >= low[node, wish]) & (scores <= high[node, wish])
                    found = np.concatenate([best[node][wish][0], near[fits]]), np.concatenate([best[node][wish][1], scores[fits]])
                    order = np.lexsort((found[0], -found[1]))[:count]
                    best[node][wish] = found[0][order], found[1][order]
                    if len(order) == count:
                        low[node, wish] = max(low[node, wish], found[1][order[-1]])
        yield from ((top + node, wish, *found) for node, wishes in enumerate(best) for wish, found in enumerate(wishes) if len(found[0]))


def _search(held: DataFrame, asked: DataFrame, same: bool, count: int, block: int) -> DataFrame:
    """The best rows of each part of ``held`` for every range of every anchor in ``asked``."""

    def parts(rows: DataFrame) -> int:
        return (rows.agg(F.sum(F.size("vector"))).first()[0] or 0) // block + 1

    held_parts, asked_parts = parts(held) + LEAST_PARTS - 1, parts(asked)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = held.select("*", F.lit(None).cast(asked.schema["ranges"].dataType).alias("ranges"), own(held_parts).alias("part"), every(asked_parts).alias("asked_part")).unionByName(
        asked.select("*", every(held_parts).alias("part"), own(asked_parts).alias("asked_part"))
    )

    def search(group: pa.Table) -> pa.Table:
        asks = group["ranges"].is_valid().to_numpy()
        ids, labels = group["id"].to_numpy(), group["label"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float)
        ranges = group["ranges"].combine_chunks().drop_null()
        counts = ranges.value_lengths().to_numpy()
        lows, highs = np.full((2, len(counts), counts.max(initial=1)), np.inf)
        at = np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        lows[at], highs[at] = (ranges.flatten().field(i).to_numpy() for i in (0, 1))
        highs[np.isinf(lows) & (lows > 0)] = -np.inf
        rows = [
            (ids[asks][anchor], wish, i, s)
            for anchor, wish, found, scores in best_in_ranges(
                vectors[asks], labels[asks], ids[asks], lows, highs, vectors[~asks], labels[~asks], ids[~asks], same, count
            )
            for i, s in zip(found, scores)
        ]
        columns = zip(*rows) if rows else [[]] * 4
        types = pa.int64(), pa.int32(), pa.int64(), pa.float64()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "wish", "id", "score"])

    return pairs.withColumn("size", F.size("vector")).groupBy("size", "part", "asked_part").applyInArrow(search, FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    table: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    block: int = 1 << 22,
) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best vectors of other labels that score a bit lower.

    Scores are inner products with the anchor, in double precision. An anchor's positives are its ``positives`` best other rows
    of its label. Each positive's negatives are the ``negatives`` best rows of other labels that score from
    ``least`` to ``most`` percent of the positive. Ties go to the smaller key.

    Anchors and candidates are dealt to parts of at most about ``block`` numbers, and each pair of parts is searched
    on its own: a spanning tree over the anchors bounds a candidate's score at one anchor by that at its parent, so that only
    candidates that may fall in a wanted range are scored. The result is exact. Where anchors lie close together, most
    candidates are ruled out; where they don't, each anchor is compared with nearly all of them.

    Rows with a null key, label or vector, an empty vector, or a null or non-finite component take no part, and vectors are only compared with
    those of their own length. Of rows that repeat a key, the one with the smallest label and vector counts. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(key).alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & whole)
    rows = stage_table(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*"), "vectors")
    held, asked = rows.drop("asks"), rows.where("asks").drop("asks")

    score_range = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    anything = F.array(score_range(F.lit(float("-inf")), F.lit(float("inf"))))
    best = stage_table(_ranked(_search(held, asked.withColumn("ranges", anything), True, positives, block), positives), "positives")

    by_rank = F.array_sort(F.collect_list(F.struct("rank", score_range(F.col("score") * least / 100, F.col("score") * most / 100).alias("range"))))
    wanted = best.where(F.col("score") * least <= F.col("score") * most).groupBy(F.col("anchor").alias("id")).agg(by_rank["range"].alias("ranges"))
    found = _ranked(_search(held, asked.join(wanted, "id"), False, negatives, block), negatives)
    matches = best.select("anchor", (F.col("rank") - 1).alias("wish"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(matches, ["anchor", "wish"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
