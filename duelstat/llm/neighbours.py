"""Nearest neighbours by exact comparison of blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelstat.session import stage_table

#: Parts of a small table, so that several cores share the work.
LEAST_PARTS = 8
#: Scores that are held at a time.
SCORES = 1 << 22


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def largest_products(held: np.ndarray, ids: np.ndarray, asking: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``asking``, ids and inner products of the ``count`` best ``held`` vectors for each; ties go to the smaller id."""
    found = [(np.empty(0, np.int64), ids[:0], np.empty(0))]
    step = max(1, SCORES // max(len(held), 1))
    width = len(held) // (16 * count)
    for start in range(0, len(asking), step):
        scores = held @ asking[start : start + step].T
        asked = scores.shape[1]
        if width > 1:
            # The best of each stretch are scores themselves, so the last of the ``count`` best of them bounds what can be among the best.
            peaks = scores[: len(held) // width * width].reshape(-1, width, asked).max(1)
            near = np.flatnonzero(scores >= np.partition(peaks, -count, axis=0)[-count])
        else:
            near = np.arange(scores.size)
        row, query = np.divmod(near, asked)
        score = scores.ravel()[near]
        order = np.lexsort((ids[row], -score, query))
        row, query, score = row[order], query[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < count
        found.append((start + query[best], ids[row[best]], score[best]))
    query, near, score = (np.concatenate(x) for x in zip(*found))
    return query, near, score


def nearest_vectors(
    table: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20, block: int = 1 << 24
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Every query is compared with every vector, so none is missed, however large
    the table is or however close its vectors are. The work grows with the number of queries times that
    of vectors. Vectors are dealt at random to parts of at most about ``block`` numbers, and so
    are queries. Each pair of parts is compared on its own, and the best of all parts are merged.

    Equal vectors are searched once. Only the k + 1 smallest keys of a vector can
    be among anyone's nearest, so only those are listed: a vector that fills a third of the
    table costs no more than any other.

    Returns ``query_id``, ``rank`` from 1, the key and ``score`` in double precision; ties go to
    the smaller key. Vectors that are null, zero or hold null or non-finite numbers, rows without a key,
    and vectors of another length than the query's take no part. Of rows that repeat both key and vector, one counts.
    """
    valid = table.where(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).distinct()
    by_vector = Window.partitionBy("vector").orderBy("id")
    listed = stage_table(
        valid.withColumn("nth", F.row_number().over(by_vector)).where(F.col("nth") <= k + 1).groupBy("vector")
        .agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids"), F.size(F.first("vector")).alias("size")),
        "vectors",
    )
    asking = stage_table(
        valid.where("asks").select("id", "vector").join(listed.select("vector", "node"), "vector").select("id", "node"), "queries"
    )
    nodes = listed.select("node", "size", "vector")
    asked = nodes.join(asking.select("node").distinct(), "node")

    def parts(rows: DataFrame) -> int:
        return (rows.agg(F.sum("size")).first()[0] or 0) // block + 1

    held_parts, asked_parts = parts(nodes) + LEAST_PARTS - 1, parts(asked)
    own = lambda n: F.pmod(F.xxhash64("node"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    pairs = nodes.select("*", F.lit(False).alias("asks"), own(held_parts).alias("part"), every(asked_parts).alias("asked_part")).unionByName(
        asked.select("*", F.lit(True).alias("asks"), every(held_parts).alias("part"), own(asked_parts).alias("asked_part"))
    )

    def search(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        asks = group["asks"].to_numpy()
        ids = group["node"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        query, near, score = largest_products(vectors[~asks].astype(float), ids[~asks], vectors[asks].astype(float), k + 1)
        askers, starts = np.unique(query, return_index=True)
        best = pa.StructArray.from_arrays([pa.array(-score), pa.array(near)], ["loss", "node"])
        ends = pa.array(np.append(starts, len(query)).astype(np.int32))
        return pa.table({"asker": ids[asks][askers], "best": pa.ListArray.from_arrays(ends, best)})

    near = pairs.groupBy("size", "part", "asked_part").applyInArrow(search, "asker long, best array<struct<loss:double,node:long>>")
    best = near.groupBy("asker").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k + 1).alias("best"))
    best = best.select("asker", F.inline("best")).select("asker", F.col("node").alias("found"), (-F.col("loss")).alias("score"))

    results = (
        asking.join(best, F.col("node") == F.col("asker"))
        .join(listed.select(F.col("node").alias("found"), "ids"), "found")
        .select(F.col("id").alias("query_id"), F.explode("ids").alias(key), "score")
        .where(F.col("query_id") != F.col(key))
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return results.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
