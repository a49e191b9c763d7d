"""Keyed Parquet tables in parts, of which a write replaces only those that it touches.

A part is all rows with the same values in some whole-number columns, such as season and week. A write puts the new
state of the touched parts into a folder of its own and then adds one line per part to the manifest, in a single file. Readers take each
part from the folder that the manifest named last. A write that stops halfway is never named, so the table stays as it was.
A key must always come with the same values in the columns that make the parts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from duelstat.session import stage_table
from duelstat.sources import store

MANIFEST = "write long, folder string, part string, shape string"
#: Rows that a first load aims to put into one file, and to sort at a time.
ROWS_PER_FILE = 200_000


def _parts(spark: SparkSession, path: str) -> list:
    """The folder that holds each part now; their number is that of seasons and weeks, not of rows."""
    manifest = store.read_insert_table(spark, f"{path}/_parts")
    if manifest is None:
        return []
    return manifest.groupBy("part").agg(F.max(F.struct("write", "folder", "shape")).alias("last")).select("part", "last.*").collect()


def read(spark: SparkSession, path: str, only: set[str] | None = None) -> DataFrame | None:
    """The table as it stands, or the named parts of it; None if there are none."""
    folders: dict[tuple[str, str], list[str]] = {}
    for p in _parts(spark, path):
        if only is None or p["part"] in only:
            folders.setdefault((p["folder"], p["shape"]), []).append(p["part"])
    table = None
    for (folder, shape), parts in sorted(folders.items()):
        base = f"{path}/{folder}"
        rows = spark.read.schema(StructType.fromJson(json.loads(shape))).option("basePath", base).parquet(*[f"{base}/{p}" for p in sorted(parts)])
        table = rows if table is None else table.unionByName(rows, allowMissingColumns=True)
    return table


def _names(rows: DataFrame, by: Sequence[str]) -> set[str]:
    """Names of the parts in which the rows lie."""
    if not all(isinstance(rows.schema[c].dataType, IntegralType) for c in by):
        raise ValueError("parts are made by whole-number columns")
    value = lambda v: "__HIVE_DEFAULT_PARTITION__" if v is None else v
    return {"/".join(f"{c}={value(r[c])}" for c in by) for r in rows.select(*by).distinct().collect()}


def _next_folder(spark: SparkSession, path: str) -> tuple[int, str]:
    write = max((p["write"] for p in _parts(spark, path)), default=0) + 1
    return write, f"{write:08d}-{uuid.uuid4().hex}"


def _publish(spark: SparkSession, path: str, write: int, folder: str, parts: set[str], shape: StructType) -> None:
    lines = [(write, folder, part, shape.json()) for part in sorted(parts)]
    spark.createDataFrame(lines, MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/_parts")


def _replace(spark: SparkSession, path: str, parts: set[str], rows: DataFrame, by: Sequence[str]) -> None:
    write, folder = _next_folder(spark, path)
    rows.repartition(*by, F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.partitionBy(*by).parquet(f"{path}/{folder}")
    _publish(spark, path, write, folder, parts, rows.schema)


def _load_first(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], order: str, by: Sequence[str]) -> int:
    """Store each key's earliest row where no row of its part is stored yet; returns the number of rows.

    Whole rows are shuffled once, to the file that they belong to, and the earliest is found there. Only keys that were
    delivered for several parts are brought together by themselves. These are told by hashes, so a clash costs time only.
    The number of tasks follows the number of rows, so that what a task sorts fits into its memory however large the load is.
    """
    largest, total = batch.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    if not largest:
        return 0
    tasks = max(total // ROWS_PER_FILE + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    place, part = F.xxhash64(*keys), F.xxhash64(*by, *[F.col(c).isNull() for c in by])
    places = batch.select(place.alias("_place"), part.alias("_part")).repartition(tasks, "_place")
    parts_of_key = places.groupBy("_place").agg(F.min("_part").alias("_low"), F.max("_part").alias("_high"))
    moved = stage_table(parts_of_key.where("_low != _high").select("_place"), "moved")
    rows = batch.withColumn("_place", place)
    settled = rows.join(moved, "_place", "left_anti").withColumn("_file", F.pmod("_place", F.lit(largest // ROWS_PER_FILE + 1))).drop("_place")
    write, folder = _next_folder(spark, path)
    target = f"{path}/{folder}"
    first = store.first_by_key(settled.repartition(tasks, *by, "_file"), [*by, "_file", *keys], order)
    first.select(*batch.columns).write.partitionBy(*by).parquet(target)
    if not moved.isEmpty():
        several = rows.join(moved, "_place", "left_semi").drop("_place")
        store.first_by_key(several, keys, order).select(*batch.columns).write.mode("append").partitionBy(*by).parquet(target)
    stored = spark.read.schema(batch.schema).parquet(target)
    _publish(spark, path, write, folder, _names(stored, by), batch.schema)
    return stored.count()


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str], by: Sequence[str],
           ingested_col: str | None = "_ingested_at") -> DataFrame:
    """Insert new keys and overwrite only ``update_cols`` of existing ones, like the upsert of whole tables.

    ``batch`` must hold one row per key. Returns the table.
    """
    if ingested_col:
        batch = batch.withColumn(ingested_col, F.current_timestamp())
    touched = _names(batch, by)
    if touched:
        current = read(spark, path, touched)
        _replace(spark, path, touched, batch if current is None else store.upserted(current, batch, keys, update_cols, ingested_col), by)
    table = read(spark, path)
    return batch if table is None else table.select(*batch.columns, *[c for c in table.columns if c not in batch.columns])


def merge_earliest(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], order: str, by: Sequence[str]) -> int:
    """Keep, for every key, the row with the smallest ``order`` ever delivered; returns the number of rows inserted or replaced.

    A batch that brings nothing new or earlier, such as a replayed one, writes nothing.
    """
    current = read(spark, path, _names(batch, by))
    if current is None:
        return _load_first(spark, path, batch, keys, order, by)
    fresh = store.first_by_key(batch, keys, order).cache()
    stored = current.select(*keys, F.col(order).alias("_stored"), F.lit(True).alias("_known"))
    news = fresh.join(stored, list(keys), "left").where(F.col("_known").isNull() | (F.col(order) < F.col("_stored"))).drop("_stored", "_known")
    count = news.count()
    touched = _names(news, by)
    if count:
        current = read(spark, path, touched)
        rows = news if current is None else current.join(news.select(*keys), list(keys), "left_anti").unionByName(news)
        _replace(spark, path, touched, rows, by)
    fresh.unpersist()
    return count
