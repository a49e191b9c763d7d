"""Keyed writes to Parquet tables in the shared folder.

Two rules cover every source:

* ``insert_new``: rows whose key is not in the table yet are appended; the
  first delivery of a key wins and later ones are ignored. Appends are new
  files, so an interrupted write is simply retried and the anti-join makes a
  replay a no-op.
* ``upsert``: new keys are inserted; for existing keys only the listed columns
  are overwritten, even with NULL. The table is rewritten copy-on-write into a
  new version folder and a one-row-per-version manifest names the current one,
  so a reader never sees a half-written table and a path is never overwritten
  while it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def first_by_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    Deliveries that tie on (key, order) but differ are resolved by the rest of
    the row, compared column by column in table order (NULL first), so the
    choice is the same on every run and every partitioning.
    """
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min(F.struct(F.col(order).alias("_order"), *rest)).alias("_first"))
            .select(*keys, *[F.col("_first")[c].alias(c) for c in rest]))


def read_insert_table(spark: SparkSession, path: str) -> DataFrame | None:
    return _try_read(spark, path)


def insert_new(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
               order: str | None = None) -> int:
    """Append rows with unseen keys; returns the number of rows appended."""
    fresh = first_by_key(batch, keys, order) if order else batch.dropDuplicates(list(keys))
    current = _try_read(spark, path)
    if current is not None:
        fresh = fresh.join(current.select(*keys), list(keys), "left_anti")
    fresh = fresh.cache()
    n = fresh.count()
    if n or current is None:
        fresh.write.mode("append").parquet(path)
    fresh.unpersist()
    return n


def _manifest(spark: SparkSession, path: str) -> DataFrame | None:
    return _try_read(spark, f"{path}/_manifest")


def current_version(spark: SparkSession, path: str) -> int | None:
    m = _manifest(spark, path)
    if m is None:
        return None
    row = m.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    v = current_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path}/v={v}")


def upserted(current: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str], ingested_col: str | None) -> DataFrame:
    """``current`` with the new keys of ``batch``, and with ``update_cols`` of its other keys overwritten."""
    keep = [c for c in current.columns if c not in keys]
    b = batch.withColumn("_in_batch", F.lit(True))
    cur = current.withColumn("_in_current", F.lit(True))
    j = cur.join(b, list(keys), "full_outer")
    cols = []
    refreshed = set(update_cols) | ({ingested_col} if ingested_col else set())
    for c in keep:
        if c in refreshed:
            cols.append(F.when(b["_in_batch"], b[c]).otherwise(cur[c]).alias(c))
        elif c in batch.columns:
            cols.append(F.when(cur["_in_current"], cur[c]).otherwise(b[c]).alias(c))
        else:
            cols.append(cur[c].alias(c))
    return j.select(*keys, *cols)


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str], ingested_col: str | None = "_ingested_at") -> DataFrame:
    """Insert new keys and overwrite only ``update_cols`` of existing keys.

    ``batch`` must hold one row per key. Returns the new current table.
    """
    if ingested_col:
        batch = batch.withColumn(ingested_col, F.current_timestamp())
    current = read_versioned(spark, path)
    if current is None:
        merged = batch
    else:
        merged = upserted(current, batch, keys, update_cols, ingested_col)
    version = (current_version(spark, path) or 0) + 1
    merged.write.mode("overwrite").parquet(f"{path}/v={version}")
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{path}/_manifest")
    return spark.read.parquet(f"{path}/v={version}")


def publish(spark: SparkSession, path: str, table: DataFrame) -> DataFrame:
    """Store ``table`` as the new current version; earlier versions stay for those who still read them."""
    version = (current_version(spark, path) or 0) + 1
    table.write.parquet(f"{path}/v={version}")
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{path}/_manifest")
    return spark.read.parquet(f"{path}/v={version}")


def update_columns(spark: SparkSession, path: str, values: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fill ``columns`` of a stored table by key, adding those that it lacks, and return the table.

    Its rows and all other columns stay as they are. Rows whose key ``values`` lacks get NULL, and keys
    that the table lacks are left out. ``values`` must hold one row per key. If nothing would change, no version is written.
    """
    current = read_versioned(spark, path)
    if current is None:
        raise ValueError(f"no table is stored at {path}")
    if not values.groupBy(*keys).count().where("count > 1").isEmpty():
        raise ValueError("values must hold one row per key")
    filled = current.drop(*columns).join(values.select(*keys, *columns), list(keys), "left")
    if set(columns) <= set(current.columns):
        old = current.select(*keys, F.struct(*columns).alias("_old"))
        new = values.select(*keys, F.struct(*columns).alias("_new"))
        blank = F.struct(*[F.lit(None).cast(values.schema[c].dataType).alias(c) for c in columns])
        if old.join(new, list(keys), "left").where(F.col("_old") != F.coalesce("_new", blank)).isEmpty():
            return current
    return publish(spark, path, filled)


def merge_earliest(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], order: str) -> int:
    """Keep, for every key, the row with the smallest ``order`` ever delivered.

    The common case (a key not stored yet) is an append to the current
    version, which a replayed batch repeats as a no-op because of the anti-
    join. Only when a batch brings an earlier delivery of a stored key (a late
    file holding an older record) is the table rewritten, copy-on-write, into a
    new version. Returns the number of rows inserted or replaced.
    """
    fresh = first_by_key(batch, keys, order).cache()
    current = read_versioned(spark, path)
    if current is None:
        fresh.write.mode("overwrite").parquet(f"{path}/v=1")
        spark.createDataFrame([(1,)], "version int").write.mode("append").parquet(f"{path}/_manifest")
        n = fresh.count()
        fresh.unpersist()
        return n
    stored = current.select(*keys, F.col(order).alias("_stored_order"))
    j = fresh.join(stored, list(keys), "left")
    unseen = j.where(F.col("_stored_order").isNull()).drop("_stored_order")
    earlier = j.where(F.col(order) < F.col("_stored_order")).drop("_stored_order").cache()
    n_earlier = earlier.count()
    if n_earlier == 0:
        n = unseen.count()
        if n:
            v = current_version(spark, path)
            unseen.write.mode("append").parquet(f"{path}/v={v}")
        fresh.unpersist()
        earlier.unpersist()
        return n
    v = current_version(spark, path)
    kept = current.join(earlier.select(*keys), list(keys), "left_anti")
    merged = kept.unionByName(unseen).unionByName(earlier)
    merged.write.mode("overwrite").parquet(f"{path}/v={v + 1}")
    spark.createDataFrame([(v + 1,)], "version int").write.mode("append").parquet(f"{path}/_manifest")
    n = unseen.count() + n_earlier
    fresh.unpersist()
    earlier.unpersist()
    return n
