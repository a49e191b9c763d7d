"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All timestamps in the feeds are UTC instants; render them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables and stream progress are written under it, so they survive the loss
    of any executor. It is read from the session and never invented here.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def workspace(spark: SparkSession, source_root: str) -> str:
    """Folder for the tables built from one set of source tables."""
    root = source_root if "://" in source_root else os.path.abspath(source_root)
    key = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/duelstat/{key}"


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Iterative jobs use this for tables rebuilt every pass: the result's plan
    is a plain file scan, so plans stay the same size however many passes
    run (a chain of checkpoints can keep references to earlier plans).
    The files are deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/duelstat/staged/{uuid.uuid4().hex}-{label}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
