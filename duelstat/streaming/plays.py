"""Incremental load of play deliveries with Structured Streaming.

Deliveries land as Parquet files; a file stream picks up each new file once,
and ``foreachBatch`` merges the micro-batch into the play table by play id,
keeping the earliest-received delivery. The stream's checkpoint records which
files were processed, so a stopped job resumes where it left off, and the
keyed merge makes a replayed micro-batch change nothing. Only weeks that a batch touches are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelstat.sources import feeds, partitions


def ingest_plays(spark: SparkSession, landing: str, table: str, checkpoint: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> None:
    """Process every delivery file under ``landing`` (matching ``pattern``, in
    any subfolder) not seen yet, then stop (``availableNow``)."""
    schema = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
              .parquet(landing).schema)
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        partitions.merge_earliest(batch.sparkSession, table, feeds.stage_plays(batch), ["play_id"], "received_at", ["season", "week"])

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def play_table(spark: SparkSession, table: str) -> DataFrame:
    """The play table as it stands."""
    return partitions.read(spark, table)
