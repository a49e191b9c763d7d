"""Prepare a training corpus: filter, deduplicate, mix and pack its documents.

``run(spark, root)`` applies ``STAGES`` in turn to the table ``documents`` under
``root``. Each stage reads the table that the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.llm.exact_dedup import exact_duplicates
from duelstat.llm.mixing import mix_sources
from duelstat.llm.packing import pack_documents
from duelstat.llm.similar_texts import similar_text_groups
from duelstat.llm.toxicity import learn_toxicity, score_passages
from duelstat.session import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not. Null and empty texts stay."""
    model = learn_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(score_passages(F.col("text"), model)["score"] < 0.5)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Rows by number, and the new column's name: document ids may be null or repeat. They are written once, as numbers change with the splits of a scan."""
    row = "row"
    while row.lower() in (c.lower() for c in docs.columns):
        row += "_"
    return stage_table(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id. Null texts count as empty, and empty ones as equal."""
    rows, row = _numbered(docs)
    found = exact_duplicates(rows.select(F.struct("doc_id", row).alias("id"), "text"), key="id")
    return rows.join(found.where("not kept").select(F.col("id")[row].alias(row)), row, "left_anti").drop(row)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies. Null texts and those without words are copies of none."""
    rows, row = _numbered(docs)
    found = similar_text_groups(rows, key=row)
    return rows.join(found.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").drop(row)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Even out the sources by repeating documents of small ones; each document stays at least once, whatever its text."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents in training sequences. Null and empty texts hold only the end mark."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
