"""Jobs over the corpus tables, each taking the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.llm.exact_dedup import exact_duplicates
from duelstat.llm.mixing import mix_sources
from duelstat.llm.language_id import learn_prototypes, predict_language
from duelstat.llm.neighbours import nearest_vectors
from duelstat.llm.packing import pack_documents
from duelstat.llm.quality import learn_quality, score_quality
from duelstat.llm.quality_rules import judge_texts
from duelstat.llm.secret_scan import BASE_KINDS, describe_spans, find_secrets
from duelstat.llm.similar_texts import similar_text_groups
from duelstat.llm.text import in_fold, word_count
from duelstat.llm.toxicity import learn_toxicity, score_passages
from duelstat.llm.url_filter import filter_urls, rules_from_text

URL_RULES = """
allow org/
block example.org/es/
block example.org/en/1
allow com/fr/
block com/de/
"""


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return exact_duplicates(read(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by base kind, and all spans."""
    found = find_secrets(read(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in BASE_KINDS],
        F.sha2(describe_spans(base), 256).alias("base_sha256"),
        describe_spans(F.col("spans")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by URL rules and the page's aliases."""
    return filter_urls(read(spark, root, "pages"), rules_from_text(URL_RULES))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mixture that evens out sources, with the epochs that read them."""
    mixed = mix_sources(read(spark, root, "documents"))
    return mixed.select("doc_id", "source", word_count(F.col("text")).alias("n_words"), "mix_epoch", "mix_order")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    found = predict_language(F.col("text"), learn_prototypes(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read(spark, root, "embeddings"), queries=F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document stands in training sequences of 4,096 tokens."""
    return pack_documents(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic; a fifth of them is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = learn_toxicity(docs.where(~held_out), read(spark, root, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_passages(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.size("found.passages").alias("n_passages"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read(spark, root, "documents")
    scored = docs.select("doc_id", score_quality(F.col("text"), learn_quality(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are near copies of each other."""
    return similar_text_groups(read(spark, root, "documents"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Whether every document passes quality rules, fixed ones and those learned from its language and source."""
    return judge_texts(read(spark, root, "documents"))
