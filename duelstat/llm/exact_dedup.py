"""Exact duplicates by deterministic naming of text blocks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.llm.text import ascii_lower
from duelstat.session import stage_table


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", block_chars: int = 2048) -> DataFrame:
    """Group equal texts and mark the row that stays in each group.

    A text is cut into blocks of ``block_chars`` characters. Equal blocks are
    brought together by sorting and named by the number of their first
    occurrence. Names of adjacent blocks are then paired and the pairs named in
    the same way, until each text has one name. No hash decides equality: two
    texts share a name only if they are identical after lower-casing A-Z.

    Occurrences are combined before each shuffle, so a block that fills a third
    of the corpus costs no more than any other. Only the first step moves text.

    Returns one row per input row: the key, ``keep_id`` (largest key of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased
    text. A null text counts as empty. If the largest key occurs on several
    equal rows, one of them is kept. Other input columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        ascii_lower(F.coalesce(F.col(text), F.lit(""))).alias("body"),
    )
    cut = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = rows.select(
        "row",
        "key",
        F.sha2("body", 256).alias("sha"),
        F.when(F.col("body") == "", F.array(F.lit(""))).otherwise(cut).alias("blocks"),
    ).select("row", "key", "sha", F.size("blocks").alias("names"), F.posexplode("blocks").alias("place", "block"))
    blocks = blocks.withColumn("seen", F.monotonically_increasing_id())

    first = blocks.groupBy("block").agg(F.min("seen").alias("name"))
    level = stage_table(
        blocks.join(first, "block").select(
            "row", "names", "place", "seen", "name",
            F.when(F.col("place") == 0, F.struct("key", "sha")).alias("head"),
        ),
        "names",
    )
    heads = level.where("place = 0").select("row", "head.*")

    done, depth = [], 0
    longest = level.agg(F.max("names")).first()[0] or 1
    while True:
        done.append(level.where("names = 1").select("row", F.lit(depth).alias("depth"), "name"))
        if longest == 1:
            break
        level = stage_table(_name_pairs(level.where("names > 1")), "names")
        longest, depth = (longest + 1) // 2, depth + 1

    named = reduce(DataFrame.union, done).join(heads, "row")
    groups = named.groupBy("depth", "name").agg(
        F.max(F.struct("key", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["depth", "name"]).select(
        F.col("key").alias(key),
        F.col("keep.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def _name_pairs(level: DataFrame) -> DataFrame:
    """Replace each two adjacent names of a text by one name for the pair."""
    even = F.col("place") % 2 == 0
    pairs = (
        level.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place"))
        .agg(
            F.max(F.ceil(F.col("names") / 2).cast("int")).alias("names"),
            F.max(F.when(even, F.col("seen"))).alias("seen"),
            F.max(F.when(even, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second"),
        )
    )
    first = pairs.groupBy("first", "second").agg(F.min("seen").alias("name"))
    return pairs.join(first, ["first", "second"]).select("row", "names", "place", "seen", "name")
