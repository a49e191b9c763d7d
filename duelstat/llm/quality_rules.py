"""Judge texts by quality rules whose cutoffs follow each language and source."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.session import stage_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: Words of a passage that counts as repeated when it comes twice.
WINDOW = 8

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Measures that get cutoffs of their own, and the least spread that each is taken to have.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 0.5),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.01),
    "dup_line_share": ("try_divide(n_dup_lines, n_words)", 0.01),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.05),
}
#: Size of the quantile sketches: ranks are right within about 0.1 %.
SKETCH_SIZE = 4096


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words that the text holds twice or more.

    Runs are named exactly, by naming pairs of runs of half their length.
    """
    n = len(words)
    known: dict[str, int] = {}
    names = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    width = 1
    while width < window:
        step = min(width, window - width)
        if n <= width + step or names.max() + 1 == len(names):
            return 0  # no run comes twice, so no longer one does
        pairs = names[:-step] * (names.max() + 1) + names[step:]
        names = np.unique(pairs, return_inverse=True)[1]
        width += step
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    open_runs = np.bincount(starts, minlength=n + 1) - np.bincount(starts + window, minlength=n + 1)
    return int(np.count_nonzero(np.cumsum(open_runs)))


def _count(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)] if "\n" in text else []
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(s) for s in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_counts(text: Column) -> Column:
    """Words, their code points, symbols, repeated lines and repeated words of a text; null counts as empty."""

    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_count(t or "") for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])

    return F.pandas_udf(counts, COUNTS)(text)


def learn_cutoffs(measured: DataFrame, reach: float, least_rows: int) -> DataFrame:
    """The range that each measure may take, for every pair of ``lang`` and ``source``.

    One pass makes a quantile sketch per pair and measure. Sketches merge, so those of a
    language and of the whole corpus come from the same ones. A pair with fewer than ``least_rows`` texts takes
    the cutoffs of its language, or else of the corpus. A range goes from ``reach`` quartile distances
    below the first quartile to as many above the third.
    """
    sketches = [F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES]
    pairs = stage_table(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "sketches")

    every = F.lit(None).cast("string")
    levels = [(F.col("lang"), F.col("source")), (F.col("lang"), every), (every, every)]
    pools = F.array(*[F.struct(F.lit(i).alias("level"), a.alias("lang"), b.alias("source")) for i, (a, b) in enumerate(levels)])
    spread = pairs.select("*", F.explode(pools).alias("pool"))
    merged = spread.groupBy("pool").agg(F.sum("n").alias("total"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    bounds = []
    for name, (_, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        room = reach * F.greatest(high - low, F.lit(least))
        bounds.append(F.struct((low - room).alias("low"), (high + room).alias("high")).alias(name))
    enough = merged.where((F.col("total") >= least_rows) | (F.col("pool.level") == len(levels) - 1)).select("pool", F.struct(*bounds).alias("bounds"))
    return (
        spread.select("lang", "source", "pool").join(enough, "pool")
        .groupBy("lang", "source").agg(F.min_by("bounds", "pool.level").alias("bounds"))
    )


def judge_texts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_words: int = 20,
    most_repeated: int = 30,
    reach: float = 3.0,
    least_rows: int = 200,
) -> DataFrame:
    """Judge every text by fixed rules, then by cutoffs learned from the texts of its language and source.

    A text fails the fixed rules (``base_failed``) with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated passages. From the others, quantile
    sketches give the usual range of word length, symbols, repeated lines and repeated words for each language and source;
    ``failed`` lists the measures of a text that lie outside, and ``kept`` tells whether it passes everything.

    Returns one row per input row, repeated ones too. Null and empty texts have no words, so they fail. Null
    languages and sources form groups of their own. Texts are read once; only their counts are shuffled or joined.
    """
    counted = docs.select(
        F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"), text_counts(F.col(text)).alias("counts")
    ).select("key", "lang", "source", "counts.*")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = stage_table(counted.withColumn("base_failed", failed), "counts")

    measures = [F.when(~F.col("base_failed"), F.expr(m)).alias(name) for name, (m, _) in MEASURES.items()]
    measured = counted.select("*", *measures)
    cutoffs = stage_table(learn_cutoffs(measured.where(~F.col("base_failed")), reach, least_rows), "cutoffs").toDF("l", "s", "bounds")
    judged = measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    outside = [F.when(~F.col(m).between(F.col(f"bounds.{m}.low"), F.col(f"bounds.{m}.high")), F.lit(m)) for m in MEASURES]
    return judged.withColumn("failed", F.array_compact(F.array(*outside))).select(
        F.col("key").alias(key), *[c.split()[0] for c in COUNTS.split(", ")], "base_failed", "failed",
        (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"),
    )
