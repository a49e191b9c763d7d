"""Mix sources to target weights by temperature and realise the mixture as whole documents."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duelstat.llm.text import word_count
from duelstat.session import stage_table

#: Exponents tried at once in each pass of the search; every pass narrows the range as many times.
TRIALS = 33
BLOCK_DOCS = 4096


def fit_exponent(shares: DataFrame, target_entropy: float | None, repetition_limit: float | None) -> float:
    """Exponent whose mixture has the target entropy, or repeats no source more often than allowed.

    ``shares`` holds one positive ``share`` of tokens per source. Both measures
    fall as the exponent rises from 0 (all sources alike) to 1 (weights as they
    are), so the range is cut again and again, and only sums over the sources
    reach the driver. The result is 0 where even equal weights stay within the
    limit, and 1 where no exponent can reach the target.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * i / (TRIALS - 1) for i in range(TRIALS)]
        powers = [F.pow("share", F.lit(t)) for t in tried]
        if target_entropy is not None:
            rows = shares.agg(F.array(*[F.sum(p) for p in powers]), F.array(*[F.sum(p * F.log("share")) for p in powers])).first()
            values = [log(z) - t * s / z for t, z, s in zip(tried, *rows)] if rows[0][0] else []
            fits = [v >= target_entropy for v in values]
            # the sharpest mixture that is still as even as asked
            last = max((i for i, ok in enumerate(fits) if ok), default=0)
            low, high = tried[last], tried[min(last + 1, TRIALS - 1)]
        else:
            rows = shares.agg(F.array(*[F.max(p / F.col("share")) / F.min(p / F.col("share")) for p in powers])).first()
            fits = [v is not None and v <= repetition_limit * (1 + 1e-12) for v in rows[0]]
            # the most even mixture that keeps to the limit
            first = min((i for i, ok in enumerate(fits) if ok), default=TRIALS - 1)
            low, high = tried[max(first - 1, 0)], tried[first]
    return low if target_entropy is not None else high


def source_plan(
    sized: DataFrame, budget: int | None, target_entropy: float | None, repetition_limit: float | None
) -> DataFrame:
    """Per source its tokens, weight and ``epochs``: how often the budget reads it."""
    sources = stage_table(
        sized.groupBy("source").agg(F.sum("tokens").alias("source_tokens"), F.count("*").alias("source_docs")), "sources"
    )
    total = sources.agg(F.sum("source_tokens")).first()[0] or 0
    shares = sources.where("source_tokens > 0").withColumn("share", F.col("source_tokens") / F.lit(float(total or 1)))
    exponent = fit_exponent(shares, target_entropy, repetition_limit)
    raised = shares.withColumn("raised", F.pow("share", F.lit(exponent)))
    mass, least = raised.agg(F.sum("raised"), F.min(F.col("raised") / F.col("source_tokens"))).first()
    # Without a budget the mixture is as small as it can be with every document in it once.
    spent = float(budget) if budget is not None else (mass / least if least else 0.0)
    weighted = raised.select(F.col("source").alias("of"), (F.col("raised") / F.lit(mass or 1.0)).alias("weight"))
    epochs = F.round(F.lit(spent) * F.col("weight") / F.col("source_tokens"), 9)
    return sources.join(weighted, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source",
        "source_tokens",
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.coalesce(epochs, F.lit(1.0)).alias("epochs"),
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    budget: int | None = None,
    target_entropy: float | None = None,
    repetition_limit: float | None = 1.5,
    seed: int = 7,
) -> DataFrame:
    """Repeat or thin out each source's documents until its tokens match its weight.

    Token shares are raised to an exponent below 1, found by bisection: either
    the mixture reaches ``target_entropy`` (in nats), or no source is read more
    than ``repetition_limit`` times as often as another. ``budget`` is the number
    of tokens to draw; without it, the least-read source is read exactly once,
    so that every document stays. Tokens are words here.

    Each source is read in whole epochs and a last partial one. A permutation
    of its documents, by a seeded hash, is divided into blocks. The partial
    epoch takes whole blocks while the budget lasts and ends inside the next
    one, with the document that reaches the budget. What a source takes is thus
    one row with a cut position, and documents are never gathered by source.

    Returns the input columns plus ``mix_epoch`` (from 1) and ``mix_order``, which
    replace columns of these names; reading by epoch and order gives a fresh permutation each time. A null source is a
    source of its own. A source without any word is read once. Equal rows share
    their place in the permutation, so they enter or stay out together.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)
    sized = stage_table(
        docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("tokens"), place.alias("place")), "sizes"
    )
    plan = stage_table(source_plan(sized, budget, target_entropy, repetition_limit), "plan")
    cuts = stage_table(_partial_epochs(sized, plan), "cuts").withColumnRenamed("source", "mix_source")

    whole = F.floor("mix_epochs").cast("int")
    times = whole + F.when(F.col("place") <= F.col("mix_cut"), 1).otherwise(0)
    order = F.xxhash64("mix_epoch", "place")
    return (
        docs.select(F.struct(*[c for c in docs.columns if c not in ("mix_epoch", "mix_order")]).alias("doc"), place.alias("place"))
        .join(cuts, F.col(f"doc.{source}").eqNullSafe(F.col("mix_source")))
        .withColumn("times", times)
        .where("times > 0")
        .withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("doc.*", "mix_epoch", order.alias("mix_order"))
    )


def _partial_epochs(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source the last position of its permutation that the partial epoch takes, or -1."""
    bits = max(0, sized.count() // BLOCK_DOCS).bit_length()
    sized = sized.withColumn("block", F.shiftright("place", 63 - bits))
    wanted = plan.select(
        F.col("source").alias("of"), "epochs", ((F.col("epochs") - F.floor("epochs")) * F.col("source_tokens")).alias("part")
    )
    blocks = sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .join(wanted, F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") < F.col("part")) & (F.col("before") + F.col("tokens") >= F.col("part") - 0.5))
        .groupBy("of", "part").agg(F.min(F.struct("block", "before")).alias("at"))
        .select("of", "part", F.col("at.block").alias("last_block"), F.col("at.before").alias("before"))
    )
    running = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    cut = (
        sized.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("last_block")))
        .withColumn("reached", F.col("before") + F.coalesce(F.sum("tokens").over(running), F.lit(0)))
        .where(F.col("reached") < F.col("part"))
        .groupBy("of").agg(F.max("place").alias("cut"))
    )
    return plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", F.col("epochs").alias("mix_epochs"), F.coalesce("cut", F.lit(-1)).alias("mix_cut")
    )
