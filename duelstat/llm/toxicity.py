"""Find toxic passages as maximum-scoring runs of token log-odds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.session import stage_table

#: Everything between tokens, in lower-cased text; letters beyond ASCII belong to tokens.
BETWEEN = r"[^0-9a-z\x{80}-\x{10FFFF}]+"
_BETWEEN = re.compile("[^0-9a-z\x80-\U0010ffff]+")
#: Length of the word beginnings that count as tokens of their own.
STEM = 5
#: Share of toxic tokens in a passage; it sets what each other token costs.
DENSITY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic tokens, the share of toxic documents, and the rate of chance passages."""

    odds: dict[str, float]
    prior: float
    rate: float = 0.0


def learn_odds(
    labelled: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    prior_tokens: float = 100.0,
    least_odds: float = 6.0,
    least_contexts: int = 5,
) -> ToxicityModel:
    """Log-odds of each token between toxic and other documents.

    Counts get a Dirichlet prior of ``prior_tokens`` tokens spread like the whole
    corpus, which draws rare tokens towards no difference. Toxic documents must also
    use a token after at least ``least_contexts`` different words, counting one
    for each text: words of a text that was merely copied often fail that. All labelled rows are
    counted and all tokens found are kept; their number is bounded by the labelled toxic texts, not by the corpus.
    """
    known = labelled.where(F.col(toxic).isNotNull()).select(
        (F.col(toxic) > 0).alias("toxic"), F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN).alias("words"), F.xxhash64(text).alias("doc")
    )
    share = known.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    bad = known.where("toxic").select("doc", F.explode(F.transform("words", lambda w, i: F.struct(w.alias("w"), F.get("words", i - 1).alias("before")))).alias("x"))
    bad = bad.select("doc", F.explode(_forms(F.col("x.w"))).alias("token"), "x.before")
    for same, context in (["token", "doc"], F.min("before").alias("before")), (["token", "before"], F.count("*").alias("texts")):
        count = F.sum("bad") if "bad" in bad.columns else F.count("*")
        bad = bad.groupBy(*same).agg(count.alias("bad"), context)
    bad = stage_table(bad.groupBy("token").agg(F.sum("bad").alias("bad"), F.count("*").alias("contexts")), "toxic-tokens")
    good = known.where("not toxic").select(F.explode("words").alias("w")).groupBy("w").count()
    good = good.select(F.explode(_forms(F.col("w"))).alias("token"), "count").groupBy("token").agg(F.sum("count").alias("good"))
    good = stage_table(good, "clean-tokens")
    n_bad = bad.agg(F.sum("bad")).first()[0] or 0
    n_good = good.agg(F.sum("good")).first()[0] or 0
    if not n_bad or not n_good:
        return ToxicityModel({}, share)
    both = bad.where(F.col("contexts") >= least_contexts).join(good, "token", "left").fillna(0, ["good"])
    prior = F.lit(prior_tokens) * (F.col("bad") + F.col("good")) / F.lit(n_bad + n_good)

    def odds(count: str, total: int) -> Column:
        return F.log((F.col(count) + prior) / (F.lit(total + prior_tokens) - F.col(count) - prior))

    found = both.select("token", (odds("bad", n_bad) - odds("good", n_good)).alias("odds")).where(F.col("odds") >= least_odds)
    return ToxicityModel({r["token"]: r["odds"] for r in found.collect()}, share)


def _forms(word: Column) -> Column:
    """A word, and its beginning if it is longer; nothing for the empty word."""
    stem = F.concat(F.substring(word, 1, STEM), F.lit("*"))
    return F.when(word == "", F.array().cast("array<string>")).when(F.length(word) > STEM, F.array(word, stem)).otherwise(F.array(word))


def maximal_passages(scores: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring runs, as (start, stop, score), in one pass.

    ``scores`` lists the positions with a positive score; every other position
    scores ``gap``, which is negative. No run found can gain by growing or
    shrinking, and no two overlap.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # start, stop, sums before and after, earlier run with a lower sum before
    total, last = 0.0, -1
    for place, score in scores:
        total += gap * (place - last - 1)
        last, start, before = place, place, total
        total += score
        link = len(runs) - 1
        while True:
            while link >= 0 and runs[link][2] >= before:
                link = runs[link][4]
            if link < 0 or runs[link][3] >= total:
                runs.append((start, place + 1, before, total, link))
                break
            start, _, before, _, earlier = runs[link]
            del runs[link:]
            link = earlier
    return [(start, stop, after - before) for start, stop, before, after, _ in runs]


def chance(passages: list[float], length: int, rate: float) -> float:
    """Probability that a clean text of this length holds passages with such scores.

    The best score of chance passages follows an extreme-value distribution,
    and the sum of the best few has a known tail. The smallest probability over
    the number of passages counted is returned.
    """
    best, total = 1.0, 0.0
    for r, score in enumerate(sorted(passages, reverse=True), 1):
        total += score - log(max(rate * length, 1e-9))
        if total <= r:
            continue
        tail = -total + (r - 1) * log(total) - lgamma(r + 1) - lgamma(r)
        best = min(best, exp(max(tail, -700.0)))
    return best


def score_passages(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text: ``score`` (0 to 1), its ``tokens``, ``best`` passage score, and all ``passages`` by token position.

    The score is the probability that the text is toxic, given how unlikely its
    passages are by chance. Null, empty and wholly ordinary texts score less than
    the share of toxic documents.
    """
    odds, gap = model.odds, log(1 - DENSITY)
    prior = min(max(model.prior, 1e-6), 0.5)
    # a word's own odds, or those of its beginning
    stems = {t[:-1]: o for t, o in odds.items() if t.endswith("*")}

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                words = _BETWEEN.split(text.lower()) if text else []
                hits = []
                for i, w in enumerate(words):
                    value = odds.get(w) or stems.get(w[:STEM]) if len(w) > STEM else odds.get(w)
                    if value:
                        hits.append((i, value))
                found = maximal_passages(hits, gap) if hits else []
                p = chance([f[2] for f in found], len(words), model.rate) if found else 1.0
                best = max((f[2] for f in found), default=0.0)
                rows.append((prior / (prior + (1 - prior) * p) if found else prior / 2, len(words), best, [{"start": a, "stop": b, "score": s} for a, b, s in found]))
            yield pd.DataFrame(rows, columns=["score", "tokens", "best", "passages"])

    shape = "score double, tokens int, best double, passages array<struct<start:int,stop:int,score:double>>"
    return F.pandas_udf(judge, shape)(text)


def calibrate(model: ToxicityModel, labelled: DataFrame, text: str = "text", toxic: str = "toxic", sample: int = 10_000) -> ToxicityModel:
    """Set the rate of chance passages from about ``sample`` clean documents, each row drawn by itself."""
    clean = labelled.where(F.col(toxic) == 0)
    share = min(1.0, sample / max(clean.count(), 1))
    drawn = clean.where(F.rand(5) < share)
    scored = drawn.select(score_passages(F.col(text), model).alias("s")).where("s.tokens > 0")
    n, mass = scored.agg(F.count("*"), F.sum(F.col("s.tokens") * F.exp(-F.col("s.best")))).first()
    return ToxicityModel(model.odds, model.prior, n / mass if n else 1.0)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", most_labels: int = 500_000
) -> ToxicityModel:
    """Fit the token odds and the chance rate from labelled documents.

    Of more than ``most_labels`` labels about that many are used, drawn by a hash
    of the key. They are broadcast (some 10 MB), so texts are never shuffled.
    """
    marked = labels.select(F.col(key).alias("labelled_key"), F.col(toxic).alias("toxic")).where("toxic is not null").distinct()
    share = min(1.0, most_labels / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("labelled_key"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = docs.select(key, text).join(F.broadcast(drawn), F.col(key) == F.col("labelled_key")).select(F.col(text).alias("text"), "toxic")
    return calibrate(learn_odds(labelled), labelled)
