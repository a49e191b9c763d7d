"""Judge text quality with weak labellers, their estimated accuracies and a linear scorer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
SYMBOLS = str.maketrans("", "", "|#*$%&@^~<>{}[]\\_=+")
LABELLERS = ("repeats", "symbols", "word_length", "sentences", "variety")
VOTES = "array<int>"


def cast_votes(text: str) -> list[int]:
    """One vote per labeller: 1 for good, -1 for bad, 0 to abstain."""
    words = text.split()
    if not words:
        return [0, 0, 0, -1, -1]
    n = len(words)
    repeats = sum(a == b for a, b in pairwise(words)) / n
    symbols = (len(text) - len(text.translate(SYMBOLS))) / n
    length = sum(map(len, words)) / n
    ends = sum(w[-1] in ".!?" for w in words) / n
    # distinct words of each 200 in turn, as their share falls with length
    variety = sum(len(set(words[i : i + 200])) for i in range(0, n, 200)) / n
    return [
        -1 if repeats > 0.1 else 1 if repeats < 0.03 else 0,
        -1 if symbols > 0.3 else 1 if symbols < 0.05 else 0,
        -1 if not 2.5 <= length <= 12 else 1 if 3.5 <= length <= 9 else 0,
        (1 if 0.02 <= ends <= 0.4 else -1) if n >= 20 else 0,
        (-1 if variety < 0.3 else 1 if variety > 0.5 else 0) if n >= 20 else 0,
    ]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Share of good texts, and how often each labeller gives each vote to bad and to good ones.

    Expectation-maximisation over the counted patterns of votes, with labellers that
    err independently within a class. At the start any vote for bad makes a text bad, which also
    settles which class is which. Stops when no estimate moves by more than a millionth.
    """
    given = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((patterns < 0).any(1), 0.1, 0.95)
    before = np.zeros(1)
    while True:
        weight = np.stack([(1 - good) * counts, good * counts])
        rates = np.einsum("cp,plv->clv", weight, given) + 0.5
        rates /= rates.sum(2, keepdims=True)
        share = float((weight[1].sum() + 1) / (counts.sum() + 2))
        good = posterior(patterns, share, rates)
        if good.shape == before.shape and np.abs(good - before).max() < 1e-6:
            return share, rates
        before = good


def posterior(patterns: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """Probability of a good text for each row of votes."""
    ratio = np.log(rates[1] / rates[0])
    evidence = ratio[np.arange(patterns.shape[1]), patterns + 1].sum(1)
    return 1 / (1 + np.exp(-(evidence + np.log(share / (1 - share))).clip(-500, 500)))


def hashed_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word endings, repeated words and symbols of a text, with their shares."""
    words = text.split()
    marks = [w[-3:] for w in words]
    marks += ["=" for a, b in pairwise(words) if a == b]
    index, counts = np.unique(np.array([crc32(m.encode("utf-8", "surrogatepass")) % FEATURES for m in marks], np.int64), return_counts=True)
    return index, np.sqrt(counts / max(len(words), 1))


def _fit_linear(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, steps: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient descent with a per-feature step."""
    doc = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    index, value = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    weights, bias, seen, seen_bias = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-8), 1e-8
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(doc, weights[index] * value, len(rows)) - bias))
        error = (p - target) / len(rows)
        slope = np.bincount(index, error[doc] * value, FEATURES) + decay * weights / len(rows)
        seen += slope**2
        seen_bias += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
        bias -= 0.5 * error.sum() / np.sqrt(seen_bias)
    return weights, bias


def learn_quality(docs: DataFrame, text: str = "text", sample: int = 8000) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear scorer, learned without hand-made labels.

    Every text's votes are counted by pattern: there are at most 3 to the number of
    labellers. Expectation-maximisation on these counts gives accuracies and with them
    a probability per pattern. The scorer learns these from about ``sample`` texts. Each row is
    drawn by itself, so null texts and copies are thinned out like all others.
    """
    votes = F.pandas_udf(lambda s: s.map(lambda t: cast_votes(t or "")), VOTES)
    counted = docs.select(votes(F.col(text)).alias("votes")).groupBy("votes").count().collect()
    if not counted:
        return np.zeros(FEATURES), 0.0
    patterns = np.array([r["votes"] for r in counted])
    share, rates = estimate_accuracies(patterns, np.array([r["count"] for r in counted], float))
    part = min(1.0, sample / sum(r["count"] for r in counted))
    drawn = docs.where(F.rand(5) < part).select(F.col(text).alias("text"))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            found = [hashed_features(t) for t in texts]
            yield pd.DataFrame({"votes": [cast_votes(t) for t in texts], "index": [f[0] for f in found], "value": [f[1] for f in found]})

    rows = drawn.mapInPandas(prepare, f"votes {VOTES}, index array<long>, value array<double>").collect()
    if not rows:
        return np.zeros(FEATURES), 0.0
    target = posterior(np.array([r["votes"] for r in rows]), share, rates)
    return _fit_linear([(np.array(r["index"], np.int64), np.array(r["value"], float)) for r in rows], target)


def score_quality(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability from 0 to 1 that a text is good; null and empty texts score 0."""
    weights, bias = model

    def score(text: str | None) -> float:
        if not text or text.isspace():
            return 0.0
        index, value = hashed_features(text)
        return float(1 / (1 + np.exp(-(weights[index] @ value) - bias)))

    return F.pandas_udf(lambda s: s.map(score).astype(float), "double")(text)
