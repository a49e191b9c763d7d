"""Tell languages apart with random high-dimensional letter vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters handled at once inside a task.
CHUNK_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Position of the text and code of each of its letter trigrams, in lower case.

    Anything but letters counts as one gap, also before and after the text. A
    trigram's code holds its three code points in 21 bits each. A text without
    letters has no trigrams.
    """
    lowered = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    points = np.where(_letters()[points], points, 32)
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 32) | (points[:-1] != 32) | (doc[1:] != doc[:-1])
    points, doc = points[keep], doc[keep]
    codes = points[:-2] << 42 | points[1:-1] << 21 | points[2:]
    whole = (doc[:-2] == doc[2:]) & (points[1:-1] != 32)
    return doc[:-2][whole], codes[whole]


def gram_vectors(codes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Vectors of plus and minus one for trigram codes.

    Each letter has a random vector that depends only on the letter and the
    seed. A trigram binds its letters by multiplication, after shifting the first
    by two places and the second by one, so that their order counts.
    """
    parts = np.stack([codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF])
    letters, index = np.unique(parts, return_inverse=True)
    index = index.reshape(parts.shape)
    base = np.stack([np.random.default_rng([seed, int(c)]).integers(0, 2, size, np.int8) * 2 - 1 for c in letters])
    return np.roll(base, 2, axis=1)[index[0]] * np.roll(base, 1, axis=1)[index[1]] * base[index[2]]


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, and per text and distinct code (text, code index, count)."""
    doc, codes = letter_trigrams(texts)
    distinct, index = np.unique(codes, return_inverse=True)
    pairs, counts = np.unique(doc * max(len(distinct), 1) + index, return_counts=True)
    return distinct, pairs // max(len(distinct), 1), pairs % max(len(distinct), 1), counts


def learn_prototypes(
    docs: DataFrame, text: str = "text", lang: str = "lang", size: int = 1024, sample: int = 3000, seed: int = 11
) -> dict[str, np.ndarray]:
    """One unit vector per language: the bundle of its documents' vectors.

    Reads about ``sample`` documents of each language, each row drawn by
    itself, or all of them where there are fewer. Each document counts alike,
    whatever its length. What the languages have in common is taken out. Sums
    are made on the executors; the driver receives one vector per language.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    drawn = known.where(F.rand(5) < share[F.col("lang")])

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, texts in _chunks(batch["text"]):
                codes, doc, index, counts = _counts(texts)
                if not len(codes):
                    continue
                norm = np.sqrt(np.bincount(doc, counts.astype(float) ** 2, len(texts)))
                langs = batch["lang"].to_numpy()[start : start + len(texts)]
                vectors = gram_vectors(codes, size, seed)
                for name in set(langs):
                    mine = (langs == name)[doc]
                    weights = np.bincount(index[mine], counts[mine] / norm[doc[mine]], len(codes))
                    sums[name] = sums.get(name, 0) + weights @ vectors
        for name, vector in sums.items():
            yield pd.DataFrame({"lang": name, "place": np.arange(size), "value": vector})

    total = drawn.mapInPandas(bundle, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found = total.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("v")).collect()
    raw = {r["lang"]: np.array(r["v"]) / (np.linalg.norm(r["v"]) or 1.0) for r in sorted(found, key=lambda r: r["lang"])}
    common = np.mean(list(raw.values()), axis=0) if len(raw) > 1 else 0.0
    return {k: (v - common) / (np.linalg.norm(v - common) or 1.0) for k, v in raw.items()}


def predict_language(text: Column, prototypes: dict[str, np.ndarray], seed: int = 11) -> Column:
    """Most similar language and its cosine, as a struct of ``lang`` and ``score`` (0 to 1).

    A text's vector is the sum of its trigrams' vectors. Its product with a
    prototype is summed trigram by trigram, which is the same number. Its length
    is taken from the counts, as random vectors are all but orthogonal. Ties go to the
    first language by name. A null text, or one without letters, is ``und`` with score 0.
    """
    names = np.array(sorted(prototypes), dtype=object)
    matrix = np.stack([prototypes[n] for n in names], axis=1).astype(np.float32) if len(names) else None
    size = len(matrix) if matrix is not None else 0

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = {}
        for batch in batches:
            lang, score = np.full(len(batch), "und", dtype=object), np.zeros(len(batch))
            for start, texts in _chunks(batch) if matrix is not None else ():
                codes, doc, index, counts = _counts(texts)
                if not len(codes):
                    continue
                if len(known) > 500_000:
                    known.clear()
                new = np.array([c for c in codes.tolist() if c not in known], np.int64)
                for part in np.array_split(new, len(new) // 4096 + 1):
                    if len(part):
                        known.update(zip(part.tolist(), gram_vectors(part, size, seed).astype(np.float32) @ matrix))
                table = np.stack([known[c] for c in codes.tolist()])
                norm = np.sqrt(size * np.bincount(doc, counts.astype(float) ** 2, len(texts)))
                product = np.stack([np.bincount(doc, counts * table[index, j], len(texts)) for j in range(len(names))], axis=1)
                some = np.flatnonzero(norm)
                cosine = product[some] / norm[some, None]
                lang[start + some] = names[cosine.argmax(1)]
                score[start + some] = cosine.max(1).clip(0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return F.pandas_udf(predict, "lang string, score double")(text)
