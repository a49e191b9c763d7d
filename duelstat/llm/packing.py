"""Pack token sequences of many lengths into as few full ones as possible."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from duelstat.session import stage_table

#: Words whose tokens a worker remembers.
CACHED_WORDS = 600_000
SHARD_PIECES = 8192

#: Characters that Python takes for white space and the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
#: Latin letters, then ASCII marks without the apostrophe: what most words consist of. Lower case keeps each of these
#: letters a single one.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]*)([!-&(-/:-@\[-`{-~]*)")
#: Byte-level vocabularies write bytes that don't print as characters from 256 on.
_BYTE_NAMES = {byte: byte + 162 for byte in range(127, 161)} | {173: 323}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, encoding each word once.

    For byte-level tokenizers that drop white space and case, and never join what
    stands on either side of white space or of a change from letters to marks: a
    text's ids are then those of its words in turn. Plain words go straight to the
    merge rules, which takes a fifth of the time; all others take the whole way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, in order."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        known = self.known
        for text in texts:
            words = _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
            yield b"".join(map(known.__getitem__, words))

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return b"".join(map(self._run, plain.groups()))

    def _run(self, run: str) -> bytes:
        """Ids of letters or marks alone."""
        run = run.lower()
        if run not in self.known:
            named = run if run.isascii() else run.encode().decode("latin-1").translate(_BYTE_NAMES)
            self.known[run] = _packed([token.id for token in self.merges.tokenize(named)])
        return self.known[run]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


#: One per tokenizer file and worker, as loading takes a while.
_encoders: dict[str, WordEncoder] = {}


def _key_type(docs: DataFrame, key: str) -> tuple[str, dict[str, str]]:
    """The key's type in Spark and, for whole numbers, the pandas type that can hold nulls."""
    kind = docs.schema[key].dataType
    return ("long", {"key": "Int64"}) if isinstance(kind, IntegralType) else (kind.simpleString(), {})


def tokenize_pieces(docs: DataFrame, tokenizer: str, key: str, text: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: its place in the text, length and checksum."""
    kind, nullable = _key_type(docs, key)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        encoder = _encoders[tokenizer]
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = batch["text"].tolist()
            for i in range(0, len(texts), 256):
                for name, ids in zip(batch["key"][i : i + 256], encoder.encode([t or "" for t in texts[i : i + 256]])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((name, piece, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"]).astype(nullable)
        encoder.known = {"": b""}  # the worker may go on to other work

    return docs.select(F.col(key).cast(kind).alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long"
    )


def fit_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each length: best fit from the longest down, then local search."""
    bins = _best_fit(lengths, capacity)
    return _local_search(lengths, bins, capacity)


def _best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    bins = np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit n is set if some bin has room for exactly n more
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, number = capacity, made
            made += 1
        bins[i] = number
        left = space - size
        by_space[left].append(number)
        spaces |= 1 << left
    return bins


def _pairs(pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Two of the pieces for each length that two of them have together."""
    first = np.unique(lengths[pieces], return_index=True)[1]
    # of each length, two pieces at most can be in a pair
    rest = np.delete(pieces, first)
    second = rest[np.unique(lengths[rest], return_index=True)[1]]
    some = np.concatenate([pieces[first], second])
    a, b = np.triu_indices(len(some), 1)
    at = np.unique(lengths[some[a]] + lengths[some[b]], return_index=True)[1]
    return np.stack([some[a[at]], some[b[at]]], axis=1)


def _local_search(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Move and swap pieces between underfull bins while the sum of squared fills rises.

    Bins are emptied from the least filled up. A piece of such a bin moves to one
    with room for it, or changes places with one or two smaller pieces there. The exchange that
    moves most tokens is taken, if it raises the squared fill. The search ends when a pass over all bins changes nothing.
    """
    fill = np.bincount(bins, lengths).astype(np.int64)
    members: list[list[int]] = [[] for _ in fill]
    for i, b in enumerate(bins.tolist()):
        members[b].append(i)
    changed = True
    while changed:
        changed = False
        under = np.flatnonzero((fill > 0) & (fill < capacity))
        pool = np.array([i for b in under.tolist() for i in members[b]], np.int64)
        if len(under) < 2:
            break
        # two pieces of one bin count as a single one that can be taken back; one pair stands for all of the same length
        pairs = np.concatenate([_pairs(np.array(members[b], np.int64), lengths) for b in under.tolist()])
        for source in under[np.argsort(fill[under], kind="stable")].tolist():
            for item in list(members[source]):
                size = int(lengths[item])
                room = capacity - fill
                best, take = 0, None
                whole = np.where((room >= size) & (fill > 0), fill, -1)
                whole[source] = -1
                target = int(whole.argmax())
                if whole[target] > 0:
                    best, take = size, (target, [])
                for back in (pool[:, None], pairs):
                    if take or not len(back):
                        continue
                    home = bins[back[:, 0]]
                    gain = size - lengths[back].sum(1)
                    same = home == bins[back[:, -1]]
                    ok = same & (home != source) & (gain > 0) & (gain <= room[home]) & (gain + fill[home] > fill[source])
                    gain = np.where(ok, gain, 0)
                    at = int(gain.argmax())
                    if gain[at] > best:
                        best, take = int(gain[at]), (int(home[at]), back[at].tolist())
                if not take or best + fill[take[0]] <= fill[source]:
                    continue
                target, returned = take
                for i, a, b in [(item, source, target), *((r, target, source) for r in returned)]:
                    members[a].remove(i)
                    members[b].append(i)
                    bins[i] = b
                    fill[a] -= lengths[i]
                    fill[b] += lengths[i]
                changed = True
    return np.unique(bins, return_inverse=True)[1]


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its token ids and an end mark. Only longer ones are cut, into
    full pieces and a rest. Full pieces are sequences by themselves. The others are
    dealt at random to shards of about 8,000 pieces, each packed in memory by best
    fit and a swap-based local search. Shards grow in number, not in size, and
    cost less than one sequence each.

    Returns per piece the key, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Null and empty texts hold only the end mark;
    repeated rows are packed each. Keys may be null.
    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    cut = stage_table(tokenize_pieces(docs, tokenizer, key, text, capacity, end_id), "pieces")
    kind, nullable = _key_type(docs, key)
    shards = cut.count() // SHARD_PIECES + 1

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["key", "piece", "ids_crc32"], kind="stable")
        shard["bin"] = fit_bins(shard["length"].to_numpy(), capacity)
        shard["sequence_id"] = shard["shard"].astype("int64") * (1 << 32) + shard["bin"]
        shard["offset"] = shard.groupby("bin")["length"].cumsum() - shard["length"]
        return shard[["key", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]].astype(nullable)

    dealt = cut.withColumn("shard", F.pmod(F.xxhash64("key", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(shards)).cast("int"))
    packed = dealt.groupBy("shard").applyInPandas(
        pack, f"key {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("key", key)
