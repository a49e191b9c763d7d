"""Link texts with much the same word sequences, by joining parity sketches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.llm.components import connected_components
from duelstat.session import stage_table

WORDS = 5
#: Sets below this size are joined on single shingles.
SMALL = 64
#: Equal blocks to expect of a pair at the threshold; the chance of none is below exp(-SURE).
SURE = 14
#: Bits of the sketch that all candidates are compared by.
SKETCH_BITS = 2048
#: Bits of the filter that tells which sets to compare in full; its size doesn't depend on the data.
FILTER_BITS = 1 << 23
#: Characters whose words are hashed at a time, at some hundred bytes each.
CHUNK_CHARS = 1 << 18

_RANDOM = np.random.default_rng(5)
_BYTES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's five-word shingles.

    A-Z count as a-z; words lie between ASCII white space. A text of fewer words
    is one shingle, and one without words has none.
    """
    raw = [t.encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    letters = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    if not len(letters):
        return [np.empty(0, np.uint64) for _ in texts]
    starts = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    sizes = np.diff(starts, append=len(letters))
    within = np.arange(len(letters)) - np.repeat(starts, sizes)
    codes = data[letters]
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    words = _mix(np.add.reduceat(_BYTES[codes] * (_mix(within.astype(np.uint64)) | np.uint64(1)), starts) + sizes.astype(np.uint64))
    ends = np.cumsum([len(r) for r in raw])
    bounds = np.searchsorted(letters[starts], np.concatenate([[0], ends]))
    rolled = sum((words[i : len(words) - WORDS + 1 + i] * _PLACES[i] for i in range(WORDS)), np.uint64(0)) if len(words) >= WORDS else words[:0]
    rolled = _mix(rolled)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            found.append(np.unique(rolled[a : b - WORDS + 1]))
        else:
            found.append(_mix(np.array([np.sum(words[a:b] * _PLACES[: b - a]) + np.uint64(b - a)], np.uint64)) if b > a else words[:0])
    return found


@lru_cache(maxsize=None)
def sketch_blocks(level: int) -> int:
    """Blocks of a sketch for sets of 2**level to 2**(level + 1) - 1 shingles.

    Two linked sets differ in a third of the smaller one at most. With one block
    more than that some block is sure to be equal; large sets need fewer for a
    chance of 1 - exp(-SURE) or more.
    """
    most = ((2 << level) - 1) // 3
    blocks = most // 8 + 1
    while blocks <= most and blocks * exp(-most / blocks) * (1 - exp(-2 * most / blocks)) < SURE:
        blocks += 1
    return blocks


def sketch_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which linked sets share at least one.

    Each block of a sketch is the parity, bit by bit, of the hashes that fall in it, so the
    number of blocks that differ is at most the number of shingles that do. A set is
    sketched for its own band of sizes, and for the next smaller one if a partner may lie there.
    Small sets use their smallest shingles, a quarter and one more, instead.
    """
    n = len(shingles)
    least = (3 * n + 3) // 4
    keys = []
    if 0 < least < SMALL:
        keys.append(_mix(np.sort(shingles)[: n - least + 1]))
    for level in {max(least, 1).bit_length() - 1, n.bit_length() - 1}:
        if 1 << level < SMALL:
            continue
        blocks = np.uint64(sketch_blocks(level))
        block = _mix(shingles) % blocks
        order = np.argsort(block, kind="stable")
        edges = np.flatnonzero(np.diff(block[order].astype(np.int64), prepend=-1))
        parity = np.bitwise_xor.reduceat(shingles[order], edges)
        keys.append(_mix(parity ^ _mix(block[order][edges] * np.uint64(64) + np.uint64(level))))
    return np.concatenate(keys) if keys else shingles[:0]


def _sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """Shingle sets of many texts, a bounded number of characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield from shingle_sets(held)
            held, size = [], 0
    if held:
        yield from shingle_sets(held)


def _name(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(_mix(np.array([np.sum(_mix(shingles)) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit: two sketches differ in no more bits than their sets in shingles."""
    flips = np.bincount((_mix(shingles ^ np.uint64(SKETCH_BITS)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _set_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(_name(s), len(s), parity_sketch(s)) for s in _sets(batch["text"])]
        yield pd.DataFrame(found, columns=["node", "n_shingles", "sketch"]).assign(key=batch["key"].to_numpy())


def _set_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: set[int] = set()  # copies within a task give their keys once
    for batch in batches:
        rows = []
        for s in _sets(batch["text"]):
            node = _name(s)
            if len(s) and node not in seen:
                seen.add(node)
                rows.append((node, sketch_keys(s).view(np.int64)))
        yield pd.DataFrame(rows, columns=["node", "keys"])


def _shared_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by key and node, those whose key belongs to several nodes, each once with the key's first node."""
    held: tuple[int, int] | None = None  # key and first node of the run that the last batch ended in
    last = None
    for batch in batches:
        key, node = batch["key"].to_numpy(), batch["node"].to_numpy()
        if not len(key):
            continue
        new = np.diff(key, prepend=key[0]) != 0
        new[0] = held is None or held[0] != key[0]
        first = np.where(new, np.arange(len(key)), 0)
        lead = node[np.maximum.accumulate(first)]
        if not new[0]:
            lead[: new.argmax() if new.any() else len(key)] = held[1]
        repeated = np.concatenate([[last == (key[0], node[0])], (key[1:] == key[:-1]) & (node[1:] == node[:-1])])
        keep = (lead != node) & ~repeated
        yield pd.DataFrame({"key": key[keep], "lead": lead[keep], "node": node[keep]})
        held, last = (key[-1], lead[-1]), (key[-1], node[-1])


def _distance(left: str, right: str) -> Column:
    """Number of bits in which two nodes' sketches differ."""
    bits = F.zip_with(f"{left}.sketch", f"{right}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def _may_link(left: str, right: str) -> Column:
    """Whether two nodes can be linked, going by their sizes and sketches.

    Linked sets differ in at most a seventh of their joint size, and sketches never in more.
    """
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    return (4 * F.least(a, b) >= 3 * F.greatest(a, b)) & (7 * _distance(left, right) <= a + b)


def _sets_again(source: DataFrame, named: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the ``wanted`` nodes, each once.

    The sets are made again where the texts lie, for one row of each, and only the wanted ones move. A
    filter of fixed size picks the rows; what it lets through by chance falls out in the join.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    rows = named.select("node", "key").join(wanted, "node").groupBy("node").agg(F.min("key").alias("key")).select(place.alias("place"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    for row in rows.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        bits[row["word"]] = row["bits"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            place, rows = batch["place"].to_numpy(), []
            for s in _sets(batch["text"][(bits[place // 64] >> place % 64 & 1).astype(bool)]):
                node = _name(s)
                if node not in seen:
                    seen.add(node)
                    rows.append((node, s.tobytes()))
            yield pd.DataFrame(rows, columns=["node", "shingles"])

    made = source.select("text", place.alias("place")).mapInPandas(pack, "node long, shingles binary").join(wanted, "node")
    return stage_table(made.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingles")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough, compared in full."""

    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(4 * both >= 3 * (len(a) + len(b) - both))
        return pd.Series(found, dtype=bool)

    matched = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return stage_table(matched.where(F.pandas_udf(similar, "boolean")("left", "right")).select("a", "b"), "linked")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _verify(source: DataFrame, named: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are linked, going by their texts."""
    pairs = stage_table(pairs, "pairs")
    return _similar(pairs, _sets_again(source, named, _ends(pairs)))


def _compared(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs that may be linked by their sizes and sketches, and how far ``apart`` the sketches are."""
    left, right = (nodes.select(F.col("node").alias(end), F.struct("n_shingles", "sketch").alias(side)) for end, side in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").where(_may_link("x", "y")).select("a", "b", _distance("x", "y").alias("apart"))


def similar_text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of texts linked by a Jaccard similarity of at least 0.75 between their five-word shingles.

    Equal sets are one node. Nodes that share a sketch key are candidates, and those
    whose sketches differ too much are dropped. Each node is first compared with its closest
    candidate among the first nodes of its keys, then among nodes drawn at random; this joins most families of near copies. Of
    nodes whose keys then still hold several components, those are compared that share one of their rarest shingles.
    A link is made only after comparing both sets in full.

    Returns per row the key, ``n_shingles`` and ``component_id``, the smallest key that
    links lead to. Null texts and those without words have no shingles and stand alone. Repeated
    rows share a component. Sets are known by 64-bit hashes.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shape = f"node long, n_shingles long, sketch array<long>, key {docs.schema[key].dataType.simpleString()}"
    named = stage_table(source.mapInPandas(_set_names, shape), "sets")
    nodes = named.where("n_shingles > 0").dropDuplicates(["node"]).select("node", "n_shingles", "sketch")

    keys = source.select("text").mapInPandas(_set_keys, "node long, keys array<long>").select(F.explode("keys").alias("key"), "node")
    shared = keys.repartition("key").sortWithinPartitions("key", "node").mapInPandas(_shared_keys, "key long, lead long, node long")
    shared = stage_table(shared, "shared")
    grouped = shared.select(F.explode(F.array("lead", "node")).alias("node")).distinct()
    nodes = stage_table(nodes.join(grouped, "node"), "nodes")

    close = stage_table(_compared(shared.select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct(), nodes), "close")
    linked = _verify(source, named, close.groupBy("b").agg(F.min_by("a", "apart").alias("a")).select("a", "b"))
    members = stage_table(connected_components(linked, "a", "b"), "members")
    linked = linked.union(_verify(source, named, _closest_of_new_leads(_open_members(shared, members), nodes)))
    members = stage_table(connected_components(linked, "a", "b"), "members")

    apart = stage_table(_across(close.select("a", "b"), members), "apart")
    opened = stage_table(_open_members(shared, members).select("node", "component").distinct().join(nodes.drop("sketch"), "node"), "open")
    sets = _sets_again(source, named, opened.select("node").union(_ends(apart)).distinct())
    rest = apart.union(_compared(_rare_pairs(opened, sets), nodes).select("a", "b")).distinct()
    members = connected_components(linked.union(_similar(rest, sets)), "a", "b").toDF("node", "component")

    placed = named.drop("sketch").join(members, "node", "left").withColumn("place", F.coalesce("component", "node"))
    least = placed.where("n_shingles > 0").groupBy("place").agg(F.min("key").alias("least"))
    return placed.join(least, "place", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id")
    )


def _across(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs whose ends no links connect so far."""
    left, right = members.toDF("a", "component_a"), members.toDF("b", "component_b")
    apart = F.coalesce("component_a", "a") != F.coalesce("component_b", "b")
    return pairs.join(left, "a", "left").join(right, "b", "left").where(apart).select("a", "b")


def _open_members(shared: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes of keys that hold several components so far, apart from each key's first node."""
    placed = shared.join(members, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return placed.join(several, "key")


def _closest_of_new_leads(opened: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each open node with the closest of the nodes that its keys draw at random.

    In a large family of near copies, the first node of many keys is the same one, which may be far from most. Another
    try joins nearly all of the family, so that few of its pairs are left to compare.
    """
    opened = stage_table(opened.join(nodes, "node").select("key", F.struct("node", "component", "n_shingles", "sketch").alias("x")), "open")
    drawn = opened.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "x.node"), "x"))["x"].alias("y"))
    near = opened.join(drawn, "key").where((F.col("x.component") != F.col("y.component")) & _may_link("x", "y"))
    return near.groupBy(F.col("x.node").alias("b")).agg(F.min_by("y.node", _distance("x", "y")).alias("a")).select("a", "b")


def _single_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each shingle of each set, in parts of bounded size."""
    for batch in batches:
        sizes = batch["shingles"].map(len).astype("int64") // 8
        for _, part in batch.groupby(sizes.cumsum() // CHUNK_CHARS):
            shingles = np.frombuffer(b"".join(part["shingles"]), np.int64)
            yield pd.DataFrame({"shingle": shingles, "node": np.repeat(part["node"].to_numpy(), sizes[part.index])})


def _rare_pairs(opened: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of open nodes in different components that share a shingle early enough to be linked.

    Each set is put in order from its rarest shingle to its most common one. From the first shingle that two
    linked sets share, both must go on for at least 3/7 of their joint size. That is 3/4 of either set
    and 6/7 of the smaller one, so a passage that many texts hold brings only those together that hold little else.
    Under one shingle, the component with most nodes is compared with the others, never with itself.
    """
    single = sets.mapInPandas(_single_shingles, "shingle long, node long")
    common = single.groupBy("shingle").count().where("count > 1")
    from_last = F.sort_array(F.collect_list(F.struct("count", "shingle")), asc=False)
    ordered = single.join(common, "shingle").groupBy("node").agg(from_last.alias("from_last"))
    keys = ordered.join(opened, "node").select("node", "component", "n_shingles", F.posexplode("from_last").alias("after", "x"))
    keys = keys.select("x.shingle", "node", "component", "n_shingles", (F.col("after") + 1).alias("left")).where("4 * left >= 3 * n_shingles")
    keys = stage_table(keys, "rare")

    sizes = keys.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    keys = stage_table(keys.join(main.where("parts > 1").drop("parts"), "shingle"), "rare")
    small, aside = keys.where("7 * left >= 6 * n_shingles"), F.col("component") != F.col("main")
    found = [_meeting(small.where(aside), keys), _meeting(small.where(~aside), keys.where(aside))]
    return found[0].union(found[1]).distinct()


def _meeting(small: DataFrame, large: DataFrame) -> DataFrame:
    """Pairs of a node and one at least as large under the same shingle, with enough left from there on."""
    x, y = small.alias("x"), large.alias("y")
    ordered = F.struct("x.n_shingles", "x.node") < F.struct("y.n_shingles", "y.node")
    enough = 7 * F.least("x.left", "y.left") >= 3 * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & ordered & enough)
    return met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
