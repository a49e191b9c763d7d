"""Trie of the beginnings that conversations share."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.session import stage_table

#: Bytes of a mark, which stands for a conversation's beginning up to some turn.
MARK = 16


def _marks(turns: pd.Series) -> pd.Series:
    """One mark per turn, made from the turn and the mark before it: equal marks mean equal beginnings."""

    def chain(ids) -> bytes:
        marks, last = [], b""
        for turn in ids:
            last = blake2b(last + turn, digest_size=MARK).digest()
            marks.append(last)
        return b"".join(marks)

    return turns.map(chain)


def _mark(marks: str | Column, depth: str | Column) -> Column:
    """The mark at a depth; the root's is empty."""
    depth = F.col(depth) if isinstance(depth, str) else depth
    return F.when(depth == 0, F.lit(b"")).otherwise(F.substring(marks, depth * MARK - MARK + 1, F.lit(MARK)))


def _depth(marks: str | Column) -> Column:
    return (F.octet_length(marks) / MARK).cast("int")


class _Node:
    """An open node of the sweep. Its finished children wait for its smallest conversation to be known."""

    def __init__(self, mark: bytes, size: int):
        self.mark, self.size = mark, size
        self.first = None
        self.count = self.children = self.leaves = self.saved = 0
        self.waiting: list[tuple] = []

    def add(self, first, count: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.count += count


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the containers in sorted rows. A container's top node also lists the marks above it, which belong to burst nodes."""
    names = ["first", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved", "node", "above"]
    done: list[tuple] = []
    open_nodes: list[_Node] = []
    top, before = 0, None

    def close(keep: int) -> None:
        while len(open_nodes) > keep:
            node = open_nodes.pop()
            leaves, saved = node.leaves or 1, node.saved + (node.count - 1) * node.size
            done.extend((*row[:2], node.first, *row[3:]) for row in node.waiting)
            row = (node.first, top + len(open_nodes), None, node.count, node.children, leaves, saved, node.mark, None)
            if open_nodes:
                parent = open_nodes[-1]
                parent.add(node.first, node.count)
                parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
                parent.waiting.append(row)
            else:
                done.append((*row[:-1], before[: max(top - 1, 0) * MARK]))

    for batch in batches:
        for marks, sizes, first, copies, start in zip(*(batch[c] for c in ("marks", "sizes", "first", "copies", "top"))):
            depth, shared = len(marks) // MARK, start
            own = max(start - 1, 0) * MARK
            if before is None or start != top or marks[own : start * MARK] != before[own : start * MARK]:
                close(0)
                top = start
                open_nodes.append(_Node(marks[own : start * MARK], int(sizes[start - 1]) if start else 0))
            else:
                while shared < depth and marks[shared * MARK : shared * MARK + MARK] == before[shared * MARK : shared * MARK + MARK]:
                    shared += 1
                close(shared - top + 1)
            open_nodes.extend(_Node(marks[d * MARK : d * MARK + MARK], int(sizes[d])) for d in range(shared, depth))
            open_nodes[-1].add(first, copies)
            before = marks
        yield pd.DataFrame(done, columns=names)
        done.clear()
    close(0)
    yield pd.DataFrame(done, columns=names)


def _burst(paths: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the set of all paths into containers of at most ``capacity`` turns, unless one path alone has more.

    A container holds the paths that share a beginning of ``top`` turns. An oversized one becomes trie nodes down to
    where its paths part, and a container per next turn. Returns the containers' paths, the paths that end
    at a burst node, and the burst nodes as stretches from ``top`` to ``end`` along ``marks``.
    """
    at_top = _mark("marks", "top")
    waiting, closed, ended, stretches = paths.withColumn("top", F.lit(0)), [], [], []
    while True:
        low, high = F.min(F.struct("marks", "sizes")).alias("low"), F.max("marks").alias("high")
        sizes = waiting.groupBy(at_top.alias("head")).agg(F.sum(_depth("marks") - F.col("top") + 1).alias("turns"), low, high, F.first("top").alias("top"))
        parting = F.filter(F.sequence(F.col("top"), _depth("low.marks")), lambda d: _mark("low.marks", d) == _mark("high", d))
        full = sizes.where((F.col("turns") > capacity) & (F.col("low.marks") != F.col("high")))
        full = stage_table(full.select("head", "top", F.array_max(parting).alias("end"), "low.marks", "low.sizes"), "burst")
        if full.isEmpty():
            closed.append(waiting)
            break
        stretches.append(full.drop("head"))
        split = stage_table(waiting.withColumn("head", at_top).join(full.select("head", "end"), "head", "left").drop("head"), "containers")
        closed.append(split.where("end is null").drop("end"))
        split = split.where("end is not null")
        ended.append(split.where(_depth("marks") == F.col("end")).withColumn("top", F.col("end")).drop("end"))
        waiting = split.where(_depth("marks") > F.col("end")).withColumn("top", F.col("end") + 1).drop("end")

    def joined(tables: list[DataFrame], like: DataFrame) -> DataFrame:
        found = like.limit(0)
        for t in tables:
            found = found.unionByName(t)
        return found

    return joined(closed, waiting), joined(ended, waiting), joined(stretches, full.drop("head"))


def conversation_trie(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
    capacity: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations by their turns, and the node at which each conversation ends.

    Two conversations share a node if their first turns up to there have the same roles and texts. Conversations start
    in one container, and a container that holds more than ``capacity`` turns bursts by its next turn. The remaining
    containers are sorted and swept into nodes, each in one task; equal conversations count once there. What
    lies above them is summed up from their top nodes.

    Nodes: ``node``, a binary key; ``first``, the smallest conversation that passes through, whose turn number ``depth`` is
    the node's own; ``depth``, 0 for the root; ``parent``, the parent's ``first``; ``n_convs``; ``n_children``; ``n_leaves``, the childless
    nodes at or below it; ``saved``, the UTF-8 bytes of text that storing each shared turn once saves at or below it.
    Ends: the conversation's key and ``node``.

    Turns are ordered by their number, null first; equal numbers by a fixed order of their contents. Repeated
    rows are turns of their own. Null roles and texts count as empty. Rows with a null key take no part. ``conversations`` may
    list keys that count even without turns: they end at the root. An empty table has no root. Texts
    are hashed first, so that 16 bytes stand for a turn, and a conversation's turns must fit in one task that way.
    """
    said, by = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text, role))
    content = F.concat(F.octet_length(by).cast("string"), F.lit(":"), by, said)
    one = F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"), F.unhex(F.substring(F.sha2(content, 256), 1, 2 * MARK)).alias("id"), F.octet_length(said).alias("size"))
    rows = turns.select(F.col(key).alias("first"), one.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).alias("first")), allowMissingColumns=True)
    ordered = rows.where("first is not null").groupBy("first").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    walked = ordered.select("first", F.pandas_udf(_marks, "binary")(F.col("turns.id")).alias("marks"), F.col("turns.size").alias("sizes"))
    walked = stage_table(walked.withColumn("node", _mark("marks", _depth("marks"))), "walked")
    paths = walked.groupBy("node").agg(F.first("marks").alias("marks"), F.first("sizes").alias("sizes"), F.min("first").alias("first"), F.count("*").alias("copies"))

    held, ended, stretches = _burst(stage_table(paths.drop("node"), "paths"), capacity)
    key_type = turns.schema[key].dataType.simpleString()
    shape = f"first {key_type}, depth int, parent {key_type}, n_convs long, n_children long, n_leaves long, saved long, node binary, above binary"
    container = _mark("marks", "top").alias("container")
    swept = held.select("*", container).repartition("container").sortWithinPartitions("container", "marks").drop("container")
    swept = stage_table(swept.mapInPandas(_sweep, shape), "swept")
    nodes = _upper_nodes(swept.where("above is not null"), ended, stretches)
    return swept.where("above is null").drop("above").unionByName(nodes), walked.select(F.col("first").alias(key), "node")


def _upper_nodes(tops: DataFrame, ended: DataFrame, stretches: DataFrame) -> DataFrame:
    """The burst nodes, summed up from what lies below them, and the containers' top nodes, each with its parent."""
    depths = lambda low, high: F.explode(F.sequence(F.lit(low) if isinstance(low, int) else low, high))
    burst = stretches.select("marks", "sizes", depths(F.col("top"), F.col("end")).alias("depth"))
    burst = stage_table(burst.select(
        _mark("marks", "depth").alias("node"), "depth", F.when(F.col("depth") > 0, _mark("marks", F.col("depth") - 1)).alias("up"),
        F.when(F.col("depth") > 0, F.get("sizes", F.col("depth") - 1)).otherwise(0).alias("size"), F.substring("marks", F.lit(1), F.col("depth") * MARK).alias("path"),
    ), "upper")
    tops = tops.withColumn("up", F.when(F.col("depth") > 0, _mark("above", _depth("above"))))

    below = tops.where("depth > 0").select("above", "first", "n_convs", "n_leaves", "saved", (F.lit(1)).alias("is_node")).unionByName(
        ended.select(F.col("marks").alias("above"), "first", F.col("copies").alias("n_convs"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved"), F.lit(0).alias("is_node"))
    )
    below = below.select("*", depths(0, _depth("above")).alias("at"))
    direct = F.when(F.col("at") == _depth("above"), F.col("is_node")).otherwise(0)
    sums = below.groupBy(_mark("above", "at").alias("node")).agg(
        F.min("first").alias("first"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.sum(direct).alias("held")
    )
    known = stage_table(burst.join(sums, "node"), "summed")
    own = (F.col("n_convs") - 1) * F.col("size")
    shared = known.select(own.alias("more"), "path", depths(0, F.col("depth")).alias("at")).groupBy(_mark("path", "at").alias("node")).agg(F.sum("more").alias("more"))
    split = known.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("burst"))
    upper = known.join(shared, "node").join(split, "node", "left").select(
        "first", "depth", "up", "n_convs", (F.col("held") + F.coalesce("burst", F.lit(0))).alias("n_children"), "n_leaves", (F.col("saved") + F.col("more")).alias("saved"), "node"
    )
    parents = known.select(F.col("node").alias("up"), F.col("first").alias("parent"))
    return upper.unionByName(tops.drop("above", "parent")).join(parents, "up", "left").drop("up")
