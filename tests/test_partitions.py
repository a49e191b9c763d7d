"""Writes to tables in parts, on made-up deliveries."""

import os
import re

import pytest

from duelstat.sources import partitions

PLAYS = "play_id string, season int, week int, received_at int, ppa double"


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def rows(spark, path):
    return {tuple(r) for r in partitions.read(spark, path).select("play_id", "season", "week", "received_at", "ppa").collect()}


def test_a_late_delivery_rewrites_its_own_week_only(spark, scratch):
    path = f"{scratch}/plays"
    merge = lambda batch: partitions.merge_earliest(spark, path, spark.createDataFrame(batch, PLAYS), ["play_id"], "received_at", ["season", "week"])
    first = [("a", 2024, 1, 5, 1.0), ("b", 2024, 2, 5, 2.0), ("c", 2024, None, 5, None)]
    assert merge(first) == 3 and merge(first) == 0
    before = files(path)
    assert merge([("b", 2024, 2, 1, 9.0), ("b", 2024, 2, 3, 8.0), ("a", 2024, 1, 7, 7.0), ("d", 2024, 2, 7, None)]) == 2
    assert rows(spark, path) == {("a", 2024, 1, 5, 1.0), ("b", 2024, 2, 1, 9.0), ("c", 2024, None, 5, None), ("d", 2024, 2, 7, None)}
    after = files(path)
    assert before.items() <= after.items()
    assert {p.split("/")[-2] for p in set(after) - set(before)} == {"week=2", "_parts"}


def test_upsert_keeps_other_columns_and_parts(spark, scratch):
    path = f"{scratch}/stats"
    upsert = lambda batch, cols: partitions.upsert(spark, path, spark.createDataFrame(batch, "season int, team string, v double, note string"), ["season", "team"], cols, ["season"])
    upsert([(2023, "x", 1.0, "n"), (2024, "x", 2.0, "n"), (2024, "y", 3.0, "n")], ["v"])
    before = files(path)
    table = upsert([(2024, "x", None, "other"), (2024, "z", 4.0, "new")], ["v"])
    assert {tuple(r)[:4] for r in table.collect()} == {(2023, "x", 1.0, "n"), (2024, "x", None, "n"), (2024, "y", 3.0, "n"), (2024, "z", 4.0, "new")}
    assert not any("season=2023" in p for p in set(files(path)) - set(before))


def test_a_write_that_stops_halfway_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    path = f"{scratch}/plays"
    merge = lambda batch: partitions.merge_earliest(spark, path, spark.createDataFrame(batch, PLAYS), ["play_id"], "received_at", ["season", "week"])
    merge([("a", 2024, 1, 5, 1.0)])
    with monkeypatch.context() as stopped:
        stopped.setattr(partitions, "MANIFEST", "no such type")
        with pytest.raises(Exception):
            merge([("a", 2024, 1, 1, 2.0)])
    assert rows(spark, path) == {("a", 2024, 1, 5, 1.0)}
    assert merge([("a", 2024, 1, 1, 2.0)]) == 1 and rows(spark, path) == {("a", 2024, 1, 1, 2.0)}


def test_parts_need_whole_numbers(spark, scratch):
    with pytest.raises(ValueError):
        partitions.upsert(spark, f"{scratch}/t", spark.createDataFrame([("a", 1)], "k string, v int"), ["k"], ["v"], ["k"])


def test_a_first_load_shuffles_whole_rows_once_and_keeps_one_row_per_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_FILE", 500)
    batch = [(f"p{i % 4000}", 2024, i % 4000 % 3, i % 7, float(i)) for i in range(8000)]
    # "moved" was delivered for another week first, and "c" came without a week
    batch += [("moved", 2024, 1, 5, 1.0), ("moved", 2024, 9, 4, 2.0), ("c", 2024, None, 3, 3.0), ("moved", 2024, 8, 6, 4.0)]
    expected = {}
    for row in batch:
        key = (row[3], row[1], -1 if row[2] is None else row[2], row[4])
        if row[0] not in expected or key < expected[row[0]][0]:
            expected[row[0]] = (key, row)
    df = spark.createDataFrame(batch, PLAYS)
    grouped = []
    first_by_key = partitions.store.first_by_key
    monkeypatch.setattr(partitions.store, "first_by_key", lambda *a: grouped.append(first_by_key(*a)) or grouped[-1])
    assert partitions.merge_earliest(spark, f"{scratch}/plays", df, ["play_id"], "received_at", ["season", "week"]) == 4002
    assert rows(spark, f"{scratch}/plays") == {row for _, row in expected.values()}
    plan = grouped[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_larger_first_load_has_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_FILE", 100)
    grouped, first_by_key = [], partitions.store.first_by_key
    monkeypatch.setattr(partitions.store, "first_by_key", lambda *a: grouped.append(first_by_key(*a)) or grouped[-1])
    df = spark.createDataFrame([(f"p{i}", 2024, i % 3, i % 7, float(i)) for i in range(4000)], PLAYS)
    assert partitions.merge_earliest(spark, f"{scratch}/plays", df, ["play_id"], "received_at", ["season", "week"]) == 4000
    tasks = re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", grouped[0]._jdf.queryExecution().executedPlan().toString())
    assert int(tasks[1]) >= 40
