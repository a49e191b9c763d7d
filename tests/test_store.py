import datetime as dt

import pytest
from pyspark.sql import functions as F

from duelstat.plans import jobs
from duelstat.sources import store
from duelstat.streaming import plays as play_stream
from tests.builders import play, plays_df, write_tables


def test_insert_new_replay_is_noop(spark, scratch):
    path = f"{scratch}/t"
    b = spark.createDataFrame([(1, "a", 1), (1, "b", 0), (2, "c", 0)], "k int, v string, o int")
    assert store.insert_new(spark, path, b, ["k"], "o") == 2
    assert store.insert_new(spark, path, b, ["k"], "o") == 0
    got = {r.k: r.v for r in spark.read.parquet(path).collect()}
    assert got == {1: "b", 2: "c"}


def test_upsert_overwrites_only_listed_columns(spark, scratch):
    path = f"{scratch}/u"
    first = spark.createDataFrame([(1, "x", 10.0), (2, "y", 20.0)], "k int, name string, val double")
    store.upsert(spark, path, first, ["k"], ["val"])
    second = spark.createDataFrame([(2, "changed", None), (3, "z", 30.0)], "k int, name string, val double")
    out = {r.k: r for r in store.upsert(spark, path, second, ["k"], ["val"]).collect()}
    assert out[1].val == 10.0 and out[1].name == "x"
    assert out[2].val is None and out[2].name == "y"  # NULL overwrites; name is not an update column
    assert out[3].name == "z" and out[3].val == 30.0
    assert store.current_version(spark, path) == 2


def test_merge_earliest_replaces_only_with_older_deliveries(spark, scratch):
    path = f"{scratch}/m"
    b1 = spark.createDataFrame([("p1", 5, 1.0), ("p2", 5, 2.0)], "play_id string, received_at int, ppa double")
    store.merge_earliest(spark, path, b1, ["play_id"], "received_at")
    later = spark.createDataFrame([("p1", 9, 7.0), ("p3", 9, 3.0)], "play_id string, received_at int, ppa double")
    store.merge_earliest(spark, path, later, ["play_id"], "received_at")
    older = spark.createDataFrame([("p2", 1, 0.5)], "play_id string, received_at int, ppa double")
    store.merge_earliest(spark, path, older, ["play_id"], "received_at")
    got = {r.play_id: r.ppa for r in store.read_versioned(spark, path).collect()}
    assert got == {"p1": 1.0, "p2": 0.5, "p3": 3.0}


def test_stream_restart_equals_batch_load(spark, scratch):
    landing = f"{scratch}/landing"
    week1 = plays_df(spark, [play("1", 1, "A", "B", 0.1), play("2", 1, "A", "B", 0.2),
                             play("2", 1, "A", "B", 0.2)])
    week2 = plays_df(spark, [play("2", 1, "A", "B", 5.0, received=9), play("3", 2, "C", "D", None)])
    week1.coalesce(1).write.parquet(f"{landing}/w1")
    table, ckpt = f"{scratch}/plays", f"{scratch}/ckpt"
    play_stream.ingest_plays(spark, landing, table, ckpt, pattern="*.parquet")
    first = play_stream.play_table(spark, table).count()
    # Stop after the first week, then land the second and restart from the checkpoint.
    week2.coalesce(1).write.parquet(f"{landing}/w2")
    spark.read.parquet(f"{landing}/w2").count()
    play_stream.ingest_plays(spark, landing, table, ckpt, pattern="*.parquet")
    play_stream.ingest_plays(spark, landing, table, ckpt, pattern="*.parquet")
    got = {r.play_id: r.ppa for r in play_stream.play_table(spark, table).collect()}
    assert first == 2
    assert got == {"1": 0.1, "2": 0.2, "3": None}


def test_plays_stream_reads_one_file_or_a_folder_of_parts(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001/plays.parquet"
    plays = spark.read.parquet(source)
    plays.repartition(3).write.parquet(f"{scratch}/in/plays.parquet")
    counts = [jobs.ingest_plays_stream(spark, root).count() for root in (f"{data_dir}/sf0.001", f"{scratch}/in", f"{scratch}/in")]
    assert counts == [plays.select("id").distinct().count()] * 3


def test_conference_crosstab_has_one_row_per_key(spark, data_dir):
    table = jobs.conference_crosstab(spark, f"{data_dir}/sf0.01")
    assert table.groupBy("conference", "script").count().where("count > 1").count() == 0


def test_update_columns_leaves_everything_else(spark, scratch):
    path = f"{scratch}/c"
    store.publish(spark, path, spark.createDataFrame([("a", 1, 5.0), ("b", 1, None), ("c", 2, 7.0)], "team string, season int, v double"))
    labels = spark.createDataFrame([("a", 1, 3), ("b", 1, None), ("new", 1, 4)], "team string, season int, style int")
    table = store.update_columns(spark, path, labels, ["team", "season"], ["style"])
    assert {tuple(r) for r in table.select("team", "season", "v", "style").collect()} == {("a", 1, 5.0, 3), ("b", 1, None, None), ("c", 2, 7.0, None)}
    assert store.current_version(spark, path) == 2
    store.update_columns(spark, path, labels, ["team", "season"], ["style"])
    assert store.current_version(spark, path) == 2  # the same values again
    changed = store.update_columns(spark, path, labels.where("team = 'b'"), ["team", "season"], ["style"])
    assert {r.style for r in changed.collect()} == {None} and store.current_version(spark, path) == 3
    with pytest.raises(ValueError):
        store.update_columns(spark, path, labels.union(labels), ["team", "season"], ["style"])
