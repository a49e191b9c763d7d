"""Stages of the corpus pipeline."""

import pytest

import corpus_pipeline
from duelstat.session import stage_table


def test_stages_keep_columns_and_take_any_texts(spark, scratch):
    rows = [(str(i), " ".join(f"w{i // 2}x{j}" for j in range(30)), "src", "x") for i in range(10)] + [("e", "", None, "x"), (None, None, None, "x"), ("n", None, "src", "x")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string, row string")
    spark.createDataFrame([("1", 0)], "doc_id string, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = {}
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            done = stage(spark, table, scratch)
            assert name == "packing" or done.columns == docs.columns
            table = stage_table(done, "done")
            left.setdefault(name, table.count())
        assert table.count() == 0 or {r.doc_id for r in table.collect()} >= {"9", "n"}
    assert left["toxicity"] == 13 and left["exact duplicates"] == 6 and left["near duplicates"] == 6


@pytest.mark.parametrize("stage, finder", [("drop_copies", "exact_duplicates"), ("drop_near_copies", "similar_text_groups")])
def test_one_copy_stays_when_splits_change(spark, scratch, monkeypatch, stage, finder):
    texts = [" ".join(f"w{i // 2}x{j}" for j in range(30)) for i in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id").write.parquet(f"{scratch}/docs")
    find, settings = getattr(corpus_pipeline, finder), {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}

    def then_replan(*args, **named):
        found = stage_table(find(*args, **named), "found")
        for name, value in settings.items():
            spark.conf.set(name, value)
        return found

    monkeypatch.setattr(corpus_pipeline, finder, then_replan)
    try:
        kept = getattr(corpus_pipeline, stage)(spark, spark.read.parquet(f"{scratch}/docs"), scratch).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(r.text for r in kept) == sorted(set(texts))
