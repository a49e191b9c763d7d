"""Splits of games into training and test rows."""

from pyspark.sql import functions as F

from duelstat.operators.prepare import split_by_time


def test_the_latest_weeks_are_tested(spark):
    weeks = [1] * 4 + [2] * 3 + [3] * 2 + [4] * 1 + [None]
    games = spark.createDataFrame(list(enumerate(weeks)), "game_id int, week int")
    split = {r.game_id: r.split for r in split_by_time(games, F.col("week"), 0.2).collect()}
    assert [split[i] for i in range(11)] == ["train"] * 7 + ["test"] * 3 + ["train"]
    assert split_by_time(games.limit(0), F.col("week")).count() == 0
