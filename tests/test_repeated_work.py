"""Inputs that take long to make are made once. Their rows are made up."""

from types import SimpleNamespace

from pyspark.sql import functions as F
from duelstat.plans import jobs


def counted(spark, df, column):
    """``df`` with a count of how often its rows are made."""
    made = spark.sparkContext.accumulator(0)

    def note(value):
        made.add(1)
        return value

    return df.withColumn(column, F.udf(note, "double").asNondeterministic()(column)), made


def test_model_rows_are_made_once_for_moments_and_scaling(spark, scratch, monkeypatch):
    games = spark.range(50).selectExpr(
        "id game_id", "concat('T', id) team", "'U' opponent", "'Alpha' conference", "2024 season", "1 week", "true is_home", "false neutral_site",
        "20 points_for", "cast(id as double) last3_off_epa", "1.5D last3_def_epa", "rand(1) opp_prior_rating", "rand(2) elo_diff")
    games, made = counted(spark, games, "last3_off_epa")
    monkeypatch.setattr(jobs, "game_team_features_frame", lambda inp: games)
    recruiting = spark.createDataFrame([("T1", 2024, 100.0)], "team string, year int, points double")
    rows = jobs.model_rows(SimpleNamespace(spark=spark, root=scratch, recruiting=recruiting))
    assert rows.count() == 50 and abs(rows.agg(F.sum("last3_off_epa_z")).first()[0]) < 1e-9
    assert made.value == 50
