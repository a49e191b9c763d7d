"""Forecast tables and conference games on made-up seasons."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from duelstat.operators import prepare, regression, reshape, windows
from duelstat.plans import jobs

RATINGS = "year int, team string, conference string, rating double, ranking int, offense struct<rating double, ranking int>, " \
          "defense struct<rating double, ranking int>, specialTeams struct<rating double>"


def test_expanding_fit_uses_earlier_periods_and_needs_a_unique_fit(spark):
    rng = np.random.default_rng(5)
    rows = [(s, float(a), float(b), float(3 + 2 * a - b)) for s in (1, 2, 3) for a, b in rng.normal(size=(20, 2))]
    rows.append((2, None, 1.0, 900.0))
    df = spark.createDataFrame(rows, "s int, a double, b double, y double")
    fits = regression.expanding_fit(df, "y", ["a", "b"], "s")
    assert set(fits) == {2, 3}
    assert fits[3] == pytest.approx([3.0, 2.0, -1.0])
    assert not regression.expanding_fit(df.withColumn("b", F.col("a") * 2), "y", ["a", "b"], "s")


def test_conference_games_of_an_affiliate_count_for_it_alone(spark):
    rows = spark.createDataFrame(
        [("Notre Dame", "FBS Independents", "X", "ACC"), ("X", "ACC", "Notre Dame", "FBS Independents"),
         ("X", "ACC", "Y", "ACC"), ("U", "FBS Independents", "V", "FBS Independents"), ("N", None, "M", None)],
        "team string, conference string, opponent string, opponent_conference string")
    kept = {(r.team, r.opponent, r.conference) for r in reshape.conference_games(rows).collect()}
    assert kept == {("Notre Dame", "X", "ACC"), ("X", "Y", "ACC")}


def test_position_in_season_counts_on_over_weeks(spark):
    rows = spark.createDataFrame(
        [("A", 1, 1, 1, 9), ("A", 1, 1, 1, 4), ("A", 1, 1, 2, 3), ("A", 1, 2, 1, 1), ("A", 2, 1, 1, 7), ("B", 1, 5, 1, 2)],
        "team string, season int, week int, kickoff int, game_id int")
    got = {r.game_id: r.n for r in windows.position_in_season(rows, ["week", "kickoff", "game_id"], "n").collect()}
    assert got == {4: 1, 9: 2, 3: 3, 1: 4, 7: 1, 2: 1}


def test_scope_mask_and_sparse_scale(spark):
    df = spark.createDataFrame([("E", 2.0), ("E", 4.0), ("W", 4.0), ("E", 0.0), (None, 2.0), ("E", None)], "conference string, x double")
    assert prepare.fit_sparse_scales(df, ["x"]).first()["sd"] == pytest.approx(np.std([2, 4, 4, 2], ddof=1))
    assert [r.x for r in prepare.scope_mask(df, {"x": ["E"]}).collect()] == [2.0, 4.0, 0.0, 0.0, 0.0, 0.0]


def test_dispersion_by_season_has_one_column_per_season(spark):
    rows = spark.createDataFrame(
        [("E", 2022, 10), ("E", 2022, 20), ("E", 2023, 7), ("W", 2022, 0), ("W", 2022, 0), ("Z", 2019, 5)],
        "conference string, season int, points_for int")
    ratio = F.var_samp("points_for") / F.nullif(F.avg("points_for"), F.lit(0.0))
    got = {r.conference: (r.v_2022, r.v_2023) for r in reshape.pivot_metric(rows, "conference", "season", [2022, 2023], ratio, "v").collect()}
    assert got == {"E": (pytest.approx(50 / 15), None), "W": (None, None)}
