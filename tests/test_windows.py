import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from duelstat.operators import windows


def _rows(spark):
    # One team-season of made-up games; two games share week 3.
    data = [(1, "A", 2024, 1, dt.date(2024, 9, 1), 0.1, 0.2, True, 30, 10),
            (2, "A", 2024, 2, dt.date(2024, 9, 8), None, 0.1, False, 14, 21),
            (3, "A", 2024, 3, dt.date(2024, 9, 15), 0.3, -0.1, True, 28, 3),
            (4, "A", 2024, 3, dt.date(2024, 9, 18), 0.2, 0.0, True, 35, 0),
            (5, "A", 2024, 5, dt.date(2024, 10, 2), 0.0, 0.3, False, 7, 24),
            (6, "A", 2025, 1, dt.date(2025, 9, 1), 0.5, 0.5, True, 40, 0)]
    return spark.createDataFrame(data, "game_id long, team string, season int, week int, game_date date, "
                                       "off_epa double, def_epa double, win boolean, points_for int, "
                                       "points_against int")


def test_trailing_form_uses_only_earlier_games(spark):
    got = {r.game_id: r for r in windows.trailing_form(_rows(spark)).collect()}
    assert got[1].last3_off_epa is None and got[1].rest_days is None
    assert got[3].last3_off_epa == pytest.approx(0.1)  # NULL of game 2 ignored
    assert got[5].last3_points_for == pytest.approx(round((14 + 28 + 35) / 3, 2))
    assert got[4].rest_days == 3 and got[5].rest_days == 14 and got[5].bye
    assert got[6].last3_off_epa is None  # a new season starts afresh


def test_trailing_form_ignores_later_changes(spark):
    base = {r.game_id: r.last3_off_epa for r in windows.trailing_form(_rows(spark)).collect()}
    changed = _rows(spark).withColumn("off_epa", F.when(F.col("game_id") == 5, 9.9).otherwise(F.col("off_epa")))
    after = {r.game_id: r.last3_off_epa for r in windows.trailing_form(changed).collect()}
    assert all(base[g] == after[g] for g in (1, 2, 3, 4, 5))


def test_mean_to_date_excludes_same_week(spark):
    out = windows.mean_to_date(_rows(spark), {"m": F.col("points_for").cast("double")})
    got = {r.game_id: r for r in out.collect()}
    assert got[3].prior_games == 2 and got[4].prior_games == 2
    assert got[3].m == pytest.approx(22.0) and got[4].m == pytest.approx(22.0)
    assert got[5].m == pytest.approx((30 + 14 + 28 + 35) / 4)
    assert got[1].m is None and got[1].prior_games == 0


def test_decayed_mean_matches_brute_force(spark):
    rows = _rows(spark).withColumn("margin", (F.col("points_for") - F.col("points_against")).cast("double"))
    got = {r.game_id: r for r in windows.decayed_mean(rows, "margin", {"d": 0.7}).collect()}
    pdf = rows.where("season = 2024").orderBy("game_date", "game_id").toPandas()
    for i, r in pdf.iterrows():
        prev = pdf[pdf.week < r.week].sort_values(["game_date", "game_id"], ascending=False)
        if prev.empty:
            assert got[r.game_id].d is None
            continue
        w = 0.7 ** np.arange(len(prev))
        assert got[r.game_id].d == pytest.approx(float((w * prev.margin).sum() / w.sum()))


def test_form_before_also_answers_for_games_to_come(spark):
    rows = _rows(spark)
    form = {r.game_id: r for r in windows.form_before(rows, rows, ["off_epa", "def_epa"]).collect()}
    for r in windows.trailing_form(rows).collect():
        assert (form[r.game_id].off_epa, form[r.game_id].def_epa) == (r.last3_off_epa, r.last3_def_epa)
    to_come = rows.where("game_id = 5").withColumn("game_id", F.lit(99)).withColumn("game_date", F.lit(dt.date(2024, 9, 20)))
    asked = windows.form_before(rows, to_come.union(to_come.withColumn("team", F.lit("New"))), ["off_epa"]).collect()
    assert {(r.team, r.off_epa) for r in asked} == {("A", 0.25), ("New", None)}


def test_games_without_a_kickoff_are_numbered_too(spark):
    rows = spark.createDataFrame([("A", 2024, 1, None, 7), ("A", 2024, 1, 5, 3), ("A", 2024, 2, None, 1)], "team string, season int, week int, kickoff int, game_id int")
    got = {r.game_id: r.n for r in windows.position_in_season(rows, ["week", "kickoff", "game_id"], "n").collect()}
    assert got == {7: 1, 3: 2, 1: 3}
