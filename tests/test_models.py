"""Score models against planted effects and a plain solution, on made-up results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duelstat.operators import models


def _season(family, games=6000, teams=12, seed=3):
    rng = np.random.default_rng(seed)
    attack, defense = rng.normal(0, 0.2, teams), rng.normal(0, 0.2, teams)
    a = rng.integers(0, teams, games)
    b = (a + rng.integers(1, teams, games)) % teams
    home, x = rng.integers(0, 2, games), rng.normal(size=games)
    eta = 3.0 + 0.1 * home + 0.2 * x + attack[a] - defense[b]
    if family == "lognormal":
        points = np.exp(eta + rng.normal(size=games) * np.where(a % 2, 0.3, 0.6)) - 1
    else:
        points = rng.poisson(rng.gamma(8.0, np.exp(eta) / 8.0))
    names = np.array([f"T{i:02}" for i in range(teams)])
    return attack, defense, pd.DataFrame({
        "game_id": np.arange(games), "team": names[a], "opponent": names[b], "season": 2024, "is_home": home == 1,
        "conference": np.where(a % 2, "Odd", "Even"), "points_for": points.astype(float), "x": x})


@pytest.mark.parametrize("family", ["lognormal", "count"])
def test_fit_recovers_planted_effects(spark, family):
    attack, defense, games = _season(family)
    spec = models.ModelSpec(family=family, features=["x"])
    found = models.fit(spark.createDataFrame(games), spec).toPandas()
    assert found["converged"].all()

    def effect(name):
        return found[found["component"] == name].sort_values("level")["estimate"].to_numpy()

    assert effect("slope:x")[0] == pytest.approx(0.2, abs=0.03)
    assert np.ptp(effect("defense") - defense) < 0.15
    for side in (0, 1):  # a conference's level can stand in for that of its teams
        assert np.ptp((effect("attack") - attack)[side::2]) < 0.15
    spread = [0.6, 0.3] if family == "lognormal" else [8.0, 8.0]
    assert effect("sigma" if family == "lognormal" else "dispersion") == pytest.approx(spread, rel=0.15)


def test_draws_agree_with_the_fit_and_pass_their_checks(spark):
    _, _, games = _season("lognormal", 800, 6)
    df, spec = spark.createDataFrame(games), models.ModelSpec(features=["x"])
    draws = models.sample_posterior(df, spec).cache()
    fit = models.fit(df, spec).select(F.concat_ws(":", "component", "level").alias("parameter"), "estimate", "se")
    both = draws.groupBy("parameter").agg(F.avg("value").alias("mean"), F.stddev("value").alias("sd")).join(fit, "parameter").toPandas()
    assert len(both) == 3 + 2 + 6 + 6 + 2
    assert (np.abs(both["mean"] - both["estimate"]) < 0.5 * both["se"] + 0.01).all()
    checks = models.convergence(draws).toPandas()
    assert checks["rhat_ok"].mean() > 0.9 and checks["energy_ok"].dropna().all()
    stuck = draws.withColumn("value", F.col("value") + F.col("chain") * 5)
    assert not models.convergence(stuck).toPandas()["rhat_ok"].any()


def test_each_chain_is_a_task_of_its_own(spark):
    _, _, games = _season("lognormal", 200, 4)
    draws = models.sample_posterior(spark.createDataFrame(games), models.ModelSpec(features=["x"]), chains=3, draws=5, warmup=1)
    tasks = draws.select("chain", F.spark_partition_id().alias("task")).distinct().toPandas()
    assert len(tasks) == 3 and tasks["chain"].nunique() == tasks["task"].nunique() == 3


def test_matchups_and_their_spread_are_recovered(spark):
    rng = np.random.default_rng(8)
    _, _, games = _season("lognormal", 12_000, 24)
    offense, defense = {t: i % 4 for i, t in enumerate(sorted(games["team"].unique()))}, {t: i % 3 for i, t in enumerate(sorted(games["team"].unique()))}
    planted = rng.normal(0, 0.2, (4, 3))
    styles = list(zip(games["team"].map(offense), games["opponent"].map(defense)))
    games["points_for"] = (games["points_for"] + 1) * np.exp([planted[s] for s in styles]) - 1
    spec = models.ModelSpec(features=["x"], effects=("conference", "attack", "defense", "matchup"), estimated=("matchup",),
                            scales={"conference": 0.1, "attack": 0.25, "defense": 0.25, "matchup": 0.1})

    def fitted(renamed):
        games["matchup"] = [None if i % 50 == 0 else f"{renamed[a]}_vs_{b}" for i, (a, b) in enumerate(styles)]
        found = models.fit(spark.createDataFrame(games), spec).toPandas()
        assert found["converged"].all() and "" not in set(found["level"].dropna())
        levels = found[found["component"] == "matchup"].set_index("level")["estimate"]
        return np.array([[levels[f"{renamed[a]}_vs_{b}"] for b in range(3)] for a in range(4)]), found[found["component"] == "sd_matchup"]["estimate"].item()

    effects, spread = fitted([0, 1, 2, 3])
    # team effects can stand in for the rows' and columns' means, so compare what is left without them
    centred = lambda m: m - m.mean(0) - m.mean(1)[:, None] + m.mean()
    assert np.abs(centred(effects) - centred(planted)).max() < 0.05
    assert 0.08 < spread < 0.35
    again, same = fitted([2, 0, 3, 1])
    assert np.allclose(effects, again, atol=1e-6) and same == pytest.approx(spread, abs=1e-6)


def test_slopes_by_conference_keep_their_bounds(spark):
    _, _, games = _season("lognormal")
    games["z"] = np.random.default_rng(5).normal(size=len(games))
    games["points_for"] = (games["points_for"] + 1) * np.exp(games["z"] * np.where(games["conference"] == "Odd", 0.1, -0.1)) - 1
    spec = models.ModelSpec(features=["x", "z"], slopes_by_conference=["z"], bounds={"z": (-np.inf, 0.0)})
    df = spark.createDataFrame(games)
    effects = models.fit(df, spec)
    found = effects.where("component like 'slope:%'").toPandas().set_index(["component", "level"])["estimate"]
    assert found["slope:z", "Odd"] == 0 and found["slope:z", "Even"] == pytest.approx(-0.1, abs=0.03)
    assert found.xs("slope:x").item() == pytest.approx(0.2, abs=0.03)
    scored = models.predict(df, effects, spec).agg(F.avg(F.log1p("y") - F.col("eta"))).first()[0]
    assert abs(scored) < 0.02


def test_bounded_solution_is_the_best_within_bounds():
    rng = np.random.default_rng(6)
    for _ in range(50):
        m = rng.normal(size=(8, 6))
        a, b = m.T @ m + np.eye(6), rng.normal(size=6) * 3
        bounds = {1: (0.0, 0.1), 4: (-0.2, np.inf), 5: (-np.inf, 0.0)}
        x, variance = models.solve_bounded(a, b, bounds, [2])
        slope = a @ x - b
        for i in range(6):
            low, high = bounds.get(i, (-np.inf, np.inf))
            assert low <= x[i] <= high
            assert abs(slope[i]) < 1e-6 or (x[i] == low and slope[i] > 0) or (x[i] == high and slope[i] < 0)
        assert variance[2] > 0


def test_standard_errors_of_many_parameters(spark):
    m = np.random.default_rng(4).normal(size=(1600, 1600)) / 40
    precision = m + m.T + 5 * np.eye(1600)
    errors = models.standard_errors(spark, precision)
    for i in (0, 700, 1599):
        assert errors[i] == pytest.approx(np.sqrt(np.linalg.solve(precision, np.eye(1600)[i])[i]))


def _many_pairings(spark):
    """Each of 40 teams meets all others, at features that are made up."""
    teams = spark.range(40)
    met = teams.crossJoin(teams.withColumnRenamed("id", "other")).where("id != other")
    return met.selectExpr("id game_id", "concat('T', id) team", "concat('T', other) opponent", "2024 season", "id % 2 = 0 is_home",
                          "'Even' conference", "20 + id % 7 points_for", *[f"rand({i}) f{i}" for i in range(5)])


def test_two_teams_that_met_send_one_number_to_the_driver(spark, monkeypatch):
    received, frame = [], type(spark.range(1))
    to_pandas = frame.toPandas
    monkeypatch.setattr(frame, "toPandas", lambda df: received.append(to_pandas(df)) or received[-1])
    models.fit(_many_pairings(spark), models.ModelSpec(features=[f"f{i}" for i in range(5)]))
    assert sum(len(sums) for found in received for sums in found["sums"]) <= 40 * 39 + 2 * 40 * 8 + 36


def test_steps_of_the_count_fit_leave_the_rows_where_they_are(spark, monkeypatch):
    plans, frame = [], type(spark.range(1))
    to_pandas = frame.toPandas
    monkeypatch.setattr(frame, "toPandas", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or to_pandas(df))
    models.fit(_many_pairings(spark), models.ModelSpec(family="count", features=["f0"]))
    joined = [p for p in plans if "Join" in p]
    assert joined and all("BuildRight" in p and "BuildLeft" not in p and "SortMergeJoin" not in p for p in joined)


def test_a_step_of_the_sampler_handles_few_numbers_per_pairing(spark):
    spec = models.ModelSpec(features=[f"f{i}" for i in range(5)])
    pairs = models.Pairings(models.prepare_rows(_many_pairings(spark), spec), spec, F.log1p("y"), F.lit(1.0))
    held = [v for x in vars(pairs).values() for v in (x if isinstance(x, (list, tuple)) else [x]) if isinstance(v, np.ndarray)]
    assert sum(v.size for v in held) < 20 * 40 * 39


def test_triangles_are_solved_in_small_blocks(monkeypatch):
    rng, sizes, solve = np.random.default_rng(5), [], np.linalg.solve
    lower, b = np.tril(rng.normal(size=(300, 300)) / 40) + np.eye(300), rng.normal(size=300)
    expected = solve(lower, b), solve(lower.T, b)
    monkeypatch.setattr(np.linalg, "solve", lambda a, x: sizes.append(len(a)) or solve(a, x))
    assert models.solve_triangle(lower, b) == pytest.approx(expected[0])
    assert models.solve_triangle(lower, b, transposed=True) == pytest.approx(expected[1])
    assert sum(sizes) == 600 and max(sizes) < 100
