"""Hierarchical score models fitted from sums over pairings of teams.

The linear predictor of a team's points in a game is

    eta = intercept + home * is_home + sum(b_j * x_j)
          + conference[team's conference] + attack[team] - defense[opponent] + matchup[styles]

The log-normal family models log(1 + points) as normal with one SD per
conference; the count family is negative binomial with mean exp(eta) and one
dispersion per conference. Spark reduces all games to cross-products per
(conference, team, opponent). Their number depends on who met whom, not on how
many games were played, so the driver solves for all effects at once. The
log-normal family needs one pass over the games, the count family one for each
reweighting. The result is the posterior mode with normal-approximation
standard errors, stored as a long effects table (component, level, estimate, se).
Slopes may differ by conference and be held within bounds, and the SD of an effect's levels may be
estimated with them; both belong to the log-normal family.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.session import stage_table

EFFECTS_SCHEMA = "component string, level string, estimate double, se double"

# Prior of a conference's SD of log points: its value and the number of games it is worth.
SPREAD_PRIOR = (0.5, 4.0)
# Prior of a conference's excess variance of points over Poisson, as a share of the squared mean, likewise.
EXCESS_PRIOR = (0.1, 4.0)


@dataclass
class ModelSpec:
    family: str = "lognormal"
    features: Sequence[str] = ()
    effects: Sequence[str] = ("conference", "attack", "defense")
    scales: dict = field(default_factory=lambda: {"conference": 0.1, "attack": 0.25, "defense": 0.25})
    home_prior: tuple = (0.1, 0.05)
    slope_sd: float = 0.15
    #: Features whose slope each conference has for itself.
    slopes_by_conference: Sequence[str] = ()
    #: Lowest and highest slope of a feature.
    bounds: dict = field(default_factory=dict)
    #: Effects whose SD is estimated; ``scales`` holds its first guess, worth one level.
    estimated: Sequence[str] = ()
    steps: int = 200
    tol: float = 1e-4


EFFECT_KEYS = {"conference": "conference", "attack": "team", "defense": "opponent", "matchup": "matchup"}
EFFECT_SIGNS = {"conference": 1.0, "attack": 1.0, "defense": -1.0, "matchup": 1.0}


def prepare_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Model rows: y, conference, team, opponent, home (0/1), the features, and the matchup if it has an effect."""
    return (df.where(F.col("points_for").isNotNull() & F.col("conference").isNotNull())
            .select("game_id", "team", "opponent", "conference", "season", *(["matchup"] if "matchup" in spec.effects else []),
                    F.col("points_for").cast("double").alias("y"),
                    F.col("is_home").cast("double").alias("home"),
                    *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in spec.features]))


class Pairings:
    """Weighted cross-products of the model's terms and the response, per conference.

    The driver receives one number for every two levels that met in a conference, and the products with the
    global terms once per level, not per pairing.
    """

    def __init__(self, rows: DataFrame, spec: ModelSpec, response: Column, weight: Column):
        self.spec = spec
        terms = [F.lit(1.0), F.col("home"), *[F.col(f) for f in spec.features], response]
        size, last = len(terms), len(terms) - 1
        upper = list(zip(*np.triu_indices(size)))
        effects = [e for e in spec.effects if e in EFFECT_KEYS]
        keys = [EFFECT_KEYS[e] for e in effects if e != "conference"]
        sets = [(), *[(k,) for k in keys], *itertools.combinations(keys, 2)]
        named = rows.withColumns({k: F.coalesce(F.col(k), F.lit("")) for k in ("conference", *keys)})
        met = named.groupBy("conference", *keys).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(weight * terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in upper])
        # all products per conference, those of the intercept per level, and the weight alone for two levels
        used = F.size(F.array_compact(F.array(*[F.when(F.grouping(k) == 0, 1) for k in keys]))) if keys else F.lit(0)
        total = {(i, j): F.sum(f"s{i}_{j}") for i, j in upper}
        sums = F.when(used == 0, F.array(*[total[x] for x in upper])).when(used == 1, F.array(*[total[0, j] for j in range(size)])) \
            .otherwise(F.array(total[0, 0]))
        found = met.groupingSets([[F.col("conference"), *[F.col(k) for k in s]] for s in sets], F.col("conference"), *[F.col(k) for k in keys]).agg(
            F.when(used == 0, F.sum("n")).alias("n"), sums.alias("sums")).toPandas()
        given = found[keys].notna().to_numpy() if keys else np.zeros((len(found), 0), bool)
        tables = {}
        for s in sets:
            at = found[(given == [k in s for k in keys]).all(axis=1)]
            tables[s] = at.sort_values(["conference", *s])
        whole = tables[()]
        self.conferences = whole["conference"].to_numpy(str)
        self.games = whole["n"].to_numpy(float)
        cross = np.zeros((len(whole), size, size))
        if len(whole):
            first, second = np.triu_indices(size)
            cross[:, first, second] = cross[:, second, first] = np.stack(whole["sums"].to_numpy())
        self.square = cross[:, last, last]
        self.names: list[str] = []
        self.levels: list[str | None] = []
        self.precision: list[float] = []
        #: Products of two parameters' terms, and of a parameter's term with the response: conference, places, value.
        self.products: list[tuple] = []
        self.responses: list[tuple] = []
        self.effects = effects

        every = np.arange(len(self.conferences))
        shared: list[tuple[np.ndarray, int]] = []  # place by conference, and the global term that it multiplies
        slopes = [(f"slope:{f}", i + 2, spec.slope_sd ** -2) for i, f in enumerate(spec.features)]
        own = [f"slope:{f}" for f in spec.slopes_by_conference]
        for name, source, precision in [("intercept", 0, 0.0), ("home", 1, spec.home_prior[1] ** -2), *[x for x in slopes if x[0] not in own]]:
            shared.append((np.full(len(every), self._add(name, [None], precision)), source))
        self.k = len(self.names)
        for name, source, precision in (x for x in slopes if x[0] in own):
            shared.append((self._add(name, self.conferences.tolist(), precision) + every, source))
        starts, codes = {}, {}
        for name in effects:
            precision = spec.scales.get(name, 1.0) ** -2
            if name == "conference":
                shared.append((self._add(name, self.conferences.tolist(), precision) + every, 0))
                continue
            key = EFFECT_KEYS[name]
            levels = np.unique(tables[(key,)][key].to_numpy(str))
            starts[key], codes[key] = self._add(name, levels.tolist(), precision), levels
        for i, (at, source) in enumerate(shared):
            self.responses.append((every, at, cross[:, source, last]))
            for other, factor in shared[: i + 1]:
                self._product(every, at, other, cross[:, source, factor], at is other)
        sign = {EFFECT_KEYS[e]: EFFECT_SIGNS[e] for e in effects}
        for s in sets[1:]:
            table = tables[s]
            conference = np.searchsorted(self.conferences, table["conference"].to_numpy(str))
            at = [starts[k] + np.searchsorted(codes[k], table[k].to_numpy(str)) for k in s]
            values = np.stack(table["sums"].to_numpy()) if len(table) else np.zeros((0, size))
            if len(s) == 2:
                self._product(conference, *at, sign[s[0]] * sign[s[1]] * values[:, 0], False)
                continue
            self.responses.append((conference, at[0], sign[s[0]] * values[:, last]))
            self._product(conference, at[0], at[0], values[:, 0], True)
            for other, source in shared:
                self._product(conference, at[0], other[conference], sign[s[0]] * values[:, source], False)
        self.products = [np.concatenate(x) for x in zip(*self.products)]
        self.responses = [np.concatenate(x) for x in zip(*self.responses)]
        self.estimated = {e: self._levels_of(e) for e in spec.estimated}
        for i in (i for i, (name, level) in enumerate(zip(self.names, self.levels)) if name == "matchup" and level == ""):
            self.precision[i] = 1e12  # rows without a matchup get no effect

    def _add(self, name: str, levels: list, precision: float) -> int:
        """Add a parameter per level; returns the place of the first."""
        start = len(self.names)
        self.names += [name] * len(levels)
        self.levels += levels
        self.precision += [precision] * len(levels)
        return start

    def _product(self, conference: np.ndarray, at: np.ndarray, other: np.ndarray, value: np.ndarray, same: bool) -> None:
        self.products.append((conference, at, other, value))
        if not same:
            self.products.append((conference, other, at, value))

    def _levels_of(self, name: str) -> np.ndarray:
        return np.array([i for i, n in enumerate(self.names) if n == name and self.levels[i] != ""], int)

    def bounds(self) -> dict[int, tuple[float, float]]:
        """Lowest and highest value by parameter, for those that have bounds."""
        return {i: self.spec.bounds[n.removeprefix("slope:")] for i, n in enumerate(self.names) if n.removeprefix("slope:") in self.spec.bounds}

    def equations(self, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Posterior precision matrix and right-hand side, with one weight per conference."""
        size = len(self.names)
        conference, at, other, value = self.products
        a = np.bincount(at * size + other, value * weight[conference], size * size).reshape(size, size)
        conference, at, value = self.responses
        b = np.bincount(at, value * weight[conference], size)
        a[np.diag_indices(size)] += self.precision
        b[1] += self.precision[1] * self.spec.home_prior[0]
        return a, b

    def squared_errors(self, theta: np.ndarray) -> np.ndarray:
        """Sum of squared residuals per conference."""
        count = len(self.conferences)
        conference, at, other, value = self.products
        errors = self.square + np.bincount(conference, value * theta[at] * theta[other], count)
        conference, at, value = self.responses
        return np.maximum(errors - 2 * np.bincount(conference, value * theta[at], count), 0.0)


def solve_bounded(a: np.ndarray, b: np.ndarray, bounds: dict[int, tuple[float, float]], spread: Sequence[int] = ()) -> tuple[np.ndarray, dict[int, float]]:
    """The minimum of x'ax/2 - b'x with some values held within bounds, and the variances of the values in ``spread``.

    The free values are eliminated first. What is left is small, and is solved value by value until none moves.
    """
    own = np.array(sorted({*bounds, *spread}), int)
    rest = np.setdiff1d(np.arange(len(b)), own)
    solved = np.linalg.solve(a[np.ix_(rest, rest)], np.column_stack([b[rest], a[np.ix_(rest, own)]]))
    left = a[np.ix_(own, own)] - a[np.ix_(own, rest)] @ solved[:, 1:]
    right = b[own] - a[np.ix_(own, rest)] @ solved[:, 0]
    low, high = (np.array([bounds.get(i, (-np.inf, np.inf))[side] for i in own], float) for side in (0, 1))
    x = np.clip(np.linalg.solve(left, right), low, high)
    moved = np.inf
    while bounds and moved > 1e-12:
        before = x.copy()
        for i in range(len(x)):
            x[i] = np.clip(x[i] + (right[i] - left[i] @ x) / left[i, i], low[i], high[i])
        moved = np.abs(x - before).max()
    values = np.zeros(len(b))
    values[own], values[rest] = x, solved[:, 0] - solved[:, 1:] @ x
    return values, dict(zip(own.tolist(), np.diag(np.linalg.inv(left)).tolist()))


def _fit_lognormal(rows: DataFrame, spec: ModelSpec) -> tuple[Pairings, np.ndarray, np.ndarray, np.ndarray, bool]:
    pairs = Pairings(rows, spec, F.log1p("y"), F.lit(1.0))
    guess, worth = SPREAD_PRIOR
    theta, sd = np.zeros(len(pairs.names)), np.full(len(pairs.conferences), guess)
    bounds, levels = pairs.bounds(), [int(i) for at in pairs.estimated.values() for i in at]
    for _ in range(spec.steps):
        a, b = pairs.equations(sd ** -2)
        new, variance = solve_bounded(a, b, bounds, levels) if bounds or levels else (np.linalg.solve(a, b), {})
        new_sd = np.sqrt((pairs.squared_errors(new) + worth * guess ** 2) / (pairs.games + worth))
        change = max(np.abs(new - theta).max(), np.abs(new_sd - sd).max(initial=0.0))
        for name, at in pairs.estimated.items():
            found = sum(new[i] ** 2 + variance[i] for i in at) + spec.scales[name] ** 2
            scale = math.sqrt(found / (len(at) + 1))
            change = max([change, *(abs(scale - pairs.precision[i] ** -0.5) for i in at)])
            for i in at:
                pairs.precision[i] = scale ** -2
        theta, sd = new, new_sd
        if change < spec.tol:
            return pairs, theta, sd, a, True
    return pairs, theta, sd, a, False


def _fit_count(rows: DataFrame, spec: ModelSpec) -> tuple[Pairings, np.ndarray, np.ndarray, np.ndarray, bool]:
    if spec.slopes_by_conference or spec.bounds or spec.estimated or "matchup" in spec.effects:
        raise ValueError("the count family has one unbounded slope per feature, fixed scales and no matchups")
    spark = rows.sparkSession
    mean = rows.agg(F.avg("y")).first()[0] or 1.0
    pairs, theta, spread = None, np.array([math.log(mean + 0.5)]), {}
    for _ in range(spec.steps):
        current = rows
        eta = F.lit(float(theta[0]))
        if pairs is not None:
            for x, slope in zip(["home", *spec.features], theta[1 : pairs.k]):
                eta = eta + F.lit(float(slope)) * F.col(x)
            for name in pairs.effects:
                table = [(pairs.levels[i], float(theta[i])) for i, n in enumerate(pairs.names) if n == name]
                effect = spark.createDataFrame(table, f"{EFFECT_KEYS[name]} string, e_{name} double")
                current = current.join(F.broadcast(effect), EFFECT_KEYS[name])  # without the hint, the driver would gather and send all rows
                eta = eta + F.lit(EFFECT_SIGNS[name]) * F.col(f"e_{name}")
        mu = F.exp(F.col("eta"))
        current = current.withColumn("eta", eta)
        share, worth = EXCESS_PRIOR
        known = worth * mean ** 2
        excess = (F.sum(F.pow(F.col("y") - mu, 2) - mu) + share * known) / (F.sum(mu * mu) + known)
        found = {r[0]: 1 / max(r[1], 1e-4) for r in current.groupBy("conference").agg(excess).collect()}
        sizes = spark.createDataFrame(list(found.items()), "conference string, size double")
        pairs = Pairings(current.join(F.broadcast(sizes), "conference"), spec, F.col("eta") + (F.col("y") - mu) / mu,
                         mu / (F.lit(1.0) + mu / F.col("size")))
        a, b = pairs.equations(np.ones(len(pairs.conferences)))
        new = np.linalg.solve(a, b)
        settled = len(theta) == len(new) and np.abs(new - theta).max() < spec.tol
        settled = settled and all(abs(1 / v - 1 / spread[c]) < spec.tol for c, v in found.items())
        theta, spread = new, found
        if settled:
            break
    return pairs, theta, np.array([spread[c] for c in pairs.conferences]), a, settled


def standard_errors(spark: SparkSession, precision: np.ndarray) -> np.ndarray:
    """Roots of the diagonal of the inverse of ``precision``.

    Each task solves for a share of the columns. Inverting hundreds of parameters in the session's own process
    can stall, as NumPy would start threads there; Spark gives its workers one thread each.
    """
    size = len(precision)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["id"].to_numpy()
            columns = np.linalg.solve(precision, np.eye(size)[:, at])
            yield pd.DataFrame({"id": at, "se": np.sqrt(columns[at, np.arange(len(at))])})

    found = spark.range(0, size, 1, size // 500 + 1).mapInPandas(solve, "id long, se double").collect()
    return np.array([se for _, se in sorted(found)])


def fit(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Fit the model to team-game rows (points_for, conference, team,
    opponent, is_home and the feature columns). Returns the effects table.

    Steps go on until no effect and no spread moves any more; ``converged`` tells
    whether that happened within ``spec.steps``. Needs at least one row.
    """
    rows = stage_table(prepare_rows(df, spec), "rows")
    lognormal = spec.family == "lognormal"
    pairs, theta, spread, precision, converged = (_fit_lognormal if lognormal else _fit_count)(rows, spec)
    se = standard_errors(df.sparkSession, precision)
    effects = [e for e in zip(pairs.names, pairs.levels, theta.tolist(), se.tolist()) if e[1] != ""]
    effects += [(f"sd_{name}", None, pairs.precision[at[0]] ** -0.5, None) for name, at in pairs.estimated.items() if len(at)]
    for conference, value, games in zip(pairs.conferences.tolist(), spread.tolist(), pairs.games.tolist()):
        error = value / math.sqrt(2 * (games + SPREAD_PRIOR[1])) if lognormal else None
        effects.append(("sigma" if lognormal else "dispersion", conference, value, error))
    return df.sparkSession.createDataFrame(effects, EFFECTS_SCHEMA).withColumns(
        {"family": F.lit(spec.family), "converged": F.lit(bool(converged))})


def solve_triangle(lower: np.ndarray, b: np.ndarray, transposed: bool = False, block: int = 64) -> np.ndarray:
    """The x with ``lower @ x = b``, or with ``lower.T @ x = b``, for a lower triangular matrix.

    It is solved block by block, so the work grows with the square of the size; a general solver's grows with the cube.
    """
    x = np.zeros(len(b))
    starts = range(0, len(b), block)
    for i in reversed(starts) if transposed else starts:
        at = slice(i, i + block)
        if transposed:
            x[at] = np.linalg.solve(lower[at, at].T, b[at] - x[i + block :] @ lower[i + block :, at])
        else:
            x[at] = np.linalg.solve(lower[at, at], b[at] - lower[at, :i] @ x[:i])
    return x


def sample_posterior(df: DataFrame, spec: ModelSpec, chains: int = 4, draws: int = 250, warmup: int = 50, seed: int = 42) -> DataFrame:
    """Draws (parameter, chain, draw, value) of the log-normal model by Gibbs sampling.

    All effects are drawn together given the SDs, then the SDs given the effects. Each
    chain is a task of its own, starts from other SDs and needs only the sums over
    pairings. The parameter ``energy`` is the negative log posterior of each draw.
    """
    pairs = Pairings(stage_table(prepare_rows(df, spec), "rows"), spec, F.log1p("y"), F.lit(1.0))
    guess, worth = SPREAD_PRIOR
    names = [n if level is None else f"{n}:{level}" for n, level in zip(pairs.names, pairs.levels)]
    names += [f"sigma:{c}" for c in pairs.conferences] + ["energy"]
    centre = np.zeros(len(pairs.names))
    centre[1] = spec.home_prior[0]

    def draw_chain(number: int) -> pd.DataFrame:
        rng = np.random.default_rng([seed, number])
        sd = guess * np.exp(rng.normal(size=len(pairs.conferences)))
        kept = []
        for step in range(warmup + draws):
            a, b = pairs.equations(sd ** -2)
            root = np.linalg.cholesky(a)
            theta = solve_triangle(root, solve_triangle(root, b) + rng.normal(size=len(b)), transposed=True)
            errors = pairs.squared_errors(theta) + worth * guess ** 2
            sd = np.sqrt(errors / rng.chisquare(pairs.games + worth))
            if step >= warmup:
                energy = (errors / sd ** 2 / 2 + (pairs.games + worth + 1) * np.log(sd)).sum()
                energy += (np.array(pairs.precision) * (theta - centre) ** 2).sum() / 2
                kept.append(np.concatenate([theta, sd, [energy]]))
        return pd.DataFrame({"parameter": np.tile(names, draws), "chain": number,
                             "draw": np.repeat(np.arange(draws), len(names)), "value": np.concatenate(kept)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(draw_chain, batch["id"].tolist())

    # partitions of a range stay apart, while groups this small would be shuffled into one task
    return df.sparkSession.range(0, chains, 1, chains).mapInPandas(run, "parameter string, chain int, draw int, value double")


def place(rows: DataFrame, effects: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add ``eta`` and ``scale``, the conference's spread, from an effects table. Unseen levels count 0; an unseen
    conference has the mean spread. ``rows`` hold conference, team, opponent, home (0/1) and the features."""
    e = effects
    g = {r["component"]: r["estimate"] for r in
         e.where(F.col("level").isNull()).select("component", "estimate").collect()}
    eta = F.lit(g.get("intercept", 0.0)) + F.lit(g.get("home", 0.0)) * F.col("home")
    parts = [(n, EFFECT_KEYS[n], F.lit(EFFECT_SIGNS[n])) for n in spec.effects if n in EFFECT_KEYS]
    for f in spec.features:
        if f in spec.slopes_by_conference:
            parts.append((f"slope:{f}", "conference", F.col(f)))
        else:
            eta = eta + F.lit(g.get(f"slope:{f}", 0.0)) * F.col(f)
    out = rows
    for i, (name, key, factor) in enumerate(parts):
        tab = e.where(F.col("component") == name).select(F.col("level").alias(key), F.col("estimate").alias(f"_e{i}"))
        out = out.join(tab, key, "left")
        eta = eta + factor * F.coalesce(F.col(f"_e{i}"), F.lit(0.0))
    comp = "sigma" if spec.family == "lognormal" else "dispersion"
    scales = e.where(F.col("component") == comp)
    mean = scales.agg(F.avg("estimate")).first()[0]
    sc = scales.select(F.col("level").alias("conference"), F.col("estimate").alias("_scale"))
    return out.join(sc, "conference", "left").select(*rows.columns, eta.alias("eta"), F.coalesce("_scale", F.lit(mean)).alias("scale"))


def predict(df: DataFrame, effects: DataFrame, spec: ModelSpec) -> DataFrame:
    """Expected points per row from an effects table: exp(eta) for counts,
    exp(eta + sigma^2 / 2) - 1 for the log-normal family. Unseen levels get 0."""
    out = place(prepare_rows(df, spec), effects, spec)
    lognormal = spec.family == "lognormal"
    pred = F.exp(F.col("eta") + F.pow("scale", F.lit(2)) / 2) - 1 if lognormal else F.exp("eta")
    return out.select("game_id", "team", "opponent", "conference", "season", "y", "eta", pred.alias("predicted"), "scale")


def mean_check(scored: DataFrame, team_tol: float = 2.0, conference_tol: float = 3.0) -> DataFrame:
    """Predicted minus observed mean points per team and per conference.

    ``passed`` compares the gap with the kind's own tolerance. Every row also tells
    how many of its kind's ``levels`` pass at either tolerance.
    """
    def level(kind, key, tol):
        g = scored.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("predicted").alias("predicted_mean"),
                                    F.avg("y").alias("observed_mean"))
        gap = F.col("predicted_mean") - F.col("observed_mean")
        return g.select(F.lit(kind).alias("kind"), F.col(key).alias("level"), "n", "predicted_mean", "observed_mean",
                        gap.alias("gap"), (F.abs(gap) <= tol).alias("passed"))
    levels = level("team", "team", team_tol).unionByName(level("conference", "conference", conference_tol))
    counts = levels.groupBy("kind").agg(
        F.count(F.lit(1)).alias("levels"), F.count_if(F.abs("gap") <= team_tol).alias("within_team_tolerance"),
        F.count_if(F.abs("gap") <= conference_tol).alias("within_conference_tolerance"))
    return levels.join(counts, "kind")


def dispersion_check(scored: DataFrame, family: str) -> DataFrame:
    """Observed against model-implied spread per conference.

    Counts: observed variance-to-mean ratio of points against the implied
    1 + mean(mu^2)/(r mean(mu)) + var(mu)/mean(mu) (fitted means vary).
    Log-normal: observed variance of log(1 + points) against var(eta) + sigma^2.
    """
    if family == "lognormal":
        g = scored.groupBy("conference").agg(
            F.count(F.lit(1)).alias("n"),
            F.var_pop(F.log1p("y")).alias("observed"),
            (F.var_pop("eta") + F.avg(F.pow(F.col("scale"), 2))).alias("implied"))
        return g.withColumn("measure", F.lit("log_variance")).withColumn(
            "ratio", F.col("observed") / F.col("implied"))
    g = scored.groupBy("conference").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("_m"), F.var_samp("y").alias("_v"),
        F.avg("predicted").alias("_mu"), F.avg(F.pow(F.col("predicted"), 2)).alias("_mu2"),
        F.var_pop("predicted").alias("_vmu"), F.first("scale").alias("_r"))
    implied = F.lit(1.0) + F.col("_mu2") / (F.col("_r") * F.col("_mu")) + F.col("_vmu") / F.col("_mu")
    return g.select("conference", "n", (F.col("_v") / F.col("_m")).alias("observed"), implied.alias("implied")) \
        .withColumn("measure", F.lit("variance_to_mean")).withColumn("ratio", F.col("observed") / F.col("implied"))


def summarize_draws(draws: DataFrame, prob: float = 0.94) -> DataFrame:
    """Mean, SD, 3/50/97% quantiles and the narrowest interval holding
    ``prob`` of each parameter's draws, and whether that interval holds 0.

    The interval is found on the ranked draws of one parameter (a group
    bounded by chains x draws): the smallest gap between the draw at rank i
    and the one ``ceil(prob * n) - 1`` ranks above it.
    """
    from pyspark.sql import Window

    basic = draws.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.percentile("value", [0.03, 0.5, 0.97]).alias("_q"))
    w = Window.partitionBy("parameter").orderBy("value")
    ranked = draws.select("parameter", "value", F.row_number().over(w).alias("_r"))
    sizes = draws.groupBy("parameter").agg(F.count(F.lit(1)).alias("_n"))
    ranked = ranked.join(sizes, "parameter").withColumn(
        "_m", (F.ceil(F.lit(prob) * F.col("_n")) - 1).cast("int"))
    lower = ranked.select("parameter", (F.col("_r") + F.col("_m")).alias("_ru"), F.col("value").alias("_lo"))
    upper = ranked.select("parameter", F.col("_r").alias("_ru"), F.col("value").alias("_hi"))
    spans = lower.join(upper, ["parameter", "_ru"]).select("parameter", "_lo", "_hi")
    hdi = spans.groupBy("parameter").agg(F.min_by(F.struct("_lo", "_hi"), F.col("_hi") - F.col("_lo")).alias("_h"))
    return basic.join(hdi, "parameter").select(
        "parameter", "n", "mean", "sd", F.col("_q")[0].alias("q03"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q97"), F.col("_h._lo").alias("hdi_low"), F.col("_h._hi").alias("hdi_high"),
        ((F.col("_h._lo") <= 0) & (F.col("_h._hi") >= 0)).alias("holds_zero"))


def _split_rhat_ess(values: np.ndarray, chains: np.ndarray):
    """Rank-normalised split R-hat and bulk/tail effective sample sizes
    (Vehtari, Gelman, Simpson, Carpenter and Buerkner, 2021)."""
    from statistics import NormalDist

    groups = [values[chains == c] for c in np.unique(chains)]
    n = min(len(g) for g in groups)
    half = n // 2
    splits = []
    for g in groups:
        g = g[:n]
        splits += [g[:half], g[half:2 * half]]
    x = np.array(splits)
    m, nn = x.shape

    def rhat(a):
        cm = a.mean(axis=1)
        b = nn * cm.var(ddof=1)
        wv = a.var(axis=1, ddof=1).mean()
        return math.sqrt(((nn - 1) / nn * wv + b / nn) / wv) if wv > 0 else float("nan")

    def z_scale(a):
        flat = a.ravel()
        ranks = flat.argsort().argsort() + 1
        nd = NormalDist()
        return np.array([nd.inv_cdf((r - 0.375) / (flat.size + 0.25)) for r in ranks]).reshape(a.shape)

    def ess(a):
        mm, n2 = a.shape
        centred = a - a.mean(axis=1, keepdims=True)
        acov = np.array([np.correlate(c, c, "full")[n2 - 1:] / n2 for c in centred])
        var_w = a.var(axis=1, ddof=1).mean()
        var_plus = var_w * (n2 - 1) / n2 + a.mean(axis=1).var(ddof=1)
        if var_plus <= 0:
            return float("nan")
        rho = 1 - (var_w - acov.mean(axis=0)) / var_plus
        rho[0] = 1.0
        total, t = 0.0, 0
        while t + 1 < n2:
            pair = rho[t] + rho[t + 1]
            if pair < 0:
                break
            total += pair
            t += 2
        tau = -1 + 2 * total
        return mm * n2 / max(tau, 1e-12)

    z = z_scale(x)
    folded = z_scale(np.abs(x - np.median(x)))
    r_hat = max(rhat(z), rhat(folded))
    bulk = ess(z)
    q05, q95 = np.quantile(x, [0.05, 0.95])
    tail = min(ess((x <= q05).astype(float)), ess((x <= q95).astype(float)))
    return r_hat, bulk, tail


def convergence(draws: DataFrame, rhat_max: float = 1.01, ess_min: float = 400.0, bfmi_min: float = 0.3) -> DataFrame:
    """Split R-hat and bulk and tail effective sample size per parameter, with pass flags.

    ``invalid_draws`` counts draws that are not finite, where the sampler broke down.
    ``bfmi`` is given for the parameter ``energy``: how far the energy moves from draw to
    draw against its whole spread, in the worst chain. One parameter's draws (chains x
    draws values, a bounded group) are handled by one task.
    """
    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chain", "draw"])
        name, values, chains = pdf["parameter"].iloc[0], pdf["value"].to_numpy(float), pdf["chain"].to_numpy()
        invalid = int((~np.isfinite(values)).sum())
        r, b, t = (float("nan"),) * 3 if invalid else _split_rhat_ess(values, chains)
        moves = [np.square(np.diff(v)).mean() / v.var() for v in (values[chains == c] for c in np.unique(chains))] if name == "energy" else []
        return pd.DataFrame([{"parameter": name, "r_hat": r, "ess_bulk": b, "ess_tail": t,
                              "bfmi": min(moves, default=None), "invalid_draws": invalid}])

    out = draws.groupBy("parameter").applyInPandas(
        one, "parameter string, r_hat double, ess_bulk double, ess_tail double, bfmi double, invalid_draws long")
    valid = F.col("invalid_draws") == 0
    return out.withColumns({
        "rhat_ok": valid & (F.col("r_hat") < rhat_max),
        "ess_ok": valid & (F.col("ess_bulk") >= ess_min) & (F.col("ess_tail") >= ess_min),
        "energy_ok": F.col("bfmi") >= bfmi_min})
