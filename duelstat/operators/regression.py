"""Correlation and least squares from grouped moments.

One aggregation computes, per group, the count, the means and the centred
(sample) covariances of every column pair. Regressions, partial correlations
and correlation matrices are then solved on those moment rows, which hold
k(k+1)/2 numbers per group however many fact rows fed them. Solving happens in
``applyInPandas`` on the moment rows, so nothing but the final coefficients is
ever gathered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.functions import udfs
from duelstat.functions.columns import finite_or_null, safe_corr


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all present and finite, cast to double."""
    out = df
    for c in cols:
        out = out.withColumn(c, finite_or_null(F.col(c).cast("double")))
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return out.where(cond)


def _cov_name(a: str, b: str) -> str:
    return f"_cov__{a}__{b}"


def moments(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group: n, the mean of each column and the sample covariance of every
    pair, on complete rows. Partial aggregation combines a hot group map-side."""
    rows = complete_rows(df, cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"_mean__{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_samp(a, b).alias(_cov_name(a, b)))
    return rows.groupBy(*by).agg(*aggs)


def _matrix(row, cols):
    k = len(cols)
    s = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j in range(i, k):
            v = row[_cov_name(a, cols[j])]
            v = np.nan if v is None or pd.isna(v) else float(v)
            s[i, j] = s[j, i] = v
    return s


def _solve(s_xx: np.ndarray, s_xy: np.ndarray) -> np.ndarray:
    """Least-squares slopes from covariances; a pseudo-inverse handles
    collinear regressors (minimum-norm slopes)."""
    return np.linalg.pinv(s_xx, rcond=1e-10) @ s_xy


def _group_schema(df: DataFrame, by: Sequence[str]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in by)


def ols(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Per group and term (intercept first): n, coefficient, R², adjusted R²
    and residual SD on n - k - 1 degrees of freedom; NULL when n <= k + 1."""
    cols = [y, *xs]
    mom = moments(df, cols, by)
    k = len(xs)
    keys = list(by)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"])
            key = [row[c] for c in keys]
            coefs = [None] * (k + 1)
            r2 = adj = sd = None
            if n > k + 1:
                s = _matrix(row, cols)
                if np.all(np.isfinite(s)):
                    beta = _solve(s[1:, 1:], s[1:, 0])
                    means = np.array([float(row[f"_mean__{c}"]) for c in cols])
                    b0 = means[0] - beta @ means[1:]
                    coefs = [float(b0), *[float(b) for b in beta]]
                    sst = s[0, 0] * (n - 1)
                    sse = max(sst - (n - 1) * float(beta @ s[1:, 0]), 0.0)
                    if sst > 0:
                        r2 = 1.0 - sse / sst
                        adj = 1.0 - (1.0 - r2) * (n - 1) / (n - k - 1)
                    sd = math.sqrt(sse / (n - k - 1))
            for term, c in zip(["intercept", *xs], coefs):
                out.append([*key, term, n, c, r2, adj, sd])
        return pd.DataFrame(out, columns=[*keys, "term", "n", "coef", "r2", "adj_r2", "resid_sd"])

    schema = f"{_group_schema(mom, keys)}, term string, n bigint, coef double, r2 double, adj_r2 double, " \
             "resid_sd double"
    return mom.groupBy(*keys).applyInPandas(fit, schema)


def residualize(df: DataFrame, coefs: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Adds predicted, residual, abs_residual and sq_residual from per-group
    coefficients (``ols`` output). Incomplete rows and groups without a fit
    get NULL. The coefficient table has one row per group and term."""
    wide = coefs.groupBy(*by).agg(*[F.max(F.when(F.col("term") == t, F.col("coef"))).alias(f"_b__{t}")
                                    for t in ["intercept", *xs]])
    j = df.join(F.broadcast(wide), list(by), "left")
    pred = F.col("_b__intercept")
    for x in xs:
        pred = pred + F.col(f"_b__{x}") * finite_or_null(F.col(x).cast("double"))
    res = finite_or_null(F.col(y).cast("double")) - pred
    return (j.withColumn("predicted", pred).withColumn("residual", res)
            .withColumn("abs_residual", F.abs(res)).withColumn("sq_residual", res * res)
            .drop(*[f"_b__{t}" for t in ["intercept", *xs]]))


def partial_corr_moments(mom: DataFrame, x: str, y: str, controls: Sequence[str], by: Sequence[str],
                         min_n: int = 30) -> DataFrame:
    """Partial correlation of x and y given the controls, from moment rows.

    The residual covariance is the Schur complement S_xy - S_xz S_zz^+ S_zy.
    p is two-sided on n - 2 - k degrees of freedom. NULL when n < min_n or a
    residual is constant.
    """
    cols = [x, y, *controls]
    keys = list(by)
    k = len(controls)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"])
            r = None
            if n >= min_n:
                s = _matrix(row, cols)
                if np.all(np.isfinite(s)):
                    a, z = s[:2, :2], s[:2, 2:]
                    cond = a - z @ np.linalg.pinv(s[2:, 2:], rcond=1e-10) @ z.T if k else a
                    scale = max(abs(s[0, 0]), abs(s[1, 1]), 1e-300)
                    if cond[0, 0] > 1e-12 * max(abs(s[0, 0]), 1e-300) and \
                            cond[1, 1] > 1e-12 * max(abs(s[1, 1]), 1e-300) and scale > 0:
                        r = float(np.clip(cond[0, 1] / math.sqrt(cond[0, 0] * cond[1, 1]), -1.0, 1.0))
            out.append([*[row[c] for c in keys], n, r])
        return pd.DataFrame(out, columns=[*keys, "n", "r"])

    schema = f"{_group_schema(mom, keys)}, n bigint, r double"
    res = mom.groupBy(*keys).applyInPandas(solve, schema)
    return with_r_pvalue(res, k)


def with_r_pvalue(df: DataFrame, k: int = 0) -> DataFrame:
    """Two-sided p of a correlation r on n - 2 - k degrees of freedom."""
    dof = F.col("n") - 2 - k
    r = F.col("r")
    t = F.when((F.abs(r) < 1) & (dof > 0), r * F.sqrt(dof / (F.lit(1.0) - r * r)))
    p = F.when(F.abs(r) >= 1, F.lit(0.0)).otherwise(udfs.t_p(t, dof))
    return df.withColumn("p", F.when(r.isNotNull() & (dof > 0), p))


def partial_corr(df: DataFrame, x: str, y: str, controls: Sequence[str], by: Sequence[str],
                 min_n: int = 30) -> DataFrame:
    """Partial correlation per group on complete rows of x, y and the controls."""
    return partial_corr_moments(moments(df, [x, y, *controls], by), x, y, controls, by, min_n)


def correlation_matrix(df: DataFrame, cols: Sequence[str], high: float = 0.85, moderate: float = 0.70) -> DataFrame:
    """Pearson r for every unordered pair of ``cols`` (alphabetical order) on
    complete rows, with p and a redundancy flag. One aggregation computes all."""
    rows = complete_rows(df, cols)
    names = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    wide = rows.agg(F.count(F.lit(1)).alias("n"),
                    *[safe_corr(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    long = wide.select("n", F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.when(~F.isnan(f"_r{i}"), F.col(f"_r{i}")).alias("r"))
        for i, (a, b) in enumerate(pairs)])))
    long = with_r_pvalue(long)
    ar = F.abs(F.col("r"))
    return long.select("feature_a", "feature_b", "n", "r", "p",
                       F.when(ar > high, "high").when(ar > moderate, "moderate").otherwise("none").alias("flag"))


# Mixing constants of the SplitMix64 finaliser.
_SM_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SM_M1 = np.uint64(0xBF58476D1CE4E5B9)
_SM_M2 = np.uint64(0x94D049BB133111EB)


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = x + _SM_GAMMA
        z = (z ^ (z >> np.uint64(30))) * _SM_M1
        z = (z ^ (z >> np.uint64(27))) * _SM_M2
        return z ^ (z >> np.uint64(31))


def _poisson1_thresholds(kmax: int = 20) -> np.ndarray:
    cdf, p = [], math.exp(-1.0)
    total = 0.0
    for k in range(kmax):
        total += p
        cdf.append(total)
        p /= (k + 1)
    return np.array(cdf)


#: Rows whose resampling weights a task holds at once.
BOOTSTRAP_ROWS = 256


def bootstrap_corr(df: DataFrame, x: str, y: str, key: Sequence[str], replicates: int = 1000,
                   seed: int = 42, level: float = 0.95) -> DataFrame:
    """Pearson r of x and y with a percentile bootstrap interval.

    Each (row, replicate) gets a Poisson(1) weight from a hash of the row key,
    the replicate and the seed, so resampling is reproducible and does not
    depend on partitioning. Every partition reduces its rows to six weighted
    sums per replicate before the shuffle, so the shuffle carries
    ``replicates`` rows per partition whatever the data size. A task holds the
    weights of ``BOOTSTRAP_ROWS`` rows at a time.
    """
    rows = complete_rows(df, [x, y]).select(
        F.xxhash64(F.lit(seed), *key).alias("_h"), F.col(x).alias("_x"), F.col(y).alias("_y"))
    thresholds = _poisson1_thresholds()
    reps = np.arange(replicates, dtype=np.uint64)

    def sums(batches):
        acc = np.zeros((replicates, 6))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            for start in range(0, len(pdf), BOOTSTRAP_ROWS):
                part = pdf.iloc[start:start + BOOTSTRAP_ROWS]
                h = part["_h"].to_numpy().astype(np.int64).view(np.uint64)
                xv = part["_x"].to_numpy(dtype=float)
                yv = part["_y"].to_numpy(dtype=float)
                with np.errstate(over="ignore"):
                    u = _splitmix(h[:, None] ^ _splitmix(reps[None, :]))
                uf = (u >> np.uint64(11)).astype(np.float64) / float(1 << 53)
                w = np.searchsorted(thresholds, uf, side="right").astype(float)
                acc[:, 0] += w.sum(axis=0)
                acc[:, 1] += xv @ w
                acc[:, 2] += yv @ w
                acc[:, 3] += (xv * xv) @ w
                acc[:, 4] += (yv * yv) @ w
                acc[:, 5] += (xv * yv) @ w
        if seen:
            yield pd.DataFrame({"rep": np.arange(replicates, dtype=np.int64), "sw": acc[:, 0], "sx": acc[:, 1],
                                "sy": acc[:, 2], "sxx": acc[:, 3], "syy": acc[:, 4], "sxy": acc[:, 5]})

    part = rows.mapInPandas(sums, "rep bigint, sw double, sx double, sy double, sxx double, syy double, "
                                  "sxy double")
    tot = part.groupBy("rep").agg(*[F.sum(c).alias(c) for c in ("sw", "sx", "sy", "sxx", "syy", "sxy")])
    sw = F.col("sw")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / sw
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / sw
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / sw
    rr = tot.select(F.when((cxx > 0) & (cyy > 0), cxy / F.sqrt(cxx * cyy)).alias("r"))
    alpha = (1.0 - level) / 2.0
    band = rr.agg(F.percentile("r", [alpha, 1.0 - alpha]).alias("_q"))
    exact = rows.agg(F.count(F.lit(1)).alias("n"), safe_corr("_x", "_y").alias("r"))
    return (exact.withColumn("_k", F.lit(1)).join(band.withColumn("_k", F.lit(1)), "_k")
            .select("n", F.when(~F.isnan("r"), F.col("r")).alias("r"),
                    F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi")))


def expanding_fit(df: DataFrame, y: str, xs: Sequence[str], period: str) -> dict[int, np.ndarray]:
    """Least-squares coefficients (intercept first) for each period, fitted on all earlier ones.

    Rows with a NULL are left out. A period whose fit isn't unique is absent. The
    driver receives one row of sums per period.
    """
    complete = F.lit(True)
    for c in (y, *xs):
        complete = complete & F.col(c).isNotNull()
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in (*xs, y)]]
    size = len(terms)
    sums = df.groupBy(period).agg(F.array(*[
        F.coalesce(F.sum(F.when(complete, a * b)), F.lit(0.0)) for a in terms for b in terms]).alias("sums"))
    fits: dict[int, np.ndarray] = {}
    total = np.zeros((size, size))
    for row in sums.orderBy(period).collect():
        n = total[0, 0]
        if n > len(xs):
            mean = total[0, 1:] / n
            spread = total[1:, 1:] / n - np.outer(mean, mean)
            sd = np.sqrt(np.maximum(np.diag(spread)[:-1], 0.0))
            if (sd > 1e-6 * np.sqrt(np.diag(total)[1:-1] / n)).all():
                scaled = spread[:-1, :-1] / np.outer(sd, sd)
                if np.linalg.eigvalsh(scaled)[0] > 1e-9:
                    slopes = np.linalg.solve(scaled, spread[:-1, -1] / sd) / sd
                    fits[row[period]] = np.array([mean[-1] - slopes @ mean[:-1], *slopes])
        total += np.array(row["sums"]).reshape(size, size)
    return fits
