import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duelstat.operators import prepare, regression


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(11)
    n = 300
    z1, z2 = rng.normal(size=n), rng.normal(size=n)
    x = 0.5 * z1 + rng.normal(size=n)
    y = 2.0 + 1.5 * z1 - 0.7 * z2 + 0.3 * x + rng.normal(size=n)
    grp = np.where(np.arange(n) % 3 == 0, "a", "b")
    pdf = pd.DataFrame({"g": grp, "x": x, "y": y, "z1": z1, "z2": z2, "id": np.arange(n)})
    pdf.loc[5, "x"] = np.nan  # an incomplete row
    return spark.createDataFrame(pdf), pdf


def test_ols_matches_lstsq(frame):
    df, pdf = frame
    got = regression.ols(df, "y", ["z1", "z2"], ["g"]).toPandas()
    for g, part in pdf.groupby("g"):
        X = np.column_stack([np.ones(len(part)), part.z1, part.z2])
        b, *_ = np.linalg.lstsq(X, part.y, rcond=None)
        res = part.y - X @ b
        r2 = 1 - (res ** 2).sum() / ((part.y - part.y.mean()) ** 2).sum()
        rows = got[got.g == g].set_index("term")
        assert list(rows.loc[["intercept", "z1", "z2"]].coef) == pytest.approx(list(b))
        assert rows.r2.iloc[0] == pytest.approx(r2)
        assert rows.resid_sd.iloc[0] == pytest.approx(np.sqrt((res ** 2).sum() / (len(part) - 3)))


def test_collinear_regressors_give_minimum_norm(spark):
    pdf = pd.DataFrame({"g": 1, "x": np.arange(20.0), "y": 3 * np.arange(20.0) + 1})
    df = spark.createDataFrame(pdf).withColumn("x2", F.col("x"))
    got = regression.ols(df, "y", ["x", "x2"], ["g"]).toPandas().set_index("term")
    assert got.loc["x"].coef == pytest.approx(1.5) and got.loc["x2"].coef == pytest.approx(1.5)
    assert got.loc["intercept"].coef == pytest.approx(1.0)


def test_partial_corr_matches_residual_method(frame):
    df, pdf = frame
    got = regression.partial_corr(df, "x", "y", ["z1", "z2"], ["g"], min_n=30).toPandas().set_index("g")
    for g, part in pdf.dropna().groupby("g"):
        Z = np.column_stack([np.ones(len(part)), part.z1, part.z2])
        rx = part.x - Z @ np.linalg.lstsq(Z, part.x, rcond=None)[0]
        ry = part.y - Z @ np.linalg.lstsq(Z, part.y, rcond=None)[0]
        assert got.loc[g].n == len(part)
        assert got.loc[g].r == pytest.approx(np.corrcoef(rx, ry)[0, 1])


def test_partial_corr_needs_enough_rows(spark):
    pdf = pd.DataFrame({"g": 1, "x": np.arange(10.0), "y": np.arange(10.0) ** 2, "z": np.ones(10)})
    got = regression.partial_corr(spark.createDataFrame(pdf), "x", "y", ["z"], ["g"], min_n=30).first()
    assert got.r is None and got.p is None


def test_correlation_matrix_and_constant_column(spark, frame):
    df, pdf = frame
    got = regression.correlation_matrix(df.withColumn("c", F.lit(1.0)), ["y", "x", "c"]).toPandas()
    pair = got[(got.feature_a == "x") & (got.feature_b == "y")].iloc[0]
    comp = pdf.dropna()
    assert pair.r == pytest.approx(np.corrcoef(comp.x, comp.y)[0, 1]) and pair.n == len(comp)
    assert got[got.feature_a == "c"].r.isna().all()


def test_residualize_keeps_incomplete_rows(frame):
    df, pdf = frame
    coefs = regression.ols(df, "y", ["x"], ["g"])
    res = regression.residualize(df, coefs, "y", ["x"], ["g"])
    assert res.count() == len(pdf)
    assert res.where(F.col("id") == 5).first().residual is None


def test_bootstrap_interval_close_to_numpy(spark, frame):
    df, pdf = frame
    got = regression.bootstrap_corr(df, "x", "y", ["id"], replicates=1000, seed=5).first()
    comp = pdf.dropna()
    rng = np.random.default_rng(1)
    rs = []
    for _ in range(3000):
        i = rng.integers(0, len(comp), len(comp))
        rs.append(np.corrcoef(comp.x.to_numpy()[i], comp.y.to_numpy()[i])[0, 1])
    lo, hi = np.percentile(rs, [2.5, 97.5])
    assert got.r == pytest.approx(np.corrcoef(comp.x, comp.y)[0, 1])
    assert abs(got.lo - lo) < 0.03 and abs(got.hi - hi) < 0.03
    again = regression.bootstrap_corr(df.repartition(5), "x", "y", ["id"], replicates=1000, seed=5).first()
    assert again.lo == pytest.approx(got.lo) and again.hi == pytest.approx(got.hi)


def test_exact_quantiles_match_numpy(spark):
    vals = np.random.default_rng(2).normal(size=1001)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(7)
    got = prepare.exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert got == pytest.approx(list(np.percentile(vals, [25, 50, 75])))


def test_dense_index_is_sorted_and_gapless(spark):
    names = spark.createDataFrame([(n,) for n in ["delta", "alpha", "charlie", "alpha", "bravo"]], "name string")
    got = prepare.dense_index(names.repartition(3), ["name"], "idx").orderBy("idx").collect()
    assert [(r.name, r.idx) for r in got] == [("alpha", 0), ("bravo", 1), ("charlie", 2), ("delta", 3)]


def test_bootstrap_holds_the_weights_of_few_rows_at_a_time(spark, monkeypatch):
    mix = regression._splitmix

    def checked(x):
        assert x.size <= 512_000
        return mix(x)

    monkeypatch.setattr(regression, "_splitmix", checked)
    df = spark.range(5000).selectExpr("id", "rand(1) x", "rand(2) y").coalesce(1)
    assert regression.bootstrap_corr(df, "x", "y", ["id"]).first().n == 5000
