import numpy as np

from duelstat.operators import aggregates


def test_histograms_equal_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {"a": rng.integers(-30, 30, 500), "b": np.full(7, 4), "c": np.array([0, 20, 1, 2, 19, 10]), None: rng.integers(0, 5, 40)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("few", 1.0), ("few", 2.0)]
    found = aggregates.density_histogram(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", bins=20, min_rows=3).toPandas()
    found["g"] = found["g"].fillna("-")
    assert len(found) == 4 * 20
    for name, values in groups.items():
        own = found[found["g"] == (name or "-")].sort_values("bin")
        counts, edges = np.histogram(values, 20)
        density, _ = np.histogram(values, 20, density=True)
        if name != "a" and name is not None:  # NumPy rounds inner edges, so compare where they are exact
            assert own["n"].tolist() == counts.tolist() and np.allclose(own["density"], density)
        at = [min(int((v - values.min()) * 20 // max(np.ptp(values), 1)), 19) for v in values] if np.ptp(values) else [10] * len(values)
        assert own["n"].tolist() == np.bincount(at, minlength=20).tolist()
        assert np.allclose(own["low"], edges[:-1]) and np.allclose(own["high"], edges[1:])
        assert abs((own["density"] * (own["high"] - own["low"])).sum() - 1) < 1e-9
