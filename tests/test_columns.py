import math

import pytest
from pyspark.sql import functions as F

from duelstat.functions.columns import (bucketize, haversine_miles, heat_index, log_gamma, map_values,
                                        normal_cdf, parse_instant, safe_ratio, wind_chill)


def test_log_gamma_matches_math(spark):
    xs = [0.001, 0.2, 0.5, 1.0, 1.5, 3.0, 10.5, 123.0, 5e5]
    rows = spark.createDataFrame([(x,) for x in xs], "x double").select("x", log_gamma("x").alias("g")).collect()
    for r in rows:
        assert r.g == pytest.approx(math.lgamma(r.x), rel=1e-13, abs=1e-13)
    assert spark.range(1).select(log_gamma(F.lit(-1.0)).alias("g")).first().g is None


def test_normal_cdf_matches_erf(spark):
    zs = [-8.0, -3.0, -1.0, -0.1, 0.0, 0.7, 2.5, 7.0]
    rows = spark.createDataFrame([(z,) for z in zs], "z double").select("z", normal_cdf("z").alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(0.5 * math.erfc(-r.z / math.sqrt(2)), abs=1e-12)


def test_bucketize_edges_and_null(spark):
    rules = ((">", 21, "dominant"), (">", 10, "comfortable"), (">=", -9, "competitive"), (">=", -21, "deficit"))
    df = spark.createDataFrame([(22.0,), (21.0,), (10.0,), (-9.0,), (-9.5,), (-22.0,), (None,)], "m double")
    got = [r.l for r in df.select(bucketize("m", rules, "large_deficit").alias("l")).collect()]
    assert got == ["dominant", "comfortable", "competitive", "competitive", "deficit", "large_deficit", None]


def test_safe_ratio_and_map(spark):
    df = spark.createDataFrame([(3, 4), (1, 0), (None, 2)], "a int, b int")
    got = [r.r for r in df.select(safe_ratio("a", "b", 100.0, 1).alias("r")).collect()]
    assert got == [75.0, None, None]
    m = spark.createDataFrame([("x",), ("z",)], "k string").select(map_values("k", {"x": 1}, "int").alias("v"))
    assert [r.v for r in m.collect()] == [1, None]


def test_haversine_known_distance(spark):
    # One degree of longitude on the equator of a 6,378,168 m sphere.
    d = spark.range(1).select(haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first().d
    assert d == pytest.approx(round(6378168 * math.pi / 180 / 1609.344, 1))
    n = spark.range(1).select(haversine_miles(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(1.0))
                              .alias("d")).first().d
    assert n is None


def test_wind_chill_and_heat_index(spark):
    df = spark.createDataFrame([(30.0, 10.0, 50.0), (60.0, 10.0, 50.0), (90.0, 0.0, 60.0)], "t double, v double, h double")
    rows = df.select(wind_chill("t", "v").alias("wc"), heat_index("t", "h").alias("hi")).collect()
    assert rows[0].wc == pytest.approx(35.74 + 0.6215 * 30 - 35.75 * 10 ** 0.16 + 0.4275 * 30 * 10 ** 0.16)
    assert rows[1].wc == 60.0
    assert rows[0].hi == 30.0
    t, h = 90.0, 60.0
    poly = (-42.379 + 2.04901523 * t + 10.14333127 * h - 0.22475541 * t * h - 0.00683783 * t * t
            - 0.05481717 * h * h + 0.00122874 * t * t * h + 0.00085282 * t * h * h - 0.00000199 * t * t * h * h)
    assert rows[2].hi == pytest.approx(poly)


def test_parse_instant_rejects_bad_text(spark):
    df = spark.createDataFrame([("2024-09-01T19:30:00.000Z",), ("TBD",), ("",), ("2024-13-45T00:00:00.000Z",), (None,)],
                               "s string")
    got = [r.t for r in df.select(parse_instant("s").alias("t")).collect()]
    assert got[0] is not None and got[0].hour == 19
    assert got[1:] == [None, None, None, None]
