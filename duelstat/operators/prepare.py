"""Feature preparation: scaling, imputation, activation, encoding and splits.

Fits return small statistics tables (one row per column or group) that can be
stored and applied to new data; rows always stay distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelstat.session import stage_table

def fit_moments(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> DataFrame:
    """Mean and SD (sample when ddof=1, population when 0) per column, one row each."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), sd(c).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("sd"))
        for c in cols])))


def apply_moments(df: DataFrame, moments: DataFrame, cols: Sequence[str], clip: float | None = None,
                  suffix: str = "_z") -> DataFrame:
    """Z-score with stored moments; SD 0 gives NULL; optional symmetric clip.

    The moments table has one row per column, so it is read on the driver and
    applied as literals.
    """
    stats = {r["column"]: (r["mean"], r["sd"]) for r in moments.collect()}
    out = df
    for c in cols:
        m, s = stats[c]
        if m is None or s is None or s == 0:
            z = F.lit(None).cast("double")
        else:
            z = (F.col(c) - F.lit(m)) / F.lit(s)
            if clip is not None:
                z = F.when(z.isNotNull(), F.least(F.greatest(z, F.lit(-clip)), F.lit(clip)))
        out = out.withColumn(f"{c}{suffix}", z)
    return out


def fit_sparse_scales(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample SD of the non-zero values per column, in the shape of ``fit_moments``; such columns aren't centred."""
    wide = df.agg(*[F.stddev_samp(F.when(F.col(c) != 0, F.col(c))).alias(c) for c in cols])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(0.0).alias("mean"), F.col(c).alias("sd")) for c in cols])))


def scope_mask(df: DataFrame, scopes: Mapping[str, Sequence[str]], by: str = "conference") -> DataFrame:
    """Set each column to 0 where it is missing or ``by`` is outside the column's scope."""
    inside = {c: F.coalesce(F.col(by).isin(*values), F.lit(False)) for c, values in scopes.items()}
    return df.withColumns({c: F.when(ok, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)) for c, ok in inside.items()})


def z_difference(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """z(a) - z(b) with sample moments fitted on ``df``."""
    mom = fit_moments(df, [a, b], ddof=1)
    z = apply_moments(df, mom, [a, b])
    return z.withColumn(out, F.col(f"{a}_z") - F.col(f"{b}_z")).drop(f"{a}_z", f"{b}_z")


def impute_median(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Replace NULLs with the group median (mean of the two middle values for
    even counts) and flag replaced cells."""
    med = df.groupBy(*by).agg(*[F.median(c).alias(f"_med_{c}") for c in cols])
    j = df.join(med, list(by), "left")
    for c in cols:
        j = (j.withColumn(f"{c}_imputed", F.col(c).isNull() & F.col(f"_med_{c}").isNotNull())
             .withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}"))))
    return j.drop(*[f"_med_{c}" for c in cols])


def activate_and_cap(df: DataFrame, elevation_min=2000.0, travel_min=1500.0, tz_min=2, cold_max=40.0,
                     rest_min=12, rest_cap=21.0, travel_cap=5000.0, elevation_cap=7000.0) -> DataFrame:
    """Environment inputs that are zero unless past a threshold, then capped.

    Expects venue_elevation_ft, travel_miles, tz_shift, wind_chill, dome and
    rest_days. ``capped`` counts values changed by a cap.
    """
    def zero_unless(cond, value):
        return F.when(F.coalesce(cond, F.lit(False)), value.cast("double")).otherwise(F.lit(0.0))

    elev = zero_unless(F.col("venue_elevation_ft") >= elevation_min, F.col("venue_elevation_ft"))
    travel = zero_unless(F.col("travel_miles") >= travel_min, F.col("travel_miles"))
    tz = zero_unless(F.abs(F.col("tz_shift")) >= tz_min, F.col("tz_shift"))
    cold = zero_unless((F.col("wind_chill") <= cold_max) & ~F.coalesce(F.col("dome"), F.lit(False)),
                       F.col("wind_chill"))
    rest = zero_unless(F.col("rest_days") >= rest_min, F.col("rest_days"))
    a = df.select("game_id", elev.alias("_elev"), travel.alias("_travel"), tz.alias("tz"),
                  cold.alias("cold"), rest.alias("_rest"))

    def cap(c, limit):
        return F.least(F.greatest(F.col(c), F.lit(-limit)), F.lit(limit))

    def changed(c, limit):
        return F.when(F.abs(F.col(c)) > limit, 1).otherwise(0)

    return a.select(
        "game_id", cap("_elev", elevation_cap).alias("elevation"), cap("_travel", travel_cap).alias("travel"),
        "tz", "cold", cap("_rest", rest_cap).alias("rest"),
        (changed("_elev", elevation_cap) + changed("_travel", travel_cap) + changed("_rest", rest_cap))
        .cast("int").alias("capped"))


def _global_positions(sorted_df: DataFrame) -> DataFrame:
    """0-based position of every row of a globally sorted DataFrame.

    After a sort, ``monotonically_increasing_id`` carries the partition index
    in its upper bits and the row's place within the partition in the lower
    33 bits. Per-partition counts (one row per partition) give each partition
    its offset. The numbered rows are written once and read for both steps:
    sorting twice could divide them differently.
    """
    d = stage_table(sorted_df.withColumn("_mid", F.monotonically_increasing_id()), "sorted")
    d = d.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_rn", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = d.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (d.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn("_pos", F.col("_off") + F.col("_rn")).drop("_mid", "_pid", "_rn", "_off"))


def dense_index(keys: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the distinct rows of ``keys`` from 0 in ``order`` without a
    single-partition window: a global sort, then partition offsets."""
    d = _global_positions(keys.distinct().orderBy(*order))
    return d.select(*order, F.col("_pos").cast("int").alias(name))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> list:
    """Quantiles with linear interpolation between order statistics.

    The column is sorted across the cluster and only the (at most two per
    quantile) order statistics needed are brought to the driver, so memory
    does not grow with the number of distinct values. Returns None entries
    when there are no values.
    """
    x = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n = x.count()
    if n == 0:
        return [None for _ in qs]
    wanted = set()
    for q in qs:
        h = q * (n - 1)
        wanted.update({int(h // 1), min(int(h // 1) + 1, n - 1)})
    pos = _global_positions(x.orderBy("_v"))
    got = {r["_pos"]: r["_v"] for r in pos.where(F.col("_pos").isin(*sorted(wanted))).collect()}
    out = []
    for q in qs:
        h = q * (n - 1)
        lo = int(h // 1)
        hi = min(lo + 1, n - 1)
        out.append(got[lo] + (h - lo) * (got[hi] - got[lo]))
    return out


def encode_teams(team_rows: DataFrame) -> DataFrame:
    """Dense 0-based ids for teams and team-seasons, shared by team and opponent.

    Names sort by code point (binary string order), team-seasons by (name, season).
    """
    names = team_rows.select(F.col("team").alias("name")).union(team_rows.select(F.col("opponent").alias("name")))
    name_idx = dense_index(names, ["name"], "idx")
    ts = (team_rows.select(F.col("team").alias("name"), "season")
          .union(team_rows.select(F.col("opponent").alias("name"), "season")))
    ts_idx = dense_index(ts, ["name", "season"], "sidx")
    t = name_idx.select(F.col("name").alias("team"), F.col("idx").alias("team_idx"))
    o = name_idx.select(F.col("name").alias("opponent"), F.col("idx").alias("opponent_idx"))
    tsi = ts_idx.select(F.col("name").alias("team"), "season", F.col("sidx").alias("team_season_idx"))
    osi = ts_idx.select(F.col("name").alias("opponent"), "season", F.col("sidx").alias("opponent_season_idx"))
    return (team_rows.select("game_id", "team", "opponent", "season")
            .join(t, "team").join(o, "opponent").join(tsi, ["team", "season"]).join(osi, ["opponent", "season"])
            .select("game_id", "team", "team_idx", "opponent_idx", "team_season_idx", "opponent_season_idx"))


def stratified_split(df: DataFrame, key: str, stratum: str, fraction: float = 0.2, seed: int = 42,
                     buckets: int = 1 << 16) -> DataFrame:
    """Exactly round(fraction * n) rows per stratum go to test, chosen by a
    seeded hash of the key, so reruns agree.

    Rows are ranked by hash without a window over a whole stratum: hashes are
    counted per (stratum, bucket), a cumulative count over the buckets finds
    the bucket holding the cut, and only that bucket's rows are ranked.
    """
    h = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    shift = 63 - (buckets.bit_length() - 1)
    r = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", shift))
    n = r.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    k = n.select(stratum, F.round(F.col("_n") * F.lit(fraction)).cast("long").alias("_k"))
    bc = r.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wb = Window.partitionBy(stratum).orderBy("_b")
    bc = bc.withColumn("_before", F.coalesce(F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0)))
    bc = bc.join(k, stratum)
    r = r.join(bc.select(stratum, "_b", "_before", "_c", "_k"), [stratum, "_b"])
    whole_test = F.col("_before") + F.col("_c") <= F.col("_k")
    boundary = (F.col("_before") < F.col("_k")) & ~whole_test
    inner = F.row_number().over(Window.partitionBy(stratum, "_b").orderBy("_h", key))
    b = r.where(boundary).withColumn("_test", inner <= F.col("_k") - F.col("_before"))
    rest = r.where(~boundary).withColumn("_test", whole_test)
    out = rest.unionByName(b)
    return out.select(key, stratum, F.when(F.col("_test"), "test").otherwise("train").alias("split"))


def split_by_time(df: DataFrame, period: Column, fraction: float = 0.2) -> DataFrame:
    """Adds ``split``: 'test' for the latest periods, 'train' for all before them.

    Whole periods are tested, as few as hold at least ``fraction`` of the rows, so
    nothing is learned from a game that was played later than one it is judged on.
    Rows without a period train. Only one count per period is put in order.
    """
    df = df.withColumn("_period", period)
    counts = df.where(F.col("_period").isNotNull()).groupBy("_period").count()
    later = F.coalesce(F.sum("count").over(Window.orderBy(F.desc("_period")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("count").over(Window.partitionBy())
    tested = counts.select("_period", (later < fraction * total).alias("_tested")).where("_tested")
    return df.join(tested, "_period", "left").withColumn(
        "split", F.when(F.col("_tested"), "test").otherwise("train")).drop("_period", "_tested")
