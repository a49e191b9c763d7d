"""Point-in-time features over a team's earlier games in the same season.

Every window is partitioned by (team, season), so a game never sees another
season and never sees itself or a later game. Features defined over strictly
earlier weeks are computed on one row per (team, season, week) first: the
frame then holds at most one row per calendar week whatever the data volume,
and the weekly rows are joined back to the games.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelstat.functions.columns import round_half_away

TEAM_SEASON = ("team", "season")


def trailing_form(rows: DataFrame, n: int = 3) -> DataFrame:
    """Means over up to ``n`` preceding games (by date, then id) and rest days.

    ``rows`` are team-game rows with off_epa and def_epa attached.
    """
    w = Window.partitionBy(*TEAM_SEASON).orderBy("game_date", "game_id")
    prev = w.rowsBetween(-n, -1)
    rest = F.datediff("game_date", F.lag("game_date").over(w))
    out = rows.select(
        "game_id", "team", "season",
        round_half_away(F.avg("off_epa").over(prev), 4).alias("last3_off_epa"),
        round_half_away(F.avg("def_epa").over(prev), 4).alias("last3_def_epa"),
        round_half_away(F.avg(F.col("win").cast("int")).over(prev), 3).alias("last3_win_pct"),
        round_half_away(F.avg("points_for").over(prev), 2).alias("last3_points_for"),
        round_half_away(F.avg("points_against").over(prev), 2).alias("last3_points_against"),
        rest.alias("rest_days"),
    )
    r = F.col("rest_days")
    return (out.withColumn("normal_rest", F.when(r.isNotNull(), r.between(5, 9)))
            .withColumn("bye", F.when(r.isNotNull(), r >= 12)))


def mean_to_date(rows: DataFrame, cols: dict, count_name: str = "prior_games",
                 keys: Sequence[str] = ("game_id", "team")) -> DataFrame:
    """Means over strictly earlier weeks of the same team-season.

    ``cols`` maps output name to an expression over ``rows``. Same-week games
    never see each other. Returns ``keys`` plus the count and the means.
    """
    base = rows.select(*dict.fromkeys([*keys, "team", "season", "week"]),
                       *[e.alias(f"_v_{name}") for name, e in cols.items()])
    weekly = base.groupBy("team", "season", "week").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in cols],
        *[F.count(f"_v_{name}").alias(f"_c_{name}") for name in cols])
    w = Window.partitionBy(*TEAM_SEASON).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    cum = weekly.select(
        "team", "season", "week",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long").alias(count_name),
        *[(F.sum(f"_s_{name}").over(w) / F.sum(f"_c_{name}").over(w)).alias(name) for name in cols])
    return base.select(*dict.fromkeys([*keys, "team", "season", "week"])) \
        .join(cum, ["team", "season", "week"]) \
        .select(*keys, "season", "week", count_name, *cols.keys())


def decayed_mean(rows: DataFrame, value: str, decays: dict) -> DataFrame:
    """Decay-weighted mean of ``value`` over earlier weeks, newest game first.

    The newest earlier game has age 0. Ties in week are ordered by game date
    then id, newest first. Each week contributes a partial sum of weights and
    weighted values; a week's weights are shifted by the number of games
    played after it, so only per-week rows (bounded by the calendar) are
    combined.
    """
    wk = Window.partitionBy("team", "season", "week").orderBy(F.col("game_date").desc(), F.col("game_id").desc())
    r = rows.withColumn("_age_in_week", F.row_number().over(wk) - 1)
    aggs = [F.count(F.lit(1)).alias("c")]
    for name, d in decays.items():
        aggs += [F.sum(F.pow(F.lit(d), F.col("_age_in_week")) * F.col(value)).alias(f"a_{name}"),
                 F.sum(F.when(F.col(value).isNotNull(), F.pow(F.lit(d), F.col("_age_in_week")))).alias(f"b_{name}")]
    weekly = r.groupBy("team", "season", "week").agg(*aggs)
    cum_w = Window.partitionBy(*TEAM_SEASON).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weekly = weekly.withColumn("cum", F.coalesce(F.sum("c").over(cum_w), F.lit(0)))
    weekly = weekly.withColumn("hist", F.collect_list(F.struct("cum", "c", *[f"a_{n}" for n in decays],
                                                               *[f"b_{n}" for n in decays])).over(cum_w))
    outs = []
    for name, d in decays.items():
        # Age of a week's newest game = games after it and before this week.
        def shift(e):
            return F.pow(F.lit(d), F.col("cum") - e["cum"] - e["c"])
        num = F.aggregate("hist", F.lit(0.0), lambda acc, e: acc + F.coalesce(shift(e) * e[f"a_{name}"], F.lit(0.0)))
        den = F.aggregate("hist", F.lit(0.0), lambda acc, e: acc + F.coalesce(shift(e) * e[f"b_{name}"], F.lit(0.0)))
        outs.append(F.when(den > 0, num / den).alias(name))
    weekly = weekly.select("team", "season", "week", *outs)
    return rows.select("game_id", "team", "season", "week").join(weekly, ["team", "season", "week"]) \
        .select("game_id", "team", *decays.keys())


def earlier_mean_impute(rows: DataFrame, col: str, order: Sequence[str] = ("game_date", "game_id"),
                        later_games: bool = True) -> DataFrame:
    """Fill a NULL from the team's earlier-game mean, then the team-season
    mean, then the global mean; flags filled values. Without ``later_games``
    only earlier games fill, as a forecast needs."""
    w = Window.partitionBy(*TEAM_SEASON).orderBy(*order)
    earlier = F.avg(col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    fill = earlier
    if later_games:
        season_mean = F.avg(col).over(Window.partitionBy(*TEAM_SEASON))
        # One scalar reaches the driver; the rows stay distributed.
        g = rows.agg(F.avg(col).alias("g")).first()["g"]
        fill = F.coalesce(earlier, season_mean, F.lit(g).cast("double"))
    return rows.select(
        "game_id", "team",
        F.coalesce(F.col(col), fill).alias(col),
        (F.col(col).isNull() & fill.isNotNull()).alias("imputed"))


def means_before(rows: DataFrame, asked: DataFrame, cols: Sequence[str], count_name: str = "prior_games") -> DataFrame:
    """Means of ``cols`` over the rows before each asked (team, season, week).

    Unlike ``mean_to_date`` it also answers for weeks in which the team has no row, such
    as those still to come. Rows are summed by week first, so no window holds more than a calendar.
    """
    keys = [*TEAM_SEASON, "week"]
    sums = [f"_s_{c}" for c in cols] + [f"_c_{c}" for c in cols] + ["_n"]
    weekly = rows.groupBy(*keys).agg(
        *[F.sum(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols],
        *[F.count(c).alias(f"_c_{c}") for c in cols],
        F.count(F.lit(1)).alias("_n"))
    both = weekly.unionByName(asked.select(*keys, F.lit(True).alias("_asked")), allowMissingColumns=True)
    both = both.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in sums], F.max("_asked").alias("_asked"))
    w = Window.partitionBy(*TEAM_SEASON).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    return both.select(
        *keys, "_asked", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(count_name),
        *[(F.sum(f"_s_{c}").over(w) / F.nullif(F.sum(f"_c_{c}").over(w), F.lit(0))).alias(c) for c in cols],
    ).where("_asked").drop("_asked")


def position_in_season(rows: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each team-season from 1 by ``order``, NULL first.

    Rows are counted by all but the last order column first. Only rows alike in these
    are sorted together, so a team that plays very often is spread over many tasks.
    """
    coarse = [*TEAM_SEASON, *order[:-1]]
    before = Window.partitionBy(*TEAM_SEASON).orderBy(*order[:-1]).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*coarse).agg(F.count(F.lit(1)).alias("_n"))
    # a NULL within a struct equals another, so no row is lost in the join
    counts = counts.select(F.struct(*coarse).alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*coarse).orderBy(order[-1]))
    return rows.withColumn(out, within).withColumn("_at", F.struct(*coarse)).join(counts, "_at") \
        .withColumn(out, (F.col(out) + F.col("_before")).cast("int")).drop("_before", "_at")


def form_before(played: DataFrame, asked: DataFrame, cols: Sequence[str], n: int = 3, places: int = 4) -> DataFrame:
    """Means of ``cols`` over the last ``n`` games played before each asked one, which need not be played itself.

    Both tables hold game_id, team, season and game_date; for a played game this is its trailing form. Returns game_id, team and ``cols``.
    """
    by_date = Window.partitionBy(*TEAM_SEASON).orderBy("game_date", "game_id", "_asked")
    last = by_date.rowsBetween(1 - n, 0)
    keys = ["game_id", *TEAM_SEASON, "game_date"]
    means = F.struct(*[round_half_away(F.avg(c).over(last), places).alias(c) for c in cols])
    form = played.withColumn("_asked", F.lit(1)).select(*keys, "_asked", means.alias("_form"))
    both = form.unionByName(asked.select(*keys, F.lit(0).alias("_asked")), allowMissingColumns=True)
    known = F.last("_form", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    return both.withColumn("_form", known).where("_asked = 0").select("game_id", "team", "_form.*")
