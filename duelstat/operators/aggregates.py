"""Grouped aggregates over team rows, games and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelstat import config
from duelstat.functions.columns import round_half_away


def season_record(team_rows: DataFrame) -> DataFrame:
    """Record, mean points (2 dp), site counts and win rate (3 dp) per team-season."""
    neutral = F.coalesce(F.col("neutral_site"), F.lit(False))
    g = team_rows.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("win"), 1)).alias("wins"),
        F.avg("points_for").alias("_pf"), F.avg("points_against").alias("_pa"),
        F.count(F.when(F.col("is_home") & ~neutral, 1)).alias("home_games"),
        F.count(F.when(~F.col("is_home") & ~neutral, 1)).alias("away_games"),
        F.count(F.when(neutral, 1)).alias("neutral_games"))
    return g.select(
        "team", "season", "games", "wins", (F.col("games") - F.col("wins")).alias("losses"),
        round_half_away("_pf", 2).alias("avg_points_for"), round_half_away("_pa", 2).alias("avg_points_against"),
        "home_games", "away_games", "neutral_games",
        round_half_away(F.col("wins") / F.col("games"), 3).alias("win_rate"))


def close_game_counts(team_rows: DataFrame, close_played: DataFrame, within: int = 14) -> DataFrame:
    """Games decided by ``within`` points or fewer, and games mostly played within it."""
    j = team_rows.select("game_id", "team", "season", "points_for", "points_against") \
        .join(close_played, ["game_id", "team"], "left")
    return j.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.abs(F.col("points_for") - F.col("points_against")) <= within, 1)).alias("close_finishes"),
        F.count(F.when(F.col("close_played"), 1)).alias("close_played"))


def recruiting_three_year(rec: DataFrame, years: int = 3) -> DataFrame:
    """Mean non-NULL recruiting points over the year and the two before (2 dp)."""
    w = Window.partitionBy("team").orderBy("year").rangeBetween(-(years - 1), 0)
    return rec.select(
        "team", "year",
        round_half_away(F.avg("points").over(w), 2).alias("recruiting_3yr"),
        F.count("points").over(w).alias("classes"))


def home_venue(first_games: DataFrame) -> DataFrame:
    """Most used non-neutral home venue per team and season; ties to the lowest id."""
    g = first_games.where(~F.col("neutralSite") & F.col("venueId").isNotNull())
    counts = g.groupBy(F.col("homeTeam").alias("team"), "season", "venueId").count()
    return (counts.groupBy("team", "season").agg(
        F.min_by("venueId", F.struct((-F.col("count")).alias("n"), F.col("venueId"))).alias("home_venue_id"),
        F.sum("count").alias("home_games")))


def label_shares(df: DataFrame, by: Sequence[str], label: str, labels: Sequence[str], dp: int = 3) -> DataFrame:
    """Share of each label among labelled rows per group, zero when absent."""
    lab = df.where(F.col(label).isNotNull())
    aggs = [F.count(F.lit(1)).alias("games")]
    for name in labels:
        aggs.append(round_half_away(F.avg(F.when(F.col(label) == name, 1.0).otherwise(0.0)), dp)
                    .alias(f"{name}_share"))
    return lab.groupBy(*by).agg(*aggs)


def modal_label(df: DataFrame, by: Sequence[str], label: str, item: str) -> DataFrame:
    """Most frequent label per group (alphabetically first on ties), its share
    and the number of distinct items."""
    counts = df.where(F.col(label).isNotNull()).groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    modal = counts.groupBy(*by).agg(
        F.min_by(F.col(label), F.struct((-F.col("n")).alias("neg"), F.col(label).alias("l"))).alias(f"modal_{label}"),
        F.max("n").alias("_top"))
    items = df.groupBy(*by).agg(F.countDistinct(item).alias("games"))
    return (modal.join(items, list(by))
            .select(*by, f"modal_{label}", (F.col("_top") / F.col("games")).alias(f"modal_share"), "games"))


def frequencies(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Value counts and their share within each group."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    totals = df.where(F.col(col).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("_t"))
    return counts.join(totals, list(by)).select(*by, col, "n", (F.col("n") / F.col("_t")).alias("share"))


def density_histogram(df: DataFrame, by: Sequence[str], value: str, bins: int = 20, min_rows: int = 1) -> DataFrame:
    """Counts and densities in bins of equal width from each group's smallest to its largest value.

    A value on an inner edge belongs to the bin above it, exactly so for whole numbers, and the largest value to the
    last bin. If all values are equal, the range reaches half a unit to either side. Every bin has a row,
    numbered from 1. NULL values don't count, and groups of fewer than ``min_rows`` values are left out.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*by).alias("_by"), F.col(value).cast("double").alias("_x"))
    ends = rows.groupBy("_by").agg(F.min("_x").alias("_a"), F.max("_x").alias("_b"), F.count(F.lit(1)).alias("_all")).where(F.col("_all") >= min_rows)
    flat = F.when(F.col("_a") == F.col("_b"), 0.5).otherwise(0.0)
    ends = ends.select("_by", "_all", (F.col("_a") - flat).alias("_a"), (F.col("_b") + flat).alias("_b"))
    span = F.col("_b") - F.col("_a")
    # values are counted before the join, so a large group costs no more than its distinct values
    counts = rows.groupBy("_by", "_x").agg(F.count(F.lit(1)).alias("_n")).join(ends, "_by")
    counts = counts.withColumn("bin", F.least(F.floor((F.col("_x") - F.col("_a")) * bins / span) + 1, F.lit(bins)).cast("int"))
    counts = counts.groupBy("_by", "bin").agg(F.sum("_n").alias("n"))
    grid = ends.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    n, edge = F.coalesce("n", F.lit(0)), lambda i: F.col("_a") + span * i / bins
    return grid.join(counts, ["_by", "bin"], "left").select(
        "_by.*", "bin", edge(F.col("bin") - 1).alias("low"), edge(F.col("bin")).alias("high"), n.alias("n"),
        (n * bins / (F.col("_all") * span)).alias("density"))


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts by (a, b) with totals (NULL key = all), and shares within each a.

    ``cube`` computes every margin in one aggregation; ``grouping`` tells a
    total row from a NULL key.
    """
    c = df.cube(a, b).agg(F.count(F.lit(1)).alias("n"), F.grouping(a).alias("_ga"), F.grouping(b).alias("_gb"))
    row_tot = c.where(F.col("_gb") == 1).select(F.col(a).alias("_a"), F.col("_ga").alias("_ga2"),
                                                F.col("n").alias("_rt"))
    j = c.join(row_tot, (c["_ga"] == row_tot["_ga2"]) & c[a].eqNullSafe(row_tot["_a"]))
    return j.select(a, b, "n", (F.col("n") / F.col("_rt")).alias("row_share"), "_ga", "_gb")


def top_k_per_group(df: DataFrame, by: Sequence[str], order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """Best ``k`` rows per group by ``order`` (a unique tie-breaker must be included)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def outcome_profile(completed: DataFrame, min_games: int = 10, blowout: int = 21) -> DataFrame:
    """Per conference, the unweighted mean over seasons of total mean, SD and
    skew, blowout rate and mean absolute margin (seasons with >= min_games)."""
    g = completed.where(F.col("conferenceGame")).select(
        F.col("homeConference").alias("conference"), "season",
        (F.col("homePoints") + F.col("awayPoints")).cast("double").alias("total"),
        F.abs(F.col("homePoints") - F.col("awayPoints")).cast("double").alias("margin"))
    per = g.groupBy("conference", "season").agg(
        F.count(F.lit(1)).alias("n"), F.avg("total").alias("total_mean"),
        F.stddev_samp("total").alias("total_sd"), F.skewness("total").alias("total_skew"),
        F.avg((F.col("margin") >= blowout).cast("double")).alias("blowout_rate"),
        F.avg("margin").alias("abs_margin"))
    per = per.where(F.col("n") >= min_games)
    return per.groupBy("conference").agg(
        F.count(F.lit(1)).alias("seasons"),
        *[F.avg(c).alias(c) for c in ("total_mean", "total_sd", "total_skew", "blowout_rate", "abs_margin")])


SCRIPT_LABELS = config.SCRIPT_LABELS
