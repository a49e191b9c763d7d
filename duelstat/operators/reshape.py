"""Reshaping between game rows and team rows, and keyed enrichment joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat import config

TEAM_ROW_COLUMNS = ("game_id", "season", "week", "season_type", "game_date", "team", "conference",
                    "opponent", "opponent_conference", "points_for", "points_against", "is_home",
                    "neutral_site", "win", "pregame_elo", "opponent_pregame_elo")


def team_game_rows(completed: DataFrame) -> DataFrame:
    """Two mirrored rows per completed game, one per side.

    ``completed`` is the output of ``feeds.completed_games``; games without a
    valid kickoff date are dropped. One ``inline`` of a two-element array
    replaces a union of two scans.
    """
    g = completed.where(F.col("game_date").isNotNull())

    def side(team, conf, opp, opp_conf, pf, pa, home, elo, opp_elo):
        return F.struct(F.col(team).alias("team"), F.col(conf).alias("conference"),
                        F.col(opp).alias("opponent"), F.col(opp_conf).alias("opponent_conference"),
                        F.col(pf).alias("points_for"), F.col(pa).alias("points_against"),
                        F.lit(home).alias("is_home"), F.col(elo).alias("pregame_elo"),
                        F.col(opp_elo).alias("opponent_pregame_elo"))

    rows = g.select(
        F.col("id").alias("game_id"), "season", "week", F.col("seasonType").alias("season_type"),
        "game_date", F.col("neutralSite").alias("neutral_site"),
        F.inline(F.array(
            side("homeTeam", "homeConference", "awayTeam", "awayConference", "homePoints", "awayPoints",
                 True, "homePregameElo", "awayPregameElo"),
            side("awayTeam", "awayConference", "homeTeam", "homeConference", "awayPoints", "homePoints",
                 False, "awayPregameElo", "homePregameElo"))))
    rows = rows.withColumn("win", F.col("points_for") > F.col("points_against"))
    return rows.select(*TEAM_ROW_COLUMNS)


def matchup_deltas(team_rows: DataFrame, values: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per game with home, away and home-minus-away values.

    ``values`` holds (game_id, team, *cols). Games missing a side are left out.
    Grouping by game (no self-join) pivots the two sides in one aggregation.
    """
    j = team_rows.select("game_id", "team", "is_home").join(values, ["game_id", "team"])
    aggs = []
    for c in cols:
        aggs += [F.max(F.when(F.col("is_home"), F.col(c))).alias(f"home_{c}"),
                 F.max(F.when(~F.col("is_home"), F.col(c))).alias(f"away_{c}")]
    aggs += [F.count(F.when(F.col("is_home"), 1)).alias("_h"), F.count(F.when(~F.col("is_home"), 1)).alias("_a")]
    g = j.groupBy("game_id").agg(*aggs).where((F.col("_h") > 0) & (F.col("_a") > 0))
    return g.select("game_id", *[x for c in cols for x in (
        F.col(f"home_{c}"), F.col(f"away_{c}"), (F.col(f"home_{c}") - F.col(f"away_{c}")).alias(f"{c}_delta"))])


def join_prior_period(rows: DataFrame, dim: DataFrame, row_keys: Sequence[str], dim_keys: Sequence[str],
                      period_col: str, dim_period: str, value_cols: dict, lag: int = 1) -> DataFrame:
    """Attach a dimension's values from exactly ``lag`` periods earlier; a gap gives NULL."""
    d = dim.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(dim_keys)],
                   (F.col(dim_period) + F.lit(lag)).alias("_period"),
                   *[F.col(src).alias(dst) for src, dst in value_cols.items()])
    cond = [rows[rk] == d[f"_k{i}"] for i, rk in enumerate(row_keys)] + [rows[period_col] == d["_period"]]
    j = rows.join(d, cond, "left")
    return j.drop(*[f"_k{i}" for i in range(len(dim_keys))], "_period")


def team_season_spine(completed: DataFrame, fbs_teams: DataFrame) -> DataFrame:
    """Distinct top-division team-seasons from both sides of games, with the
    greatest non-NULL conference name seen that season."""
    sides = completed.select("season", F.inline(F.array(
        F.struct(F.col("homeTeam").alias("team"), F.col("homeConference").alias("conference")),
        F.struct(F.col("awayTeam").alias("team"), F.col("awayConference").alias("conference")))))
    fbs = fbs_teams.select(F.col("school").alias("team")).distinct()
    return (sides.join(fbs, "team", "left_semi")
            .groupBy("team", "season").agg(F.max("conference").alias("conference"))
            .where(F.col("conference").isNotNull())
            .select("team", "season", "conference"))


def assign_tier(df: DataFrame, team="team", conference="conference",
                upper=config.UPPER_TIER_CONFERENCES, upper_teams=(), lower_teams=()) -> DataFrame:
    """Upper tier (P4) from conference membership, with team overrides first."""
    t, c = F.col(team), F.col(conference)
    in_upper_teams = t.isin(*upper_teams) if upper_teams else F.lit(False)
    in_lower_teams = t.isin(*lower_teams) if lower_teams else F.lit(False)
    tier = (F.when(in_upper_teams, "P4")
            .when(F.coalesce(c.isin(*upper), F.lit(False)) & ~in_lower_teams, "P4")
            .otherwise("G5"))
    return df.withColumn("tier", tier)


def analysis_pool(completed: DataFrame, ratings: DataFrame, seasons=config.POOL_SEASONS,
                  weeks=config.POOL_WEEKS, excluded=config.POOL_EXCLUDED_CONFERENCES,
                  excluded_seasons=config.POOL_EXCLUDED_CONFERENCE_SEASONS) -> DataFrame:
    """Conference games whose two sides pass the season, week and conference
    exclusions, with spread, total and rating difference."""
    g = completed.where((F.col("seasonType") == "regular") & F.col("conferenceGame")
                        & F.col("week").between(*weeks) & F.col("season").isin(*seasons))

    def ok(conf):
        c = F.col(conf)
        bad_season = F.lit(False)
        for s, name in excluded_seasons:
            bad_season = bad_season | ((F.col("season") == s) & (c == name))
        return c.isNotNull() & ~c.isin(*excluded) & ~bad_season

    g = g.where(ok("homeConference") & ok("awayConference"))
    r = ratings.select(F.col("season").alias("_s"), F.col("team_name").alias("_t"), "sp_rating")
    h = r.select(F.col("_s").alias("hs"), F.col("_t").alias("ht"), F.col("sp_rating").alias("home_rating"))
    a = r.select(F.col("_s").alias("as_"), F.col("_t").alias("at"), F.col("sp_rating").alias("away_rating"))
    g = (g.join(h, (g["season"] == h["hs"]) & (g["homeTeam"] == h["ht"]), "left")
         .join(a, (g["season"] == a["as_"]) & (g["awayTeam"] == a["at"]), "left"))
    return g.select(F.col("id").alias("game_id"), "season", "week",
                    (F.col("homePoints") - F.col("awayPoints")).alias("spread"),
                    (F.col("homePoints") + F.col("awayPoints")).alias("total"),
                    (F.col("home_rating") - F.col("away_rating")).alias("rating_diff"),
                    F.col("homePregameElo"), F.col("awayPregameElo"), "homeTeam", "awayTeam")


def conference_games(team_rows: DataFrame, affiliates: Mapping[str, str] = config.CONFERENCE_AFFILIATES) -> DataFrame:
    """Team rows of games within a conference.

    An affiliate's games against its partner conference count for the affiliate, under
    the partner's name, but not for its opponents. Independents have no conference games.
    """
    partner = F.lit(None).cast("string")
    for team, conference in affiliates.items():
        partner = F.when(F.col("team") == team, conference).otherwise(partner)
    own = F.col("conference")
    counted = F.when(partner == F.col("opponent_conference"), partner).when(
        (own == F.col("opponent_conference")) & (own != config.INDEPENDENT_CONFERENCE), own)
    return team_rows.withColumn("conference", counted).where(F.col("conference").isNotNull())


def pivot_metric(rows: DataFrame, by: str, period: str, periods: Sequence[int], metric: Column, prefix: str) -> DataFrame:
    """One row per ``by`` with an aggregate ``metric`` in one column for each period."""
    wide = rows.where(F.col(period).isin(*periods)).groupBy(by).pivot(period, list(periods)).agg(metric)
    return wide.select(by, *[F.col(str(p)).alias(f"{prefix}_{p}") for p in periods])
