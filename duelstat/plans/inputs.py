"""Shared derived inputs for the jobs, built lazily from one source folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duelstat.operators import plays as play_ops
from duelstat.operators import reshape
from duelstat.session import use_utc
from duelstat.sources import feeds


class Inputs:
    """Lazily built DataFrames over the source tables in ``root``.

    Nothing here runs a job: each property is a logical plan that Catalyst
    combines with whatever the caller does next.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return feeds.read_source(self.spark, self.root, name)

    @cached_property
    def games(self) -> DataFrame:
        return self.table("games")

    @cached_property
    def first_games(self) -> DataFrame:
        return feeds.first_games(self.games)

    @cached_property
    def completed(self) -> DataFrame:
        """First deliveries with both scores (kickoff text may be invalid)."""
        return feeds.completed_games(self.games)

    @cached_property
    def team_rows(self) -> DataFrame:
        return reshape.team_game_rows(self.completed)

    @cached_property
    def team_rows_regular(self) -> DataFrame:
        return self.team_rows.where(F.col("season_type") == "regular")

    def plays(self, cols, regular_only: bool = True) -> DataFrame:
        return feeds.first_plays(self.table("plays"), cols, regular_only)

    @cached_property
    def game_efficiency(self) -> DataFrame:
        p = self.plays(["offense", "defense", "ppa", "period", "offenseScore", "defenseScore"])
        return play_ops.game_efficiency(p)

    @cached_property
    def game_script(self) -> DataFrame:
        p = self.plays(["season", "offense", "offenseScore", "defenseScore"])
        return play_ops.game_script(p)

    @cached_property
    def style_metrics(self) -> DataFrame:
        p = self.plays(["season", "offense", "defense", "ppa", *play_ops.PLAY_FLAG_INPUTS])
        return play_ops.style_metrics(p)

    @cached_property
    def sp_ratings(self) -> DataFrame:
        return feeds.stage_sp_ratings(self.table("sp_ratings"))

    @cached_property
    def fbs_teams(self) -> DataFrame:
        return feeds.stage_fbs_teams(self.table("teams"))

    @cached_property
    def advanced(self) -> DataFrame:
        return feeds.flatten_advanced_stats(self.table("advanced_stats"))

    @cached_property
    def team_stats_wide(self) -> DataFrame:
        return feeds.pivot_team_stats(self.table("team_stats"))

    @cached_property
    def recruiting(self) -> DataFrame:
        return feeds.stage_recruiting(self.table("recruiting"))

    @cached_property
    def rows_with_efficiency(self) -> DataFrame:
        """Regular-season team rows joined (inner) to their game efficiency."""
        return self.team_rows_regular.join(self.game_efficiency, ["game_id", "team"])
