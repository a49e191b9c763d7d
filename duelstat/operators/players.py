"""Primary ball handlers read from play text, and their share of each game.

A team's primary passer (or rusher) in a season is the player named on most
of its dropbacks (or carries) over its first two games. From then on, each
game's share of the team's plays of that kind is compared with the primary's
share over those first games; two straight games below half of it flag a
break in continuity (injury, benching, transfer).

Names come from ``regexp_extract`` on the JVM. Counts are reduced to one row
per (game, team, player) before any window runs, and every window is
partitioned by (team, season), so a frame holds one season of one team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duelstat import config

# The player named at the start of the play text, per role: passers on
# dropbacks ("X pass complete/incomplete/intercepted", "X sacked by"),
# rushers on carries ("X run for", "X 12 Yd Run").
PASSER_PATTERN = r"^(.+?)\s+(?:pass\s+(?:complete|incomplete|intercepted)|sacked\s+by)"
RUSHER_PATTERN = r"^(.+?)\s+(?:run\s+for|\d+\s+yd\s+run)"

ROLES = {
    "passer": (config.PASS_TYPES, PASSER_PATTERN),
    "rusher": (config.RUSH_TYPES, RUSHER_PATTERN),
}


def role_plays(plays: DataFrame, roles=ROLES) -> DataFrame:
    """One row per dropback or carry with text: game, team, role and the
    named player (NULL when the text names none). White space is collapsed."""
    text = F.trim(F.regexp_replace(F.col("playText"), r"\s+", " "))
    parts = []
    for role, (types, pattern) in roles.items():
        name = F.regexp_extract(text, "(?i)" + pattern, 1)
        parts.append(plays.where(F.col("playType").isin(*types) & F.col("playText").isNotNull()).select(
            F.col("gameId").alias("game_id"), "season", "week", F.col("offense").alias("team"),
            F.lit(role).alias("role"), F.when(name != "", name).alias("player")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def continuity(plays: DataFrame, early_games: int = 2, drop_share: float = 0.5, roles=ROLES) -> DataFrame:
    """Per game, team and role: the primary player, their share of the team's
    plays of that role, the baseline share over the first ``early_games``
    games, whether the share fell below ``drop_share`` of the baseline, and
    whether that happened in two straight games (``continuity`` 0)."""
    rp = role_plays(plays, roles)
    per_player = rp.groupBy("game_id", "season", "week", "team", "role", "player").agg(
        F.count(F.lit(1)).alias("n"))
    per_game = per_player.groupBy("game_id", "season", "week", "team", "role").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("team", "season", "role").orderBy("week", "game_id")
    per_game = per_game.withColumn("game_number", F.row_number().over(order))
    early = per_player.join(per_game.where(F.col("game_number") <= early_games)
                            .select("game_id", "team", "role"), ["game_id", "team", "role"])
    early_tot = per_game.where(F.col("game_number") <= early_games).groupBy("team", "season", "role") \
        .agg(F.sum("total").alias("early_total"))
    cand = early.where(F.col("player").isNotNull()).groupBy("team", "season", "role", "player") \
        .agg(F.sum("n").alias("early_n"))
    # Most plays first; ties go to the alphabetically first name.
    pick = Window.partitionBy("team", "season", "role").orderBy(F.col("early_n").desc(), F.col("player"))
    primary = (cand.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1)
               .join(early_tot, ["team", "season", "role"])
               .select("team", "season", "role", F.col("player").alias("primary_player"),
                       (F.col("early_n") / F.col("early_total")).alias("baseline_share")))
    mine = per_player.join(primary.select("team", "season", "role", F.col("primary_player").alias("player")),
                           ["team", "season", "role", "player"]).select("game_id", "team", "role",
                                                                         F.col("n").alias("primary_n"))
    g = (per_game.join(primary, ["team", "season", "role"])
         .join(mine, ["game_id", "team", "role"], "left")
         .withColumn("primary_share", F.coalesce(F.col("primary_n"), F.lit(0)) / F.col("total")))
    below = (F.col("game_number") > early_games) & (F.col("primary_share") < drop_share * F.col("baseline_share"))
    g = g.withColumn("below_half", below)
    two = F.col("below_half") & F.coalesce(F.lag("below_half").over(order), F.lit(False))
    return g.select("game_id", "team", "season", "week", "role", "game_number", "primary_player",
                    F.col("total").alias("role_plays"), F.coalesce("primary_n", F.lit(0)).alias("primary_plays"),
                    "primary_share", "baseline_share", "below_half",
                    F.when(two, 0).otherwise(1).alias("continuity"))
