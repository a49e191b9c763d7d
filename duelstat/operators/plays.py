"""Play-level flags and the per-game and per-season aggregates built on them.

Inputs are first-delivery plays from ``sources.feeds.first_plays``, which are
hash-partitioned by game. Per-game aggregates group by (game, team) and so run
without another shuffle; per-season aggregates use partial aggregation, so a
team that appears in a large share of plays is combined map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat import config
from duelstat.functions.columns import bucketize, map_values

PLAY_FLAG_INPUTS = ("season", "week", "offense", "defense", "playType", "down", "distance",
                    "yardsGained", "yardsToGoal", "ppa", "period", "offenseScore", "defenseScore")


def classify_columns(rush_types=config.RUSH_TYPES, pass_types=config.PASS_TYPES,
                     standard_second=8, standard_late=5) -> dict:
    """Flag expressions over raw play columns (rush, pass, downs, success...)."""
    pt, down, dist, yg = F.col("playType"), F.col("down"), F.col("distance"), F.col("yardsGained")
    is_rush = pt.isin(*rush_types)
    is_pass = pt.isin(*pass_types)
    standard = (F.when(down == 1, True)
                .when(down == 2, dist <= standard_second)
                .when(down.isin(3, 4), dist <= standard_late)
                .otherwise(False))
    passing = F.when(down.isin(2, 3, 4), ~standard).otherwise(False)
    success = (F.when(yg.isNull(), None)
               .when(down == 1, yg >= F.lit(0.5) * dist)
               .when(down == 2, yg >= F.lit(0.7) * dist)
               .when(down.isin(3, 4), yg >= dist)
               .otherwise(False))
    explosive = F.when(yg.isNull(), None).otherwise((is_rush & (yg >= 10)) | (is_pass & (yg >= 20)))
    stuffed = F.when(yg.isNull(), None).otherwise(is_rush & (yg <= 0))
    line_yards = F.when(is_rush, F.when(yg.isNotNull(), F.least(F.greatest(yg, F.lit(0)), F.lit(4))))
    return {
        "is_rush": is_rush, "is_pass": is_pass, "is_sack": pt == config.SACK_TYPE,
        "standard_down": standard, "passing_down": passing, "success": success,
        "explosive": explosive, "stuffed": stuffed,
        "opportunity": F.col("yardsToGoal") <= 40, "line_yards": line_yards.cast("int"),
    }


def classify_plays(plays: DataFrame) -> DataFrame:
    """One row per play with its style flags."""
    flags = classify_columns()
    return plays.select(
        F.col("id").alias("play_id"), F.col("gameId").alias("game_id"), "offense", "defense",
        *[flags[k].alias(k) for k in ("is_rush", "is_pass", "is_sack", "standard_down", "passing_down",
                                      "success", "explosive", "stuffed", "opportunity", "line_yards")])


def competitive(period="period", off="offenseScore", dfn="defenseScore"):
    """Periods 1-4, less blowouts: margin > 38 from period 3 and > 28 in period 4."""
    p = F.col(period)
    margin = F.abs(F.col(off) - F.col(dfn))
    blowout = ((p >= 3) & (margin > 38)) | ((p == 4) & (margin > 28))
    return p.between(1, 4) & ~F.coalesce(blowout, F.lit(False))


def _sides(df: DataFrame, extra: list) -> DataFrame:
    """Each play twice: once for its offense and once for its defense."""
    return df.select(
        "*", F.inline(F.array(
            F.struct(F.col("offense").alias("team"), F.lit("off").alias("side")),
            F.struct(F.col("defense").alias("team"), F.lit("def").alias("side")))))


def game_efficiency(plays: DataFrame) -> DataFrame:
    """Mean EPA and non-NULL counts per game and team, on offense and defense,
    over all plays and over competitive plays."""
    p = plays.withColumn("_close", competitive())
    s = _sides(p, [])
    off, dfn = F.col("side") == "off", F.col("side") == "def"
    close = F.col("_close")
    ppa = F.col("ppa")
    return (s.groupBy(F.col("gameId").alias("game_id"), "team").agg(
        F.avg(F.when(off, ppa)).alias("off_epa"),
        F.count(F.when(off, ppa)).alias("off_plays"),
        F.avg(F.when(dfn, ppa)).alias("def_epa"),
        F.count(F.when(dfn, ppa)).alias("def_plays"),
        F.avg(F.when(off & close, ppa)).alias("close_off_epa"),
        F.count(F.when(off & close, ppa)).alias("close_off_plays"),
        F.avg(F.when(dfn & close, ppa)).alias("close_def_epa"),
        F.count(F.when(dfn & close, ppa)).alias("close_def_plays"),
    ))


def game_script(plays: DataFrame, rules=config.SCRIPT_RULES, otherwise=config.SCRIPT_OTHERWISE,
                ordinals=config.SCRIPT_ORDINALS) -> DataFrame:
    """Mean score margin over each team's offensive plays, labelled by range."""
    g = (plays.groupBy(F.col("gameId").alias("game_id"), F.col("offense").alias("team"))
         .agg(F.first("season").alias("season"),
              F.avg(F.col("offenseScore") - F.col("defenseScore")).alias("avg_margin")))
    return (g.withColumn("script", bucketize("avg_margin", rules, otherwise))
            .withColumn("script_ordinal", map_values("script", ordinals, "int")))


def points_per_opportunity(plays: DataFrame, kickoff_types=config.KICKOFF_TYPES) -> DataFrame:
    """Points per scoring-opportunity drive, for and against, per game and team."""
    opp = plays.where((F.col("yardsToGoal") <= 40) & ~F.col("playType").isin(*kickoff_types))
    drives = (opp.groupBy("gameId", "driveId", "offense", "defense")
              .agg((F.max("offenseScore") - F.min("offenseScore")).alias("points")))
    sides = _sides(drives, [])
    f, a = F.col("side") == "off", F.col("side") == "def"
    return (sides.groupBy(F.col("gameId").alias("game_id"), "team").agg(
        F.count(F.when(f, 1)).alias("opportunities_for"),
        F.avg(F.when(f, F.col("points"))).alias("ppo_for"),
        F.count(F.when(a, 1)).alias("opportunities_against"),
        F.avg(F.when(a, F.col("points"))).alias("ppo_against"),
    ))


STYLE_OUTPUT = ("plays", "rush_rate", "success_rate", "epa_per_play", "standard_success",
                "passing_success", "explosive_rate", "stuff_rate", "sack_rate", "line_yards")


def style_metrics(plays: DataFrame) -> DataFrame:
    """Offensive and defense-allowed style rates per team and season."""
    flags = classify_columns()
    p = plays.select("season", "offense", "defense", "ppa",
                     *[flags[k].alias(k) for k in flags]).where(F.col("is_rush") | F.col("is_pass"))
    s = p.select("*", F.inline(F.array(
        F.struct(F.col("offense").alias("team"), F.lit("offense").alias("side")),
        F.struct(F.col("defense").alias("team"), F.lit("defense").alias("side")))))

    def rate(flag, where=None):
        v = F.col(flag).cast("double")
        return F.avg(F.when(where, v) if where is not None else v)

    return s.groupBy("team", "season", "side").agg(
        F.count(F.lit(1)).alias("plays"),
        rate("is_rush").alias("rush_rate"),
        rate("success").alias("success_rate"),
        F.avg("ppa").alias("epa_per_play"),
        rate("success", F.col("standard_down")).alias("standard_success"),
        rate("success", F.col("passing_down")).alias("passing_success"),
        rate("explosive").alias("explosive_rate"),
        rate("stuffed", F.col("is_rush")).alias("stuff_rate"),
        rate("is_sack", F.col("is_pass")).alias("sack_rate"),
        F.avg(F.when(F.col("is_rush"), F.col("line_yards").cast("double"))).alias("line_yards"),
    )


def close_play_games(plays: DataFrame, within: int = 14) -> DataFrame:
    """Per game and offense: whether at least half of the regulation offensive
    plays were within ``within`` points (NULL when there were none)."""
    reg = F.col("period").between(1, 4)
    near = F.abs(F.col("offenseScore") - F.col("defenseScore")) <= within
    g = (plays.groupBy(F.col("gameId").alias("game_id"), F.col("offense").alias("team"))
         .agg(F.count(F.when(reg, 1)).alias("n"), F.count(F.when(reg & near, 1)).alias("near")))
    return g.select("game_id", "team",
                    F.when(F.col("n") > 0, F.col("near") >= F.lit(0.5) * F.col("n")).alias("close_played"))


def game_rates(plays: DataFrame) -> DataFrame:
    """Per game and offense: rush, sack, interception, fumble, turnover and
    standard-down success rates under the second-generation rules."""
    pt = F.col("playType")
    rush = pt == "Rush"
    pas = pt.isin(*config.PASS_TYPES)
    scrimmage = rush | pt.isin(*config.RUSH_TYPES) | pas
    flags = classify_columns(standard_second=7, standard_late=4)
    inter = pt == config.INTERCEPTION_TYPE
    fumble = pt == config.FUMBLE_LOST_TYPE

    def ratio(num, den):
        d = F.count(F.when(den, 1))
        return F.when(d > 0, F.count(F.when(num, 1)) / d)

    succ = F.when(scrimmage & flags["standard_down"], flags["success"].cast("double"))
    return (plays.groupBy(F.col("gameId").alias("game_id"), F.col("offense").alias("team"))
            .agg(F.first("season").alias("season"), F.first("week").alias("week"),
                 ratio(rush, scrimmage).alias("rush_rate"),
                 ratio(pt == config.SACK_TYPE, pas).alias("sack_rate"),
                 ratio(inter, pas).alias("interception_rate"),
                 ratio(fumble, rush).alias("fumble_rate"),
                 ratio(inter | fumble, scrimmage).alias("turnover_rate"),
                 F.avg(succ).alias("success_rate")))


# Margin buckets from the team's own side (name, low, high), in points; a
# bucket holds margins with low <= margin <= high.
SCRIPT_BUCKETS = (
    ("neutral", -10, 10),
    ("ahead", 11, 20),
    ("blowout_lead", 21, None),
    ("behind", -20, -11),
    ("blowout_deficit", None, -21),
)
# Buckets whose EPA is not reported (too few meaningful plays).
SCRIPT_BUCKETS_NO_EPA = ("blowout_lead",)


def script_bucket_games(plays: DataFrame, buckets=SCRIPT_BUCKETS, garbage_lead: int = 28) -> DataFrame:
    """Per game and team, scrimmage plays split by score margin bucket.

    Each scrimmage play is seen from both sides: the offense's margin is
    offenseScore - defenseScore, the defense's is its negative. Plays where the
    team leads by ``garbage_lead`` or more in the fourth period are left out.
    Returns per bucket the offensive play count, offensive and defensive mean
    EPA, offensive rush rate and the bucket's share of the team's plays.
    """
    pt = F.col("playType")
    is_rush = pt.isin(*config.RUSH_TYPES)
    p = plays.where(is_rush | pt.isin(*config.PASS_TYPES)).select(
        "gameId", "season", "week", "ppa", "period", is_rush.alias("_rush"),
        F.inline(F.array(
            F.struct(F.col("offense").alias("team"), F.lit(True).alias("_off"),
                     (F.col("offenseScore") - F.col("defenseScore")).alias("_margin")),
            F.struct(F.col("defense").alias("team"), F.lit(False).alias("_off"),
                     (F.col("defenseScore") - F.col("offenseScore")).alias("_margin")))))
    garbage = (F.col("period") == 4) & (F.col("_margin") >= garbage_lead)
    p = p.where(F.col("_margin").isNotNull() & ~garbage)
    off, dfn, m = F.col("_off"), ~F.col("_off"), F.col("_margin")
    aggs = [F.count(F.when(off, 1)).alias("_total")]
    for name, lo, hi in buckets:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (m >= lo)
        if hi is not None:
            cond = cond & (m <= hi)
        aggs += [F.count(F.when(off & cond, 1)).alias(f"{name}_plays"),
                 F.avg(F.when(off & cond, F.col("ppa"))).alias(f"{name}_off_epa"),
                 F.avg(F.when(dfn & cond, F.col("ppa"))).alias(f"{name}_def_epa"),
                 F.avg(F.when(off & cond, F.col("_rush").cast("double"))).alias(f"{name}_rush_rate")]
    g = p.groupBy(F.col("gameId").alias("game_id"), "team").agg(
        F.first("season").alias("season"), F.first("week").alias("week"), *aggs)
    for name, _, _ in buckets:
        g = g.withColumn(f"{name}_pct", F.when(F.col("_total") > 0, F.col(f"{name}_plays") / F.col("_total")))
    return g.drop("_total")
