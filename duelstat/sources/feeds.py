"""Readers and staging for the delivered feeds.

Each function takes DataFrames (or a path) and returns a DataFrame; nothing is
collected. Deliveries may repeat: the game, play and weather feeds keep each
key's earliest delivery, the dimension feeds are keyed upserts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duelstat import config
from duelstat.functions.columns import parse_instant, round_half_away, utc_date
from duelstat.sources.store import first_by_key

SOURCE_TABLES = (
    "games", "plays", "weather_hourly", "odds", "teams", "venues", "venue_elevations",
    "sp_ratings", "recruiting", "team_stats", "advanced_stats",
)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored source table under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


# ---------------------------------------------------------------- JSON feeds

GAME_FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("season", T.IntegerType()),
    T.StructField("week", T.IntegerType()), T.StructField("seasonType", T.StringType()),
    T.StructField("startDate", T.StringType()), T.StructField("startTimeTBD", T.BooleanType()),
    T.StructField("neutralSite", T.BooleanType()), T.StructField("conferenceGame", T.BooleanType()),
    T.StructField("attendance", T.IntegerType()), T.StructField("venueId", T.LongType()),
    T.StructField("venue", T.StringType()), T.StructField("homeTeam", T.StringType()),
    T.StructField("homeConference", T.StringType()), T.StructField("homePoints", T.IntegerType()),
    T.StructField("awayTeam", T.StringType()), T.StructField("awayConference", T.StringType()),
    T.StructField("awayPoints", T.IntegerType()), T.StructField("homePregameElo", T.DoubleType()),
    T.StructField("awayPregameElo", T.DoubleType()), T.StructField("homePostgameElo", T.DoubleType()),
    T.StructField("awayPostgameElo", T.DoubleType()), T.StructField("excitementIndex", T.DoubleType()),
    T.StructField("receivedAt", T.TimestampType()),
])


def read_games_json(spark: SparkSession, path: str) -> DataFrame:
    """Game feed landed as JSON arrays; absent keys become NULL."""
    return spark.read.schema(GAME_FEED_SCHEMA).option("multiLine", True).json(path)


PLAY_FEED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("gameId", T.LongType()),
    T.StructField("driveId", T.StringType()), T.StructField("driveNumber", T.IntegerType()),
    T.StructField("playNumber", T.IntegerType()), T.StructField("season", T.IntegerType()),
    T.StructField("week", T.IntegerType()), T.StructField("seasonType", T.StringType()),
    T.StructField("offense", T.StringType()), T.StructField("offenseConference", T.StringType()),
    T.StructField("defense", T.StringType()), T.StructField("defenseConference", T.StringType()),
    T.StructField("home", T.StringType()), T.StructField("away", T.StringType()),
    T.StructField("offenseScore", T.IntegerType()), T.StructField("defenseScore", T.IntegerType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("clock", T.StructType([T.StructField("minutes", T.IntegerType()),
                                         T.StructField("seconds", T.IntegerType())])),
    T.StructField("yardline", T.IntegerType()), T.StructField("yardsToGoal", T.IntegerType()),
    T.StructField("down", T.IntegerType()), T.StructField("distance", T.IntegerType()),
    T.StructField("yardsGained", T.IntegerType()), T.StructField("scoring", T.BooleanType()),
    T.StructField("playType", T.StringType()), T.StructField("playText", T.StringType()),
    T.StructField("ppa", T.DoubleType()), T.StructField("wallclock", T.StringType()),
    T.StructField("receivedAt", T.TimestampType()),
])


def read_plays_json(spark: SparkSession, path: str) -> DataFrame:
    """Play feed landed as JSON, one folder per season/week/type batch."""
    return spark.read.schema(PLAY_FEED_SCHEMA).option("multiLine", True).json(path)


# ---------------------------------------------------------------- games

def stage_games(games: DataFrame, keep=()) -> DataFrame:
    """Delivered game columns under snake_case names, with a parsed kickoff.

    ``keep`` adds further columns (for example the delivery time) at the end.
    """
    g = F.col
    return games.select(
        g("id").alias("game_id"), g("season"), g("week"), g("seasonType").alias("season_type"),
        parse_instant("startDate").alias("kickoff"), g("startTimeTBD").alias("start_time_tbd"),
        g("neutralSite").alias("neutral_site"), g("conferenceGame").alias("conference_game"),
        g("attendance"), g("venueId").alias("venue_id"),
        g("homeTeam").alias("home_team"), g("homeConference").alias("home_conference"),
        g("homePoints").alias("home_points"),
        g("awayTeam").alias("away_team"), g("awayConference").alias("away_conference"),
        g("awayPoints").alias("away_points"),
        g("homePregameElo").alias("home_pregame_elo"), g("awayPregameElo").alias("away_pregame_elo"),
        g("homePostgameElo").alias("home_postgame_elo"), g("awayPostgameElo").alias("away_postgame_elo"),
        g("excitementIndex").alias("excitement_index"),
        (g("homePoints").isNotNull() & g("awayPoints").isNotNull()).alias("completed"),
        *keep,
    )


def first_games(games: DataFrame) -> DataFrame:
    """Each game id's earliest delivery, camelCase columns kept."""
    return first_by_key(games, ["id"], "receivedAt")


def completed_games(games: DataFrame) -> DataFrame:
    """First deliveries with both scores, plus the UTC kickoff and its date."""
    return (first_games(games)
            .where(F.col("homePoints").isNotNull() & F.col("awayPoints").isNotNull())
            .withColumn("kickoff", parse_instant("startDate"))
            .withColumn("game_date", utc_date("kickoff")))


# ---------------------------------------------------------------- plays

PLAY_COLUMNS = {
    "id": "play_id", "gameId": "game_id", "driveId": "drive_id", "driveNumber": "drive_number",
    "playNumber": "play_number", "season": "season", "week": "week", "seasonType": "season_type",
    "offense": "offense", "offenseConference": "offense_conference", "defense": "defense",
    "defenseConference": "defense_conference", "home": "home", "away": "away",
    "offenseScore": "offense_score", "defenseScore": "defense_score", "period": "period",
    "clock_minutes": "clock_minutes", "clock_seconds": "clock_seconds",
    "yardline": "yard_line", "yardsToGoal": "yards_to_goal", "down": "down",
    "distance": "distance", "yardsGained": "yards_gained", "scoring": "scoring",
    "playType": "play_type", "playText": "play_text", "ppa": "ppa", "wallclock": "wallclock",
    "receivedAt": "received_at",
}


def stage_plays(plays: DataFrame) -> DataFrame:
    """Delivered play columns under snake_case names, with the clock flattened."""
    out = []
    for src, dst in PLAY_COLUMNS.items():
        if src == "clock_minutes":
            out.append(F.col("clock.minutes").alias(dst))
        elif src == "clock_seconds":
            out.append(F.col("clock.seconds").alias(dst))
        else:
            out.append(F.col(src).alias(dst))
    return plays.select(*out)


def first_plays(plays: DataFrame, cols: Sequence[str], regular_only: bool = True) -> DataFrame:
    """Each play id's earliest delivery, restricted to the columns needed.

    The season type of a play never changes between deliveries, so the
    regular-season filter is applied before deduplication and reaches the
    Parquet scan, as does the column list. Deliveries that tie on the
    receiving time are resolved by the kept values (game id first, NULL
    first), so the choice is deterministic.
    """
    p = plays
    if regular_only:
        p = p.where(F.col("seasonType") == "regular")
    keep = [c for c in dict.fromkeys(cols) if c not in ("id", "gameId", "receivedAt")]
    p = p.select("id", "receivedAt", "gameId", *keep)
    return first_by_key(p, ["id"], "receivedAt").select("gameId", "id", *keep)


# ---------------------------------------------------------------- odds

def _parse_ts(c):
    return parse_instant(c)


def flatten_odds(odds: DataFrame) -> DataFrame:
    """One row per event and bookmaker with moneyline, spread and total prices.

    A bookmaker key repeated within an event keeps its last element; within a
    market the last outcome matching a name wins. The bookmaker's nested record
    is kept as JSON text.
    """
    books = odds.select(
        F.col("id").alias("event_id"), "home_team", "away_team", "commence_time",
        F.posexplode("bookmakers").alias("pos", "bk"))
    # Keep the last element of a repeated bookmaker key.
    books = (books.groupBy("event_id", F.col("bk.key").alias("bookmaker"))
             .agg(F.max_by(F.struct("home_team", "away_team", "commence_time", "bk"), "pos").alias("r"))
             .select("event_id", "bookmaker", "r.*"))

    def market(key):
        return F.try_element_at(F.filter(F.col("bk.markets"), lambda m: m["key"] == F.lit(key)), F.lit(-1))

    def last_outcome(mkt, name_col):
        return F.try_element_at(F.filter(mkt["outcomes"], lambda o: o["name"] == name_col), F.lit(-1))

    h2h, spreads, totals = market("h2h"), market("spreads"), market("totals")
    home, away = F.col("home_team"), F.col("away_team")
    return books.select(
        "event_id", "bookmaker", "home_team", "away_team",
        _parse_ts("commence_time").alias("commence_time"),
        last_outcome(h2h, home)["price"].alias("home_moneyline"),
        last_outcome(h2h, away)["price"].alias("away_moneyline"),
        last_outcome(spreads, home)["point"].alias("home_spread"),
        last_outcome(spreads, home)["price"].alias("home_spread_price"),
        last_outcome(totals, F.lit("Over"))["point"].alias("total"),
        last_outcome(totals, F.lit("Over"))["price"].alias("over_price"),
        last_outcome(totals, F.lit("Under"))["price"].alias("under_price"),
        _parse_ts("bk.last_update").alias("last_update"),
        F.to_json("bk").alias("bookmaker_json"),
    )


ODDS_COLUMNS = ("event_id", "bookmaker", "home_team", "away_team", "commence_time",
                "home_moneyline", "away_moneyline", "home_spread", "home_spread_price",
                "total", "over_price", "under_price", "last_update")


# ---------------------------------------------------------------- stats and ratings

def pivot_team_stats(team_stats: DataFrame, names=config.TEAM_STAT_NAMES) -> DataFrame:
    """Long (season, team, stat) rows to one wide row per team and season.

    The row with the highest position wins for a repeated stat; the conference
    comes from the row with the lowest position. Conditional ``max_by``
    aggregates keep this a single hash aggregation with map-side combine.
    """
    aggs = [F.min_by("conference", "position").alias("conference")]
    for camel, snake in names:
        aggs.append(F.max_by(F.when(F.col("stat_name") == camel, F.col("stat_value")),
                             F.when(F.col("stat_name") == camel, F.col("position"))).alias(snake))
    return team_stats.groupBy("season", "team").agg(*aggs)


def stage_sp_ratings(sp: DataFrame) -> DataFrame:
    """Season ratings flattened, without the national-average rows."""
    return (sp.where(F.col("team") != "nationalAverages").dropDuplicates(["year", "team"])
            .select(F.col("year").alias("season"), F.col("team").alias("team_name"), "conference",
                    F.col("rating").alias("sp_rating"), F.col("ranking").alias("sp_ranking"),
                    F.col("offense.rating").alias("sp_offense"),
                    F.col("offense.ranking").alias("sp_offense_ranking"),
                    F.col("defense.rating").alias("sp_defense"),
                    F.col("defense.ranking").alias("sp_defense_ranking"),
                    F.col("specialTeams.rating").alias("sp_special_teams")))


def stage_fbs_teams(teams: DataFrame) -> DataFrame:
    """Top-division teams with their location."""
    return (teams.where(F.lower(F.trim("classification")) == "fbs")
            .select(F.col("id").alias("team_id"), "school", "conference",
                    F.col("location.city").alias("city"), F.col("location.state").alias("state"),
                    F.col("location.latitude").alias("latitude"),
                    F.col("location.longitude").alias("longitude"),
                    F.col("location.timezone").alias("timezone")))


ADVANCED_MEASURES = {
    "ppa": "ppa", "successRate": "success_rate", "explosiveness": "explosiveness",
    "powerSuccess": "power_success", "stuffRate": "stuff_rate", "lineYards": "line_yards",
    "secondLevelYards": "second_level_yards", "openFieldYards": "open_field_yards",
    "pointsPerOpportunity": "points_per_opportunity", "totalPPA": "total_ppa",
}

DOWN_MEASURES = {"rate": "rate", "ppa": "ppa", "successRate": "success_rate", "explosiveness": "explosiveness"}
#: Groups of measures, with the start of their column names.
ADVANCED_GROUPS = {
    "havoc": ("havoc_", {"total": "total", "frontSeven": "front_seven", "db": "db"}),
    "standardDowns": ("standard_downs_", DOWN_MEASURES), "passingDowns": ("passing_downs_", DOWN_MEASURES),
    "rushingPlays": ("rushing_plays_", DOWN_MEASURES), "passingPlays": ("passing_plays_", DOWN_MEASURES),
    "fieldPosition": ("", {"averageStart": "average_start", "averagePredictedPoints": "average_predicted_points"}),
}


def flatten_advanced_stats(adv: DataFrame) -> DataFrame:
    """Season advanced statistics as flat off_*/def_* columns, one row per team-season."""
    cols = [F.col("season"), F.col("team"), F.col("conference")]
    for side, prefix in (("offense", "off"), ("defense", "def")):
        cols += [F.col(f"{side}.plays").alias(f"{prefix}_plays"), F.col(f"{side}.drives").alias(f"{prefix}_drives")]
        for src, dst in ADVANCED_MEASURES.items():
            cols.append(F.col(f"{side}.{src}").alias(f"{prefix}_{dst}"))
        for group, (start, measures) in ADVANCED_GROUPS.items():
            cols += [F.col(f"{side}.{group}.{src}").alias(f"{prefix}_{start}{dst}") for src, dst in measures.items()]
    return adv.dropDuplicates(["season", "team"]).select(*cols)


def stage_recruiting(rec: DataFrame) -> DataFrame:
    return rec.dropDuplicates(["year", "team"])


# ---------------------------------------------------------------- venues and weather

def venue_elevation_backfill(venues: DataFrame, fallback: DataFrame) -> DataFrame:
    """Elevation in feet: the venue's own metres if usable, else the fallback list."""
    txt = F.trim(F.col("v.elevation"))
    metres = txt.try_cast("double")
    own_ok = metres.isNotNull() & (metres != F.lit(config.ELEVATION_SENTINEL)) & ~F.isnan(metres)
    own_ft = F.when(own_ok, metres * F.lit(config.METRES_TO_FEET))
    fb = fallback.select(F.col("venue_id").alias("fb_id"), F.col("elevation_feet").alias("fb_ft"))
    j = venues.alias("v").join(fb, F.col("v.id") == F.col("fb_id"), "left")
    return j.select(
        F.col("v.id").alias("venue_id"), F.col("v.name").alias("name"),
        F.col("v.latitude").alias("latitude"), F.col("v.longitude").alias("longitude"),
        F.col("v.dome").alias("dome"), F.col("v.timezone").alias("timezone"),
        round_half_away(F.coalesce(own_ft, F.col("fb_ft")), 1).alias("elevation_ft"),
        F.when(own_ft.isNotNull(), "own").when(F.col("fb_ft").isNotNull(), "fallback").alias("source"),
    )


def first_weather(weather: DataFrame) -> DataFrame:
    """Each game's earliest weather fetch; later fetches are ignored."""
    return first_by_key(weather, ["game_id"], "fetched_at")


def weather_at_kickoff(games: DataFrame, weather: DataFrame) -> DataFrame:
    """The hourly reading at the local kickoff hour for each game with weather."""
    g = first_games(games).select(F.col("id").alias("game_id"), parse_instant("startDate").alias("kickoff"))
    w = first_weather(weather)
    j = g.join(w, "game_id").where(F.col("kickoff").isNotNull())
    hr = F.hour(F.from_utc_timestamp(F.to_utc_timestamp("kickoff", F.current_timezone()), F.col("timezone")))
    j = j.withColumn("kickoff_hour", hr)

    def at(field):
        return F.try_element_at(F.col(f"hourly.{field}"), F.col("kickoff_hour") + 1)

    return j.select(
        "game_id", "venue_id", F.col("local_date").alias("game_date"), "kickoff_hour",
        at("temperature_2m").alias("temperature_f"), at("wind_speed_10m").alias("wind_speed_mph"),
        at("wind_gusts_10m").alias("wind_gusts_mph"), at("precipitation").alias("precipitation_in"),
        at("relative_humidity_2m").alias("humidity_pct"), at("weather_code").alias("weather_code"),
    )


def games_missing_weather(games: DataFrame, venues: DataFrame, weather: DataFrame) -> DataFrame:
    """Regular-season games between conference members still lacking weather."""
    g = first_games(games).where(
        (F.col("seasonType") == "regular") & F.col("homeConference").isNotNull()
        & F.col("awayConference").isNotNull())
    located = venues.where(F.col("latitude").isNotNull()).select(F.col("id").alias("venueId"))
    fetched = weather.select(F.col("game_id").alias("id"))
    return (g.join(located, "venueId", "left_semi").join(fetched, "id", "left_anti")
            .select(F.col("id").alias("game_id"), F.col("venueId").alias("venue_id"),
                    F.col("startDate").alias("start_date")))
