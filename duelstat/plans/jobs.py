"""Jobs over one folder of source tables.

Each job takes ``(spark, root)``, where ``root`` holds the source tables as
``<name>.parquet``, and returns a DataFrame. Jobs that maintain a table
(insert-once or upsert) write it under the shared folder named by
``spark.checkpoint.dir`` and return the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duelstat import config
from duelstat.functions.columns import (haversine_miles, heat_index, map_values, normal_cdf,
                                        parse_instant, round_half_away, safe_corr, safe_ratio, utc_date,
                                        wind_chill)
from duelstat.operators import aggregates as agg
from duelstat.operators import plays as play_ops
from duelstat.operators import cluster, forecasts, models, players, prepare, quality, regression, reshape, screening, stats, windows
from duelstat.plans.inputs import Inputs
from duelstat.session import stage_table, workspace
from duelstat.sources import feeds, partitions, store
from duelstat.streaming import plays as play_stream

# ------------------------------------------------------------------ loads


def load_games(spark: SparkSession, root: str) -> DataFrame:
    """Insert each game's first delivery into the game table; reruns add nothing."""
    inp = Inputs(spark, root)
    path = f"{workspace(spark, root)}/games"
    batch = feeds.stage_games(inp.games, keep=[F.col("receivedAt").alias("_received_at")])
    store.insert_new(spark, path, batch, ["game_id"], "_received_at")
    return spark.read.parquet(path).drop("_received_at")


def team_game_rows(spark, root):
    """Two mirrored team rows per completed game."""
    return Inputs(spark, root).team_rows


def game_efficiency(spark, root):
    """Mean EPA on offense and defense per game and team, all and competitive plays."""
    return Inputs(spark, root).game_efficiency


def game_script(spark, root):
    """Game-script label from each team's mean margin over its offensive plays."""
    return Inputs(spark, root).game_script.select(
        "game_id", "team", "season", "avg_margin", "script", "script_ordinal")


def classify_plays(spark, root):
    """Style flags for every first-delivery play of every season type."""
    inp = Inputs(spark, root)
    return play_ops.classify_plays(inp.plays(list(play_ops.PLAY_FLAG_INPUTS), regular_only=False))


def style_metrics(spark, root):
    """Offensive and defense-allowed style rates per team-season."""
    return Inputs(spark, root).style_metrics.select(
        "team", "season", "side", *play_ops.STYLE_OUTPUT)


def points_per_opportunity(spark, root):
    """Points per scoring-opportunity drive for and against, per game and team."""
    inp = Inputs(spark, root)
    p = inp.plays(["driveId", "offense", "defense", "offenseScore", "yardsToGoal", "playType"])
    return play_ops.points_per_opportunity(p)


def close_game_counts(spark, root):
    """Close finishes and games mostly played close, per team-season."""
    inp = Inputs(spark, root)
    p = inp.plays(["offense", "period", "offenseScore", "defenseScore"])
    return agg.close_game_counts(inp.team_rows_regular, play_ops.close_play_games(p))


def season_record(spark, root):
    """Regular-season record per team-season."""
    return agg.season_record(Inputs(spark, root).team_rows_regular)


def trailing_form_frame(inp: Inputs) -> DataFrame:
    eff = inp.game_efficiency.select("game_id", "team", "off_epa", "def_epa")
    rows = inp.team_rows_regular.join(eff, ["game_id", "team"], "left")
    return windows.trailing_form(rows)


def trailing_form(spark, root):
    """Form over the three previous games and days of rest."""
    return trailing_form_frame(Inputs(spark, root))


def mean_to_date(spark, root):
    """Mean points and margin over strictly earlier weeks."""
    rows = Inputs(spark, root).team_rows_regular
    return windows.mean_to_date(rows, {
        "ctd_points_for": F.col("points_for").cast("double"),
        "ctd_points_against": F.col("points_against").cast("double"),
        "ctd_margin": (F.col("points_for") - F.col("points_against")).cast("double"),
    }).select("game_id", "team", "season", "week", "prior_games",
              "ctd_points_for", "ctd_points_against", "ctd_margin")


def decayed_margin(spark, root):
    """Decay-weighted mean margin over earlier weeks for three decays."""
    rows = Inputs(spark, root).team_rows_regular.withColumn(
        "margin", (F.col("points_for") - F.col("points_against")).cast("double"))
    return windows.decayed_mean(rows, "margin", {"decayed_09": 0.9, "decayed_07": 0.7, "decayed_05": 0.5})


def rates_to_date(spark, root):
    """Per-game offensive rates averaged over strictly earlier weeks."""
    inp = Inputs(spark, root)
    p = inp.plays(["season", "week", "offense", "playType", "down", "distance", "yardsGained"])
    g = play_ops.game_rates(p)
    names = ["rush_rate", "sack_rate", "interception_rate", "fumble_rate", "turnover_rate", "success_rate"]
    out = windows.mean_to_date(g, {f"{n}_ctd": F.col(n) for n in names})
    return out.select("game_id", "team", *[f"{n}_ctd" for n in names])


def script_profile(spark, root):
    """Game-script profile to date: per team game, the mean over the team's
    earlier weeks of plays, offensive and defensive EPA, rush rate and share
    of plays in five margin buckets (garbage time left out), plus the
    team-season SD of the per-game neutral share."""
    inp = Inputs(spark, root)
    p = inp.plays(["season", "week", "offense", "defense", "playType", "ppa", "period",
                   "offenseScore", "defenseScore"])
    games = play_ops.script_bucket_games(p)
    cols = {}
    for name, _, _ in play_ops.SCRIPT_BUCKETS:
        stats_ = ["plays", "off_epa", "def_epa", "rush_rate", "pct"]
        if name in play_ops.SCRIPT_BUCKETS_NO_EPA:
            stats_ = ["plays", "rush_rate", "pct"]
        for s in stats_:
            cols[f"gs_{name}_{s}_ctd"] = F.col(f"{name}_{s}").cast("double")
    ctd = windows.mean_to_date(games, cols)
    vol = games.groupBy("team", "season").agg(F.stddev_samp("neutral_pct").alias("gs_neutral_pct_volatility"))
    return ctd.join(vol, ["team", "season"], "left").select(
        "game_id", "team", "season", "week", "prior_games", *cols.keys(), "gs_neutral_pct_volatility")


def player_continuity(spark, root):
    """Primary passer and rusher of each team-season from play text, their
    share of each game, and a flag when it stays below half the first-games
    baseline for two straight games."""
    p = Inputs(spark, root).plays(["season", "week", "offense", "playType", "playText"])
    return players.continuity(p)


def recruiting_three_year(spark, root):
    """Three-year mean recruiting points per team and year."""
    return agg.recruiting_three_year(Inputs(spark, root).recruiting)


def home_venue(spark, root):
    """Most used non-neutral home venue per team and season."""
    return agg.home_venue(Inputs(spark, root).first_games).select("team", "season", "home_venue_id", "home_games")


def script_shares(spark, root):
    """Share of each game-script label per team-season."""
    s = Inputs(spark, root).game_script
    out = agg.label_shares(s, ["team", "season"], "script", config.SCRIPT_LABELS)
    return out.select("team", "season", "games", *[f"{x}_share" for x in config.SCRIPT_LABELS])


def modal_script(spark, root):
    """Most frequent game-script label per team-season."""
    return agg.modal_label(Inputs(spark, root).game_script, ["team", "season"], "script", "game_id")


def points_frequencies(spark, root):
    """How often each final team score occurs per season."""
    rows = Inputs(spark, root).team_rows
    return agg.frequencies(rows, ["season"], "points_for").select(
        "season", F.col("points_for").alias("points"), "n", "share")


def conference_crosstab(spark, root):
    """Game-script labels by conference, with margins and row shares.

    A NULL conference stands for all of them, so teams without one are left out.
    """
    inp = Inputs(spark, root)
    s = inp.game_script.select("game_id", "team", "script")
    members = inp.team_rows.where(F.col("conference").isNotNull())
    j = s.join(members.select("game_id", "team", "conference"), ["game_id", "team"])
    return agg.crosstab(j, "conference", "script").select("conference", "script", "n", "row_share")


def matchup_deltas(spark, root):
    """Home, away and home-minus-away efficiency per game."""
    inp = Inputs(spark, root)
    return reshape.matchup_deltas(inp.team_rows, inp.game_efficiency.select("game_id", "team", "off_epa", "def_epa"),
                                  ["off_epa", "def_epa"])


def prior_season_rating(spark, root):
    """Opponent's rating from exactly the previous season."""
    inp = Inputs(spark, root)
    rows = inp.team_rows.select("game_id", "team", "opponent", "season")
    out = reshape.join_prior_period(rows, inp.sp_ratings, ["opponent"], ["team_name"], "season", "season",
                                    {"sp_rating": "opp_prior_rating"})
    return out.select("game_id", "team", "opponent", "opp_prior_rating")


def team_season_spine(spark, root):
    """Top-division team-seasons from both sides of games."""
    inp = Inputs(spark, root)
    return reshape.team_season_spine(inp.completed, inp.fbs_teams)


def assign_tier(spark, root):
    """Upper or lower top-division tier per team-season."""
    return reshape.assign_tier(team_season_spine(spark, root)).select("team", "season", "conference", "tier")


def analysis_pool(spark, root):
    """Conference games admitted to the analysis pool."""
    inp = Inputs(spark, root)
    return reshape.analysis_pool(inp.completed, inp.sp_ratings).select(
        "game_id", "season", "week", "spread", "total", "rating_diff")


def rating_divergence(spark, root):
    """Standardised Elo difference minus standardised rating difference."""
    inp = Inputs(spark, root)
    pool = reshape.analysis_pool(inp.completed, inp.sp_ratings)
    d = pool.select("game_id", (F.col("homePregameElo") - F.col("awayPregameElo")).alias("elo_diff"),
                    "rating_diff").where(F.col("elo_diff").isNotNull() & F.col("rating_diff").isNotNull())
    return prepare.z_difference(d, "elo_diff", "rating_diff", "divergence").select(
        "game_id", "elo_diff", "rating_diff", "divergence")


def best_offense_per_week(spark, root):
    """Three most efficient offenses per season and week."""
    inp = Inputs(spark, root)
    p = inp.plays(["season", "week", "offense", "defense", "ppa", "period", "offenseScore", "defenseScore"])
    weeks = p.groupBy(F.col("gameId").alias("game_id")).agg(F.first("season").alias("season"),
                                                             F.first("week").alias("week"))
    eff = play_ops.game_efficiency(p).join(weeks, "game_id").where(F.col("off_plays") >= 20)
    top = agg.top_k_per_group(eff, ["season", "week"], [F.col("off_epa").desc(), F.col("team").asc(),
                                                         F.col("game_id").asc()], 3)
    return top.select("season", "week", "rank", "team", "game_id", "off_epa")


# ------------------------------------------------------------------ feeds


def flatten_odds(spark, root):
    """Betting events flattened per bookmaker and upserted into the odds table."""
    inp = Inputs(spark, root)
    flat = feeds.flatten_odds(inp.table("odds"))
    path = f"{workspace(spark, root)}/odds"
    out = store.upsert(spark, path, flat, ["event_id", "bookmaker"],
                       [c for c in flat.columns if c not in ("event_id", "bookmaker")])
    return out.select(*feeds.ODDS_COLUMNS)


def pivot_team_stats(spark, root):
    """Wide season statistics per team, upserted by season and team."""
    wide = Inputs(spark, root).team_stats_wide
    path = f"{workspace(spark, root)}/team_stats"
    out = partitions.upsert(spark, path, wide, ["season", "team"], [c for c in wide.columns if c not in ("season", "team")], ["season"])
    return out.select(*wide.columns)


def stage_sp_ratings(spark, root):
    """Season ratings flattened, upserted by season and team."""
    sp = Inputs(spark, root).sp_ratings
    path = f"{workspace(spark, root)}/sp_ratings"
    out = partitions.upsert(spark, path, sp, ["season", "team_name"],
                            [c for c in sp.columns if c not in ("season", "team_name")], ["season"])
    return out.select(*sp.columns)


def stage_fbs_teams(spark, root):
    """Top-division teams with location, upserted by id."""
    t = Inputs(spark, root).fbs_teams
    path = f"{workspace(spark, root)}/teams"
    out = store.upsert(spark, path, t, ["team_id"], [c for c in t.columns if c != "team_id"])
    return out.select(*t.columns)


def venue_elevation_backfill(spark, root):
    """Venue elevation in feet from its own record or the fallback list."""
    inp = Inputs(spark, root)
    return feeds.venue_elevation_backfill(inp.table("venues"), inp.table("venue_elevations"))


def _weather_table(spark, root) -> DataFrame:
    """Insert each game's first weather fetch into the weather table."""
    inp = Inputs(spark, root)
    path = f"{workspace(spark, root)}/weather"
    store.insert_new(spark, path, inp.table("weather_hourly"), ["game_id"], "fetched_at")
    return spark.read.parquet(path)


def weather_at_kickoff(spark, root):
    """Hourly reading at the local kickoff hour for each game with weather."""
    inp = Inputs(spark, root)
    return feeds.weather_at_kickoff(inp.games, _weather_table(spark, root))


def games_missing_weather(spark, root):
    """Regular-season conference games that still lack weather."""
    inp = Inputs(spark, root)
    return feeds.games_missing_weather(inp.games, inp.table("venues"), inp.table("weather_hourly"))


def weather_flags_frame(inp: Inputs) -> DataFrame:
    k = feeds.weather_at_kickoff(inp.games, inp.table("weather_hourly"))
    v = inp.table("venues").select(F.col("id").alias("venue_id"), F.col("dome").alias("_dome"))
    j = k.join(v, "venue_id", "left")
    dome = F.coalesce(F.col("_dome"), F.lit(False))
    t = F.when(dome, F.lit(68.0)).otherwise(F.col("temperature_f"))
    wind = F.when(dome, F.lit(0.0)).otherwise(F.col("wind_speed_mph"))
    gust = F.when(dome, F.lit(0.0)).otherwise(F.col("wind_gusts_mph"))
    rain = F.when(dome, F.lit(0.0)).otherwise(F.col("precipitation_in"))
    return j.select(
        "game_id", dome.alias("dome"), t.alias("temperature_f"), wind.alias("wind_speed_mph"),
        ((wind > 15) | (gust > 25)).alias("high_wind"), (rain > 0.05).alias("rain"),
        wind_chill(t, wind).alias("wind_chill"),
        F.when(~dome, heat_index(t, F.col("humidity_pct"))).alias("heat_index"))


def weather_flags(spark, root):
    """Dome-adjusted temperature, wind and rain flags, wind chill and heat index."""
    return weather_flags_frame(Inputs(spark, root))


def _zone(tz_col, state_col):
    return F.coalesce(F.col(tz_col), map_values(state_col, config.STATE_TIMEZONES), F.lit(config.DEFAULT_TIMEZONE))


def _offset(zone):
    return F.coalesce(map_values(zone, config.TIMEZONE_OFFSETS, "int"), F.lit(config.DEFAULT_OFFSET))


def visitor_travel_frame(inp: Inputs) -> DataFrame:
    g = inp.first_games.select(F.col("id").alias("game_id"), "season", F.col("awayTeam").alias("away_team"),
                               F.col("venueId").alias("venue_id"))
    hv = agg.home_venue(inp.first_games).select(F.col("team").alias("away_team"), "season", "home_venue_id")
    v = inp.table("venues").select(F.col("id").alias("vid"), "latitude", "longitude", "timezone", "state")
    e = inp.table("venue_elevations").select(F.col("venue_id").alias("eid"), "elevation_feet")
    gv = v.select(*[F.col(c).alias(f"g_{c}") for c in v.columns])
    ov = v.select(*[F.col(c).alias(f"o_{c}") for c in v.columns])
    ge = e.select(F.col("eid").alias("g_eid"), F.col("elevation_feet").alias("g_elev"))
    oe = e.select(F.col("eid").alias("o_eid"), F.col("elevation_feet").alias("o_elev"))
    j = (g.join(hv, ["away_team", "season"], "left")
         .join(gv, F.col("venue_id") == F.col("g_vid"), "left")
         .join(ov, F.col("home_venue_id") == F.col("o_vid"), "left")
         .join(ge, F.col("venue_id") == F.col("g_eid"), "left")
         .join(oe, F.col("home_venue_id") == F.col("o_eid"), "left"))
    change = F.coalesce(F.col("g_elev"), F.lit(0.0)) - F.coalesce(F.col("o_elev"), F.lit(0.0))
    return j.select(
        "game_id", "away_team",
        haversine_miles("o_latitude", "o_longitude", "g_latitude", "g_longitude",
                        config.EARTH_RADIUS_M).alias("travel_miles"),
        change.alias("elevation_change_ft"), F.greatest(change, F.lit(0.0)).alias("ascent_ft"),
        (_offset(_zone("g_timezone", "g_state")) - _offset(_zone("o_timezone", "o_state"))).cast("int").alias("tz_shift"),
        F.col("g_elev").alias("venue_elevation_ft"), "season")


def visitor_travel(spark, root):
    """Visitor's travel, climb and time-zone shift per game."""
    return visitor_travel_frame(Inputs(spark, root)).select(
        "game_id", "away_team", "travel_miles", "elevation_change_ft", "ascent_ft", "tz_shift")


def cap_and_activate(spark, root):
    """Environment values activated past a threshold, then capped."""
    inp = Inputs(spark, root)
    vt = visitor_travel_frame(inp)
    tf = trailing_form_frame(inp).select(F.col("game_id"), F.col("team").alias("away_team"), "rest_days")
    wf = weather_flags_frame(inp).select("game_id", "wind_chill", "dome")
    j = vt.join(tf, ["game_id", "away_team"], "left").join(wf, "game_id", "left")
    return prepare.activate_and_cap(j)


# ------------------------------------------------------------------ checks


def game_table_checks(spark, root):
    """Rule violations in the loaded game table."""
    return quality.game_table_checks(load_games(spark, root))


def check_team_pairs(spark, root):
    """Two team rows per game, one home and one away, and no lost rows."""
    inp = Inputs(spark, root)
    return quality.check_pairs(inp.team_rows, inp.completed.select(F.col("id").alias("game_id")))


def null_profile(spark, root):
    """NULL counts per column of the play table."""
    inp = Inputs(spark, root)
    staged = feeds.stage_plays(store.first_by_key(inp.table("plays"), ["id"], "receivedAt"))
    return quality.null_profile(staged)


def table_inventory(spark, root):
    """Row and column counts of every source table."""
    inp = Inputs(spark, root)
    return quality.table_inventory({n: inp.table(n) for n in feeds.SOURCE_TABLES})


def team_key_coverage(spark, root):
    """Team-seasons missing from ratings, stats or recruiting, and the reverse."""
    inp = Inputs(spark, root)
    expected = agg.season_record(inp.team_rows_regular).select("team", "season")
    sources = {
        "sp_ratings": inp.sp_ratings.select(F.col("team_name").alias("team"), "season"),
        "team_stats": inp.team_stats_wide.select("team", "season"),
        "recruiting": inp.recruiting.select("team", F.col("year").alias("season")),
    }
    return quality.key_coverage(expected, sources, ["team", "season"])


def reconcile_efficiency(spark, root):
    """Season offensive EPA from plays against the stored advanced statistics."""
    inp = Inputs(spark, root)
    p = inp.plays(["season", "offense", "ppa"])
    re = p.groupBy(F.col("offense").alias("team"), "season").agg(F.avg("ppa").alias("recomputed"))
    st = inp.advanced.select("team", "season", F.col("off_ppa").alias("stored"))
    return re.join(st, ["team", "season"]).select(
        "team", "season", "recomputed", "stored", (F.col("recomputed") - F.col("stored")).alias("gap"))


def _normalise_name(c):
    return F.regexp_replace(F.lower(F.trim(c)), r"(^|\s)st\.(?=\s|$)", "$1state")


def odds_game_match(spark, root):
    """Match betting events to games by normalised names and kickoff date."""
    inp = Inputs(spark, root)
    ev = inp.table("odds").select(
        F.col("id").alias("event_id"), _normalise_name(F.col("home_team")).alias("h"),
        _normalise_name(F.col("away_team")).alias("a"), utc_date(parse_instant("commence_time")).alias("d"))
    games = load_games(spark, root).select(
        "game_id", _normalise_name(F.col("home_team")).alias("gh"),
        _normalise_name(F.col("away_team")).alias("ga"), utc_date("kickoff").alias("gd"))
    j = ev.join(games, (ev["h"] == games["gh"]) & (ev["a"] == games["ga"]) & (ev["d"] == games["gd"]), "left")
    return j.groupBy("event_id").agg(F.count("game_id").alias("matches"), F.max("game_id").alias("_g")) \
        .select("event_id", F.when(F.col("matches") == 1, F.col("_g")).alias("game_id"), "matches")


def outcome_probabilities(spark, root, sd_margin: float = 14.0):
    """Home win probability and fair moneyline from a normal margin on the spread."""
    flat = feeds.flatten_odds(Inputs(spark, root).table("odds")).where(F.col("home_spread").isNotNull())
    p = normal_cdf(-F.col("home_spread") / F.lit(sd_margin))
    m = F.col("home_moneyline")
    out = flat.select("event_id", "bookmaker", p.alias("p_home_win"), m)
    pw = F.col("p_home_win")
    return out.select(
        "event_id", "bookmaker", "p_home_win",
        F.when(pw >= 0.5, F.lit(-100.0) * pw / (1 - pw)).otherwise(F.lit(100.0) * (1 - pw) / pw).alias("fair_home_moneyline"),
        F.when(m < 0, -m / (-m + F.lit(100.0))).when(m.isNotNull(), F.lit(100.0) / (m + F.lit(100.0))).alias("implied_home_prob"))


# ------------------------------------------------------------------ preparation


def encode_teams(spark, root):
    """Dense sorted ids for teams and team-seasons, shared with opponents."""
    return prepare.encode_teams(Inputs(spark, root).team_rows)


def stratified_split(spark, root, fraction: float = 0.2, seed: int = 42):
    """Exact 80/20 split of completed games within each season, seeded by game id."""
    g = Inputs(spark, root).completed.select(F.col("id").alias("game_id"), "season")
    return prepare.stratified_split(g, "game_id", "season", fraction, seed)


def standardize_features(spark, root):
    """Z-scores of game efficiency with sample SD, clipped to +-3; moments stored."""
    eff = Inputs(spark, root).game_efficiency
    moments = prepare.fit_moments(eff, ["off_epa", "def_epa"], ddof=1)
    moments.write.mode("overwrite").parquet(f"{workspace(spark, root)}/moments/game_efficiency")
    return prepare.apply_moments(eff, moments, ["off_epa", "def_epa"], clip=3.0).select(
        "game_id", "team", "off_epa_z", "def_epa_z")


def center_within_conference(spark, root):
    """Offensive EPA less its conference-season mean."""
    adv = Inputs(spark, root).advanced
    w = Window.partitionBy("season", "conference")
    return adv.select("season", "team", "conference",
                      (F.col("off_ppa") - F.avg("off_ppa").over(w)).alias("off_ppa_centered"))


def impute_style_median(spark, root):
    """Season-median fill of missing style rates, with flags."""
    sm = Inputs(spark, root).style_metrics.where(F.col("side") == "offense")
    return prepare.impute_median(sm, ["stuff_rate", "line_yards"], ["season"]).select(
        "team", "season", "stuff_rate", "line_yards", "stuff_rate_imputed", "line_yards_imputed")


def impute_history(spark, root):
    """Fill missing trailing form from earlier games, the season, then everything."""
    inp = Inputs(spark, root)
    tf = trailing_form_frame(inp).join(inp.team_rows_regular.select("game_id", "team", "game_date"),
                                       ["game_id", "team"])
    return windows.earlier_mean_impute(tf, "last3_off_epa")


def season_rates(spark, root):
    """Per-game volume and efficiency rates from season statistics and record."""
    inp = Inputs(spark, root)
    s = inp.team_stats_wide
    r = agg.season_record(inp.team_rows_regular).select("team", "season", "avg_points_for")
    j = s.join(r, ["team", "season"])
    att = F.col("pass_attempts") + F.col("rushing_attempts")
    return j.select(
        "team", "season",
        safe_ratio(att, "games").alias("plays_per_game"),
        safe_ratio("sacks", "games").alias("sacks_per_game"),
        safe_ratio("tackles_for_loss", "games").alias("tfl_per_game"),
        safe_ratio("turnovers", "games").alias("turnovers_per_game"),
        safe_ratio("penalties", "games").alias("penalties_per_game"),
        safe_ratio("rushing_attempts", att).alias("rush_rate"),
        safe_ratio(F.col("avg_points_for") * F.col("games"), "total_yards").alias("points_per_yard"),
        (F.col("interceptions") + F.col("fumbles_recovered") - F.col("turnovers")).alias("turnover_margin"),
        safe_ratio("pass_completions", "pass_attempts", 100.0, 1).alias("completion_pct"),
        safe_ratio("third_down_conversions", "third_downs", 100.0, 1).alias("third_down_pct"),
        safe_ratio("fourth_down_conversions", "fourth_downs", 100.0, 1).alias("fourth_down_pct"))


def outcome_profile(spark, root):
    """Per conference, season-averaged scoring shape of conference games."""
    return agg.outcome_profile(Inputs(spark, root).completed)


# ------------------------------------------------------------------ statistics


def _game_values(inp: Inputs) -> DataFrame:
    """Completed games with spread and total."""
    return inp.completed.select(
        "season", "conferenceGame", "neutralSite", "homeConference", "homePoints", "awayPoints",
        (F.col("homePoints") - F.col("awayPoints")).alias("spread"),
        (F.col("homePoints") + F.col("awayPoints")).alias("total"))


def scoring_summary(spark, root):
    """Team points, game spread and game total described per season."""
    g = _game_values(Inputs(spark, root))
    long = g.select("season", F.inline(F.array(
        F.struct(F.lit("points").alias("measure"), F.col("homePoints").cast("double").alias("value")),
        F.struct(F.lit("points").alias("measure"), F.col("awayPoints").cast("double").alias("value")),
        F.struct(F.lit("spread").alias("measure"), F.col("spread").cast("double").alias("value")),
        F.struct(F.lit("total").alias("measure"), F.col("total").cast("double").alias("value")))))
    return stats.describe(long, "value", ["season", "measure"])


def _team_points(inp: Inputs) -> DataFrame:
    """Each team's points in each completed game, with its conference and season."""
    return inp.completed.select("season", F.inline(F.array(
        F.struct(F.col("homeConference").alias("conference"), F.col("homePoints").alias("points")),
        F.struct(F.col("awayConference").alias("conference"), F.col("awayPoints").alias("points")))))


def score_dispersion(spark, root):
    """Variance-to-mean ratio of team points per conference."""
    return stats.dispersion(_team_points(Inputs(spark, root)), "points", ["conference"])


def dispersion_by_season(spark, root):
    """Variance-to-mean ratio of team points, conferences by seasons."""
    rows = Inputs(spark, root).team_rows.where(F.col("conference").isNotNull())
    ratio = F.var_samp("points_for") / F.nullif(F.avg("points_for"), F.lit(0.0))
    return reshape.pivot_metric(rows, "conference", "season", config.POOL_SEASONS, round_half_away(ratio, 2), "vmr")


def overdispersion_test(spark, root):
    """Poisson against negative-binomial fits of team points per season."""
    return stats.overdispersion_test(_team_points(Inputs(spark, root)), "points", ["season"])


def home_advantage_test(spark, root):
    """Paired t-test of home minus away points at non-neutral sites, per season."""
    g = _game_values(Inputs(spark, root)).where(~F.col("neutralSite"))
    return stats.paired_ttest(g, "homePoints", "awayPoints", ["season"])


def home_away_split_test(spark, root):
    """Per team, pooled two-sample t-test of points at home against away."""
    rows = Inputs(spark, root).team_rows.where(~F.col("neutral_site"))
    return stats.two_sample_ttest(rows, "points_for", "is_home", ["team"])


def conference_anova(spark, root):
    """One-way ANOVA of conference-game totals across conferences, per season."""
    g = _game_values(Inputs(spark, root)).where(F.col("conferenceGame"))
    return stats.anova(g, "total", "homeConference", ["season"], min_n=10)


def variance_equality_tests(spark, root):
    """Bartlett and median-centred Levene tests of conference-game totals."""
    g = _game_values(Inputs(spark, root)).where(F.col("conferenceGame"))
    return stats.variance_tests(g, "total", "homeConference", min_n=10)


def variance_components(spark, root):
    """Conference, team and residual shares of the variance of team points."""
    rows = Inputs(spark, root).team_rows
    return stats.variance_components(rows, "points_for", "conference", "team")


def season_distribution_shift(spark, root):
    """Two-sample Kolmogorov-Smirnov test of game totals for each pair of seasons."""
    g = _game_values(Inputs(spark, root))
    return stats.distribution_shift(g, "total", "season").select(
        F.col("period_a").alias("season_a"), F.col("period_b").alias("season_b"), "n_a", "n_b", "d", "p")


def fit_distributions(spark, root):
    """Normal, skew-normal and t fits of spreads and a log-normal fit of totals, per season."""
    g = _game_values(Inputs(spark, root))
    return stats.fit_distributions(g, "spread", "total", ["season"])


# ------------------------------------------------------------------ correlation and regression

EFFICIENCY_FEATURES = ["points_for", "points_against", "off_epa", "def_epa", "close_off_epa", "close_def_epa"]


def efficiency_rows(inp: Inputs) -> DataFrame:
    """Regular-season team rows with their game efficiency (inner join)."""
    return inp.team_rows_regular.join(inp.game_efficiency, ["game_id", "team"])


def feature_correlations(spark, root):
    """Pearson correlations of team-game features, with p-values and flags."""
    return regression.correlation_matrix(efficiency_rows(Inputs(spark, root)), EFFICIENCY_FEATURES)


def _ols_rows(inp: Inputs) -> DataFrame:
    rows = efficiency_rows(inp)
    opp = inp.game_efficiency.select("game_id", F.col("team").alias("opponent"),
                                     F.col("def_epa").alias("opp_def_epa"))
    return rows.join(opp, ["game_id", "opponent"], "left")


POINTS_TERMS = ["off_epa", "opp_def_epa"]


def points_ols(spark, root):
    """Per-season least squares of points on own offensive and opponent defensive EPA."""
    return regression.ols(_ols_rows(Inputs(spark, root)), "points_for", POINTS_TERMS, ["season"])


def points_residuals_frame(inp: Inputs) -> DataFrame:
    rows = _ols_rows(inp)
    coefs = regression.ols(rows, "points_for", POINTS_TERMS, ["season"])
    return regression.residualize(rows, coefs, "points_for", POINTS_TERMS, ["season"])


def points_residuals(spark, root):
    """Prediction and residuals of points scored from the per-season fit."""
    return points_residuals_frame(Inputs(spark, root)).select(
        "game_id", "team", "predicted", "residual", "abs_residual", "sq_residual")


def flag_predictions(spark, root, rare_share: float = 0.10, z_cap: float = 3.0, rest_cap: int = 21):
    """Flag point predictions that deserve a second look: the team's offensive
    style cluster holds under ``rare_share`` of team-seasons, or an input is
    past a cap (|z| above ``z_cap`` for the fitted inputs, rest above
    ``rest_cap`` days)."""
    inp = Inputs(spark, root)
    pred = points_residuals_frame(inp)
    mom = prepare.fit_moments(pred, POINTS_TERMS, ddof=1)
    pred = prepare.apply_moments(pred, mom, POINTS_TERMS, suffix="_zraw")
    rest = trailing_form_frame(inp).select("game_id", "team", "rest_days")
    a = archetype_frame(spark, root, store=False).select("team", "season", "cluster")
    total = a.count()
    share = a.groupBy("cluster").agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias("cluster_share"))
    a = a.join(F.broadcast(share), "cluster")
    j = pred.join(rest, ["game_id", "team"], "left").join(a, ["team", "season"], "left")
    caps = F.array(*[F.when(F.abs(F.col(f"{c}_zraw")) > z_cap, F.lit(c)) for c in POINTS_TERMS],
                   F.when(F.col("rest_days") > rest_cap, F.lit("rest_days")))
    j = j.withColumn("capped_inputs", F.filter(caps, lambda x: x.isNotNull()))
    rare = F.coalesce(F.col("cluster_share") < rare_share, F.lit(False))
    hit = F.size("capped_inputs") > 0
    return j.select("game_id", "team", "season", "predicted", F.col("cluster").alias("offense_cluster"),
                    "cluster_share", rare.alias("rare_cluster"), "capped_inputs", hit.alias("hit_cap"),
                    (rare | hit).alias("flagged"))


def largest_misses(spark, root, k: int = 25):
    """The team games with the largest absolute residual of points scored."""
    r = points_residuals_frame(Inputs(spark, root)).where(F.col("residual").isNotNull())
    top = r.orderBy(F.col("abs_residual").desc(), "game_id", "team").limit(k)
    w = Window.orderBy(F.col("abs_residual").desc(), "game_id", "team")
    return top.select(F.row_number().over(w).alias("rank"), "game_id", "team", "residual", "abs_residual")


CLOSE_CONTROLS = ["close_off_epa", "close_def_epa"]


def _rest_rows(inp: Inputs) -> DataFrame:
    rest = trailing_form_frame(inp).select("game_id", "team", "rest_days")
    return efficiency_rows(inp).join(rest, ["game_id", "team"], "left")


def partial_correlation(spark, root):
    """Per season, correlation of rest days with points after close-game efficiency."""
    return regression.partial_corr(_rest_rows(Inputs(spark, root)), "rest_days", "points_for",
                                   CLOSE_CONTROLS, ["season"])


def threshold_scan(spark, root, cuts=(7, 10, 14)):
    """Partial correlation of rest days with points above and below each cut."""
    rows = _rest_rows(Inputs(spark, root))
    tags = F.array(*[F.struct(F.lit(c).alias("cut"), F.lit(side).alias("side"), cond.alias("keep"))
                     for c in cuts
                     for side, cond in (("above", F.col("rest_days") > c), ("below", F.col("rest_days") <= c))])
    tagged = rows.select("*", F.inline(F.filter(tags, lambda t: t["keep"]))).drop("keep")
    return regression.partial_corr(tagged, "rest_days", "points_for", CLOSE_CONTROLS, ["cut", "side"]).select(
        "cut", "side", "n", "r", "p")


def quantile_spread(spark, root, uneven_gap: float = 3.0):
    """Mean and SD of points per quartile of offensive EPA, flagging uneven spread."""
    rows = efficiency_rows(Inputs(spark, root)).where(F.col("off_epa").isNotNull())
    edges = sorted(set(prepare.exact_quantiles(rows, "off_epa", [0.25, 0.5, 0.75])) - {None})
    b = F.lit(1)
    for e in edges:
        b = b + F.when(F.col("off_epa") > F.lit(e), 1).otherwise(0)
    g = rows.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("points_for").cast("double")).alias("mean_points"),
        F.stddev_samp(F.col("points_for").cast("double")).alias("sd_points"))
    spread = g.agg((F.max("sd_points") - F.min("sd_points") > uneven_gap).alias("uneven"))
    return (g.withColumn("_k", F.lit(1)).join(spread.withColumn("_k", F.lit(1)), "_k")
            .select(F.col("bin").cast("int").alias("bin"), "n", "mean_points", "sd_points", "uneven"))


STABILITY_MEASURES = ["off_ppa", "def_ppa", "off_success_rate", "def_success_rate", "off_explosiveness",
                      "def_explosiveness"]


def season_stability(spark, root, min_pairs: int = 10, stable: float = 0.40, strong: float = 0.60):
    """Correlation of team-season measures with the same team's next season."""
    adv = Inputs(spark, root).advanced
    long = adv.select("team", "season", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in STABILITY_MEASURES])))
    nxt = long.select("team", "measure", (F.col("season") - 1).alias("season"), F.col("value").alias("next_value"))
    pairs = long.join(nxt, ["team", "measure", "season"]).where(
        F.col("value").isNotNull() & F.col("next_value").isNotNull())
    per = (pairs.groupBy("measure", "season")
           .agg(F.count(F.lit(1)).alias("n"), safe_corr("value", "next_value").alias("r"))
           .where(F.col("n") >= min_pairs)
           .withColumn("r", F.when(~F.isnan("r"), F.col("r"))))
    overall = per.groupBy("measure").agg(F.sum("n").alias("n"), F.avg("r").alias("r"))
    mr = F.col("r")
    overall = overall.select("measure", F.lit(None).cast("int").alias("season"), "n", "r",
                             F.when(mr >= strong, "strong").when(mr >= stable, "stable")
                             .when(mr.isNotNull(), "unstable").alias("label"))
    return per.select("measure", "season", "n", "r", F.lit(None).cast("string").alias("label")).unionByName(overall)


def bootstrap_correlation(spark, root, replicates: int = 1000, seed: int = 42):
    """Correlation of offensive EPA with points and its 95% bootstrap interval."""
    rows = efficiency_rows(Inputs(spark, root))
    return regression.bootstrap_corr(rows, "off_epa", "points_for", ["game_id", "team"], replicates, seed)


# ------------------------------------------------------------------ style clusters

ARCHETYPE_SEASONS = (2022, 2023, 2024, 2025)


def style_rows(inp: Inputs) -> DataFrame:
    """Offensive style rows of the clustering seasons."""
    return inp.style_metrics.where((F.col("side") == "offense") & F.col("season").isin(*ARCHETYPE_SEASONS))


def archetype_frame(spark, root, k: int = 4, seeds=(1, 2, 3), store: bool = True):
    inp = Inputs(spark, root)
    a, cent, mom = cluster.fit_archetypes(style_rows(inp), list(config.STYLE_FEATURES), k, seeds=seeds)
    if store:
        base = f"{workspace(spark, root)}/archetypes/k={k}"
        cent.write.mode("overwrite").parquet(f"{base}/centroids")
        mom.write.mode("overwrite").parquet(f"{base}/scaling")
    return a


def fit_style_archetypes(spark, root):
    """Offensive style clusters of team-seasons (k = 4), with centroids and scaling stored."""
    return archetype_frame(spark, root).select("team", "season", "cluster", "distance", "inertia")


def select_cluster_count(spark, root):
    """Inertia, silhouette and smallest share for k = 2..8, and the chosen k."""
    return cluster.select_k(style_rows(Inputs(spark, root)), list(config.STYLE_FEATURES))


def cluster_profile(spark, root):
    """Per style cluster: size, share, distinct teams and raw-unit means."""
    a = archetype_frame(spark, root, store=False)
    total = a.agg(F.count(F.lit(1)).alias("_all"))
    g = a.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("team").alias("teams"),
        *[F.avg(c).alias(c) for c in ("rush_rate", "success_rate", "epa_per_play", "explosive_rate")])
    return (g.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k")
            .select("cluster", "rows", (F.col("rows") / F.col("_all")).alias("share"), "teams",
                    "rush_rate", "success_rate", "epa_per_play", "explosive_rate"))


def cluster_exemplars(spark, root, per_cluster: int = 8):
    """The members nearest each cluster's raw-unit centroid."""
    a = archetype_frame(spark, root, store=False)
    feats = list(config.STYLE_FEATURES)
    cent = a.groupBy("cluster").agg(*[F.avg(c).alias(f"_c_{c}") for c in feats])
    j = a.join(F.broadcast(cent), "cluster")
    dist = F.sqrt(sum((F.pow(F.col(c) - F.col(f"_c_{c}"), 2) for c in feats[1:]),
                      F.pow(F.col(feats[0]) - F.col(f"_c_{feats[0]}"), 2)))
    j = j.withColumn("raw_distance", dist)
    top = agg.top_k_per_group(j, ["cluster"], [F.col("raw_distance").asc(), F.col("team").asc(),
                                               F.col("season").asc()], per_cluster)
    return top.select("cluster", F.col("rank").cast("int").alias("rank"), "team", "season",
                      F.col("raw_distance").alias("distance"))


def matchup_labels(spark, root):
    """Each completed game labelled by the two sides' style clusters."""
    inp = Inputs(spark, root)
    a = archetype_frame(spark, root, store=False).select("team", "season", "cluster")
    g = inp.completed.select(F.col("id").alias("game_id"), "season", "homeTeam", "awayTeam")
    h = a.select(F.col("team").alias("homeTeam"), "season", F.col("cluster").alias("home_cluster"))
    w = a.select(F.col("team").alias("awayTeam"), "season", F.col("cluster").alias("away_cluster"))
    j = g.join(h, ["homeTeam", "season"], "left").join(w, ["awayTeam", "season"], "left")
    return j.select("game_id", "home_cluster", "away_cluster",
                    F.concat(F.col("home_cluster").cast("string"), F.lit("_vs_"),
                             F.col("away_cluster").cast("string")).alias("matchup"))


def label_transitions(spark, root, stable: float = 0.45):
    """Season-to-season retention of team style clusters and transition counts."""
    a = archetype_frame(spark, root, store=False).select("team", "season", "cluster")
    nxt = a.select("team", (F.col("season") - 1).alias("season"), F.col("cluster").alias("to_cluster"))
    pairs = a.withColumnRenamed("cluster", "from_cluster").join(nxt, ["team", "season"])
    counts = pairs.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n"))
    keep = pairs.groupBy("from_cluster").agg(
        (F.count(F.when(F.col("from_cluster") == F.col("to_cluster"), 1)) / F.count(F.lit(1))).alias("retention"))
    return counts.join(keep, "from_cluster").select(
        "from_cluster", "to_cluster", "n", "retention", (F.col("retention") >= stable).alias("stable"))


def cluster_stability(spark, root, runs: int = 20, k: int = 4):
    """Co-assignment of team-seasons across seeded clusterings, per row and cluster."""
    inp = Inputs(spark, root)
    feats = list(config.STYLE_FEATURES)
    scaled, _ = cluster.scale_features(style_rows(inp), feats, ["team", "season"])
    scaled = scaled.cache()
    canon_centers, _ = cluster.fit_kmeans(scaled, feats, k)
    canonical = cluster.assign(scaled, feats, canon_centers).select("team", "season", "cluster")
    labelled = None
    fits = cluster.fit_kmeans_seeds(scaled, feats, k, [1000 + run for run in range(runs)])
    for run, (centers, _) in enumerate(fits):
        lab = cluster.assign(scaled, feats, centers).select(F.lit(run).alias("run"), "team", "season",
                                                            F.col("cluster").alias("label"))
        labelled = lab if labelled is None else labelled.unionByName(lab)
    return cluster.co_assignment(canonical, labelled)


# ------------------------------------------------------------------ assembled tables


def game_team_features_frame(inp: Inputs) -> DataFrame:
    base = inp.team_rows_regular
    eff = inp.game_efficiency
    script = inp.game_script.select("game_id", "team", "avg_margin", "script", "script_ordinal")
    form = trailing_form_frame(inp).drop("season")
    prior = reshape.join_prior_period(base.select("game_id", "team", "opponent", "season"), inp.sp_ratings,
                                      ["opponent"], ["team_name"], "season", "season",
                                      {"sp_rating": "opp_prior_rating"}).select("game_id", "team",
                                                                                "opp_prior_rating")
    return (base.join(eff, ["game_id", "team"], "left").join(script, ["game_id", "team"], "left")
            .join(form, ["game_id", "team"], "left").join(prior, ["game_id", "team"], "left")
            .withColumn("elo_diff", F.col("pregame_elo") - F.col("opponent_pregame_elo")))


def game_team_features(spark, root):
    """Regular-season team-game table: efficiency, script, form, rest, prior opponent rating, Elo."""
    return game_team_features_frame(Inputs(spark, root))


def team_season_features_frame(inp: Inputs) -> DataFrame:
    spine = reshape.team_season_spine(inp.completed, inp.fbs_teams)
    record = agg.season_record(inp.team_rows_regular)
    sp = inp.sp_ratings.drop("conference").withColumnRenamed("team_name", "team")
    stats_wide = inp.team_stats_wide.drop("conference").withColumnRenamed("games", "stat_games")
    adv = inp.advanced.select("team", "season", "off_ppa", "def_ppa", "off_success_rate", "def_success_rate",
                              "off_explosiveness", "def_explosiveness")
    rec = agg.recruiting_three_year(inp.recruiting).select("team", F.col("year").alias("season"),
                                                            "recruiting_3yr")
    return (spine.join(record, ["team", "season"], "left").join(sp, ["team", "season"], "left")
            .join(stats_wide, ["team", "season"], "left").join(adv, ["team", "season"], "left")
            .join(rec, ["team", "season"], "left")
            .withColumn("epa_diff", F.coalesce(F.col("off_ppa"), F.lit(0.0)) - F.coalesce(F.col("def_ppa"), F.lit(0.0))))


def team_season_features(spark, root):
    """Team-season table: record, ratings, stats, EPA difference and three-year recruiting."""
    return team_season_features_frame(Inputs(spark, root))


def team_season_context(spark, root):
    """Per team-season rates, game-script shares and close-game measures."""
    inp = Inputs(spark, root)
    rates = season_rates(spark, root)
    shares = agg.label_shares(inp.game_script.join(inp.team_rows_regular.select("game_id", "team"),
                                                   ["game_id", "team"]),
                              ["team", "season"], "script", config.SCRIPT_LABELS).withColumnRenamed(
        "games", "scripted_games")
    p = inp.plays(["offense", "period", "offenseScore", "defenseScore"])
    close = agg.close_game_counts(inp.team_rows_regular, play_ops.close_play_games(p)).drop("games")
    eff = inp.rows_with_efficiency.groupBy("team", "season").agg(
        F.avg("off_epa").alias("mean_off_epa"), F.avg("def_epa").alias("mean_def_epa"),
        F.avg(F.when(F.col("close_off_plays") > 0, F.col("close_off_epa"))).alias("mean_close_off_epa"),
        F.sum("close_off_plays").alias("close_off_plays"))
    return (rates.join(shares, ["team", "season"], "full").join(close, ["team", "season"], "full")
            .join(eff, ["team", "season"], "left"))


def game_environment(spark, root):
    """Per game with a Division I side: visitor travel, climb, zone shift and kickoff weather."""
    inp = Inputs(spark, root)
    d1 = config.DIVISION_ONE_CONFERENCES
    games = inp.first_games.where(F.col("homeConference").isin(*d1) | F.col("awayConference").isin(*d1)) \
        .select(F.col("id").alias("game_id"), "season", "week", F.col("homeTeam").alias("home_team"),
                F.col("neutralSite").alias("neutral_site"))
    travel = visitor_travel_frame(inp).drop("season")
    kick = feeds.weather_at_kickoff(inp.games, inp.table("weather_hourly")).select(
        "game_id", "kickoff_hour", "precipitation_in", "wind_gusts_mph", "humidity_pct", "weather_code")
    flags = weather_flags_frame(inp)
    return (games.join(travel, "game_id", "left").join(kick, "game_id", "left")
            .join(flags, "game_id", "left"))


# ------------------------------------------------------------------ incremental loads


def ingest_plays_stream(spark, root):
    """Stream play deliveries into the play table, once per play id, resumable."""
    base = workspace(spark, root)
    play_stream.ingest_plays(spark, f"{root}/plays.parquet", f"{base}/plays_by_week", f"{base}/_streams/plays_by_week")
    return play_stream.play_table(spark, f"{base}/plays_by_week").select(*feeds.PLAY_COLUMNS.values())


def refresh_sources(spark, root):
    """Load new deliveries of every source into its table, then list games still lacking weather.

    Games, plays and weather are insert-once (first delivery wins); odds,
    teams, venues, ratings, recruiting and both stats feeds are keyed upserts
    that overwrite only their value columns. Each table lives under the
    shared folder; a per-table load summary is stored beside them.
    """
    inp = Inputs(spark, root)
    base = workspace(spark, root)
    counts = []
    load_games(spark, root)
    counts.append(("games", spark.read.parquet(f"{base}/games").count()))
    ingest_plays_stream(spark, root)
    counts.append(("plays", play_stream.play_table(spark, f"{base}/plays_by_week").count()))
    for name, fn in (("odds", flatten_odds), ("team_stats", pivot_team_stats), ("sp_ratings", stage_sp_ratings),
                     ("teams", stage_fbs_teams)):
        counts.append((name, fn(spark, root).count()))
    venues = feeds.venue_elevation_backfill(inp.table("venues"), inp.table("venue_elevations"))
    counts.append(("venues", store.upsert(spark, f"{base}/venues", venues, ["venue_id"],
                                          [c for c in venues.columns if c != "venue_id"]).count()))
    rec = inp.recruiting
    counts.append(("recruiting", partitions.upsert(spark, f"{base}/recruiting", rec, ["year", "team"],
                                                   ["points", "rank", "commits"], ["year"]).count()))
    adv = inp.advanced
    counts.append(("advanced_stats", partitions.upsert(spark, f"{base}/advanced_stats", adv, ["season", "team"],
                                                       [c for c in adv.columns if c not in ("season", "team")], ["season"]).count()))
    weather = _weather_table(spark, root)
    counts.append(("weather", weather.count()))
    spark.createDataFrame(counts, "table_name string, rows bigint").withColumn(
        "loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{base}/_loads")
    return feeds.games_missing_weather(inp.games, inp.table("venues"), weather)


def build_feature_layer(spark, root):
    """Build and store the team-game, team-season, context and environment tables, then check them.

    Tables are written under the shared folder in dependency order (each
    write also cuts the lineage for the next step); the result lists each
    table's row count and its check violations.
    """
    inp = Inputs(spark, root)
    base = f"{workspace(spark, root)}/features"
    built = {}
    for name, frame in (("game_team_features", lambda: game_team_features_frame(inp)),
                        ("team_season_features", lambda: team_season_features_frame(inp)),
                        ("team_season_context", lambda: team_season_context(spark, root)),
                        ("game_environment", lambda: game_environment(spark, root))):
        frame().write.mode("overwrite").partitionBy("season").parquet(f"{base}/{name}")
        built[name] = spark.read.parquet(f"{base}/{name}")
    gtf = built["game_team_features"]
    checks = [
        ("game_team_features", "unique_game_team",
         gtf.groupBy("game_id", "team").count().where(F.col("count") > 1).count()),
        ("game_team_features", "two_rows_per_game",
         gtf.groupBy("game_id").count().where(F.col("count") != 2).count()),
        ("team_season_features", "unique_team_season",
         built["team_season_features"].groupBy("team", "season").count().where(F.col("count") > 1).count()),
        ("team_season_context", "unique_team_season",
         built["team_season_context"].groupBy("team", "season").count().where(F.col("count") > 1).count()),
        ("game_environment", "unique_game",
         built["game_environment"].groupBy("game_id").count().where(F.col("count") > 1).count()),
        ("game_environment", "travel_not_negative",
         built["game_environment"].where(F.col("travel_miles") < 0).count()),
    ]
    rows = {n: df.count() for n, df in built.items()}
    return spark.createDataFrame([(t, rows[t], c, int(v)) for t, c, v in checks],
                                 "table_name string, rows bigint, check string, violations bigint") \
        .withColumn("passed", F.col("violations") == 0)


MODEL_SCALED = ["last3_off_epa", "last3_def_epa", "last3_points_for",
                "last3_points_against", "opp_prior_rating", "elo_diff", "recruiting_3yr"]


def model_features(spark, root):
    """Scaled, imputed and capped team-game inputs for the score model.

    Every input is known before the game; only the scaling is fitted on all games. Order: join, impute trailing form from the
    team's earlier games, activate and cap the visitor's environment (the host's is 0), then
    z-score with sample SD clipped to +-3; the moments are stored.
    """
    inp = Inputs(spark, root)
    g = game_team_features_frame(inp)
    rec = agg.recruiting_three_year(inp.recruiting).select("team", F.col("year").alias("season"), "recruiting_3yr")
    g = g.join(rec, ["team", "season"], "left")
    for c in ("last3_off_epa", "last3_def_epa", "last3_points_for", "last3_points_against"):
        filled = windows.earlier_mean_impute(g.select("game_id", "team", "season", "game_date", c), c, later_games=False)
        g = g.drop(c).join(filled.withColumnRenamed("imputed", f"{c}_imputed"), ["game_id", "team"], "left")
    env = cap_and_activate(spark, root)
    g = g.join(env, "game_id", "left")
    for c in ("elevation", "travel", "tz", "cold", "rest"):
        g = g.withColumn(c, F.when(F.col("is_home"), F.lit(0.0)).otherwise(F.coalesce(F.col(c), F.lit(0.0))))
    moments = prepare.fit_moments(g, MODEL_SCALED, ddof=1).cache()
    moments.write.mode("overwrite").parquet(f"{workspace(spark, root)}/moments/model_features")
    z = prepare.apply_moments(g, moments, MODEL_SCALED, clip=3.0)
    return z.select("game_id", "team", "season", "week", "conference", "opponent", "is_home", "points_for",
                    *[F.coalesce(F.col(f"{c}_z"), F.lit(0.0)).alias(f"{c}_z") for c in MODEL_SCALED],
                    "elevation", "travel", "tz", "cold", "rest", F.coalesce("capped", F.lit(0)).alias("capped"))


# ------------------------------------------------------------------ screening


def rated_games(inp: Inputs, rating_lag: int = 0) -> DataFrame:
    """Completed regular-season games with spread, Elo difference and the
    rating difference from ``rating_lag`` seasons earlier (0 uses the same
    season's final ratings, which are not known before the game)."""
    g = inp.completed.where(F.col("seasonType") == "regular")
    r = inp.sp_ratings.select((F.col("season") + rating_lag).alias("season"), "team_name", "sp_rating")
    h = r.select("season", F.col("team_name").alias("homeTeam"), F.col("sp_rating").alias("home_rating"))
    a = r.select("season", F.col("team_name").alias("awayTeam"), F.col("sp_rating").alias("away_rating"))
    g = g.join(h, ["season", "homeTeam"], "left").join(a, ["season", "awayTeam"], "left")
    return g.select(F.col("id").alias("game_id"), "season", "week", "homeTeam", "awayTeam",
                    (F.col("homePoints") - F.col("awayPoints")).cast("double").alias("spread"),
                    (F.col("home_rating") - F.col("away_rating")).alias("rating_diff"),
                    (F.col("homePregameElo") - F.col("awayPregameElo")).alias("elo_diff"))


def rating_fit_frame(inp: Inputs, rating_lag: int = 0) -> DataFrame:
    """Games with the rating model's predicted spread and residual (per-season fit)."""
    g = rated_games(inp, rating_lag)
    coefs = regression.ols(g, "spread", ["rating_diff"], ["season"])
    return regression.residualize(g, coefs, "spread", ["rating_diff"], ["season"])


def rating_surplus_frame(inp: Inputs, min_games: int = 7, rating_lag: int = 0) -> DataFrame:
    fit = rating_fit_frame(inp, rating_lag).where(F.col("residual").isNotNull())
    sides = fit.select("game_id", "season", "week", F.inline(F.array(
        F.struct(F.col("homeTeam").alias("team"), F.lit(True).alias("is_home"), F.col("residual").alias("surplus")),
        F.struct(F.col("awayTeam").alias("team"), F.lit(False).alias("is_home"),
                 (-F.col("residual")).alias("surplus")))))
    ctd = windows.mean_to_date(sides, {"surplus_ctd": F.col("surplus")})
    ctd = ctd.withColumn("surplus_ctd", F.when(F.col("prior_games") >= min_games,
                                               F.coalesce(F.col("surplus_ctd"), F.lit(0.0))).otherwise(F.lit(0.0)))
    j = sides.select("game_id", "team", "is_home").join(ctd, ["game_id", "team"])
    g = j.groupBy("game_id", "season", "week").agg(
        F.max(F.when(F.col("is_home"), F.col("surplus_ctd"))).alias("home_surplus"),
        F.max(F.when(~F.col("is_home"), F.col("surplus_ctd"))).alias("away_surplus"),
        F.max(F.when(F.col("is_home"), F.col("prior_games"))).alias("home_prior_games"),
        F.max(F.when(~F.col("is_home"), F.col("prior_games"))).alias("away_prior_games"))
    return g.withColumn("surplus_delta", F.col("home_surplus") - F.col("away_surplus"))


def evaluate_forecasts(spark, root, fraction: float = 0.2):
    """Held-out evaluation of a rating-plus-Elo forecaster against a
    rating-only baseline: Brier score, calibration by probability tenth and
    spread error by final margin bucket, over all games, per season and by
    conference or non-conference game. Ratings are those of the season before,
    as a season's own are known only after it. Both are judged on the latest weeks, which
    hold a fifth of the games, and fitted on all games before them."""
    inp = Inputs(spark, root)
    week = F.struct("season", F.col("seasonType") == "postseason", "week").alias("played_in")
    g = rated_games(inp, rating_lag=1).join(inp.completed.select(F.col("id").alias("game_id"), "conferenceGame", week), "game_id")
    g = prepare.split_by_time(g.where("rating_diff is not null and elo_diff is not null"), F.col("played_in"), fraction)
    subgroups = {"all": F.lit("all"), "season": F.col("season"),
                 "conference_game": F.when(F.col("conferenceGame"), "conference").otherwise("non_conference")}
    return forecasts.evaluate(g, ["rating_diff", "elo_diff"], ["rating_diff"], subgroups)


def rating_surplus(spark, root):
    """Per game, home minus away mean-to-date surplus over the rating model (0 below seven games)."""
    return rating_surplus_frame(Inputs(spark, root))


def sign_agreement(spark, root):
    """How often the surplus signal has the sign of the rating model's miss, by week and miss size."""
    inp = Inputs(spark, root)
    fit = rating_fit_frame(inp).select("game_id", "residual")
    s = rating_surplus_frame(inp).join(fit, "game_id").where(
        F.col("residual").isNotNull() & (F.col("residual") != 0) & (F.col("surplus_delta") != 0))
    miss = F.abs(F.col("residual"))
    size = F.when(miss < 7, "under_7").when(miss < 14, "7_to_14").otherwise("14_plus")
    agree = (F.signum("residual") == F.signum("surplus_delta")).cast("double")
    per = s.groupBy("week", size.alias("miss_size")).agg(F.count(F.lit(1)).alias("n"),
                                                          F.avg(agree).alias("agreement"))
    overall = s.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.avg(agree).alias("agreement")) \
        .withColumn("miss_size", F.lit("all"))
    return per.unionByName(overall).select("week", "miss_size", "n", "agreement")


def predictor_crossover(spark, root):
    """Adjusted R² of each predictor set by week, gain over the rating baseline, first crossover week."""
    inp = Inputs(spark, root)
    g = rated_games(inp)
    rows = inp.team_rows_regular
    ctd = windows.mean_to_date(rows, {"ctd_margin": (F.col("points_for") - F.col("points_against")).cast("double")})
    sides = rows.select("game_id", "team", "is_home").join(ctd.select("game_id", "team", "ctd_margin"),
                                                           ["game_id", "team"])
    form = sides.groupBy("game_id").agg(
        (F.max(F.when(F.col("is_home"), F.col("ctd_margin"))) - F.max(F.when(~F.col("is_home"), F.col("ctd_margin"))))
        .alias("form_diff"))
    g = g.join(form, "game_id", "left")
    sets = {"rating": ["rating_diff"], "elo": ["elo_diff"], "form": ["form_diff"],
            "rating_form": ["rating_diff", "form_diff"]}
    fits = None
    for name, xs in sets.items():
        f = regression.ols(g, "spread", xs, ["week"]).where(F.col("term") == "intercept").select(
            F.lit(name).alias("predictor_set"), "week", "n", "adj_r2")
        fits = f if fits is None else fits.unionByName(f)
    base = fits.where(F.col("predictor_set") == "rating").select("week", F.col("adj_r2").alias("_base"))
    out = fits.join(base, "week", "left").withColumn("gain", F.col("adj_r2") - F.col("_base"))
    first = out.where((F.col("gain") > 0) & (F.col("predictor_set") != "rating")).groupBy("predictor_set") \
        .agg(F.min("week").alias("first_crossover_week"))
    return out.join(first, "predictor_set", "left").select("predictor_set", "week", "n", "adj_r2", "gain",
                                                           "first_crossover_week")


SCAN_FEATURES = ["last3_off_epa", "last3_def_epa", "last3_win_pct", "last3_points_for", "last3_points_against",
                 "rest_days", "opp_prior_rating", "elo_diff"]
SCAN_TARGETS = ["points_for", "points_against"]


def conference_games_frame(inp: Inputs) -> DataFrame:
    rows = reshape.conference_games(inp.team_rows_regular)
    rows = rows.join(inp.completed.select(F.col("id").alias("game_id"), "kickoff"), "game_id")
    numbered = windows.position_in_season(rows, ["week", "kickoff", "game_id"], "conf_game_number")
    n = F.col("conf_game_number")
    band = F.when(n == 1, "1").when(n <= 4, "2-4").when(n <= 8, "5-8").when(n <= 12, "9-12")
    return numbered.withColumn("band", band)


def conference_games(spark, root):
    """Each team's conference games of a season in order, also an independent's against its partner conference."""
    return conference_games_frame(Inputs(spark, root)).select(
        "game_id", "season", "week", "team", "opponent", "conference", "points_for", "points_against",
        "conf_game_number", "band")


def signal_scan(spark, root):
    """Partial correlation of candidate features with points for and against,
    overall and by tier of the top division, conference and band of conference games, with signal flags."""
    inp = Inputs(spark, root)
    g = reshape.assign_tier(game_team_features_frame(inp))
    g = g.join(conference_games_frame(inp).select("game_id", "team", "band"), ["game_id", "team"], "left")
    top = F.col("conference").isin(*config.FBS_CONFERENCES)
    strata = {"all": F.lit("all"), "tier": F.when(top, F.col("tier")), "conference": F.col("conference"),
              "band": F.col("band")}
    return screening.signal_scan(g, SCAN_FEATURES, SCAN_TARGETS, CLOSE_CONTROLS, strata)


def feature_verdicts(spark, root):
    """Scope per feature and target, and one role and prior weight per
    feature, from ordered rules applied to the signal scan."""
    return screening.feature_verdicts(signal_scan(spark, root))


def consolidate_verdicts(spark, root):
    """Features that the screenings of points, of residual size and of style labels would model, in one list."""
    points = feature_verdicts(spark, root).select("feature", "role", "prior_weight").distinct()
    judged = {"points": points}
    for name, found, feature, role in (("variance", variance_signal(spark, root), "feature", "variance_input"),
                                       ("styles", category_effects(spark, root), "factor", "group_effect")):
        signal = found.groupBy(F.col(feature).alias("feature")).agg(F.max("signal").alias("signal"))
        judged[name] = signal.select(
            "feature", F.when(F.col("signal"), role).otherwise("do_not_model").alias("role"),
            F.when(F.col("signal"), "weak").otherwise("none").alias("prior_weight"))
    merged = [df.withColumn("screening", F.lit(name)) for name, df in judged.items()]
    return screening.consolidate(merged[0].unionByName(merged[1]).unionByName(merged[2]))


def variance_signal(spark, root, features=("rest_days", "last3_off_epa", "elo_diff", "opp_prior_rating")):
    """Whether a feature explains the absolute or squared residual of points scored."""
    inp = Inputs(spark, root)
    res = points_residuals_frame(inp).select("game_id", "team", "abs_residual", "sq_residual",
                                             *CLOSE_CONTROLS)
    feats = game_team_features_frame(inp).select("game_id", "team", *features)
    rows = res.join(feats, ["game_id", "team"])
    strata = {"all": F.lit("all")}
    scan = screening.signal_scan(rows, list(features), ["abs_residual", "sq_residual"], CLOSE_CONTROLS, strata)
    raw = screening.signal_scan(rows, list(features), ["abs_residual", "sq_residual"], [], strata)
    return scan.select("feature", "target", "n", F.col("r").alias("partial_r"), F.col("p").alias("partial_p"),
                       "signal").join(raw.select("feature", "target", F.col("r").alias("raw_r"),
                                                 F.col("p").alias("raw_p")), ["feature", "target"], "left")


def category_effects(spark, root):
    """Style-label effects on points after removing close-game efficiency within each season."""
    inp = Inputs(spark, root)
    rows = efficiency_rows(inp)
    coefs = regression.ols(rows, "points_for", CLOSE_CONTROLS, ["season"])
    res = regression.residualize(rows, coefs, "points_for", CLOSE_CONTROLS, ["season"])
    a = archetype_frame(spark, root, store=False).select("team", "season", "cluster")
    res = (res.join(a.withColumnRenamed("cluster", "offense_style"), ["team", "season"], "left")
           .join(a.select(F.col("team").alias("opponent"), "season", F.col("cluster").alias("opponent_style")),
                 ["opponent", "season"], "left")
           .join(inp.game_script.select("game_id", "team", "script"), ["game_id", "team"], "left"))
    return screening.category_effects(res, "residual", ["offense_style", "opponent_style", "script"])


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what a query returns, from ``plans/sql``."""
    from importlib import resources

    return resources.files("duelstat.plans").joinpath("sql", f"{name}.sql").read_text()


# ------------------------------------------------------------------ score models

MODEL_INPUTS = ["last3_off_epa", "last3_def_epa", "opp_prior_rating", "elo_diff", "recruiting_3yr"]
MODEL_FEATURES = [f"{c}_z" for c in MODEL_INPUTS]


def scaled_inputs(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Z-scores of the score model's inputs, clipped to +-3; a missing input counts as the mean."""
    z = prepare.apply_moments(rows, moments, MODEL_INPUTS, clip=3.0)
    return z.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in MODEL_FEATURES})


def model_rows(inp: Inputs) -> DataFrame:
    """Regular-season team games with pre-game inputs as z-scores (sample SD), whose moments are stored."""
    g = game_team_features_frame(inp).where(F.col("conference").isNotNull())
    rec = agg.recruiting_three_year(inp.recruiting).select("team", F.col("year").alias("season"), "recruiting_3yr")
    g = g.join(rec, ["team", "season"], "left")
    g = g.withColumn("is_home", F.col("is_home") & ~F.coalesce(F.col("neutral_site"), F.lit(False)))
    g = stage_table(g.select("game_id", "team", "opponent", "conference", "season", "week", "is_home", "points_for", *MODEL_INPUTS), "inputs")
    path = f"{workspace(inp.spark, inp.root)}/models/scaling"
    prepare.fit_moments(g, MODEL_INPUTS, ddof=1).write.mode("overwrite").parquet(path)
    z = scaled_inputs(g, inp.spark.read.parquet(path))
    return z.select("game_id", "team", "opponent", "conference", "season", "week", "is_home", "points_for", *MODEL_FEATURES)


def _spec(family: str, **kw) -> models.ModelSpec:
    return models.ModelSpec(family=family, features=kw.pop("features", MODEL_FEATURES), **kw)


def _fit_and_store(spark, root, spec: models.ModelSpec, rows: DataFrame | None = None, name: str | None = None):
    rows = rows if rows is not None else model_rows(Inputs(spark, root))
    eff = models.fit(rows, spec)
    path = f"{workspace(spark, root)}/models/{name or spec.family}"
    eff.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), rows


def fit_score_model(spark, root):
    """Log-normal points model: league, conference, attack, defense and home
    effects, pre-game slopes and one SD per conference (posterior modes)."""
    eff, _ = _fit_and_store(spark, root, _spec("lognormal"))
    return eff


def fit_count_model(spark, root):
    """Negative-binomial points model with one dispersion per conference."""
    eff, _ = _fit_and_store(spark, root, _spec("count"))
    return eff


def _scored(spark, root, family: str = "lognormal", rows: DataFrame | None = None) -> DataFrame:
    spec = _spec(family)
    eff, rows = _fit_and_store(spark, root, spec, rows)
    return models.predict(rows, eff, spec)


def predict_points(spark, root):
    """Expected points for each team game from the fitted log-normal model's effect tables."""
    return _scored(spark, root).select("game_id", "team", "opponent", "conference", "season",
                                       F.col("y").alias("points_for"), "predicted")


def mean_calibration_check(spark, root):
    """Predicted minus observed mean points per team (tolerance 2) and conference (tolerance 3)."""
    return models.mean_check(_scored(spark, root))


def dispersion_check(spark, root):
    """Observed against implied spread per conference, for both families."""
    rows = model_rows(Inputs(spark, root))
    ln = models.dispersion_check(_scored(spark, root, "lognormal", rows), "lognormal").withColumn("family", F.lit("lognormal"))
    nb = models.dispersion_check(_scored(spark, root, "count", rows), "count").withColumn("family", F.lit("count"))
    return ln.unionByName(nb).select("family", "conference", "measure", "n", "observed", "implied", "ratio")


MODEL_VARIANTS = {
    "lognormal_full": dict(family="lognormal"),
    "lognormal_no_team_effects": dict(family="lognormal", effects=("conference",)),
    "lognormal_no_features": dict(family="lognormal", features=()),
    "count_full": dict(family="count"),
}


def compare_model_variants(spark, root):
    """Fit model variants by family, dropped effects and dropped features, and tabulate their checks."""
    rows = model_rows(Inputs(spark, root))
    out = None
    for name, kw in MODEL_VARIANTS.items():
        kw = dict(kw)
        spec = _spec(kw.pop("family"), **kw)
        eff, _ = _fit_and_store(spark, root, spec, rows, name)
        scored = models.predict(rows, eff, spec)
        checks = models.mean_check(scored).groupBy("kind").agg(
            F.count(F.lit(1)).alias("levels"), F.count(F.when(F.col("passed"), 1)).alias("passed"),
            F.max(F.abs("gap")).alias("worst_gap"))
        team = checks.where(F.col("kind") == "team").select(
            F.col("passed").alias("teams_passed"), F.col("levels").alias("teams"), F.col("worst_gap").alias("team_worst"))
        conf = checks.where(F.col("kind") == "conference").select(
            F.col("passed").alias("conferences_passed"), F.col("levels").alias("conferences"),
            F.col("worst_gap").alias("conference_worst"))
        err = scored.agg(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("y"), 2))).alias("rmse"),
                         F.avg(F.abs(F.col("predicted") - F.col("y"))).alias("mae"))
        row = (err.withColumn("_k", F.lit(1)).join(team.withColumn("_k", F.lit(1)), "_k")
               .join(conf.withColumn("_k", F.lit(1)), "_k").drop("_k")
               .withColumn("variant", F.lit(name)).withColumn("family", F.lit(spec.family)))
        out = row if out is None else out.unionByName(row)
    return out.select("variant", "family", "rmse", "mae", "teams", "teams_passed", "team_worst", "conferences",
                      "conferences_passed", "conference_worst")


def _draws(spark, root) -> DataFrame:
    """Draws of every parameter of the log-normal model, written once because the checks read them several times."""
    return stage_table(models.sample_posterior(model_rows(Inputs(spark, root)), _spec("lognormal")), "draws")


def posterior_summary(spark, root):
    """Mean, SD, quantiles and 94% highest-density interval of each parameter's draws."""
    return models.summarize_draws(_draws(spark, root).where("parameter != 'energy'"))


def sampler_convergence(spark, root):
    """Split R-hat and bulk and tail effective sample sizes per parameter, and energy health, with pass flags."""
    return models.convergence(_draws(spark, root))


def predictive_checks(spark, root, draws: int = 100, seed: int = 7):
    """Whether observed statistics fall within the 5-95% band of replicated
    points, and the plausibility of replicated points.

    Each team game is replicated ``draws`` times from the fitted log-normal
    model (hash-seeded normal noise); statistics are computed per draw and
    conference, then compared with the observed ones.
    """
    scored = _scored(spark, root)
    rep = scored.select("game_id", "team", "conference", "eta", "scale", "y",
                        F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"))
    h1 = F.xxhash64(F.lit(seed), "game_id", "team", "draw")
    h2 = F.xxhash64(F.lit(seed + 1), "game_id", "team", "draw")
    u1 = (F.pmod(h1, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    u2 = (F.pmod(h2, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
    rep = rep.withColumn("y_rep", F.greatest(F.exp(F.col("eta") + F.col("scale") * z) - 1, F.lit(0.0)))
    per = rep.groupBy("conference", "draw").agg(
        F.avg("y_rep").alias("mean"), F.stddev_samp("y_rep").alias("sd"),
        F.avg((F.col("y_rep") > 49).cast("double")).alias("share_over_49"),
        F.avg((F.col("y_rep") <= 70).cast("double")).alias("share_0_70"))
    obs = scored.groupBy("conference").agg(
        F.avg("y").alias("mean"), F.stddev_samp("y").alias("sd"),
        F.avg((F.col("y") > 49).cast("double")).alias("share_over_49"),
        F.avg((F.col("y") <= 70).cast("double")).alias("share_0_70"))
    stats_ = ["mean", "sd", "share_over_49"]
    band = per.groupBy("conference").agg(
        *[F.percentile(s, [0.05, 0.95]).alias(f"_b_{s}") for s in stats_],
        F.avg("share_0_70").alias("plausible_share"))
    j = band.join(obs, "conference")
    long = j.select("conference", "plausible_share", F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).alias("observed"), F.col(f"_b_{s}")[0].alias("low"),
                 F.col(f"_b_{s}")[1].alias("high")) for s in stats_])))
    return long.select("conference", "statistic", "observed", "low", "high",
                       F.col("observed").between(F.col("low"), F.col("high")).alias("inside"),
                       "plausible_share", (F.col("plausible_share") >= 0.9).alias("plausible"))
