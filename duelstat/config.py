"""Football defaults for the generic head-to-head operators.

Operators take these as parameters; nothing else in the library hard-codes a
league, conference or team.
"""

from __future__ import annotations

# Top-division (FBS) conferences, then the second-division (FCS) conferences;
# together they make up Division I.
FBS_CONFERENCES = (
    "Big Ten", "SEC", "ACC", "Big 12", "Mountain West",
    "Sun Belt", "American Athletic", "Mid-American",
    "Conference USA", "Pac-12", "FBS Independents",
)
FCS_CONFERENCES = (
    "CAA", "MVFC", "Big Sky", "SWAC", "Southern",
    "Southland", "NEC", "Patriot", "Big South-OVC",
    "MEAC", "Pioneer", "Ivy",
)
DIVISION_ONE_CONFERENCES = FBS_CONFERENCES + FCS_CONFERENCES

# Upper tier of the top division ("P4"); every other conference is the lower tier.
UPPER_TIER_CONFERENCES = ("ACC", "Big 12", "Big Ten", "SEC")

# Independents whose games against a partner conference count as conference games.
CONFERENCE_AFFILIATES = {"Notre Dame": "ACC"}
INDEPENDENT_CONFERENCE = "FBS Independents"

# Analysis pool: conferences never admitted, and (season, conference) pairs left out.
POOL_EXCLUDED_CONFERENCES = ("FBS Independents", "Pac-12")
POOL_EXCLUDED_CONFERENCE_SEASONS = (
    (2022, "American Athletic"), (2022, "Mountain West"), (2022, "Big 12"),
)
POOL_SEASONS = (2022, 2023, 2024, 2025)
POOL_WEEKS = (5, 14)

# US state to the IANA zone used when a venue has no zone of its own.
STATE_TIMEZONES = {
    "AL": "America/Chicago", "AK": "America/Anchorage", "AZ": "America/Phoenix",
    "AR": "America/Chicago", "CA": "America/Los_Angeles", "CO": "America/Denver",
    "CT": "America/New_York", "DE": "America/New_York", "FL": "America/New_York",
    "GA": "America/New_York", "HI": "Pacific/Honolulu", "ID": "America/Boise",
    "IL": "America/Chicago", "IN": "America/Indiana/Indianapolis", "IA": "America/Chicago",
    "KS": "America/Chicago", "KY": "America/New_York", "LA": "America/Chicago",
    "ME": "America/New_York", "MD": "America/New_York", "MA": "America/New_York",
    "MI": "America/Detroit", "MN": "America/Chicago", "MS": "America/Chicago",
    "MO": "America/Chicago", "MT": "America/Denver", "NE": "America/Chicago",
    "NV": "America/Los_Angeles", "NH": "America/New_York", "NJ": "America/New_York",
    "NM": "America/Denver", "NY": "America/New_York", "NC": "America/New_York",
    "ND": "America/Chicago", "OH": "America/New_York", "OK": "America/Chicago",
    "OR": "America/Los_Angeles", "PA": "America/New_York", "RI": "America/New_York",
    "SC": "America/New_York", "SD": "America/Chicago", "TN": "America/Chicago",
    "TX": "America/Chicago", "UT": "America/Denver", "VT": "America/New_York",
    "VA": "America/New_York", "WA": "America/Los_Angeles", "WV": "America/New_York",
    "WI": "America/Chicago", "WY": "America/Denver",
}
DEFAULT_TIMEZONE = "America/Chicago"

# Standard-time UTC offsets in hours (no daylight saving); unknown zones use -6.
TIMEZONE_OFFSETS = {
    "America/New_York": -5,
    "America/Detroit": -5,
    "America/Indiana/Indianapolis": -5,
    "America/Kentucky/Louisville": -5,
    "America/Chicago": -6,
    "America/Denver": -7,
    "America/Boise": -7,
    "America/Phoenix": -7,
    "America/Los_Angeles": -8,
    "America/Anchorage": -9,
    "Pacific/Honolulu": -10,
}
DEFAULT_OFFSET = -6

# Season statistics kept by the wide stats table: delivered camelCase name and column name.
TEAM_STAT_NAMES = (
    ("games", "games"),
    ("passAttempts", "pass_attempts"),
    ("passCompletions", "pass_completions"),
    ("passingTDs", "passing_t_ds"),
    ("passesIntercepted", "passes_intercepted"),
    ("rushingAttempts", "rushing_attempts"),
    ("rushingTDs", "rushing_t_ds"),
    ("thirdDowns", "third_downs"),
    ("thirdDownConversions", "third_down_conversions"),
    ("fourthDowns", "fourth_downs"),
    ("fourthDownConversions", "fourth_down_conversions"),
    ("penalties", "penalties"),
    ("fumblesLost", "fumbles_lost"),
    ("fumblesRecovered", "fumbles_recovered"),
    ("interceptions", "interceptions"),
    ("turnovers", "turnovers"),
    ("sacks", "sacks"),
    ("tacklesForLoss", "tackles_for_loss"),
    ("netPassingYards", "net_passing_yards"),
    ("rushingYards", "rushing_yards"),
    ("penaltyYards", "penalty_yards"),
    ("totalYards", "total_yards"),
    ("firstDowns", "first_downs"),
    ("possessionTime", "possession_time"),
    ("kickReturns", "kick_returns"),
    ("kickReturnYards", "kick_return_yards"),
    ("puntReturns", "punt_returns"),
    ("puntReturnYards", "punt_return_yards"),
    ("interceptionYards", "interception_yards"),
    ("interceptionTDs", "interception_t_ds"),
    ("fumblesLostOpponent", "fumbles_lost_opponent"),
)

# Play types, matched exactly.
RUSH_TYPES = ("Rush", "Rushing Touchdown")
PASS_TYPES = (
    "Pass Reception", "Pass Incompletion", "Passing Touchdown", "Sack",
    "Pass Completion", "Pass Interception Return",
)
SACK_TYPE = "Sack"
INTERCEPTION_TYPE = "Pass Interception Return"
FUMBLE_LOST_TYPE = "Fumble Recovery (Opponent)"
KICKOFF_TYPES = ("Kickoff",)

# Game-script labels by mean score margin, with their ordinal codes.
SCRIPT_RULES = (
    (">", 21, "dominant"),
    (">", 10, "comfortable"),
    (">=", -9, "competitive"),
    (">=", -21, "deficit"),
)
SCRIPT_OTHERWISE = "large_deficit"
SCRIPT_LABELS = ("dominant", "comfortable", "competitive", "deficit", "large_deficit")
SCRIPT_ORDINALS = {"dominant": 2, "comfortable": 1, "competitive": 0, "deficit": -1, "large_deficit": -2}

# Offensive style features used for clustering team-seasons.
STYLE_FEATURES = (
    "rush_rate", "success_rate", "epa_per_play", "standard_success", "passing_success",
    "explosive_rate", "stuff_rate", "sack_rate", "line_yards",
)

ELEVATION_SENTINEL = -1000000.0
METRES_TO_FEET = 3.28084
EARTH_RADIUS_M = 6378168.0
