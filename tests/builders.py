"""Small hand-built feed rows for tests. All teams, games and plays are made up."""

from __future__ import annotations

import datetime as dt

from duelstat.sources.feeds import GAME_FEED_SCHEMA, PLAY_FEED_SCHEMA

T0 = dt.datetime(2024, 9, 1, 12, 0, 0)


def game(id, season, week, home, away, hp, ap, start="2024-09-07T19:30:00.000Z", neutral=False, conf_game=True,
         home_conf="Alpha", away_conf="Alpha", venue=1, received=0, season_type="regular", elo=(1500.0, 1500.0)):
    return {
        "id": id, "season": season, "week": week, "seasonType": season_type, "startDate": start,
        "startTimeTBD": False, "neutralSite": neutral, "conferenceGame": conf_game, "attendance": 1000,
        "venueId": venue, "venue": f"V{venue}", "homeTeam": home, "homeConference": home_conf,
        "homePoints": hp, "awayTeam": away, "awayConference": away_conf, "awayPoints": ap,
        "homePregameElo": elo[0], "awayPregameElo": elo[1], "homePostgameElo": None, "awayPostgameElo": None,
        "excitementIndex": None, "receivedAt": T0 + dt.timedelta(hours=received),
    }


def games_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in GAME_FEED_SCHEMA.fields) for r in rows], GAME_FEED_SCHEMA)


def play(id, game_id, offense, defense, ppa, period=1, off_score=0, def_score=0, play_type="Rush", down=1,
         distance=10, gained=4, to_goal=60, drive="d1", season=2024, week=1, received=0, season_type="regular"):
    return {
        "id": id, "gameId": game_id, "driveId": drive, "driveNumber": 1, "playNumber": 1, "season": season,
        "week": week, "seasonType": season_type, "offense": offense, "offenseConference": "Alpha",
        "defense": defense, "defenseConference": "Alpha", "home": offense, "away": defense,
        "offenseScore": off_score, "defenseScore": def_score, "period": period,
        "clock": {"minutes": 10, "seconds": 0}, "yardline": 100 - to_goal, "yardsToGoal": to_goal, "down": down,
        "distance": distance, "yardsGained": gained, "scoring": False, "playType": play_type,
        "playText": "made-up play text", "ppa": ppa, "wallclock": None,
        "receivedAt": T0 + dt.timedelta(hours=received),
    }


def plays_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in PLAY_FEED_SCHEMA.fields) for r in rows], PLAY_FEED_SCHEMA)


def write_tables(spark, root, **tables):
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
