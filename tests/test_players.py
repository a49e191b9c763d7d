"""Primary players from play text and their continuity, against a plain
pandas version. All names and plays are made up for the test."""

import re

import pandas as pd

from duelstat.operators import players
from tests.builders import play, plays_df


def _p(id, game, week, team, kind, text):
    r = play(id, game, team, "Z", 0.1, play_type=kind, week=week)
    r["playText"] = text
    return r


def _rows():
    rows = []
    n = 0

    def add(game, week, team, kind, text, k=1):
        nonlocal n
        for _ in range(k):
            n += 1
            rows.append(_p(f"{game}{n:05d}", game, week, team, kind, text))

    # Team A: Ann Lee starts (games 1-2), then Bo Kim takes over from game 4.
    for g, wk in ((1, 1), (2, 2)):
        add(g, wk, "A", "Pass Reception", "Ann Lee pass complete to Cy Dee for 5 yds", 6)
        add(g, wk, "A", "Sack", "  Ann   Lee sacked by Q R for a loss of 3 yards ", 2)   # extra white space
        add(g, wk, "A", "Pass Incompletion", "Bo Kim pass incomplete to Cy Dee", 2)
        add(g, wk, "A", "Rush", "Dan Fox run for 3 yds to the X 40", 5)
        add(g, wk, "A", "Rushing Touchdown", "Dan Fox 12 Yd Run (Ed Kick)", 1)
    add(3, 3, "A", "Pass Reception", "Ann Lee pass complete to Cy Dee for 5 yds", 5)
    add(3, 3, "A", "Pass Incompletion", "Bo Kim pass incomplete to Cy Dee", 5)
    for g, wk in ((4, 4), (5, 5), (6, 6)):
        add(g, wk, "A", "Pass Reception", "Bo Kim pass complete to Cy Dee for 5 yds", 8)
        add(g, wk, "A", "Pass Interception Return", "Ann Lee pass intercepted Q R return for 0 yds", 1)
        add(g, wk, "A", "Rush", "Dan Fox run for 3 yds to the X 40", 4)
    add(6, 6, "A", "Rush", None, 2)                          # NULL text is left out
    add(6, 6, "A", "Punt", "Pat Poe punt for 40 yds", 1)     # not a role play
    # Team B: a tie in the first games goes to the alphabetically first name.
    add(7, 1, "B", "Pass Reception", "Zed Roe pass complete to Y for 1 yds", 3)
    add(7, 1, "B", "Pass Reception", "Al Moe pass complete to Y for 1 yds", 3)
    return rows


def _brute(pdf, early_games=2):
    pat = {"passer": players.PASSER_PATTERN, "rusher": players.RUSHER_PATTERN}
    types = {r: set(t) for r, (t, _) in players.ROLES.items()}
    out = []
    for role in ("passer", "rusher"):
        d = pdf[pdf.playType.isin(types[role]) & pdf.playText.notna()].copy()
        if d.empty:
            continue
        text = d.playText.str.replace(r"\s+", " ", regex=True).str.strip()
        d["player"] = [(m.group(1) if (m := re.match(pat[role], t, re.I)) else None) for t in text]
        for (team, season), grp in d.groupby(["offense", "season"]):
            games = grp.groupby(["week", "gameId"]).size().reset_index(name="total")
            games["num"] = range(1, len(games) + 1)
            early_ids = set(games[games.num <= early_games].gameId)
            early = grp[grp.gameId.isin(early_ids)]
            counts = early.player.dropna().value_counts()
            best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
            base = counts[best] / len(early)
            prev_below = False
            for _, g in games.iterrows():
                share = (grp[grp.gameId == g.gameId].player == best).sum() / g.total
                below = g.num > early_games and share < 0.5 * base
                out.append((int(g.gameId), team, role, best, share, base, below, 0 if below and prev_below else 1))
                prev_below = below
    return pd.DataFrame(out, columns=["game_id", "team", "role", "primary_player", "primary_share",
                                      "baseline_share", "below_half", "continuity"])


def test_continuity_matches_brute_force(spark):
    raw = plays_df(spark, _rows())
    got = players.continuity(raw).toPandas()
    want = _brute(raw.toPandas())
    keys = ["game_id", "team", "role"]
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(want)
    assert list(got.primary_player) == list(want.primary_player)
    pd.testing.assert_series_equal(got.primary_share, want.primary_share, check_names=False)
    pd.testing.assert_series_equal(got.baseline_share, want.baseline_share, check_names=False)
    assert list(got.below_half) == list(want.below_half)
    assert list(got.continuity) == list(want.continuity)


def test_starter_change_breaks_continuity_after_two_games(spark):
    got = players.continuity(plays_df(spark, _rows())).toPandas()
    a = got[(got.team == "A") & (got.role == "passer")].sort_values("game_number")
    assert a.primary_player.unique().tolist() == ["Ann Lee"]
    assert a.continuity.tolist() == [1, 1, 1, 1, 0, 0]
    b = got[(got.team == "B") & (got.role == "passer")]
    assert b.primary_player.tolist() == ["Al Moe"]
