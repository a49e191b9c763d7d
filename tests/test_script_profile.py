"""Margin-bucket game profiles against a pandas version, and verdict rules.
All teams and plays are made up for the test."""

import math

import pandas as pd

from duelstat.operators import plays as play_ops
from tests.builders import play, plays_df


def _rows():
    return [
        play("1", 1, "A", "B", 0.5, off_score=0, def_score=0),
        play("2", 1, "A", "B", 1.5, off_score=14, def_score=0, play_type="Pass Reception"),
        play("3", 1, "A", "B", None, off_score=25, def_score=0),                 # NULL EPA still counts
        play("4", 1, "A", "B", 0.2, period=4, off_score=35, def_score=0),        # garbage time for A
        play("5", 1, "B", "A", -0.4, period=4, off_score=0, def_score=35),       # B trailing by 35 in Q4
        play("6", 1, "B", "A", 0.3, off_score=0, def_score=12, play_type="Sack"),
        play("7", 1, "A", "B", 9.0, play_type="Punt"),                            # not a scrimmage play
        play("8", 1, "A", "B", 0.1, off_score=None, def_score=3),                # no margin: left out
    ]


def _brute(pdf):
    scrim = pdf[pdf.playType.isin(["Rush", "Rushing Touchdown", "Pass Reception", "Pass Incompletion",
                                   "Passing Touchdown", "Sack", "Pass Completion", "Pass Interception Return"])]
    sides = []
    for _, r in scrim.iterrows():
        if pd.isna(r.offenseScore) or pd.isna(r.defenseScore):
            continue
        m = r.offenseScore - r.defenseScore
        sides.append((r.offense, True, m, r.ppa, r.playType in ("Rush", "Rushing Touchdown"), r.period))
        sides.append((r.defense, False, -m, r.ppa, None, r.period))
    s = pd.DataFrame(sides, columns=["team", "off", "m", "ppa", "rush", "period"])
    s = s[~((s.period == 4) & (s.m >= 28))]
    out = {}
    for team, g in s.groupby("team"):
        o = g[g.off]
        for name, lo, hi in play_ops.SCRIPT_BUCKETS:
            inb = (g.m >= (lo if lo is not None else -math.inf)) & (g.m <= (hi if hi is not None else math.inf))
            ob, db = g[g.off & inb], g[~g.off & inb]
            out[(team, f"{name}_plays")] = len(ob)
            out[(team, f"{name}_off_epa")] = ob.ppa.mean() if ob.ppa.notna().any() else None
            out[(team, f"{name}_def_epa")] = db.ppa.mean() if db.ppa.notna().any() else None
            out[(team, f"{name}_rush_rate")] = ob.rush.astype(float).mean() if len(ob) else None
            out[(team, f"{name}_pct")] = len(ob) / len(o) if len(o) else None
    return out


def test_bucket_games_match_brute_force(spark):
    raw = plays_df(spark, _rows())
    got = play_ops.script_bucket_games(raw).toPandas().set_index("team")
    want = _brute(raw.toPandas())
    for (team, col), v in want.items():
        g = got.loc[team, col]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            assert g is None or pd.isna(g), (team, col)
        else:
            assert abs(float(g) - float(v)) < 1e-12, (team, col, g, v)
