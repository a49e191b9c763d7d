import pandas as pd
import pytest
from pyspark.sql import functions as F

from duelstat.operators import plays as play_ops
from duelstat.sources import feeds
from tests.builders import play, plays_df


def _odd_plays(spark):
    rows = [
        play("1", 10, "A", "B", 0.5),
        play("2", 10, "A", "B", None),                       # NULL EPA is ignored
        play("3", 10, "B", "A", -0.2, period=4, off_score=40, def_score=0),  # blowout: not competitive
        play("4", 10, "B", "A", 1.0, period=5),               # overtime: not competitive
        play("5", 10, "A", "B", 2.0, received=0),
        play("5", 10, "A", "B", 9.0, received=5),             # later re-delivery with a corrected value
        play("6", 10, "A", "B", 0.1, received=0),
        play("6", 10, "A", "B", 0.1, received=0),             # exact copy
        play("7", 11, "C", "A", 0.3, season_type="postseason"),
    ]
    return plays_df(spark, rows)


def test_first_delivery_and_efficiency_match_brute_force(spark):
    raw = _odd_plays(spark)
    first = feeds.first_plays(raw, ["offense", "defense", "ppa", "period", "offenseScore", "defenseScore"])
    got = play_ops.game_efficiency(first).toPandas().set_index(["game_id", "team"]).sort_index()

    pdf = raw.toPandas().sort_values("receivedAt").drop_duplicates("id")
    pdf = pdf[pdf.seasonType == "regular"]
    margin = (pdf.offenseScore - pdf.defenseScore).abs()
    close = pdf.period.between(1, 4) & ~(((pdf.period >= 3) & (margin > 38)) | ((pdf.period == 4) & (margin > 28)))
    out = {}
    for team in ("A", "B"):
        o, d = pdf[pdf.offense == team], pdf[pdf.defense == team]
        out[(10, team)] = (o.ppa.mean(), o.ppa.count(), d.ppa.mean(), d.ppa.count(),
                           o[close[o.index]].ppa.mean(), d[close[d.index]].ppa.count())
    assert set(got.index) == {(10, "A"), (10, "B")}
    for key, (oe, on, de, dn, coe, cdn) in out.items():
        row = got.loc[key]
        assert row.off_epa == pytest.approx(oe) and row.off_plays == on
        assert row.def_epa == pytest.approx(de) and row.def_plays == dn
        assert row.close_off_epa == pytest.approx(coe, nan_ok=True) and row.close_def_plays == cdn
    # The corrected re-delivery of play 5 is ignored.
    assert got.loc[(10, "A")].off_epa == pytest.approx((0.5 + 2.0 + 0.1) / 3)


def test_classify_flags(spark):
    rows = [play("1", 1, "A", "B", 0.0, play_type="Rush", down=1, distance=10, gained=5),
            play("2", 1, "A", "B", 0.0, play_type="Pass Reception", down=2, distance=9, gained=25),
            play("3", 1, "A", "B", 0.0, play_type="Sack", down=3, distance=4, gained=-7),
            play("4", 1, "A", "B", 0.0, play_type="Rush", down=3, distance=2, gained=-1)]
    got = play_ops.classify_plays(plays_df(spark, rows)).orderBy("play_id").collect()
    assert [r.success for r in got] == [True, True, False, False]
    assert [r.standard_down for r in got] == [True, False, True, True]
    assert [r.passing_down for r in got] == [False, True, False, False]
    assert [r.explosive for r in got] == [False, True, False, False]
    assert [r.stuffed for r in got] == [False, False, False, True]
    assert [r.line_yards for r in got] == [4, None, None, 0]
    assert [r.is_sack for r in got] == [False, False, True, False]


def test_game_script_labels(spark):
    rows = [play(str(i), 1, "A", "B", 0.0, off_score=s, def_score=0) for i, s in enumerate([30, 20, 22])]
    rows += [play("b", 1, "B", "A", 0.0, off_score=0, def_score=30)]
    got = {r.team: r for r in play_ops.game_script(plays_df(spark, rows)).collect()}
    assert got["A"].avg_margin == pytest.approx(24.0) and got["A"].script == "dominant"
    assert got["B"].script == "large_deficit" and got["B"].script_ordinal == -2


def test_efficiency_plan_is_jvm_side(spark):
    first = feeds.first_plays(_odd_plays(spark), ["offense", "defense", "ppa", "period", "offenseScore",
                                                  "defenseScore"])
    plan = play_ops.game_efficiency(first)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
