"""Chances of two independent scores, each one less than a log-normal variable.

A chance is the mean, over the second score, of the first score's chance to lie beyond what is still needed. The second score's
normal variable is summed over an even grid, which is accurate to far below a thousandth for smooth functions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_STEP = 0.1
_GRID = np.arange(-80, 81) * _STEP
_WEIGHTS = np.exp(-_GRID ** 2 / 2) * _STEP / math.sqrt(2 * math.pi)
_POINTS = np.linspace(-9, 9, 18_001)
_BELOW = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in _POINTS])
#: Halvings of the range in which a median lies.
_HALVINGS = 40


def chance_above(limit: np.ndarray, first: np.ndarray, second: np.ndarray, sign: int) -> np.ndarray:
    """Chance that the first score plus ``sign`` times the second exceeds ``limit``.

    ``first`` and ``second`` hold a row of mean and SD of ln(1 + score) each.
    """
    other = np.exp(second[:, :1] + second[:, 1:] * _GRID)
    needed = limit[:, None] + 1 + sign - sign * other
    with np.errstate(divide="ignore", invalid="ignore"):
        z = (np.log(needed) - first[:, :1]) / first[:, 1:]
    return np.where(needed > 0, 1 - np.interp(z, _POINTS, _BELOW), 1.0) @ _WEIGHTS


def median_score(first: np.ndarray, second: np.ndarray, sign: int) -> np.ndarray:
    """Median of the first score plus ``sign`` times the second."""
    high = 2 * np.exp(np.maximum(first[:, 0] + 8 * first[:, 1], second[:, 0] + 8 * second[:, 1]))
    low = -high
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        above = chance_above(middle, first, second, sign) > 0.5
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _sides(*columns: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    values = np.column_stack([c.to_numpy(float) for c in columns])
    return values[:, :2], values[:, 2:]


@F.pandas_udf(StructType([StructField(c, DoubleType()) for c in ("spread", "total")]))
def score_medians(home_mean: pd.Series, home_sd: pd.Series, away_mean: pd.Series, away_sd: pd.Series) -> pd.DataFrame:
    """Medians of home minus away and of the sum."""
    home, away = _sides(home_mean, home_sd, away_mean, away_sd)
    return pd.DataFrame({"spread": median_score(home, away, -1), "total": median_score(home, away, 1)})


def _line_chance(sign: int) -> Column:
    @F.pandas_udf(DoubleType())
    def chance(line: pd.Series, home_mean: pd.Series, home_sd: pd.Series, away_mean: pd.Series, away_sd: pd.Series) -> pd.Series:
        home, away = _sides(home_mean, home_sd, away_mean, away_sd)
        limit = line.to_numpy(float)
        found = chance_above(np.nan_to_num(limit), home, away, sign)
        return pd.Series([None if np.isnan(x) else float(p) for x, p in zip(limit, found)], dtype=object)

    return chance


#: Chance that home minus away, or the sum, exceeds a line; NULL without one.
margin_above, total_above = _line_chance(-1), _line_chance(1)
