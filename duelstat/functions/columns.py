"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it
stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, dp: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitude).

    Sums and means of decimal-looking doubles carry binary noise (a mean of
    187.145 may come out as 187.14499999999998); rounding first at ``dp + 6``
    places removes it, so a decimal half always rounds away from zero."""
    return F.round(F.round(col_of(c), dp + 6), dp)


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0, dp: int | None = None) -> Column:
    """num * scale / den, NULL when the denominator is zero or NULL."""
    den_c = col_of(den).cast("double")
    out = F.when(den_c != 0, col_of(num).cast("double") * F.lit(scale) / den_c)
    return F.round(out, dp) if dp is not None else out


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 UTC text to a timestamp; NULL for blank, TBD or malformed text."""
    t = F.trim(col_of(text))
    formats = [
        "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
        "yyyy-MM-dd'T'HH:mm:ssXXX",
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "yyyy-MM-dd'T'HH:mmXXX",
    ]
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats])


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_of(ts), F.current_timezone()))


def local_hour(ts: str | Column, tz: str | Column) -> Column:
    """Hour of an instant on the wall clock of an IANA zone."""
    return F.hour(F.from_utc_timestamp(F.to_utc_timestamp(col_of(ts), F.current_timezone()), col_of(tz)))


def bucketize(c: str | Column, rules: Sequence[tuple[str, float, str]], otherwise: str | None) -> Column:
    """Labelled ranges. ``rules`` are (operator, edge, label) tried in order.

    Operators are ``>``, ``>=``, ``<`` and ``<=``; NULL input gives NULL.
    """
    x = col_of(c)
    ops = {">": x.__gt__, ">=": x.__ge__, "<": x.__lt__, "<=": x.__le__}
    expr = None
    for op, edge, label in rules:
        cond = ops[op](F.lit(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(otherwise))
    return F.when(x.isNotNull(), expr)


def map_values(c: str | Column, mapping: Mapping, value_type: str | None = None) -> Column:
    """Dictionary lookup as a map literal; unmapped keys give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    out = F.try_element_at(F.create_map(*pairs), col_of(c))
    return out.cast(value_type) if value_type else out


def haversine_miles(lat1, lon1, lat2, lon2, radius_m: float = 6378168.0, dp: int = 1) -> Column:
    """Great-circle distance in miles on a sphere, NULL if any input is NULL."""
    la1, lo1, la2, lo2 = (F.radians(col_of(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    # least() skips NULL, so the clamp is guarded to keep a missing input NULL.
    metres = F.lit(2 * radius_m) * F.asin(F.sqrt(F.when(a.isNotNull(), F.least(F.lit(1.0), a))))
    return F.round(metres / F.lit(1609.344), dp)


def wind_chill(t: str | Column, v: str | Column) -> Column:
    """NWS wind chill when T <= 50 F and wind >= 3 mph, else the temperature."""
    t, v = col_of(t), col_of(v)
    vp = F.pow(v, 0.16)
    formula = F.lit(35.74) + F.lit(0.6215) * t - F.lit(35.75) * vp + F.lit(0.4275) * t * vp
    return F.when(t.isNull(), None).when((t <= 50) & (v >= 3), formula).otherwise(t)


# Rothfusz regression coefficients of the NWS heat index, in order of the terms
# 1, T, H, TH, T^2, H^2, T^2H, TH^2, T^2H^2.
HEAT_INDEX_COEFFICIENTS = (
    -42.379, 2.04901523, 10.14333127, -0.22475541, -0.00683783,
    -0.05481717, 0.00122874, 0.00085282, -0.00000199,
)


def heat_index(t: str | Column, h: str | Column) -> Column:
    """Nine-term heat index when T > 80 F and humidity > 40, else the temperature."""
    t, h = col_of(t), col_of(h).cast("double")
    c = HEAT_INDEX_COEFFICIENTS
    poly = (F.lit(c[0]) + F.lit(c[1]) * t + F.lit(c[2]) * h + F.lit(c[3]) * t * h
            + F.lit(c[4]) * t * t + F.lit(c[5]) * h * h + F.lit(c[6]) * t * t * h
            + F.lit(c[7]) * t * h * h + F.lit(c[8]) * t * t * h * h)
    return F.when(t.isNull(), None).when((t > 80) & (h > 40), poly).otherwise(t)


def normal_cdf(z: str | Column, terms: int = 200) -> Column:
    """Standard normal distribution function as a JVM-side expression.

    Uses erf(x) = 2x/sqrt(pi) e^{-x^2} sum_n (2x^2)^n / (1*3*...*(2n+1)), whose
    terms are all positive. The series is summed in Horner form by one
    ``aggregate`` over a descending sequence, so the expression stays shallow
    whatever the number of terms; |x| > 6.5 saturates.
    """
    x = col_of(z).cast("double") / F.lit(math.sqrt(2.0))
    ax = F.least(F.abs(x), F.lit(6.5))
    a = F.lit(2.0) * ax * ax
    s = F.aggregate(F.sequence(F.lit(terms), F.lit(1), F.lit(-1)), F.lit(1.0),
                    lambda acc, n: F.lit(1.0) + a / (F.lit(2.0) * n + F.lit(1.0)) * acc)
    erf_abs = F.least(F.lit(1.0), F.lit(2.0 / math.sqrt(math.pi)) * ax * F.exp(-ax * ax) * s)
    erf = F.when(x < 0, -erf_abs).otherwise(erf_abs)
    return F.when(x.isNotNull(), F.lit(0.5) * (F.lit(1.0) + erf))


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinities become NULL (Spark orders NaN above every number)."""
    x = col_of(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def snake_case(name: str) -> str:
    """camelCase to snake_case, one underscore before each capital."""
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out).lstrip("_")


# Lanczos approximation of the gamma function, g = 7 with nine coefficients
# (the widely published set; relative error about 1e-15 for x >= 0.5).
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = (
    0.99999999999980993, 676.5203681218851, -1259.1392167224028,
    771.32342877765313, -176.61502916214059, 12.507343278686905,
    -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7,
)


def log_gamma(x: str | Column) -> Column:
    """ln Gamma(x) for x > 0 as a JVM-side expression.

    Small arguments use ln Gamma(x) = ln Gamma(x + 1) - ln x, so the series
    is only evaluated at x >= 1. Non-positive input gives NULL.
    """
    v = col_of(x).cast("double")
    shifted = F.when(v < 1.0, v + 1.0).otherwise(v)
    z = shifted - F.lit(1.0)
    c = LANCZOS_COEFFICIENTS
    a = F.lit(c[0])
    for i in range(1, len(c)):
        a = a + F.lit(c[i]) / (z + F.lit(float(i)))
    t = z + F.lit(LANCZOS_G + 0.5)
    lg = F.lit(0.5 * math.log(2 * math.pi)) + (z + F.lit(0.5)) * F.log(t) - t + F.log(a)
    lg = F.when(v < 1.0, lg - F.log(v)).otherwise(lg)
    return F.when(v > 0, lg)


def safe_corr(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation aggregate that is NULL, not an error, when either
    column is constant (Spark's ``corr`` divides by zero under ANSI mode)."""
    x, y = col_of(a).cast("double"), col_of(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    return F.when((sx > 0) & (sy > 0), F.covar_samp(xs, ys) / (sx * sy))
