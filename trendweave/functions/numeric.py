"""Numeric expressions: half-even rounding, safe division, peak percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent, as accepted by the parsers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 0) -> Column:
    """Round half to even on the binary value, like NumPy's ``round``.

    ``rint(x * 10^d) / 10^d`` keeps the arithmetic in doubles; Spark's
    ``bround`` rounds the decimal text instead and disagrees on ties.
    """
    c = col_of(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_div(num, den) -> Column:
    """num / den, null when the denominator is 0 or null (never raises in ANSI mode)."""
    return F.try_divide(col_of(num), col_of(den))


def pct_of_peak(value, peak, scale: float = 100.0) -> Column:
    """value / peak * scale, with 0 for a null value or a zero/null peak."""
    return F.coalesce(F.try_divide(col_of(value), col_of(peak)) * F.lit(scale), F.lit(0.0))


def parse_number(text) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def coerce_numeric(text) -> Column:
    """Parse text as a number: trimmed text must parse fully; ``12%`` gives 0.12.

    Anything that does not parse, and null, gives null.
    """
    t = F.trim(col_of(text))
    is_pct = t.endswith("%")
    body = F.regexp_replace(t, "%$", "")
    return F.when(is_pct, parse_number(body) / F.lit(100.0)).otherwise(parse_number(t))
