"""Exact rounding of ratios.

Reports round percentages and means half away from zero.  Rounding a double
(or a decimal quotient that Spark already rounded to a few places) can land on
the wrong side of a .5 boundary, so these helpers round the exact rational
num / den with decimal arithmetic only and convert to double at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,{s})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num, den, places: int = 2, scale: int = 1, num_scale: int = 6) -> Column:
    """``round(scale * num / den, places)`` half away from zero, as a double.

    ``num`` and ``den`` are exact values (integers or decimals).  The result is
    NULL when either is NULL or ``den`` is 0.  ``num_scale`` is the number of
    decimal places kept when ``num`` is cast to a wide decimal; inputs here are
    money (2 places) or counts, so 6 loses nothing.
    """
    n = _col(num).cast(_WIDE.format(s=num_scale))
    d = _col(den).cast(_WIDE.format(s=num_scale))
    factor = F.lit(scale * 10 ** places).cast("decimal(12,0)")
    a = F.abs(n) * factor
    b = F.abs(d)
    t = a * F.lit(2).cast("decimal(1,0)") + b
    u = b * F.lit(2).cast("decimal(1,0)")
    q = (t - t % u) / u  # exact: t - t % u is a multiple of u
    sign = F.signum(n) * F.signum(d)
    value = sign * q.cast("double") / F.lit(float(10 ** places))
    return F.when((d != 0) & n.isNotNull(), value)


def round_mean(total, count, places: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero; NULL for no values."""
    return F.when(_col(count) > 0, round_ratio(total, count, places))


def pct(part, whole, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return round_ratio(part, whole, places, scale=100)


def round_double_mean(values, places: int) -> Column:
    """Aggregate: mean of a double column, rounded half away from zero.

    Each term is first fixed to 12 decimal places so the sum, and hence the
    rounding, does not depend on the order Spark adds partial sums in.
    """
    fixed = _col(values).cast("decimal(30,12)")
    return round_mean(F.sum(fixed), F.count(fixed), places)


def bround_double(value, places: int) -> Column:
    """Round half to even, the rounding Python's ``round`` applies to metrics."""
    return F.bround(_col(value), places)
