"""Date helpers that do not depend on the session time zone.

Timestamps are instants; the feed defines months and days in UTC.  Going
through epoch microseconds keeps results identical whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


def month_end_micros(month) -> Column:
    """First instant (UTC) of the month after ``month``, in epoch micros."""
    nxt = F.add_months(F.trunc(_col(month), "month"), 1)
    return F.unix_date(nxt).cast("long") * F.lit(MICROS_PER_DAY)


def whole_days_between(start_micros, end_ts) -> Column:
    """Whole days from an instant to a timestamp, rounded down (can be negative)."""
    delta = F.unix_micros(_col(end_ts)) - _col(start_micros)
    return F.floor(delta.cast("decimal(20,0)") / F.lit(MICROS_PER_DAY)).cast("int")


def whole_months_between(start, end) -> Column:
    """Whole calendar months elapsed from ``start`` to ``end`` (dates).

    Counts month boundaries passed with the day of month taken into account:
    2025-01-31 to 2025-03-01 is 1 month.  Negative when ``end`` is earlier.
    """
    s, e = _col(start), _col(end)
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    forward_short = (months > 0) & (F.dayofmonth(e) < F.dayofmonth(s))
    backward_short = (months < 0) & (F.dayofmonth(e) > F.dayofmonth(s))
    return (F.when(forward_short, months - 1)
            .when(backward_short, months + 1)
            .otherwise(months)).cast("int")
