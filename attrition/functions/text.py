"""Normalising free-form categorical text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticket reason is a code when, trimmed and lower-cased, it is 1 to 40
# letters or underscores; anything else non-null is a free-text note.
REASON_CODE_PATTERN = r"^[a-z_]{1,40}\z"
FREE_TEXT = "free_text"
MISSING = "missing"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_lower(c) -> Column:
    """Trim surrounding white space and lower-case; NULL stays NULL.

    ``trim`` in Spark removes spaces only, so the white-space class is
    stripped with a regular expression instead.
    """
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def strip_upper(c) -> Column:
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def canonical_card_type(c="card_type") -> Column:
    return strip_lower(c)


def canonical_state(c="home_state") -> Column:
    return strip_upper(c)


def reason_code(c="reason") -> Column:
    """Reason code, ``free_text`` for notes, ``missing`` for NULL."""
    s = strip_lower(c)
    return (F.when(_col(c).isNull(), F.lit(MISSING))
            .when(s.rlike(REASON_CODE_PATTERN), s)
            .otherwise(F.lit(FREE_TEXT)))
