"""The raw monthly activity feed: month validation and current state.

The feed is append-only and raw.  A (customer, month) can be restated by a
later load, some rows are re-sent verbatim, some arrive months late, and a few
carry an unreadable month.  Two views are derived here:

* the *valid* feed: every row whose month text is ``yyyy-MM-dd`` or ``yyyy-MM``
  (day 1) naming a real date, with the month parsed;
* *current activity*: one row per customer and month, the row with the latest
  ``loaded_at`` (ties broken by the smallest month text).  Every behavioural
  analysis and the feature table read current activity.

Current activity is an aggregate, not a window: ``min`` over a struct whose
first fields are the ordering keys picks the winning row.  Spark computes it
with partial (map-side) aggregation, so an account that books thousands of
rows per month -- the suspense account holds about a tenth of the feed -- is
collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE_COLUMNS = (
    "total_spend",
    "transaction_count",
    "rewards_redeemed_flag",
    "customer_support_calls",
    "late_payment_flag",
    "loaded_at",
)
CA_COLUMNS = ("customer_id", "activity_month") + VALUE_COLUMNS

# A month is "yyyy-MM-dd", or "yyyy-MM" meaning day 1, with nothing around it.
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?\z"


def parse_month(c="activity_month") -> Column:
    """Parsed month, or NULL when the text is not a real ``yyyy-MM[-dd]`` date.

    The anchored pattern fixes the exact shape (no surrounding white space,
    two-digit month and day); ``try_cast`` then rejects impossible dates such
    as 2025-02-30 or 2025-13-01 and reads ``yyyy-MM`` as the first of the
    month.  Casting is far cheaper than a pattern-based date parser.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(MONTH_PATTERN), s.try_cast("date"))


def with_parsed_month(raw: DataFrame) -> DataFrame:
    """Adds ``month`` (the parsed date or NULL); keeps the raw text."""
    return raw.withColumn("month", parse_month("activity_month"))


def valid_activity(raw: DataFrame) -> DataFrame:
    """Every row with a readable month, resends included; month as a date."""
    parsed = with_parsed_month(raw).filter(F.col("month").isNotNull())
    return parsed.select(
        "customer_id",
        F.col("month").alias("activity_month"),
        *VALUE_COLUMNS,
    )


def quarantined_activity(raw: DataFrame) -> DataFrame:
    """Rows whose month cannot be read, exactly as stored."""
    return with_parsed_month(raw).filter(F.col("month").isNull()).drop("month")


def keyed_feed(raw: DataFrame) -> DataFrame:
    """Valid rows as (customer_id, month, month_text, values...)."""
    return (with_parsed_month(raw).filter(F.col("month").isNotNull())
            .select("customer_id", "month", F.col("activity_month").alias("month_text"),
                    *VALUE_COLUMNS))


def load_order(loaded_at="loaded_at", month_text="month_text", prefer_short: bool = True) -> Column:
    """One long that orders a key's rows by load time, then by month text.

    A readable month has exactly two spellings -- ``yyyy-MM-dd``, and
    ``yyyy-MM`` for day 1 -- so the text tie-break is a single bit next to
    the load time in microseconds.  With ``prefer_short`` the ``yyyy-MM``
    spelling (the smaller text) gets the higher bit, so the largest value is
    the latest load and, among equal load times, the smallest text.
    """
    t = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    short = F.length(month_text) == 7
    bit = F.when(short if prefer_short else ~short, 1).otherwise(0)
    return F.unix_micros(t) * 2 + bit


def month_text_of(month="month", order="_order") -> Column:
    """The winning row's month text, recovered from its date and order bit."""
    short = (F.col(order) % 2) == 1
    return F.when(short, F.date_format(month, "yyyy-MM")).otherwise(F.date_format(month, "yyyy-MM-dd"))


def merge_keyed(keyed: DataFrame) -> DataFrame:
    """Reduce keyed rows to one winner per (customer_id, month).

    The winner has the latest ``loaded_at``; among rows loaded at the same
    instant the smallest month text wins (rows equal in key, text and load
    time are copies, so any of them is the winner).  Each value is taken
    with ``max_by`` on one long ordering key: every aggregation buffer is
    fixed-width, so Spark runs a hash aggregate with map-side combining and
    no sort, and a key with very many rows -- the suspense account -- is
    collapsed before the shuffle.  Keeping ``month_text`` in the output lets
    a later incremental merge apply the same rule.
    """
    order = load_order()
    merged = keyed.groupBy("customer_id", "month").agg(
        F.max(order).alias("_order"),
        *[F.max_by(c, order).alias(c) for c in VALUE_COLUMNS],
    )
    return merged.select("customer_id", "month", month_text_of().alias("month_text"), *VALUE_COLUMNS)


def as_current(merged: DataFrame) -> DataFrame:
    """Merged keyed rows in the current-activity shape."""
    return merged.select("customer_id", F.col("month").alias("activity_month"), *VALUE_COLUMNS)


def current_activity(raw: DataFrame) -> DataFrame:
    """Current activity (CA): one row per (customer_id, month), latest load wins.

    ``raw`` is the feed as stored, months as text.  Invalid months are skipped.
    """
    return as_current(merge_keyed(keyed_feed(raw)))
