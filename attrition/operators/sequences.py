"""Runs and streaks within each customer's activity rows (gaps and islands).

Rows are taken in month order per customer; calendar gaps are ignored.  A
running count of run starts over a per-customer window labels each run, and an
aggregate per (customer, run) measures it -- all on one shuffle by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.windows import by_month, running

# Orders (length, end month) pairs as one long: the length, then the end
# month's day number (offset to stay positive for any realistic date).
_DAY_SPAN = 10_000_000
_DAY_OFFSET = 5_000_000


def _length_then_end(length="_len", end="_end"):
    return (F.col(length).cast("long") * F.lit(_DAY_SPAN)
            + F.unix_date(F.col(end)).cast("long") + F.lit(_DAY_OFFSET))


def longest_decline_run(ca: DataFrame) -> DataFrame:
    """Longest run of rows with strictly falling spend, and the month it ends.

    A NULL spend breaks runs and belongs to none; a single row is a run of 1.
    ``longest_run`` is 0 (and ``run_end_month`` NULL) when every spend is NULL.
    Ties go to the latest run.
    """
    spend = F.col("total_spend")
    prev = F.lag("total_spend").over(by_month())
    rows = ca.select("customer_id", "activity_month", "total_spend").withColumn("_prev", prev)
    continues = spend.isNotNull() & F.col("_prev").isNotNull() & (spend < F.col("_prev"))
    starts = F.when(spend.isNotNull() & ~continues, 1).otherwise(0)
    labelled = rows.withColumn("_run", F.sum(starts).over(running()))
    # Every row is kept: NULL-spend rows count 0 towards their group's length
    # and never set its end, so a customer whose spends are all NULL still
    # gets a row (length 0), with no second pass over the feed to list
    # customers.  Both aggregates reuse the partitioning by customer.
    runs = labelled.groupBy("customer_id", "_run").agg(
        F.count("total_spend").alias("_len"),
        F.max(F.when(spend.isNotNull(), F.col("activity_month"))).alias("_end"))
    best = runs.groupBy("customer_id").agg(
        F.max("_len").alias("_len"), F.max_by("_end", _length_then_end()).alias("_end"))
    return best.select("customer_id", F.col("_len").cast("int").alias("longest_run"),
                       F.col("_end").alias("run_end_month"))


def late_payment_streaks(ca: DataFrame) -> DataFrame:
    """Longest streak of consecutive late-payment rows (latest on ties) and
    the total number of late rows, for customers with any."""
    late = F.col("late_payment_flag") == 1
    prev_late = F.lag("late_payment_flag").over(by_month()) == 1
    rows = ca.select("customer_id", "activity_month", "late_payment_flag")
    starts = F.when(late & ~F.coalesce(prev_late, F.lit(False)), 1).otherwise(0)
    labelled = rows.withColumn("_streak", F.sum(starts).over(running()))
    streaks = (labelled.filter(late)
               .groupBy("customer_id", "_streak")
               .agg(F.count(F.lit(1)).alias("_len"),
                    F.min("activity_month").alias("_start"),
                    F.max("activity_month").alias("_end")))
    best = _length_then_end()
    return streaks.groupBy("customer_id").agg(
        F.max("_len").alias("_best_len"),
        F.max_by("_start", best).alias("_best_start"),
        F.max_by("_end", best).alias("_best_end"),
        F.sum("_len").cast("long").alias("late_rows"),
    ).select("customer_id", F.col("_best_len").cast("int").alias("longest_streak"),
             F.col("_best_start").alias("streak_start"), F.col("_best_end").alias("streak_end"),
             "late_rows")


def activity_month_coverage(ca: DataFrame) -> DataFrame:
    """First and last month, rows present and calendar months missing between.

    ``missing_months`` counts first days of months strictly between the first
    and last month that have no row for the customer.
    """
    # Rows are distinct months, so the first-day rows strictly inside the
    # span are all first-day rows less the first and last month when those
    # fall on day 1 -- plain aggregates, no per-customer window or sort.
    m = F.col("activity_month")
    grouped = ca.groupBy("customer_id").agg(
        F.min(m).alias("first_month"),
        F.max(m).alias("last_month"),
        F.count(F.lit(1)).alias("months_present"),
        F.sum(F.when(F.dayofmonth(m) == 1, 1).otherwise(0)).alias("_first_days"),
    )
    first_is_day1 = F.when(F.dayofmonth("first_month") == 1, 1).otherwise(0)
    last_is_other_day1 = F.when((F.dayofmonth("last_month") == 1)
                                & (F.col("last_month") != F.col("first_month")), 1).otherwise(0)
    grouped = grouped.withColumn("_present_inside", F.col("_first_days") - first_is_day1 - last_is_other_day1)
    # First days strictly between: from the 1st after first_month to the last 1st before last_month.
    lo = F.add_months(F.trunc("first_month", "month"), 1)
    hi = F.when(F.dayofmonth("last_month") == 1, F.add_months(F.col("last_month"), -1)).otherwise(
        F.trunc("last_month", "month"))
    span = (F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo)) + 1
    between = F.greatest(span, F.lit(0))
    return grouped.select("customer_id", "first_month", "last_month", "months_present",
                          (between - F.col("_present_inside")).cast("long").alias("missing_months"))
