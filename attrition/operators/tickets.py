"""Ticket-stream operators: daily reason counts and surge alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.dates import MICROS_PER_DAY, utc_date
from attrition.functions.text import reason_code
from attrition.operators.analyses import distinct_tickets

SURGE_DAYS = 30
SURGE_TICKETS = 3


def daily_reason_counts(tickets: DataFrame) -> DataFrame:
    """Distinct tickets and resolved tickets per UTC day and reason code."""
    t = distinct_tickets(tickets, "opened_at", "reason", "resolved")
    return t.groupBy(utc_date("opened_at").alias("ticket_day"), reason_code("reason").alias("reason_code")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.when(F.col("resolved") == 1, 1).otherwise(0)).cast("long").alias("resolved_tickets"))


def surge_alerts(tickets: DataFrame, days: int = SURGE_DAYS, threshold: int = SURGE_TICKETS) -> DataFrame:
    """First ticket per caller that is at least the ``threshold``-th within ``days``.

    A ticket at t triggers when the caller has ``threshold`` or more distinct
    tickets opened in (t - days, t]; the alert is the caller's earliest
    trigger, with that window's ticket count.

    Time is cut into ``days``-long buckets, and tickets at one instant are
    one weighted row.  A bucket holding ``threshold`` tickets always
    triggers within its first ``threshold`` instants (all of them lie within
    one window of each other).  So the caller's first alert falls in the
    first ``threshold`` instants of its bucket, and the bucket before it
    holds fewer than ``threshold`` tickets -- at most ``threshold - 1``
    instants, which are also its last ones.  Keeping only those rows per
    (caller, bucket) is therefore exact for the first alert, and both cuts
    are row-number limits that Spark applies before the shuffle: a window
    partition holds at most ``2 * threshold - 1`` rows however many tickets
    one caller opens.
    """
    span = days * MICROS_PER_DAY
    t = distinct_tickets(tickets.filter(F.col("customer_id").isNotNull()), "customer_id", "opened_at")
    instants = (t.groupBy("customer_id", F.unix_micros("opened_at").alias("_us"))
                .agg(F.count(F.lit(1)).alias("_c"), F.max("opened_at").alias("opened_at"))
                .withColumn("_bucket", F.floor(F.col("_us") / F.lit(span)).cast("long")))
    per_bucket = Window.partitionBy("customer_id", "_bucket")
    first = (instants.withColumn("_r", F.row_number().over(per_bucket.orderBy(F.col("_us").asc())))
             .filter(F.col("_r") <= threshold).drop("_r").withColumn("_home", F.lit(True)))
    last = (instants.withColumn("_r", F.row_number().over(per_bucket.orderBy(F.col("_us").desc())))
            .filter(F.col("_r") <= threshold - 1).drop("_r")
            .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_home", F.lit(False)))
    w = per_bucket.orderBy("_us").rangeBetween(-(span - 1), Window.currentRow)
    counted = first.unionByName(last).withColumn("_n", F.sum("_c").over(w)).filter(F.col("_home"))
    triggers = counted.filter(F.col("_n") >= threshold)
    found = triggers.groupBy("customer_id").agg(
        F.min_by("opened_at", "_us").alias("alert_at"),
        F.min_by("_n", "_us").alias("_n"))
    return found.select("customer_id", "alert_at", F.col("_n").cast("long").alias("tickets_in_window"))


def monthly_spend_cutoff(keyed_on_time: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Closed monthly spend from on-time current rows plus the late-row count.

    ``keyed_on_time`` holds the winning on-time row per (customer, month);
    ``late_rows`` the distinct rows loaded after their month closed.
    """
    closed = keyed_on_time.groupBy(F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("closed_accounts"),
        F.sum("total_spend").cast("decimal(28,2)").alias("closed_spend"))
    late = late_rows.groupBy(F.col("month").alias("activity_month")).agg(F.count(F.lit(1)).alias("late_rows"))
    return closed.join(late, "activity_month", "full").select(
        "activity_month",
        F.coalesce("closed_accounts", F.lit(0)).cast("long").alias("closed_accounts"),
        F.when(F.col("closed_accounts").isNull(), F.lit(0)).otherwise(F.col("closed_spend"))
        .cast("decimal(28,2)").alias("closed_spend"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"))
