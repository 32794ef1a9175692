"""Behavioural analyses over current activity, labels, customers and tickets.

Inputs are DataFrames: ``ca`` is current activity (see
``attrition.sources.activity.current_activity``), ``customers``, ``labels``
(churn_labels) and ``tickets`` (support_tickets) are the stored tables.
"Months" are a customer's activity rows, not calendar months: lags and
"latest three" skip gaps rather than filling them.

Results are not globally sorted unless the order is the feature (top-k);
a global sort of customer-level output is a full shuffle that a consumer
rarely needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.exact import pct, round_mean, round_ratio
from attrition.functions.text import canonical_card_type, canonical_state, strip_lower
from attrition.functions.dates import utc_month_start, whole_months_between
from attrition.operators.joins import join_lookup
from attrition.operators.windows import by_month, newest_first_rank

HIGH_RISK = "HIGH_RISK"
MEDIUM_RISK = "MEDIUM_RISK"
LOW_RISK = "LOW_RISK"


def distinct_tickets(tickets: DataFrame, *cols: str) -> DataFrame:
    """Each ticket once, with ``ticket_id`` and ``cols``.

    A ticket logged twice is stored as identical rows, so a plain
    ``distinct`` over the needed columns is exact; it is a hash aggregate
    with map-side combining and lets the scan read only those columns.
    """
    return tickets.select("ticket_id", *cols).distinct()


def mom_spend_change(ca: DataFrame) -> DataFrame:
    """Month-over-month spend change for every customer-month.

    ``prev_month_spend`` is the previous activity row's spend (gaps skipped);
    ``mom_pct_change`` is 100 x change / previous, rounded to 2 places, NULL
    when the previous spend is 0 or missing.
    """
    prev = F.lag("total_spend").over(by_month())
    out = (ca.select("customer_id", "activity_month", "total_spend")
           .withColumn("prev_month_spend", prev)
           .withColumn("mom_change", F.col("total_spend") - F.col("prev_month_spend")))
    return out.withColumn("mom_pct_change", round_ratio("mom_change", "prev_month_spend", 2, scale=100))


def declining_spend_flags(ca: DataFrame) -> DataFrame:
    """Flags rows that end two strict spend drops in a row (three falling values).

    Rows whose second lag is NULL (fewer than two earlier rows, or a NULL
    spend there) are left out; any other NULL gives flag 0.
    """
    s0 = F.col("total_spend")
    s1 = F.lag("total_spend", 1).over(by_month())
    s2 = F.lag("total_spend", 2).over(by_month())
    lagged = ca.select("customer_id", "activity_month",
                       s2.alias("spend_2_months_ago"), s1.alias("spend_1_month_ago"),
                       s0.alias("spend_this_month"))
    falling = ((F.col("spend_2_months_ago") > F.col("spend_1_month_ago"))
               & (F.col("spend_1_month_ago") > F.col("spend_this_month")))
    return (lagged.filter(F.col("spend_2_months_ago").isNotNull())
            .withColumn("declining_3_months_flag", F.when(falling, 1).otherwise(0).cast("int")))


def segment_rule(spend="spend_last_3_months", rewards="rewards_redeemed_last_3_months",
                 calls="support_calls_last_3_months", high: int = 500, medium: int = 1000):
    """HIGH_RISK: spend < high, no rewards and a support call; MEDIUM_RISK:
    spend < medium and no rewards; else LOW_RISK.  NULL spend fails both."""
    sp, no_rewards = F.col(spend), F.col(rewards) == 0
    return (F.when((sp < high) & no_rewards & (F.col(calls) >= 1), F.lit(HIGH_RISK))
            .when((sp < medium) & no_rewards, F.lit(MEDIUM_RISK))
            .otherwise(F.lit(LOW_RISK)))


def _recent_sums(months: int):
    """Sums over ranks 1..months; rows beyond contribute 0, not NULL."""
    recent = F.col("month_rank") <= months

    def recent_sum(c):
        return F.sum(F.when(recent, F.col(c)).otherwise(F.lit(0)))

    return [
        recent_sum("total_spend").cast("decimal(28,2)").alias("spend_last_3_months"),
        recent_sum("rewards_redeemed_flag").cast("long").alias("rewards_redeemed_last_3_months"),
        recent_sum("customer_support_calls").cast("long").alias("support_calls_last_3_months"),
    ]


def risk_segments(ca: DataFrame, months: int = 3, high: int = 500, medium: int = 1000) -> DataFrame:
    """Rule-based risk segment from each customer's latest ``months`` rows.

    Rows beyond the latest ``months`` contribute 0 to the sums (not NULL), so
    a customer with only NULL recent spend but older rows has spend 0; keeping
    one extra rank preserves that without reading the whole history, and the
    rank filter becomes a window group limit applied before the shuffle.
    """
    ranked = ca.withColumn("month_rank", newest_first_rank()).filter(F.col("month_rank") <= months + 1)
    agg = ranked.groupBy("customer_id").agg(*_recent_sums(months))
    return agg.withColumn("risk_segment", segment_rule(high=high, medium=medium))


def ticket_reason_mix(tickets: DataFrame, labels: DataFrame) -> DataFrame:
    """Ticket reasons of churned versus retained customers, with each reason's
    share of the class's tickets.  Reasons are compared trimmed and
    lower-cased; unlabelled or anonymous tickets drop out.

    Tickets are counted per (caller, reason) before the label join, so a
    caller who opens a large share of all tickets reaches the join as a few
    pre-aggregated rows rather than as one hot key.
    """
    t = (distinct_tickets(tickets.filter(F.col("customer_id").isNotNull()), "customer_id", "reason")
         .select("customer_id", strip_lower("reason").alias("reason")))
    per_caller = t.groupBy("customer_id", "reason").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_caller.join(labels.select("customer_id", "is_churned"), "customer_id", "inner")
    # Materialised once: the class totals below read the counts, not the tickets again.
    counts = (joined.groupBy("is_churned", "reason").agg(F.sum("_n").cast("long").alias("ticket_count"))
              .checkpoint(eager=True))
    totals = counts.groupBy("is_churned").agg(F.sum("ticket_count").alias("_class_total"))
    return (join_lookup(counts, totals, "is_churned")
            .withColumn("pct_of_tickets", pct("ticket_count", "_class_total"))
            .drop("_class_total"))


def spend_trajectory(ca: DataFrame, labels: DataFrame, months: int = 6) -> DataFrame:
    """Average spend by class at each of the last ``months`` rows, counted back
    from each customer's own latest row (position 1)."""
    ranked = (ca.select("customer_id", "activity_month", "total_spend")
              .withColumn("months_before_end", newest_first_rank())
              .filter(F.col("months_before_end") <= months))
    joined = ranked.join(labels.select("customer_id", "is_churned"), "customer_id", "inner")
    return (joined.groupBy("is_churned", "months_before_end")
            .agg(round_mean(F.sum("total_spend"), F.count("total_spend")).alias("avg_spend")))


def segment(by: str) -> Column:
    """A customer column to group by, its spellings unified where it has several."""
    return {"card_type": canonical_card_type, "home_state": canonical_state}.get(by, F.col)(by).alias(by)


def churn_rate_by_segment(customers: DataFrame, by: str = "card_type") -> DataFrame:
    """Customers, churners and churn rate per value of ``by`` from the customer master."""
    grouped = customers.groupBy(segment(by)).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("is_churned").cast("long").alias("churned_customers"),
    )
    return grouped.withColumn("churn_rate_pct", pct("churned_customers", "total_customers"))


def lifetime_spend(ca: DataFrame) -> DataFrame:
    """Per customer: sum of non-null spend over current activity (NULL if none)."""
    return ca.groupBy("customer_id").agg(F.sum("total_spend").cast("decimal(28,2)").alias("lifetime_spend"))


def nth_top_spenders(customers: DataFrame, ca: DataFrame, n: int = 3, by: str = "card_type") -> DataFrame:
    """Customers at exactly the n-th highest distinct lifetime spend in their segment.

    Spend is summed per customer before the join.  The rank filter lets Spark
    plan a partial window group limit, so each task keeps only its top ``n``
    distinct values per segment before the exchange -- the segments are
    few and each would otherwise be one huge window partition.
    """
    spend = lifetime_spend(ca)
    joined = spend.join(customers.select("customer_id", segment(by)), "customer_id", "inner")
    w = Window.partitionBy(by).orderBy(F.col("lifetime_spend").desc_nulls_last())
    return (joined.withColumn("_rank", F.dense_rank().over(w))
            .filter(F.col("_rank") == n)
            .select("customer_id", by, "lifetime_spend"))


def top_spenders(customers: DataFrame, ca: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime spend (ties by id)."""
    spend = lifetime_spend(ca).filter(F.col("lifetime_spend").isNotNull())
    joined = spend.join(customers.select("customer_id", canonical_card_type("card_type").alias("card_type")),
                        "customer_id", "inner")
    top = joined.orderBy(F.col("lifetime_spend").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("lifetime_spend").desc(), F.col("customer_id").asc()))
    return top.select(rank.alias("spend_rank"), "customer_id", "card_type", "lifetime_spend")


def monthly_portfolio_kpis(ca: DataFrame) -> DataFrame:
    """Active accounts, spend, transactions and average spend per month."""
    return ca.groupBy("activity_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("total_spend").cast("decimal(28,2)").alias("total_spend"),
        F.sum("transaction_count").cast("long").alias("total_transactions"),
        round_mean(F.sum("total_spend"), F.count("total_spend")).alias("avg_spend"),
    )


def spend_by_card_type_month(ca: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly spend per card type, for the trend panel of a dashboard."""
    joined = ca.join(customers.select("customer_id", canonical_card_type("card_type").alias("card_type")),
                     "customer_id", "inner")
    return joined.groupBy("card_type", "activity_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("total_spend").cast("decimal(28,2)").alias("total_spend"),
        round_mean(F.sum("total_spend"), F.count("total_spend")).alias("avg_spend"),
    )


def _labelled_customers(customers: DataFrame, labels: DataFrame) -> DataFrame:
    return customers.drop("is_churned").join(labels.select("customer_id", "is_churned"), "customer_id", "inner")


def _churn_rate(df: DataFrame, key_col, key_name: str) -> DataFrame:
    grouped = df.groupBy(key_col.alias(key_name)).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("is_churned").cast("long").alias("churned"),
    )
    return grouped.withColumn("churn_rate_pct", pct("churned", "customers"))


def churn_rate_by_state(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Churn rate per home state (trimmed, upper-cased) using the label table."""
    return _churn_rate(_labelled_customers(customers, labels), canonical_state("home_state"), "home_state")


# Age bands, lower bound inclusive; below 18 or unknown (0 is a legacy code) is 'unknown'.
AGE_BANDS = [(18, 24, "18-24"), (25, 34, "25-34"), (35, 44, "35-44"), (45, 54, "45-54"), (55, 64, "55-64")]


def age_band(c="age"):
    age = F.col(c)
    expr = F.when(age.isNull() | (age < 18), F.lit("unknown"))
    for lo, hi, name in AGE_BANDS:
        expr = expr.when((age >= lo) & (age <= hi), F.lit(name))
    return expr.otherwise(F.lit("65+"))


def churn_rate_by_age_band(customers: DataFrame, labels: DataFrame) -> DataFrame:
    return _churn_rate(_labelled_customers(customers, labels), age_band("age"), "age_band")


def signup_cohort_churn(customers: DataFrame, labels: DataFrame) -> DataFrame:
    return _churn_rate(_labelled_customers(customers, labels),
                       F.year("signup_date").cast("int"), "signup_year")


def churn_rate_cube(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Churn rate and lift over the overall rate for every combination of card
    type, home state, age band and signup year, with all subtotals.

    ``dimensions`` names the columns a row is grouped by; the others are NULL,
    as are missing values, which form groups of their own.
    """
    dims = {"card_type": canonical_card_type("card_type"), "home_state": canonical_state("home_state"),
            "age_band": age_band("age"), "signup_year": F.year("signup_date").cast("int")}
    rows = _labelled_customers(customers, labels).select("is_churned", *[c.alias(name) for name, c in dims.items()])
    cube = rows.cube(*dims).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("is_churned").cast("long").alias("churned"),
        F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in dims]).alias("dimensions"))

    def overall(c):  # The window holds one row per group, not per customer.
        return F.max(F.when(F.col("dimensions") == "", F.col(c))).over(Window.partitionBy())

    wide = cube.withColumns({"_all": overall("customers"), "_all_churned": overall("churned")})
    return wide.select("dimensions", *dims, "customers", "churned", pct("churned", "customers").alias("churn_rate_pct"),
                       round_ratio(F.col("churned") * F.col("_all"), F.col("customers") * F.col("_all_churned")).alias("lift"))


def churn_month_counts(labels: DataFrame) -> DataFrame:
    """Churners per churn month with the running total and share of all churners.

    The window runs over the aggregated months only (a few rows), not over
    customers.
    """
    counts = labels.filter(F.col("is_churned") == 1).groupBy("churn_month").agg(
        F.count(F.lit(1)).alias("churners"))
    running = F.sum("churners").over(Window.orderBy(F.col("churn_month").asc_nulls_last())
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("churners").over(Window.partitionBy())
    return counts.select(
        "churn_month", "churners",
        F.when(F.col("churn_month").isNull(), F.col("churners")).otherwise(running).cast("long")
        .alias("cumulative_churners"),
        pct(F.col("churners"), total).alias("share_pct"),
    )


def churn_distribution(customers: DataFrame) -> DataFrame:
    """Count and percent of customers per churn flag (NULL its own row)."""
    counts = customers.groupBy("is_churned").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return counts.select("is_churned", "cnt", pct(F.col("cnt"), total).alias("pct"))


def risk_segment_vs_churn(segments: DataFrame, labels: DataFrame) -> DataFrame:
    joined = segments.join(labels.select("customer_id", "is_churned"), "customer_id", "inner")
    return _churn_rate(joined, F.col("risk_segment"), "risk_segment")


def rfm_churn_rate(rfm: DataFrame, labels: DataFrame) -> DataFrame:
    """Observed churn per RFM score combination; scores come from all customers."""
    joined = rfm.join(labels.select("customer_id", "is_churned"), "customer_id", "inner")
    grouped = joined.groupBy("recency_score", "frequency_score", "monetary_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("is_churned").cast("long").alias("churned"),
    )
    return grouped.withColumn("churn_rate_pct", pct("churned", "customers"))


def rfm_segment_distribution(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("recency_score", "frequency_score", "monetary_score").agg(
        F.count(F.lit(1)).alias("customer_count"))


def ticket_volume_by_month_and_class(tickets: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly tickets, callers and resolution rate of churned versus retained callers.

    Tickets are first reduced to one row per (caller, month), so a caller
    with a large share of all tickets is a handful of rows at the label join,
    and distinct callers are simply those rows counted.
    """
    t = distinct_tickets(tickets.filter(F.col("customer_id").isNotNull()), "customer_id", "opened_at", "resolved")
    per_caller = t.groupBy("customer_id", utc_month_start("opened_at").alias("ticket_month")).agg(
        F.count(F.lit(1)).alias("_tickets"),
        F.sum(F.when(F.col("resolved") == 1, 1).otherwise(0)).alias("_resolved"),
        F.count("resolved").alias("_known"),
    )
    joined = per_caller.join(labels.select("customer_id", "is_churned"), "customer_id", "inner")
    grouped = joined.groupBy("is_churned", "ticket_month").agg(
        F.sum("_tickets").cast("long").alias("tickets"),
        F.count(F.lit(1)).alias("callers"),
        F.sum("_resolved").alias("_resolved"),
        F.sum("_known").alias("_known"),
    )
    return (grouped.withColumn("resolved_pct", pct("_resolved", "_known"))
            .drop("_resolved", "_known"))


def churner_gap_check(ca: DataFrame, labels: DataFrame) -> DataFrame:
    """Months between a churner's last current activity and the recorded churn month."""
    last = ca.groupBy("customer_id").agg(F.max("activity_month").alias("last_month"))
    churners = labels.filter(F.col("is_churned") == 1).select("customer_id", "churn_month")
    joined = churners.join(last, "customer_id", "left")
    gap = whole_months_between(F.col("last_month"), F.col("churn_month"))
    return joined.groupBy(gap.alias("gap_months")).agg(F.count(F.lit(1)).alias("churners"))


def customer_360(customers: DataFrame, labels: DataFrame, ca: DataFrame, tickets: DataFrame) -> DataFrame:
    """One summary row per card member: profile, label, lifetime activity,
    tickets and rule segment.

    Lifetime totals and the rule segment come from one ranked pass over
    current activity; every side is one row per customer before it is joined.
    """
    ranked = ca.withColumn("month_rank", newest_first_rank())
    activity = ranked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.sum("total_spend").cast("decimal(28,2)").alias("lifetime_spend"),
        F.max("activity_month").alias("last_active_month"),
        *_recent_sums(3),
    ).withColumn("risk_segment", segment_rule())
    t = distinct_tickets(tickets.filter(F.col("customer_id").isNotNull()), "customer_id", "resolved").groupBy(
        "customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.when(F.col("resolved") == 0, 1).otherwise(0)).cast("long").alias("open_tickets"),
    )
    out = (customers.select("customer_id", "card_type", "home_state")
           .join(labels.select("customer_id", "is_churned"), "customer_id", "left")
           .join(activity, "customer_id", "left")
           .join(t, "customer_id", "left"))
    return out.select(
        "customer_id", "card_type", "home_state", "is_churned",
        F.coalesce("active_months", F.lit(0)).cast("long").alias("active_months"),
        "lifetime_spend", "last_active_month",
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce("open_tickets", F.lit(0)).cast("long").alias("open_tickets"),
        "risk_segment",
    )


def retention_target_list(ca: DataFrame, labels: DataFrame) -> DataFrame:
    """Active customers in a HIGH or MEDIUM rule segment whose newest activity
    row ends a three-row spend decline.

    Both tests read only each customer's newest rows, so one ranked pass
    (four ranks, limited before the shuffle) gives the segment sums, the
    newest month and the three newest spends.
    """
    ranked = ca.withColumn("month_rank", newest_first_rank()).filter(F.col("month_rank") <= 4)

    def spend_at(k):
        return F.max(F.when(F.col("month_rank") == k, F.col("total_spend")))

    per = ranked.groupBy("customer_id").agg(
        *_recent_sums(3),
        F.max(F.when(F.col("month_rank") == 1, F.col("activity_month"))).alias("latest_month"),
        spend_at(1).alias("_s0"), spend_at(2).alias("_s1"), spend_at(3).alias("_s2"),
    ).withColumn("risk_segment", segment_rule())
    declining = (F.col("_s2").isNotNull() & (F.col("_s2") > F.col("_s1")) & (F.col("_s1") > F.col("_s0")))
    active = labels.filter(F.col("is_churned") == 0).select("customer_id")
    return (per.filter(F.col("risk_segment").isin(HIGH_RISK, MEDIUM_RISK) & declining)
            .join(active, "customer_id", "left_semi")
            .select("customer_id", "risk_segment", "spend_last_3_months", "latest_month"))


def open_ticket_backlog(tickets: DataFrame) -> DataFrame:
    """Per identified caller: open and unknown-status tickets and the oldest of them."""
    t = distinct_tickets(tickets.filter(F.col("customer_id").isNotNull()), "customer_id", "opened_at", "resolved")
    not_closed = (F.col("resolved") == 0) | F.col("resolved").isNull()
    grouped = t.groupBy("customer_id").agg(
        F.sum(F.when(F.col("resolved") == 0, 1).otherwise(0)).cast("long").alias("open_tickets"),
        F.sum(F.when(F.col("resolved").isNull(), 1).otherwise(0)).cast("long").alias("unknown_tickets"),
        F.min(F.when(not_closed, F.col("opened_at"))).alias("oldest_open_at"),
        F.count(F.lit(1)).alias("total_tickets"),
    )
    return grouped.filter((F.col("open_tickets") + F.col("unknown_tickets")) > 0)
