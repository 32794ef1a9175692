"""The one-row-per-customer churn feature table.

Each customer's newest six current-activity rows (ranks, not calendar months)
feed window totals and means; ranks 1-3 versus 4-6 give the spend and
transaction trend ratios.  Everything is one conditional aggregate over the
ranked rows -- a single shuffle by customer -- rather than three sibling
aggregates joined back together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.exact import pct, round_double_mean
from attrition.functions.split import split_label
from attrition.operators.windows import by_month, newest_first_rank

FEATURE_COLUMNS = (
    "customer_id", "avg_spend_last_6m", "total_spend_last_6m", "avg_txn_count_last_6m",
    "total_support_calls_last_6m", "rewards_redemptions_last_6m", "late_payments_last_6m",
    "months_of_data_available", "spend_trend_ratio", "txn_trend_ratio", "avg_spend_recent_3m",
    "age", "card_type", "home_state", "is_churned", "dataset_split",
)

# The ten numeric model inputs, in model order.
NUMERIC_FEATURES = (
    "avg_spend_last_6m", "total_spend_last_6m", "avg_txn_count_last_6m",
    "total_support_calls_last_6m", "rewards_redemptions_last_6m", "late_payments_last_6m",
    "spend_trend_ratio", "txn_trend_ratio", "avg_spend_recent_3m", "age",
)


def recent_activity(ca: DataFrame, months: int = 6, by: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Each customer's ``months`` newest rows with ``month_rank`` (1 = newest)."""
    return (ca.withColumn("month_rank", newest_first_rank(by))
            .filter(F.col("month_rank") <= months)
            .select(*by, "activity_month", "month_rank", "total_spend", "transaction_count",
                    "rewards_redeemed_flag", "customer_support_calls", "late_payment_flag"))


def _mean(c):
    """Mean of non-null values as a double, from an exact sum."""
    x = F.col(c) if isinstance(c, str) else c
    return F.sum(x).cast("double") / F.count(x)


def _ratio(recent: str, prior: str):
    """recent / prior when prior > 0, else 1.0 (also when either is NULL)."""
    r, p = F.col(recent), F.col(prior)
    return F.when((p > 0) & r.isNotNull(), r / p).otherwise(F.lit(1.0))


def activity_features(ca: DataFrame, window: int = 6, recent: int = 3, by: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Window totals, means and trend ratios per customer with current activity
    (or per ``by``, when ``ca`` holds several states of every customer)."""
    ranked = recent_activity(ca, window, by)
    is_recent = F.col("month_rank") <= recent
    is_prior = F.col("month_rank") > recent
    agg = ranked.groupBy(*by).agg(
        _mean("total_spend").alias("avg_spend_last_6m"),
        F.sum("total_spend").cast("double").alias("total_spend_last_6m"),
        _mean("transaction_count").alias("avg_txn_count_last_6m"),
        F.sum("customer_support_calls").cast("long").alias("total_support_calls_last_6m"),
        F.sum("rewards_redeemed_flag").cast("long").alias("rewards_redemptions_last_6m"),
        F.sum("late_payment_flag").cast("long").alias("late_payments_last_6m"),
        F.count(F.lit(1)).alias("months_of_data_available"),
        _mean(F.when(is_recent, F.col("total_spend"))).alias("_spend_recent"),
        _mean(F.when(is_prior, F.col("total_spend"))).alias("_spend_prior"),
        _mean(F.when(is_recent, F.col("transaction_count"))).alias("_txn_recent"),
        _mean(F.when(is_prior, F.col("transaction_count"))).alias("_txn_prior"),
    )
    return (agg.withColumn("spend_trend_ratio", _ratio("_spend_recent", "_spend_prior"))
            .withColumn("txn_trend_ratio", _ratio("_txn_recent", "_txn_prior"))
            .withColumn("avg_spend_recent_3m", F.coalesce(F.col("_spend_recent"), F.lit(0.0)))
            .drop("_spend_recent", "_spend_prior", "_txn_recent", "_txn_prior"))


def rolling_activity_features(ca: DataFrame, window: int = 6, recent: int = 3) -> DataFrame:
    """``activity_features`` as of every activity row: one row per
    (customer_id, activity_month) computed from that row and the
    ``window - 1`` rows before it.

    Row frames over one per-customer window replace the newest-first ranks:
    the current row and the ``recent - 1`` before it are the recent part,
    the rows before those the prior part.  A customer's latest row therefore
    has exactly the values of the feature table, and every earlier row the
    values the feature table had when that month was the latest.
    """
    order = by_month()
    w_all = order.rowsBetween(-(window - 1), Window.currentRow)
    w_recent = order.rowsBetween(-(recent - 1), Window.currentRow)
    w_prior = order.rowsBetween(-(window - 1), -recent)

    def mean_over(c, w):
        return F.sum(c).over(w).cast("double") / F.count(c).over(w)

    rows = ca.select(
        "customer_id", "activity_month",
        mean_over("total_spend", w_all).alias("avg_spend_last_6m"),
        F.sum("total_spend").over(w_all).cast("double").alias("total_spend_last_6m"),
        mean_over("transaction_count", w_all).alias("avg_txn_count_last_6m"),
        F.sum("customer_support_calls").over(w_all).cast("long").alias("total_support_calls_last_6m"),
        F.sum("rewards_redeemed_flag").over(w_all).cast("long").alias("rewards_redemptions_last_6m"),
        F.sum("late_payment_flag").over(w_all).cast("long").alias("late_payments_last_6m"),
        F.count(F.lit(1)).over(w_all).alias("months_of_data_available"),
        mean_over("total_spend", w_recent).alias("_spend_recent"),
        mean_over("total_spend", w_prior).alias("_spend_prior"),
        mean_over("transaction_count", w_recent).alias("_txn_recent"),
        mean_over("transaction_count", w_prior).alias("_txn_prior"),
    )
    return (rows.withColumn("spend_trend_ratio", _ratio("_spend_recent", "_spend_prior"))
            .withColumn("txn_trend_ratio", _ratio("_txn_recent", "_txn_prior"))
            .withColumn("avg_spend_recent_3m", F.coalesce(F.col("_spend_recent"), F.lit(0.0)))
            .drop("_spend_recent", "_spend_prior", "_txn_recent", "_txn_prior"))


def customer_features(ca: DataFrame, customers: DataFrame, labels: DataFrame,
                      train_fraction: float = 0.8, seed: int = 42, split_method: str = "hash") -> DataFrame:
    """The 16-column churn feature table, one row per customer with activity.

    Profile columns come unchanged from ``customers`` and the label from
    ``labels``; either is NULL when the customer is missing there.  The split
    is by default a hash of the key, so it is the same on every run and
    cluster size; ``split_method="rand"`` uses Spark's seeded ``rand``.
    """
    return with_profile(activity_features(ca), customers, labels, train_fraction, seed, split_method)


def with_profile(features: DataFrame, customers: DataFrame, labels: DataFrame,
                 train_fraction: float = 0.8, seed: int = 42, split_method: str = "hash") -> DataFrame:
    """The feature table from the activity features of each customer."""
    out = (features
           .join(customers.select("customer_id", "age", "card_type", "home_state"), "customer_id", "left")
           .join(labels.select("customer_id", "is_churned"), "customer_id", "left")
           .withColumn("dataset_split", split_label("customer_id", train_fraction, seed, split_method)))
    return out.select(*FEATURE_COLUMNS)


def split_label_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("dataset_split", "is_churned").agg(F.count(F.lit(1)).alias("customer_count"))


def split_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("dataset_split").agg(F.count(F.lit(1)).alias("customer_count"))


def split_churn_rate(features: DataFrame) -> DataFrame:
    """Customers and churn percent per split."""
    grouped = features.groupBy("dataset_split").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("is_churned").alias("_churned"),
        F.count("is_churned").alias("_labelled"),
    )
    return (grouped.withColumn("churn_rate_pct", pct("_churned", "_labelled"))
            .drop("_churned", "_labelled"))


def feature_means_by_label(features: DataFrame) -> DataFrame:
    """Mean trend ratios (3 places) and behaviour totals (2 places) per label."""
    return features.groupBy("is_churned").agg(
        round_double_mean("spend_trend_ratio", 3).alias("avg_spend_trend_ratio"),
        round_double_mean("txn_trend_ratio", 3).alias("avg_txn_trend_ratio"),
        round_double_mean("total_support_calls_last_6m", 2).alias("avg_support_calls"),
        round_double_mean("rewards_redemptions_last_6m", 2).alias("avg_rewards_redemptions"),
        round_double_mean("late_payments_last_6m", 2).alias("avg_late_payments"),
    )


# Rules a feature table must satisfy before training, with the test for a violating row.
VALIDATION_RULES = ("null_label", "null_numeric_feature", "ratio_above_cap",
                    "negative_spend_window", "no_customer_record", "duplicate_customer")


def feature_table_validation(features: DataFrame, cap: float = 5.0) -> DataFrame:
    """One row per rule with the number of violating rows (0 when none)."""
    any_null = F.lit(False)
    for c in NUMERIC_FEATURES:
        any_null = any_null | F.col(c).isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    row_tests = {
        "null_label": F.col("is_churned").isNull(),
        "null_numeric_feature": any_null,
        "ratio_above_cap": (F.col("spend_trend_ratio") > cap) | (F.col("txn_trend_ratio") > cap),
        "negative_spend_window": F.col("total_spend_last_6m") < 0,
        "no_customer_record": F.col("age").isNull() & F.col("card_type").isNull() & F.col("home_state").isNull(),
    }
    # Row rules are counted per customer first, so the duplicate-key rule
    # comes out of the same two-level aggregate instead of a second pass.
    per_key = features.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), *[count_if(t).alias(r) for r, t in row_tests.items()])
    row_rules = per_key.agg(
        *[F.sum(r).alias(r) for r in row_tests],
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).cast("long").alias("duplicate_customer"),
    )
    stacked = F.expr("stack(6, " + ", ".join(f"'{r}', {r}" for r in VALIDATION_RULES) + ") as (rule, violations)")
    return row_rules.select(stacked).select("rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
