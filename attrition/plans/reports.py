"""Report jobs: each reads the input tables from ``data_dir`` and returns a
DataFrame.  These are the behavioural analyses, cohort comparisons,
data-quality checks and approximate distributions; see the operators for the
exact rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import analyses as A
from attrition.operators import approx as X
from attrition.operators import quality as Q
from attrition.operators import ranking as R
from attrition.operators import sequences as S
from attrition.sources import tables as T
from attrition.sources.activity import current_activity

AS_OF = "2025-12-01"


def _ca(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_activity(T.monthly_activity(spark, data_dir))


# Profiling ------------------------------------------------------------------

def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of each input table."""
    return Q.table_row_counts(T.load_tables(spark, data_dir))


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per churn flag in the customer master, with percent."""
    return A.churn_distribution(T.customers(spark, data_dir))


def activity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw activity rows as stored."""
    return Q.activity_preview(T.monthly_activity(spark, data_dir))


def activity_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and SQL types of the raw activity table as it is stored."""
    return Q.describe_columns(spark.read.parquet(T.table_path(data_dir, "monthly_activity")))


# Behavioural analyses -------------------------------------------------------

def mom_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.mom_spend_change(_ca(spark, data_dir))


def declining_spend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.declining_spend_flags(_ca(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rfm_scores(_ca(spark, data_dir), AS_OF)


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.risk_segments(_ca(spark, data_dir))


def ticket_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ticket_reason_mix(T.support_tickets(spark, data_dir), T.churn_labels(spark, data_dir))


def spend_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.spend_trajectory(_ca(spark, data_dir), T.churn_labels(spark, data_dir))


def churn_rate_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_rate_by_segment(T.customers(spark, data_dir))


def third_top_spender_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.nth_top_spenders(T.customers(spark, data_dir), _ca(spark, data_dir), 3)


def rfm_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rfm_segment_distribution(R.rfm_scores(_ca(spark, data_dir), AS_OF))


def rfm_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rfm_churn_rate(R.rfm_scores(_ca(spark, data_dir), AS_OF), T.churn_labels(spark, data_dir))


def risk_segment_vs_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.risk_segment_vs_churn(A.risk_segments(_ca(spark, data_dir)), T.churn_labels(spark, data_dir))


def monthly_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_portfolio_kpis(_ca(spark, data_dir))


def spend_by_card_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.spend_by_card_type_month(_ca(spark, data_dir), T.customers(spark, data_dir))


def churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_rate_by_state(T.customers(spark, data_dir), T.churn_labels(spark, data_dir))


def churn_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_rate_by_age_band(T.customers(spark, data_dir), T.churn_labels(spark, data_dir))


def signup_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.signup_cohort_churn(T.customers(spark, data_dir), T.churn_labels(spark, data_dir))


def churn_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_rate_cube(T.customers(spark, data_dir), T.churn_labels(spark, data_dir))


def churn_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_month_counts(T.churn_labels(spark, data_dir))


def ticket_volume_by_month_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ticket_volume_by_month_and_class(T.support_tickets(spark, data_dir), T.churn_labels(spark, data_dir))


def churner_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churner_gap_check(_ca(spark, data_dir), T.churn_labels(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_360(T.customers(spark, data_dir), T.churn_labels(spark, data_dir), _ca(spark, data_dir),
                          T.support_tickets(spark, data_dir))


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.retention_target_list(_ca(spark, data_dir), T.churn_labels(spark, data_dir))


def longest_decline_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.longest_decline_run(_ca(spark, data_dir))


def late_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.late_payment_streaks(_ca(spark, data_dir))


def open_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.open_ticket_backlog(T.support_tickets(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_spenders(T.customers(spark, data_dir), _ca(spark, data_dir), 100)


def activity_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.activity_month_coverage(_ca(spark, data_dir))


# Data quality ---------------------------------------------------------------

def activity_resend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.activity_resend_count(T.monthly_activity(spark, data_dir))


def activity_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.activity_restatement_report(T.monthly_activity(spark, data_dir))


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_load_report(T.monthly_activity(spark, data_dir))


def activity_month_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.activity_month_quarantine_summary(T.monthly_activity(spark, data_dir))


def suspense_account_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.suspense_account_monthly(T.monthly_activity(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = T.load_tables(spark, data_dir)
    return Q.orphan_key_report(t["customers"], t["churn_labels"], t["monthly_activity"], t["support_tickets"])


def label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.label_disagreement(T.customers(spark, data_dir), T.churn_labels(spark, data_dir))


def customers_without_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.customers_without_activity(T.customers(spark, data_dir), _ca(spark, data_dir),
                                        T.churn_labels(spark, data_dir))


def card_type_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.card_type_cleanup(T.customers(spark, data_dir))


def ticket_reason_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.ticket_reason_cleanup(T.support_tickets(spark, data_dir))


# Approximate distributions -------------------------------------------------

def approx_spend_quantiles_by_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_spend_quantiles_by_card_type(_ca(spark, data_dir), T.customers(spark, data_dir))


def approx_active_accounts_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_active_accounts_per_month(T.monthly_activity(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_rfm_scores(_ca(spark, data_dir), AS_OF)


def approx_callers_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_callers_by_reason(T.support_tickets(spark, data_dir))


def heavy_activity_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.heavy_activity_accounts(T.monthly_activity(spark, data_dir))


def approx_median_spend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_median_spend_by_month(_ca(spark, data_dir))


# The full SQL analysis set ------------------------------------------------------

def analysis_set(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The profiling reports and eight behavioural analyses, as DataFrames.

    Current activity is derived once and checkpointed, so the six analyses
    that read it share one pass over the raw feed instead of six.
    """
    t = T.load_tables(spark, data_dir)
    ca = current_activity(T.monthly_activity(spark, data_dir)).checkpoint(eager=True)
    return {
        "table_row_counts": Q.table_row_counts(t),
        "churn_distribution": A.churn_distribution(t["customers"]),
        "activity_preview": Q.activity_preview(t["monthly_activity"]),
        "activity_schema": Q.describe_columns(t["monthly_activity"]),
        "mom_spend_change": A.mom_spend_change(ca),
        "declining_spend_flags": A.declining_spend_flags(ca),
        "rfm_scores": R.rfm_scores(ca, AS_OF),
        "risk_segments": A.risk_segments(ca),
        "ticket_reason_mix": A.ticket_reason_mix(t["support_tickets"], t["churn_labels"]),
        "spend_trajectory": A.spend_trajectory(ca, t["churn_labels"]),
        "churn_rate_by_card_type": A.churn_rate_by_segment(t["customers"]),
        "third_top_spender_by_card_type": A.nth_top_spenders(t["customers"], ca, 3),
    }


def write_analysis_set(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write profiling and the eight behavioural analyses, each as its own
    table under ``out_root``; returns (analysis, path, rows) read back."""
    from attrition.sources.sinks import save_table
    rows = []
    for name, df in analysis_set(spark, data_dir).items():
        path, n = save_table(df, f"{out_root}/{name}")
        rows.append((name, path, n))
    return spark.createDataFrame(rows, "analysis string, path string, rows long")


def churn_sql_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from attrition.sources.storage import dataset_root
    return write_analysis_set(spark, data_dir, f"{dataset_root(spark, data_dir)}/sql_report")
