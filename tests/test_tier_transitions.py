"""Features as of every activity row, and tier transitions between rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from attrition.operators import features as FE
from attrition.sources import tables as T
from attrition.sources.activity import current_activity
from helpers import spark_rows

COLUMNS = ["customer_id", "avg_spend_last_6m", "total_spend_last_6m", "avg_txn_count_last_6m",
           "total_support_calls_last_6m", "rewards_redemptions_last_6m", "late_payments_last_6m",
           "months_of_data_available", "spend_trend_ratio", "txn_trend_ratio", "avg_spend_recent_3m"]


def latest_rows(rolling):
    w = Window.partitionBy("customer_id").orderBy(F.col("activity_month").desc())
    return rolling.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*COLUMNS)


@pytest.mark.parametrize("cut", [None, "2025-06-01"])
def test_rolling_row_equals_feature_table_as_of_that_row(spark, sf001, cut):
    ca = current_activity(T.monthly_activity(spark, sf001))
    if cut is not None:
        ca = ca.filter(F.col("activity_month") <= F.to_date(F.lit(cut)))
    expected = spark_rows(FE.activity_features(ca).select(*COLUMNS))
    assert spark_rows(latest_rows(FE.rolling_activity_features(ca))) == expected


def test_rolling_rows_on_odd_tables(spark, odd):
    ca = current_activity(T.monthly_activity(spark, odd))
    assert spark_rows(latest_rows(FE.rolling_activity_features(ca))) == spark_rows(
        FE.activity_features(ca).select(*COLUMNS))


def test_latest_monthly_tier_equals_scoring_of_the_feature_table(spark, sf001):
    from attrition.plans import modelling
    tiers = modelling.monthly_tiers(spark, sf001)
    w = Window.partitionBy("customer_id").orderBy(F.col("activity_month").desc())
    latest = (tiers.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
              .select("customer_id", F.col("churn_probability").alias("p_row"), F.col("risk_tier").alias("t_row")))
    scored = modelling.churn_risk_scoring(spark, sf001).select(
        "customer_id", F.col("churn_probability").alias("p_test"), F.col("risk_tier").alias("t_test"))
    joined = scored.join(latest, "customer_id", "inner")
    rows = joined.collect()
    assert len(rows) == scored.count()
    assert all(abs(r["p_test"] - r["p_row"]) < 1e-12 and r["t_test"] == r["t_row"] for r in rows)
