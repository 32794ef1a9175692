"""Steps that sort and group much get more tasks as their tables grow."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from attrition.operators import partitions
from attrition.operators.features import NUMERIC_FEATURES
from attrition.plans import modelling
from attrition.streaming import feeds


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)


def partitions_of(df) -> int:
    df.collect()
    return df.rdd.getNumPartitions()


def test_tickets_of_callers_are_dealt_by_rows(spark, small_tasks):
    tickets = spark.range(400).selectExpr("id as ticket_id", "id % 100 as customer_id")
    rows = feeds.tickets_of(tickets, spark.range(50).selectExpr("id as customer_id"))
    assert rows.count() == 200
    assert partitions_of(rows) == 40


def test_models_train_on_equal_shares_for_all_cores(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    shares = []
    monkeypatch.setattr(modelling.M, "fit_forest", lambda train, size: shares.extend(train.rdd.glom().map(len).collect()))
    monkeypatch.setattr(modelling.M, "fit_logistic", lambda train, weight: None)
    members = spark.range(0, 900, 1, 5).select(
        F.col("id").alias("customer_id"), *[(F.col("id") % 7).cast("double").alias(c) for c in NUMERIC_FEATURES],
        F.lit("Gold").alias("card_type"), (F.col("id") % 3 == 0).cast("int").alias("is_churned"),
        # The last of the stored partitions holds no training rows.
        F.when(F.col("id") < 720, "train").otherwise("test").alias("dataset_split"))
    assert modelling.fit(members).train_rows == 720
    cores = spark.sparkContext.defaultParallelism
    assert len(shares) % cores == 0 and len(shares) >= 720 / 100
    assert sum(shares) == 720 and max(shares) - min(shares) <= 5
