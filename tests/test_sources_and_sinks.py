"""Catalog reads, snapshot formats, split methods and ordered previews."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from attrition.functions.split import split_label
from attrition.operators.quality import activity_preview
from attrition.sources import schemas
from attrition.sources.tables import load_table, use_namespace


def test_load_table_by_qualified_name_applies_declared_types(spark):
    rows = [(1, 30, " gold", "ny", dt.date(2020, 1, 1), 0), (2, None, None, None, None, None)]
    # age and the churn flag arrive as bigint; the declared schema makes them int
    df = spark.createDataFrame(rows, "customer_id bigint, age bigint, card_type string, home_state string, "
                                     "signup_date date, is_churned bigint")
    df.createOrReplaceGlobalTempView("customers")
    got = load_table(spark, "customers", namespace="global_temp")
    assert got.schema.simpleString() == schemas.CUSTOMERS.simpleString()
    assert sorted(r["customer_id"] for r in got.collect()) == [1, 2]


def test_use_namespace_sets_current_database(spark):
    use_namespace(spark, database="default")
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("method", ["hash", "rand"])
def test_split_methods_assign_about_the_train_fraction(spark, method):
    labels = spark.range(4000).select(split_label("id", 0.8, 42, method).alias("s")).groupBy("s").count()
    counts = {r["s"]: r["count"] for r in labels.collect()}
    assert set(counts) == {"train", "test"}
    assert abs(counts["train"] / 4000 - 0.8) < 0.03


def test_hash_split_does_not_depend_on_partitioning(spark):
    df = spark.range(500)
    one = {r["id"]: r["s"] for r in df.coalesce(1).select("id", split_label("id").alias("s")).collect()}
    many = {r["id"]: r["s"] for r in df.repartition(7).select("id", split_label("id").alias("s")).collect()}
    assert one == many


def test_unknown_split_method_is_rejected(spark):
    with pytest.raises(ValueError):
        split_label("id", method="stratified")


def test_preview_orders_before_taking_rows(spark):
    t = dt.datetime(2025, 2, 3)
    rows = [(i, "2025-01-01", Decimal(i), 1, 0, 0, 0, t) for i in (5, 3, 9, 1, 7)]
    raw = spark.createDataFrame(rows, schemas.MONTHLY_ACTIVITY)
    got = [r["customer_id"] for r in activity_preview(raw, 2, order_by=[F.col("customer_id").desc()]).collect()]
    assert got == [9, 7]
    assert activity_preview(raw, 3).count() == 3
