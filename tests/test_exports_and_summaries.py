"""CSV exports, table descriptions, label means, forest, tiers and approximate
reports against results worked out by hand, in Python or by DuckDB."""

import csv
import glob
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators import approx, features, models, quality
from attrition.operators.features import NUMERIC_FEATURES
from attrition.plans import reports
from helpers import duckdb_rows

SCORES = [(1, 1, 0.6), (2, 0, 0.59), (3, 0, 0.3), (4, 1, 0.95), (5, 0, 0.2999), (6, 0, 0.7), (7, 0, 0.0)]


def test_columns_are_described_in_table_order(spark):
    df = spark.createDataFrame([], "b decimal(18,2), a bigint, c array<string>, d timestamp")
    assert [tuple(r) for r in quality.describe_columns(df).collect()] == [
        ("b", "decimal(18,2)", None), ("a", "bigint", None), ("c", "array<string>", None), ("d", "timestamp", None)]


def test_feature_means_by_label(spark):
    rows = [(1, 0.5, 1.0, 3.0, 1.0, 0.0), (1, 1.0, None, 4.0, 1.0, 1.0), (0, 0.0625, 2.0, 0.0, 5.0, 0.0), (None, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "is_churned int, spend_trend_ratio double, txn_trend_ratio double, total_support_calls_last_6m double, "
                                     "rewards_redemptions_last_6m double, late_payments_last_6m double")
    got = {r[0]: tuple(map(float, r[1:])) for r in features.feature_means_by_label(df).collect()}
    assert got == {1: (0.75, 1.0, 3.5, 1.0, 0.5), 0: (0.063, 2.0, 0.0, 5.0, 0.0), None: (1.0, 1.0, 1.0, 1.0, 1.0)}


def test_forest_learns_the_deciding_feature(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        x = [rng.random() for _ in NUMERIC_FEATURES]
        rows.append((i, int(x[2] > 0.8), x, 2.5 if x[2] > 0.8 else 0.625))
    train = spark.createDataFrame(rows, "customer_id long, label int, features array<double>, weight double")
    encoding = models.Encoding(("Gold",))
    forest = models.fit_forest(train, encoding.size, trees=20, depth=4)
    again = models.fit_forest(train, encoding.size, trees=20, depth=4)
    scored = models.churn_probability(forest, train, "features").select("label", "predicted", "churn_probability").collect()
    assert sum(r.label == r.predicted for r in scored) > 570
    assert [r.churn_probability for r in scored] == [r.churn_probability for r in models.churn_probability(again, train, "features").collect()]

    importance = models.feature_importance(forest, encoding, spark).collect()
    assert importance[0].feature == NUMERIC_FEATURES[2] and importance[0].importance > 0.5
    assert {r.feature for r in importance} == set(encoding.names) and sum(r.importance for r in importance) == pytest.approx(1)
    assert models.feature_importance(forest, encoding, spark, top=3).collect() == importance[:3]
    # The forest's importances are the mean of its trees' shares.
    shares = np.mean([t.featureImportances.toArray() for t in forest.trees], axis=0)
    assert {r.feature: r.importance for r in importance} == pytest.approx(dict(zip(encoding.names, shares / shares.sum())))

    for row, tree in zip(models.tree_summary(forest, spark).orderBy("tree_id").collect(), forest.trees, strict=True):
        assert row.leaves == tree.toDebugString.count("Predict:") and row.nodes == 2 * row.leaves - 1 and row.depth <= 4


def test_approximate_counts_are_close_to_exact_ones(spark, sf001):
    month = "coalesce(try_strptime(activity_month, '%Y-%m-%d'), try_strptime(activity_month, '%Y-%m'))::date"
    _, exact = duckdb_rows(sf001, f"select {month} m, count(distinct customer_id), count(*) from monthly_activity where {month} is not null group by m")
    got = {r[0]: r[1:] for r in reports.approx_active_accounts_per_month(spark, sf001).collect()}
    assert got.keys() == {m for m, *_ in exact}
    for m, accounts, rows in exact:
        assert got[m][1] == rows and got[m][0] == pytest.approx(accounts, rel=0.02)


def test_small_groups_of_callers_are_counted_exactly(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, *range(40)]), rng.choice([" Billing", "billing", "fraud"])) for i in range(300)]
    tickets = spark.createDataFrame([(i, c, reason) for i, c, reason in rows + rows[:50]], "ticket_id long, customer_id long, reason string")
    callers, count = defaultdict(set), Counter()
    for _, caller, reason in rows:
        if caller is not None:
            callers[reason.strip().lower()].add(caller)
            count[reason.strip().lower()] += 1
    got = {r[0]: (r[1], r[2]) for r in approx.approx_callers_by_reason(tickets).collect()}
    assert got == {reason: (len(callers[reason]), count[reason]) for reason in count}


def test_spend_quantiles_split_the_rows(spark):
    spend = list(range(1, 1001))
    random.Random(5).shuffle(spend)
    months = spark.createDataFrame([(i, s) for i, s in enumerate(spend)] + [(5000, None)], "customer_id long, s int").select(
        "customer_id", F.lit("2025-03-01").cast("date").alias("activity_month"), F.col("s").cast("decimal(18,2)").alias("total_spend"))
    [row] = approx.approx_median_spend_by_month(months).collect()
    assert row.rows == 1000 and float(row.median_spend) == pytest.approx(500, abs=1) and float(row.p90_spend) == pytest.approx(900, abs=1)
    customers = months.select("customer_id", F.lit(" gold").alias("card_type"))
    [row] = approx.approx_spend_quantiles_by_card_type(months, customers).collect()
    assert row.customers == 1000 and [float(v) for v in row[2:]] == pytest.approx([250, 500, 750, 950], abs=1)


def test_only_accounts_with_a_large_share_are_heavy(spark):
    rows = [(7,)] * 500 + [(8,)] * 4 + [(100 + i,) for i in range(4496)]
    got = approx.heavy_activity_accounts(spark.createDataFrame(rows, "customer_id long")).collect()
    assert {r.customer_id: (r.share, r.rows_estimate) for r in got} == {7: (0.1, 500), 8: (0.0008, 4)}
