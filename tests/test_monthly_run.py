"""The monthly run equals a full rebuild, however the feed arrived and wherever it stopped."""

from pyspark.sql import functions as F

from attrition.operators import features as FE
from attrition.plans import retention as P
from attrition.sources import tables as T
from attrition.sources.activity import current_activity
from attrition.sources.current_table import CurrentActivityTable
from helpers import spark_rows


def test_refreshed_features_equal_a_full_build(spark, sf001, tmp_path):
    customers, labels, raw = T.customers(spark, sf001), T.churn_labels(spark, sf001), T.monthly_activity(spark, sf001)
    activity, table = CurrentActivityTable(spark, str(tmp_path / "activity")), str(tmp_path / "features")
    changed = customers.withColumn("age", F.col("age") + 1)
    for feed, people, merged in [(raw.where("loaded_at < '2025-07-01'"), customers, True),
                                 (raw.where("loaded_at < '2025-11-01'"), customers, False),  # stopped before the merge
                                 (raw, changed, True), (raw, changed, True)]:
        news = activity.news(feed).checkpoint()
        saved = P.refresh_features(spark, activity, news, table, people, labels)
        if merged and not news.isEmpty():
            activity.merge_keyed(news)
    assert news.isEmpty()
    assert spark_rows(saved) == spark_rows(FE.customer_features(current_activity(raw), changed, labels))


def test_action_list_is_repeatable_and_names_the_latest_contact(spark, sf001):
    first = P.monthly_retention_run(spark, sf001)
    rows = spark_rows(first)
    assert rows == spark_rows(P.monthly_retention_run(spark, sf001))
    members = FE.customer_features(current_activity(T.monthly_activity(spark, sf001)), T.customers(spark, sf001), T.churn_labels(spark, sf001))
    complete = members.where("coalesce(is_churned, 0) = 0").dropna(subset=list(FE.NUMERIC_FEATURES))
    assert {r[0] for r in rows} == {r[0] for r in complete.select("customer_id").collect()}
    latest = {}
    for c in T.retention_contacts(spark, sf001).collect():
        latest[c.customer_id] = max(latest.get(c.customer_id, (c.contacted_at, -1)), (c.contacted_at, c.contact_id, c.offer and c.offer.strip().lower()))
    for r in first.collect():
        when, _, offer = latest.get(r.customer_id, (None, None, None))
        assert (r.last_contacted_at, r.last_offer) == (when, offer)
        assert 0 <= r.churn_probability <= 1
