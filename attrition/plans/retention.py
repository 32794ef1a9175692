"""Jobs of the retention desk: the monthly action list, survival, the outcome
of contacts, and feed drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import drift as D
from attrition.operators import features as FE
from attrition.operators import retention as R
from attrition.operators.features import FEATURE_COLUMNS, activity_features, with_profile
from attrition.plans.modelling import saved_forest
from attrition.sources import tables as T
from attrition.sources.activity import as_current, current_activity, merge_keyed
from attrition.sources.current_table import KEYED_COLUMNS, CurrentActivityTable
from attrition.sources.sinks import save_table
from attrition.sources.storage import dataset_root, read_latest
from attrition.streaming.scoring import score_features


def retention_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.survival_curve(T.customers(spark, data_dir), T.churn_labels(spark, data_dir))


def retention_offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.offer_uplift(T.retention_contacts(spark, data_dir), current_activity(T.monthly_activity(spark, data_dir)), T.churn_labels(spark, data_dir))


def offer_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.offer_outcomes(T.retention_contacts(spark, data_dir), current_activity(T.monthly_activity(spark, data_dir)), T.churn_labels(spark, data_dir))


def activity_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each behaviour's distribution moved from the month before."""
    return D.monthly_drift(current_activity(T.monthly_activity(spark, data_dir)))


def refresh_features(spark: SparkSession, activity: CurrentActivityTable, news: DataFrame, table: str,
                     customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Bring the saved feature table up to date with ``news`` (keyed rows not
    yet merged) and with the present profiles and labels; returns it as saved."""
    touched = news.select("customer_id").distinct()
    held = activity.keyed()
    rows = news if held is None else held.join(touched, "customer_id", "left_semi").select(*KEYED_COLUMNS).unionByName(news.select(*KEYED_COLUMNS))
    fresh = activity_features(as_current(merge_keyed(rows)))
    previous = read_latest(spark, table)
    if previous is not None:
        fresh = previous.join(touched, "customer_id", "left_anti").select(*fresh.columns).unionByName(fresh)
    path, _ = save_table(with_profile(fresh, customers, labels), table)
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def monthly_retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month's action list: every current member with their churn
    probability, action tier and latest contact.

    Works on the tables that earlier runs saved and creates those that are
    missing.  Loads that are new or newer than the saved ones are merged into
    current activity, the features of the customers they touch are refreshed
    and checked, and the saved forest scores all current members.  Every step
    can be repeated, so a run that stopped is simply started again.
    """
    root = f"{dataset_root(spark, data_dir)}/monthly_run"
    customers, labels = T.customers(spark, data_dir), T.churn_labels(spark, data_dir)
    activity = CurrentActivityTable(spark, f"{root}/current_activity")
    news = activity.news(T.monthly_activity(spark, data_dir)).checkpoint(eager=True)
    features = refresh_features(spark, activity, news, f"{root}/churn_features", customers, labels)
    # Merged last: until then, a repeated run finds the same news and refreshes the same customers.
    if not news.isEmpty():
        activity.merge_keyed(news)
    save_table(FE.feature_table_validation(features), f"{root}/feature_validation")
    forest, enc = saved_forest(spark, data_dir)
    members = features.where(F.coalesce(F.col("is_churned"), F.lit(0)) == 0)
    contacts = T.retention_contacts(spark, data_dir)
    actions = R.with_latest_contact(score_features(forest, enc, members), contacts)
    path, _ = save_table(actions, f"{root}/action_list")
    return spark.read.parquet(path)
