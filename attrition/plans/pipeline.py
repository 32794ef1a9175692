"""Batch pipeline jobs that write maintained tables.

* ``ingest_activity`` validates the feed and writes the clean activity table
  and a quarantine of unreadable rows;
* ``upsert_activity`` merges the feed into the persistent current-activity
  table;
* ``build_feature_table`` writes the one-row-per-customer churn feature table;
* ``refresh_feature_table`` brings a saved feature table up to date with new
  activity, recomputing only the customers the new rows touch.

Tables are published as snapshots under the cluster's shared checkpoint
folder (see ``attrition.sources.storage``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import features as FE
from attrition.sources import tables as T
from attrition.sources.activity import current_activity, quarantined_activity, valid_activity
from attrition.sources.current_table import CurrentActivityTable
from attrition.sources.sinks import save_table
from attrition.sources.storage import dataset_root, read_latest, write_snapshot

log = logging.getLogger(__name__)


@dataclass
class IngestResult:
    clean_path: str
    quarantine_path: str
    valid_rows: int
    quarantined_rows: int


def ingest_activity(spark: SparkSession, raw: DataFrame, out_root: str) -> IngestResult:
    """Write every readable row (months parsed) and quarantine the rest.

    The raw month text is kept on quarantined rows.  Each run publishes new
    snapshots, replacing what readers see from earlier runs.
    """
    clean_path = write_snapshot(valid_activity(raw), f"{out_root}/activity_clean", ["activity_month"])
    quarantine_path = write_snapshot(quarantined_activity(raw), f"{out_root}/activity_quarantine")
    valid_n = spark.read.parquet(clean_path).count()
    bad_n = spark.read.parquet(quarantine_path).count()
    log.info("activity ingest: %d valid rows, %d quarantined", valid_n, bad_n)
    return IngestResult(clean_path, quarantine_path, valid_n, bad_n)


def activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean activity table written from the raw feed, read back."""
    res = ingest_activity(spark, T.monthly_activity(spark, data_dir), dataset_root(spark, data_dir))
    return spark.read.parquet(res.clean_path).select(
        "customer_id", "activity_month", "total_spend", "transaction_count", "rewards_redeemed_flag",
        "customer_support_calls", "late_payment_flag", "loaded_at")


def current_activity_table(spark: SparkSession, data_dir: str) -> CurrentActivityTable:
    return CurrentActivityTable(spark, f"{dataset_root(spark, data_dir)}/current_activity")


def activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the persistent current-activity table and read it back.

    Re-running merges the same rows again and leaves the table unchanged.
    """
    table = current_activity_table(spark, data_dir)
    table.merge(T.monthly_activity(spark, data_dir))
    return table.read()


# Feature table ---------------------------------------------------------------

@dataclass
class FeatureBuild:
    path: str
    rows: int
    split_counts: DataFrame
    split_label_counts: DataFrame


def build_feature_table(spark: SparkSession, ca: DataFrame, customers: DataFrame, labels: DataFrame,
                        table: str) -> FeatureBuild:
    """Compute and publish the churn feature table; reports come from the saved table."""
    feats = FE.customer_features(ca, customers, labels)
    path, n = save_table(feats, table)
    saved = spark.read.parquet(path)
    log.info("churn_features: %d rows saved to %s", n, path)
    counts, by_label = FE.split_counts(saved), FE.split_label_counts(saved)
    write_snapshot(counts, f"{table}_split_counts")
    write_snapshot(by_label, f"{table}_split_label_counts")
    return FeatureBuild(path, n, counts, by_label)


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/churn_features"


def churn_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the feature table from the input tables; return it as saved."""
    t = T.load_tables(spark, data_dir)
    res = build_feature_table(spark, current_activity(t["monthly_activity"]), t["customers"],
                              t["churn_labels"], feature_table_path(spark, data_dir))
    return spark.read.parquet(res.path).select(*FE.FEATURE_COLUMNS)


def features_in_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan over the inputs (not saved)."""
    t = T.load_tables(spark, data_dir)
    return FE.customer_features(current_activity(t["monthly_activity"]), t["customers"], t["churn_labels"])


def refresh_feature_table(spark: SparkSession, ca_table: CurrentActivityTable, feature_table: str,
                          new_raw: DataFrame, customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge new feed rows and recompute features only for the customers they touch.

    Untouched customers keep their saved row.  Merging the same rows again
    recomputes the same values, so a re-run after a stop changes nothing.
    Returns the refreshed feature table.
    """
    touched = ca_table.merge(new_raw).select("customer_id").distinct()
    ca = ca_table.read()
    ca_touched = ca.join(touched, "customer_id", "left_semi")
    recomputed = FE.customer_features(ca_touched, customers, labels)
    previous = read_latest(spark, feature_table)
    if previous is None:
        merged = recomputed
    else:
        merged = previous.select(*FE.FEATURE_COLUMNS).join(touched, "customer_id", "left_anti").unionByName(
            recomputed)
    path = write_snapshot(merged, feature_table)
    return spark.read.parquet(path).select(*FE.FEATURE_COLUMNS)


def initial_feature_state(spark: SparkSession, ca_table: CurrentActivityTable, feature_table: str,
                          raw: DataFrame, customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Start a maintained feature table from a first slice of the feed."""
    ca_table.merge(raw)
    ca = ca_table.read()
    path = write_snapshot(FE.customer_features(ca, customers, labels), feature_table)
    return spark.read.parquet(path)




def recent_activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's six newest current-activity rows, newest first."""
    return FE.recent_activity(current_activity(T.monthly_activity(spark, data_dir)), 6)


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_means_by_label(features_in_plan(spark, data_dir))


def feature_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the saved feature table (built first if needed)."""
    return FE.feature_table_validation(churn_feature_build(spark, data_dir))


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.split_label_counts(features_in_plan(spark, data_dir))


def split_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.split_churn_rate(features_in_plan(spark, data_dir))
