"""Stream jobs over the input tables: each reads its feed table as a stream,
maintains its tables under the shared checkpoint folder and returns the
maintained table once everything available has been consumed.  Running a job
again resumes from its checkpoint and, with no new files, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.plans.modelling import saved_forest
from attrition.sources import tables as T
from attrition.sources.storage import dataset_root
from attrition.streaming import feeds
from attrition.streaming.scoring import ScoreTable


def _state(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{dataset_root(spark, data_dir)}/streams/{name}"


def _feed(data_dir: str, table: str) -> str:
    return T.table_path(data_dir, table)


def activity_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.run_current_activity(spark, _feed(data_dir, "monthly_activity"),
                                      _state(spark, data_dir, "activity_stream_ingest"))


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.run_monthly_kpis(spark, _feed(data_dir, "monthly_activity"),
                                  _state(spark, data_dir, "stream_monthly_kpis"))


def stream_monthly_spend_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.run_monthly_spend_cutoff(spark, _feed(data_dir, "monthly_activity"),
                                          _state(spark, data_dir, "stream_monthly_spend_cutoff"))


def stream_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.run_risk_segments(spark, _feed(data_dir, "monthly_activity"),
                                   _state(spark, data_dir, "stream_risk_segments"))


def stream_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.run_churn_features(spark, _feed(data_dir, "monthly_activity"),
                                    _state(spark, data_dir, "stream_churn_features"),
                                    T.customers(spark, data_dir), T.churn_labels(spark, data_dir))


def stream_ticket_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.run_ticket_reason_counts(spark, _feed(data_dir, "support_tickets"),
                                          _state(spark, data_dir, "stream_ticket_reason_counts"))


def stream_ticket_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.run_ticket_surge_alerts(spark, _feed(data_dir, "support_tickets"),
                                         _state(spark, data_dir, "stream_ticket_surge_alerts"))


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore customers whose features change with the fixed trained forest."""
    forest, enc = saved_forest(spark, data_dir)
    state = _state(spark, data_dir, "stream_risk_scoring")
    scores = ScoreTable(spark, f"{state}/scores", forest, enc)
    feeds.run_churn_features(spark, _feed(data_dir, "monthly_activity"), state,
                             T.customers(spark, data_dir), T.churn_labels(spark, data_dir),
                             on_update=scores.update)
    out = scores.read()
    return out if out is not None else spark.createDataFrame(
        [], "customer_id bigint, churn_probability double, risk_tier string")
