"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from attrition.plans import pipeline, reports

PER_CUSTOMER_JOBS = ["risk_segments", "mom_spend_change", "declining_spend_flags", "spend_trajectory",
                     "customer_360", "retention_target_list", "longest_decline_run", "late_payment_streaks",
                     "activity_month_coverage", "third_top_spender_by_card_type", "monthly_portfolio_kpis",
                     "spend_by_card_type_month", "open_ticket_backlog", "ticket_volume_by_month_and_class"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PER_CUSTOMER_JOBS)
def test_jobs_stay_distributed_and_jvm_side(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    # No step moves every customer's rows into one task.
    assert "SinglePartition" not in plan
    # Every aggregate hashes (fixed-width buffers): nothing sorts the feed to aggregate it.
    assert "SortAggregate" not in plan


def test_feature_table_reads_the_feed_once(spark, sf001):
    plan = plan_of(pipeline.features_in_plan(spark, sf001))
    assert plan.count("monthly_activity.parquet") == 1


def test_scan_reads_only_the_columns_a_job_needs(spark, sf001):
    plan = plan_of(reports.mom_spend_change(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for unused in ("transaction_count", "late_payment_flag", "customer_support_calls"):
        assert all(unused not in s for s in schemas)


@pytest.mark.parametrize("name", ["longest_decline_run", "customer_360", "retention_target_list"])
def test_activity_read_once(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert plan.count("monthly_activity.parquet") == 1


def test_orphan_report_reduces_each_table_once(spark, sf001):
    plan = plan_of(reports.orphan_key_report(spark, sf001))
    assert plan.count("monthly_activity.parquet") == 1


@pytest.mark.parametrize("name", ["model_test_scores", "tier_transition_report", "model_design_matrix"])
def test_model_paths_have_no_python_udfs(spark, sf001, name):
    from attrition.plans import modelling
    plan = plan_of(getattr(modelling, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
