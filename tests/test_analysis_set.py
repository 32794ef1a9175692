"""The analysis set shares one current-activity pass and matches each report job."""

import pytest

from attrition.plans import reports
from helpers import spark_rows

SET_NAMES = ["table_row_counts", "churn_distribution", "activity_schema", "mom_spend_change",
             "declining_spend_flags", "rfm_scores", "risk_segments", "ticket_reason_mix", "spend_trajectory",
             "churn_rate_by_card_type", "third_top_spender_by_card_type"]


@pytest.fixture(scope="module")
def analysis_set(spark, sf001):
    return reports.analysis_set(spark, sf001)


def test_set_holds_profiling_and_all_analyses(analysis_set):
    assert sorted(analysis_set) == sorted(SET_NAMES + ["activity_preview"])
    assert analysis_set["activity_preview"].count() == 5


@pytest.mark.parametrize("name", SET_NAMES)
def test_each_analysis_equals_its_job(spark, sf001, analysis_set, name):
    job = getattr(reports, name)(spark, sf001)
    assert analysis_set[name].columns == job.columns
    assert spark_rows(analysis_set[name]) == spark_rows(job)
