"""Behavioural analyses and features on the built edge-case tables."""

from fractions import Fraction

import pytest

from attrition.operators import analyses as A
from attrition.operators import features as FE
from attrition.sources.activity import current_activity
from fixtures import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    tables = edge_tables(spark)
    tables["ca"] = current_activity(tables["monthly_activity"])
    return tables


def by_id(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_risk_segments(t):
    got = by_id(A.risk_segments(t["ca"]), "risk_segment")
    assert got == {1: ("HIGH_RISK",), 2: ("MEDIUM_RISK",), 3: ("LOW_RISK",), 4: ("MEDIUM_RISK",),
                   5: ("LOW_RISK",)}


def test_features(t):
    feats = FE.customer_features(t["ca"], t["customers"], t["churn_labels"])
    got = by_id(feats, "total_spend_last_6m", "spend_trend_ratio", "txn_trend_ratio")
    expected = {1: (2550, Fraction(3, 14), Fraction(5, 21)), 2: (500, 1, 1), 3: (500, 1, 1), 4: (310, 10, 6),
                5: (1000, 1, 1)}
    assert set(got) == set(expected)
    for cid, (total, sr, tr) in expected.items():
        assert got[cid][0] == pytest.approx(float(total))
        assert got[cid][1] == pytest.approx(float(sr))
        assert got[cid][2] == pytest.approx(float(tr))


def test_churn_distribution(t):
    got = {r["is_churned"]: (r["cnt"], r["pct"]) for r in A.churn_distribution(t["customers"]).collect()}
    assert got == {0: (4, 66.67), 1: (2, 33.33)}


def test_mom_spend_change(t):
    rows = {(r["customer_id"], r["activity_month"].month): r for r in A.mom_spend_change(t["ca"]).collect()}
    assert len(rows) == 18
    assert (float(rows[(1, 2)]["mom_change"]), rows[(1, 2)]["mom_pct_change"]) == (-100.0, -11.11)
    assert (float(rows[(2, 2)]["mom_change"]), rows[(2, 2)]["mom_pct_change"]) == (100.0, None)
    assert (float(rows[(2, 11)]["mom_change"]), rows[(2, 11)]["mom_pct_change"]) == (100.0, 100.0)
    assert rows[(1, 1)]["prev_month_spend"] is None


def test_declining_flags(t):
    rows = A.declining_spend_flags(t["ca"]).collect()
    assert len(rows) == 9
    assert sorted(r["customer_id"] for r in rows if r["declining_3_months_flag"] == 1) == [1] * 5


def test_ticket_reason_mix(t):
    got = {(r["is_churned"], r["reason"]): (r["ticket_count"], r["pct_of_tickets"])
           for r in A.ticket_reason_mix(t["support_tickets"], t["churn_labels"]).collect()}
    assert got == {(1, "billing"): (2, 66.67), (1, "fraud"): (1, 33.33), (0, "rewards"): (1, 100.0)}


def test_spend_trajectory(t):
    got = {(r["is_churned"], r["months_before_end"]): r["avg_spend"]
           for r in A.spend_trajectory(t["ca"], t["churn_labels"]).collect()}
    assert [got[(1, k)] for k in range(1, 7)] == [225.0, 350.0, 300.0, 600.0, 700.0, 800.0]
    assert [got[(0, k)] for k in range(1, 5)] == [266.67, 150.0, 100.0, 5.0]
    assert (0, 5) not in got


def test_churn_rate_by_card_type(t):
    got = {r["card_type"]: r["churn_rate_pct"] for r in A.churn_rate_by_segment(t["customers"]).collect()}
    assert got == {"green": 100.0, "gold": 25.0, "platinum": 0.0}


def test_third_top_spender(t):
    rows = A.nth_top_spenders(t["customers"], t["ca"], 3).collect()
    assert [(r["customer_id"], r["card_type"], float(r["lifetime_spend"])) for r in rows] == [(4, "gold", 310.0)]
