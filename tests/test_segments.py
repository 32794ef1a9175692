"""Reports by a chosen segment, and the cube of all segments, against plain Python."""

from collections import defaultdict
from itertools import combinations

import datetime as dt

from attrition.operators import analyses as A
from attrition.sources import schemas
from attrition.sources.activity import current_activity
from fixtures import edge_tables

DIMS = ["card_type", "home_state", "age_band", "signup_year"]


def test_reports_by_home_state(spark):
    t = edge_tables(spark)
    rates = A.churn_rate_by_segment(t["customers"], by="home_state").collect()
    assert [(r["home_state"], r["total_customers"], r["churn_rate_pct"]) for r in rates] == [("NY", 6, 33.33)]
    second = A.nth_top_spenders(t["customers"], current_activity(t["monthly_activity"]), 2, by="home_state").collect()
    assert [(r["customer_id"], r["home_state"], float(r["lifetime_spend"])) for r in second] == [(5, "NY", 1000.0)]


def test_cube_holds_every_combination(spark):
    # Made-up members; spellings differ and values are missing on purpose.
    members = [(1, 30, " Gold", "ny", dt.date(2020, 1, 1), 0), (2, 30, "gold", "NY", dt.date(2020, 5, 1), 0),
               (3, None, None, "CA", None, 0), (4, 70, "Green", None, dt.date(2021, 1, 1), 0), (5, 20, "Green", "CA", None, 0)]
    churned = {1: 1, 2: 0, 3: 1, 4: 0}
    plain = {1: ("gold", "NY", "25-34", 2020), 2: ("gold", "NY", "25-34", 2020), 3: (None, "CA", "unknown", None),
             4: ("green", None, "65+", 2021)}
    want = defaultdict(lambda: [0, 0])
    for size in range(5):
        for kept in combinations(range(4), size):
            for member, values in plain.items():
                group = want[(",".join(DIMS[i] for i in kept), *[values[i] if i in kept else None for i in range(4)])]
                group[0] += 1
                group[1] += churned[member]
    labels = spark.createDataFrame([(i, c, None) for i, c in churned.items()], schemas.CHURN_LABELS)
    rows = A.churn_rate_cube(spark.createDataFrame(members, schemas.CUSTOMERS), labels).collect()
    assert {tuple(r[c] for c in ("dimensions", *DIMS)): [r["customers"], r["churned"]] for r in rows} == want
    assert len(rows) == len(want)
    assert all(r["churn_rate_pct"] == round(100 * r["churned"] / r["customers"], 2) and r["lift"] == r["churn_rate_pct"] / 50 for r in rows)
