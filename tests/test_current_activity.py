"""Current activity: latest load wins, in any merge order, any number of times."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from attrition.sources import schemas
from attrition.sources.activity import current_activity
from attrition.sources.current_table import CurrentActivityTable
from helpers import spark_rows


def feed(spark):
    t0 = dt.datetime(2025, 2, 3)
    rows = [
        (1, "2025-01-01", Decimal("10.00"), 1, 0, 0, 0, t0),
        (1, "2025-01-01", Decimal("12.00"), 1, 0, 0, 0, t0 + dt.timedelta(days=40)),   # restatement
        (1, "2025-01-01", Decimal("12.00"), 1, 0, 0, 0, t0 + dt.timedelta(days=40)),   # resend
        (1, "2025-01", Decimal("11.00"), 1, 0, 0, 0, t0 + dt.timedelta(days=40)),      # same instant, other text
        (1, "2025-02-01", Decimal("20.00"), 2, 1, 0, 0, t0 + dt.timedelta(days=30)),
        (1, "2025-02-01", Decimal("19.00"), 2, 1, 0, 0, t0 + dt.timedelta(days=10)),   # older load arrives later
        (2, "2025-13-01", Decimal("5.00"), 1, 0, 0, 0, t0),                            # unreadable month
        (2, None, Decimal("5.00"), 1, 0, 0, 0, t0),
        (2, "2025-03", None, None, 0, 1, 1, t0 + dt.timedelta(days=60)),
    ]
    return spark.createDataFrame(rows, schemas.MONTHLY_ACTIVITY)


def test_latest_load_wins(spark):
    got = {(r["customer_id"], str(r["activity_month"])): r["total_spend"]
           for r in current_activity(feed(spark)).collect()}
    # the tie at the latest instant goes to the smallest month text ("2025-01" < "2025-01-01")
    assert got == {(1, "2025-01-01"): Decimal("11.00"), (1, "2025-02-01"): Decimal("20.00"), (2, "2025-03-01"): None}


def test_merge_order_and_reruns_do_not_matter(spark, tmp_path):
    raw = feed(spark).withColumn("_i", F.monotonically_increasing_id())
    expected = spark_rows(current_activity(feed(spark)))
    parts = [raw.filter(F.col("_i") % 3 == k).drop("_i") for k in range(3)]
    for order, name in [([0, 1, 2], "a"), ([2, 1, 0], "b"), ([1, 2, 0, 1, 2], "c")]:
        table = CurrentActivityTable(spark, str(tmp_path / name))
        for k in order:
            table.merge(parts[k])
        assert spark_rows(table.read()) == expected


def test_merge_keeps_the_winning_month_text(spark):
    from attrition.sources.activity import keyed_feed, merge_keyed
    got = {(r["customer_id"], str(r["month"])): (r["month_text"], r["total_spend"])
           for r in merge_keyed(keyed_feed(feed(spark))).collect()}
    assert got == {(1, "2025-01-01"): ("2025-01", Decimal("11.00")),
                   (1, "2025-02-01"): ("2025-02-01", Decimal("20.00")),
                   (2, "2025-03-01"): ("2025-03", None)}


def test_restatement_report_takes_first_and_current_loads(spark):
    from attrition.operators.quality import activity_restatement_report
    t0 = dt.datetime(2025, 2, 3)
    rows = [
        (1, "2025-01", Decimal("7.00"), 1, 0, 0, 0, t0),                              # first load: short text wins the tie
        (1, "2025-01-01", Decimal("8.00"), 1, 0, 0, 0, t0),
        (1, "2025-01-01", Decimal("30.00"), 1, 0, 0, 0, t0 + dt.timedelta(days=9)),   # current load
        (1, "2025-01", Decimal("25.00"), 1, 0, 0, 0, t0 + dt.timedelta(days=5)),
        (2, "2025-01-01", Decimal("4.00"), 1, 0, 0, 0, t0),                           # loaded once
        (2, "2025-01-01", Decimal("4.00"), 1, 0, 0, 0, t0),                           # resend only
    ]
    got = activity_restatement_report(spark.createDataFrame(rows, schemas.MONTHLY_ACTIVITY)).collect()
    assert [(str(r["activity_month"]), r["valid_keys"], r["restated_keys"], r["spend_delta"]) for r in got] == [
        ("2025-01-01", 2, 1, Decimal("23.00"))]


def test_a_batch_writes_only_its_own_months(spark, tmp_path):
    table = CurrentActivityTable(spark, str(tmp_path / "t"))
    table.merge(feed(spark))
    before = table.table.folders()
    table.merge(feed(spark).where("activity_month = '2025-02-01'"))
    after = table.table.folders()
    assert set(before) == set(after) == {"2025-01", "2025-02", "2025-03"}
    assert {m for m in after if after[m] != before[m]} == {"2025-02"}
    assert spark_rows(table.read()) == spark_rows(current_activity(feed(spark)))
