"""Streams read a table whether it is one file or a folder of part files."""

import os

from attrition.operators import analyses
from attrition.sources.activity import current_activity
from attrition.streaming import feeds
from fixtures import edge_tables
from helpers import spark_rows


def test_stream_equals_batch_for_a_folder_table(spark, tmp_path):
    raw = edge_tables(spark)["monthly_activity"]
    path = str(tmp_path / "monthly_activity.parquet")
    raw.repartition(3).write.parquet(path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) > 1
    got = feeds.run_monthly_kpis(spark, path, str(tmp_path / "state"))
    assert spark_rows(got) == spark_rows(analyses.monthly_portfolio_kpis(current_activity(raw)))


def test_a_first_batch_without_readable_months_does_not_stop_the_next(spark, tmp_path):
    from pyspark.sql import functions as F
    from attrition.sources.current_table import CurrentActivityTable
    raw = edge_tables(spark)["monthly_activity"]
    table = CurrentActivityTable(spark, str(tmp_path / "current"))
    table.merge(raw.withColumn("activity_month", F.lit("2025-01-01\n")))
    table.merge(raw)
    assert spark_rows(table.read()) == spark_rows(current_activity(raw).select(*table.read().columns))
