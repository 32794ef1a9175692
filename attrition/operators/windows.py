"""Per-customer window specifications over current activity.

Every window here is partitioned by customer, so Spark shuffles current
activity once by ``customer_id`` and sorts within each customer's few rows.
Specs are built on call: creating one needs an active Spark session.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F


def by_month():
    return Window.partitionBy("customer_id").orderBy("activity_month")


def newest_first(by=("customer_id",)):
    return Window.partitionBy(*by).orderBy(F.col("activity_month").desc())


def running():
    return by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def newest_first_rank(by=("customer_id",)):
    """1 for each customer's newest month, 2 for the one before, and so on."""
    return F.row_number().over(newest_first(by))
