"""The persistent current-activity table, maintained by upserts.

The table keeps one row per (customer_id, month) with the values of the row
loaded last, plus that row's raw month text (the tie-breaker when two loads
share a timestamp).  It is partitioned by calendar month: a merge reads the
months of the batch, reduces every key to its winner and writes these months
alone.  Because the winner is a pure function of the set of rows seen, merging
batches in any order, any number of times, or re-running a merge after a crash
gives the same table; an older load can never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.activity import VALUE_COLUMNS, as_current, keyed_feed, load_order, merge_keyed
from attrition.sources.partitioned import PartitionedTable, by_month

KEYED_COLUMNS = ("customer_id", "month", "month_text") + VALUE_COLUMNS


class CurrentActivityTable:
    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, by_month("month"))

    def keyed(self) -> DataFrame | None:
        """All rows in keyed form, or None before the first merge."""
        df = self.table.read()
        return None if df is None else df.select(*KEYED_COLUMNS)

    def read(self) -> DataFrame | None:
        """Current activity in the standard shape."""
        k = self.keyed()
        return None if k is None else as_current(k)

    def news(self, raw: DataFrame) -> DataFrame:
        """Keyed rows of the feed that a merge would add or put in place of older ones."""
        latest = merge_keyed(keyed_feed(raw))
        held = self.keyed()
        if held is None:
            return latest
        held = held.select("customer_id", "month", load_order().alias("_held"))
        rows = latest.withColumn("_order", load_order()).join(held, ["customer_id", "month"], "left")
        return rows.where(F.col("_held").isNull() | (F.col("_order") > F.col("_held"))).select(*KEYED_COLUMNS)

    def merge_keyed(self, batch_keyed: DataFrame) -> DataFrame:
        """Merge keyed rows; returns the keys (customer_id, month) the batch touched."""
        months = self.table.labels_of(batch_keyed)
        existing = self.table.read(months)
        rows = batch_keyed if existing is None else existing.select(*KEYED_COLUMNS).unionByName(batch_keyed.select(*KEYED_COLUMNS))
        self.table.replace(merge_keyed(rows).select(*KEYED_COLUMNS), months)
        return batch_keyed.select("customer_id", "month").distinct()

    def merge(self, raw_batch: DataFrame) -> DataFrame:
        """Merge raw feed rows (months as text; unreadable months skipped)."""
        return self.merge_keyed(keyed_feed(raw_batch))
