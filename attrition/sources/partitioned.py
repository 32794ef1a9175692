"""Maintained tables whose updates write only the partitions they touch.

A manifest lists the folder of every partition.  An update writes the touched
partitions to a new folder and then publishes a manifest that points there for
them and to the old folders for all others, so untouched data is neither read
nor copied.  Readers follow the newest manifest: an update is atomic for them,
and one that stopped half way has changed nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.sources.storage import child_folders, read_latest, write_snapshot

_LABEL = "_partition"
MANIFEST = "partition string, folder string"


def by_month(date: str) -> Column:
    """Partition by calendar month of a date column."""
    return F.date_format(date, "yyyy-MM")


def by_hash(column: str, parts: int = 64) -> Column:
    """Partition by a hash of a key: updates of few keys write few partitions."""
    return F.format_string("h%03d", F.pmod(F.xxhash64(column), F.lit(parts)))


class PartitionedTable:
    """``label`` gives every row's partition, never null, from its own columns."""

    def __init__(self, spark: SparkSession, path: str, label: Column):
        self.spark, self.path, self.label = spark, path.rstrip("/"), label

    def folders(self) -> dict[str, str]:
        """Partition label -> folder; as many as there are partitions."""
        newest = read_latest(self.spark, self.path, MANIFEST)
        return {} if newest is None else {r["partition"]: r["folder"] for r in newest.collect()}

    def read(self, labels: set[str] | None = None) -> DataFrame | None:
        """The table, or only the partitions in ``labels``; None if there is nothing."""
        folders = [folder for label, folder in sorted(self.folders().items()) if labels is None or label in labels]
        return self.spark.read.parquet(*folders) if folders else None

    def labels_of(self, rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(self.label.alias(_LABEL)).distinct().collect()}

    def replace(self, rows: DataFrame, labels: set[str]) -> None:
        """Put ``rows``, all of partitions in ``labels``, in place of what these held."""
        folder = f"{self.path}_files/{uuid.uuid4().hex}"
        # Rebalancing gathers each partition, and splits one that is too large for a task.
        rows.withColumn(_LABEL, self.label).hint("rebalance", _LABEL).write.partitionBy(_LABEL).parquet(folder)
        written = {name.split("=", 1)[1]: path for name, path in child_folders(self.spark, folder) if name.startswith(_LABEL)}
        kept = {label: path for label, path in self.folders().items() if label not in labels}
        write_snapshot(self.spark.createDataFrame(sorted((kept | written).items()), MANIFEST).coalesce(1), self.path)

    def upsert(self, rows: DataFrame, keys: list[str], touched: DataFrame) -> None:
        """Replace the rows of the ``touched`` keys with ``rows``; the partition
        follows from the keys."""
        labels = self.labels_of(touched)
        previous = self.read(labels)
        if previous is not None:
            rows = previous.join(touched, keys, "left_anti").select(*rows.columns).unionByName(rows)
        self.replace(rows, labels)
