"""Where jobs keep the tables they maintain.

Maintained tables (the clean activity table, current activity, the feature
table, model files, stream checkpoints) live under the shared folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to
every executor.  A table is a sequence of immutable snapshots: each write
creates a new ``v<number>`` directory and readers take the newest one that
Spark finished writing (it carries ``_SUCCESS``).  Replacing a table is
therefore atomic for readers, a crashed write is simply ignored, and nothing
is ever deleted -- pruning old snapshots is left to the storage owner.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]{8}$")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local fallback would break
    as soon as executors run on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; maintained tables need a shared folder")
    return root.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables derived from one input data directory."""
    digest = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/attrition/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _list_versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    fs, hpath, jvm = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and st.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), st.getPath().toString(), done))
    return sorted(out)


def child_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, path) of the folders directly in ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return [(s.getPath().getName(), s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory()]


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest completed snapshot of ``table``, or None."""
    done = [p for _, p, ok in _list_versions(spark, table) if ok]
    return done[-1] if done else None


def write_snapshot(df: DataFrame, table: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet") -> str:
    """Write ``df`` as the next snapshot of ``table`` in file format ``fmt``;
    returns its path."""
    spark = df.sparkSession
    versions = _list_versions(spark, table)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = f"{table.rstrip('/')}/v{nxt:08d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, table)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
