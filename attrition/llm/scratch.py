"""Intermediate tables in the cluster's shared folder.

Each is written once as compressed Parquet and read back, which cuts the plan
and survives the loss of executors.  They stay until the storage owner prunes
the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from attrition.sources.storage import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new shared folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
