"""Reading the input tables.

Tables live as Parquet under one data directory, one `<name>.parquet` each.
Readers apply the declared schema so that column pruning and filter pushdown
reach the Parquet scan and types never depend on inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from attrition.sources import schemas

TABLE_NAMES = ("customers", "monthly_activity", "churn_labels", "support_tickets")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    schema = schemas.BY_NAME[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_labels")


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw activity feed, months still as text."""
    return read_table(spark, data_dir, "monthly_activity")


def support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "support_tickets")


def retention_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts by the retention desk, each once even if it was logged twice."""
    return read_table(spark, data_dir, "retention_contacts").dropDuplicates(["contact_id"])


def use_namespace(spark: SparkSession, catalog: str | None = None, database: str | None = None) -> None:
    """Select the session's current catalog and database, so unqualified
    table names resolve there (the catalog API, not SQL ``USE``)."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    if database:
        spark.catalog.setCurrentDatabase(database)


def load_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Scan a table registered in the session catalog, optionally qualified by
    ``namespace`` (``database`` or ``catalog.database``).  Known input tables
    are returned with their declared columns and types, so a catalog table
    and a Parquet folder feed the same jobs."""
    df = spark.table(f"{namespace}.{name}" if namespace else name)
    schema = schemas.BY_NAME.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in TABLE_NAMES}
