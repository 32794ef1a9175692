"""Rescoring customers as their features change, with a fixed trained forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import evaluation as E
from attrition.operators import models as M
from attrition.sources.partitioned import PartitionedTable, by_hash


def score_features(forest: RandomForestClassificationModel, enc: M.Encoding, feats: DataFrame) -> DataFrame:
    """Forest probability and action tier for feature rows with all numerics
    present, labelled or not, in any split."""
    unlabelled = feats.withColumn("is_churned", F.coalesce(F.col("is_churned"), F.lit(0)))
    matrix = M.design_matrix(unlabelled, enc)
    scored = M.churn_probability(forest, matrix, "features")
    return scored.select("customer_id", "churn_probability",
                         E.risk_tier("churn_probability").alias("risk_tier"))


class ScoreTable:
    """Per-customer scores, upserted for the customers whose features changed."""

    def __init__(self, spark: SparkSession, path: str, forest, enc: M.Encoding):
        self.table, self.forest, self.enc = PartitionedTable(spark, path, by_hash("customer_id")), forest, enc

    def update(self, changed_features: DataFrame, touched: DataFrame) -> None:
        self.table.upsert(score_features(self.forest, self.enc, changed_features), ["customer_id"], touched)

    def read(self) -> DataFrame | None:
        return self.table.read()
