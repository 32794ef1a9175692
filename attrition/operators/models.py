"""Model inputs and the two class-balanced churn classifiers (Spark MLlib).

Rows never leave the executors: encoding, capping, standardising and
weighting are column expressions; fitting is MLlib's distributed L-BFGS and
random-forest training.  Only category levels, per-feature statistics and
model parameters reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.features import NUMERIC_FEATURES
from attrition.operators.joins import join_lookup

# Trend ratios are capped above at this value before modelling.
RATIO_CAP = 5.0
CAPPED = ("spend_trend_ratio", "txn_trend_ratio")


@dataclass(frozen=True)
class Encoding:
    """Column layout of the feature vector, learned from the training split."""
    levels: tuple[str, ...]

    @property
    def dummy_levels(self) -> tuple[str, ...]:
        return self.levels[1:]

    @property
    def names(self) -> list[str]:
        return list(NUMERIC_FEATURES) + [f"card_type_{lv}" for lv in self.dummy_levels]

    @property
    def size(self) -> int:
        return len(self.names)


def card_levels(features: DataFrame) -> Encoding:
    """Distinct non-null card types of the training split as stored, sorted by
    code point.  The first is the baseline and gets no indicator."""
    train = features.filter(F.col("dataset_split") == "train").filter(F.col("card_type").isNotNull())
    rows = train.select("card_type").distinct().collect()
    return Encoding(tuple(sorted(r[0] for r in rows)))


def cap_upper(c: str, cap: float = RATIO_CAP):
    """Cap above only; NULL stays NULL (``least`` would turn NULL into the cap)."""
    return F.when(F.col(c) > cap, F.lit(cap)).otherwise(F.col(c))


def modelling_rows(features: DataFrame) -> DataFrame:
    """Rows a model can use: a label and all ten numeric inputs present."""
    cond = F.col("is_churned").isNotNull()
    for c in NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def design_matrix(features: DataFrame, enc: Encoding, keep: tuple[str, ...] = ()) -> DataFrame:
    """(customer_id, dataset_split, label, features array<double>), plus the
    ``keep`` columns.

    Ratios are capped at 5; each training level after the first gets a 0/1
    indicator, and unseen or NULL levels are all zeros.
    """
    numeric = [(cap_upper(c) if c in CAPPED else F.col(c)).cast("double") for c in NUMERIC_FEATURES]
    inputs = F.array(*numeric)
    if enc.dummy_levels:
        # One lookup of the level's place, so the plan stays small however many levels there are.
        place = F.coalesce(F.array_position(F.lit(list(enc.dummy_levels)), F.col("card_type")), F.lit(0))
        inputs = F.concat(inputs, F.transform(F.sequence(F.lit(1), F.lit(len(enc.dummy_levels))), lambda i: (i == place).cast("double")))
    return modelling_rows(features).select(
        "customer_id", *keep, "dataset_split", F.col("is_churned").cast("int").alias("label"),
        inputs.alias("features"))


def train_rows(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("dataset_split") == "train")


def test_rows(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("dataset_split") == "test")


def scaling_stats(matrix: DataFrame, enc: Encoding) -> DataFrame:
    """Training mean and population standard deviation per feature position.

    One aggregate with two expressions per position: a single pass and a
    one-row result, stacked into one row per feature.
    """
    train = train_rows(matrix)
    aggs = []
    for i in range(enc.size):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = train.agg(*aggs)
    pairs = ", ".join(f"{i + 1}, '{name}', m{i}, s{i}" for i, name in enumerate(enc.names))
    return wide.select(F.expr(f"stack({enc.size}, {pairs}) as (position, feature, mean, std)")).select(
        F.col("position").cast("int"), "feature", F.col("mean").cast("double"), F.col("std").cast("double"))


def class_weights(matrix: DataFrame) -> DataFrame:
    """Per label: training rows and weight n / (2 x rows), so each class sums to n/2."""
    counts = train_rows(matrix).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (total / (F.col("rows") * 2.0)).alias("weight"))


def with_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach the class weight; the weight table has one row per class."""
    return join_lookup(rows, weights.select("label", "weight"), "label", "left")


def standardize(rows: DataFrame, stats: DataFrame, enc: Encoding) -> DataFrame:
    """Adds ``z``: (x - mean) / std per position, std 0 treated as 1.

    The statistics are model parameters -- two numbers per feature, one row
    per feature position -- so they are read once and applied as literals:
    the transform is a plain projection with no join.
    """
    by_pos = {r["position"]: (r["mean"], r["std"])
              for r in stats.select("position", "mean", "std").limit(enc.size + 1).collect()}
    if sorted(by_pos) != list(range(1, enc.size + 1)):
        raise ValueError("scaling statistics do not match the feature layout")
    z = []
    for i in range(enc.size):
        mean, std = by_pos[i + 1]
        if mean is None:
            raise ValueError(f"no training statistics for feature {enc.names[i]}")
        z.append((F.col("features")[i] - F.lit(float(mean))) / F.lit(float(std) if std else 1.0))
    return rows.withColumn("z", F.array(*z))


def fit_logistic(train_z: DataFrame, total_weight: float, C: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-8) -> LogisticRegressionModel:
    """Class-balanced L2 logistic regression on standardised inputs.

    MLlib minimises (1/W) sum w_i loss_i + (lambda/2) |w|^2; with
    lambda = 1 / (C W) that is the usual C-penalised objective
    0.5 |w|^2 + C sum w_i loss_i, scaled by a constant.  The intercept is not
    penalised and inputs are already standardised.
    """
    data = train_z.select(F.col("label").cast("double").alias("label"),
                          array_to_vector("z").alias("vec"), "weight")
    lr = LogisticRegression(featuresCol="vec", labelCol="label", weightCol="weight",
                            regParam=1.0 / (C * total_weight), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(data)


def fit_forest(train: DataFrame, n_features: int, trees: int = 200, depth: int = 6,
               seed: int = 42) -> RandomForestClassificationModel:
    """Class-balanced random forest on unscaled inputs, floor(sqrt(p)) features per split.

    Every row's place in each tree is kept from level to level, so that rows do
    not walk down all trees again; the forest is the same either way.
    """
    data = train.select(F.col("label").cast("double").alias("label"),
                        array_to_vector("features").alias("vec"), "weight")
    rf = RandomForestClassifier(featuresCol="vec", labelCol="label", weightCol="weight",
                                numTrees=trees, maxDepth=depth, seed=seed, cacheNodeIds=True,
                                featureSubsetStrategy=str(max(1, math.isqrt(n_features))))
    return rf.fit(data)


def churn_probability(model, rows: DataFrame, input_col: str) -> DataFrame:
    """Adds ``churn_probability`` (class 1) and ``predicted`` (probability > 0.5)."""
    vec = rows.withColumn("vec", array_to_vector(input_col))
    scored = model.setFeaturesCol("vec").transform(vec)
    prob = vector_to_array("probability")[1]
    return (scored.withColumn("churn_probability", prob)
            .withColumn("predicted", F.when(F.col("churn_probability") > 0.5, 1).otherwise(0))
            .drop("vec", "rawPrediction", "probability", "prediction"))


def logistic_coefficients(model: LogisticRegressionModel, enc: Encoding, spark) -> DataFrame:
    """Intercept (position 0) and one coefficient per feature position."""
    coef = model.coefficients.toArray().tolist()
    rows = [(0, "(intercept)", float(model.intercept))] + [
        (i + 1, name, float(c)) for i, (name, c) in enumerate(zip(enc.names, coef))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def feature_importance(model: RandomForestClassificationModel, enc: Encoding, spark, top: int | None = None) -> DataFrame:
    """Mean decrease in weighted Gini impurity per feature, summing to 1; with
    ``top``, only that many of the most important features."""
    imp = model.featureImportances.toArray().tolist()
    rows = sorted(zip(enc.names, imp), key=lambda row: -row[1])
    return spark.createDataFrame(rows[:top], "feature string, importance double")


def tree_summary(model: RandomForestClassificationModel, spark) -> DataFrame:
    """Depth, leaves and nodes of each tree of the forest."""
    rows = [(i, int(t.depth), (int(t.numNodes) + 1) // 2, int(t.numNodes)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree_id int, depth int, leaves int, nodes int")
