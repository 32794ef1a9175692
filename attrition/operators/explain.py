"""Why a forest gives a customer their probability: Shapley values per feature.

A leaf can be seen as a game of the features on its path.  A feature that is
present lets the row through or stops it; an absent one lets through the share
of training weight that went that way.  The value of each feature in that game
depends only on which of the path's conditions the row meets, so it is worked
out once per leaf and combination, and rows look it up, many at a time.
Summed over all leaves this is the exact Shapley value for the forest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Leaves x rows that are looked up at a time.
LOOKUPS = 1 << 19
#: Most different features on one path; combinations double with each.
LONGEST_PATH = 12


@dataclass
class Leaves:
    """Leaves whose paths ask for equally many features: per leaf and feature
    the interval (low, high] and the share of training weight, per leaf its value."""
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def read_leaves(spark: SparkSession, model_path: str) -> list[Leaves]:
    """The leaves of a forest saved at ``model_path``, valued by their share of
    class 1 over the number of trees.  As small as the model itself."""
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*").collect()
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["treeID"]][node["id"]] = node
    found = defaultdict(list)
    for tree in trees.values():
        waiting = [(tree[0], {})]
        while waiting:
            node, path = waiting.pop()
            weight = sum(node["impurityStats"])
            if node["leftChild"] < 0:
                value = node["impurityStats"][1] / weight / len(trees) if weight else 0.0
                found[len(path)].append((path, value))
                continue
            feature, at = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
            low, high, share = path.get(feature, (-math.inf, math.inf, 1.0))
            for child, bounds in (("leftChild", (low, min(high, at))), ("rightChild", (max(low, at), high))):
                below = tree[node[child]]
                waiting.append((below, path | {feature: (*bounds, share * sum(below["impurityStats"]) / weight)}))
    if max(found) > LONGEST_PATH:
        raise ValueError(f"paths of more than {LONGEST_PATH} features are not supported")
    return [Leaves(np.array([list(path) for path, _ in leaves], int).reshape(-1, size),
                   *[np.array([[condition[i] for condition in path.values()] for path, _ in leaves], float).reshape(-1, size) for i in range(3)],
                   np.array([value for _, value in leaves])) for size, leaves in sorted(found.items())]


def shares_by_combination(leaves: Leaves) -> np.ndarray:
    """(leaf, combination, feature): the Shapley value of each of the path's
    features when the row meets the conditions whose bits are set."""
    size = leaves.feature.shape[1]
    met = (np.arange(1 << size)[:, None] >> np.arange(size) & 1).astype(float)
    out = np.empty((len(leaves.value), 1 << size, size))
    weights = [math.factorial(k) * math.factorial(size - 1 - k) / math.factorial(size) for k in range(size)]
    for i in range(size):
        # Value of the other features by how many of them are present.
        present = [np.ones(out.shape[:2])]
        for j in set(range(size)) - {i}:
            absent, there = leaves.share[:, None, j], met[None, :, j]
            present = [(present[k] * absent if k < len(present) else 0) + (present[k - 1] * there if k else 0) for k in range(len(present) + 1)]
        rest = sum(w * p for w, p in zip(weights, present))
        out[:, :, i] = leaves.value[:, None] * (met[None, :, i] - leaves.share[:, None, i]) * rest
    return out


class Explainer:
    def __init__(self, forest: list[Leaves], features: int):
        self.features = features
        self.base = float(sum((leaves.value * leaves.share.prod(axis=1)).sum() for leaves in forest))
        self.groups = []
        for leaves in forest:
            if leaves.feature.shape[1]:
                flat = leaves.feature.ravel()
                order = np.argsort(flat, kind="stable")
                used, starts = np.unique(flat[order], return_index=True)
                self.groups.append((leaves, shares_by_combination(leaves), order, used, starts))

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """One row per row of ``x``, one column per feature."""
        out = np.zeros((len(x), self.features))
        for leaves, table, order, used, starts in self.groups:
            count, size = leaves.feature.shape
            step = max(1, LOOKUPS // count)
            for at in range(0, len(x), step):
                part = x[at:at + step]
                met = np.zeros((len(part), count), int)
                for i in range(size):
                    value = part[:, leaves.feature[:, i]]
                    met |= ((value > leaves.low[:, i]) & (value <= leaves.high[:, i])).astype(int) << i
                found = table[np.arange(count), met].reshape(len(part), -1)
                out[at:at + step, used] += np.add.reduceat(found[:, order], starts, axis=1)
        return out


def explain(rows: DataFrame, forest: list[Leaves], names: list[str]) -> DataFrame:
    """One row per customer and feature of ``rows`` (customer_id, features):
    what the feature adds to ``base_value``, and its rank among the customer's
    features by size."""
    shipped = rows.sparkSession.sparkContext.broadcast(forest)
    by_name = np.argsort(names)

    def explained(batches):
        explainer = Explainer(shipped.value, len(names))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            added = explainer.contributions(x)
            # A stable sort of the columns in name order settles ties by name.
            largest = by_name[np.argsort(-np.abs(added[:, by_name]), axis=1, kind="stable")]
            rank = np.empty(largest.shape, np.int32)
            np.put_along_axis(rank, largest, np.arange(1, len(names) + 1, dtype=np.int32)[None, :], axis=1)
            repeated = pa.array(np.repeat(np.arange(len(x)), len(names)))
            yield pa.RecordBatch.from_arrays([
                batch.column("customer_id").take(repeated), pa.array(names * len(x)), pa.array(x.ravel()), pa.array(added.ravel()),
                pa.array(np.full(added.size, explainer.base)), pa.array(rank.ravel()),
            ], ["customer_id", "feature", "value", "contribution", "base_value", "driver_rank"])

    return rows.select("customer_id", "features").mapInArrow(
        explained, "customer_id long, feature string, value double, contribution double, base_value double, driver_rank int")
