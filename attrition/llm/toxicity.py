"""Severity grades of toxic text by ordinal regression.

A cumulative-link model shares one weight per text feature across ordered
thresholds: the chance of at least grade k is logistic(weights - threshold k).
Features are a document's words and their beginnings, which also catches
inflected and disguised forms.  The model is fitted on a bounded sample of
labelled documents; all documents are then scored where they lie.

Labels say only whether a document is toxic.  The grades above 0 therefore
follow how much wording that marks toxicity in the sample a toxic document has.

Defined results: null and empty texts have no features and get the base rate;
without labelled documents of both kinds nothing can be learnt and every
severity is 0; repeated labels count once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents the model is fitted on, at most.
SAMPLE = 8_000
GRADES = 4
PREFIXES = range(3, 8)
#: A feature is used if its rates in toxic and other documents differ by this many standard errors.
DISTINCT = 5.0
MIN_DOCS = 5
STEPS = 400
CACHED_WORDS = 500_000


def word_features(token: str) -> list[int]:
    word = token.lower().strip(".,;:!?\"'()[]{}|*#$%&<>-_")
    if not word:
        return []
    return [zlib.crc32(word.encode()), *(zlib.crc32(b"^" + word[:n].encode()) for n in PREFIXES if n <= len(word))]


@dataclass
class Severity:
    """Weights per feature and the thresholds of the grades 1 and up."""

    weights: dict[int, float]
    thresholds: list[float]


class Known(dict):
    """Token -> those of its features that have a weight."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[token] = tuple(f for f in word_features(token) if f in self.weights)
        return found


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_thresholds(feature: np.ndarray, doc: np.ndarray, grade: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of highest penalised likelihood, by gradient
    steps (Adam); ``feature`` and ``doc`` list the features of each document."""
    rows, top = len(grade), GRADES - 1
    at_least = np.array([(grade >= k).mean() for k in range(1, GRADES)]).clip(1e-4, 1 - 1e-4)
    values = np.concatenate([np.zeros(n_features), np.log(1 / at_least - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, thresholds = values[:n_features], np.concatenate([[-np.inf], values[n_features:], [np.inf]])
        score = np.bincount(doc, weights[feature], rows)
        reach, beyond = logistic(score - thresholds[grade]), logistic(score - thresholds[grade + 1])
        chance = np.maximum(reach - beyond, 1e-9)
        slope = np.bincount(feature, (reach + beyond - 1)[doc], n_features) / rows + 1e-5 * weights
        lower = np.bincount(grade, reach * (1 - reach) / chance, GRADES)[1:]
        upper = np.bincount(grade, beyond * (1 - beyond) / chance, GRADES)[:top]
        gradient = np.concatenate([slope, (lower - upper) / rows])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values - 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[n_features:] = np.sort(values[n_features:])
    return values[:n_features], values[n_features:]


def fit(sample: list[tuple[np.ndarray, int]]) -> Severity:
    """The model of (features, toxic) documents."""
    toxic = np.array([label for _, label in sample], np.int64)
    rows, bad = len(toxic), int(toxic.sum())
    if not 0 < bad < rows:
        return Severity({}, [30.0] * (GRADES - 1))
    doc = np.repeat(np.arange(rows), [len(f) for f, _ in sample])
    names, feature = np.unique(np.concatenate([f for f, _ in sample]), return_inverse=True)
    in_toxic = np.bincount(feature, toxic[doc], len(names))
    in_other = np.bincount(feature, minlength=len(names)) - in_toxic
    rate = ((in_toxic + in_other) / rows).clip(1e-9, 1 - 1e-9)
    distance = (in_toxic / bad - in_other / (rows - bad)) / np.sqrt(rate * (1 - rate) * (1 / bad + 1 / (rows - bad)))
    used = np.flatnonzero((abs(distance) >= DISTINCT) & (in_toxic + in_other >= MIN_DOCS))
    place = np.full(len(names), -1)
    place[used] = np.arange(len(used))
    keep = place[feature] >= 0
    marks = np.bincount(doc, (distance >= DISTINCT)[feature], rows)
    cuts = np.quantile(marks[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, marks), 0)
    weights, thresholds = fit_thresholds(place[feature[keep]], doc[keep], grade, len(used))
    return Severity(dict(zip(names[used].tolist(), weights.tolist())), thresholds.tolist())


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> list[tuple[np.ndarray, int]]:
    """Features and label of up to ``size`` labelled documents, picked by a hash of the id."""
    @F.arrow_udf("array<long>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({f for token in set((t or "").split()) for f in word_features(token)}) for t in texts.to_pylist()],
                        pa.list_(pa.int64()))

    picked = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(features("text").alias("f"), "toxic").toArrow()
    return [(f.values.to_numpy(), label) for f, label in zip(rows["f"], rows["toxic"].to_pylist())]


def severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, toxic, grade, expected_severity): whether any grade above 0 is
    likelier than not, the most likely grade, and the mean of the grades."""
    model = fit(labelled_sample(docs, labels, sample))
    known = Known(model.weights)
    thresholds = np.array(model.thresholds)

    @F.arrow_udf("struct<toxic:boolean,grade:int,expected_severity:double>")
    def scored(texts: pa.Array) -> pa.Array:
        found = [set().union(*map(known.__getitem__, set((t or "").split()))) for t in texts.to_pylist()]
        score = np.array([sum(map(model.weights.__getitem__, f)) for f in found])
        reach = logistic(score[:, None] - thresholds)
        chances = -np.diff(np.hstack([np.ones((len(score), 1)), reach, np.zeros((len(score), 1))]), axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(reach[:, 0] >= 0.5), pa.array(chances.argmax(1), pa.int32()), pa.array(reach.sum(1))],
            ["toxic", "grade", "expected_severity"])

    return docs.select("doc_id", scored("text").alias("s")).select("doc_id", "s.*")
