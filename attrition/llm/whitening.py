"""PCA whitening of embeddings from exact integer cross-products.

Vector entries become integers, ``floor(scale * c) + offset``, and the model is
fitted on the distinct integer vectors.  Their cross-products come from bit
slices: for up to ``SLICE_VALUES`` entries at a time, bit a of dimension i is
packed over all rows into 64-bit words, and the sum of ``x_i * x_j`` is the sum
of ``2^(a+b) * popcount(slice_ia & slice_jb)`` over all pairs of bits.  Each
slice is taken relative to its rows' smallest values, so that few bits are
needed, and moved back in exact integers.  The scatter matrix is centred as
integers too; only then does it become floating point, for the eigenvectors.

Defined results: a vector that is null, holds null, NaN or infinite entries,
or has another length than most vectors is dropped.  Repeated rows stay in the
result and count once in the fit.  Components without variance are left out,
so an empty table or one distinct vector gives no rows.  ``deviation`` is null
where it exceeds a long.
"""

from __future__ import annotations

import decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.scratch import saved

SCALE, OFFSET = 64, 1_000_000
#: Entries beyond this size count as this large, so that all products stay exact.
LARGEST = 1 << 40
#: Entries (rows x dimensions) that are sliced at a time.
SLICE_VALUES = 1 << 22
#: Share of the total variance below which a component counts as empty.
EMPTY = 1e-12


def integer_vectors(table: DataFrame, vector: str = "embedding", scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Rows with a complete vector of the usual length, as ``x`` array<bigint>."""
    c = F.col(vector)
    finite = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    complete = table.where(c.isNotNull() & finite & (F.size(c) > 0))
    lengths = complete.groupBy(F.size(c).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    limit = lambda v: F.greatest(F.least(v.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    x = F.transform(c, lambda v: F.floor(limit(v) * scale).cast("long") + offset)
    return complete.where(F.size(c) == (lengths["length"] if lengths else 0)).withColumn("x", x)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and ``x.T @ x`` (as Python integers) by bit slices."""
    n, width = x.shape
    lowest = x.min(axis=0)
    shifted = (x - lowest).astype(np.uint64)
    bits = int(shifted.max()).bit_length()
    padded = np.zeros((-(-n // 64) * 64, width), np.uint64)
    padded[:n] = shifted
    slices = [np.packbits((padded >> np.uint64(a) & np.uint64(1)).astype(bool), axis=0).T.copy().view(np.uint64) for a in range(bits)]
    sums = np.zeros(width, object)
    products = np.zeros((width, width), object)
    for a in range(bits):
        sums += np.bitwise_count(slices[a]).sum(axis=1, dtype=np.int64).astype(object) << a
        for b in range(a, bits):
            common = np.stack([np.bitwise_count(row & slices[b]).sum(axis=1, dtype=np.int64) for row in slices[a]]).astype(object) << (a + b)
            products += common if a == b else common + common.T
    base = lowest.astype(object)
    products += np.outer(base, sums) + np.outer(sums, base) + n * np.outer(base, base)
    return sums + n * base, products


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, exact sums and exact cross-products of ``x``.

    Every task adds up its own slices; what reaches the driver is one number
    per pair of dimensions, whatever the number of rows.
    """
    def sliced(batches):
        n, sums, products = 0, 0, 0
        for batch in batches:
            whole = matrix(batch.column("x"))
            step = max(64, SLICE_VALUES // max(1, whole.shape[1]))
            for at in range(0, len(whole), step):
                s, p = cross_products(whole[at:at + step])
                n, sums, products = n + len(whole[at:at + step]), sums + s, products + p
        if n:
            i, j = np.triu_indices(len(sums))
            value = [n, *sums, *products[i, j]]
            i, j = [-1, *[-1] * len(sums), *i], [-1, *range(len(sums)), *j]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([decimal.Decimal(int(v)) for v in value], pa.decimal128(38, 0))], ["i", "j", "value"])

    total = {(r["i"], r["j"]): int(r["value"]) for r in vectors.select("x").mapInArrow(sliced, "i int, j int, value decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    n = total.pop((-1, -1), 0)
    width = sum(i == -1 for i, _ in total)
    products = np.zeros((width, width), object)
    for (i, j), value in total.items():
        if i >= 0:
            products[i, j] = products[j, i] = value
    return n, np.array([total[-1, j] for j in range(width)], object), products


def whitened(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per vector and component, the components by falling variance.

    ``whitened`` is the centred vector on the component over its standard
    deviation, ``explained`` the component's share of the variance,
    ``deviation`` the exact sum of ``(n*x - S)^2`` with S the sums of the fit,
    and ``identity_error`` how far the covariance of the whitened fit is from
    the identity.
    """
    rows = integer_vectors(table, vector).select(F.col(vec_id).alias("vec_id"), "x")
    fit = saved(rows.select("x").distinct(), "vectors")
    n, sums, products = scatter(fit)
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(table.schema[vec_id].dataType.simpleString())
    if n < 2:
        return table.sparkSession.createDataFrame([], schema)
    centred = n * products - np.outer(sums, sums)
    variance, vectors = np.linalg.eigh(centred.astype(np.float64) / float(n) ** 2)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > EMPTY * variance.sum()]
    explained = variance[order] / variance.sum()
    projection = vectors[:, order] / np.sqrt(variance[order])
    low, high = [int(v) for v in sums // n], np.array([int(s % n) for s in sums], np.float64) / n

    def project(x: np.ndarray) -> np.ndarray:
        # The whole part of the mean goes first, exactly; what is left is small.
        return ((x - np.array(low, np.int64)) - high) @ projection

    def moments(batches):
        total = 0
        for batch in batches:
            w = project(matrix(batch.column("x")))
            w = np.column_stack([np.ones(len(w)), w])
            total = total + w.T @ w
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    width = len(order) + 1
    sums_of = {r["place"]: r["value"] for r in fit.mapInArrow(moments, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()}
    second = np.array([sums_of[i] for i in range(width * width)]).reshape(width, width) / n
    error = float(np.abs(second[1:, 1:] - np.outer(second[0, 1:], second[0, 1:]) - np.eye(width - 1)).max())
    exact = [int(s) for s in sums]

    def deviations(x: np.ndarray) -> list[int | None]:
        far = n * x.astype(np.float64) - np.array(exact, np.float64)
        if (far ** 2).sum(axis=1).max() < 2 ** 62 and n * float(np.abs(x).max()) < 2 ** 62:
            far = n * x - np.array(exact, np.int64)
            return (far * far).sum(axis=1).tolist()
        found = [sum((n * int(v) - s) ** 2 for v, s in zip(row, exact)) for row in x]
        return [v if v < 1 << 63 else None for v in found]

    def transform(batches):
        k = width - 1
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = matrix(batch.column("x"))
            size = len(x) * k
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, n)),
                pa.array([v for v in deviations(x) for _ in range(k)], pa.int64()),
                pa.array(project(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(transform, schema)
