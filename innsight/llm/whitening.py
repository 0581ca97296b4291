"""Whitening of embedding vectors: uncorrelated components of variance 1, strongest first.

1. Entries become integers, ``floor(scale * entry) + shift``, so that sums over any number of tasks are exact
   and don't depend on their order.
2. Every task adds up products of vectors centred on the rounded mean; their total gives the covariance matrix,
   with the rounding of the mean taken out again in whole numbers.
3. Eigenvectors of the matrix in 32-bit floats are corrected by Ogita and Aishima's iteration, matrix products in
   extended precision, until they hold for doubles. Eigenvalues too close for a correction form a cluster, whose
   small matrix is solved on its own.
4. Every task projects its vectors.

Only the covariance matrix, one number for two dimensions, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.tables import column, stored

LARGEST = 2.0 ** 40  # scaled entries beyond it count as not finite, so that their products stay in range


@dataclass
class Whitening:
    """``axes`` has one unit eigenvector a column, ``values`` the variance along it. ``sums`` / ``n`` is the mean."""

    n: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    trace: float


def _vectors(batch: pa.RecordBatch, scale: int, shift: int) -> np.ndarray:
    """The vectors of a batch as whole numbers, a row for each."""
    return np.floor(batch.column("vector").flatten().to_numpy().reshape(len(batch), -1) * scale) + shift


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has entries, all of them finite."""
    vector = column(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST / scale, F.lit(False)) & ~F.isnan(c))
    return df.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False))).select(column(id_col).alias("id"), vector.alias("vector"))


def covariance(vectors: DataFrame, scale: int, shift: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each dimension, and the covariance matrix (divisor n), rounded once."""
    sums = (vectors.select(F.posexplode("vector").alias("i", "c")).groupBy("i")
            .agg(F.count("*").alias("n"), F.sum((F.floor(F.col("c") * scale) + shift).cast("decimal(38,0)")).alias("sum"))
            .orderBy("i").collect())
    if not sums:
        return 0, [], np.zeros((0, 0))
    n, size = sums[0]["n"], len(sums)
    if any(row["n"] != n for row in sums):
        raise ValueError("the vectors have different numbers of dimensions")
    total = [int(row["sum"]) for row in sums]
    middle = [round(Fraction(s, n)) for s in total]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, added, bound = np.array(middle, np.float64), np.zeros((size, size)), 0.0

        def rows() -> pa.RecordBatch:
            i, j = np.triu_indices(size)
            return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(added[i, j])], ["i", "j", "p"])

        for batch in batches:
            for start in range(0, len(batch), 4096):
                x = _vectors(batch.slice(start, 4096), scale, shift) - centre
                most = len(x) * float(np.abs(x).max(initial=0)) ** 2
                if bound + most >= 2 ** 53:  # a larger sum would be rounded
                    yield rows()
                    added, bound = np.zeros((size, size)), 0.0
                added, bound = added + x.T @ x, bound + most
        yield rows()

    found = (vectors.select("vector").mapInArrow(products, "i int, j int, p double")
             .groupBy("i", "j").agg(F.sum(F.col("p").cast("decimal(38,0)")).alias("p")).collect())
    matrix = np.zeros((size, size))
    off = [s - n * m for s, m in zip(total, middle)]
    for row in found:
        i, j = row["i"], row["j"]
        matrix[i, j] = matrix[j, i] = (n * int(row["p"]) - off[i] * off[j]) / (n * n)
    return n, total, matrix


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, right for doubles.

    An eigenvector's largest entry is positive. Of equal eigenvalues any orthonormal basis may come.
    """
    size = np.abs(matrix).max(initial=0) or 1.0
    a = (matrix / size).astype(np.longdouble)
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(np.longdouble)
    one, error = np.eye(len(a), dtype=np.longdouble), np.inf

    def measure() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # else small gaps turn its rounding errors into lost right angles
        return r, s, np.diag(s) / (1 - np.diag(r))

    for _ in range(30):
        r, s, values = measure()
        # Closer eigenvalues than doubles can tell apart in such a matrix stay a cluster.
        near = max(2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r)), len(a) * 2.0 ** -52)
        order = np.argsort(values)
        together = np.zeros(a.shape, bool)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
            own = np.ix_(cluster, cluster)
            together[own] = True
            if len(cluster) > 1:
                # The cluster's own matrix, without what its eigenvalues have in common, keeps their differences.
                inner = s[own] + (r[own] @ s[own] + s[own] @ r[own]) / 2
                inner -= np.eye(len(cluster)) * np.mean(np.diag(inner))
                x[:, cluster] = x[:, cluster] @ np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(np.float64))[1]
        r, s, values = measure()
        gaps = np.where(together, 1, values[None, :] - values[:, None])
        change = np.where(together, r / 2, (s + values[None, :] * r) / gaps)
        x = x + x @ change
        last, error = error, np.abs(change).max(initial=0)
        if error < 1e-18 or error < 1e-15 and error >= last / 2:
            break
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return values[order].astype(np.float64) * size, x.astype(np.float64)


def fit(vectors: DataFrame, components: int, scale: int, shift: int) -> Whitening:
    n, sums, matrix = covariance(vectors, scale, shift)
    values, axes = eigenvectors(matrix) if n else (np.zeros(0), np.zeros((0, 0)))
    trace = float(np.trace(matrix))
    some = min(components, int(np.sum(values > 1e-12 * trace)))
    return Whitening(n, sums, axes[:, :some], values[:some], trace)


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024,
           shift: int = 100_000) -> DataFrame:
    """Every usable vector's first components, one row for each: the id, ``component`` (from 1), ``n`` (vectors in
    all), ``deviation``, ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of what is returned is from the identity matrix, at worst).

    ``deviation`` is n * n times the vector's squared distance from the mean, a whole number; null if it exceeds a long.
    Rows whose vector is null, empty, or has null, infinite or undefined entries (or entries over 2^40 / ``scale``) are
    left out. Repeated rows and rows without an id count like any other. The others must have the same number of
    dimensions. Directions in which the vectors don't vary have no component; a table without vectors gives no rows.
    """
    vectors = usable_vectors(df, id_col, vector_col, scale)
    model = fit(vectors, components, scale, shift)
    id_type, some = vectors.schema["id"].dataType.simpleString(), len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle = [round(Fraction(s, model.n)) for s in model.sums]
        rest = np.array([s - model.n * m for s, m in zip(model.sums, middle)])
        axes = model.axes / np.sqrt(model.values)
        for batch in batches:
            x = _vectors(batch, scale, shift) - np.array(middle, np.float64)
            far = np.square(x * model.n - rest).sum(axis=1) >= 2.0 ** 62
            parts = np.where(far[:, None], 0, x).astype(np.int64) * model.n - rest
            deviation = pa.array((parts * parts).sum(axis=1), mask=far)
            w = (x - rest / model.n) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), deviation, pa.FixedSizeListArray.from_arrays(pa.array(w.ravel()), some).cast(pa.list_(pa.float64()))],
                ["id", "deviation", "w"])

    names = [column(id_col), *map(F.col, ("component", "n", "deviation", "whitened", "explained", "identity_error"))]
    if not some:
        return df.sparkSession.createDataFrame([], f"id {id_type}, component int, n long, deviation long, whitened double, "
                                                   "explained double, identity_error double").withColumnRenamed("id", id_col)
    projected = stored(vectors.mapInArrow(project, f"id {id_type}, deviation long, w array<double>"), "whitened")
    pairs = [(i, j) for i in range(some) for j in range(i, some)]
    measured = projected.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(measured[f"c{i}_{j}"] - (i == j)) for i, j in pairs)
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return (projected.select(F.col("id").alias(id_col), "deviation", F.posexplode("w").alias("k", "whitened"))
            .withColumns({"component": F.col("k") + 1, "n": F.lit(model.n).cast("long"), "explained": shares[F.col("k")],
                          "identity_error": F.lit(float(error))}).select(*names))
