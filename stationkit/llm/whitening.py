"""Whiten embeddings by their principal components, found by spectral divide and conquer.

Spark sums the vectors and the products of their centred entries; the driver gets one row of
sums and one matrix of dims x dims, whatever the number of vectors.  The eigenvectors of that
matrix come from polar decompositions: the orthogonal factor of the matrix shifted by s has
the eigenvalue 1 where the matrix lies above s and -1 below, so half of it plus the identity
projects on the upper invariant subspace.  Each half is split again until single directions
are left.  The polar factor is computed by QR-based, dynamically weighted Halley steps, which
need no inverse.  The chosen directions then go to every task to whiten the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.session import written
from stationkit.sources.readings import read_table

EPS = np.finfo(float).eps
#: Entries are read as whole 1/1024 units, moved up so that usual ones are positive.
SCALE, SHIFT = 1024.0, 100_000
#: Entries beyond this can't be held as such a number with room for sums.
LARGEST = 2.0**40


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor U of the symmetric matrix ``a`` = U H."""
    x = a / np.linalg.norm(a)
    n = len(a)
    low = 0.1 * np.linalg.norm(np.linalg.qr(x)[1].diagonal(), -np.inf) / math.sqrt(n)
    low = min(1.0, max(low, EPS))
    for _ in range(60):
        # The weights stretch the smallest singular value as far towards 1 as it can go.
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        wa = math.sqrt(1 + d) + 0.5 * math.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * math.sqrt(1 + d)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([math.sqrt(wc) * x, np.eye(n)]))[0]
        new = wb / wc * x + (wa - wb / wc) / math.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        change = np.linalg.norm(new - x)
        x = new
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if change < 10 * EPS * n and 1 - low < 10 * EPS:
            break
    return x


def split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal matrix whose first k columns span the invariant subspace of the k largest
    eigenvalues of ``a``, and k, with 0 < k < n."""
    n = len(a)
    middle, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n)) / math.sqrt(n)
    best = None
    for attempt in range(12):
        # The mean lies between the eigenvalues; it only fails when it is one of them.
        at = middle + spread * (rng.uniform(-0.5, 0.5) if attempt else 0)
        upper = (polar_factor(a - at * np.eye(n)) + np.eye(n)) / 2
        k = round(float(np.trace(upper)))
        if not 0 < k < n:
            continue
        basis = rng.standard_normal((n, n))
        for _ in range(2):  # the second pass removes what rounding left of the other half
            basis = np.linalg.qr(np.hstack([upper @ basis[:, :k], basis[:, k:] - upper @ basis[:, k:]]))[0]
        rest = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        if best is None or rest < best[0]:
            best = rest, basis, k
        if rest <= 100 * EPS * n * np.linalg.norm(a):
            break
    if best is None:
        raise ArithmeticError("no shift splits the spectrum")
    return best[1], best[2]


def principal_components(a: np.ndarray, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of the symmetric matrix ``a``, falling, and their unit
    eigenvectors as columns.  Halves that can't hold any of them are left unsplit."""
    rng = np.random.default_rng(seed)
    size = np.linalg.norm(a)
    found: list[np.ndarray] = []
    parts = [np.eye(len(a))]  # bases of invariant subspaces, the largest eigenvalues last
    while parts and len(found) < wanted:
        basis = parts.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        n = len(inner)
        if n == 1 or np.linalg.norm(inner - np.trace(inner) / n * np.eye(n)) <= 10 * EPS * size:
            found += list(basis.T)
            continue
        turn, k = split(inner, rng)
        parts += [basis @ turn[:, k:], basis @ turn[:, :k]]
    vectors = np.array(found[:wanted]).reshape(-1, len(a)).T
    return np.einsum("ij,ij->j", vectors, a @ vectors), vectors


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def usable_vectors(vectors: DataFrame, column: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of every vector that can be whitened.

    NULL and empty vectors, and those with NULL, non-finite or absurdly large entries (over 2^40),
    are left out, as are vectors whose length isn't the table's most common one.
    """
    c = F.transform(column, lambda v: v.cast("double"))
    fine = (F.size(c) > 0) & F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST))
    rows = vectors.filter(F.coalesce(fine, F.lit(False)))
    x = F.transform(c, lambda v: F.floor(v * SCALE) + F.lit(SHIFT))
    return rows.select(F.col(id_col).alias("vec_id"), x.alias("x"))


def _sums(dims: int, mean: np.ndarray | None, weights: np.ndarray | None):
    """Per task: the number of rows, their sums, or with ``mean`` the products of centred rows,
    first multiplied by ``weights`` if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch.column(0), dims)
            if mean is None:
                part = np.concatenate([[len(x)], x.sum(axis=0)])
            else:
                y = x - mean
                y = y if weights is None else y @ weights
                part = (y.T @ y).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "v"])

    return run


def _total(rows: DataFrame, dims: int, mean: np.ndarray | None = None, weights: np.ndarray | None = None) -> np.ndarray:
    """The tasks' sums added up; only their total comes to the driver."""
    kind = "bigint" if mean is None else "double"
    parts = rows.select("x").mapInArrow(_sums(dims, mean, weights), f"i int, v {kind}")
    found = parts.groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")
    return found["v"].to_numpy()


def whitened_vectors(spark: SparkSession, vectors: DataFrame, components: int = 8, id_col: str = "vec_id") -> DataFrame:
    """Every usable vector on the ``components`` largest principal components, scaled to variance 1.

    One row per vector and component: ``vec_id``, ``component`` (from 1), ``n`` vectors, the
    vector's ``deviation`` from the mean (squares summed, in units of 1/n, exact; NULL if beyond a
    64-bit number), ``whitened``, the share of variance ``explained``, and ``identity_error``, how
    far the whitened values' covariance is from the identity.  Directions without variance give
    no component; without usable vectors there are no rows.  Repeated rows count as often as they come.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = written(spark, usable_vectors(vectors, id_col=id_col), "whole-vectors")
    dims = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if dims is None:
        return spark.createDataFrame([], schema)
    dims = dims["dims"]
    rows = rows.filter(F.size("x") == dims)
    n, *sums = _total(rows, dims).tolist()
    mean = np.array([s // n + s % n / n for s in sums])
    covariance = _total(rows, dims, mean).reshape(dims, dims) / n
    values, directions = principal_components((covariance + covariance.T) / 2, components)
    trace = float(np.trace(covariance))
    real = values > dims * EPS * trace
    values, directions = values[real], directions[:, real]
    if not len(values):
        return spark.createDataFrame([], schema)
    weights = directions / np.sqrt(values)
    k = len(values)
    identity_error = float(np.abs(_total(rows, dims, mean, weights).reshape(k, k) / n - np.eye(k)).max())
    exact = np.array(sums, np.int64)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), dims)
            apart = n * x - exact
            fits = np.square(apart.astype(float)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.square(apart).sum(axis=1), mask=~fits)
            order = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(order)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 deviation.take(pa.array(order)), pa.array(((x - mean) @ weights).ravel())],
                ["vec_id", "component", "deviation", "whitened"],
            )

    out = rows.mapInArrow(whiten, "vec_id bigint, component int, deviation bigint, whitened double")
    explained = F.element_at(F.array(*[F.lit(float(v / trace)) for v in values]), F.col("component"))
    return out.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored embeddings on their eight largest principal components."""
    return whitened_vectors(spark, read_table(spark, data_dir, "embeddings"))
