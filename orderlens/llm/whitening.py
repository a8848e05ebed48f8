"""Whitening of embeddings along the eigenvectors of their covariance.

The covariance is added up by Spark tasks over whole numbers, so it is exact.  Its
eigenvectors are found in single precision and then refined by matrix products in
extended precision (Ogita and Aishima's iteration), which doubles the right digits in each
step.  Eigenvalues too close for the iteration to tell apart are separated by solving the
small problem that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.vectors import is_usable, matrices, moments

COMPONENTS = 32
# Entries are compared as whole multiples of 1 / SCALE.
SCALE = 64
OFFSET = 1_000_000
LARGEST_ENTRY = 2.0**20
LARGEST_LONG = 2**63 - 1
# Eigenvalues this near each other, relative to the largest entry, are separated by a problem of their own.
CLOSE = 1e-10


def _separate(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Turn orthonormal ``vectors`` with nearly equal eigenvalues towards the eigenvectors in their span."""
    inner = vectors.T @ matrix @ vectors
    inner = inner - np.eye(len(inner), dtype=inner.dtype) * (np.trace(inner) / len(inner))
    size = np.abs(inner).max()
    if not size:
        return vectors
    _, turn = np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(np.float64))
    return vectors @ turn


def eigenvectors(matrix: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns.

    Both are right to double precision.  Equal eigenvalues get any orthonormal vectors of
    their common space.  The largest entry of every vector is positive.
    """
    size = np.abs(matrix).max(initial=0) or 1
    a = (matrix / size).astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    settled = 16 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(steps):
        skew, inner = one - x.T @ x, x.T @ a @ x
        # Small gaps magnify any asymmetry that rounding leaves.
        skew, inner = (skew + skew.T) / 2, (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        order = np.argsort(values)
        x, values, skew, inner = x[:, order], values[order], skew[order][:, order], inner[order][:, order]
        off = inner - np.diag(values)
        unsure = 2 * float(np.sqrt((off**2).sum()) + np.sqrt((a**2).sum()) * np.sqrt((skew**2).sum()))
        group = np.cumsum(np.append(0, np.diff(values) > max(unsure, CLOSE)))[: len(a)]
        together = group[:, None] == group[None, :]
        mixed = np.unique(group[(np.abs(np.where(together & (one == 0), off, 0)) > settled).any(axis=1)])
        for g in mixed:
            x[:, group == g] = _separate(a, x[:, group == g])
        if not len(mixed):
            gaps = np.where(together, 1, values[None, :] - values[:, None])
            x = x + x @ np.where(together, skew / 2, (inner + values[None, :] * skew) / gaps)
            if unsure <= settled:
                break
    values = np.diag(x.T @ a @ x) * size
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1) if len(a) else x
    return values[order].astype(np.float64), x.astype(np.float64)


@dataclass
class Whitening:
    """What turns a vector into its whitened components; ``centre`` and ``rest`` add up to the mean times SCALE."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def steps(self, block: np.ndarray) -> np.ndarray:
        return np.floor(SCALE * block) - self.centre

    def project(self, block: np.ndarray) -> np.ndarray:
        return (self.steps(block) - self.rest / max(self.n, 1)) @ self.directions / np.sqrt(self.eigenvalues)

    def deviations(self, block: np.ndarray) -> list[int | None]:
        """Squared distance from the mean, times ``(n * SCALE) ** 2``; None beyond a 64-bit integer."""
        steps, rest = self.steps(block).astype(np.int64), self.rest.astype(np.int64)
        reach = self.n * int(np.abs(steps).max(initial=0)) + int(np.abs(rest).max(initial=0))
        if reach**2 * steps.shape[1] > LARGEST_LONG:
            steps, rest = steps.astype(object), rest.astype(object)
        found = ((self.n * steps - rest) ** 2).sum(axis=1)
        return [int(x) if x <= LARGEST_LONG else None for x in found.tolist()]


def _usable(df: DataFrame, column: str, size: int | None = None) -> DataFrame:
    usable = df.where(is_usable(F.col(column), LARGEST_ENTRY))
    return usable if size is None else usable.where(F.size(column) == size)


def fit(df: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Whitening by the covariance of all usable vectors.

    A vector is usable if it and its entries are neither null, NaN, infinite nor over 2 ** 20
    in size, and if it has the most frequent length (of equally frequent ones the longest).
    Repeated rows count each time.  Directions in which the vectors do not vary are left out.
    """
    sizes = _usable(df, column).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    vectors = _usable(df, column, size)
    sums = moments(vectors, column, size, lambda block: np.floor(SCALE * block), size)[0]
    n = int(sums[0])
    centre = np.round(sums[1:] / max(n, 1))
    products = moments(vectors, column, size, lambda block: np.floor(SCALE * block) - centre, size).astype(np.longdouble)
    rest = products[0, 1:]
    covariance = (products[1:, 1:] - np.outer(rest, rest) / max(n, 1)) / max(n, 1)
    values, directions = eigenvectors(covariance)
    varied = int((values > size * np.finfo(np.float64).eps * values.max(initial=0)).sum())
    kept = min(components, varied)
    explained = values[:kept] / max(float(np.trace(covariance)), np.finfo(np.float64).tiny)
    return Whitening(n, centre, rest.astype(np.float64), directions[:, :kept], values[:kept], explained)


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The usable rows with ``whitened``, their components by falling variance, and ``deviation``.

    Columns of ``df`` with one of these two names are replaced.
    """
    added = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("whitened", "deviation") or c == column]
    rows = _usable(df, column, len(model.centre)).select(F.col(f"`{column}`").alias("_vector"), F.struct(*kept).alias("_row"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        width = len(fitted.eigenvalues)
        for batch in batches:
            for first, last, block in matrices(batch.column(0), len(fitted.centre)):
                ends = pa.array(np.arange(last - first + 1, dtype=np.int32) * width)
                lists = pa.ListArray.from_arrays(ends, pa.array(fitted.project(block).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[first:last], lists, pa.array(fitted.deviations(block), pa.int64())], ["_row", "whitened", "deviation"]
                )

    out = rows.mapInArrow(project, T.StructType([rows.schema["_row"], *added]))
    names = [c for c in rows.schema["_row"].dataType.names if c not in ("whitened", "deviation")]
    return out.select(*[F.col(f"_row.`{c}`") for c in names], "whitened", "deviation")


def identity_error(whitened: DataFrame, width: int) -> float:
    """How far the covariance of ``whitened`` is from the identity, by its worst entry; 0 without rows."""
    sums = moments(whitened, "whitened", width, lambda block: block, width)
    n, means = max(sums[0, 0], 1), sums[0, 1:] / max(sums[0, 0], 1)
    error = sums[1:, 1:] / n - np.outer(means, means) - np.eye(width)
    return float(np.abs(error).max(initial=0)) if sums[0, 0] else 0.0


def component_report(df: DataFrame) -> DataFrame:
    """One row per usable vector and component, with the share of variance the component explains.

    ``df`` holds ``vec_id`` and ``embedding``.  An empty table, or one whose vectors are all
    alike, gives no rows.
    """
    model = fit(df.select("vec_id", "embedding"))
    rows = whiten(df.select("vec_id", "embedding"), model)
    error = identity_error(rows, len(model.eigenvalues))
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
