"""Columns of number lists as numpy matrices, and sums over all vectors of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors are turned into matrices of at most this many numbers at a time.
BLOCK = 1 << 18


def is_usable(vector: Column, largest: float) -> Column:
    """Whether a list is there and all its entries are numbers of at most ``largest`` in size.

    Null, NaN and infinite entries fail the comparison.
    """
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) <= largest, F.lit(False))), F.lit(False))


def matrices(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The lists of ``size`` numbers in rows ``first`` to ``last`` (exclusive), block by block."""
    step = max(1, BLOCK // max(size, 1))
    for first in range(0, len(column), step):
        part = column[first : first + step]
        values = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield first, first + len(part), values.reshape(len(part), size)


def moments(vectors: DataFrame, column: str, size: int, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The matrix of summed products of all vectors, each led by a 1.

    ``change`` turns a block of ``size`` columns into ``width`` columns first.  Row 0 of the
    result holds the number of vectors and their sums.  Every task adds up its own vectors,
    so the shuffle carries one matrix per task.  Whole numbers add up exactly below 2 ** 53.
    """
    first, second = np.triu_indices(width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            for _, _, block in matrices(batch.column(0), size):
                led = np.column_stack([np.ones(len(block)), change(block)])
                total += led.T @ led
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(total[first, second])], ["i", "j", "total"])

    sums = vectors.select(column).mapInArrow(add, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = sums.toArrow()
    out = np.zeros((width + 1, width + 1))
    i, j = found["i"].to_numpy(), found["j"].to_numpy()
    out[i, j] = out[j, i] = found["total"].to_numpy()
    return out
