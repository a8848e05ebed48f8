"""Joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when Spark's size estimate is at most this many bytes, or, failing
# that, when it has at most this many rows.  Both are settable per session.
MAX_BROADCAST_BYTES_CONF = "orderlens.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_BROADCAST_ROWS_CONF = "orderlens.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own size estimate of ``df`` (file sizes for stored tables; huge when unknown)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Whether ``df`` is small enough to copy to every executor.

    First asks Spark's plan statistics, which know the size of stored tables
    without running anything.  When the estimate is unknown or too large (a
    checkpointed or computed frame), the rows are counted against the row
    limit, so pass a frame that is already materialised to keep that cheap.
    """
    conf = df.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, None)
    max_bytes = int(conf) if conf else DEFAULT_MAX_BROADCAST_BYTES
    if estimated_bytes(df) <= max_bytes:
        return True
    limit = max_broadcast_rows(df) if limit is None else limit
    return df.limit(limit + 1).count() <= limit


def join_small(
    big: DataFrame, small: DataFrame, on: list[str] | Column, how: str = "left", small_ok: bool | None = None
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it passes :func:`fits_broadcast`.

    Beyond the limit the join is left to a shuffle join, where adaptive query
    execution splits skewed keys.  Pass ``small_ok`` to reuse an earlier check.
    """
    ok = fits_broadcast(small) if small_ok is None else small_ok
    right = F.broadcast(small) if ok else small
    return big.join(right, on=on, how=how)
