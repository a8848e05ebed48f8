"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.operators.joins import fits_broadcast

KIND = "node long, other long"
BROADCAST_ROWS = 500_000


def smallest_reachable(node: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of some links, and for each the smallest id it is connected to by them."""
    ids, place = np.unique(np.concatenate([node, other]), return_inverse=True)
    a, b = place[: len(node)], place[len(node) :]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        # What a root is linked to becomes known to all ids that point to it.
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        root = root[root]
        if (root == before).all():
            return ids, ids[root]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each id of a task's links with the smallest id that it is connected to within the task."""
    held = [batch for batch in batches if batch.num_rows]
    if held:
        rows = pa.Table.from_batches(held)
        ids, root = smallest_reachable(rows.column(0).to_numpy(), rows.column(1).to_numpy())
        moved = np.flatnonzero(ids != root)
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(root[moved])], ["node", "other"])


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to an id that has none."""
    ends = links.select("node", F.lit(1).alias("up")).unionByName(links.select(F.col("other").alias("node"), F.lit(0).alias("up")))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return counts.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("least") == 0))).limit(1).count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component, which names it.

    ``links`` holds two integer columns, in any direction, repeats and self-links allowed.
    Every task joins up its own links, so a node has at most one link per task however many
    neighbours it has.  In each round all links of a node meet in one task, and then every
    link is moved on to where its target points.  That halves the distance to the smallest
    node, so the number of rounds is logarithmic.  Each round's links are stored.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    now = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    now = stored(now.mapInArrow(_contract, KIND), "links")
    while not _are_stars(now):
        met = stored(now.repartition("node").mapInArrow(_contract, KIND), "links")
        onward = met.groupBy("node").agg(F.min("other").alias("onward")).withColumnRenamed("node", "other")
        onward = F.broadcast(onward) if fits_broadcast(met, BROADCAST_ROWS) else onward
        now = stored(met.join(onward, "other", "left").select("node", F.coalesce("onward", "other").alias("other")), "links")
    return now.select("node", F.col("other").alias("component"))
