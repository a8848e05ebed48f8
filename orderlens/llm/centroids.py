"""Clusters of vectors around moving centroids, exact in whole numbers.

In every round the centroids form a vantage-point tree, which is broadcast.  Every vector
searches it best first: it opens the branch that could hold the nearest centroid and stops
when no branch can hold one as near as the best so far.  Branches at exactly that distance
are still opened, so ties always go to the centroid with the smallest number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.vectors import is_usable, matrices

CENTROIDS = 40
ROUNDS = 5
SIZE = 64
# Entries are compared as whole multiples of 1 / SCALE.
SCALE = 256
# Keeps every squared distance of SIZE entries within a 64-bit integer.
LARGEST_ENTRY = 2.0**18


@dataclass
class CentroidTree:
    """Vantage points with two branches each; every branch knows its least and greatest distance from the point."""

    centroids: np.ndarray
    points: np.ndarray
    branches: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidTree:
        n = len(centroids)
        tree = cls(centroids, np.zeros(n, np.int64), np.full((n, 2), -1), np.zeros((n, 2)), np.zeros((n, 2)))
        waiting, used = [(np.arange(n), -1, 0)] if n else [], 0
        while waiting:
            members, parent, side = waiting.pop()
            node, used = used, used + 1
            tree.points[node] = members[0]
            if parent >= 0:
                tree.branches[parent, side] = node
            rest = members[1:]
            far = np.sqrt(((centroids[rest] - centroids[members[0]]) ** 2).sum(axis=1))
            order = np.argsort(far, kind="stable")
            for k, part in enumerate((order[: len(order) // 2], order[len(order) // 2 :])):
                if len(part):
                    tree.least[node, k], tree.greatest[node, k] = far[part[0]], far[part[-1]]
                    waiting.append((rest[part], node, k))
        return tree

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of every vector, and the squared distance to it."""
        found, best = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
        # What a branch can hold at best; branches that are unknown or done can hold nothing.
        bounds = np.full((len(vectors), len(self.points)), np.inf)
        bounds[:, :1] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            node = bounds[searching].argmin(axis=1)
            bound = bounds[searching, node]
            going = np.isfinite(bound) & (bound <= np.sqrt(best[searching]))
            searching, node, bound = searching[going], node[going], bound[going]
            bounds[searching, node] = np.inf
            number = self.points[node]
            away = vectors[searching] - self.centroids[number]
            squared = np.einsum("ij,ij->i", away, away)
            better = (squared < best[searching]) | (squared == best[searching]) & (number < found[searching])
            best[searching[better]], found[searching[better]] = squared[better], number[better]
            distance = np.sqrt(squared)
            for k in (0, 1):
                branch = self.branches[node, k]
                there = branch >= 0
                nearest = np.maximum(distance - self.greatest[node, k], self.least[node, k] - distance)
                # Roots are rounded, so a bound gives way by more than their error.
                nearest -= 1e-12 * (distance + self.greatest[node, k])
                bounds[searching[there], branch[there]] = np.maximum(nearest, bound)[there]
        return found, best


def _whole(block: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * block).astype(np.int64)


def _search(vectors: DataFrame, tree: CentroidTree) -> DataFrame:
    """``vectors`` (``vec_id, embedding``) as ``vec_id, cluster, distance``."""
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, block in matrices(batch.column(1), SIZE):
                cluster, distance = shared.value.nearest(_whole(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    kinds = [vectors.schema["vec_id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    return vectors.mapInArrow(assign, T.StructType(kinds))


def _moved(vectors: DataFrame, tree: CentroidTree) -> np.ndarray:
    """The rounded-down mean of every centroid's vectors; a centroid without vectors stays."""
    shared, k = vectors.sparkSession.sparkContext.broadcast(tree), len(tree.centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, SIZE), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, _, block in matrices(batch.column(0), SIZE):
                whole = _whole(block)
                cluster, _ = shared.value.nearest(whole)
                np.add.at(sums, cluster, whole)
                counts += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(counts)
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]))], ["cluster", "n", "sums"])

    parts = vectors.select("embedding").mapInArrow(add, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(SIZE)])
    centroids = tree.centroids.copy()
    for row in totals.collect():  # one row per centroid
        centroids[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return centroids


@dataclass
class Clustering:
    """Every vector's cluster and squared distance, and the final centroids."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster(df: DataFrame, n_centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: str = "2") -> Clustering:
    """Cluster the vectors of ``df`` (``vec_id, embedding``); other columns are ignored.

    Vectors count if they hold exactly ``SIZE`` entries, none of them null, NaN, infinite or
    over 2 ** 18 in size; the others are left out.  The first centroids are the vectors with
    the smallest SHA-256 of ``seed:vec_id``, those without an id last; there are fewer if there
    are fewer vectors.  Repeated rows count each time.
    """
    vectors = df.select("vec_id", "embedding").where(is_usable(F.col("embedding"), LARGEST_ENTRY) & (F.size("embedding") == SIZE))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "embedding").limit(n_centroids).select("embedding").collect()
    centroids = _whole(np.array([r["embedding"] for r in first], np.float64).reshape(-1, SIZE))
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, CentroidTree.build(centroids))
    return Clustering(_search(vectors, CentroidTree.build(centroids)), centroids)


def cluster_report(df: DataFrame) -> DataFrame:
    """One row per usable vector: its cluster, squared distances and a digest of the centroid.

    An empty table gives no rows.
    """
    found = cluster(df)
    totals = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    kept = totals.collect()  # one row per centroid
    text = [(k, ",".join(map(str, x))) for k, x in enumerate(found.centroids.tolist())]
    inertia = {r["cluster"]: r["cluster_inertia"] for r in kept}
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), t) for k, t in text]
    known = df.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
