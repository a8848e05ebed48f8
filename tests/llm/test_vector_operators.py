"""Whitening and clustering of vectors against plain numpy on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from orderlens.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, cluster string"


def odd_rows(rng, n, size):
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.1, size)], "x", "y") for i in range(n)]
    bad = [None, [], [None] * size, [float("nan"), *[0.0] * (size - 1)], [float("inf"), *[0.0] * (size - 1)], [0.5] * (size - 1)]
    return [*rows, rows[3], (None, rows[4][1], None, None), *[(900 + k, x, "x", "y") for k, x in enumerate(bad)]]


def test_whitened_components_match_the_covariance(spark):
    rows = odd_rows(np.random.default_rng(5), 300, 6)
    fit = [r for r in rows if r[1] and len(r[1]) == 6 and None not in r[1] and np.isfinite(r[1]).all()]
    x = np.floor(64 * np.array([r[1] for r in fit], np.float64)) + 1_000_000
    values, directions = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    expected = np.abs((x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1]))
    found = whitening.component_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == 6 * len(fit) and max(r.identity_error for r in found) < 1e-9
    by_id = {(r.vec_id, r.component): r for r in found}
    for row, want, steps in zip(fit, expected, x.astype(np.int64), strict=True):
        deviation = int(((len(fit) * steps - x.astype(np.int64).sum(axis=0)) ** 2).sum())
        for k in range(6):
            got = by_id[row[0], k + 1]
            assert abs(got.whitened) == pytest.approx(want[k], abs=1e-9) and got.deviation == deviation and got.n == len(fit)
            assert got.explained == pytest.approx(values[::-1][k] / values.sum())


@pytest.mark.parametrize("values", [[5, 3, 2, 1], [2, 2, 2, 1], [1 + 1e-9, 1 + 2e-9, 1, 1e-3], [3, 3 + 1e-13, 3 - 1e-13, 0], [0, 0, 0, 0]])
def test_refined_eigenvectors_with_clustered_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))
    turn, _ = np.linalg.qr(turn.astype(np.float64))
    matrix = (turn.astype(np.longdouble) * np.array(values, np.longdouble)) @ turn.T.astype(np.longdouble)
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 3e-15
    if len(set(values)) == 4 and min(np.diff(sorted(values))) > 1e-10:
        exact = np.abs(turn[:, np.argsort([-v for v in values])])
        # The rotation itself is only orthogonal to double precision, which the smallest gap magnifies.
        assert np.abs(np.abs(vectors) - exact).max() < 1e-15 / min(np.diff(sorted(values)))


def lloyd(rows, k, rounds):
    fit = [(i, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v, *_ in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    first = sorted((i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest(), n) for n, (i, _) in enumerate(fit))[:k]
    centres = [fit[n][1] for *_, n in first]

    def assign():
        return [min((int(((x - c) ** 2).sum()), j) for j, c in enumerate(centres)) for _, x in fit]

    for _ in range(rounds):
        near = assign()
        for j in range(len(centres)):
            own = [x for (_, x), (_, c) in zip(fit, near, strict=True) if c == j]
            if own:
                centres[j] = np.array([int(s) // len(own) for s in np.sum(own, axis=0)])
    return sorted((str(i), j, d, hashlib.sha256(",".join(map(str, centres[j])).encode()).hexdigest()) for (i, _), (d, j) in zip(fit, assign(), strict=True))


@pytest.mark.parametrize("n", [150, 12])
def test_clusters_equal_a_plain_search(spark, n):
    rows = odd_rows(np.random.default_rng(6), n, 64)
    found = centroids.cluster_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid_sha256) for r in found) == lloyd(rows, 40, 5)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster) for r in found)


def test_tree_search_gives_ties_to_the_smallest_number():
    rng = np.random.default_rng(3)
    points = rng.integers(-2, 3, (200, 3))  # many equal centroids and equal distances
    vectors = rng.integers(-3, 4, (500, 3))
    squared = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    found, distance = centroids.CentroidTree.build(points).nearest(vectors)
    assert (found == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_nothing_to_whiten_or_cluster(spark):
    for rows in ([], [(1, None, "x", "y")]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert whitening.component_report(df).count() == 0 and centroids.cluster_report(df).count() == 0
    alike = spark.createDataFrame([(i, [1.0, 2.0], "x", "y") for i in range(3)], SCHEMA)
    assert whitening.component_report(alike).count() == 0
