"""Clusters with a pivot table against a full search in Python's integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinerops.llm import centroids


def _vectors(n: int) -> list[tuple]:
    """Points made up for the test, with repeated ones and incomplete rows."""
    r = random.Random(5)
    rows = [(k, [r.gauss(3 * (k % 4), 1) for _ in range(4)]) for k in range(n)]
    rows += [(n + k, rows[0][1]) for k in range(30)]
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]
    return rows + [(10_000 + k, v) for k, v in enumerate(odd)]


def _brute(points: dict[int, list[int]], count: int, rounds: int):
    places = [points[k] for k in sorted(points)[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p: min(range(len(places)), key=lambda k: (far(p, places[k]), k))
    for _ in range(rounds):
        own = {k: nearest(p) for k, p in points.items()}
        for c in range(len(places)):
            if members := [points[k] for k in points if own[k] == c]:
                places[c] = [sum(x) // len(members) for x in zip(*members)]
    return {k: (nearest(p), far(p, places[nearest(p)])) for k, p in points.items()}, places


@pytest.mark.parametrize("count,pivots", [(7, 3), (5, 1), (500, 8)])
def test_clusters_equal_a_full_search(spark, count, pivots):
    rows = _vectors(200)
    whole = centroids.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 16, 4)
    points = {k: [math.floor(16 * x) for x in v] for k, v in rows[:230]}
    assert {r.id: r.vector for r in whole.collect()} == points
    found, places = centroids.cluster(whole, F.col("id"), count, 3, pivots)
    want, want_places = _brute(points, count, 3)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == want
    assert places.tolist() == want_places


def test_no_vectors_and_too_large_ones(spark):
    schema = "vec_id long, embedding array<double>"
    found, places = centroids.cluster(centroids.whole_numbers(spark.createDataFrame([], schema)), F.col("id"))
    assert found.count() == 0 and places.size == 0
    with pytest.raises(Exception, match="too large"):
        centroids.whole_numbers(spark.createDataFrame([(1, [1e9] * 64)], schema)).collect()


def test_bounds_rule_out_only_farther_centroids():
    r = np.random.default_rng(2)
    x, c, p = (r.integers(-1000, 1000, (n, 8)) for n in (500, 30, 4))
    best, least = centroids._nearest(x, centroids._distances(x, p), c, centroids._distances(c, p))
    full = ((x[:, None] - c) ** 2).sum(2)
    assert best.tolist() == full.argmin(1).tolist() and least.tolist() == full.min(1).tolist()
