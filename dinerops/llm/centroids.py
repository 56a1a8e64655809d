"""Clusters vectors around centroids in exact integers, with a table of distances to pivots.

The distance of every vector to a few fixed pivots is stored once, beside the vector.  In each
round the distances from centroids to the same pivots are compared with it: by the triangle
inequality no centroid is nearer than the largest difference.  Only centroids that this bound
does not rule out get their exact squared distance, so results equal those of a full search.

Components become whole numbers first.  Vectors that are null, have another number of
components, or a null or non-finite one are left out.  Equal distances go to the centroid with
the smaller number.  A centroid without vectors stays where it is.  With fewer vectors than
centroids there are as many centroids as vectors, and none for an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerops.sources.staging import stage

PIVOTS = 8
ROWS = 4096  # vectors that a task compares at once
# Larger components could make a squared distance exceed 64 bits.
LARGEST = 1 << 27


def whole_numbers(vectors: DataFrame, scale: int = 256, size: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector``: floor(scale * x) of each component, for complete finite vectors only.

    Fails if a component exceeds LARGEST."""
    x = F.transform(F.col(vector), lambda v: F.floor(scale * v.cast("double")))
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    fits = F.forall("vector", lambda v: F.abs(v) < LARGEST)
    kept = vectors.filter((F.size(vector) == size) & finite).select(F.col(key).alias("id"), x.alias("vector"))
    checked = F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit("a component is too large to cluster")))
    return kept.select("id", checked.cast("array<int>").alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of one matrix from each of the other."""
    return np.stack([np.sqrt(_lengths(a.astype(np.float64) - row)) for row in b], 1)


def _nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and its squared distance."""
    bound = np.zeros((len(x), len(centroids)))
    for k in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - from_pivots[:, k]), out=bound)
    # Roots are rounded: a little less than the bound is certain.
    bound = np.maximum(bound * (1 - 1e-9) - 1e-3, 0) ** 2
    x = x.astype(np.int64)
    best = bound.argmin(1)
    least = _lengths(x - centroids[best])
    for k, centroid in enumerate(centroids):
        left = np.flatnonzero(bound[:, k] <= least)
        exact = _lengths(x[left] - centroid)
        closer = (exact < least[left]) | ((exact == least[left]) & (k < best[left]))
        best[left[closer]], least[left[closer]] = k, exact[closer]
    return best, least


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            yield batch.slice(k, ROWS)


def with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Store the vectors with their distance to each pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            far = _distances(_matrix(batch.column(1)), pivots)
            cells = pa.ListArray.from_arrays(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32), far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["id", "vector", "to_pivots"])

    kind = vectors.schema["id"].dataType.simpleString()
    return stage(vectors.mapInArrow(run, f"id {kind}, vector array<int>, to_pivots array<double>"), "pivot-table")


def _moved(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors."""
    from_pivots = _distances(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in _blocks(batches):
            x = _matrix(batch.column(0))
            best, _ = _nearest(x, _matrix(batch.column(1)), centroids, from_pivots)
            order = np.argsort(best, kind="stable")
            own, first = np.unique(best[order], return_index=True)
            total[own, :-1] += np.add.reduceat(x[order], first, 0, dtype=np.int64)
            total[:, -1] += np.bincount(best, minlength=len(centroids))
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (cluster, place, total)], ["cluster", "place", "total"])

    sums = table.select("vector", "to_pivots").mapInArrow(run, "cluster long, place long, total long")
    # A row for each component of each centroid.  Sums of very many vectors need more than 64 bits.
    rows = sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r.cluster, r.place): int(r.total) for r in rows}
    size = centroids.shape[1]
    return np.array([
        [total[k, j] // total[k, size] for j in range(size)] if total.get((k, size)) else old
        for k, old in enumerate(centroids.tolist())
    ], np.int64)


def cluster(vectors: DataFrame, order: Column, count: int = 40, rounds: int = 5, pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector of ``vectors`` (``id``, ``vector``, see :func:`whole_numbers`) to one of
    `count` centroids, which start as the first vectors by `order` and move `rounds` times.

    Returns ``id``, ``cluster`` and the squared ``distance``, and the final centroids.  The
    pivots are the first vectors that differ.
    """
    first = [r.vector for r in vectors.orderBy(order, "id").limit(count).select("vector").collect()]
    if not first:
        kind = vectors.schema["id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"id {kind}, cluster int, distance long"), np.zeros((0, 0), np.int64)
    centroids = np.array(first, np.int64)
    fixed = np.array(list(dict.fromkeys(map(tuple, first)))[:pivots], np.int64)
    table = with_pivots(vectors, fixed)
    for _ in range(rounds):
        centroids = _moved(table, fixed, centroids)
    from_pivots = _distances(centroids, fixed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            best, least = _nearest(_matrix(batch.column(1)), _matrix(batch.column(2)), centroids, from_pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32)), pa.array(least)], ["id", "cluster", "distance"])

    kind = table.schema["id"].dataType.simpleString()
    return table.mapInArrow(run, f"id {kind}, cluster int, distance long"), centroids
