"""Cluster vectors of integers around centroids, exactly, with few distances computed in full.

N-simplex projection: a vector's distances to a few pivots place it as the apex over the simplex
of the pivots.  Between two apexes, the straight line is never longer than the true distance, and
the line to the other one's mirror image below the simplex never shorter.  The apexes of all
vectors are computed once.  In every round their bounds rule out most centroids, and only the
others are compared with the vector itself, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpjack.llm.stored import stored

# Components are kept within this bound either way, so that squared distances fit into 64 bits.
MOST = 1 << 26
# Room for rounding in the bounds, as a share of the squared distances to the first pivot.
ROUNDING = 1e-5
# A pivot this near to the others' plane, as a share of its distance, would make rounding worse.
FLAT = 0.05
# Numbers in the work arrays of a task.
WORK = 1 << 22


class Simplex(NamedTuple):
    """Pivots, their squared distances from the first one, and the matrix that turns products with
    the edges from there into coordinates."""

    pivots: np.ndarray
    edges: np.ndarray
    matrix: np.ndarray


class Clusters(NamedTuple):
    """``assigned`` has the id, ``cluster`` and squared ``distance`` of every vector."""

    assigned: DataFrame
    centroids: list[list[int]]


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """From each vector to each point, exactly."""
    return np.stack([((vectors - point) ** 2).sum(axis=1) for point in points], axis=1)


def simplex(pivots: np.ndarray) -> Simplex:
    between = squared_distances(pivots, pivots).astype(np.float64)
    products = (between[1:, :1] + between[:1, 1:] - between[1:, 1:]) / 2
    return Simplex(pivots, between[0, 1:], np.linalg.inv(np.linalg.cholesky(products)).T)


def apexes(vectors: np.ndarray, base: Simplex) -> np.ndarray:
    """The coordinates of each vector over the simplex; the last one is its height."""
    distances = squared_distances(vectors, base.pivots).astype(np.float64)
    flat = (distances[:, :1] + base.edges - distances[:, 1:]) / 2 @ base.matrix
    height = np.sqrt(np.maximum(distances[:, 0] - (flat ** 2).sum(axis=1), 0))
    return np.column_stack([flat, height])


def spread_pivots(points: np.ndarray, most: int) -> Simplex:
    """A simplex of up to ``most`` of the points, each the highest over those before it."""
    base = simplex(points[:1])
    scale = math.sqrt(squared_distances(points, points[:1]).max())
    while len(base.pivots) < most:
        height = apexes(points, base)[:, -1]
        if height.max() <= FLAT * scale:
            break
        base = simplex(np.vstack([base.pivots, points[height.argmax()]]))
    return base


def nearest(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray,
            base: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, the first of equally near ones, its squared distance,
    and how many distances were computed in full.  ``places`` are the vectors' apexes."""
    goals = apexes(centroids, base)
    lower = np.stack([((places - goal) ** 2).sum(axis=1) for goal in goals], axis=1)
    upper = lower + 4 * places[:, -1:] * goals[:, -1]
    rounding = ROUNDING * ((places ** 2).sum(axis=1)[:, None] + (goals ** 2).sum(axis=1))
    distance = np.full(lower.shape, np.iinfo(np.int64).max)

    def compare(vector: np.ndarray, centroid: np.ndarray) -> int:
        step = max(1, WORK // vectors.shape[1])
        for at in range(0, len(vector), step):
            v, c = vector[at:at + step], centroid[at:at + step]
            distance[v, c] = ((vectors[v] - centroids[c]) ** 2).sum(axis=1)
        return len(vector)

    # The most promising centroid first: its distance is a closer limit than the upper bounds.
    rows = np.arange(len(vectors))
    computed = compare(rows, lower.argmin(axis=1))
    limit = np.minimum((upper + rounding).min(axis=1), distance.min(axis=1))
    open_pairs = (lower - rounding <= limit[:, None]) & (distance == np.iinfo(np.int64).max)
    computed += compare(*np.nonzero(open_pairs))
    best = distance.argmin(axis=1)
    return best, distance[rows, best], computed


def _matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _rows(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def whole_vectors(table: DataFrame, size: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """The vectors of just ``size`` finite components, each turned into ``floor(scale * x)``."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floor = lambda x: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x.cast("double") * scale))).cast("int")
    return (table.where((F.size(vector) == size) & finite)
            .select(F.col(id_column).alias("id"), F.transform(vector, floor).alias("vector")))


def cluster(table: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
            pivots: int = 8, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding") -> Clusters:
    """Assign every vector to the nearest of some centroids, which move to their vectors' mean.

    Components count as ``floor(scale * x)``.  Vectors that are null, of another size than
    ``size`` or have a component that is null or not finite are left out.  Scaled components are
    held within 2**26 either way.  The first centroids are the vectors with the smallest SHA-256
    of ``seed:id``; a null id counts as an empty one, and of equal ids the smaller vector is first.
    Means are rounded down.  An empty cluster keeps its centroid, and of equally near centroids
    the first is taken.

    Repeated rows count each by itself.  With fewer vectors than clusters every vector starts one,
    and an empty table gives an empty result without centroids.  Other columns may have any name.
    The driver and the tasks hold one vector for each cluster, however many rows there are.
    """
    kept = whole_vectors(table, size, scale, id_column, vector_column)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), size)
    kind = kept.schema["id"].dataType.simpleString()
    if not first:
        empty = kept.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clusters(empty, [])
    base = spread_pivots(centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = apexes(_matrix(batch.column("vector"), np.int64), base)
            yield pa.RecordBatch.from_arrays([*batch.columns, _rows(found)], ["id", "vector", "apex"])

    placed = stored(kept.mapInArrow(place, f"id {kind}, vector array<int>, apex array<double>"), "placed-vectors")
    for _ in range(rounds):
        centroids = _moved(placed, centroids, base)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance, _ = nearest(_matrix(batch.column("vector"), np.int64),
                                        _matrix(batch.column("apex"), np.float64), centroids, base)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = stored(placed.mapInArrow(assign, f"id {kind}, cluster int, distance bigint"), "clusters")
    return Clusters(assigned.withColumnRenamed("id", id_column), centroids.tolist())


def _moved(placed: DataFrame, centroids: np.ndarray, base: Simplex) -> np.ndarray:
    """The centroids after one round: each task sums its vectors by cluster, Spark adds the sums."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.int64)
            best, _, _ = nearest(vectors, _matrix(batch.column("apex"), np.float64), centroids, base)
            count += np.bincount(best, minlength=len(centroids))
            np.add.at(total, best, vectors)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(count), dtype=np.int32)), pa.array(count), _rows(total)], ["cluster", "n", "total"])

    parts = placed.mapInArrow(sums, "cluster int, n bigint, total array<bigint>")
    found = (parts.select("cluster", "n", F.posexplode("total").alias("component", "total"))
             .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    moved = centroids.copy()
    for row in found.where("n > 0").collect():
        moved[row.cluster, row.component] = row.total // row.n
    return moved
