"""Cluster vectors around centroids, found through a vantage-point tree.

In every round a tree over the centroids goes to all tasks. Each vector walks
it from the most promising branch on and leaves out branches that the triangle
inequality rules out. Vectors are whole numbers, so distances and means are exact
and do not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import materialize

CLUSTERS, ROUNDS, SIZE = 40, 5, 64
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Longest scaled vector kept; squared distances between such vectors fit 64 bits.
LONGEST = float(1 << 30)
LEAF = 8


def scale_vectors(vectors: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``: vectors of exactly ``size`` finite components as whole numbers, ``floor(scale * x)``.

    Null vectors and those of other sizes, with null or non-finite components
    or longer than 2^30 after scaling are left out.
    """
    x = F.transform("embedding", lambda c: F.lit(float(scale)) * c.cast("double"))
    length = F.aggregate("x", F.lit(0.0), lambda total, c: total + c * c)
    kept = vectors.where(F.size("embedding") == size).select("vec_id", x.alias("x")).where(length <= LONGEST ** 2)
    return kept.select("vec_id", F.transform("x", lambda c: F.floor(c)).alias("v"))


def first_centroids(points: DataFrame, clusters: int = CLUSTERS, seed: int = 2) -> np.ndarray:
    """The points whose ids come first in an order shuffled by ``seed``; fewer if there are not so many."""
    shuffled = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.v for r in points.orderBy(shuffled, "v").limit(clusters).collect()], np.int64)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``a`` to all rows of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class VantageTree:
    """Centroids by distance: each inner node holds one of them, and the nearer and the farther half of the rest."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        #: Centroids to compare at each node, and its branches with the least and largest distance from its first centroid.
        self.members: list[np.ndarray] = []
        self.branches: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(numbers)
        self.branches.append([])
        if len(numbers) > LEAF:
            # The centroid farthest from the first one sees the others at the most different distances.
            vantage = numbers[_squares(self.centroids[numbers[:1]], self.centroids[numbers])[0].argmax()]
            rest = numbers[numbers != vantage]
            away = np.sqrt(_squares(self.centroids[[vantage]], self.centroids[rest])[0])
            order = np.argsort(away, kind="stable")
            self.members[node] = np.array([vantage])
            for half in np.array_split(order, 2):
                child = self._grow(np.sort(rest[half]))
                self.branches[node].append((child, away[half].min(), away[half].max()))
        return node

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; of equally near ones the smallest number.

        All points walk the tree at once, each in its own order: the open
        branch with the least possible distance comes next, and a point is done
        when that exceeds its best distance. A branch that may hold an equally
        near centroid is still visited.
        """
        owner = np.full(len(points), len(self.centroids))
        best = np.full(len(points), np.iinfo(np.int64).max)
        least = np.full((len(points), len(self.members)), np.inf)
        least[:, 0] = 0
        active = np.arange(len(points))
        while len(active):
            node = least[active].argmin(1)
            bound = least[active, node]
            # Square roots are rounded, so the radius is a little wider than the best distance.
            going = bound <= np.sqrt(best[active]) * (1 + 1e-9)
            active, node = active[going], node[going]
            least[active, node] = np.inf
            for n in np.unique(node):
                rows, members = active[node == n], self.members[n]
                squares = _squares(points[rows], self.centroids[members])
                at = squares.argmin(1)
                near, number = squares[np.arange(len(rows)), at], members[at]
                closer = (near < best[rows]) | ((near == best[rows]) & (number < owner[rows]))
                best[rows[closer]], owner[rows[closer]] = near[closer], number[closer]
                for child, low, high in self.branches[n]:
                    away = np.sqrt(squares[:, 0])
                    slack = 1e-9 * (away + high)
                    least[rows, child] = np.maximum(0, np.maximum(low - away, away - high) - slack)
        return owner, best


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Means, rounded down, of the points nearest to each centroid; a centroid without points stays."""
    tree = points.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            values = _matrix(batch["v"], size)
            owner, _ = tree.value.nearest(values)
            np.add.at(sums, owner, values)
            counts += np.bincount(owner, minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = points.select("v").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    means = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in means.collect():
        moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def fit_centroids(points: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2) -> np.ndarray:
    """Centroids of ``points (vec_id, v)`` after some rounds; only sums per cluster reach the driver."""
    centroids = first_centroids(points, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(points, centroids)
    return centroids


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every point."""
    kind = points.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return points.selectExpr("vec_id", "cast(null as int) cluster", "cast(null as long) distance")
    tree = points.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, distance = tree.value.nearest(_matrix(batch["v"], centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(owner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = 2) -> DataFrame:
    """Each kept vector's cluster and squared distance, the cluster's and the total inertia, and a digest of its centroid.

    See ``scale_vectors`` for the vectors that are kept. Equal vectors fall
    into the same cluster; repeated and null ids stay as they are. With fewer
    vectors than ``clusters`` each starts a cluster; no vectors give no rows.
    """
    spark = vectors.sparkSession
    points = materialize(spark, scale_vectors(vectors, size, scale), "scaled-vectors")
    centroids = fit_centroids(points, clusters, rounds, seed)
    found = materialize(spark, assign_clusters(points, centroids), "clustered-vectors")
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)],
                                    "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    total = found.agg(F.sum("distance").alias("inertia"))
    # One row per cluster, so as small as the tree.
    return found.join(F.broadcast(inertia.crossJoin(total)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
