"""Centroid clustering of embeddings in exact integer arithmetic, with most comparisons ruled out beforehand.

The starting centroids also serve as pivots. They span a simplex, and a vector's
distances to them, computed once, place it as a further corner: the apex of a larger
simplex. An apex has few coordinates, the last of them its height above the pivots.
The distance between two apexes never exceeds that of their vectors, and with one of
the heights turned over it never falls below. Per round, a task compares a vector
only with centroids whose lower bound is within the smallest upper bound.

A round reads the written vectors once and sends sums, not vectors, so a hot
cluster costs no more than an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.frames import read_table, saved

LARGEST = 2.0**27  # of a component as an integer: distances then fit 64 bits
FLAT = 1e-3  # a pivot this close to the span of the others, relative to its distance, adds no corner
SLACK = 1e-6  # added to squared bounds for rounding, relative to the squared distances from the first pivot


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Simplex:
    """Pivots in general position and their corners: pivot 0 at the origin, each further one in one more dimension."""

    pivots: np.ndarray  # (n, dims) integers
    corners: np.ndarray  # (n - 1, n - 1), lower triangular

    @classmethod
    def over(cls, vectors: np.ndarray) -> Simplex:
        simplex = cls(vectors[:1], np.zeros((0, 0)))
        for v in vectors[1:]:
            apex = simplex.apexes(v[None])[0]
            if apex[-1] > FLAT * np.sqrt((apex**2).sum()):
                grown = np.zeros((len(apex), len(apex)))
                grown[:-1, :-1], grown[-1] = simplex.corners, apex
                simplex = cls(np.vstack([simplex.pivots, v]), grown)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector from its distances to the pivots; the last one is its height."""
        far = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(np.float64)
        sides = ((self.corners**2).sum(axis=1) + far[:, :1] - far[:, 1:]) / 2
        base = np.linalg.solve(self.corners, sides.T).T if len(self.corners) else sides
        height = np.sqrt(np.maximum(far[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def possible_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For the apexes of some vectors and centroids, which centroids may be nearest to each vector."""
    base = ((vectors[:, None, :-1] - centroids[None, :, :-1]) ** 2).sum(axis=2)
    height, other = vectors[:, -1:], centroids[:, -1]
    slack = SLACK * ((vectors**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1))
    upper = base + (height + other) ** 2 + slack
    return base + (height - other) ** 2 - slack <= upper.min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equals) and the squared distance to it."""
    possible = possible_centroids(apexes, simplex.apexes(centroids))
    distance = np.full(possible.shape, np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        distance[rows, k] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
    found = distance.argmin(axis=1)
    return found, distance[np.arange(len(found)), found]


def as_integers(embeddings: DataFrame, dims: int, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of each component times ``scale``, of all usable embeddings."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(rows_of(batch.column("embedding"), dims) * scale)
            sound = (np.abs(scaled) < LARGEST).all(axis=1)  # false for non-finite numbers, too
            vectors = pa.FixedSizeListArray.from_arrays(pa.array(scaled[sound].astype(np.int32).ravel()), dims)
            ids = batch.column("vec_id").filter(pa.array(sound))
            yield pa.RecordBatch.from_arrays([ids, vectors.cast(pa.list_(pa.int32()))], names=["vec_id", "vector"])

    whole = embeddings.where((F.size("embedding") == dims) & F.forall("embedding", lambda x: x.isNotNull()))
    return whole.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(convert, "vec_id long, vector array<int>")


def with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(rows_of(batch.column("vector"), simplex.pivots.shape[1]).astype(np.int64))
            yield batch.append_column("apex", pa.array(list(apexes), pa.list_(pa.float64())))

    return vectors.mapInArrow(place, "vec_id long, vector array<int>, apex array<double>")


def assigned(vectors: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, apexes = rows_of(batch.column("vector"), centroids.shape[1]).astype(np.int64), rows_of(batch.column("apex"), len(simplex.pivots))
            cluster, distance = nearest(x, apexes, centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their vectors, or unchanged without any."""
    clusters, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((clusters, dims), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            x, apexes = rows_of(batch.column("vector"), dims).astype(np.int64), rows_of(batch.column("apex"), len(simplex.pivots))
            found, _ = nearest(x, apexes, centroids, simplex)
            for k in np.unique(found):
                sums[k] += x[found == k].sum(axis=0)
            sizes += np.bincount(found, minlength=clusters)
        place = np.indices(sums.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(place[0]), pa.array(place[1]), pa.array(sums.ravel()), pa.array(np.repeat(sizes, dims))],
                                         names=["cluster", "component", "total", "members"])

    parts = vectors.mapInArrow(add_up, "cluster int, component int, total long, members long")
    found = centroids.copy()
    for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        if r.members:
            found[r.cluster, r.component] = r.total // r.members
    return found


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, scale: float = 1024.0, seed: int = 3
) -> DataFrame:
    """Cluster all embeddings of ``dims`` components; reruns agree exactly.

    Components count as the floor of ``scale`` times their value. Centroids start as the
    vectors with the smallest SHA-256 of ``seed:vec_id``, then follow the floor of their
    members' mean for ``rounds`` rounds. Ties go to the centroid with the smaller number.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its sum over
    the cluster and over all) and ``centroid_sha256``. Embeddings that are null, of another length,
    or hold null, non-finite or huge components (2^27 or more once scaled) are left out.
    Repeated rows count each; a null id is hashed as an empty one. Fewer vectors than
    ``clusters`` make fewer clusters, and an empty table none.
    """
    vectors = saved(as_integers(embeddings, dims, scale), "cluster-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = vectors.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in start], np.int64).reshape(-1, dims)
    if not start:
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    simplex = Simplex.over(centroids)
    placed = saved(with_apexes(vectors, simplex), "cluster-apexes")
    for _ in range(rounds):
        before, centroids = centroids, moved(placed, centroids, simplex)
        if (before == centroids).all():
            break
    found = saved(assigned(placed, centroids, simplex), "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = [(k, total, sum(inertia.values()), digests[k]) for k, total in inertia.items()]
    described = found.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
