"""Clusters around centroids, in whole numbers: the same vectors give the same clusters everywhere.

The nearest centroid is found without comparing with all of them.  For vectors
of d components, the squared distance is at least d times the squared difference
of their means, plus the squared difference of their deviations.  Centroids are
sorted by mean, and each vector scans outward from its own: it ends where the
means alone are too far apart, and skips centroids whose deviation rules them
out.  Only the others are measured, with integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.storage import checkpointed

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
#: Components become integers after multiplication by this.
SCALE = 64
#: Larger components could overflow sums of squares of 64-bit integers.
MOST = 1 << 23


class Codebook:
    """Centroids sorted by the sum of their components, ready to be searched."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.total, self.deviation = self._shape(self.centroids)

    @staticmethod
    def _shape(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the components of each vector, and the root of their squared deviations from its mean."""
        total, d = x.sum(axis=1), x.shape[1]
        return total, np.sqrt((d * np.einsum("ij,ij->i", x, x) - total**2) / d)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row of integers, the smallest of several, and its squared distance."""
        k, d = self.centroids.shape
        total, deviation = self._shape(x)
        above = np.searchsorted(self.total, total)
        below = above - 1
        best, number = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), k)
        open_ = np.arange(len(x))
        while len(open_):
            up, down, own = above[open_], below[open_], total[open_]
            rise = np.where(up < k, self.total[np.minimum(up, k - 1)] - own, np.inf)
            fall = np.where(down >= 0, own - self.total[np.maximum(down, 0)], np.inf)
            rises = rise <= fall
            by_mean = np.minimum(rise, fall) ** 2 / d
            # Rounding moves a bound by far less than this slack; nothing near the best is ruled out.
            on = by_mean <= 1 + best[open_] * (1 + 1e-6)
            on &= np.isfinite(by_mean)
            open_, rises, by_mean = open_[on], rises[on], by_mean[on]
            at = np.where(rises, above[open_], below[open_])
            above[open_] += rises
            below[open_] -= ~rises
            bound = by_mean + (deviation[open_] - self.deviation[at]) ** 2
            near = bound <= 1 + best[open_] * (1 + 1e-6)
            rows, at = open_[near], at[near]
            apart = x[rows] - self.centroids[at]
            distance, name = np.einsum("ij,ij->i", apart, apart), self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (name < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], name[better]
        return number, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays.

    Every task adds its vectors up, so that k sums of each leave it.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, (k, d) = Codebook(centroids), centroids.shape
        sums, counts = np.zeros((k, d), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("point"))
                number, _ = book.nearest(x)
                counts += np.bincount(number, minlength=k)
                np.add.at(sums, number, x)
        names = np.arange(k * d)
        yield pa.RecordBatch.from_arrays([names // d, names % d, sums.ravel(), np.repeat(counts, d)], ["cluster", "component", "total", "n"])

    parts = points.select("point").mapInArrow(summed, "cluster long, component long, total long, n long")
    sums = parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
    moved = centroids.copy()
    for cluster, component, total, n in sums.collect():  # k times d rows
        if n:
            moved[cluster, component] = int(total) // n
    return moved


def centroid_clusters(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE, seed: int = 1
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for the rows of ``vectors(vec_id, embedding)``.

    Each component x becomes ``floor(scale * x)``.  The first centroids are the
    vectors whose vec_id has the smallest digests with ``seed``; then, in each
    round, all vectors go to their nearest centroid and centroids move to the
    floored mean of theirs.  ``distance`` is the squared one to the final
    ``centroid``; the inertias are its sums over the cluster and over all.

    Vectors that are null, of another length than ``components``, or hold a
    null, non-finite or huge component (over ``MOST`` when scaled) take no
    part.  With fewer vectors than ``clusters``, each starts a cluster.
    """
    spark = vectors.sparkSession
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double") * scale) > MOST)
    fit = vectors.filter((F.size("embedding") == components) & ~F.exists("embedding", bad))
    points = checkpointed(fit.select("vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("point")))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(digest, "vec_id", "point").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([row.point for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(centroids)
        for batch in batches:
            if len(batch):
                number, distance = book.nearest(_matrix(batch.column("point")))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), number.astype(np.int32), distance], ["vec_id", "cluster", "distance"])

    members = checkpointed(points.mapInArrow(assigned, schema))
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each cluster
    rows = [(i, inertia[i], sum(inertia.values()), centroids[i].tolist()) for i in inertia]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return members.join(F.broadcast(facts), "cluster").select(*members.columns, *facts.columns[1:])

