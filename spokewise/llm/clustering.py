"""Exact k-means over integer vectors with few full comparisons.

The starting centroids also serve as pivots.  A vector's distances to them, found
once and written beside it, make it the apex of a simplex over the pivots: its
coordinates within their span and its height above it.  Two apexes can't be
nearer to each other than with their heights on the same side, nor farther than
on opposite sides.  A centroid whose lower bound exceeds another's upper bound
isn't the nearest; the others are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spokewise.llm.tables import written

#: A component x becomes floor(SCALE * x); from FAR on, squared distances might not fit 64 bits.
SCALE, FAR = 1024, 1 << 17
#: Vectors compared at a time, and the share of their squared size by which rounding may move a bound.
ROWS, SLACK = 8192, 1e-6


class Pivots:
    """Turns squared distances to the pivots into apex coordinates."""

    def __init__(self, points: np.ndarray):
        """Choose pivots among `points`, leaving out those that (almost) lie in the span of earlier ones."""
        self.points, rows = points[:1], np.zeros((0, 0))
        for point in points[1:]:
            rest = self._coordinates(square_distances(point[None], self.points), rows)[0]
            size = float(((point - self.points[0]) ** 2).sum())
            if rest[-1] ** 2 > 1e-3 * size:
                rows = np.block([[rows, np.zeros((len(rows), 1))], [rest]])
                self.points = np.vstack([self.points, point])
        self.rows = rows

    @staticmethod
    def _coordinates(squares: np.ndarray, rows: np.ndarray) -> np.ndarray:
        squares = squares.astype(float)
        out = np.zeros((len(squares), len(rows) + 1))
        for k, row in enumerate(rows):
            inner = (squares[:, 0] + (row**2).sum() - squares[:, k + 1]) / 2
            out[:, k] = (inner - out[:, :k] @ row[:k]) / row[k]
        out[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (out[:, :-1] ** 2).sum(1), 0))
        return out

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates in the pivots' span, then the height above it."""
        return self._coordinates(square_distances(vectors, self.points), self.rows)


def square_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.stack([((vectors - o) ** 2).sum(1) for o in others], 1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid; the smaller number wins a tie."""
    flat = np.stack([((apexes[:, :-1] - t[:-1]) ** 2).sum(1) for t in tops], 1)
    height, top = apexes[:, -1:], tops[:, -1]
    slack = SLACK * ((apexes**2).sum(1)[:, None] + (tops**2).sum(1) + 1)
    possible = flat + (height - top) ** 2 - slack <= (flat + (height + top) ** 2 + slack).min(1)[:, None]
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    which = np.zeros(len(vectors), np.int32)
    for k, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, k])
        distance = ((vectors[at] - centroid) ** 2).sum(1)
        nearer = distance < best[at]
        best[at[nearer]], which[at[nearer]] = distance[nearer], k
    return which, best


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)


def _start(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors with the smallest hashes of their ids."""
    hashed = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.select(hashed.alias("h"), "ints").orderBy("h", "ints").limit(clusters)
    return np.array([r["ints"] for r in first.collect()], np.int64)


def cluster_vectors(embeddings: DataFrame, width: int = 64, clusters: int = 8, rounds: int = 10, seed: str = "3:") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to centroids; returns vec_id, cluster, distance and the final centroids.

    `embeddings` has vec_id and embedding; further columns are left out.  Vectors of
    another width, or with components that are null, not finite or beyond 131072
    either way, are left out.  Each round replaces a centroid by the floor of its
    vectors' mean; one without vectors stays.  Repeated rows count each time; with
    fewer than `clusters` rows there are fewer centroids, and without rows none.
    Only sums per cluster reach the driver.
    """
    spark = embeddings.sparkSession
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < FAR, F.lit(False)))
    ints = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = embeddings.select(F.col("vec_id").cast("long"), "embedding").where(usable).select("vec_id", ints.alias("ints"))
    centroids = _start(kept, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, width), np.int64)
    pivots = Pivots(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = np.asarray(part.column(1).flatten()).astype("<i4").reshape(-1, width)
                apexes = pivots.apexes(rows.astype(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in rows], pa.binary()),
                                                  pa.array([a.tobytes() for a in apexes], pa.binary())], names=["vec_id", "ints", "apex"])

    table = written(kept.mapInArrow(project, "vec_id long, ints binary, apex binary"), "vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        tops = pivots.apexes(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = _vectors(part.column(1), width)
                apexes = np.frombuffer(b"".join(part.column(2).to_pylist()), "<f8").reshape(len(rows), -1)
                yield part.column(0), rows, *nearest(rows, apexes, centroids, tops)

    def means(centroids: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((clusters, width), np.int64), np.zeros(clusters, np.int64)
            for _, rows, which, _ in assigned(batches, centroids):
                for k in range(len(centroids)):
                    sums[k] += rows[which == k].sum(0)
                counts += np.bincount(which, minlength=clusters)
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(some, width).astype(np.int32)), pa.array(np.tile(np.arange(width, dtype=np.int32), len(some))),
                 pa.array(sums[some].ravel()), pa.array(np.repeat(counts[some], width))], names=["cluster", "component", "total", "n"])

        parts = table.mapInArrow(add, "cluster int, component int, total long, n long")
        out = centroids.copy()
        for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            out[r["cluster"], r["component"]] = r["total"] // r["n"]
        return out

    for _ in range(rounds):
        centroids = means(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, which, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(which), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return written(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids
