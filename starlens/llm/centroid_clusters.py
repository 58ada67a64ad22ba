"""Clusters of vectors around centroids, with bounds that spare most distances.

Vectors become whole numbers, so that centroids and distances are exact and do not
depend on how the rows lie. Each vector keeps an upper bound of the distance to its
own centroid and a lower bound of that to every other. When centroids move, the
upper bound grows by the way of its own centroid. The lower bound shrinks by the
most that any other centroid can have come nearer, which is less than its way: seen
from the sphere that holds all vectors of a cluster, a centroid that moves sideways
hardly comes nearer. Only vectors whose bounds then overlap are compared with all
centroids.

How much nearer: with ``m`` the midpoint of the way from ``c`` to ``c'``, the
difference |x-c| - |x-c'| is 2 (x-m)(c'-c) / (|x-c| + |x-c'|), and the two distances
add up to 2 |x-m| at least. So it is at most the length of the way times the cosine
of the angle between the way and x-m. In the plane through the way and the centre
of the sphere that angle is smallest on a tangent of the sphere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.support import discard, shared_folder

#: Bounds give way by this part, more than rounding can amount to.
SLACK = 1e-9
#: Larger components would overflow the exact sums; with 64 components distances stay below 2^63.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and the components times ``scale``, rounded down, of vectors that can be compared.

    Left out are vectors that are NULL, of another length, or with a component
    that is NULL, not finite or beyond ``LARGEST`` after scaling.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<int>").alias("components"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first, fewer if there are not as many."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order, "components").limit(clusters).collect()
    return np.array([row["components"] for row in rows], np.int64)


def nearer_at_most(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any other centroid can have come nearer to one of its vectors.

    ``radius`` is that of a sphere around the cluster's old centroid with all its vectors.
    """
    way = np.linalg.norm(new - old, axis=1)
    middle = (old + new) / 2
    toward = middle[None, :, :] - old[:, None, :]  # from a cluster's centre to the middle of each way
    far = np.linalg.norm(toward, axis=2)
    along = -(toward * (new - old)[None, :, :]).sum(2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(along / (far * way), -1, 1))
        tangent = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    share = np.where(far > radius[:, None], np.cos(np.clip(angle - tangent, 0, np.pi / 2)), 1.0)
    nearer = np.where(way > 0, way * np.nan_to_num(share, nan=1.0), 0.0)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points (rows) to integer centroids (columns)."""
    return np.stack([np.square(points - centroid).sum(1) for centroid in centroids], axis=1)


class Assignment:
    """Assigns vectors to their nearest centroids after the centroids have moved."""

    def __init__(self, centroids: np.ndarray, old: np.ndarray | None = None, radius: np.ndarray | None = None):
        self.centroids = centroids
        if old is not None:
            self.way = np.linalg.norm(centroids - old, axis=1)
            self.nearer = nearer_at_most(old, centroids, radius)

    def __call__(self, points: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple:
        """New cluster, upper and lower bounds, and which vectors were compared with all centroids.

        Vectors without a cluster yet have -1.
        """
        held = cluster >= 0
        cluster, upper, lower = cluster.copy(), upper.copy(), lower.copy()
        upper[held] += self.way[cluster[held]] + SLACK * upper[held] if held.any() else 0
        lower[held] -= self.nearer[cluster[held]] + SLACK * lower[held] if held.any() else 0
        unclear = ~held | (upper >= lower)
        # The exact distance to a vector's own centroid often settles it.
        known = np.flatnonzero(unclear & held)
        upper[known] = np.sqrt(np.square(points[known] - self.centroids[cluster[known]]).sum(1)) * (1 + SLACK)
        compared = np.flatnonzero(~held | (upper >= lower))
        distances = squared_distances(points[compared], self.centroids)
        cluster[compared] = distances.argmin(1)  # of equal ones the first
        nearest = np.partition(distances, 1, axis=1) if len(self.centroids) > 1 else distances
        upper[compared] = np.sqrt(nearest[:, 0]) * (1 + SLACK)
        lower[compared] = np.sqrt(nearest[:, 1]) * (1 - SLACK) if len(self.centroids) > 1 else np.inf
        return cluster, upper, lower, compared


def _components(batch: pa.RecordBatch) -> np.ndarray:
    return batch["components"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _assigned(points: DataFrame, assign: Assignment) -> DataFrame:
    """``points`` with cluster and bounds brought up to date, and the cluster that each left (-1: none)."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left = batch["cluster"].to_numpy()
                cluster, upper, lower, _ = assign(_components(batch), left, batch["upper"].to_numpy(),
                                                  batch["lower"].to_numpy())
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["components"], *map(
                    pa.array, (cluster, upper, lower, left))], names=[*batch.schema.names[:5], "left"])

    state = points.select("vec_id", "components", "cluster", "upper", "lower")
    return state.mapInArrow(step, "vec_id long, components array<int>, cluster int, upper double, lower double, left int")


def _changes(points: DataFrame, clusters: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """By how much the size and the component sums of each cluster change through the vectors that moved."""
    moves = F.array(F.struct(F.col("cluster").alias("to"), F.lit(1).alias("sign")),
                    F.struct(F.col("left").alias("to"), F.lit(-1).alias("sign")))
    moved = points.where("cluster != left").select("components", F.inline(moves)).where("to >= 0")
    rows = moved.groupBy("to").agg(F.sum("sign").alias("size"), *[
        F.sum(F.col("sign").cast("long") * F.col("components")[k]).alias(f"c{k}") for k in range(dimensions)]).collect()
    size, sums = np.zeros(clusters, np.int64), np.zeros((clusters, dimensions), np.int64)
    for row in rows:
        size[row["to"]], sums[row["to"]] = row["size"], row[2:]
    return size, sums


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64,
                    scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Assign ``vectors`` (vec_id, embedding) to clusters, and return them with the final centroids.

    Centroids start as the vectors whose hashed ids come first. Each round assigns all
    vectors, of equally near centroids to the first, and moves every centroid to the
    mean of its vectors, rounded down; one without vectors stays. Vectors are assigned
    once more at the end. The rows hold vec_id, cluster and distance (squared).

    ``whole_vectors`` says which vectors take part. Repeated rows take part each by
    itself; equal vectors share a cluster. With fewer vectors than clusters there are
    only as many clusters, and an empty table gives no rows. Other columns play no part.

    Each round writes the vectors with their bounds to the shared folder and removes
    what the round before wrote, so a lost executor costs a part of one round.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(points, clusters, seed)
    state = points.select("*", F.lit(-1).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"))
    if not len(centroids):
        return state.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance")), centroids
    assign, size, sums, written = Assignment(centroids), 0, 0, None
    for _ in range(rounds):
        folder = shared_folder(spark)
        moved = _assigned(state, assign)
        moved.write.parquet(folder)
        if written:
            discard(spark, written)
        state, written = spark.read.schema(moved.schema).parquet(folder), folder
        more, change = _changes(state, len(centroids), dimensions)
        size, sums = size + more, sums + change
        radius = np.zeros(len(centroids))
        for row in state.groupBy("cluster").agg(F.max("upper").alias("radius")).collect():
            radius[row["cluster"]] = row["radius"]
        new = np.where(size[:, None] > 0, sums // np.maximum(size, 1)[:, None], centroids)
        assign, centroids = Assignment(new, centroids, radius), new

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _components(batch)
                cluster = batch["cluster"].to_numpy()
                distance = np.square(points - centroids[cluster]).sum(1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return _assigned(state, assign).mapInArrow(measure, "vec_id long, cluster int, distance long"), centroids
