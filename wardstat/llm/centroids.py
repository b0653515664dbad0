"""Exact k-means over whole-number vectors, with bounds that spare most distances.

A vector keeps a lower bound of its distance to any centroid but its own. While its own is nearer
than that, its cluster can't change. When centroids move, the bound has to give way, but seldom
by the full way that a centroid went. The vectors of a cluster lie in a sphere. Seen from the
middle of a centroid's way, it comes nearer by all of it only to vectors straight ahead, and at an
angle by the way times the cosine at most. So the sphere's smallest angle, found in the plane of
its centre and that way, limits the loss. Only vectors that the bound can't settle are compared with
every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import finite_vector, read_table
from wardstat.session import work_folder

#: Room for rounding in the bounds. Distances themselves are exact.
SLACK = 1e-6
#: Squared distances beyond this are given as this; components up to 4,096 stay below.
FARTHEST = 2.0**49

SUM = "cluster int, size long, radius double, squared long, vector array<double>"
STATE = f"vec_id long, vector array<double>, cluster int, squared long, lower double, sums array<struct<{SUM}>>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid; exact in whole numbers up to 2^22."""
    return (vectors**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * vectors @ centroids.T


def loosening(centroids: np.ndarray, moved: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer another centroid can have come to any of its vectors.

    Row i is the sphere of radius `radii[i]` around centroid i. For a vector x and a centroid that
    goes from a to b with middle m, |x-a| - |x-b| = 2 (x-m)(b-a) / (|x-a| + |x-b|), and the
    divisor is at least 2 |x-m|. So it is at most |b-a| times the cosine of the angle at m.
    """
    way = moved - centroids
    length = np.linalg.norm(way, axis=1)
    toward = centroids[:, None] - (centroids + moved) / 2
    far = np.linalg.norm(toward, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((toward * way).sum(2) / (far * length), -1, 1))
        half_width = np.arcsin(np.clip(radii[:, None] / far, 0, 1))
    nearest = np.where(radii[:, None] < far, np.maximum(angle - half_width, 0), 0)
    loss = np.where(length > 0, length * np.maximum(np.cos(nearest), 0) + SLACK, 0)
    np.fill_diagonal(loss, 0)
    return loss.max(axis=1, initial=0)


def assign(vectors: np.ndarray, cluster: np.ndarray, lower: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring `cluster` and the bounds `lower` up to date in place.

    Returns each vector's squared distance to its centroid, and how many vectors were compared with
    every centroid. Of centroids equally near, the one with the smaller number counts.
    """
    squared = ((vectors - centroids[cluster]) ** 2).sum(1)
    unsure = np.flatnonzero(np.sqrt(squared) + SLACK >= lower)
    every = squared_distances(vectors[unsure], centroids)
    cluster[unsure] = every.argmin(1)
    every.partition(min(1, len(centroids) - 1), axis=1)
    squared[unsure] = every[:, 0]
    lower[unsure] = np.sqrt(every[:, 1]) if len(centroids) > 1 else np.inf
    return squared, len(unsure)


def _sums(vectors: np.ndarray, cluster: np.ndarray, squared: np.ndarray) -> list[dict]:
    """What some vectors add to each cluster: their number, farthest and squared distance, and sum."""
    found = []
    for c in np.unique(cluster).tolist():
        own = cluster == c
        found.append({
            "cluster": c, "size": int(own.sum()), "radius": float(np.sqrt(squared[own].max())),
            "squared": int(squared[own].astype(np.int64).sum()), "vector": vectors[own].sum(0).tolist(),
        })
    return found


def _assigned(state: DataFrame, centroids: np.ndarray, loss: np.ndarray) -> DataFrame:
    """`state` with every vector at its nearest centroid, and sums by cluster in the first row of each batch.

    `loss` is what the bounds of each cluster lose as the centroids took their present places.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([
            ("cluster", pa.int32()), ("size", pa.int64()), ("radius", pa.float64()), ("squared", pa.int64()), ("vector", pa.list_(pa.float64())),
        ]))
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                cluster = batch.column("cluster").to_numpy().copy()
                lower = batch.column("lower").to_numpy() - loss[cluster]
                squared = np.minimum(assign(vectors, cluster, lower, centroids)[0], FARTHEST)
                sums = pa.array([_sums(vectors, cluster, squared)] + [None] * (batch.num_rows - 1), kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(squared.astype(np.int64)), pa.array(lower), sums],
                    ["vec_id", "vector", "cluster", "squared", "lower", "sums"],
                )

    return state.select("vec_id", "vector", "cluster", "lower").mapInArrow(run, STATE)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int, width: int, scale: int = 256) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of `vectors` (vec_id, embedding).

    Takes the vectors of `width` components, none of them null or non-finite, and turns each
    component x into floor(scale * x). The first centroids are the `clusters` vectors with the
    smallest SHA-256 of "seed:vec_id". Each of `rounds` rounds assigns every vector to its nearest
    centroid and moves each centroid to floor(sum / count) of its vectors; one without vectors
    stays. Then vectors are assigned once more. `distance` is squared; both kinds of inertia sum it,
    over a cluster and over all, and are null where they outgrow a long.

    Repeated rows count each. A vector without a vec_id is clustered but starts no centroid. Fewer vectors
    than `clusters` give fewer centroids, and no vectors an empty result. Other columns are left out.
    Each round writes its assignment, which the next one reads, so a lost executor costs one round at most.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "centroids")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where((F.size("embedding") == width) & finite_vector(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.where("vec_id IS NOT NULL").orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first]).reshape(len(first), width)
    loss = np.zeros(len(first))
    state = usable.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("lower"))
    if not first:
        state = state.limit(0)
    totals = [F.sum(F.col("vector")[n]) for n in range(width)]
    for n in range(rounds + 1):
        _assigned(state, centroids, loss).write.parquet(f"{folder}/{n}")
        state = spark.read.parquet(f"{folder}/{n}")
        # One row for each cluster.
        found = state.select(F.inline("sums")).groupBy("cluster").agg(
            F.sum("size").alias("size"), F.max("radius").alias("radius"), F.try_sum("squared").alias("squared"), F.array(*totals).alias("vector")
        ).collect()
        if n < rounds:
            moved, radii = centroids.copy(), np.zeros(len(centroids))
            for row in found:
                moved[row.cluster] = [int(total) // row.size for total in row.vector]
                radii[row.cluster] = row.radius
            loss, centroids = loosening(centroids, moved, radii), moved

    digest = lambda centroid: hashlib.sha256(",".join(str(int(x)) for x in centroid).encode()).hexdigest()
    inertia = None if any(row.squared is None for row in found) else sum(row.squared for row in found)
    facts = [(row.cluster, row.squared, inertia if inertia is None or inertia < 1 << 63 else None, digest(centroids[row.cluster])) for row in found]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", F.col("squared").alias("distance")).join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings in 40 clusters after five rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, seed=2, width=64)
