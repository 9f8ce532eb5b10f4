"""Centroid clustering of embedding vectors in whole numbers.

Components are scaled and rounded down to integers, so sums and distances are
exact and a result doesn't depend on how rows are spread over tasks.  In each
round a task tabulates, for every dimension, the squared difference between each
integer that occurs in its rows and each centroid.  The distance of a vector is
then a sum of table entries.  Only the centroids and their sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.tables import read_table, stored

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
#: Integers beyond this are set to it, so that the distance of two vectors fits a 64-bit number.
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """``vectors`` holds ``vec_id, cluster, distance``; row ``c`` of ``centroids`` is the centre of cluster ``c``."""

    vectors: DataFrame
    centroids: np.ndarray


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, parts)``: the vectors with ``dimensions`` finite components, as integers ``floor(scale * x)``."""
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return embeddings.filter(usable).select("vec_id", F.transform("embedding", scaled).alias("parts"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the least SHA-256 after the seed, in that order."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(lot.asc_nulls_last(), "parts").limit(clusters).select("parts").collect()
    return np.array([r.parts for r in rows], np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (of equally near ones the first) and the squared distance to it."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        occurring, code = np.unique(column, return_inverse=True)
        distances += ((occurring[:, None] - centres) ** 2)[code]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("parts").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of their vectors; one without vectors stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch)
                cluster, _ = nearest(rows, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                for c in np.unique(cluster):
                    total[c] += rows[cluster == c].sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(count[used]),
                                          pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("parts").mapInArrow(sums, "cluster int, n long, sums array<long>")
    rows = (parts.select("cluster", "n", F.posexplode("sums").alias("dimension", "part"))
            .groupBy("cluster", "dimension").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect())
    moved = centroids.copy()
    for r in rows:
        moved[r.cluster, r.dimension] = r.total // r.n
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> Clusters:
    """Cluster the vectors of ``embeddings`` (``vec_id, embedding``) around centroids.

    Vectors that are NULL, have another number of components or any that is
    NULL or not finite are left out.  Repeated rows each count as a vector, also
    among the first centroids.  With fewer vectors than ``clusters`` there are
    as many clusters as vectors, and none for an empty table.
    """
    vectors = stored(whole_vectors(embeddings, dimensions, scale), "vectors")
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_rows(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    schema = vectors.select("vec_id").schema.add("cluster", "integer").add("distance", "long")
    return Clusters(stored(vectors.mapInArrow(assign, schema), "clusters"), centroids)


def centroid_hash(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every vector, with the sum of distances of its cluster and of all."""
    vectors, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    sums = {r.cluster: r.inertia for r in vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = [(c, sums[c], sum(sums.values()), centroid_hash(centroids[c])) for c in sorted(sums)]
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (vectors.join(F.broadcast(about), "cluster")   # a row for each cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
