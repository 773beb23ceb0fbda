"""K-means over whole-number vectors, with distances looked up in tables.

A component x becomes floor(SCALE * x). Vectors are kept in blocks in which each dimension lists the values that
occur and every vector holds their places in the lists. In each round a task tabulates, for every dimension, the
squared difference of each listed value to each centroid's; a vector's distances are then sums of table rows. All
arithmetic is on whole numbers, so results don't depend on how rows are dealt to tasks.

Only vectors with exactly DIMENSIONS components, none of them null, infinite or not a number, take part, and only
those whose components stay below LARGEST after scaling, so that every distance fits into 64 bits. Rows without a key
take part but start no centroid. Repeated rows count each time. With fewer vectors than centroids, each starts
one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

DIMENSIONS = 64
SCALE = 1024
LARGEST = 1 << 27
CLUSTERS = 8
ROUNDS = 10
BLOCK = "keys array<bigint>, sizes array<int>, listed binary, places binary"
SUMS = "cluster int, n long, inertia long, sums array<bigint>"


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of scaled vectors: per dimension the sorted values that occur, and each vector's places among them."""
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        listed, places = zip(*(np.unique(column, return_inverse=True) for column in values.T))
        columns = [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([[len(v) for v in listed]], pa.list_(pa.int32())),
                   pa.array([np.concatenate(listed).astype("<i4").tobytes()]), pa.array([np.array(places, "<u2").tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, ["keys", "sizes", "listed", "places"])


def nearest(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each vector's cluster and squared distance, its places, and the values listed for each dimension."""
    listed = np.split(np.frombuffer(block["listed"], "<i4").astype(np.int64), np.cumsum(block["sizes"])[:-1])
    places = np.frombuffer(block["places"], "<u2").reshape(len(listed), -1)
    total = np.zeros((places.shape[1], len(centroids)), np.int64)
    for values, at, center in zip(listed, places, centroids.T):
        total += ((values[:, None] - center) ** 2)[at]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster], places, listed


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster the number of its vectors, their summed distance and their componentwise sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        n, inertia, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, centroids.shape[1]), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                cluster, distance, places, listed = nearest(block, centroids)
                n += np.bincount(cluster, minlength=k)
                np.add.at(inertia, cluster, distance)
                for d, (values, at) in enumerate(zip(listed, places)):
                    # How often each listed value occurs in each cluster, times the value.
                    times = np.bincount(cluster * len(values) + at, minlength=k * len(values)).reshape(k, -1)
                    sums[:, d] += times @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(n), pa.array(inertia), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "inertia", "sums"])

    parts = blocks.select("sizes", "listed", "places").mapInArrow(add, SUMS).where("n > 0")
    each = [F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(centroids.shape[1])]
    return {r[0]: (r[1], r[2], list(r[3:])) for r in parts.groupBy("cluster").agg(F.sum("n"), F.sum("inertia"), *each).collect()}


def centroid_clusters(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Rows (key, cluster, distance, cluster_inertia, inertia, centroid) for all vectors that take part.

    The first centroids are the vectors whose keys come first by a hash. ``distance`` is squared; ``cluster_inertia`` and
    ``inertia`` sum it over the cluster and over all; ``centroid`` lists the components of the cluster's centroid."""
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = (F.size(vector) == DIMENSIONS) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(key).cast("long").alias("key"), scaled.alias("v"))
    blocks = kept.mapInArrow(pack, BLOCK).checkpoint()
    first = kept.where("key is not null").orderBy(F.sha2(F.concat(F.lit("3:"), F.col("key").cast("string")).cast("binary"), 256), "v").limit(clusters)
    centroids = np.array([r.v for r in first.collect()], np.int64).reshape(-1, DIMENSIONS)
    if not len(centroids):
        return spark.createDataFrame([], f"{key} long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<bigint>")
    for _ in range(rounds):
        for c, (n, _, sums) in cluster_sums(blocks, centroids).items():
            centroids[c] = [s // n for s in sums]
    inertia = {c: i for c, (_, i, _) in cluster_sums(blocks, centroids).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                cluster, distance, *_ = nearest(block, centroids)
                yield pa.RecordBatch.from_arrays([pa.array(block["keys"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    found = blocks.mapInArrow(assign, "key long, cluster int, distance long")
    # One entry per cluster, so these stay small whatever the table's size.
    inertias = F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))])
    centers = F.array(*[F.array(*[F.lit(x).cast("long") for x in center]) for center in centroids.tolist()])
    return found.select(F.col("key").alias(key), "cluster", "distance", inertias[F.col("cluster")].alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"), centers[F.col("cluster")].alias("centroid"))
