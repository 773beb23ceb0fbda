"""Clustering of stores: k-means on MLlib, per-group centroid merging, cluster rankings.

Centroid tables are tiny (k rows) and travel as literals; assignment and centroid
updates are distributed passes over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_scaled(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Divide each column by its maximum (one small aggregate read back as scalars)."""
    maxima = df.agg(*[F.max(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.try_divide(F.col(c).cast("double"), F.lit(float(maxima[c] or 0.0))) for c in cols})


def nearest_center(cols: Sequence[str], centers: list[list[float]]) -> Column:
    """Index of the nearest center (squared Euclidean), ties to the smaller index."""
    options = []
    for i, center in enumerate(centers):
        d = None
        for c, v in zip(cols, center):
            term = F.pow(F.col(c) - F.lit(float(v)), 2)
            d = term if d is None else d + term
        options.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*options)).getField("i")


def best_kmeans_centers(df: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int]) -> tuple[list, float]:
    """Centers of the MLlib k-means run with the lowest within-cluster sum of squares."""
    data = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(df.select(*cols)).select("_v").cache()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=1e-9).fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[1]:
            best = ([list(map(float, c)) for c in model.clusterCenters()], cost)
    data.unpersist()
    return best


def lloyd_refine(df: DataFrame, cols: Sequence[str], centers: list[list[float]]) -> DataFrame:
    """Alternate assignment and centroid update until the centroids stop moving.

    At the fixed point every row's cluster is the nearest centroid, and every
    centroid is the mean of its members. Empty clusters are dropped.
    """
    while True:
        assigned = df.withColumn("_c", nearest_center(cols, centers))
        means = assigned.groupBy("_c").agg(*[F.avg(c).alias(c) for c in cols]).orderBy("_c").collect()
        new_centers = [[float(r[c]) for c in cols] for r in means]
        if len(new_centers) == len(centers) and np.allclose(new_centers, centers, rtol=0, atol=1e-12):
            break
        centers = new_centers
    return df.withColumn("cluster", nearest_center(cols, centers)), centers


def within_ss(assigned: DataFrame, cols: Sequence[str]) -> float:
    means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    joined = assigned.join(means, "cluster")
    total = None
    for c in cols:
        term = F.pow(F.col(c) - F.col(f"_m_{c}"), 2)
        total = term if total is None else total + term
    return float(joined.agg(F.sum(total)).first()[0] or 0.0)


def merge_to_k(points: np.ndarray, k: int) -> np.ndarray:
    """Agglomerative centroid merging from singletons down to ``k`` clusters.

    The two clusters with the nearest centroids merge (ties: lowest indices); the
    merged centroid is the size-weighted mean. Returns a label per point.
    """
    n = len(points)
    labels = np.arange(n)
    if n <= k:
        return labels
    centroids = points.astype(float).copy()
    sizes = np.ones(n)
    alive = np.ones(n, dtype=bool)
    dist = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(dist, np.inf)
    for _ in range(n - k):
        flat = int(np.argmin(dist))
        i, j = divmod(flat, n)
        i, j = min(i, j), max(i, j)
        centroids[i] = (centroids[i] * sizes[i] + centroids[j] * sizes[j]) / (sizes[i] + sizes[j])
        sizes[i] += sizes[j]
        alive[j] = False
        labels[labels == j] = i
        dist[j, :] = np.inf
        dist[:, j] = np.inf
        row = ((centroids[alive] - centroids[i]) ** 2).sum(-1)
        dist[i, alive] = row
        dist[alive, i] = row
        dist[i, i] = np.inf
    _, dense = np.unique(labels, return_inverse=True)
    return dense


def peer_clusters(df: DataFrame, group: str, key: str, cols: Sequence[str], k: int = 7, min_size: int = 3) -> DataFrame:
    """Per group, merge points down to ``k`` clusters; keep clusters with at least ``min_size`` members."""
    cols = list(cols)
    key_type = df.schema[key].dataType.simpleString()
    group_type = df.schema[group].dataType.simpleString()

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key).reset_index(drop=True)
        labels = merge_to_k(pdf[cols].fillna(0.0).to_numpy(dtype=float), k)
        out = pd.DataFrame({group: pdf[group], key: pdf[key], "cluster": labels.astype("int32")})
        sizes = out.groupby("cluster")[key].transform("count")
        out["size"] = sizes.astype("int64")
        return out[out["size"] >= min_size]

    schema = f"{group} {group_type}, {key} {key_type}, cluster int, size bigint"
    return df.select(group, key, *cols).groupBy(group).applyInPandas(per_group, schema)


def one_dim_kmeans(values: np.ndarray, k: int, iters: int = 100) -> np.ndarray:
    """Deterministic 1-D k-means started at evenly spaced quantiles."""
    centers = np.unique(np.quantile(values, np.linspace(0, 1, k)))
    labels = np.zeros(len(values), dtype=int)
    for _ in range(iters):
        labels = np.argmin(np.abs(values[:, None] - centers[None, :]), axis=1)
        new = np.array([values[labels == i].mean() if np.any(labels == i) else centers[i] for i in range(len(centers))])
        if np.allclose(new, centers):
            break
        centers = new
    return labels


def cluster_feature_rank(df: DataFrame, cols: Sequence[str], target: str, k_from: int = 3, k_max: int = 12,
                         need: int = 3, min_size: int = 3) -> DataFrame:
    """Per feature, cluster on that feature alone, raising k from ``k_from`` until ``need`` clusters
    have at least ``min_size`` members; score = sample deviation of those clusters' mean targets."""
    long = df.select(target, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [target], list(cols), "feature", "value"
    ).filter(F.col("value").isNotNull())

    def per_feature(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy(dtype=float)
        y = pdf[target].fillna(0.0).to_numpy(dtype=float)
        for k in range(k_from, k_max + 1):
            labels = one_dim_kmeans(values, k)
            counts = np.bincount(labels)
            big = [i for i, c in enumerate(counts) if c >= min_size]
            if len(big) >= need:
                means = [y[labels == i].mean() for i in big]
                return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "k": [k], "clusters": [len(big)],
                                     "score": [float(np.std(means, ddof=1))]})
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "k": [k_max], "clusters": [0], "score": [None]})

    scores = long.groupBy("feature").applyInPandas(per_feature, "feature string, k int, clusters int, score double")
    from pyspark.sql import Window

    return scores.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("score").desc_nulls_last(), "feature")).cast("int"))
