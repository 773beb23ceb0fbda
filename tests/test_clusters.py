import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import clustering
from shelfwise.plans import clusters


def test_kmeans_segments_is_a_lloyd_fixed_point(spark, root):
    seg = clusters.kmeans_segments(spark, root).toPandas()
    shops = spark.read.parquet(f"{root}/shops.parquet")
    scaled = clustering.max_scaled(shops, clusters.SIZE_FEATURES).toPandas().set_index("store_id")
    x = scaled.loc[seg.store_id, list(clusters.SIZE_FEATURES)].to_numpy()
    labels = seg.cluster.to_numpy()
    assert set(labels) <= set(range(6))
    cents = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    ids = sorted(cents)
    d = np.stack([((x - cents[c]) ** 2).sum(1) for c in ids], axis=1)
    nearest = np.array(ids)[np.argmin(d, axis=1)]
    assert (nearest == labels).all()
    wcss = sum(((x[labels == c] - cents[c]) ** 2).sum() for c in ids)
    best = min(clustering.best_kmeans_centers(
        spark.createDataFrame(scaled.loc[seg.store_id, list(clusters.SIZE_FEATURES)].reset_index(drop=True)),
        clusters.SIZE_FEATURES, 6, range(1, 11))[1], 1e18)
    assert wcss <= 1.05 * best + 1e-12


def test_merge_to_k_recovers_planted_groups():
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(c, 0.05, size=(10, 2)) for c in ([0, 0], [5, 5], [0, 5])])
    labels = clustering.merge_to_k(pts, 3)
    groups = [set(labels[i * 10:(i + 1) * 10]) for i in range(3)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3


def test_peer_clusters_keep_groups_over_two(spark, root):
    out = clusters.peer_clusters(spark, root)
    assert out.filter(F.col("size") <= 2).count() == 0
    per_hub = out.groupBy("hub_id").agg(F.countDistinct("cluster").alias("n")).collect()
    assert all(r.n <= 7 for r in per_hub)


def test_feature_rank_orders_scores(spark, root):
    rows = clusters.cluster_feature_rank(spark, root).orderBy("rank").collect()
    scores = [r.score for r in rows if r.score is not None]
    assert scores == sorted(scores, reverse=True)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
