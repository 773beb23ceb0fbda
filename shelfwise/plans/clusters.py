"""Store clustering jobs: size segments, peer groups per hub, and feature rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import clustering
from shelfwise.plans.common import table
from shelfwise.plans.stores import yearly_sales

SIZE_FEATURES = ("sales_area", "warehouse_area", "supply_days")


def kmeans_segments(spark: SparkSession, root: str, k: int = 6, seeds=tuple(range(1, 11))) -> DataFrame:
    """Segment stores by k-means on max-scaled size features (best of seeded runs, refined to a fixed point)."""
    shops = table(spark, root, "shops")
    scaled = clustering.max_scaled(shops, SIZE_FEATURES).filter(
        (F.col("sales_area") > 0) & (F.col("warehouse_area") > 0) & F.col("supply_days").isNotNull()
    ).select("store_id", *SIZE_FEATURES).cache()
    centers, _ = clustering.best_kmeans_centers(scaled, SIZE_FEATURES, k, seeds)
    assigned, _ = clustering.lloyd_refine(scaled, SIZE_FEATURES, centers)
    used = sorted(r[0] for r in assigned.select("cluster").distinct().collect())
    renumber = F.create_map(*[x for new, old in enumerate(used) for x in (F.lit(old), F.lit(new))])
    return assigned.select("store_id", renumber[F.col("cluster")].cast("int").alias("cluster"))


def peer_clusters(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Per hub, stores merged into seven peer clusters by nearest centroids; clusters of more than two stores."""
    shops = table(spark, root, "shops")
    scaled = clustering.max_scaled(shops, SIZE_FEATURES)
    return clustering.peer_clusters(scaled, "hub_id", "store_id", SIZE_FEATURES, k)


RANKED_FEATURES = ("sales_area", "warehouse_area", "supply_days", "has_parking", "latitude", "longitude")


def cluster_feature_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank store features by how far apart the mean yearly sales of clusters on that feature lie."""
    shops = table(spark, root, "shops").join(yearly_sales(spark, root), "store_id", "left").withColumn(
        "y", F.coalesce("y", F.lit(0.0))
    )
    return clustering.cluster_feature_rank(shops, RANKED_FEATURES, "y")
