"""New-store estimation job: store features, training cohorts and look-alike regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lookalike import lookalike_estimates, weak_fits
from shelfwise.plans import stores
from shelfwise.plans.common import table

BASE_FEATURES = ["sales_area", "warehouse_area", "supply_days", "has_parking", "own_1km", "own_3km", "rival_1km",
                 "rival_3km", "city_stores", "routes_100", "routes_300"]


def store_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per store: imputed areas, size and access features, neighbour counts and interactions."""
    shops = table(spark, root, "shops").select("store_id", "supply_days", "has_parking")
    areas = stores.impute_store_areas(spark, root)
    neighbours = stores.neighbour_counts(spark, root)
    routes = stores.route_access(spark, root).select("store_id", "routes_100", "routes_300")
    joined = shops.join(areas, "store_id").join(neighbours, "store_id", "left").join(routes, "store_id", "left")
    filled = joined.select("store_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in BASE_FEATURES])
    return filled.select("*", *stores.interaction_columns(list(stores.INTERACTION_FEATURES)))


def feature_names() -> list[str]:
    f = list(stores.INTERACTION_FEATURES)
    pairs = [(a, b) for i, a in enumerate(f) for b in f[i + 1:]]
    return (BASE_FEATURES + [f"{x}_sq" for x in f] + [f"{a}_x_{b}" for a, b in pairs]
            + [f"{a}_div_{b}" for a, b in pairs])


def lookalike_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Predicted yearly sales, fit quality and three nearest peers for every new store."""
    cohorts = stores.store_cohorts(spark, root)
    features = store_feature_table(spark, root)
    return lookalike_estimates(cohorts.join(features, "store_id", "left"), feature_names(),
                               triples=list(stores.INTERACTION_FEATURES))


def weak_lookalike_fits(spark: SparkSession, root: str) -> DataFrame:
    """New stores whose look-alike fit is usable but weak (an R squared between 0 and 0.6)."""
    return weak_fits(lookalike_estimate(spark, root))
