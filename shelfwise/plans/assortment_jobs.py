"""Assortment job: greedy add-on picks per store from current targets, movements and the add-on links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.assortment import addon_cover
from shelfwise.plans.common import table
from shelfwise.plans.targets import current_targets


def greedy_addon_cover(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Per store and pair of categories, the add-ons that cover its open base demand best, up to the wanted number.

    The demand of a base product is its total current target in the store, rounded up; base products without one are left
    out. Sales are units moved during ``year``, in the store's hub and in the whole network."""
    links = table(spark, root, "addon_links").groupBy("store_id", "pair", "product_id", "addon_id").agg(F.max("needed").alias("needed"))
    demand = current_targets(spark, root).groupBy("store_id", "product_id").agg(F.ceil(F.sum("quantity")).alias("demand")).where("demand > 0")
    hubs = table(spark, root, "shops").select("store_id", "hub_id")
    moves = table(spark, root, "stock_moves").where((F.col("day") >= F.lit(dt.date(year, 1, 1))) & (F.col("day") < F.lit(dt.date(year + 1, 1, 1))))
    hub_sales = moves.join(hubs, "store_id").groupBy("hub_id", F.col("product_id").alias("addon_id")).agg(F.sum("general").alias("hub_sales"))
    network = hub_sales.groupBy("addon_id").agg(F.sum("hub_sales").alias("network_sales"))
    return addon_cover(links.join(demand, ["store_id", "product_id"]).join(hubs, "store_id", "left")
                       .join(hub_sales, ["hub_id", "addon_id"], "left").join(network, "addon_id", "left").fillna(0.0, ["hub_sales", "network_sales"]))
