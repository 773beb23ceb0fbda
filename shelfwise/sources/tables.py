"""Readers for the planning tables stored as Parquet, one folder per data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLANNING_TABLES = (
    "target_register",
    "capacity_register",
    "shops",
    "catalog",
    "layer_types",
    "stock_moves",
    "weekly_sales",
    "donor_settings",
    "rival_sites",
    "transit_stops",
    "health_checks",
    "game_log",
    "pages",
    "lineitem",
    "part",
    "documents",
    "job_log",
    "work_calendar",
    "addon_links",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names=PLANNING_TABLES) -> None:
    """Expose the tables as temporary views so they can be queried with spark.sql."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
