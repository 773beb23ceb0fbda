"""Shared helpers for the planning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import read_table


def prepare(spark: SparkSession) -> None:
    """Jobs compare and format times in UTC, whatever the session default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)
