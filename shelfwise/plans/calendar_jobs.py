"""Calendar jobs: the retail calendar over the movement period and working-day flags on movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import calendar
from shelfwise.plans.common import table


def movement_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covering every movement day (bounds read as two scalars)."""
    lo, hi = table(spark, root, "stock_moves").agg(F.min("day"), F.max("day")).first()
    if lo is None:
        lo = hi = dt.date(1970, 1, 5)
    return calendar.retail_calendar(table(spark, root, "work_calendar"), lo - dt.timedelta(days=6), hi)


def retail_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Day dimension with months, ISO weeks, week starts, week ordinals and working-day flags."""
    return movement_calendar(spark, root)


def flag_working_days(spark: SparkSession, root: str) -> DataFrame:
    """Every movement row flagged as falling on a working day or not."""
    moves = table(spark, root, "stock_moves").select("day", "store_id", "product_id", "general")
    return calendar.flag_working_days(moves, movement_calendar(spark, root))
