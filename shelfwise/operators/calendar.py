"""Retail calendar: one row per day with month, ISO week, week start and working-day flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORKED = ("working", "working, shortened")


def retail_calendar(work_days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days from the first Monday on or after ``start`` through ``end``.

    ``work_days`` (day, day_type) says which days are worked: Saturdays may be, and weekdays may not. Days that it lacks
    are worked from Monday to Friday.

    Columns: day, year, month, day_of_year, day_of_month, weekday (Monday = 1),
    week_start, week_year (year of the week start), iso_week, month_first, month_last,
    week_ordinal (restarts with the week holding 1 January), is_working, is_shortened.
    """
    first_monday = start + dt.timedelta(days=(7 - start.weekday()) % 7)
    days = work_days.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first_monday), F.lit(end))).alias("day"))
    days = days.join(work_days.select("day", "day_type"), "day", "left")
    monday_based = ((F.dayofweek("day") + 5) % 7) + 1
    week_start = F.date_sub("day", monday_based - 1)
    cal = days.select(
        "day", F.year("day").alias("year"), F.month("day").alias("month"),
        F.dayofyear("day").alias("day_of_year"), F.dayofmonth("day").alias("day_of_month"),
        monday_based.alias("weekday"), week_start.alias("week_start"), F.year(week_start).alias("week_year"),
        F.weekofyear("day").alias("iso_week"), F.coalesce(F.col("day_type").isin(*WORKED), monday_based < 6).alias("is_working"),
        F.coalesce(F.col("day_type") == WORKED[1], F.lit(False)).alias("is_shortened"),
    )
    month = Window.partitionBy("year", "month")
    # the calendar is one row per day, so these windows see a few thousand rows
    ordinal = F.dense_rank().over(Window.partitionBy("year").orderBy("week_start"))
    return cal.withColumns({
        "month_first": F.min("day").over(month),
        "month_last": F.max("day").over(month),
        "week_ordinal": ordinal,
    })


def flag_working_days(facts: DataFrame, calendar: DataFrame, day_col: str = "day") -> DataFrame:
    """Add ``is_working`` and ``is_shortened`` to every fact row by its day (days outside the calendar get null)."""
    flags = calendar.select(F.col("day").alias(day_col), "is_working", "is_shortened")
    return facts.join(flags, day_col, "left")
