import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import calendar
from shelfwise.plans import calendar_jobs


def test_week_fields_at_year_end(spark):
    """The one worked Saturday, the shortened day and the holiday are made up."""
    kinds = [(dt.date(2025, 1, 1), "holiday"), (dt.date(2024, 12, 14), "working"), (dt.date(2024, 12, 31), "working, shortened")]
    cal = calendar.retail_calendar(spark.createDataFrame(kinds, "day date, day_type string"), dt.date(2024, 11, 20), dt.date(2025, 1, 10))
    row = cal.filter(F.col("day") == dt.date(2025, 1, 1)).first()
    assert row.week_start == dt.date(2024, 12, 30) and row.week_year == 2024 and row.iso_week == 1
    assert row.week_ordinal == 1 and row.is_working is False and row.weekday == 3
    assert cal.agg(F.min("day")).first()[0] == dt.date(2024, 11, 25)
    sat = cal.filter(F.col("day") == dt.date(2024, 12, 7)).first()
    assert {r.day for r in cal.where("is_working and weekday > 5").collect()} == {dt.date(2024, 12, 14)}
    assert {r.day for r in cal.where("is_working and is_shortened").collect()} == {dt.date(2024, 12, 31)}
    assert sat.is_working is False and sat.month_first == dt.date(2024, 12, 1) and sat.month_last == dt.date(2024, 12, 31)


def test_every_movement_row_is_flagged(spark, root):
    flagged = calendar_jobs.flag_working_days(spark, root)
    moves = spark.read.parquet(f"{root}/stock_moves.parquet")
    assert flagged.count() == moves.count()
    assert flagged.filter(F.col("is_working").isNull()).count() == 0
    kinds = {r.day: r.day_type for r in spark.read.parquet(f"{root}/work_calendar.parquet").collect()}
    days = flagged.select("day", "is_working", "is_shortened").distinct().collect()
    assert all(r.is_working == kinds[r.day].startswith("working") and r.is_shortened == kinds[r.day].endswith("shortened") for r in days)
    assert any(r.is_working and r.day.weekday() == 5 for r in days)
