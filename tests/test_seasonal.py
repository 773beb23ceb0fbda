import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.seasonal import seasonal_forecast


def planted(spark, weeks=160, with_late_spike=False):
    start = dt.date(2021, 1, 4)
    rows = []
    for i in range(weeks):
        d = start + dt.timedelta(weeks=i)
        y = 100 + 0.5 * i + 30 * math.sin(2 * math.pi * i / (365.25 / 7))
        if with_late_spike and d > dt.date(2023, 6, 1):
            y += 1000
        rows.append(("a", d, y))
    rows.append(("tiny", start, 5.0))
    return spark.createDataFrame(rows, "category string, ds date, y double")


def test_recovers_planted_trend_and_season(spark):
    cutoff = dt.date(2023, 5, 29)
    fc = seasonal_forecast(planted(spark), ["category"], cutoff, horizon=26, order=3, ridge=1e-6)
    got = fc.filter(F.col("category") == "a").orderBy("ds").collect()
    assert len(got) == 26
    start = dt.date(2021, 1, 4)
    for r in got:
        i = (r.ds - start).days / 7
        truth = 100 + 0.5 * i + 30 * math.sin(2 * math.pi * i / (365.25 / 7))
        assert r.forecast == pytest.approx(truth, abs=1.0)
    assert fc.filter(F.col("category") == "tiny").count() == 0


def test_sales_after_cutoff_do_not_change_forecast(spark):
    cutoff = dt.date(2023, 5, 29)
    a = seasonal_forecast(planted(spark), ["category"], cutoff, horizon=10, order=5)
    b = seasonal_forecast(planted(spark, with_late_spike=True), ["category"], cutoff, horizon=10, order=5)
    assert a.exceptAll(b).count() == 0


def test_negative_forecasts_are_clipped(spark):
    rows = [("down", dt.date(2022, 1, 3) + dt.timedelta(weeks=i), 100.0 - 5 * i) for i in range(20)]
    df = spark.createDataFrame(rows, "category string, ds date, y double")
    fc = seasonal_forecast(df, ["category"], dt.date(2022, 5, 16), horizon=30, order=1, ridge=1e-6)
    assert fc.agg(F.min("forecast")).first()[0] == 0.0
