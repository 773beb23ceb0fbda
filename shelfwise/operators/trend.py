"""Seasonal baselines scaled by a recent trend, with weeks that forecasts leave out.

Which weeks a forecast reads depends only on its cutoff and target, so they are listed once as a small calendar. Sales
then meet the calendar in one join by week, and one grouping adds up all trends.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = dt.timedelta(days=364)
WEEK = dt.timedelta(weeks=1)


@dataclass(frozen=True)
class TrendModel:
    """``weeks``: how many recent weeks make the trend; ``since``: all weeks from this day on do. Neither: no trend."""

    name: str
    weeks: int | None = None
    since: dt.date | None = None
    skips_excluded: bool = True


TREND_3 = TrendModel("trend_3", weeks=3)
TREND_YEAR = TrendModel("trend_year", since=dt.date(2024, 1, 1))
SEASONAL_NAIVE = TrendModel("seasonal_naive", skips_excluded=False)


def base_week(target: dt.date, cutoff: dt.date, excluded: Collection[dt.date]) -> dt.date:
    """The nearest week, whole years of 364 days before ``target``, that is neither excluded nor after the cutoff."""
    day = target - YEAR
    while day > cutoff or day in excluded:
        day -= YEAR
    return day


def recent_weeks(model: TrendModel, cutoff: dt.date, excluded: Collection[dt.date]) -> list[dt.date]:
    """Mondays up to the cutoff that make the trend. Those that are excluded, or whose week a year before is, don't count."""
    day, out = cutoff - dt.timedelta(days=cutoff.weekday()), []
    while (model.weeks and len(out) < model.weeks) or (model.since and day >= model.since):
        if day not in excluded and day - YEAR not in excluded:
            out.append(day)
        day -= WEEK
    return out


def trend_forecasts(series: DataFrame, keys: Sequence[str], units: Sequence[dict], models: Sequence[TrendModel],
                    excluded: Collection[dt.date] = ()) -> DataFrame:
    """Rows (model, *other columns of a unit, *keys, forecast) for every key of ``series`` (ds, *keys, y) and every unit.

    A unit is a dictionary with the model's name, ``target`` and ``cutoff``, and any other values to carry along. A forecast
    is the value of the base week times the trend: the sum over recent weeks by that over the weeks a year before,
    or 1 if either sum isn't positive. Weeks without a row count as 0."""
    spark, by_name = series.sparkSession, {m.name: m for m in models}
    skipped = {m.name: excluded if m.skips_excluded else () for m in models}
    calendar = []
    for name, cutoff in sorted({(u["model"], u["cutoff"]) for u in units}):
        for day in recent_weeks(by_name[name], cutoff, skipped[name]):
            calendar += [(name, cutoff, day, True), (name, cutoff, day - YEAR, False)]
    weeks = spark.createDataFrame(calendar, "model string, cutoff date, ds date, recent boolean")
    sums = (series.join(weeks, "ds").groupBy("model", "cutoff", *keys)
            .agg(F.sum(F.when(F.col("recent"), F.col("y"))).alias("now"), F.sum(F.when(~F.col("recent"), F.col("y"))).alias("before")))
    trend = F.when((F.col("now") > 0) & (F.col("before") > 0), F.col("now") / F.col("before")).otherwise(1.0)

    grid = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in u.items()], F.lit(base_week(u["target"], u["cutoff"], skipped[u["model"]])).alias("ds")) for u in units])
    every = series.select(*keys).distinct().select(*keys, F.inline(grid))
    found = every.join(series.select("ds", *keys, "y"), ["ds", *keys], "left").join(sums, ["model", "cutoff", *keys], "left")
    return found.select(*units[0], *keys, (F.coalesce("y", F.lit(0.0)) * trend).alias("forecast"))
