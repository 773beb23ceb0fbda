"""Weekly demand series: backtest grids, baseline models, scoring and model choice.

Series are long DataFrames ``(ds, key..., y)`` with ``ds`` a Monday. The backtest grid
(model x lag x target week) is built from parameters and is tiny; it fans out over
series by exploding a literal array, and values are looked up with equi-joins on
dates, so no step compares every series row with every grid cell.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.asof import asof_latest

SEASON_DAYS = 364


def backtest_targets(run_date: dt.date, n: int = 4, first_week: int = 2, last_week: int = 50) -> list[dt.date]:
    """The last ``n`` Mondays strictly before ``run_date`` whose ISO week is in [first_week, last_week]."""
    if run_date is None:
        raise ValueError("run date is required")
    day = run_date - dt.timedelta(days=run_date.weekday() or 7)
    out = []
    while len(out) < n:
        if first_week <= day.isocalendar()[1] <= last_week:
            out.append(day)
        day -= dt.timedelta(days=7)
    return sorted(out)


def backtest_grid(run_date: dt.date, lags: Sequence[int], models: Sequence[str],
                  shared_cutoff: bool = False) -> list[dict]:
    """Units of a backtest: one per (model, lag, target). The cutoff is target - lag weeks,
    or, with ``shared_cutoff``, the earliest target - lag weeks for all targets of a lag."""
    if any(lag < 0 for lag in lags):
        raise ValueError("lags must not be negative")
    targets = backtest_targets(run_date)
    for t in targets:
        if t.weekday() != 0:
            raise ValueError(f"target {t} is not a Monday")
    units = []
    for m in models:
        for lag in lags:
            for t in targets:
                base = targets[0] if shared_cutoff else t
                units.append({"model": m, "lag": int(lag), "target": t, "cutoff": base - dt.timedelta(weeks=lag)})
    return units


def grid_column(units: list[dict]):
    return F.array(*[
        F.struct(F.lit(u["model"]).alias("model"), F.lit(u["lag"]).alias("lag"),
                 F.lit(u["target"]).alias("target"), F.lit(u["cutoff"]).alias("cutoff"))
        for u in units
    ])


def expand_grid(series_keys: DataFrame, units: list[dict]) -> DataFrame:
    """Every series key x every backtest unit."""
    return series_keys.select("*", F.explode(grid_column(units)).alias("_u")).select(
        *series_keys.columns, "_u.model", "_u.lag", "_u.target", "_u.cutoff"
    )


def value_at(frame: DataFrame, series: DataFrame, keys: Sequence[str], date_col: str, out: str,
             only_if: F.Column | None = None) -> DataFrame:
    """Attach the series value on ``date_col`` (0 when absent or when ``only_if`` is false)."""
    lookup = series.select(*keys, F.col("ds").alias(date_col), F.col("y").alias(out))
    joined = frame.join(lookup, [*keys, date_col], "left")
    value = F.coalesce(F.col(out), F.lit(0.0))
    if only_if is not None:
        value = F.when(only_if, value).otherwise(F.lit(0.0))
    return joined.withColumn(out, value)


def baseline_backtest(series: DataFrame, keys: Sequence[str], units: list[dict]) -> DataFrame:
    """Forecasts of the baseline models for every series and unit, with actuals.

    ``seasonal_naive``: the value 364 days before the target if that week is at or
    before the cutoff, else 0. ``last_value``: the value at the latest week at or
    before the cutoff, 0 if none. Only weeks at or before the cutoff are read.
    """
    series_keys = series.select(*keys).distinct()
    frame = expand_grid(series_keys, units).withColumn("_season", F.date_sub("target", SEASON_DAYS))
    seasonal = value_at(frame.filter(F.col("model") == "seasonal_naive"), series, keys, "_season", "_f",
                        only_if=F.col("_season") <= F.col("cutoff"))
    last = frame.filter(F.col("model") == "last_value")
    cut_points = last.select(*keys, F.col("cutoff").alias("ds")).distinct()
    latest = asof_latest(cut_points, series.select(*keys, "ds", "y"), list(keys), "ds", ["ds"], "y", "_f")
    last = last.join(latest.withColumnRenamed("ds", "cutoff"), [*keys, "cutoff"], "left").withColumn(
        "_f", F.coalesce("_f", F.lit(0.0))
    )
    forecasts = seasonal.select(*frame.columns, "_f").unionByName(last.select(*frame.columns, "_f"))
    scored = value_at(forecasts, series, keys, "target", "actual")
    return scored.select("model", "lag", "target", "cutoff", *keys, F.col("_f").alias("forecast"), "actual")


def forecast_metrics(scored: DataFrame, by: Sequence[str] = ("model", "lag")) -> DataFrame:
    """dif, mae, mape and wape per group, in long form (fractions, not percent).

    In MAPE a zero actual adds 0 but still counts; WAPE is 0 unless the actuals sum above 0.
    """
    err = F.abs(F.col("forecast") - F.col("actual"))
    wide = scored.groupBy(*by).agg(
        F.sum("forecast").alias("_sf"), F.sum("actual").alias("_sa"), F.avg(err).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, err / F.col("actual")).otherwise(F.lit(0.0))).alias("mape"),
        F.sum(err).alias("_se"),
    )
    dif = F.when(F.col("_sa") != 0, F.col("_sf") / F.col("_sa") - 1)
    wape = F.when(F.col("_sa") > 0, F.col("_se") / F.col("_sa")).otherwise(F.lit(0.0))
    return wide.select(*by, dif.alias("dif"), "mae", "mape", wape.alias("wape")).unpivot(
        list(by), ["dif", "mae", "mape", "wape"], "metric", "value"
    )


def best_model(scored: DataFrame, keys: Sequence[str], n_units: int) -> DataFrame:
    """Per series key, the model with the lowest MAE among models with a row for every
    (lag, target) and a positive forecast total; ties go to the first model name."""
    per_model = scored.groupBy(*keys, "model").agg(
        F.count_distinct("lag", "target").alias("_units"), F.sum("forecast").alias("_sum"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
    ).filter((F.col("_units") == n_units) & (F.col("_sum") > 0))
    best = per_model.groupBy(*keys).agg(F.min(F.struct("mae", "model")).alias("_b"))
    return best.select(*keys, F.col("_b.model").alias("model"), F.col("_b.mae").alias("mae"))
