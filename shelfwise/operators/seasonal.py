"""Per-series trend plus yearly seasonality, fitted independently for every series.

The model is additive: intercept, linear trend and ``order`` Fourier pairs of the
yearly cycle, fitted by ridge-regularised least squares on the weeks up to the
cutoff. Each series is small (one row per week), so the fits run as a grouped
``applyInPandas`` with NumPy; Spark spreads the series over the cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 365.25 / 7


def design(t: np.ndarray, order: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    for k in range(1, order + 1):
        angle = 2 * np.pi * k * t / WEEKS_PER_YEAR
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_and_forecast(weeks: np.ndarray, y: np.ndarray, future: np.ndarray, order: int, ridge: float) -> np.ndarray:
    """Forecast ``future`` week offsets from observed offsets ``weeks``; negatives clipped to 0."""
    scale = max(float(weeks.max() - weeks.min()), 1.0)
    x = design(weeks, order)
    x[:, 1] /= scale
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    beta = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    xf = design(future, order)
    xf[:, 1] /= scale
    return np.clip(xf @ beta, 0.0, None)


def seasonal_forecast(series: DataFrame, keys: Sequence[str], cutoff: dt.date, horizon: int = 105,
                      order: int = 15, ridge: float = 0.01, min_points: int = 2) -> DataFrame:
    """``(keys..., ds, forecast)`` for the ``horizon`` Mondays after ``cutoff``.

    Only weeks at or before the cutoff are read, so later sales cannot leak into the
    forecast. Series with fewer than ``min_points`` training weeks give no rows.
    """
    keys = list(keys)
    origin = dt.date(1970, 1, 5)
    train = series.filter(F.col("ds") <= F.lit(cutoff)).select(
        *keys, (F.datediff("ds", F.lit(origin)) / 7.0).alias("w"), F.col("y").cast("double").alias("y")
    )
    first_future = cutoff + dt.timedelta(days=7 - cutoff.weekday())
    offsets = (first_future - origin).days / 7.0 + np.arange(horizon)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in train.schema.fields if f.name in keys])
    schema += ", ds date, forecast double"

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("w")
        if len(pdf) < min_points:
            return pd.DataFrame(columns=[*keys, "ds", "forecast"])
        y = pdf["y"].fillna(0.0).to_numpy()
        pred = fit_and_forecast(pdf["w"].to_numpy(), y, offsets, order, ridge)
        out = pd.DataFrame({"ds": [origin + dt.timedelta(weeks=float(o)) for o in offsets], "forecast": pred})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "ds", "forecast"]]

    return train.groupBy(*keys).applyInPandas(per_series, schema)


def seasonal_backtest(series: DataFrame, keys: Sequence[str], units: Sequence[dict], order: int = 15, ridge: float = 0.01,
                      min_points: int = 2) -> DataFrame:
    """``(lag, target, cutoff, keys..., forecast, actual)`` for every series and unit of a backtest.

    Each cutoff has the fit that :func:`seasonal_forecast` would make from the weeks up to it. A series' weeks are read
    once: the normal equations of a later cutoff are those of an earlier one plus the weeks between them. Series with
    fewer than ``min_points`` weeks up to a cutoff, or without a solution, are forecast as 0."""
    keys, origin = list(keys), dt.date(1970, 1, 5)
    week = lambda day: (day - origin).days / 7.0
    rows = series.select(*keys, (F.datediff("ds", F.lit(origin)) / 7.0).alias("w"), F.coalesce(F.col("y").cast("double"), F.lit(0.0)).alias("y"))
    types = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in keys]
    cutoffs = sorted({u["cutoff"] for u in units})

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["w", "y"])
        w, y = pdf["w"].to_numpy(), pdf["y"].to_numpy()
        x, known = design(w, order), dict(zip(w, y))
        left, right, at, forecasts = np.zeros((x.shape[1],) * 2), np.zeros(x.shape[1]), 0, {}
        for cutoff in cutoffs:
            end = int(np.searchsorted(w, week(cutoff), "right"))
            left, right, at = left + x[at:end].T @ x[at:end], right + x[at:end].T @ y[at:end], end
            if end < min_points:
                continue
            scale = np.ones(len(right))
            scale[1] = max(w[end - 1] - w[0], 1.0)
            penalty = ridge * np.eye(len(right))
            penalty[0, 0] = 0.0
            try:
                beta = np.linalg.solve(left / np.outer(scale, scale) + penalty, right / scale) / scale
            except np.linalg.LinAlgError:
                continue
            targets = [u["target"] for u in units if u["cutoff"] == cutoff]
            values = design(np.array([week(t) for t in targets]), order) @ beta
            forecasts.update({(cutoff, t): max(v, 0.0) for t, v in zip(targets, values.tolist()) if np.isfinite(v)})
        out = pd.DataFrame([(u["lag"], u["target"], u["cutoff"], forecasts.get((u["cutoff"], u["target"]), 0.0), known.get(week(u["target"]), 0.0))
                            for u in units], columns=["lag", "target", "cutoff", "forecast", "actual"])
        return out.assign(**{k: pdf[k].iloc[0] for k in keys})[["lag", "target", "cutoff", *keys, "forecast", "actual"]]

    return rows.groupBy(*keys).applyInPandas(per_series, ", ".join(["lag int, target date, cutoff date", *types, "forecast double, actual double"]))
