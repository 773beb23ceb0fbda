"""Forecasting jobs over weekly category sales: eligibility, dense grids, backtests,
metrics, model choice, disaggregation to hubs and monthly value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import forecast as fc
from shelfwise.operators.vocab import vocabulary
from shelfwise.plans.common import table

RUN_DATE = dt.date(2024, 12, 16)
CATEGORY_LAGS = (1, 2, 4)
HUB_LAGS = (1, 2)
BASELINE_MODELS = ("seasonal_naive", "last_value")


def category_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per category, hubs summed, null as 0."""
    sales = table(spark, root, "weekly_sales")
    return sales.groupBy("ds", "category").agg(F.sum(F.coalesce("y", F.lit(0.0))).alias("y"))


def hub_series(spark: SparkSession, root: str) -> DataFrame:
    """Weekly units per (category, hub), null as 0."""
    sales = table(spark, root, "weekly_sales")
    return sales.groupBy("ds", "category", "hub_id").agg(F.sum(F.coalesce("y", F.lit(0.0))).alias("y"))


def category_backtest_rows(spark: SparkSession, root: str, run_date=RUN_DATE, lags=CATEGORY_LAGS,
                           models=BASELINE_MODELS) -> DataFrame:
    """Forecast and actual for every (model, lag, target, category) of the backtest grid."""
    units = fc.backtest_grid(run_date, lags, models)
    return fc.baseline_backtest(category_series(spark, root), ["category"], units).select(
        "model", "lag", "target", "cutoff", "category", "forecast", "actual"
    )


def hub_backtest(spark: SparkSession, root: str, run_date=RUN_DATE, lags=HUB_LAGS) -> DataFrame:
    """Seasonal-naive backtest per (category, hub) with one cutoff per lag, from the first target."""
    units = fc.backtest_grid(run_date, lags, ["seasonal_naive"], shared_cutoff=True)
    rows = fc.baseline_backtest(hub_series(spark, root), ["category", "hub_id"], units)
    return rows.select("lag", "target", "cutoff", "category", "hub_id", "forecast", "actual")


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the category backtest per model and lag, long form."""
    return fc.forecast_metrics(category_backtest_rows(spark, root))


def best_model(spark: SparkSession, root: str, run_date=RUN_DATE, lags=CATEGORY_LAGS) -> DataFrame:
    """Per category, the valid backtest model with the lowest mean absolute error."""
    n_units = len(lags) * len(fc.backtest_targets(run_date))
    return fc.best_model(category_backtest_rows(spark, root, run_date, lags), ["category"], n_units)


def eligible_series(spark: SparkSession, root: str, as_of=dt.date(2024, 12, 30),
                    min_history_days: int = 365, max_silence_days: int = 28) -> DataFrame:
    """Series with at least a year of history that sold within the last four weeks."""
    sales = table(spark, root, "weekly_sales").filter(F.col("y") > 0)
    spans = sales.groupBy("category", "hub_id").agg(F.min("ds").alias("first_sale"), F.max("ds").alias("last_sale"))
    return spans.filter(
        (F.col("first_sale") <= F.lit(as_of - dt.timedelta(days=min_history_days)))
        & (F.col("last_sale") >= F.lit(as_of - dt.timedelta(days=max_silence_days)))
    )


def densify_series(spark: SparkSession, root: str, first=dt.date(2023, 1, 2), horizon: int = 8) -> DataFrame:
    """Every series on every observed week since ``first`` plus ``horizon`` future Mondays, gaps as 0.

    The week list is a calendar (one entry per observed week), collected once and
    fanned out per series; the observed values are attached by an equi-join.
    """
    sales = table(spark, root, "weekly_sales")
    weeks = vocabulary(sales.filter(F.col("ds") >= F.lit(first)), "ds")
    if not weeks:
        return spark.createDataFrame([], "ds date, category string, hub_id bigint, y double, is_future boolean")
    last = weeks[-1]
    future = [last + dt.timedelta(weeks=i) for i in range(1, horizon + 1)]
    calendar = F.array(*[F.struct(F.lit(w).alias("ds"), F.lit(w in future).alias("is_future")) for w in weeks + future])
    grid = sales.select("category", "hub_id").distinct().select(
        "category", "hub_id", F.explode(calendar).alias("_w")
    ).select(F.col("_w.ds").alias("ds"), "category", "hub_id", F.col("_w.is_future").alias("is_future"))
    values = sales.filter(F.col("ds") >= F.lit(first)).groupBy("ds", "category", "hub_id").agg(
        F.sum(F.coalesce("y", F.lit(0.0))).alias("y")
    )
    return grid.join(values, ["ds", "category", "hub_id"], "left").select(
        "ds", "category", "hub_id", F.coalesce("y", F.lit(0.0)).alias("y"), "is_future"
    )


def moving_average_forecast(series: DataFrame, keys, window_end: dt.date, weeks: int,
                            horizon_start: dt.date, horizon_weeks: int) -> DataFrame:
    """Flat forecast: the mean weekly value over the ``weeks`` weeks ending ``window_end``
    (missing weeks count as 0), repeated for each horizon Monday."""
    window_start = window_end - dt.timedelta(weeks=weeks - 1)
    recent = series.filter(F.col("ds").between(F.lit(window_start), F.lit(window_end)))
    level = series.select(*keys).distinct().join(
        recent.groupBy(*keys).agg((F.sum("y") / weeks).alias("forecast")), list(keys), "left"
    ).withColumn("forecast", F.coalesce("forecast", F.lit(0.0)))
    mondays = [horizon_start + dt.timedelta(weeks=i) for i in range(horizon_weeks)]
    return level.select(*keys, F.explode(F.array(*[F.lit(m) for m in mondays])).alias("ds"), "forecast")


def hub_shares(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each hub's share of its category's sales in [start, end]; equal shares when the total is not positive."""
    window = sales.filter(F.col("ds").between(F.lit(start), F.lit(end)))
    per_hub = window.groupBy("category", "hub_id").agg(F.sum(F.coalesce("y", F.lit(0.0))).alias("s"))
    cat = Window.partitionBy("category")
    total = F.sum("s").over(cat)
    hubs = F.count(F.lit(1)).over(cat)
    return per_hub.select(
        "category", "hub_id",
        F.when(total > 0, F.col("s") / total).otherwise(F.lit(1.0) / hubs).alias("share"),
    )


def disaggregate_forecast(spark: SparkSession, root: str, horizon_start=dt.date(2025, 1, 6),
                          horizon_weeks: int = 8, level_end=dt.date(2024, 12, 30), level_weeks: int = 8,
                          share_start=dt.date(2024, 10, 7), share_end=dt.date(2024, 12, 30)) -> DataFrame:
    """Split a category forecast to hubs by each hub's share of the category's recent sales."""
    forecast = moving_average_forecast(category_series(spark, root), ["category"], level_end, level_weeks,
                                       horizon_start, horizon_weeks)
    shares = hub_shares(table(spark, root, "weekly_sales"), share_start, share_end)
    return forecast.join(shares, "category").select(
        "ds", "category", "hub_id", (F.col("forecast") * F.col("share")).alias("forecast")
    )


def weekly_to_monthly(weekly: DataFrame, keys, values=("units",)) -> DataFrame:
    """Spread each week's values evenly over its seven days and sum the days by calendar month."""
    days = weekly.select(*keys, F.explode(F.sequence(F.col("ds"), F.date_add("ds", 6))).alias("day"), *[(F.col(v) / 7.0).alias(v) for v in values])
    return days.groupBy(F.trunc("day", "month").alias("month"), *keys).agg(*[F.sum(v).alias(v) for v in values])


def value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units and revenue per category from the hub-level forecast and live catalog prices."""
    units = disaggregate_forecast(spark, root).groupBy("ds", "category").agg(F.sum("forecast").alias("units"))
    monthly = weekly_to_monthly(units, ["category"])
    return monthly.join(live_category_prices(spark, root), "category", "left").select(
        "month", "category", "units", (F.col("units") * F.col("price")).alias("revenue")
    )


def live_category_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean catalog price of each category's live (not deleted) products."""
    return table(spark, root, "catalog").filter(~F.col("is_deleted")).groupBy("category").agg(
        F.avg("price").alias("price")
    )


def hub_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly forecast units and revenue per hub and category: the hub-level split of the
    category forecast priced at the category's mean live catalog price (revenue null for a
    category without a live product)."""
    units = disaggregate_forecast(spark, root)
    return units.join(live_category_prices(spark, root), "category", "left").select(
        "ds", "hub_id", "category", F.col("forecast").alias("units"), (F.col("forecast") * F.col("price")).alias("revenue")
    )


def category_backtest(spark: SparkSession, root: str, store_path: str | None = None, run_id: int | None = None,
                      run_date=RUN_DATE, lags=CATEGORY_LAGS, models=BASELINE_MODELS) -> DataFrame:
    """Whole backtest job: grid, baseline forecasts per category and cutoff, actuals,
    a resumable run in the backtest store, and the run's metric table."""
    from shelfwise.operators.backtest_store import BacktestStore, run_backtest
    from shelfwise.session import source_key, work_dir

    store = BacktestStore(spark, store_path or work_dir(spark, "backtest", "category", source_key(root)))
    units = fc.backtest_grid(run_date, lags, models)
    series = category_series(spark, root)
    run = run_backtest(store, units, lambda todo: fc.baseline_backtest(series, ["category"], todo), run_id,
                       measure=fc.forecast_metrics)
    return store.run_rows(run).select("model", "lag", "target", "cutoff", "category", "forecast", "actual")


def resume_backtest_run(spark: SparkSession, root: str, store_path: str, run_id: int,
                        run_date=RUN_DATE, lags=CATEGORY_LAGS, models=BASELINE_MODELS) -> DataFrame:
    """Finish an interrupted run in an existing store and return all of its rows, stamped with the run id."""
    from shelfwise.operators.backtest_store import BacktestStore, run_backtest

    store = BacktestStore(spark, store_path)
    units = fc.backtest_grid(run_date, lags, models)
    series = category_series(spark, root)
    run = run_backtest(store, units, lambda todo: fc.baseline_backtest(series, ["category"], todo), run_id)
    return store.run_rows(run).select(
        F.lit(run).cast("long").alias("run_id"), "model", "lag", "target", "category", "forecast", "actual"
    )


def seasonal_forecast(spark: SparkSession, root: str, cutoff=dt.date(2024, 12, 30), horizon: int = 105,
                      order: int = 15) -> DataFrame:
    """Trend plus yearly seasonal forecast per category, 105 weeks past the cutoff, negatives clipped."""
    from shelfwise.operators.seasonal import seasonal_forecast as fit

    return fit(category_series(spark, root), ["category"], cutoff, horizon, order)
