"""The production forecast: backtest all models, choose one per category, forecast, split to hubs and value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import seasonal
from shelfwise.operators.forecast import backtest_grid, value_at
from shelfwise.operators.trend import SEASONAL_NAIVE, TREND_3, TREND_YEAR, trend_forecasts
from shelfwise.plans.common import table
from shelfwise.plans.forecasts import CATEGORY_LAGS, RUN_DATE, category_backtest_rows, category_series, hub_shares
from shelfwise.session import source_key, work_dir

EXCLUDED_WEEKS = (dt.date(2023, 11, 20), dt.date(2024, 10, 7))
PLAN_CUTOFF = dt.date(2024, 12, 30)
PLAN_WEEKS = 105
SHARES_FROM = dt.date(2024, 10, 7)


def trend_backtest(spark: SparkSession, root: str, run_date=RUN_DATE, lags=CATEGORY_LAGS, excluded=EXCLUDED_WEEKS) -> DataFrame:
    """Backtest of the trend-scaled baselines per category. Excluded weeks, such as those of a sale, are neither read nor scaled by."""
    series, models = category_series(spark, root), (TREND_3, TREND_YEAR)
    rows = trend_forecasts(series, ["category"], backtest_grid(run_date, lags, [m.name for m in models]), models, excluded)
    return value_at(rows, series, ["category"], "target", "actual").select("model", "lag", "target", "cutoff", "category", "forecast", "actual")


def seasonal_backtest(spark: SparkSession, root: str, run_date=RUN_DATE, lags=CATEGORY_LAGS) -> DataFrame:
    """Backtest of the trend-plus-yearly-season model per category."""
    return seasonal.seasonal_backtest(category_series(spark, root), ["category"], backtest_grid(run_date, lags, ["seasonal"]))


def future_forecasts(series: DataFrame, cutoff=PLAN_CUTOFF, weeks: int = PLAN_WEEKS, excluded=EXCLUDED_WEEKS) -> DataFrame:
    """Forecasts (model, ds, category, forecast) of every baseline model for the Mondays after the cutoff."""
    models = (SEASONAL_NAIVE, TREND_3, TREND_YEAR)
    mondays = [cutoff + dt.timedelta(weeks=i + 1) for i in range(weeks)]
    units = [{"model": m.name, "target": day, "cutoff": cutoff} for m in models for day in mondays]
    seasonal_rows = trend_forecasts(series, ["category"], units, models, excluded).select("model", F.col("target").alias("ds"), "category", "forecast")
    known = F.when(F.col("ds") <= F.lit(cutoff), F.struct("ds", "y"))
    last = series.groupBy("category").agg(F.coalesce(F.max(known)["y"], F.lit(0.0)).alias("forecast"))
    return seasonal_rows.union(last.select(F.lit("last_value"), F.explode(F.array(*map(F.lit, mondays))), "category", "forecast"))


def unit_values(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and mean known cost of each category's live products."""
    products = table(spark, root, "catalog").where(~F.col("is_deleted")).join(table(spark, root, "purchase_costs"), "product_id", "left")
    return products.groupBy("category").agg(F.avg("price").alias("price"), F.avg("cost").alias("unit_cost"))


def plan_forecast(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Weekly units, revenue and cost per category and hub for the next two years.

    Each category takes the model with the least mean absolute error in the backtests, among those that forecast anything
    for it. The result is written as a table, which a rerun replaces."""
    series = category_series(spark, root)
    tested = category_backtest_rows(spark, root).unionByName(trend_backtest(spark, root))
    errors = tested.groupBy("category", "model").agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"))
    forecasts = future_forecasts(series)
    valid = forecasts.groupBy("category", "model").agg(F.sum("forecast").alias("total")).where("total > 0")
    chosen = errors.join(valid, ["category", "model"]).groupBy("category").agg(F.min(F.struct("mae", "model"))["model"].alias("model"))
    shares = hub_shares(table(spark, root, "weekly_sales"), SHARES_FROM, PLAN_CUTOFF)
    units = (forecasts.join(chosen, ["category", "model"]).join(shares, "category").join(unit_values(spark, root), "category", "left")
             .withColumn("units", F.col("forecast") * F.col("share")))
    path = path or work_dir(spark, "plan-forecast", source_key(root))
    units.select("ds", "category", "hub_id", "model", "units", (F.col("units") * F.col("price")).alias("revenue"),
                 (F.col("units") * F.col("unit_cost")).alias("cost")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
