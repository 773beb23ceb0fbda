import datetime as dt

import pytest

from shelfwise.operators import forecast as fc
from shelfwise.plans import forecasts, forecasts_sql
from tests.compare import assert_same_rows

CASES = [
    (forecasts.category_backtest_rows, forecasts_sql.CATEGORY_BACKTEST_SQL),
    (forecasts.hub_backtest, forecasts_sql.HUB_BACKTEST_SQL),
    (forecasts.forecast_metrics, forecasts_sql.FORECAST_METRICS_SQL),
    (forecasts.best_model, forecasts_sql.BEST_MODEL_SQL),
    (forecasts.eligible_series, forecasts_sql.ELIGIBLE_SERIES_SQL),
    (forecasts.densify_series, forecasts_sql.DENSIFY_SERIES_SQL),
    (forecasts.disaggregate_forecast, forecasts_sql.DISAGGREGATE_FORECAST_SQL),
    (forecasts.value_forecast, forecasts_sql.VALUE_FORECAST_SQL),
    (forecasts.hub_value_forecast, forecasts_sql.HUB_VALUE_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_backtest_targets_skip_edge_iso_weeks():
    assert fc.backtest_targets(dt.date(2024, 1, 15)) == [
        dt.date(2023, 11, 27), dt.date(2023, 12, 4), dt.date(2023, 12, 11), dt.date(2024, 1, 8)]


def test_negative_lag_is_rejected():
    with pytest.raises(ValueError):
        fc.backtest_grid(dt.date(2024, 1, 15), [-1], ["seasonal_naive"])


def test_metrics_keep_zero_actuals_in_mape(spark):
    rows = spark.createDataFrame([("m", 1, 12.0, 10.0), ("m", 1, 3.0, 0.0), ("m", 1, 15.0, 20.0)],
                                 "model string, lag int, forecast double, actual double")
    got = {r.metric: r.value for r in fc.forecast_metrics(rows).collect()}
    assert got["mae"] == pytest.approx(10 / 3)
    assert got["mape"] == pytest.approx(0.15)
    assert got["wape"] == pytest.approx(1 / 3)
