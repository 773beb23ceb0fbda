import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast as fc
from shelfwise.operators.backtest_store import BacktestStore, run_backtest
from shelfwise.plans import forecasts


def test_restart_skips_complete_units_and_hides_partial_rows(spark, root):
    store = BacktestStore(spark, tempfile.mkdtemp(prefix="run-"))
    units = fc.backtest_grid(dt.date(2024, 12, 16), [1, 2], ["seasonal_naive"])
    series = forecasts.category_series(spark, root)
    first = units[:4]
    run = store.open_run()
    attempt = store.new_attempt()
    store.append_rows(run, attempt, fc.baseline_backtest(series, ["category"], first))
    store.mark_complete(run, attempt, first)
    # an interrupted attempt leaves rows of one unit without marking it
    store.append_rows(run, store.new_attempt(), fc.baseline_backtest(series, ["category"], units[4:5]).limit(3))
    assert store.run_rows(run).count() == 4 * series.select("category").distinct().count()

    calls = []

    def compute(todo):
        calls.append(todo)
        return fc.baseline_backtest(series, ["category"], todo)

    assert run_backtest(store, units, compute) == run
    assert len(calls) == 1 and len(calls[0]) == 4
    rows = store.run_rows(run)
    n_cat = series.select("category").distinct().count()
    assert rows.count() == 8 * n_cat
    assert rows.groupBy("model", "lag", "target", "category").count().filter(F.col("count") > 1).count() == 0
    finished = store.run_states().filter(F.col("run_id") == run).first().state
    assert finished == "finished"


def test_category_backtest_matches_rows(spark, root):
    got = forecasts.category_backtest(spark, root, store_path=tempfile.mkdtemp(prefix="run-"))
    want = forecasts.category_backtest_rows(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_metrics_come_before_the_finish_and_once_for_a_rerun(spark, root):
    store = BacktestStore(spark, tempfile.mkdtemp(prefix="run-"))
    units = fc.backtest_grid(dt.date(2024, 12, 16), [1], ["seasonal_naive"])
    series = forecasts.category_series(spark, root)
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def compute(todo):
        return fc.baseline_backtest(series, ["category"], todo)

    def broken(rows):
        raise RuntimeError("stopped before the metrics were written")

    with pytest.raises(RuntimeError):
        run_backtest(store, units, compute, now=now, measure=broken)
    assert [r.state for r in store.run_states().collect()] == ["started"]

    run = run_backtest(store, units, compute, now=now, measure=fc.forecast_metrics)
    assert [r.state for r in store.run_states().collect()] == ["finished"]
    run_backtest(store, units, compute, run_id=run, measure=fc.forecast_metrics)
    got = [(r.model, r.lag, r.metric) for r in store.run_metrics(run).collect()]
    assert sorted(got) == [("seasonal_naive", 1, m) for m in ("dif", "mae", "mape", "wape")]
