"""The forecasts against plain loops over made-up sales and over the test tables."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from shelfwise.operators.forecast import backtest_grid
from shelfwise.operators.seasonal import seasonal_backtest, seasonal_forecast
from shelfwise.plans import plan_forecast as plan

DAY, YEAR = dt.timedelta(days=1), dt.timedelta(days=364)
EXCLUDED = [dt.date(2023, 11, 20), dt.date(2024, 10, 7)]


def sales_of(spark, root):
    sales = defaultdict(lambda: defaultdict(float))
    for r in spark.read.parquet(f"{root}/weekly_sales.parquet").collect():
        sales[r.category][r.ds] += r.y or 0.0
    return sales


def looped(weeks, model, target, cutoff):
    base = target - YEAR
    while base > cutoff or (model != "seasonal_naive" and base in EXCLUDED):
        base -= YEAR
    if model == "seasonal_naive":
        return weeks.get(base, 0.0)
    days, recent = cutoff, []
    while len(recent) < 3 if model == "trend_3" else days >= dt.date(2024, 1, 1):
        if days.weekday() == 0 and days not in EXCLUDED and days - YEAR not in EXCLUDED:
            recent.append(days)
        days -= DAY
    now, before = (sum(weeks.get(d - back, 0.0) for d in recent) for back in (0 * DAY, YEAR))
    return weeks.get(base, 0.0) * (now / before if now > 0 and before > 0 else 1.0)


def test_trend_backtest_equals_loop(spark, root):
    sales, rows = sales_of(spark, root), plan.trend_backtest(spark, root).collect()
    assert len(rows) == 2 * 3 * 4 * len(sales)
    for r in rows:
        assert r.cutoff == r.target - 7 * r.lag * DAY
        assert r.forecast == pytest.approx(looped(sales[r.category], r.model, r.target, r.cutoff), rel=1e-9)
        assert r.actual == pytest.approx(sales[r.category].get(r.target, 0.0))


def test_seasonal_backtest_has_the_fit_of_each_cutoff(spark):
    monday = dt.date(2022, 1, 3)
    wave = lambda i, k: (k, monday + 7 * i * DAY, 50.0 + i / 9 + 20 * math.sin(2 * math.pi * i / 52.18) + (i * k) % 5)
    rows = [wave(i, k) for k in (1, 2) for i in range(150)] + [(3, dt.date(2024, 11, 11), 5.0), (4, dt.date(2024, 12, 30), 5.0)]
    rows = [(k, d, None if i == 7 else y) for i, (k, d, y) in enumerate(rows)]
    series = spark.createDataFrame(rows, "k int, ds date, y double")
    units = backtest_grid(dt.date(2024, 12, 16), (1, 2, 4), ["seasonal"])
    out = {(r.k, r.lag, r.target): r for r in seasonal_backtest(series, ["k"], units).collect()}
    assert len(out) == 4 * 12 and all(r.forecast == 0 for (k, *_), r in out.items() if k > 2)
    for cutoff in {u["cutoff"] for u in units}:
        alone = {(r.k, r.ds): r.forecast for r in seasonal_forecast(series, ["k"], cutoff).collect()}
        for (k, _, target), r in out.items():
            if r.cutoff == cutoff and k < 3:
                assert r.forecast == pytest.approx(alone[k, target], rel=1e-4)
    known = series.where("ds <= '2024-11-11'")
    early = {(r.k, r.lag, r.target): r for r in seasonal_backtest(known.orderBy("y"), ["k"], units).collect()}
    assert all(r.forecast == pytest.approx(out[key].forecast, rel=1e-9) for key, r in early.items() if r.cutoff <= dt.date(2024, 11, 11))


def test_plan_takes_the_best_valid_model_and_adds_up(spark, root):
    sales, out = sales_of(spark, root), plan.plan_forecast(spark, root).collect()
    cutoff = dt.date(2024, 12, 30)
    errors = defaultdict(list)
    for r in [*plan.trend_backtest(spark, root).collect(), *plan.category_backtest_rows(spark, root).collect()]:
        errors[r.category, r.model].append(abs(r.forecast - r.actual))
    totals, weeks = defaultdict(float), defaultdict(set)
    for r in out:
        totals[r.category, r.ds, r.model] += r.units
        weeks[r.category, r.hub_id].add(r.ds)
    assert all(days == {cutoff + 7 * i * DAY for i in range(1, 106)} for days in weeks.values())
    for category in sales:
        def forecast(model, day):
            known = [d for d in sales[category] if d <= cutoff]
            return (sales[category][max(known)] if known else 0.0) if model == "last_value" else looped(sales[category], model, day, cutoff)
        models = [m for c, m in errors if c == category and sum(forecast(m, cutoff + 7 * i * DAY) for i in range(1, 106)) > 0]
        best = min(models, key=lambda m: (sum(errors[category, m]) / 12, m), default=None)
        mine = {(d, m): v for (c, d, m), v in totals.items() if c == category}
        assert {m for _, m in mine} <= {best}
        for (day, model), units in mine.items():
            assert units == pytest.approx(forecast(model, day), rel=1e-6, abs=1e-6)
    assert len(plan.plan_forecast(spark, root).collect()) == len(out)
