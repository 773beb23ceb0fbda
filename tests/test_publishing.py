"""Messages of the publishing jobs against the rows that they stand for."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from shelfwise.plans import publishing as pub
from shelfwise.plans.plan_forecast import plan_forecast
from shelfwise.plans.targets import capacity_delta


def messages(df):
    rows = df.collect()
    out = {(r.topic if "topic" in df.columns else None, r.key): json.loads(r.value) for r in rows}
    assert len(out) == len(rows)
    return out


def test_capacity_changes(spark, root, tmp_path):
    box = str(tmp_path / "outbox")
    first = messages(pub.publish_capacity_changes(spark, root, outbox=box))
    nearest = lambda x: round(x - 1e-8)
    expected = {}
    for r in capacity_delta(spark, root).collect():
        expected[None, f"2024-11-15{r.store_id}{r.category}{r.type_id}{r.unit}"] = {
            "date": "2024-11-15T00:00:00", "store_id": r.store_id, "category": r.category, "type_id": r.type_id, "unit": r.unit, "min": nearest(r.new_min),
            "optimal": nearest((r.new_min + r.new_max) / 2), "max": nearest(r.new_max), "author": "planner", "batch_id": "c-20241115"}
    assert first == expected and len(first) > 50
    assert messages(pub.publish_capacity_changes(spark, root, outbox=box)) == first
    assert spark.read.parquet(box).count() == len(first)


def test_refused_capacity_change_sends_nothing_and_clears_its_batch(spark, root, tmp_path):
    """A made-up register in which nothing changed, sent under the id of a batch that had messages."""
    box, folder = str(tmp_path / "outbox"), str(tmp_path / "data")
    assert not pub.publish_capacity_changes(spark, root, outbox=box).isEmpty()
    same = spark.read.parquet(f"{root}/capacity_register.parquet").where("period < '2024-05-01' and min_count > 0").dropDuplicates(["type_id", "store_id", "category", "unit"])
    same.write.parquet(f"{folder}/capacity_register.parquet")
    assert pub.publish_capacity_changes(spark, folder, outbox=box).isEmpty()
    assert spark.read.schema("key string").parquet(box).isEmpty()


def test_forecasts_agree_on_all_levels(spark, root):
    out, plan = messages(pub.publish_forecasts(spark, root)), plan_forecast(spark, root).collect()
    totals = defaultdict(float)
    for (topic, _), m in out.items():
        totals[topic, m["category"]] += m["quantity"]
    for r in plan:
        m = out["forecast_hub_weekly", f"{r.ds}T00:00:00{r.category}{r.hub_id}"]
        assert m == {"week": f"{r.ds}T00:00:00", "category": r.category, "hub_id": r.hub_id, "quantity": pytest.approx(r.units), "model": r.model,
                     "revenue": r.revenue and pytest.approx(r.revenue), "cost": r.cost and pytest.approx(r.cost), "recorded": "2024-12-31T00:00:00"}
    for category in {r.category for r in plan}:
        hub, week, month = (totals[t, category] for t in ("forecast_hub_weekly", "forecast_weekly", "forecast_monthly"))
        assert week == pytest.approx(hub) and month == pytest.approx(hub)
    assert all(set(m) == {"month", "category", "quantity", "revenue", "cost", "model"} for (t, _), m in out.items() if t == "forecast_monthly")


def test_every_segment_of_a_product_is_sent(spark, root):
    out = messages(pub.publish_product_segments(spark, root))
    products = spark.read.parquet(f"{root}/catalog.parquet").where("not is_deleted").collect()
    segments, at = {}, "2024-12-31T00:00:00"
    for r in products:
        parts = [r.category, r.product_type, r.common_label]
        ids = [None if None in parts[:n] else "|".join([str(n), *parts[:n]]) for n in (1, 2, 3)]
        assert out["segment_products", str(r.product_id)] == {"product_id": r.product_id, "level_1": ids[0], "level_2": ids[1], "level_3": ids[2], "recorded": at}
        segments.update({i: {"segment": i, "name": parts[n], "category": r.category, "level": n + 1, "recorded": at} for n, i in enumerate(ids) if i})
    assert {key: m for (topic, key), m in out.items() if topic == "segments"} == segments


def test_turnover(spark, root):
    category = {r.product_id: r.category for r in spark.read.parquet(f"{root}/catalog.parquet").collect()}
    moved = defaultdict(lambda: defaultdict(float))
    for r in spark.read.parquet(f"{root}/stock_moves.parquet").collect():
        if r.product_id in category and (r.general or 0) > 0:
            moved[category[r.product_id]][r.day - dt.timedelta(days=r.day.weekday())] += r.general
    out = messages(pub.publish_turnover(spark, root))
    assert {m["category"]: (m["least"], m["greatest"]) for m in out.values()} == {c: (int(min(w.values())), int(max(w.values()))) for c, w in moved.items()}
    assert all(m["least"] <= m["best"] <= m["greatest"] for m in out.values())
