"""Publishing jobs beside that of the targets: capacities, forecasts, product segments and turnover.

Each job encodes its rows by a message layout, writes them to its own outbox under a batch id, and returns what the
outbox holds for that batch. A rerun replaces the batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.messages import MessageLayout, send, time_stamp
from shelfwise.operators.register import full_outer_delta, verdict_from_counts
from shelfwise.plans.common import table
from shelfwise.plans.forecasts import weekly_to_monthly
from shelfwise.plans.plan_forecast import plan_forecast
from shelfwise.plans.targets import CAPACITY_KEYS, capacity_states
from shelfwise.session import source_key, work_dir

AUTHOR = "planner"
RECORDED = dt.date(2024, 12, 31)
NO_MESSAGES = "key string, value string"


def outbox_path(spark: SparkSession, root: str, job: str) -> str:
    return work_dir(spark, "outbox", job, source_key(root))


def whole(amount: Column) -> Column:
    """The nearest whole number; halves go down."""
    return F.round(amount - F.lit(0.00000001)).cast("long")


def publish_capacity_changes(spark: SparkSession, root: str, today=dt.date(2024, 11, 15), batch_id: str = "c-20241115",
                             author: str = AUTHOR, outbox: str | None = None) -> DataFrame:
    """One message per capacity that changed between two dates. A refused change sends nothing and clears the batch."""
    old, new = capacity_states(spark, root)
    path = work_dir(spark, "publish-capacity", source_key(root), batch_id)
    full_outer_delta(old, new, CAPACITY_KEYS, ["min_count", "max_count"], null_as_zero=["max_count"]).write.mode("overwrite").parquet(path)
    delta = spark.read.parquet(path)
    counts = delta.agg(F.lit(old.count()).alias("old_rows"), F.lit(new.count()).alias("new_rows"), F.count("*").alias("delta_rows"),
                       F.coalesce(F.sum(F.col("new_min_count") + F.col("new_max_count")), F.lit(0.0)).alias("new_sum"))
    if not verdict_from_counts(counts).first().passed:
        delta = delta.limit(0)
    layout = MessageLayout(
        key=[F.lit(today), "store_id", "category", "type_id", "unit"],
        value={"date": time_stamp(F.lit(today)), "store_id": "store_id", "category": "category", "type_id": "type_id", "unit": "unit",
               "min": whole(F.col("new_min_count")), "optimal": whole((F.col("new_min_count") + F.col("new_max_count")) / 2),
               "max": whole(F.col("new_max_count")), "author": F.lit(author), "batch_id": F.lit(batch_id)})
    return send(layout.encode(delta), outbox or outbox_path(spark, root, "capacity"), batch_id)


def publish_forecasts(spark: SparkSession, root: str, batch_id: str = "f-20241231", recorded=RECORDED, outbox: str | None = None) -> DataFrame:
    """The production forecast as weekly messages per hub, weekly ones and monthly ones."""
    plan = plan_forecast(spark, root)
    amounts = ["units", "revenue", "cost"]
    weekly = plan.groupBy("ds", "category", "model").agg(*(F.sum(c).alias(c) for c in amounts))
    monthly = weekly_to_monthly(weekly, ["category", "model"], amounts)
    fields = {"category": "category", "quantity": "units", "revenue": "revenue", "cost": "cost", "model": "model"}
    week, month = time_stamp("ds"), time_stamp("month")
    messages = [
        MessageLayout([week, "category", "hub_id"], {"week": week, **fields, "hub_id": "hub_id", "recorded": time_stamp(F.lit(recorded))}, "forecast_hub_weekly").encode(plan),
        MessageLayout([week, "category"], {"week": week, **fields}, "forecast_weekly").encode(weekly),
        MessageLayout(["category", month], {"month": month, **fields}, "forecast_monthly").encode(monthly)]
    return send(messages[0].union(messages[1]).union(messages[2]), outbox or outbox_path(spark, root, "forecasts"), batch_id)


def publish_product_segments(spark: SparkSession, root: str, batch_id: str = "s-20241231", recorded=RECORDED, outbox: str | None = None) -> DataFrame:
    """The segments of live products on three levels, and each product's segments.

    Level 1 is the category, level 2 adds the product type and level 3 the common label; products without a label have no
    third segment."""
    parts, written = ["category", "product_type", "common_label"], time_stamp(F.lit(recorded))
    # concat is null if any part is, so a product without a label has no id on level 3.
    ids = {f"level_{n}": F.concat(F.lit(f"{n}"), *[x for p in parts[:n] for x in (F.lit("|"), F.col(p))]) for n in (1, 2, 3)}
    products = table(spark, root, "catalog").where(~F.col("is_deleted")).select("product_id", *parts, *[c.alias(name) for name, c in ids.items()])
    levels = F.array(*[F.struct(F.col(f"level_{n}").alias("segment"), F.col(parts[n - 1]).alias("name"), "category", F.lit(n).alias("level")) for n in (1, 2, 3)])
    segments = products.select(F.inline(levels)).where("segment is not null").distinct()
    about = MessageLayout(["segment"], {"segment": "segment", "name": "name", "category": "category", "level": "level", "recorded": written}, "segments")
    places = MessageLayout(["product_id"], {c: c for c in ("product_id", *ids)} | {"recorded": written}, "segment_products")
    return send(about.encode(segments).union(places.encode(products)), outbox or outbox_path(spark, root, "segments"), batch_id)


def publish_turnover(spark: SparkSession, root: str, batch_id: str = "t-20241231", author: str = AUTHOR, outbox: str | None = None) -> DataFrame:
    """Least, best and greatest turnover per category: the units that its products move in a week over all stores.

    The best turnover is the median week. Missing and negative movements count as none; a category that never moved
    isn't sent. Amounts are whole numbers."""
    moves = table(spark, root, "stock_moves").select("product_id", F.date_trunc("week", "day").alias("week"), "general")
    by_product = moves.where("general > 0").groupBy("product_id", "week").agg(F.sum("general").alias("moved"))
    weekly = by_product.join(table(spark, root, "catalog").select("product_id", "category"), "product_id").groupBy("category", "week").agg(F.sum("moved").alias("moved"))
    turnover = weekly.groupBy("category").agg(F.min("moved").alias("least"), F.median("moved").alias("best"), F.max("moved").alias("greatest"))
    layout = MessageLayout(["category"], {"category": "category", **{c: F.col(c).cast("long") for c in ("least", "best", "greatest")},
                                          "author": F.lit(author), "batch_id": F.lit(batch_id)})
    return send(layout.encode(turnover), outbox or outbox_path(spark, root, "turnover"), batch_id)
