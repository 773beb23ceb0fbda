"""Jobs over the target register: current state, change sets, guards and publishing.

Every job reads whole tables from a data-set folder ``root`` and returns a lazy
DataFrame. Dates that define a run (cut dates, batch ids) are parameters with the
values the planning calendar uses by default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import register as reg
from shelfwise.operators import runlog
from shelfwise.operators.messages import encode_target_messages as encode_layout
from shelfwise.operators.messages import message_key, write_outbox
from shelfwise.plans.common import table
from shelfwise.session import source_key, work_dir

OLD_BEFORE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
NEW_FROM = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RUN_DAY = dt.date(2024, 7, 1)
BATCH_ID = "b-20240701"
AUTHOR = "planner"

STATE_COLUMNS = ["type_id", "store_id", "product_id", "quantity", "period", "recorded_at"]
DELTA_COLUMNS = ["type_id", "store_id", "product_id", "old_quantity", "new_quantity", "status"]


def current_targets(spark: SparkSession, root: str) -> DataFrame:
    """Current target per (type, store, product); deleted (zero) targets disappear."""
    return reg.register_state(table(spark, root, "target_register")).select(*STATE_COLUMNS)


def target_delta(spark: SparkSession, root: str, old_before=OLD_BEFORE, new_from=NEW_FROM) -> DataFrame:
    """Targets that changed between the state before ``old_before`` and the snapshot from ``new_from``."""
    history = table(spark, root, "target_register")
    return reg.target_changes(history, old_before, new_from).select(*DELTA_COLUMNS)


def publish_guard_verdict(spark: SparkSession, root: str, old_before=OLD_BEFORE, new_from=NEW_FROM) -> DataFrame:
    """Single verdict row: may this change set be published, and if not, why."""
    history = table(spark, root, "target_register")
    return reg.publish_verdict(reg.old_and_new_state(history, old_before, new_from))


def retract_all_targets(spark: SparkSession, root: str, types=("L03", "L07")) -> DataFrame:
    """Zero every live target of the given layer types."""
    state = current_targets(spark, root).filter(F.col("type_id").isin(list(types)))
    return reg.retract_all(state).select(*DELTA_COLUMNS)


def encode_target_messages(spark: SparkSession, root: str, batch_id: str = BATCH_ID,
                           today=RUN_DAY, author: str = AUTHOR) -> DataFrame:
    """Change set encoded as keyed JSON messages with a delete header."""
    delta = target_delta(spark, root)
    tagged = reg.tag_over_capacity(delta, table(spark, root, "layer_types"))
    return encode_layout(tagged, batch_id, today, author)


def high_water_mark(history: DataFrame, before):
    """The newest ``recorded_at`` written before ``before``: what the register held when sending began.

    Returns one scalar (collected), or None for an empty register.
    """
    return history.filter(F.col("recorded_at") < F.lit(before)).agg(F.max("recorded_at")).first()[0]


def reconcile_delivery(sent: DataFrame, history: DataFrame, mark, keys=reg.TARGET_KEYS) -> DataFrame:
    """Share of sent rows that reached the register after the high-water mark, per status.

    A sent row has arrived when the register holds a row of its key recorded after
    ``mark``. The result is one row per status plus a total row ``all``.
    """
    arrived = history if mark is None else history.filter(F.col("recorded_at") > F.lit(mark))
    arrived_keys = arrived.select(*keys).distinct().withColumn("_arrived", F.lit(1))
    per_key = sent.select(*keys, "status").join(arrived_keys, list(keys), "left")
    per_status = per_key.groupBy("status").agg(
        F.count(F.lit(1)).alias("sent"), F.count("_arrived").alias("arrived")
    )
    total = per_status.agg(F.lit("all").alias("status"), F.sum("sent").alias("sent"), F.sum("arrived").alias("arrived"))
    out = per_status.unionByName(total)
    share = F.try_divide(F.lit(100.0) * F.col("arrived"), F.col("sent"))
    return out.select(
        "status",
        F.col("sent").cast("long"),
        F.col("arrived").cast("long"),
        share.alias("share"),
        (share < 100).alias("shortfall"),
    )


def delivery_reconciliation(spark: SparkSession, root: str, sent_before=OLD_BEFORE,
                            quarantine_path: str | None = None) -> DataFrame:
    """Reconcile the change set against the register; quarantine the delta on a shortfall."""
    history = table(spark, root, "target_register")
    delta_path = work_dir(spark, "delivery", source_key(root), "delta")
    target_delta(spark, root).write.mode("overwrite").parquet(delta_path)
    sent = spark.read.parquet(delta_path)
    report = reconcile_delivery(sent, history, high_water_mark(history, sent_before))
    report_path = work_dir(spark, "delivery", source_key(root), "report")
    report.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    if report.filter("shortfall").limit(1).count() > 0:
        sent.write.mode("overwrite").parquet(quarantine_path or work_dir(spark, "delivery", source_key(root), "quarantine"))
    return report


PUBLISHED_COLUMNS = DELTA_COLUMNS + ["over_capacity", "topic", "msg_key", "is_delete"]


def publish_target_changes(spark: SparkSession, root: str, batch_id: str = BATCH_ID,
                           old_before=OLD_BEFORE, new_from=NEW_FROM, today=RUN_DAY,
                           author: str = AUTHOR, outbox: str | None = None,
                           topic_base: str = "targets") -> DataFrame:
    """Whole publishing job: state, change set, guard, tags, routes, messages, outbox, reconciliation.

    The routed change set is written once to the work folder and read back, so the
    guard, the outbox and the reconciliation all see exactly the same rows even if
    an executor is lost part way. The outbox partition of ``batch_id`` is replaced on
    a rerun. When the guard refuses, the partition is left without messages and the result is empty.
    """
    history = table(spark, root, "target_register")
    states_path = work_dir(spark, "publish", source_key(root), batch_id, "states")
    reg.old_and_new_state(history, old_before, new_from).write.mode("overwrite").parquet(states_path)
    states = spark.read.parquet(states_path)

    verdict = reg.publish_verdict(states).collect()[0]
    delta = reg.label_changes(states, ["quantity"], reg.TARGET_KEYS)
    tagged = reg.tag_over_capacity(delta, table(spark, root, "layer_types"))
    routed = reg.route_topics(tagged, table(spark, root, "shops"), topic_base)
    published = routed.select(
        *DELTA_COLUMNS,
        "over_capacity",
        "topic",
        message_key(reg.TARGET_KEYS).alias("msg_key"),
        (F.col("new_quantity").cast("long") == 0).alias("is_delete"),
    )
    log_path = work_dir(spark, "publish", source_key(root), "log")
    outbox = outbox or work_dir(spark, "outbox", source_key(root))
    if not verdict["passed"]:
        write_outbox(encode_layout(published.limit(0), batch_id, today, author, keep=["topic"]), outbox, batch_id)
        write_publish_log(spark, log_path, batch_id, today, verdict, 0, None, False)
        return published.limit(0)

    delta_path = work_dir(spark, "publish", source_key(root), batch_id, "delta")
    published.write.mode("overwrite").parquet(delta_path)
    published = spark.read.parquet(delta_path)

    messages = encode_layout(published, batch_id, today, author, keep=["topic"])
    write_outbox(messages, outbox, batch_id)

    report = reconcile_delivery(published, history, high_water_mark(history, old_before))
    total = report.filter(F.col("status") == "all").first()
    short = report.filter("shortfall").limit(1).count() > 0
    if short:
        published.write.mode("overwrite").parquet(work_dir(spark, "publish", source_key(root), batch_id, "quarantine"))
    write_publish_log(spark, log_path, batch_id, today, verdict, published.count(), total, short)
    return published


PUBLISH_LOG_SCHEMA = (
    "run_day date, passed boolean, reason string, old_rows bigint, new_rows bigint, delta_rows bigint, "
    "published_rows bigint, sent bigint, arrived bigint, share double, quarantined boolean, batch_id string"
)


def write_publish_log(spark: SparkSession, path: str, batch_id: str, today, verdict, published_rows: int,
                      total, quarantined: bool) -> None:
    """Record one publishing attempt; a rerun of a batch replaces that batch's record."""
    row = (today, bool(verdict["passed"]), verdict["reason"], int(verdict["old_rows"]), int(verdict["new_rows"]),
           int(verdict["delta_rows"]), int(published_rows),
           None if total is None else int(total["sent"]), None if total is None else int(total["arrived"]),
           None if total is None else total["share"], bool(quarantined), batch_id)
    (spark.createDataFrame([row], PUBLISH_LOG_SCHEMA).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def publish_run_history(spark: SparkSession, root: str, batch_id: str = BATCH_ID, outbox: str | None = None) -> DataFrame:
    """Per publishing batch: the guard's verdict and counts, rows published, messages in
    the outbox, the delivery share and whether the batch was quarantined.

    Publishes ``batch_id`` first (a rerun replaces that batch), then reads the log and
    the outbox back, so the report shows what was actually written.
    """
    outbox = outbox or work_dir(spark, "outbox", source_key(root))
    publish_target_changes(spark, root, batch_id=batch_id, outbox=outbox).limit(1).count()
    log = spark.read.parquet(work_dir(spark, "publish", source_key(root), "log"))
    try:
        messages = spark.read.parquet(outbox).groupBy("batch_id").agg(F.count(F.lit(1)).alias("messages"))
    except AnalysisException:
        messages = spark.createDataFrame([], "batch_id string, messages bigint")
    return log.join(messages, "batch_id", "left").select(
        "batch_id", "run_day", "passed", "reason", "old_rows", "new_rows", "delta_rows", "published_rows",
        F.coalesce("messages", F.lit(0)).alias("messages"), "sent", "arrived", "share", "quarantined",
    )


def capacity_state(spark: SparkSession, root: str, division: str = "north", as_of=dt.date(2024, 11, 15)) -> DataFrame:
    """Capacity in force on ``as_of`` for one division, per type, store, category and unit."""
    history = table(spark, root, "capacity_register").filter(F.col("division") == division)
    return reg.bitemporal_state(history, as_of).select(
        "type_id", "store_id", "category", "unit", "period", "recorded_at", "min_count", "max_count"
    )


CAPACITY_KEYS = ("type_id", "store_id", "category", "unit")


def capacity_breaches(spark: SparkSession, root: str, division: str = "north", as_of=dt.date(2024, 11, 15),
                      tolerance: float = 0.0001) -> DataFrame:
    """Store categories whose current targets exceed the capacity in force, and whether their layer type may do so.

    A capacity without ``max_count`` has no limit. Targets of products that the catalog lacks have no category and
    count nowhere. A layer type may exceed its capacity unless its ``over_capacity`` is 0."""
    goods = table(spark, root, "catalog").select("product_id", "category", "unit")
    load = current_targets(spark, root).join(goods, "product_id").groupBy(*CAPACITY_KEYS).agg(F.sum("quantity").alias("load"))
    over = (load.join(capacity_state(spark, root, division, as_of).select(*CAPACITY_KEYS, "max_count"), list(CAPACITY_KEYS))
            .withColumn("excess", F.col("load") - F.col("max_count")).filter(F.col("excess") > tolerance))
    types = table(spark, root, "layer_types").select("type_id", "over_capacity")
    return over.join(types, "type_id", "left").select(
        *CAPACITY_KEYS, "load", F.col("max_count").cast("double").alias("max_count"), "excess",
        F.coalesce(F.col("over_capacity") != 0, F.lit(True)).alias("may_exceed"))


def capacity_states(spark: SparkSession, root: str, division: str = "north",
                    old_as_of=dt.date(2024, 6, 30), new_as_of=dt.date(2024, 11, 15)) -> tuple[DataFrame, DataFrame]:
    """Capacities in force on two dates; the later ones keep zeros, which retire a capacity."""
    history = table(spark, root, "capacity_register").filter(F.col("division") == division)
    return reg.bitemporal_state(history, old_as_of), reg.bitemporal_state(history, new_as_of, drop_zero_min=False)


def capacity_delta(spark: SparkSession, root: str, division: str = "north",
                   old_as_of=dt.date(2024, 6, 30), new_as_of=dt.date(2024, 11, 15)) -> DataFrame:
    """Capacity changes between two dates over both measures at once."""
    old, new = capacity_states(spark, root, division, old_as_of, new_as_of)
    delta = reg.full_outer_delta(old, new, CAPACITY_KEYS, ["min_count", "max_count"], null_as_zero=["max_count"])
    return delta.select(
        *CAPACITY_KEYS,
        F.col("old_min_count").alias("old_min"), F.col("old_max_count").alias("old_max"),
        F.col("new_min_count").alias("new_min"), F.col("new_max_count").alias("new_max"),
        "status",
    )


def active_layers(spark: SparkSession, root: str, layer_class: str = "auto") -> DataFrame:
    """Store-product pairs holding a live target in any layer type of a class."""
    types = table(spark, root, "layer_types").filter(F.col("class") == layer_class).select("type_id")
    state = current_targets(spark, root).join(types, "type_id", "left_semi")
    return state.groupBy("store_id", "product_id").agg(F.count_distinct("type_id").alias("n_types"))


def overlap_actions(spark: SparkSession, root: str, general: str = "L01", merch: str = "L02") -> DataFrame:
    """Reconcile general with merchandising targets: zero duplicates, keep merchandising-only, retire general-only."""
    state = current_targets(spark, root).filter(F.col("type_id").isin(general, merch))
    pairs = state.groupBy("store_id", "product_id").agg(
        F.max(F.when(F.col("type_id") == general, F.lit(1))).alias("_g"),
        F.max(F.when(F.col("type_id") == merch, F.col("quantity"))).alias("_m"),
        F.max(F.when(F.col("type_id") == merch, F.lit(1))).alias("_has_m"),
    )
    action = (
        F.when(F.col("_g").isNotNull() & F.col("_has_m").isNotNull(), F.lit("zero_general"))
        .when(F.col("_has_m").isNotNull(), F.lit("keep"))
        .otherwise(F.lit("retire"))
    )
    value = (
        F.when(F.col("_g").isNotNull() & F.col("_has_m").isNotNull(), F.lit(0.0))
        .when(F.col("_has_m").isNotNull(), F.col("_m"))
        .otherwise(F.lit(-1.0))
    )
    return pairs.select("store_id", "product_id", action.alias("action"), value.alias("value"))


def exclude_categories(spark: SparkSession, root: str, types=("L01", "L02", "L05"),
                       prefixes=("bath", "roof")) -> DataFrame:
    """Drop current targets of listed types whose product lies in an excluded category."""
    excluded = F.lit(False)
    for p in prefixes:
        excluded = excluded | F.col("category").startswith(p)
    blocked = table(spark, root, "catalog").filter(excluded).select("product_id", F.lit(True).alias("_blocked"))
    state = current_targets(spark, root).join(blocked, "product_id", "left")
    drop = F.col("type_id").isin(list(types)) & F.col("_blocked").isNotNull()
    return state.filter(~drop).select("type_id", "store_id", "product_id", "quantity")


def target_value_stock(spark: SparkSession, root: str) -> DataFrame:
    """Units, value at catalog price and distinct products of current targets per store and category."""
    state = current_targets(spark, root)
    catalog = table(spark, root, "catalog").select("product_id", "category", "price")
    shops = table(spark, root, "shops").select("store_id")
    joined = state.join(catalog, "product_id").join(shops, "store_id")
    return joined.groupBy("store_id", "category").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("value"),
        F.count_distinct("product_id").alias("products"),
    )


def ids_to_names(spark: SparkSession, root: str) -> DataFrame:
    """Current targets with store, product and type ids replaced by their names."""
    state = current_targets(spark, root)
    shops = table(spark, root, "shops").select("store_id", F.col("name").alias("store_name"))
    products = table(spark, root, "catalog").select("product_id", F.col("name").alias("product_name"))
    types = table(spark, root, "layer_types").select("type_id", F.col("name").alias("type_name"))
    named = state.join(shops, "store_id", "left").join(products, "product_id", "left").join(types, "type_id", "left")
    return named.select("type_name", "store_name", "product_name", "quantity", "period")


def format_targets_csv(state: DataFrame) -> DataFrame:
    """Targets as text: eight decimals with a decimal comma, UTC time as ``yyyy-MM-dd HH:mm:ss``."""
    return state.select(
        F.col("type_id").cast("string").alias("type_id"),
        F.col("store_id").cast("string").alias("store_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.translate(F.format_string("%.8f", F.col("quantity")), ".", ",").alias("quantity"),
        F.date_format("period", "yyyy-MM-dd HH:mm:ss").alias("period"),
    )


def export_targets_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write current targets as one headed, ';'-separated UTF-8 file set, replacing the folder."""
    text = format_targets_csv(current_targets(spark, root))
    (
        text.write.mode("overwrite")
        .option("header", "true")
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .csv(path or work_dir(spark, "exports", source_key(root), "targets_csv"))
    )
    return text


def asof_targets_for_moves(spark: SparkSession, root: str, type_id: str = "L01") -> DataFrame:
    """Each stock movement with the target of its store and product in force on its day."""
    from shelfwise.operators.asof import asof_latest

    moves = table(spark, root, "stock_moves").select("day", "store_id", "product_id", "general")
    targets = (
        table(spark, root, "target_register")
        .filter((F.col("type_id") == type_id) & F.col("quantity").isNotNull())
        .select("store_id", "product_id", F.to_date("period").alias("day"), "period", "recorded_at", "quantity")
    )
    joined = asof_latest(moves, targets, ["store_id", "product_id"], "day",
                         ["period", "recorded_at", "quantity"], "quantity", "target")
    return joined.select("day", "store_id", "product_id", "general", "target")


def run_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily report of the scheduled jobs: runs per day and task, broken-off runs, rows sent, delivery share."""
    return runlog.run_log_report(table(spark, root, "job_log"))
