"""Recurring publishing of complete target snapshots as they arrive.

Producers write a snapshot's data files first and then one manifest row naming it;
the stream reads manifests, so a micro-batch only ever sees whole snapshots. For
each announced snapshot, in order, the batch function diffs it against the current
published state, applies the publish guard, writes the change set and its messages under
the snapshot's batch id (a replay overwrites the same batch) and writes the new
state as a new version. A refused snapshot changes nothing. The checkpoint records
which manifests are done, so a restarted job continues with the next snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import register as reg
from shelfwise.operators.messages import encode_target_messages, write_outbox
from shelfwise.session import keep_on_disk

MANIFEST_SCHEMA = "seq int, batch_id string, day date, path string"
DELTA_COLUMNS = ["type_id", "store_id", "product_id", "old_quantity", "new_quantity", "status"]
CHANGE_SCHEMA = "seq long, type_id string, store_id long, product_id long, old_quantity double, new_quantity double, status string"


@dataclass(frozen=True)
class Publication:
    """Folders of the published state, the change sets and the messages, and the tables that tag and route them."""

    state: str
    changes: str
    outbox: str
    registry: DataFrame
    stores: DataFrame
    author: str
    threshold: float = reg.DEFAULT_THRESHOLD


def state_versions(spark: SparkSession, state_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(state_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("seq=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[4:]))
    return sorted(out)


def publish_snapshot(spark: SparkSession, to: Publication, manifest: Row) -> bool:
    """Diff one whole snapshot against the newest state version before it; publish if the guard passes.

    The two are joined once. The joined rows stay on the executors' disks until the guard, the change set and the
    new state have been worked out from them. Changes of stores without a topic suffix are recorded but have no message."""
    older = [v for v in state_versions(spark, to.state) if v < manifest.seq]
    state = spark.read.parquet(f"{to.state}/seq={older[-1]}").select(*reg.TARGET_KEYS, "quantity")
    snapshot = spark.read.parquet(manifest.path).select(*reg.TARGET_KEYS, "quantity")
    old, new = state.withColumnRenamed("quantity", "old_quantity"), snapshot.withColumnRenamed("quantity", "new_quantity")
    both = keep_on_disk(old.join(new, list(reg.TARGET_KEYS), "full_outer"))
    try:
        verdict = reg.publish_verdict(both, to.threshold).first()
        if not verdict["passed"]:
            return False
        delta = reg.label_changes(both, ["quantity"], reg.TARGET_KEYS, to.threshold)
        write_outbox(delta.select(F.lit(manifest.seq).alias("seq"), *DELTA_COLUMNS), to.changes, manifest.batch_id)
        # Read back, so that messages follow from the very rows that were recorded.
        delta = spark.read.parquet(to.changes).where(F.col("seq") == manifest.seq)
        routed = reg.route_topics(reg.tag_over_capacity(delta, to.registry), to.stores)
        write_outbox(encode_target_messages(routed, manifest.batch_id, manifest.day, to.author, keep=["topic"]), to.outbox, manifest.batch_id)
        # The join repeats the rows of a table only where the other table has their key more than once.
        rows = [t.agg(F.count("quantity")).first()[0] for t in (state, snapshot)]
        unique = rows == [verdict["old_rows"], verdict["new_rows"]]
        applied = state_after(both, to.threshold) if unique else state_with_changes(state, delta)
        applied.filter(F.col("quantity") != 0).write.mode("overwrite").parquet(f"{to.state}/seq={manifest.seq}")
        return True
    finally:
        both.unpersist()


def state_after(both: DataFrame, threshold: float) -> DataFrame:
    """What the receiving register holds afterwards: changed keys take the new value, others keep the old.

    ``both`` has one row per key. A key with a null part equals no other, so what is held under it stays."""
    old, new = F.col("old_quantity"), F.col("new_quantity")
    whole_key = F.expr(" AND ".join(f"{k} IS NOT NULL" for k in reg.TARGET_KEYS))
    value = F.when(reg.moved(old, new, threshold) & (old.isNull() | whole_key), new).otherwise(old)
    return both.select(*reg.TARGET_KEYS, value.alias("quantity"))


def state_with_changes(state: DataFrame, delta: DataFrame) -> DataFrame:
    """The same as :func:`state_after` for tables that repeat keys: every recorded change meets every row of its key."""
    changed = delta.select(*reg.TARGET_KEYS, F.col("new_quantity").alias("_new"))
    return state.join(changed, list(reg.TARGET_KEYS), "full_outer").select(*reg.TARGET_KEYS, F.coalesce("_new", "quantity").alias("quantity"))


def recorded_changes(spark: SparkSession, to: Publication) -> DataFrame:
    """The changes of all published snapshots (``seq`` and DELTA_COLUMNS); no rows if every snapshot was refused."""
    path = spark._jvm.org.apache.hadoop.fs.Path(to.changes)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.parquet(to.changes).select("seq", *DELTA_COLUMNS)


def snapshot_batch_function(spark: SparkSession, to: Publication):
    def process(manifests: DataFrame, epoch_id: int) -> None:
        for row in sorted(manifests.collect(), key=lambda r: r.seq):
            publish_snapshot(spark, to, row)

    return process


def seed_state(base: DataFrame, state_path: str) -> None:
    """Version 0 of the published state (live targets before the first snapshot)."""
    base.select(*reg.TARGET_KEYS, "quantity").filter(F.col("quantity") != 0).write.mode("overwrite").parquet(
        f"{state_path}/seq=0"
    )


def run_publish_stream(spark: SparkSession, manifest_folder: str, to: Publication, checkpoint: str, available_now: bool = True):
    manifests = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .json(manifest_folder)
    )
    writer = (
        manifests.writeStream.foreachBatch(snapshot_batch_function(spark, to))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def announce_snapshot(spark: SparkSession, manifest_folder: str, seq: int, batch_id: str, day: dt.date, path: str) -> None:
    """Commit a fully written snapshot by adding its manifest file."""
    spark.createDataFrame([(seq, batch_id, day, path)], MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{manifest_folder}/seq-{seq:06d}"
    )
