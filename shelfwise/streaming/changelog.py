"""Exactly-once change logs for streaming aggregates.

``foreachBatch`` hands each micro-batch with its epoch id. Writing the batch to a
folder named after the epoch, with overwrite, makes a replayed epoch (after a
failure between the write and the checkpoint commit) rewrite the same rows instead
of adding them twice. Readers reduce the log to the newest version per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_writer(path: str):
    """A ``foreachBatch`` function that stores each epoch's rows under ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/epoch={epoch_id}"
        )

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest version of every key in a change log written by :func:`epoch_writer`."""
    log = spark.read.option("basePath", path).parquet(f"{path}/epoch=*")
    payload = [c for c in log.columns if c not in (*keys, "_epoch", "epoch")]
    latest = log.groupBy(*keys).agg(F.max(F.struct("_epoch", *payload)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in payload])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than the JVM heap."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
