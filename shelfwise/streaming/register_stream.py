"""Current target state maintained from the register read as a stream.

The streaming aggregate keeps, per key, the greatest (period, recorded_at, quantity)
seen so far. Zeroed keys stay in state with their zero, so an older row arriving
later cannot revive them; readers hide zero values. Updated keys of every
micro-batch go to an epoch-keyed change log, and the checkpoint makes a restart
resume without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.register import TARGET_KEYS
from shelfwise.streaming.changelog import epoch_writer, read_latest, use_rocksdb_state

STATE_COLUMNS = ["type_id", "store_id", "product_id", "quantity", "period", "recorded_at"]


def latest_targets_stream(history: DataFrame) -> DataFrame:
    """Streaming aggregate of the newest version per target key."""
    live = history.filter(F.col("quantity").isNotNull())
    return live.groupBy(*TARGET_KEYS).agg(
        F.max(F.struct("period", "recorded_at", "quantity")).alias("_l")
    ).select(*TARGET_KEYS, "_l.quantity", "_l.period", "_l.recorded_at")


def run_register_stream(spark: SparkSession, source: DataFrame, log_path: str, checkpoint: str,
                        available_now: bool = True):
    """Start (or resume) the stream; returns the StreamingQuery."""
    use_rocksdb_state(spark)
    writer = (
        latest_targets_stream(source).writeStream.outputMode("update")
        .foreachBatch(epoch_writer(log_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, log_path: str) -> DataFrame:
    """Live targets from the change log: newest version per key, zeros hidden."""
    return read_latest(spark, log_path, list(TARGET_KEYS)).filter(F.col("quantity") != 0).select(*STATE_COLUMNS)


def register_file_stream(spark: SparkSession, folder: str, file_glob: str, schema) -> DataFrame:
    """The register files in ``folder`` read as a stream (new files are picked up as they land)."""
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(folder)
