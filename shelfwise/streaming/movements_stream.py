"""Daily movement totals per store and category from a stream of stock movements.

Event time is the movement day. The watermark trails the greatest day seen by the
lateness bound (35 days): rows older than that may be dropped and their days' state
is released, so state stays bounded. Each micro-batch's updated day totals go to an
epoch-keyed change log; a day is settled once the watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.streaming.changelog import epoch_writer, read_latest, use_rocksdb_state

MEASURES = ("general", "reserve", "exposition")
KEYS = ["day", "store_id", "category"]


def daily_totals_stream(moves: DataFrame, shops: DataFrame, catalog: DataFrame, lateness: str = "35 days") -> DataFrame:
    """Stream-static joins to the store and product dimensions, then a watermarked daily sum."""
    enriched = (
        moves.withColumn("event_time", F.col("day").cast("timestamp"))
        .withWatermark("event_time", lateness)
        .join(shops.select("store_id"), "store_id")
        .join(catalog.select("product_id", "category"), "product_id")
    )
    return enriched.groupBy("event_time", "store_id", "category").agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES]
    ).select(F.col("event_time").cast("date").alias("day"), "store_id", "category", *MEASURES)


def run_movements_stream(spark: SparkSession, source: DataFrame, shops: DataFrame, catalog: DataFrame,
                         log_path: str, checkpoint: str, lateness: str = "35 days"):
    use_rocksdb_state(spark)
    return (
        daily_totals_stream(source, shops, catalog, lateness).writeStream.outputMode("update")
        .foreachBatch(epoch_writer(log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_totals(spark: SparkSession, log_path: str) -> DataFrame:
    return read_latest(spark, log_path, KEYS).select(*KEYS, *MEASURES)
