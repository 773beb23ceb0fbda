"""Streaming jobs: the register state and the daily movement totals kept up to date
from their tables read as streams. Each returns the job's result table after the
stream has processed all input that is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.common import prepare, table
from shelfwise.session import source_key, work_dir
from shelfwise.sources.tables import read_table
from shelfwise.streaming import movements_stream, register_stream


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's files as a stream, whether it is one file or a folder of part files."""
    schema = read_table(spark, root, name).schema
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def stream_register_state(spark: SparkSession, root: str, job_path: str | None = None) -> DataFrame:
    """Current targets maintained by a streaming aggregate over the register."""
    prepare(spark)
    base = job_path or work_dir(spark, "streams", "register_state", source_key(root))
    query = register_stream.run_register_stream(
        spark, table_stream(spark, root, "target_register"), f"{base}/log", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return register_stream.current_state(spark, f"{base}/log")


def stream_hub_movements(spark: SparkSession, root: str, job_path: str | None = None,
                         lateness: str = "35 days") -> DataFrame:
    """Daily movement totals per store and category from the movement table read as a stream."""
    prepare(spark)
    base = job_path or work_dir(spark, "streams", "hub_movements", source_key(root))
    query = movements_stream.run_movements_stream(
        spark, table_stream(spark, root, "stock_moves"), table(spark, root, "shops"),
        table(spark, root, "catalog"), f"{base}/log", f"{base}/checkpoint", lateness,
    )
    query.awaitTermination()
    return movements_stream.daily_totals(spark, f"{base}/log")
