"""Spark session defaults and the shared work folder used by jobs that persist tables."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfwise") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def limit_text_batches(spark: SparkSession) -> None:
    """Send long texts to Python workers a few MB at a time, unless the session has a limit of its own.

    By default 10,000 rows or 64 MB travel at once, and both the executor and its worker hold them several times over."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, "4m")


def keep_on_disk(df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` on the executors' disks from their first use until ``unpersist``.

    They are kept in as many partitions as their size asks for. By default Spark keeps one for each shuffle partition,
    and everything written from them would be as many small files."""
    by_size, conf = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", df.sparkSession.conf
    before = conf.get(by_size)
    conf.set(by_size, "true")
    try:
        return df.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(by_size, before)


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted job tables.

    On a cluster it is the folder named by ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _LOCAL_ROOTS.get(sc.applicationId)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
        _LOCAL_ROOTS[sc.applicationId] = configured
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def source_key(path: str) -> str:
    """Short stable key of an input location, so jobs over different inputs keep separate state."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder for persisted job tables (outboxes, run state)."""
    base = checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "shelfwise-tables", *parts])
