"""Resumable backtest runs on append-only tables.

A run computes many units (model x lag x target). Rows are appended to a results
table tagged with the run id and the attempt that wrote them; a unit becomes
complete only when a completion row naming that attempt is appended to the units
table, after its rows are written. Readers see a unit's rows only from its
completing attempt, so rows left by an interrupted attempt are never visible and
are replaced by the next attempt's rows. Nothing is overwritten or deleted, which
keeps every step safe to retry after a lost executor or a killed job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT_KEYS = ["model", "lag", "target"]
RUN_SCHEMA = "run_id bigint, state string, at timestamp"
METRIC_SCHEMA = "run_id bigint, model string, lag int, metric string, value double, attempt string, at timestamp"
UNIT_SCHEMA = "run_id bigint, model string, lag int, target date, attempt string, at timestamp"


class BacktestStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.results = f"{self.base}/results"
        self.units = f"{self.base}/units"
        self.runs = f"{self.base}/runs"
        self.metrics = f"{self.base}/metrics"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def run_states(self) -> DataFrame:
        """Latest state per run; of states with equal times, finished counts as the later one."""
        runs = self._read(self.runs, RUN_SCHEMA)
        return runs.groupBy("run_id").agg(F.max(F.struct("at", F.col("state") == "finished", "state")).alias("_s")).select(
            "run_id", F.col("_s.state").alias("state")
        )

    def open_run(self, run_id: int | None = None, now: dt.datetime | None = None) -> int:
        """Reuse the given or the newest unfinished run, else start a new one."""
        states = self.run_states()
        if run_id is None:
            open_runs = states.filter(F.col("state") != "finished").agg(F.max("run_id")).first()[0]
            run_id = open_runs if open_runs is not None else (states.agg(F.max("run_id")).first()[0] or 0) + 1
        self.set_state(run_id, "started", now)
        return int(run_id)

    def set_state(self, run_id: int, state: str, now: dt.datetime | None = None) -> None:
        at = now or dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(int(run_id), state, at)], RUN_SCHEMA).write.mode("append").parquet(self.runs)

    def completed(self, run_id: int) -> DataFrame:
        """Completed units of a run with the attempt whose rows count (the first to complete)."""
        units = self._read(self.units, UNIT_SCHEMA).filter(F.col("run_id") == run_id)
        return units.groupBy(*UNIT_KEYS).agg(F.min(F.struct("at", "attempt")).alias("_c")).select(
            *UNIT_KEYS, F.col("_c.attempt").alias("attempt")
        )

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def append_rows(self, run_id: int, attempt: str, rows: DataFrame) -> None:
        (rows.withColumn("run_id", F.lit(run_id).cast("long")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("run_id").parquet(self.results))

    def mark_complete(self, run_id: int, attempt: str, units: list[dict], now: dt.datetime | None = None) -> None:
        at = now or dt.datetime.now(dt.timezone.utc)
        rows = [(int(run_id), u["model"], int(u["lag"]), u["target"], attempt, at) for u in units]
        if rows:
            self.spark.createDataFrame(rows, UNIT_SCHEMA).write.mode("append").parquet(self.units)

    def append_metrics(self, run_id: int, metrics: DataFrame, now: dt.datetime | None = None) -> None:
        at = now or dt.datetime.now(dt.timezone.utc)
        (metrics.withColumns({"run_id": F.lit(run_id).cast("long"), "attempt": F.lit(self.new_attempt()), "at": F.lit(at)})
         .write.mode("append").partitionBy("run_id").parquet(self.metrics))

    def run_metrics(self, run_id: int) -> DataFrame:
        """Metrics of a run (model, lag, metric, value), as last written."""
        written = self._read(self.metrics, METRIC_SCHEMA).filter(F.col("run_id") == run_id)
        last = written.agg(F.max(F.struct("at", "attempt")).alias("_l")).select("_l.attempt")
        return written.join(last, "attempt", "left_semi").select("model", "lag", "metric", "value")

    def run_rows(self, run_id: int, schema: T.StructType | None = None) -> DataFrame:
        """Rows of the run's completed units, each from its completing attempt only."""
        done = self.completed(run_id)
        results = self.spark.read.parquet(self.results).filter(F.col("run_id") == run_id)
        return results.join(done, [*UNIT_KEYS, "attempt"], "left_semi").drop("attempt")


def run_backtest(store: BacktestStore, units: list[dict], compute, run_id: int | None = None,
                 now: dt.datetime | None = None, measure=None) -> int:
    """Finish a run: skip completed units, compute the rest in one job, then mark them and the run.

    ``compute(units)`` returns the rows of those units with the unit key columns. ``measure(rows)``, if given,
    returns the metrics of all the run's rows; they are written before the run counts as finished.
    """
    run = store.open_run(run_id, now)
    done = {(r.model, r.lag, r.target) for r in store.completed(run).collect()}
    todo = [u for u in units if (u["model"], u["lag"], u["target"]) not in done]
    if todo:
        attempt = store.new_attempt()
        store.append_rows(run, attempt, compute(todo))
        store.mark_complete(run, attempt, todo, now)
    if measure:
        store.append_metrics(run, measure(store.run_rows(run)), now)
    store.set_state(run, "finished", now)
    return run
