"""Runs of scheduled jobs, put together from a log with one row per run and attribute, and their daily report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def runs_of(log: DataFrame) -> DataFrame:
    """One row per run: task, day, rows sent, share delivered in percent, and whether the run finished.

    An attribute that was logged again counts as last logged. What a run never logged, or logged as no number, is null."""

    def last(attribute: str) -> Column:
        return F.max(F.when(F.col("attribute") == attribute, F.struct("logged_at", "value")))["value"]

    found = log.groupBy("run_id").agg(*[last(a).alias(a) for a in ("task", "started", "sent", "delivery_share", "finished")])
    share = F.col("delivery_share").try_cast("double")
    return found.select("run_id", "task", F.to_date(F.col("started").try_cast("timestamp")).alias("day"), F.col("sent").try_cast("long").alias("sent"),
                        F.when(~F.isnan(share), share).alias("share"), F.col("finished").isNotNull().alias("finished"))


def run_log_report(log: DataFrame) -> DataFrame:
    """Per day and task: runs, those that broke off, rows sent, and the share of rows delivered.

    The share weighs each run by its rows and leaves out runs that report none; it is null if all do."""
    known = F.when(F.col("share").isNotNull(), F.col("sent"))
    return runs_of(log).groupBy("day", "task").agg(
        F.count("*").alias("runs"), F.count_if(~F.col("finished")).alias("broken_off"), F.coalesce(F.sum("sent"), F.lit(0)).alias("rows_sent"),
        F.try_divide(F.sum(known * F.col("share")), F.sum(known)).alias("delivery_share"))
