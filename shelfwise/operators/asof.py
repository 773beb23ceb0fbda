"""As-of join: attach to each left row the latest right row at or before its time.

Spark has no native as-of join. Instead of a range join, both sides are first
reduced to one row per (key, time): the right side to its newest version per time,
the left side to its distinct times. A running maximum over that small, calendar
bounded table gives the answer per (key, time), which is then equi-joined back to
the left rows. A hot key never puts its raw rows through a window: its rows are
collapsed to distinct times by a partial aggregate before the shuffle, and the final
join has a unique right side, so adaptive skew handling can split the left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str,
                order: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Left rows with ``out_col`` = ``value_col`` of the right row with ``time <= left time``
    that is greatest by ``order``; null when there is none. Left rows keep their multiplicity."""
    payload = list(order) + ([value_col] if value_col not in order else [])
    versions = right.groupBy(*keys, time_col).agg(F.max(F.struct(*payload)).alias("_s"))
    times = left.select(*keys, time_col).distinct()
    marks = versions.withColumn("_kind", F.lit(0)).unionByName(
        times.withColumn("_s", F.lit(None).cast(versions.schema["_s"].dataType)).withColumn("_kind", F.lit(1))
    )
    running = Window.partitionBy(*keys).orderBy(time_col, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (
        marks.withColumn("_best", F.max("_s").over(running))
        .filter(F.col("_kind") == 1)
        .select(*keys, time_col, F.col(f"_best.{value_col}").alias(out_col))
    )
    return left.join(answers, [*keys, time_col], "left")
