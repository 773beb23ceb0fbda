"""Running sums in key order within groups that may be too large for one task.

Rows are range-partitioned by (group, order), each task sorts its range and sums
batch by batch (the numbered ranges are checkpointed once), and a small table of
per-range totals supplies each range's starting offset within its group. The result
equals ``sum(value) over (partition by group order by order rows unbounded preceding)``
when ``order`` is unique within a group and ``value`` has no nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import checkpoint_dir


def range_running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str | Sequence[str], out: str | Sequence[str] = "_cum",
                      partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` by ``order`` within ``keys``
    (and ``total`` = the group's sum, when named).

    Several values are summed in the same pass, each into the column of ``out`` at its place; ``total`` is that of the first."""
    keys = list(keys)
    values, outs = ([c] if isinstance(c, str) else list(c) for c in (value, out))
    sums = {v: f"_local_{i}" for i, v in enumerate(values)}
    # Without a fixed number the planner sizes the ranges by their data.
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *[F.col(k) for k in keys], F.col(order)).sortWithinPartitions(*keys, order)
    schema = T.StructType([*df.schema.fields, T.StructField("_part", T.IntegerType()),
                           *[T.StructField(s, df.schema[v].dataType) for v, s in sums.items()]])
    names = [f.name for f in schema.fields]

    def key_of(pdf, row):
        return [None if pd.isna(pdf[k].iloc[row]) else pdf[k].iloc[row] for k in keys]

    def local(batches):
        part, last, carried = np.int32(TaskContext.get().partitionId()), None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(keys, sort=False, dropna=False) if keys else None
            summed = {s: (groups if keys else pdf)[v].cumsum() for v, s in sums.items()}
            if key_of(pdf, 0) == last:  # the group began in an earlier batch
                begun = (groups.ngroup() == 0) if keys else 1
                for s in summed:
                    summed[s] += carried[s] * begun
            last, carried = key_of(pdf, -1), {s: c.iloc[-1] for s, c in summed.items()}
            yield pdf.assign(_part=part, **summed)[names]

    # Range ids come from task positions, so the numbered ranges are written once to
    # reliable storage: the sizes and the rows then always describe the same ranges,
    # even if an executor is lost and the range bounds would be sampled again.
    checkpoint_dir(df.sparkSession)
    running = ranged.mapInPandas(local, schema).checkpoint(eager=True)
    sizes = running.groupBy("_part", *keys).agg(*[F.max(s).alias(f"_size{s}") for s in sums.values()])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    cols = ["_part", *keys, *[F.coalesce(F.sum(f"_size{s}").over(before), F.lit(0)).alias(f"_offset{s}") for s in sums.values()]]
    if total:
        cols.append(F.sum(f"_size{sums[values[0]]}").over(Window.partitionBy(*keys)).alias(total))
    offsets = sizes.select(*cols)
    added = {o: F.col(f"_offset{s}") + F.col(s) for o, s in zip(outs, sums.values(), strict=True)}
    return (null_safe_join(running, offsets, ["_part", *keys])
            .withColumns(added).drop("_part", *sums.values(), *[f"_offset{s}" for s in sums.values()]))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; the keys appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
