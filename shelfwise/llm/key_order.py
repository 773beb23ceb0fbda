"""Documents dealt to tasks by ranges of their integer key, so each task sees its range in ascending order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = -(2**63)  # where rows without a key stand in the order


def order_of(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(FIRST))


def range_bounds(docs: DataFrame, key: str, ranges: int | None = None) -> list[int]:
    """Keys that start a new range: about evenly spaced in rows, at most one per shuffle partition."""
    n = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)]
    found = docs.select(F.percentile_approx(order_of(key), shares, 10 * n)).first()[0] if shares else None
    return sorted(set(found or []))


def range_number(key: str, bounds: list[int]) -> Column:
    """Number of the range that holds a row's key."""

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(np.array(bounds, np.int64), keys.to_numpy(zero_copy_only=False), "right"), pa.int32())

    return place(order_of(key)) if bounds else F.lit(0)


def in_ranges(rows: DataFrame, bounds: list[int], *order: str) -> DataFrame:
    """One task for each range number in ``_range``, its rows sorted by ``order``."""
    return rows.repartitionById(len(bounds) + 1, F.col("_range")).sortWithinPartitions("_range", *order)


def with_followers(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (_range, _follows, _order, id, text) in key order, each range closed by the row that follows it.

    The closing row (``_follows`` = 1) is a copy of the next range's first row; after the last range comes
    the very first row. Rows with the same key are ordered by their text."""
    bounds = range_bounds(docs, key)
    rows = docs.select(range_number(key, bounds).cast("int").alias("_range"), F.lit(0).alias("_follows"), order_of(key).alias("_order"),
                       F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    # At most one row per range, so this stays as small as the list of ranges.
    firsts = sorted(tuple(r) for r in rows.groupBy("_range").agg(F.min("_order")).collect())
    closes = {start: firsts[i - 1][0] for i, (_, start) in enumerate(firsts)}
    if not closes:
        return in_ranges(rows, bounds, "_follows", "_order", "text")
    closing = (docs.where(order_of(key).isin(list(closes))).groupBy(order_of(key).alias("_order"))
               .agg(F.min(F.coalesce(text, F.lit(""))).alias("text")))
    target = F.create_map(*[F.lit(x) for pair in closes.items() for x in pair])
    closing = closing.select(target[F.col("_order")].cast("int").alias("_range"), F.lit(1).alias("_follows"), "_order",
                             F.lit(None).cast(docs.schema[key].dataType).alias("id"), "text")
    return in_ranges(rows.union(closing), bounds, "_follows", "_order", "text")
