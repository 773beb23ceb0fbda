"""Latest-row-per-key reductions.

A register keeps every version of a value; the current state is the newest version
per key. The order columns are packed into one struct and reduced with ``max``, which
Spark aggregates partially before the shuffle, so a hot key never travels as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_struct(order: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """Struct ordered by ``order`` (lexicographic, nulls lowest) carrying ``payload``."""
    names = list(order) + [c for c in payload if c not in order]
    return F.struct(*[F.col(c) for c in names])


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Ties on the whole ``order`` tuple are broken by the payload columns, so the
    result never depends on row order or partitioning.
    """
    best = df.groupBy(*keys).agg(F.max(latest_struct(order, payload)).alias("_latest"))
    return best.select(*keys, "_latest.*")


def latest_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All rows that share the greatest ``order`` tuple of their key (``rank() = 1``).

    The greatest tuple per key comes from a partial aggregate, and rows are kept by a
    null-safe semi join against it, so a key with very many rows is never sorted in
    one task.
    """
    best = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.max(F.struct(*order)).alias("_best"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.struct(*order).eqNullSafe(F.col("_best"))]
    return df.join(best, cond, "left_semi")
