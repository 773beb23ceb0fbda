"""Small vocabularies collected from dimension columns (categories, types, formats)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_VOCABULARY = 100_000


def vocabulary(df: DataFrame, col: str, limit: int = MAX_VOCABULARY) -> list:
    """Sorted distinct non-null values of a dimension column.

    Only a distinct list crosses to the Spark driver, and its size is checked: a
    column with more values than ``limit`` is not a vocabulary and is refused.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct().limit(limit + 1).collect()
    if len(values) > limit:
        raise ValueError(f"{col} has more than {limit} distinct values")
    return sorted(r[0] for r in values)


BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so an oversized side is joined by
    the planner's usual shuffle strategies instead of being shipped to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
