"""Reshaping operators: item arrays to indicator columns and back, and feature scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.vocab import vocabulary


def indicator_name(item) -> str:
    return "has_" + "".join(ch if ch.isalnum() else "_" for ch in str(item).lower())


def multi_hot(df: DataFrame, array_col: str, items: Sequence | None = None) -> DataFrame:
    """One 0/1 column per item of ``array_col`` plus ``<array_col>_len``.

    ``items`` defaults to the size-checked vocabulary of the exploded column; the
    indicators are ``array_contains`` expressions, so no shuffle is needed.
    """
    if items is None:
        items = vocabulary(df.select(F.explode(array_col).alias("_item")), "_item")
    c = F.col(array_col)
    cols = {indicator_name(i): F.coalesce(F.array_contains(c, F.lit(i)).cast("int"), F.lit(0)) for i in items}
    cols[f"{array_col}_len"] = F.coalesce(F.size(c), F.lit(0))
    return df.withColumns(cols)


def multi_hot_records(df: DataFrame, keys: Sequence[str], items: Sequence, item_col: str = "item") -> DataFrame:
    """Back from indicator columns to one (keys..., item) row per set indicator."""
    flags = F.array(*[F.when(F.col(indicator_name(i)) == 1, F.lit(i)) for i in items])
    return df.select(*keys, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias(item_col))


def scale_features(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), method: str = "max") -> DataFrame:
    """Scale columns within groups: ``max`` divides by the column maximum, ``standard``
    subtracts the mean and divides by the population standard deviation.

    The statistics are one aggregate per group joined back on the group key (one row
    in total without groups); a zero or missing divisor gives null.
    """
    if method == "max":
        stats = [F.max(c).cast("double").alias(f"_d_{c}") for c in cols]
    elif method == "standard":
        stats = [F.avg(c).alias(f"_m_{c}") for c in cols] + [F.stddev_pop(c).alias(f"_d_{c}") for c in cols]
    else:
        raise ValueError(f"unknown scaling method {method!r}")
    if by:
        table = df.groupBy(*[F.col(b).alias(f"_g_{b}") for b in by]).agg(*stats)
        joined = df.join(table, [F.col(b).eqNullSafe(F.col(f"_g_{b}")) for b in by]).drop(*[f"_g_{b}" for b in by])
    else:
        row = df.agg(*stats).first().asDict()
        joined = df.withColumns({name: F.lit(value).cast("double") for name, value in row.items()})
    centred = {c: F.col(c) - F.col(f"_m_{c}") if method == "standard" else F.col(c) for c in cols}
    scaled = joined.withColumns({
        c: F.when(F.col(f"_d_{c}") != 0, centred[c].cast("double") / F.col(f"_d_{c}")) for c in cols
    })
    return scaled.drop(*[f"_d_{c}" for c in cols], *([f"_m_{c}" for c in cols] if method == "standard" else []))
