"""Exact quantiles (linear interpolation between order statistics) for very large groups.

Spark's ``percentile`` merges a group's value counts in a single task. Here the
distinct (group, value) counts are range-partitioned by (group, value), so one
group may span many tasks; each task sorts its range and computes running counts;
a small table of range sizes gives every range its starting rank within the group.
Each quantile then needs the values at two ranks, which are found with a filter and
a final aggregate over at most two rows per (group, quantile).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordered import null_safe_join, range_running_sum


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """One row per group with a column per probability (null for a group without values).

    Matches ``percentile``/``quantile_cont``: rank h = (n - 1) p, value = v[floor h] +
    (h - floor h) (v[ceil h] - v[floor h]) over the group's sorted non-null values.
    """
    by = list(by)
    names = list(names or [f"q_{i}" for i in range(len(probs))])
    keys = by or ["_all"]
    src = df if by else df.withColumn("_all", F.lit(0))
    counts = (
        src.select(*keys, F.col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = range_running_sum(counts.withColumn("_c", F.col("_c").cast("long")), keys, "_v", "_c", out="_cum",
                               partitions=partitions, total="_n")
    prev = F.col("_cum") - F.col("_c")
    hits, aggs = [], []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        ranked = ranked.withColumns({
            f"_lo{i}": F.when((prev <= lo) & (lo < F.col("_cum")), F.col("_v")),
            f"_hi{i}": F.when((prev <= hi) & (hi < F.col("_cum")), F.col("_v")),
            f"_f{i}": h - lo,
        })
        hits.append(F.col(f"_lo{i}").isNotNull() | F.col(f"_hi{i}").isNotNull())
        aggs += [F.max(f"_lo{i}").alias(f"_lo{i}"), F.max(f"_hi{i}").alias(f"_hi{i}"), F.max(f"_f{i}").alias(f"_f{i}")]
    any_hit = hits[0]
    for h_ in hits[1:]:
        any_hit = any_hit | h_
    picked = ranked.filter(any_hit).groupBy(*keys).agg(*aggs)
    result = picked.select(*keys, *[
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(names[i])
        for i in range(len(probs))
    ])
    if by:
        groups = df.select(*by).distinct()
        return null_safe_join(groups, result, by)
    k = F.lit(0).alias("_all")
    return df.sparkSession.range(1).select(k).join(result, "_all", "left").drop("_all")
