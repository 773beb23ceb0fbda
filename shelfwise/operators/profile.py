"""Column profiles: exact numeric summaries, categorical tops, histograms and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, by: Sequence[str], cols: Sequence[str], cast: str = "double") -> DataFrame:
    """Long form ``(by..., column, value)`` of the chosen columns."""
    return df.select(*by, *[F.col(c).cast(cast).alias(c) for c in cols]).unpivot(
        list(by), list(cols), "column", "value"
    )


def profile_numeric(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, exact interpolated quartiles and max per column."""
    from shelfwise.operators.quantiles import exact_quantiles

    long = unpivot_columns(df, by, cols)
    v = F.col("value")
    moments = long.groupBy(*by, "column").agg(
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("nulls"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quartiles = exact_quantiles(long, [*by, "column"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return moments.join(quartiles, [*by, "column"], "left").select(
        *by, "column", "n", "nulls", "mean", "std", "min", "q1", "median", "q3", "max")


def profile_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties to the smallest) and its count."""
    long = unpivot_columns(df, [], cols, cast="string").filter(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    return counts.groupBy("column").agg(
        F.sum("freq").cast("long").alias("n"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("freq")).alias("nf"), F.col("value").alias("v"))).alias("_top"),
    ).select("column", "n", "distinct", F.col("_top.v").alias("top"), (-F.col("_top.nf")).alias("freq"))


def equal_width_histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Right-closed equal-width bins from min to max; the minimum falls in bin 1; empty bins kept.

    The two bounds are one small aggregate read back as scalars; the binning and
    counting stay distributed.
    """
    lo, hi = values.agg(F.min(col), F.max(col)).first()
    spark = values.sparkSession
    if lo is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    raw_bin = F.ceil(F.try_divide(F.col(col) - F.lit(lo), F.lit(width))).cast("int")
    binned = values.select(
        F.least(F.greatest(F.coalesce(raw_bin, F.lit(1)), F.lit(1)), F.lit(bins)).alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(binned, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair, over rows where both are non-null.

    One aggregation pass computes all pairs; a constant column gives null.
    """
    pairs = [(a, b) for a in cols for b in cols]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        constant = (F.min(xa) == F.max(xa)) | (F.min(xb) == F.max(xb))
        aggs.append(F.when(constant, F.lit(None)).otherwise(F.corr(xa, xb)).alias(f"pair_{i}"))
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"pair_{i}").alias("corr"))
        for i, (a, b) in enumerate(pairs)
    ]))
    return wide.select(rows.alias("r")).select("r.a", "r.b", "r.corr")
