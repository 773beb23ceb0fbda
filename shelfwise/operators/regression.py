"""Least-squares fits from sufficient statistics.

A linear fit needs only the sums of products of its columns. Spark aggregates those
sums per group (partially, before the shuffle), so the data never gathers in one
task; only the small per-group normal equations are solved in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _product_sums(cols: Sequence[str]) -> list[Column]:
    sums = [F.count(F.lit(1)).cast("double").alias("_n")]
    for i, a in enumerate(cols):
        sums.append(F.sum(F.col(a)).alias(f"_s{i}"))
        for j in range(i, len(cols)):
            sums.append(F.sum(F.col(a) * F.col(cols[j])).alias(f"_s{i}_{j}"))
    return sums


def linear_fit(df: DataFrame, features: Sequence[str], y: str, by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares with intercept per group, on rows where all columns are known.

    Returns ``by...``, ``n``, ``intercept``, ``coef`` (array in feature order) and
    ``r2`` (null when y is constant). A singular system gets the minimum-norm
    solution.
    """
    features = list(features)
    cols = features + [y]
    known = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    stats = known.groupBy(*by).agg(*_product_sums(cols))
    p = len(features)
    schema = T.StructType(
        [stats.schema[b] for b in by]
        + [T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType()),
           T.StructField("coef", T.ArrayType(T.DoubleType())), T.StructField("r2", T.DoubleType())]
    )

    def solve(batches):
        for pdf in batches:
            out = []
            for r in pdf.to_dict("records"):
                n = r["_n"]
                m = len(cols)
                s = np.empty((m + 1, m + 1))
                s[0, 0] = n
                for i in range(m):
                    s[0, i + 1] = s[i + 1, 0] = r[f"_s{i}"]
                    for j in range(i, m):
                        s[i + 1, j + 1] = s[j + 1, i + 1] = r[f"_s{i}_{j}"]
                xtx, xty, yy = s[: p + 1, : p + 1], s[: p + 1, p + 1], s[p + 1, p + 1]
                beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
                sse = yy - 2 * beta @ xty + beta @ xtx @ beta
                sst = yy - s[0, p + 1] ** 2 / n
                r2 = 1 - sse / sst if sst > 1e-12 * max(abs(yy), 1.0) else None
                out.append({**{b: r[b] for b in by}, "n": int(n), "intercept": float(beta[0]),
                            "coef": [float(v) for v in beta[1:]], "r2": r2})
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return stats.mapInPandas(solve, schema)


def linear_predict(df: DataFrame, fits: DataFrame, features: Sequence[str], by: Sequence[str] = (),
                   out: str = "prediction") -> DataFrame:
    """Add ``out`` = intercept + coef . features from the group's fit (null without a fit)."""
    pred = F.col("_fit.intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("_fit.coef")[i] * F.col(f).cast("double")
    keyed = fits.select(*[F.col(b).alias(f"_g_{b}") for b in by], F.struct("intercept", "coef").alias("_fit"))
    if by:
        joined = df.join(keyed, [F.col(b).eqNullSafe(F.col(f"_g_{b}")) for b in by], "left")
    else:
        row = keyed.first()
        joined = df.withColumn("_fit", F.lit(None).cast(keyed.schema["_fit"].dataType)) if row is None else df.withColumn(
            "_fit", F.struct(F.lit(row["_fit"]["intercept"]).alias("intercept"),
                             F.array(*[F.lit(v) for v in row["_fit"]["coef"]]).alias("coef"))
        )
    return joined.withColumn(out, pred).drop("_fit", *[f"_g_{b}" for b in by])


def feature_screen(df: DataFrame, features: Sequence[str], y: str, fold: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Single-feature regressions scored by k-fold cross-validation.

    For every feature and fold, y is fitted on that feature over the other folds
    and scored on the fold. Returns ``by...``, ``feature``, ``folds``, ``train_r2``
    and ``test_r2`` (means over the folds). Each fit comes from per-fold sums: the
    training sums are the feature's totals minus the fold's, so every fit costs one
    aggregation of the data, whatever the number of folds.
    """
    fold_col = F.col(fold) if isinstance(fold, str) else fold
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    long = df.select(*by, fold_col.alias("_fold"), F.col(y).cast("double").alias("_y"), F.inline(pairs)).dropna(
        subset=["x", "_y", "_fold"]
    )
    names = ("n", "sx", "sy", "sxx", "sxy", "syy")
    sums = long.groupBy(*by, "feature", "_fold").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("_y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("_y")).alias("sxy"),
        F.sum(F.col("_y") * F.col("_y")).alias("syy"),
    )
    totals = sums.groupBy(*[F.col(b).alias(f"_g_{b}") for b in by], F.col("feature").alias("_f")).agg(
        *[F.sum(c).alias(f"t_{c}") for c in names]
    )
    keys = [F.col(b).eqNullSafe(F.col(f"_g_{b}")) for b in by] + [F.col("feature") == F.col("_f")]
    both = sums.join(totals, keys).withColumns({f"r_{c}": F.col(f"t_{c}") - F.col(c) for c in names})

    def fit(pre):
        n, sx, sy, sxx, sxy = (F.col(f"{pre}{c}") for c in ("n", "sx", "sy", "sxx", "sxy"))
        b = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
        a = F.try_divide(sy - b * sx, n)
        return a, b

    def r2(pre, a, b):
        n, sx, sy, sxx, sxy, syy = (F.col(f"{pre}{c}") for c in names)
        sse = syy - 2 * a * sy - 2 * b * sxy + n * a * a + 2 * a * b * sx + b * b * sxx
        sst = syy - F.try_divide(sy * sy, n)
        return F.when(sst > 0, 1 - sse / sst)

    a, b = fit("r_")
    scored = both.filter(F.col("r_n") >= 2).select(
        *by, "feature", r2("r_", a, b).alias("train_r2"), r2("", a, b).alias("test_r2")
    )
    return scored.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("folds"), F.avg("train_r2").alias("train_r2"), F.avg("test_r2").alias("test_r2")
    )
