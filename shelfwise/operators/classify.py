"""Binary-classification statistics: class weights and exact ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordered import range_running_sum


def class_weights(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Positive-class weight = negatives / positives (null without positives)."""
    return df.groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ).withColumn("weight", F.try_divide(F.col("negatives").cast("double"), F.col("positives")))


def score_counts(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (the reduced input of :func:`auc_from_counts`)."""
    return df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


def auc_from_counts(counts: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC per group from per-score counts: ties count one half.

    AUC = sum over scores of pos(s) * (negatives below s + neg(s) / 2) / (P * N).
    Only distinct scores are ordered, and a group's scores may span many tasks.
    """
    keys = list(by) or ["_all"]
    src = counts if by else counts.withColumn("_all", F.lit(0))
    with_below = range_running_sum(src.withColumn("_neg", F.col("_neg").cast("long")), keys, score, "_neg",
                                   out="_neg_cum").withColumn("_neg_below", F.col("_neg_cum") - F.col("_neg"))
    out = with_below.groupBy(*keys).agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_U"),
    ).select(
        *keys,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_U") / (F.col("_P") * F.col("_N"))).alias("auc"),
    )
    return out if by else out.drop("_all")


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label``, with the group row count ``n``."""
    n = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    auc = auc_from_counts(score_counts(df, score, label, by), score, by)
    if by:
        return n.join(auc, list(by), "left")
    k = F.lit(1).alias("_k")
    return n.select(k, "*").join(auc.select(k, "*"), "_k", "left").drop("_k")
