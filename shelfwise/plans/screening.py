"""Jobs over the health-screening table: weights, AUC, derived measures, folds and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import classify, splits
from shelfwise.operators.quantiles import exact_quantiles
from shelfwise.operators.ranking import global_row_number
from shelfwise.plans.common import table

BLIND = 9.9


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Smoker class weight (negatives over positives) per sex."""
    return classify.class_weights(table(spark, root, "health_checks"), "smoker", by=["is_male"]).select(
        "is_male", "positives", "negatives", "weight"
    )


def roc_auc(spark: SparkSession, root: str, score: str = "hemoglobin", label: str = "smoker",
            group: str = "age") -> DataFrame:
    """Exact AUC of a score per group, plus one overall row with a null group."""
    checks = table(spark, root, "health_checks")
    per_group = classify.roc_auc(checks, score, label, by=[group])
    overall = classify.roc_auc(checks, score, label).select(F.lit(None).cast(checks.schema[group].dataType).alias(group), "n", "auc")
    return per_group.select(group, "n", "auc").unionByName(overall)


def sight(col: str):
    return F.when(F.col(col) != BLIND, F.col(col))


def derive_measures(spark: SparkSession, root: str) -> DataFrame:
    """Body mass index, blood-pressure ratio, binned age and paired-eye extremes."""
    c = table(spark, root, "health_checks")
    age_bin = (F.floor(F.col("age") / 5) * 5).cast("int")
    return c.select(
        "check_id",
        (F.col("weight_kg") / F.pow(F.col("height_cm") / 100.0, 2)).alias("bmi"),
        F.when(F.col("diastolic") != 0, F.col("systolic") / F.col("diastolic")).alias("bp_ratio"),
        age_bin.alias("age_bin"),
        F.sin(age_bin).alias("age_sin"),
        F.least(sight("sight_left"), sight("sight_right")).alias("sight_min"),
        F.greatest(sight("sight_left"), sight("sight_right")).alias("sight_max"),
    )


def is_training(col: str = "check_id", k: int = 5):
    return F.pmod(F.col(col), F.lit(k)) != 0


def impute_median(spark: SparkSession, root: str, cols=("systolic", "diastolic")) -> DataFrame:
    """Fill missing blood pressure with the exact median of the training rows (fitted once)."""
    c = table(spark, root, "health_checks")
    train = c.filter(is_training())
    medians = [exact_quantiles(train, [], x, [0.5]).first()[0] for x in cols]
    joined = c.withColumns({f"_m_{x}": F.lit(m).cast("double") for x, m in zip(cols, medians)})
    missing = F.lit(False)
    for x in cols:
        missing = missing | F.col(x).isNull()
    return joined.select(
        "check_id",
        *[F.coalesce(F.col(x), F.col(f"_m_{x}")).alias(x) for x in cols],
        missing.cast("int").alias("was_missing"),
    )


def assign_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Deterministic 80/20 split and contiguous folds per smoker class, by check id order."""
    c = table(spark, root, "health_checks").select("check_id", "smoker")
    numbered = global_row_number(c, ["smoker"], ["check_id"], out="pos")
    fold = (F.ceil(F.lit(k) * F.col("pos") / F.col("pos_count")) - 1).cast("int")
    return numbered.select("check_id", (F.pmod("check_id", F.lit(k)) == 0).alias("is_test"), fold.alias("fold"))


WEAK_SEGMENTS = (
    (("age", ">=", 65.0), ("weight_kg", "<=", 55.0)),
    (("sight_left", ">", 9.0),),
)


def rule_expr(rule):
    col, op, value = rule
    c = F.col(col)
    return {"<=": c <= value, "<": c < value, ">": c > value, ">=": c >= value, "==": c == value}[op]


def segment_match(segments) -> F.Column:
    """True when a row meets every condition of any segment; a null never matches."""
    any_match = F.lit(False)
    for seg in segments:
        all_true = F.lit(True)
        for rule in seg:
            all_true = all_true & F.coalesce(rule_expr(rule), F.lit(False))
        any_match = any_match | all_true
    return any_match


def drop_noisy_segments(spark: SparkSession, root: str, segments=WEAK_SEGMENTS) -> DataFrame:
    """Screening rows outside every weak segment."""
    c = table(spark, root, "health_checks")
    return c.filter(~segment_match(segments)).select("check_id", "smoker")


SPLIT_COLUMNS = ("age", "height_cm", "weight_kg", "waist_cm", "systolic", "hemoglobin")


def split_candidates(spark: SparkSession, root: str, cols=SPLIT_COLUMNS, score: str = "gtp",
                     label: str = "smoker") -> DataFrame:
    """Row count and AUC of a score on each side of every quantile split of every column."""
    return splits.split_candidates(table(spark, root, "health_checks"), cols, score, label)
