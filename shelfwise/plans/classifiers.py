"""Classifier jobs on the screening table: out-of-fold scores, tuning and per-segment models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import models
from shelfwise.operators.boosting import Fit, fit_boosted
from shelfwise.operators.classify import roc_auc
from shelfwise.plans.common import table
from shelfwise.plans.screening import is_training, segment_match
from shelfwise.session import source_key, work_dir

KEY, LABEL = "check_id", "smoker"


def screening_features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL)]


def out_of_fold_scores(spark: SparkSession, root: str, k: int = 5, report_path: str | None = None) -> DataFrame:
    """Probability of smoking for every row from the model of the fold that held it out.

    The train and test AUC of every fold are written to a small report table.
    """
    checks = table(spark, root, "health_checks").withColumn("fold", F.pmod(F.col(KEY), F.lit(k)).cast("int"))
    scores, report = models.out_of_fold(checks, screening_features(checks.drop("fold")), LABEL, "fold", KEY)
    spark.createDataFrame(report, "fold int, train_auc double, test_auc double").write.mode("overwrite").parquet(
        report_path or work_dir(spark, "reports", source_key(root), "out_of_fold_auc")
    )
    return scores.select(KEY, "fold", "p")


def tune_classifier(spark: SparkSession, root: str, n_settings: int = 20, folds: int = 3,
                    report_path: str | None = None) -> DataFrame:
    """Tune boosted trees by 3-fold cross-validated AUC on the training rows and score every row.

    Rows with ``check_id mod 5 = 0`` are held out of tuning and of the final fit.
    """
    checks = table(spark, root, "health_checks")
    features = screening_features(checks)
    folded = checks.withColumn("_cv_fold", F.pmod(F.col(KEY), F.lit(folds)).cast("int"))
    scores, areas = models.tune(folded, features, LABEL, "_cv_fold", models.random_settings(n_settings),
                                is_training(), KEY)
    report = [(str(s), float(m)) for s, m in areas]
    spark.createDataFrame(report, "setting string, cv_auc double").write.mode("overwrite").parquet(
        report_path or work_dir(spark, "reports", source_key(root), "tuning")
    )
    return scores


LEAVES = (
    ("senior", (("age", ">=", 65),)),
    ("male_under_65", (("age", "<", 65), ("is_male", "==", 1))),
)


def leaf_column(leaves=LEAVES, rest: str = "rest") -> F.Column:
    """Name of the first leaf whose rules all hold (nulls never match), else ``rest``."""
    expr = None
    for name, rules in leaves:
        cond = segment_match([rules])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(rest))


def segment_models(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC of one global model against one model per segment leaf (pooled scores)."""
    checks = table(spark, root, "health_checks").withColumn("_leaf", leaf_column())
    features = screening_features(checks.drop("_leaf"))
    leaf_names = [name for name, _ in LEAVES] + ["rest"]
    training = {"global": is_training()} | {n: is_training() & (F.col("_leaf") == n) for n in leaf_names}
    scored = fit_boosted(checks, features, LABEL, training, {n: Fit(n) for n in training},
                         keep=[KEY, LABEL, "_leaf"]).scores().filter(~is_training())
    global_scores = scored.select(LABEL, F.col("global").alias("p"))
    pooled = scored.select(LABEL, F.coalesce(*[F.when(F.col("_leaf") == n, F.col(n)) for n in leaf_names]).alias("p"))
    g = roc_auc(global_scores, "p", LABEL).select(F.lit("global").alias("approach"), F.col("n").alias("n_test"),
                                                  F.col("auc").alias("test_auc"))
    s = roc_auc(pooled, "p", LABEL).select(F.lit("per_leaf").alias("approach"), F.col("n").alias("n_test"),
                                           F.col("auc").alias("test_auc"))
    return g.unionByName(s)


SEARCH_COLUMNS = ("age", "height_cm", "weight_kg", "waist_cm", "systolic", "hemoglobin", "gtp")
LEAF_SCHEMA = ("leaf_id int, kind string, column string, op string, threshold double, n bigint, auc double, "
               "parent_auc double")


def segment_search(spark: SparkSession, root: str, min_rows: int = 2000) -> DataFrame:
    """Peel screening segments where the model works much better than on the rest, or is noise.

    Rows are scored once with out-of-fold probabilities, checkpointed, and searched
    until no split is left that counts. A side needs ``min_rows`` rows.
    """
    from shelfwise.operators.segments import segment_search as search
    from shelfwise.session import checkpoint_dir

    checkpoint_dir(spark)
    checks = table(spark, root, "health_checks").withColumn("fold", F.pmod(F.col(KEY), F.lit(5)).cast("int"))
    scores, _ = models.out_of_fold(checks, screening_features(checks.drop("fold")), LABEL, "fold", KEY)
    scored = scores.select(KEY, "p").join(checks, KEY).checkpoint()
    leaves = search(scored, SEARCH_COLUMNS, "p", LABEL, min_rows)
    rows = [(x["leaf_id"], x["kind"], x["column"], x["op"], x["threshold"], x["n"], x["auc"], x["parent_auc"])
            for x in leaves]
    return spark.createDataFrame(rows, LEAF_SCHEMA)


def compare_training_sets(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC of a model trained on all training rows and of one trained without
    the weak segments, each scored on the full and on the cleaned test rows.

    Shows whether removing rows where the score is noise helps the model, and whether
    an apparent gain only comes from testing on easier rows.
    """
    from shelfwise.plans.screening import WEAK_SEGMENTS

    checks = table(spark, root, "health_checks")
    features = screening_features(checks)
    data = checks.withColumn("_clean", ~segment_match(WEAK_SEGMENTS))
    training = {"full": is_training(), "cleaned": is_training() & F.col("_clean")}
    test = fit_boosted(data, features, LABEL, training, {n: Fit(n) for n in training},
                       keep=[KEY, LABEL, "_clean"]).scores().filter(~is_training())
    parts = []
    for train_set in training:
        scored = test.select(LABEL, "_clean", F.col(train_set).alias("p"))
        for test_set, sub in (("full", scored), ("cleaned", scored.filter("_clean"))):
            parts.append(roc_auc(sub, "p", LABEL).select(
                F.lit(train_set).alias("train_set"), F.lit(test_set).alias("test_set"),
                F.col("n").alias("n_test"), F.col("auc").alias("test_auc"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Features recorded in few steps, which may act as categories.
STEPPED_FEATURES = ("is_male", "age", "height_cm", "weight_kg")
ABLATION_SCHEMA = "encoding string, levels bigint, n_test bigint, test_auc double, auc_change double"


def encoding_ablation(spark: SparkSession, root: str, encoded: tuple[str, ...] = STEPPED_FEATURES) -> DataFrame:
    """Held-out AUC with each of the ``encoded`` screening features one-hot encoded in turn.

    The first row (encoding ``none``) is the model with every feature numeric; each
    other row refits it with one feature's distinct values encoded as indicators, and ``auc_change`` is the difference to the first row.
    Distinct counts come from one aggregate pass; all models are fitted together.
    """
    checks = table(spark, root, "health_checks")
    features = screening_features(checks)
    levels = checks.agg(*[F.count_distinct(f).alias(f) for f in encoded]).first().asDict()
    fits = {"none": Fit("train")} | {f: Fit("train", one_hot=f) for f in encoded if levels[f] > 1}
    test = fit_boosted(checks, features, LABEL, {"train": is_training()}, fits,
                       keep=[KEY, LABEL]).scores().filter(~is_training())
    areas = {f: roc_auc(test, f, LABEL).first() for f in fits}
    base = areas["none"]["auc"]
    rows = []
    for f, r in areas.items():
        change = None if r["auc"] is None or base is None else r["auc"] - base
        rows.append((f, levels.get(f), int(r["n"]), r["auc"], change))
    return spark.createDataFrame(rows, ABLATION_SCHEMA)
