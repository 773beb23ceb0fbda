from pyspark.sql import functions as F

from shelfwise.operators.classify import roc_auc
from shelfwise.plans import classifiers


def test_out_of_fold_scores_are_probabilities_with_lift(spark, root):
    scores = classifiers.out_of_fold_scores(spark, root).cache()
    checks = spark.read.parquet(f"{root}/health_checks.parquet")
    assert scores.count() == checks.count()
    assert scores.select("check_id").distinct().count() == checks.count()
    assert scores.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    assert scores.filter(F.col("fold") != F.pmod("check_id", F.lit(5))).count() == 0
    joined = scores.join(checks.select("check_id", "smoker"), "check_id")
    assert roc_auc(joined, "p", "smoker").first().auc >= 0.70


def test_segment_models_beat_chance(spark, root):
    rows = {r.approach: r for r in classifiers.segment_models(spark, root).collect()}
    n_test = spark.read.parquet(f"{root}/health_checks.parquet").filter(F.pmod("check_id", F.lit(5)) == 0).count()
    assert set(rows) == {"global", "per_leaf"}
    for r in rows.values():
        assert r.n_test == n_test and r.test_auc >= 0.65


def test_tuned_model_holds_up_on_held_out_rows(spark, root):
    scores = classifiers.tune_classifier(spark, root)
    checks = spark.read.parquet(f"{root}/health_checks.parquet")
    held = scores.join(checks.filter(F.pmod("check_id", F.lit(5)) == 0).select("check_id", "smoker"), "check_id")
    assert scores.count() == checks.count()
    assert scores.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    assert roc_auc(held, "p", "smoker").first().auc >= 0.70


def test_choose_leaf_prefers_strong_side_then_noise():
    from shelfwise.operators.segments import choose_leaf

    cands = [
        {"column": "a", "threshold": 1.0, "side": "le", "n": 3000, "auc": 0.80},
        {"column": "a", "threshold": 1.0, "side": "gt", "n": 5000, "auc": 0.60},
        {"column": "b", "threshold": 2.0, "side": "le", "n": 2500, "auc": 0.50},
        {"column": "b", "threshold": 2.0, "side": "gt", "n": 5500, "auc": 0.70},
    ]
    leaf = choose_leaf(cands, parent_auc=0.65, min_rows=2000)
    assert leaf["column"] == "a" and leaf["side"] == "le" and leaf["kind"] == "strong"
    assert choose_leaf([dict(c, auc=min(c["auc"], 0.66)) for c in cands[2:]], parent_auc=0.65, min_rows=2000) is None
    leaf = choose_leaf(cands[2:], parent_auc=0.65, min_rows=2000)
    assert leaf["column"] == "b" and leaf["side"] == "le" and leaf["kind"] == "noise"
    assert choose_leaf(cands[2:], parent_auc=0.65, min_rows=3000) is None


def test_segment_search_finds_planted_noise(spark):
    import random

    rng = random.Random(3)
    rows = []
    for i in range(6000):
        x = rng.random()
        y = 1 if rng.random() < 0.5 else 0
        # made-up scores: informative where x > 0.3, random noise where x <= 0.3
        p = (0.5 + 0.4 * (y - 0.5) * 2 + rng.gauss(0, 0.2)) if x > 0.3 else rng.random()
        rows.append((i, x, y, p))
    df = spark.createDataFrame(rows, "id long, x double, y int, p double")
    from shelfwise.operators.segments import segment_search as search

    leaves = search(df, ["x"], "p", "y", min_rows=500)
    first = leaves[0]
    # the informative region is peeled off as a strong leaf and the planted noise stays behind
    assert first["column"] == "x" and first["kind"] == "strong" and first["op"] == ">"
    assert first["threshold"] <= 0.31 and first["auc"] > 0.8
    assert leaves[-1]["kind"] == "rest" and leaves[-1]["auc"] < 0.6


def test_compare_training_sets_covers_all_four_pairs(spark, root):
    rows = {(r.train_set, r.test_set): r for r in classifiers.compare_training_sets(spark, root).collect()}
    assert set(rows) == {("full", "full"), ("full", "cleaned"), ("cleaned", "full"), ("cleaned", "cleaned")}
    assert rows[("full", "full")].n_test == rows[("cleaned", "full")].n_test
    assert rows[("full", "cleaned")].n_test < rows[("full", "full")].n_test
    assert all(0.6 <= r.test_auc <= 1.0 for r in rows.values())


def test_encoding_ablation_refits_low_cardinality_features(spark, root):
    rows = {r.encoding: r for r in classifiers.encoding_ablation(spark, root).collect()}
    checks = spark.read.parquet(f"{root}/health_checks.parquet")
    assert rows["none"].auc_change == 0.0 and rows["none"].test_auc >= 0.65
    assert "is_male" in rows and rows["is_male"].levels == 2
    for name, r in rows.items():
        if name != "none":
            assert r.levels <= 64 and checks.select(name).distinct().dropna().count() == r.levels
            assert r.n_test == rows["none"].n_test and abs(r.auc_change) < 0.2
