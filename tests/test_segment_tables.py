import pytest

from shelfwise.operators.segments import rank_segmentations, simplify_rules


def test_simplify_rules_keeps_binding_bounds(spark):
    rules = spark.createDataFrame(
        [(1, "age", ">", 40.0), (1, "age", ">", 55.0), (1, "age", "<=", 80.0), (1, "age", "<=", 70.0),
         (1, "bmi", "==", 3.0), (1, "bmi", "==", 3.0), (2, "age", ">", 10.0), (2, "age", "<=", None)],
        "segment int, column string, op string, threshold double",
    )
    got = sorted(tuple(r) for r in simplify_rules(rules).collect())
    assert got == [(1, "age", "<=", 70.0), (1, "age", ">", 55.0), (1, "bmi", "==", 3.0),
                   (2, "age", "<=", None), (2, "age", ">", 10.0)]


def test_rank_segmentations(spark):
    leaves = spark.createDataFrame(
        [("a", 1, "strong", 100, 0.9), ("a", 2, "rest", 300, 0.7), ("b", 1, "noise", 200, 0.5),
         ("b", 2, "rest", 200, 0.85), ("c", 1, "rest", 10, None)],
        "chain string, leaf_id int, kind string, n bigint, auc double",
    )
    got = {r.chain: r for r in rank_segmentations(leaves).collect()}
    assert got["a"].weighted_auc == pytest.approx(0.75) and got["a"].good_share == pytest.approx(0.25)
    assert got["b"].weighted_auc == pytest.approx(0.675) and got["b"].noise_leaves == 1 and got["b"].noise_rows == 200
    assert got["c"].weighted_auc is None and got["c"].noise_rows == 0
    assert [got[c].rank for c in "abc"] == [1, 2, 3]
