import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators import classify
from shelfwise.operators.splits import range_sums
from shelfwise.plans import screening, screening_sql
from tests.compare import assert_same_rows

CASES = [
    (screening.class_weights, screening_sql.CLASS_WEIGHTS_SQL),
    (screening.roc_auc, screening_sql.ROC_AUC_SQL),
    (screening.derive_measures, screening_sql.DERIVE_MEASURES_SQL),
    (screening.impute_median, screening_sql.IMPUTE_MEDIAN_SQL),
    (screening.assign_folds, screening_sql.ASSIGN_FOLDS_SQL),
    (screening.drop_noisy_segments, screening_sql.DROP_NOISY_SEGMENTS_SQL),
    (screening.split_candidates, screening_sql.SPLIT_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame(
        [(1.0, 0), (2.0, 1), (2.0, 0), (3.0, 1), (None, 1)], "s double, y int"
    )
    row = classify.roc_auc(df, "s", "y").collect()[0]
    # positives {2, 3}, negatives {1, 2}: pairs (2>1), (2=2 half), (3>1), (3>2) -> 3.5 / 4
    assert row.auc == pytest.approx(0.875)
    assert row.n == 5


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "s double, y int")
    assert classify.roc_auc(df, "s", "y").collect()[0].auc is None


@pytest.mark.parametrize("batch_rows", [1, 3, 60])
def test_split_sums_with_ties_across_batches(batch_rows):
    rng = np.random.default_rng(4)
    score, label, x = np.sort(rng.integers(0, 9, 60)).astype(float), rng.integers(0, 2, 60), rng.integers(0, 5, 60).astype(float)
    table = pa.table({"_score": score, "_label": pa.array(label, pa.int32()), "x": x})
    rows = [r for b in range_sums(iter(table.to_batches(batch_rows)), {"x": np.array([1.0, 3.0])}) for r in b.to_pylist()]
    assert len(rows) == 4
    for r in rows:
        side = x <= r["threshold"] if r["side"] == "le" else x > r["threshold"]
        p, q = score[side & (label == 1)], score[side & (label == 0)]
        won = (p[:, None] > q).sum() + (p[:, None] == q).sum() / 2
        assert (r["n"], r["pos"], r["neg"], r["won"]) == (side.sum(), len(p), len(q), won)
