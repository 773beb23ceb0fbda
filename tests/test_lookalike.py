import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators.lookalike import estimate_group, trimmed_fit
from shelfwise.plans import lookalike_jobs


def planted_cohort(n=40, seed=1):
    rng = np.random.default_rng(seed)
    f1 = rng.uniform(100, 1000, n)
    f2 = rng.uniform(0, 1, n)
    y = 3.0 * f1 + rng.normal(0, 5, n)
    df = pd.DataFrame({"target_id": 999, "store_id": np.arange(1, n + 1), "hub_id": 1, "status": "old",
                       "y": y, "f1": f1, "f2": f2})
    df.loc[0, "status"] = "new"
    df.loc[0, "store_id"] = 999
    df.loc[5, "y"] = 1e6  # one wild store that the fences must drop
    return df


def test_planted_relation_is_recovered():
    df = planted_cohort()
    out = estimate_group(df, ["f1", "f2"]).iloc[0]
    assert out.reason is None and "f1" in out.features
    truth = 3.0 * df.loc[0, "f1"]
    assert abs(out.prediction - truth) / truth < 0.05
    assert out.r2_train > 0.95 and len(out.peers) == 3 and 999 not in out.peers


def test_small_cohort_is_reported_not_fitted():
    out = estimate_group(planted_cohort(n=10), ["f1", "f2"]).iloc[0]
    assert out.reason == "too_few_rows" and out.prediction is None


def test_trimmed_fit_keeps_three_quarters():
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 1, (40, 1))
    y = 2 * x[:, 0] + rng.normal(0, 0.01, 40)
    beta, r2, _, kept = trimmed_fit(x, y, np.arange(40))
    assert kept.sum() == 30 and abs(beta[1] - 2) < 0.05 and r2 > 0.99


def test_job_returns_one_row_per_new_store(spark, root):
    out = lookalike_jobs.lookalike_estimate(spark, root)
    cohorts = spark.read.parquet(f"{root}/shops.parquet")
    n_targets = lookalike_jobs.stores.store_cohorts(spark, root).select("target_id").distinct().count()
    assert out.count() == n_targets and out.select("target_id").distinct().count() == n_targets
    assert out.filter(F.col("reason").isNull() & F.col("prediction").isNull()).count() == 0
    assert cohorts.count() > 0


def test_weak_fits_take_the_latest_result(spark):
    from shelfwise.operators.lookalike import weak_fits

    results = spark.createDataFrame(
        [(1, 1, 0.5, 0.7), (1, 2, 0.8, 0.9), (2, 1, 0.9, 0.9), (2, 2, 0.3, 0.65), (3, 1, -0.1, 0.4),
         (4, 1, None, None), (5, 1, 0.6, 0.6)],
        "target_id int, run int, r2_train double, r2_test double",
    )
    assert sorted(r.target_id for r in weak_fits(results, order=["run"]).collect()) == [2]
    assert sorted(r.target_id for r in weak_fits(results).collect()) == [1, 2]


def _step(cols, train, test):
    return (cols, (None, train, test, None))


def test_choose_prefix_prefers_small_train_test_gap():
    from shelfwise.operators.lookalike import choose_prefix

    history = [_step([0], 0.9, 0.5), _step([0, 1], 0.8, 0.78), _step([0, 1, 2], 0.95, 0.8)]
    assert choose_prefix(history)[0] == [0, 1]
    retried = [_step([0], 1.0, 0.8), _step([0, 1], 0.75, 0.7)]
    assert choose_prefix(retried)[0] == [0, 1]
    loose = [_step([0], 1.0, 0.75)]
    assert choose_prefix(loose)[0] == [0]
    assert choose_prefix([]) is None


def test_ladder_reaches_three_way_products():
    rng = np.random.default_rng(3)
    n = 60
    f = rng.uniform(-1, 1, (n, 3))
    # made-up cohort whose target depends only on the product of three features
    df = pd.DataFrame({"target_id": 7, "store_id": np.arange(1, n + 1), "hub_id": 1, "status": "old",
                       "y": 100 * f[:, 0] * f[:, 1] * f[:, 2] + rng.normal(0, 0.05, n),
                       "a": f[:, 0], "b": f[:, 1], "c": f[:, 2]})
    df.loc[0, "status"] = "new"
    out = estimate_group(df, ["a", "b", "c"], triples=["a", "b", "c"]).iloc[0]
    assert out.attempt == 4 and "a_x_b_x_c" in out.features and out.r2_test > 0.9
    plain = estimate_group(df, ["a", "b", "c"]).iloc[0]
    assert plain.reason == "no_valid_fit" or plain.r2_test < 0.6
