import random

import pytest
from pyspark.sql import functions as F
from shelfwise.operators.boosting import Fit, fit_boosted
from shelfwise.operators.classify import roc_auc


@pytest.fixture(scope="module")
def rows(spark):
    # made-up measures: the label follows x and one level of c; some x are missing
    rng = random.Random(5)
    out = []
    for i in range(4000):
        x, c = rng.random(), float(rng.randrange(6))
        y = int(rng.random() < (0.9 if x > 0.6 or c == 3 else 0.1))
        out.append((i, None if i % 50 == 7 else x, c, y if i % 97 else None, i % 4))
    df = spark.createDataFrame(out, "id long, x double, c double, y int, fold int").cache()
    df.count()
    return df


def jobs_of(spark, name, action) -> int:
    spark.sparkContext.setJobGroup(name, name)
    try:
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_more_folds_take_no_more_passes(spark, rows):
    def run(k):
        folded = rows.withColumn("part", (F.col("id") % k).cast("int"))
        return jobs_of(spark, f"folds-{k}", lambda: fit_boosted(
            folded, ["x", "c"], "y", {str(f): F.col("part") != f for f in range(k)},
            {str(f): Fit(str(f)) for f in range(k)}, keep=["id"], max_iter=2).release())

    assert run(8) == run(2)


def test_encodings_are_fitted_together_and_isolate_a_level(rows):
    fits = {"plain": Fit("t", {"maxDepth": 1}), "coded": Fit("t", {"maxDepth": 1}, one_hot="c")}
    scored = fit_boosted(rows, ["c"], "y", {"t": F.col("fold") != 0}, fits, keep=["id", "c"], max_iter=1).scores()
    by_level = {r.c: r for r in scored.groupBy("c").agg(F.avg("coded").alias("p"), F.stddev("coded").alias("sd")).collect()}
    assert all(r.sd < 1e-9 for r in by_level.values())
    assert len({round(r.p, 9) for c, r in by_level.items() if c != 3}) == 1 and by_level[3.0].p > by_level[2.0].p
    assert scored.select("plain").distinct().count() == 2


def test_first_tree_is_the_exact_split(spark):
    table = spark.createDataFrame([(i, float(i), int(i >= 12)) for i in range(16)], "id long, x double, y int")
    scored = fit_boosted(table, ["x"], "y", {"all": F.lit(True)}, {"p": Fit("all", {"maxDepth": 1})}, keep=["id"],
                         max_iter=1).scores()
    got = {r.id: r.p for r in scored.collect()}
    assert all(got[i] == pytest.approx(1 / (1 + 2.718281828459045 ** (-2 if i >= 12 else 2)), abs=1e-6) for i in range(16))


def test_blocks_are_not_packed_again_for_each_pass(rows):
    fitted = fit_boosted(rows, ["x"], "y", {"all": F.lit(True)}, {"p": Fit("all")}, keep=["id"], max_iter=1)
    assert fitted.state.getStorageLevel().deserialized
    fitted.release()
