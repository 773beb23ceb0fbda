import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions import collections as coll
from shelfwise.operators import regression, shaping


def test_clean_strings(spark):
    df = spark.createDataFrame([("Big Shop", "x"), (None, "y"), ("small", None)], "name string, tag string")
    out = coll.clean_strings(df, {
        "low": ("lower", "name"), "rep": ("replace", "name", " ", "_"), "len": ("length", "name"),
        "pre": ("startswith", "name", "Big"), "cut": ("slice", "name", 1, 3), "has": ("contains", "name", "ho"),
        "both": ("concat", "name", "-", "tag"),
    }).collect()
    assert [r.low for r in out] == ["big shop", None, "small"]
    assert out[0].rep == "Big_Shop" and out[0].len == 8 and out[0].pre is True and out[0].cut == "Big"
    assert [r.has for r in out] == [True, False, False]
    assert [r.both for r in out] == ["Big Shop-x", "y", "small"]


def test_array_ops_keep_first_occurrences(spark):
    df = spark.createDataFrame([([3, 1, 3, 2],), ([],), (None,)], "v array<int>")
    out = coll.array_ops(df, "v", keep=lambda x: x > 1, apply=lambda x: x * 10).collect()
    assert out[0].v_distinct == [3, 1, 2] and out[0].v_sorted == [1, 2, 3, 3]
    assert out[0].v_sum == 9.0 and out[0].v_min == 1 and out[0].v_max == 3
    assert out[0].v_kept == [3, 3, 2] and out[0].v_mapped == [30, 10, 30, 20]
    assert out[1].v_sum == 0.0 and out[1].v_min is None
    assert out[2].v_sum is None


def test_map_helpers(spark):
    df = spark.createDataFrame(
        [({"a": 4.0, "b": 2.0}, {"a": [1.0, 2.0], "b": [3.0]}, 4.0), ({}, {}, 0.0)],
        "prices map<string,double>, parts map<string,array<double>>, nominal double",
    )
    out = df.select(
        coll.map_least_ratio("prices", "nominal").alias("r"), coll.map_nested_sum("parts").alias("s"),
        coll.map_lookup("prices", "b").alias("b"), coll.map_lookup("prices", "zz").alias("z"),
    ).collect()
    assert out[0].r == 0.5 and out[0].s == 6.0 and out[0].b == 2.0 and out[0].z is None
    assert out[1].r is None and out[1].s == 0.0


def test_first_with_field(spark):
    df = spark.createDataFrame([([("rub", 10.0), ("usd", 1.0)],)], "cur array<struct<code:string,value:double>>")
    assert df.select(coll.first_with_field("cur", "code", "usd", "value").alias("v")).first().v == 1.0


def test_json_engagement_over_first_posts(spark):
    # Made-up API responses for the test.
    post = '{"likes":{"count":%d},"comments":{"count":1},"reposts":{"count":0}}'
    items = ",".join(post % i for i in range(12))
    docs = [('{"response":{"count":40,"items":[%s]}}' % items,), ('{"response":{"count":0,"items":[]}}',), ("not json",)]
    df = spark.createDataFrame(docs, "doc string")
    out = [r.engagement for r in coll.json_engagement(df, "doc").collect()]
    assert out[0] == pytest.approx((sum(range(10)) + 10) / 40) and out[1] is None and out[2] is None


def test_code_share(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), ("zz",), (None,)], "c string")
    assert coll.code_share(df, "c", "a", ["a", "b"]).first().share == pytest.approx(2 / 3)


def test_multi_hot_round_trip(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, []), (3, None), (4, ["y", "y"])], "id int, items array<string>")
    wide = shaping.multi_hot(df, "items")
    rows = {r.id: r for r in wide.collect()}
    assert (rows[1].has_x, rows[1].has_y, rows[1].items_len) == (1, 1, 2)
    assert (rows[2].has_x, rows[3].has_y, rows[3].items_len) == (0, 0, 0)
    back = shaping.multi_hot_records(wide, ["id"], ["x", "y"])
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (1, "y"), (4, "y")]


def test_scale_features(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 4.0), ("b", 0.0), ("b", None)], "g string, x double")
    by_max = {(r.g, r.x) for r in shaping.scale_features(df, ["x"], ["g"]).collect()}
    assert by_max == {("a", 0.5), ("a", 1.0), ("b", None)}
    std = sorted(r.x for r in shaping.scale_features(df.filter("g = 'a'"), ["x"], method="standard").collect())
    assert std == [-1.0, 1.0]


def _made_up_frame(spark, rng, groups=3, rows=40):
    data = []
    for g in range(groups):
        for i in range(rows):
            x1, x2 = float(rng.normal()), float(rng.normal())
            data.append((g, i, x1, x2, 1.5 * x1 - 2.0 * x2 + g + float(rng.normal(scale=0.3))))
    data.append((0, 999, None, 1.0, 3.0))
    return data, spark.createDataFrame(data, "g int, i int, x1 double, x2 double, y double")


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    data, df = _made_up_frame(spark, rng)
    fits = {r.g: r for r in regression.linear_fit(df, ["x1", "x2"], "y", ["g"]).collect()}
    for g in range(3):
        rows = np.array([d[2:] for d in data if d[0] == g and d[2] is not None])
        X = np.column_stack([np.ones(len(rows)), rows[:, 0], rows[:, 1]])
        beta, *_ = np.linalg.lstsq(X, rows[:, 2], rcond=None)
        resid = rows[:, 2] - X @ beta
        r2 = 1 - resid @ resid / ((rows[:, 2] - rows[:, 2].mean()) ** 2).sum()
        assert fits[g].n == len(rows)
        assert fits[g].intercept == pytest.approx(beta[0]) and fits[g].coef == pytest.approx(list(beta[1:]))
        assert fits[g].r2 == pytest.approx(r2)
    pred = regression.linear_predict(df, regression.linear_fit(df, ["x1", "x2"], "y", ["g"]), ["x1", "x2"], ["g"])
    got = {r.i: r.prediction for r in pred.filter("g = 1").collect()}
    f = fits[1]
    assert got[0] == pytest.approx(f.intercept + f.coef[0] * data[40][2] + f.coef[1] * data[40][3])
    assert pred.filter("i = 999").first().prediction is None


def test_linear_fit_constant_target_has_no_r2(spark):
    df = spark.createDataFrame([(float(i), 2.0) for i in range(5)], "x double, y double")
    fit = regression.linear_fit(df, ["x"], "y").first()
    assert fit.r2 is None and fit.intercept == pytest.approx(2.0) and fit.coef[0] == pytest.approx(0.0, abs=1e-9)


def test_feature_screen_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    data, df = _made_up_frame(spark, rng, groups=1, rows=60)
    k = 4
    screen = {r.feature: r for r in regression.feature_screen(df, ["x1", "x2"], "y", F.col("i") % k).collect()}
    for j, name in ((2, "x1"), (3, "x2")):
        rows = [(d[1] % k, d[j], d[4]) for d in data if d[j] is not None]
        train, test = [], []
        for f in range(k):
            tr = np.array([(x, y) for q, x, y in rows if q != f])
            te = np.array([(x, y) for q, x, y in rows if q == f])
            b, a = np.polyfit(tr[:, 0], tr[:, 1], 1)

            def score(m):
                resid = m[:, 1] - (a + b * m[:, 0])
                return 1 - resid @ resid / ((m[:, 1] - m[:, 1].mean()) ** 2).sum()

            train.append(score(tr))
            test.append(score(te))
        assert screen[name].folds == k
        assert screen[name].train_r2 == pytest.approx(np.mean(train))
        assert screen[name].test_r2 == pytest.approx(np.mean(test))
