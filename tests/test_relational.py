import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import numeric
from shelfwise.operators import relational as rel


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1.234567, "a")], "`Sales Area (m2)` double, `Name` string")
    out = rel.normalize_columns(df, round_to=4)
    assert out.columns == ["sales_area_m2", "name"] and out.first()[0] == 1.2346


def test_filters_labels_and_fills(spark):
    df = spark.createDataFrame([(1, 5.0, None), (2, None, 3.0), (3, 7.0, 1.0), (4, 7.0, None)], "id int, a double, b double")
    assert [r.id for r in rel.apply_filters(df, [("a", ">=", 5.0), ("id", "in", [1, 3, 4])]).collect()] == [1, 3, 4]
    assert [r.id for r in rel.apply_filters(df, [("a", "between", (6, 8))]).collect()] == [3, 4]
    lab = rel.case_label(df, "k", [(F.col("a") > 6, "big"), (F.col("a") > 1, "small")], "none").orderBy("id")
    assert [r.k for r in lab.collect()] == ["small", "none", "big", "big"]
    filled = rel.fill_missing(df, flags=["a"], siblings={"b": "a"}, constants={"a": 0.0}).orderBy("id").collect()
    assert [r.has_a for r in filled] == [1, 0, 1, 1] and filled[0].b == 5.0 and filled[1].a == 0.0


def test_drop_null_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, 3)], "a int, b int, c int")
    assert rel.drop_null_columns(df, "all").columns == ["a", "c"]
    assert rel.drop_null_columns(df, "any").columns == ["a"]


def test_filter_by_stat(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 9.0), (4, 9.0)], "id int, v double")
    assert sorted(r.id for r in rel.filter_by_stat(df, "v", "mean").collect()) == [3, 4]
    assert sorted(r.id for r in rel.filter_by_stat(df, "v", "max").collect()) == [3, 4]
    assert sorted(r.id for r in rel.filter_by_stat(df, "v", "max_share", 0.9).collect()) == [3, 4]
    assert [r.id for r in rel.filter_by_stat(df, "v", "min").collect()] == [1]


def test_top_k_and_stride(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")
    assert [r.id for r in rel.top_k(df, [F.col("g").desc(), F.col("id")], 3, 1).collect()] == [5, 8, 1]
    picked = rel.stride_sample(df, ["g"], ["id"], 2).orderBy("id").collect()
    assert [r.id for r in picked] == [0, 1, 2, 6, 7, 8]


def test_set_ops_and_joins(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k int")
    b = spark.createDataFrame([(2,), (4,)], "k int")
    assert sorted(r.k for r in rel.intersect_keys(a, b, ["k"]).collect()) == [2]
    assert sorted(r.k for r in rel.except_keys(a, b, ["k"]).collect()) == [1, 3]
    assert rel.union_tables([a, b], distinct=True).count() == 4
    left = spark.createDataFrame([(1, 10), (2, 20)], "k int, t int")
    right = spark.createDataFrame([(1, 5, "x"), (1, 15, "y"), (1, 7, "x")], "k int, t2 int, name string")
    counted = rel.join_theta_count(left, right, ["k"], F.col("t2") < F.col("t"), "name")
    assert {r.k: r.matches for r in counted.collect()} == {1: 1, 2: 0}
    d = rel.join_left_default(left, right.select("k", "name").distinct(), ["k"], {"name": "none"})
    assert sorted((r.k, r.name) for r in d.collect()) == [(1, "x"), (1, "y"), (2, "none")]


def test_windows(spark):
    df = spark.createDataFrame([(1, 1, 2.0), (1, 2, -3.0), (1, 3, 0.5), (2, 1, 0.0)], "g int, t int, v double")
    out = {(r.g, r.t): r for r in rel.running_totals(df, ["g"], ["t"], "v").collect()}
    assert out[(1, 2)].v_cum == -1.0 and out[(1, 3)].v_cum_product == pytest.approx(-3.0)
    assert out[(2, 1)].v_cum_product == 0.0 and out[(2, 1)].v_cum_share is None
    lr = {(r.g, r.t): r.v_lag_ratio for r in rel.lag_ratio(df, ["g"], ["t"], "v").collect()}
    assert lr[(1, 1)] == 0.0 and lr[(1, 2)] == pytest.approx(-2 / 3) and lr[(2, 1)] is None
    gt = rel.group_transform(df, ["g"], "v", ["sum", "max", "median"]).filter("g = 1").first()
    assert gt.v_sum == -0.5 and gt.v_max == 2.0 and gt.v_median == 0.5
    vc = rel.value_counts(df, ["g"], normalize=True).orderBy("g").collect()
    assert [r.share for r in vc] == [0.75, 0.25]


def test_half_down_rounding_and_guid(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (1.51,), (-1.5,)], "x double")
    assert [r.r for r in df.select(numeric.round_half_down(F.col("x")).alias("r")).collect()] == [1, 2, 2, -2]
    ids = spark.createDataFrame([(bytes.fromhex("00112233445566778899AABBCCDDEEFF"),)], "b binary")
    assert ids.select(numeric.binary_id_to_guid(F.col("b"))).first()[0] == "ccddeeff-aabb-8899-0011-223344556677"


def test_parse_time(spark):
    df = spark.createDataFrame([("2024-03-01 10:00",), ("bad",)], "s string")
    got = [r.t for r in df.select(numeric.parse_time(F.col("s"), "yyyy-MM-dd HH:mm").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 10, 0) and got[1] is None


def test_group_transform_null_groups_share_and_whole_table(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("a", None)], "g string, v double")
    rows = rel.group_transform(df, ["g"], "v", ["share", "median", "min"]).collect()
    got = sorted(((r.g or ""), r.v, r.v_share, r.v_median, r.v_min) for r in rows if r.v is not None)
    assert got == [("", 1.0, 0.25, 2.0, 1.0), ("", 3.0, 0.75, 2.0, 1.0), ("a", 2.0, 1.0, 2.0, 2.0)]
    assert rel.group_transform(df, [], "v", ["sum", "median"]).select("v_sum", "v_median").distinct().collect() == [
        (6.0, 2.0)
    ]
