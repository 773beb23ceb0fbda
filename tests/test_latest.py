from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.latest import latest_row, latest_with_ties


def test_latest_with_ties_matches_rank_one(spark):
    rows = [(1, 5, 1, "a"), (1, 5, 1, "b"), (1, 4, 9, "c"), (2, None, None, "d"), (2, None, None, "e"),
            (None, 3, 0, "f"), (None, 2, 7, "g"), (3, 1, None, "h"), (3, 1, 2, "i")]
    df = spark.createDataFrame(rows, "k int, a int, b int, v string")
    got = sorted(r.v for r in latest_with_ties(df, ["k"], ["a", "b"]).collect())
    w = Window.partitionBy("k").orderBy(F.col("a").desc_nulls_last(), F.col("b").desc_nulls_last())
    want = sorted(r.v for r in df.withColumn("r", F.rank().over(w)).filter("r = 1").collect())
    assert got == want == ["a", "b", "d", "e", "f", "i"]


def test_latest_row_breaks_ties_by_payload(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "z")], "k int, t int, v string")
    assert [tuple(r) for r in latest_row(df, ["k"], ["t"], ["v"]).collect()] == [(1, 5, "b")]
