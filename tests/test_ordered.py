from collections import Counter

from pyspark.sql import functions as F

from shelfwise.operators.ordered import range_running_sum


def test_running_sum_goes_on_from_batch_to_batch(spark):
    rows = [(None if g == 3 else f"g{g}", i, 1 + i % 5) for g in range(5) for i in range(40 * g + 1)]
    expected, total = {}, {}
    for g, i, v in rows:
        total[g] = expected[g, i] = total.get(g, 0) + v
    df = spark.createDataFrame(rows, "g string, i long, v long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for parts in (None, 1, 3):
            out = range_running_sum(df, ["g"], "i", "v", partitions=parts, total="t").collect()
            assert {(r.g, r.i): r._cum for r in out} == expected and all(r.t == total[r.g] for r in out) and len(out) == len(rows)
            more = df.withColumn("one", F.lit(1).cast("long"))
            out = range_running_sum(more, ["g"], "i", ["one", "v"], out=["place", "sum"], partitions=parts, total="rows").collect()
            assert {(r.g, r.i): r.sum for r in out} == expected and all(r.place == r.i + 1 for r in out)
            assert {r.g: r.rows for r in out} == Counter(g for g, _, _ in rows)
        whole = range_running_sum(df.where("g = 'g4'").drop("g"), [], "i", "v").collect()
        assert {("g4", r.i): r._cum for r in whole} == {k: v for k, v in expected.items() if k[0] == "g4"}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
