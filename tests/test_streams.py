import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import streams, streams_sql, targets
from shelfwise.streaming import register_stream
from tests.compare import assert_same_rows

CASES = [
    (streams.stream_register_state, streams_sql.STREAM_REGISTER_STATE_SQL),
    (streams.stream_hub_movements, streams_sql.STREAM_HUB_MOVEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root, job_path=tempfile.mkdtemp(prefix="run-")), duck, sql)


def test_register_stream_restarts_from_checkpoint_in_any_order(spark, root):
    work = tempfile.mkdtemp(prefix="run-")
    history = spark.read.parquet(f"{root}/target_register.parquet")
    # newest rows first, split into three files that arrive in three runs
    parts = history.withColumn("_b", F.pmod(F.hash("store_id", "product_id", "recorded_at"), F.lit(3)))
    for i, b in enumerate([2, 0, 1]):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{work}/in/part{i}")
        source = spark.readStream.schema(history.schema).option("recursiveFileLookup", "true").parquet(f"{work}/in")
        register_stream.run_register_stream(spark, source, f"{work}/log", f"{work}/ckpt").awaitTermination()
    got = register_stream.current_state(spark, f"{work}/log")
    want = targets.current_targets(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_register_stream_reads_a_table_of_several_files(spark, root, tmp_path):
    table = spark.read.parquet(f"{root}/target_register.parquet").limit(3000)
    table.repartition(3).write.parquet(str(tmp_path / "data" / "target_register.parquet"))
    out = streams.stream_register_state(spark, str(tmp_path / "data"), str(tmp_path / "job"))
    expected = targets.current_targets(spark, str(tmp_path / "data")).select(out.columns)
    assert out.count() == expected.count() > 0 and out.exceptAll(expected).isEmpty()
