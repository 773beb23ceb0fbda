import datetime as dt
import json

from pyspark.sql import Row

from shelfwise.session import keep_on_disk
from shelfwise.streaming import publish_stream as ps

TARGETS = "type_id string, store_id long, product_id long, quantity double"


def test_each_snapshot_becomes_messages_once(spark, tmp_path):
    registry = spark.createDataFrame([("a", 0)], "type_id string, over_capacity int")
    stores = spark.createDataFrame([(1, "-north"), (2, None)], "store_id long, topic_suffix string")
    to = ps.Publication(*(str(tmp_path / n) for n in ("state", "changes", "outbox")), registry, stores, "planner")
    manifests, checkpoint = str(tmp_path / "manifests"), str(tmp_path / "checkpoint")
    ps.seed_state(spark.createDataFrame([("a", 1, 10, 5.0), ("a", 1, 11, 3.0)], TARGETS), to.state)
    snapshots = [[("a", 1, 10, 7.0), ("b", 2, 12, 4.0), ("b", 1, 13, 2.0)], [("a", 1, 10, 7.0), ("b", 2, 12, 4.0), ("b", 1, 13, 6.0)]]
    for seq, rows in enumerate(snapshots, 1):
        path = str(tmp_path / f"snapshot-{seq}")
        spark.createDataFrame(rows, TARGETS).write.parquet(path)
        ps.announce_snapshot(spark, manifests, seq, f"batch-{seq}", dt.date(2024, seq, 1), path)
        ps.run_publish_stream(spark, manifests, to, checkpoint).awaitTermination()  # goes on where the last run stopped

    changes = {(r.seq, r.type_id, r.product_id): (r.new_quantity, r.status) for r in spark.read.parquet(to.changes).collect()}
    assert changes == {(1, "a", 10): (7.0, "changed"), (1, "a", 11): (0.0, "zeroed"), (1, "b", 12): (4.0, "new"),
                       (1, "b", 13): (2.0, "new"), (2, "b", 13): (6.0, "changed")}
    sent = {(r.batch_id, r.key): r for r in spark.read.parquet(to.outbox).collect()}
    assert set(sent) == {("batch-1", "a110"), ("batch-1", "a111"), ("batch-1", "b113"), ("batch-2", "b113")}
    assert {r.topic for r in sent.values()} == {"targets-north"}
    assert [(h.key, bytes(h.value)) for h in sent["batch-1", "a111"].headers] == [("_operation_", b"del")]
    value = json.loads(sent["batch-2", "b113"].value)
    assert (value["quantity"], value["date"], value["over_capacity"], value["author"]) == (6, "2024-02-01T00:00:00", True, "planner")


def published(spark, folder, state, *snapshots):
    """Publishes snapshots one after another; gives the recorded changes and the state after the last."""
    registry = spark.createDataFrame([("a", 0)], "type_id string, over_capacity int")
    stores = spark.createDataFrame([(1, "-north")], "store_id long, topic_suffix string")
    to = ps.Publication(*(f"{folder}/{n}" for n in ("state", "changes", "outbox")), registry, stores, "planner")
    ps.seed_state(spark.createDataFrame(state, TARGETS), to.state)
    for seq, rows in enumerate(snapshots, 1):
        spark.createDataFrame(rows, TARGETS).write.parquet(f"{folder}/snapshot-{seq}")
        manifest = Row(seq=seq, batch_id=f"batch-{seq}", day=dt.date(2024, seq, 1), path=f"{folder}/snapshot-{seq}")
        assert ps.publish_snapshot(spark, to, manifest)
    changes = [tuple(r) for r in ps.recorded_changes(spark, to).collect()]
    return sorted(changes, key=repr), sorted(map(tuple, spark.read.parquet(f"{to.state}/seq={seq}").collect()), key=repr)


def test_targets_without_a_whole_key_stay_beside_their_successors(spark, tmp_path):
    state = [("a", 1, None, 5.0), ("a", 1, 10, 3.0), ("a", 1, 11, 3.0), ("a", 1, 12, 4.0)]
    snapshot = [("a", 1, None, 6.0), ("a", 1, 10, 3.00001), ("a", 1, 11, 0.0), ("a", 1, 13, None), ("b", None, 14, 2.0), ("b", None, 15, 0.0)]
    changes, after = published(spark, tmp_path, state, snapshot)
    assert {c[1:] for c in changes} == {("a", 1, None, 5.0, 0.0, "zeroed"), ("a", 1, None, 0.0, 6.0, "new"), ("a", 1, 11, 3.0, 0.0, "zeroed"),
                                        ("a", 1, 12, 4.0, 0.0, "zeroed"), ("b", None, 14, 0.0, 2.0, "new")} and len(changes) == 5
    assert after == [("a", 1, 10, 3.0), ("a", 1, None, 5.0), ("a", 1, None, 6.0), ("b", None, 14, 2.0)]


def test_every_change_of_a_repeated_key_reaches_the_state(spark, tmp_path):
    twice = [("a", 1, 10, 5.0), ("a", 1, 10, 7.0), ("a", 1, 11, 1.0), ("a", 1, 11, 1.0)]
    changes, after = published(spark, tmp_path, [("a", 1, 10, 5.0), ("a", 1, 11, 1.0)], twice, [("a", 1, 10, 8.0), *twice[2:]])
    assert changes == [(1, "a", 1, 10, 5.0, 7.0, "changed"), (2, "a", 1, 10, 7.0, 8.0, "changed")]
    assert after == [("a", 1, 10, 8.0), ("a", 1, 11, 1.0)]


def test_a_snapshot_and_the_state_are_joined_once(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(ps, "keep_on_disk", lambda df: kept.append(keep_on_disk(df)) or kept[-1])
    monkeypatch.setattr(ps, "state_with_changes", None)  # it would join them again
    _, after = published(spark, tmp_path, [("a", 1, 10, 5.0), ("a", 1, 11, 3.0)], [("a", 1, 10, 7.0), ("a", 1, 11, 3.0)])
    assert after == [("a", 1, 10, 7.0), ("a", 1, 11, 3.0)]
    assert len(kept) == 1 and not kept[0].storageLevel.useDisk  # given up once the snapshot is published


def test_few_rows_are_kept_in_few_partitions(spark):
    kept = keep_on_disk(spark.range(1000).selectExpr("id % 100 AS k").groupBy("k").count())
    assert kept.count() == 100 and kept.storageLevel.useDisk and kept.rdd.getNumPartitions() == 1
    kept.unpersist()
