import datetime as dt

import pytest

from shelfwise.plans import targets, targets_sql
from tests.compare import assert_same_rows

CASES = [
    (targets.current_targets, targets_sql.CURRENT_TARGETS_SQL),
    (targets.target_delta, targets_sql.TARGET_DELTA_SQL),
    (targets.publish_guard_verdict, targets_sql.PUBLISH_GUARD_VERDICT_SQL),
    (targets.retract_all_targets, targets_sql.RETRACT_ALL_TARGETS_SQL),
    (targets.capacity_state, targets_sql.CAPACITY_STATE_SQL),
    (targets.capacity_delta, targets_sql.CAPACITY_DELTA_SQL),
    (targets.capacity_breaches, targets_sql.CAPACITY_BREACHES_SQL),
    (targets.active_layers, targets_sql.ACTIVE_LAYERS_SQL),
    (targets.overlap_actions, targets_sql.OVERLAP_ACTIONS_SQL),
    (targets.exclude_categories, targets_sql.EXCLUDE_CATEGORIES_SQL),
    (targets.target_value_stock, targets_sql.TARGET_VALUE_STOCK_SQL),
    (targets.ids_to_names, targets_sql.IDS_TO_NAMES_SQL),
    (targets.format_targets_csv_job if hasattr(targets, "format_targets_csv_job") else targets.export_targets_csv,
     targets_sql.EXPORT_TARGETS_CSV_SQL),
    (targets.asof_targets_for_moves, targets_sql.ASOF_TARGETS_FOR_MOVES_SQL),
    (targets.publish_target_changes, targets_sql.PUBLISH_TARGET_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_delivery_reconciliation_matches_reference_sql(spark, duck, root):
    assert_same_rows(targets.delivery_reconciliation(spark, root), duck, targets_sql.DELIVERY_RECONCILIATION_SQL)


def test_encoded_messages_parse_to_the_delta(spark, root):
    import json

    msgs = {r.key: r for r in targets.encode_target_messages(spark, root).collect()}
    delta = targets.target_delta(spark, root).collect()
    assert len(msgs) == len(delta)
    for d in delta:
        m = msgs[f"{d.type_id}{d.store_id}{d.product_id}"]
        v = json.loads(m.value)
        assert list(v) == ["author", "type_id", "batch_id", "quantity", "basis", "date", "is_delete",
                           "over_capacity", "product_id", "store_id"]
        assert v["quantity"] == int(d.new_quantity) and v["is_delete"] == (d.new_quantity == 0)
        assert v["date"] == "2024-07-01T00:00:00" and v["basis"] == d.type_id
        assert (len(m.headers) == 1) == v["is_delete"]
        if m.headers:
            assert m.headers[0].key == "_operation_" and bytes(m.headers[0].value) == b"del"


def test_fractional_zero_keeps_message_live(spark):
    from shelfwise.operators.messages import encode_target_messages
    import json

    # made-up change rows for the test
    delta = spark.createDataFrame([("L01", 1, 2, 0.4, True), ("L01", 1, 3, 0.0, False)],
                                  "type_id string, store_id long, product_id long, new_quantity double, over_capacity boolean")
    rows = {r.key: json.loads(r.value) for r in encode_target_messages(delta, "b", "2024-07-01", "x").collect()}
    assert rows["L0112"]["quantity"] == 0 and rows["L0112"]["is_delete"] is False
    assert rows["L0113"]["is_delete"] is True and rows["L0113"]["over_capacity"] is False


def test_guard_refusal_rules(spark):
    from shelfwise.operators.register import verdict_from_counts

    counts = spark.createDataFrame(
        [(101, 5, 10, 50.0), (100, 1, 10, 50.0), (120, 6, 10, 50.0), (10, 10, 2001, 0.0), (10, 10, 2000, 0.0),
         (0, 0, 0, 0.0), (5, 5, 0, 0.0)],
        "old_rows long, new_rows long, delta_rows long, new_sum double")
    got = [(r.passed, r.reason) for r in verdict_from_counts(counts).collect()]
    assert got == [(False, "shrunk"), (True, None), (True, None), (False, "zeroing"), (True, None),
                   (False, "both_empty"), (False, "empty_delta")]


def test_delta_edge_rules(spark):
    from shelfwise.operators.register import full_outer_delta

    # made-up states for the test
    old = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0), (4, 5.0)], "k int, quantity double")
    new = spark.createDataFrame([(1, 5.00005), (2, 7.0), (3, 0.0), (5, 3.0), (6, 0.00005), (7, 0.0), (8, -0.00005)],
                                "k int, quantity double")
    got = {r.k: r.status for r in full_outer_delta(old, new, ["k"], ["quantity"]).collect()}
    assert got == {2: "changed", 3: "zeroed", 4: "zeroed", 5: "new", 6: "new"}


def test_two_measure_all_zero_new_key_has_null_status(spark):
    from shelfwise.operators.register import full_outer_delta

    old = spark.createDataFrame([], "k int, a double, b double")
    new = spark.createDataFrame([(1, 0.0, 0.0)], "k int, a double, b double")
    rows = full_outer_delta(old, new, ["k"], ["a", "b"]).collect()
    assert len(rows) == 1 and rows[0].status is None


def test_run_log_report_matches_reference_sql(spark, duck, root):
    assert_same_rows(targets.run_log_report(spark, root), duck, targets_sql.RUN_LOG_REPORT_SQL)


def test_run_log_takes_the_last_value_and_reports_broken_runs(spark):
    """Made-up log of three runs: one corrected later, one with a share that is no number, one that broke off."""
    import datetime as dt

    from shelfwise.operators.runlog import run_log_report

    at = lambda minute: dt.datetime(2024, 5, 6, 7, minute)
    rows = [(1, "task", "load", 0), (1, "started", "2024-05-06 07:00:00", 0), (1, "sent", "100", 1), (1, "sent", "300", 9), (1, "delivery_share", "50", 2),
            (1, "finished", "2024-05-06 07:03:00", 3), (2, "task", "load", 4), (2, "started", "2024-05-06 07:04:00", 4), (2, "sent", "100", 5),
            (2, "delivery_share", "nan", 5), (2, "finished", "2024-05-06 07:06:00", 6), (3, "task", "load", 7), (3, "started", "2024-05-06 07:07:00", 7)]
    log = spark.createDataFrame([(*r[:3], at(r[3])) for r in rows], "run_id long, attribute string, value string, logged_at timestamp")
    assert [tuple(r) for r in run_log_report(log).collect()] == [(dt.date(2024, 5, 6), "load", 3, 1, 400, 50.0)]


def test_publish_run_history_records_each_batch_once(spark, root, tmp_path):
    import uuid

    outbox = str(tmp_path / "outbox")
    b1, b2 = (f"t-{uuid.uuid4().hex[:10]}" for _ in range(2))
    first = targets.publish_run_history(spark, root, batch_id=b1, outbox=outbox).collect()
    again = targets.publish_run_history(spark, root, batch_id=b1, outbox=outbox).collect()
    other = {r.batch_id: r for r in targets.publish_run_history(spark, root, batch_id=b2, outbox=outbox).collect()}
    assert [r.batch_id for r in first].count(b1) == 1 and [r.batch_id for r in again].count(b1) == 1
    assert b1 in other and b2 in other
    row = other[b1]
    # stores without a route are not published, so the guard's delta can be larger
    assert row.passed and 0 < row.published_rows <= row.delta_rows
    assert row.published_rows == row.messages == row.sent
    assert row.arrived <= row.sent and row.quarantined == (row.share < 100)


def test_retraction_leaves_out_quantities_near_zero(spark):
    from shelfwise.operators.register import retract_all

    state = spark.createDataFrame([("L1", 1, i, q) for i, q in enumerate([4e-5, -1.5e-4, -5e-5, 2.0])],
                                  "type_id string, store_id long, product_id long, quantity double")
    assert sorted(r.old_quantity for r in retract_all(state).collect()) == [-1.5e-4, 2.0]


def test_cut_dates_name_their_zone():
    assert targets.OLD_BEFORE.utcoffset() == targets.NEW_FROM.utcoffset() == dt.timedelta(0)
