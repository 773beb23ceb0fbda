import pytest

from shelfwise.plans import events, events_sql
from tests.compare import assert_same_rows

CASES = [
    (events.clean_event_log, events_sql.CLEAN_EVENT_LOG_SQL),
    (events.net_outcomes, events_sql.NET_OUTCOMES_SQL),
    (events.conversion_lag, events_sql.CONVERSION_LAG_SQL),
    (events.region_spread, events_sql.REGION_SPREAD_SQL),
    (events.time_profile, events_sql.TIME_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_clean_log_drops_errors_and_bad_times(spark):
    # made-up log lines for the test
    raw = spark.createDataFrame(
        [("Record of user No - usr_1", "[2024-01-05 10:00:00", 5.0, None, "a"),
         ("#error", "[2024-01-05 10:00:00", 5.0, None, "a"),
         ("Record - of user No -  usr_2 ", "2024-01-06 11:00:00", None, 3.0, "b"),
         ("Record of user No - usr_3", "[not a time", 1.0, 1.0, "c")],
        "user_ref string, time string, stake double, win double, region string",
    )
    rows = sorted(events.clean_log(raw).collect(), key=lambda r: r.user_id)
    assert [r.user_id for r in rows] == ["usr_1", "usr_2"]
    assert rows[1].stake is None and rows[1].win == 3.0
