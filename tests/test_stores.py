import datetime as dt

import pytest

from shelfwise.plans import stores, stores_sql
from tests.compare import assert_same_rows

CASES = [
    (stores.store_rival_distances, stores_sql.STORE_RIVAL_DISTANCES_SQL),
    (stores.neighbour_counts, stores_sql.NEIGHBOUR_COUNTS_SQL),
    (stores.route_access, stores_sql.ROUTE_ACCESS_SQL),
    (stores.impute_store_areas, stores_sql.IMPUTE_STORE_AREAS_SQL),
    (stores.store_cohorts, stores_sql.STORE_COHORTS_SQL),
    (stores.new_store_checks, stores_sql.NEW_STORE_CHECKS_SQL),
    (stores.interaction_features, stores_sql.INTERACTION_FEATURES_SQL),
    (stores.hub_linear_fit, stores_sql.HUB_LINEAR_FIT_SQL),
    (stores.iqr_filter, stores_sql.IQR_FILTER_SQL),
    (stores.trim_extremes, stores_sql.TRIM_EXTREMES_SQL),
    (stores.one_hot, stores_sql.ONE_HOT_SQL),
    (stores.frequency_rank, stores_sql.FREQUENCY_RANK_SQL),
    (stores.encode_new_stores, stores_sql.ENCODE_NEW_STORES_SQL),
    (stores.cluster_profile, stores_sql.CLUSTER_PROFILE_SQL),
    (stores.store_silhouette, stores_sql.STORE_SILHOUETTE_SQL),
    (stores.store_feature_screen, stores_sql.STORE_FEATURE_SCREEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_frequency_rank_steps_at_sharp_drops(spark):
    rows = [("a",)] * 50 + [("b",)] * 30 + [("c",)] * 19 + [("d",)]
    df = spark.createDataFrame(rows, "v string")
    got = {r.value: r.rank for r in stores.frequency_rank_table(df, "v").collect()}
    assert got == {"a": 2, "b": 4, "c": 4, "d": 5}


def test_iqr_fences_are_strict(spark):
    df = spark.createDataFrame([(i, 1, float(v)) for i, v in enumerate([1, 2, 3, 4, 7])], "id int, g int, x double")
    kept = sorted(r.x for r in stores.iqr_keep(df, ["x"], ["g"]).collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]
    flagged = {r.x: r.is_outlier for r in stores.iqr_keep(df, ["x"], ["g"], flag_only=True).collect()}
    assert flagged[7.0] is False


def test_radius_join_equals_brute_force(spark):
    import math
    from shelfwise.operators.spatial import radius_candidates
    from pyspark.sql import functions as F
    from shelfwise.functions.geo import distance_km
    # points near the date line, a pole and the equator
    pts = [(i, lat, lon) for i, (lat, lon) in enumerate([
        (0.0, 0.0), (0.0, 0.02), (0.01, 179.995), (0.01, -179.999), (89.999, 10.0), (89.999, -170.0),
        (55.75, 37.61), (55.76, 37.62), (55.75, 37.70), (-33.9, 151.2)])]
    a = spark.createDataFrame(pts, "a int, alat double, alon double")
    b = spark.createDataFrame(pts, "b int, blat double, blon double")
    d = distance_km(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon"))
    fast = {(r.a, r.b) for r in radius_candidates(a, b, 3.0, ("alat", "alon"), ("blat", "blon"))
            .filter(d <= 3.0).collect()}
    slow = {(r.a, r.b) for r in a.crossJoin(b).filter(d <= 3.0).collect()}
    assert fast == slow
    assert (2, 3) in fast and (4, 5) in fast


def test_silhouette_with_small_point_arrays_matches_reference_sql(spark, duck, root):
    job = stores.store_silhouette(spark, root, block_size=3)
    assert_same_rows(job, duck, stores_sql.STORE_SILHOUETTE_SQL)


def test_new_stores_never_change_the_ranks_of_mature_ones(spark, tmp_path):
    mature = [(i, dt.date(2020, 1, 1), i % 3, "a" if i < 8 else None, "f") for i in range(12)]
    new = [(100, dt.date(2024, 12, 1), 0, None, "unseen"), (101, dt.date(2024, 12, 1), 77, "unseen", "unseen"), (102, None, 1, "a", "f")]
    results = []
    for name, rows in (("one", mature), ("two", mature + new)):
        spark.createDataFrame(rows, "store_id long, opened date, city_id long, store_type string, format string").write.parquet(str(tmp_path / name / "shops.parquet"))
        results.append({r.store_id: tuple(r)[1:] for r in stores.encode_new_stores(spark, str(tmp_path / name)).collect()})
    alone, together = results
    assert {k: v for k, v in together.items() if k < 100} == alone and 102 not in together
    assert together[100] == (True, alone[0][1], alone[11][2], None)  # null is a known type; no new store has a known format
    assert together[101] == (True, alone[0][1], alone[11][2], None)  # unseen values rank with the greatest known one
