import datetime as dt

import pytest

from shelfwise.plans import profiles, profiles_sql
from tests.compare import assert_same_rows

CASES = [
    (profiles.profile_numeric, profiles_sql.PROFILE_NUMERIC_SQL),
    (profiles.profile_categorical, profiles_sql.PROFILE_CATEGORICAL_SQL),
    (profiles.histogram, profiles_sql.HISTOGRAM_SQL),
    (profiles.correlation_matrix, profiles_sql.CORRELATION_MATRIX_SQL),
    (profiles.group_quantiles, profiles_sql.GROUP_QUANTILES_SQL),
    (profiles.price_buckets, profiles_sql.PRICE_BUCKETS_SQL),
    (profiles.category_pivot, profiles_sql.CATEGORY_PIVOT_SQL),
    (profiles.sales_running_totals, profiles_sql.SALES_RUNNING_TOTALS_SQL),
    (profiles.email_domains, profiles_sql.EMAIL_DOMAINS_SQL),
    (profiles.table_checks, profiles_sql.TABLE_CHECKS_SQL),
    (profiles.hub_movements, profiles_sql.HUB_MOVEMENTS_SQL),
    (profiles.attach_rate, profiles_sql.ATTACH_RATE_SQL),
    (profiles.abc_products, profiles_sql.ABC_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, root, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_attach_rate_of_receipts_with_many_and_repeated_categories(spark, tmp_path):
    names = [f"c{i}" for i in range(300)]
    spark.createDataFrame([*enumerate(names), (900, None)], "p_partkey long, p_type string").write.parquet(str(tmp_path / "part.parquet"))
    receipts = {1: range(300), 2: [0, 1, 1, 0], 3: [0], 4: [5, 900, 901], 5: []}
    lines = [(order, part) for order, parts in receipts.items() for part in parts]
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long").write.parquet(str(tmp_path / "lineitem.parquet"))
    out = {(r.base, r.addon): (r.base_receipts, r.both, r.rate) for r in profiles.attach_rate(spark, str(tmp_path)).collect()}
    assert len(out) == 300 * 299
    assert out["c0", "c1"] == (3, 2, 2 / 3) and out["c1", "c0"] == (2, 2, 1.0) and out["c5", "c0"] == (2, 1, 0.5)


def test_abc_products_reads_the_moves_once_and_keeps_ties_together(spark, tmp_path):
    day = dt.date(2024, 5, 6)
    moves = [(day, 1, 10, 6.0), (day, 2, 10, 2.0), (day, 1, 11, 1.0), (day, 1, 11, 1.0), (day, 1, 12, 4.0), (day, 2, 13, 0.5), (day, 1, 13, None),
             (day, 2, 14, None), (day, 2, 15, -3.0), (day, 9, 10, 5.0), (day, 1, 99, 5.0), (dt.date(2023, 12, 31), 1, 12, 9.0), (day, 3, 10, 3.0)]
    tables = {"stock_moves": (moves, "day date, store_id long, product_id long, general double"),
              "shops": ([(1, 1), (2, 1), (3, 2)], "store_id long, hub_id long"),
              "catalog": ([(i, 2.0 if i == 11 else 1.0) for i in range(10, 16)], "product_id long, price double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = profiles.abc_products(spark, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [(1, 10, 8.0, 8 / 16.5, 1, "A"), (1, 11, 4.0, 4 / 16.5, 2, "A"), (1, 12, 4.0, 4 / 16.5, 2, "A"),
                                                 (1, 13, 0.5, 0.5 / 16.5, 3, "C"), (2, 10, 3.0, 1.0, 1, "A")]
    assert "FileScan" not in out._jdf.queryExecution().executedPlan().toString()  # the values are worked out by now, and not again


def test_bounded_broadcast_hints_only_small_sides(spark):
    from shelfwise.operators.vocab import bounded_broadcast

    small = spark.range(5)
    big = spark.range(50)

    def plan(df):
        return df._jdf.queryExecution().logical().toString()

    assert "broadcast" in plan(bounded_broadcast(small, 10)).lower()
    assert "broadcast" not in plan(bounded_broadcast(big, 10)).lower()


def test_orphan_keys_match_reference_sql(spark, duck, root):
    assert_same_rows(profiles.orphan_keys(spark, root), duck, profiles_sql.ORPHAN_KEYS_SQL)
