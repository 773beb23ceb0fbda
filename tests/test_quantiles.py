import random

import numpy as np
import pytest

from shelfwise.operators.quantiles import exact_quantiles


def test_matches_numpy_on_skewed_groups_with_ties_and_nulls(spark):
    rng = random.Random(5)
    rows = []
    for i in range(20000):
        g = "hot" if i % 3 else f"g{i % 7}"
        v = rng.choice([None, float("nan"), 1.0, 2.0, 2.0]) if i % 11 == 0 else rng.gauss(10, 3)
        rows.append((g, v))
    rows += [("single", 4.0), ("empty", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75, 0.0, 1.0],
                                           ["q1", "med", "q3", "lo", "hi"], partitions=16).collect()}
    by = {}
    for g, v in rows:
        if v is not None and not np.isnan(v):
            by.setdefault(g, []).append(v)
    for g, vals in by.items():
        want = np.quantile(np.array(vals), [0.25, 0.5, 0.75, 0.0, 1.0])
        r = got[g]
        assert [r.q1, r.med, r.q3, r.lo, r.hi] == pytest.approx(list(want), rel=1e-12, abs=1e-12)
    assert got["empty"].med is None
    assert got[None].med == 2.0


def test_global_median(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 3, 2, 4, 6]], "v double")
    assert exact_quantiles(df, [], "v", [0.5]).first()[0] == 3.5
    assert exact_quantiles(df.limit(0), [], "v", [0.5]).first()[0] is None
