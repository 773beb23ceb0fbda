import hashlib
import math

import numpy as np

from shelfwise.llm.centroids import DIMENSIONS, centroid_clusters


def brute_force(rows, clusters=8, rounds=10):
    kept = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == DIMENSIONS and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest()
    centers = [v for _, v in sorted((digest(k), v) for k, v in kept if k is not None)[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((apart(v, c), i) for i, c in enumerate(centers)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for i in range(len(centers)):
            mine = [v for (_, v), (_, c) in zip(kept, own) if c == i]
            if mine:
                centers[i] = [sum(column) // len(mine) for column in zip(*mine)]
    own = assign()
    per = [sum(d for d, c in own if c == i) for i in range(len(centers))]
    return sorted((str(k), c, d, per[c], sum(per), centers[c]) for (k, _), (d, c) in zip(kept, own))


def result(spark, rows, partitions=5):
    docs = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(partitions)
    return sorted((str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in centroid_clusters(docs).collect())


def test_equals_plain_loops_with_odd_rows(spark):
    rng = np.random.default_rng(4)
    group = rng.normal(0, 0.3, (5, DIMENSIONS))
    rows = [(i, (group[i % 5] + rng.normal(0, 0.1, DIMENSIONS)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(3, rows[3][1]), (None, rows[4][1]), (401, None), (402, []), (403, [0.5] * 63), (404, [0.5] * 65), (405, [0.5] * 63 + [None]),
             (406, [0.5] * 63 + [float("nan")]), (407, [float("-inf")] * 64), (408, [0.0] * 64), (409, [-0.0] * 64), (410, [100.0] * 64)]
    assert result(spark, rows) == brute_force(rows)


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i // 2)] * DIMENSIONS) for i in range(5)]
    assert result(spark, rows) == brute_force(rows)
    assert result(spark, rows[:1]) == [("0", 0, 0, 0, 0, [0] * DIMENSIONS)]
    assert result(spark, [(1, None)]) == []
