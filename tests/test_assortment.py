from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators.assortment import addon_cover, greedy_cover
from shelfwise.plans import assortment_jobs


def looped(rows):
    """The same greedy choice with sets: rows (base, add-on, needed, demand, hub sales, network sales) of one store and pair."""
    fits, rank, demand = defaultdict(set), {}, {}
    for base, addon, needed, wanted, hub, network in rows:
        fits[addon].add(base)
        rank[addon], demand[base] = (hub, network, addon), wanted
    left, picks = dict(demand), []
    while len(picks) < (needed or 0):
        choices = lambda: [(len({b for b in fits[a] if left[b] > 0}), *rank[a]) for a in fits if a not in {p for p, _ in picks}]
        if not any(c[0] for c in choices()):
            left = dict(demand)
        best = max(choices(), default=(0,))
        if not best[0]:
            break
        picks.append((best[-1], best[0]))
        left = {b: n - (b in fits[best[-1]] and n > 0) for b, n in left.items()}
    return picks


def test_picks_equal_plain_loop(spark):
    """Made-up stores with random links, some without a wanted number or with more than there are add-ons."""
    rng, groups = np.random.default_rng(3), {}
    for store in range(40):
        demand, sales = rng.integers(1, 4, 9).tolist(), rng.integers(0, 3, (2, 8)).astype(float).tolist()
        needed = [None, 0, 3, 5, 20][store % 5]
        groups[store] = [(b, 100 + a, needed, demand[b], sales[0][a], sales[1][a]) for a in range(8) for b in range(9) if rng.random() < 0.3]
    rows = [(s, "P", *r) for s, g in groups.items() for r in g + g[:2]]
    links = spark.createDataFrame(rows, "store_id long, pair string, product_id long, addon_id long, needed int, demand long, hub_sales double, network_sales double")
    out = defaultdict(list)
    for r in addon_cover(links).orderBy("store_id", "round").collect():
        out[r.store_id].append((r.addon_id, r.covered))
    assert dict(out) == {s: picks for s, g in groups.items() if (picks := looped(g))}


def test_demand_runs_down_then_resets():
    assert greedy_cover(np.ones((3, 2), bool), [1, 1], 3) == [(0, 2), (1, 2), (2, 2)]
    assert greedy_cover(np.ones((3, 2), bool), [1, 1], 0) == greedy_cover(np.zeros((3, 2), bool), [1, 1], 2) == []


def test_job_picks_linked_addons_up_to_the_wanted_number(spark, root):
    picks = assortment_jobs.greedy_addon_cover(spark, root).cache()
    links = spark.read.parquet(f"{root}/addon_links.parquet")
    assert picks.count() > 0 and picks.join(links, ["store_id", "pair", "addon_id"], "left_anti").isEmpty()
    groups = picks.groupBy("store_id", "pair", "needed").agg(F.count("*").alias("n"), F.countDistinct("addon_id").alias("different"))
    assert groups.where("n > needed or n != different").isEmpty()
