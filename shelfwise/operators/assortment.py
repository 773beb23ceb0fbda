"""Add-on assortment: greedy cover of open base-product demand per store and pair of categories.

Which add-ons fit which base products is given as links. Each round picks the unused add-on that fits the most base
products with open demand (ties: hub sales, network sales, product id, all descending) and takes one unit off the
demand of each of these. When no unused add-on fits anything open, all demand is restored, and picking ends once the
wanted number is reached or nothing fits even then. Groups are independent and run in parallel with
``applyInPandas``; each holds the links of one store and pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PICK_SCHEMA = "store_id bigint, pair string, round int, addon_id bigint, covered bigint, needed int"


def greedy_cover(fits: np.ndarray, demand: Sequence[int], needed: int) -> list[tuple[int, int]]:
    """(add-on, base products covered) per pick. ``fits[a, b]``: whether add-on ``a`` fits base ``b``; on ties the first add-on wins."""
    initial = np.asarray(demand, np.int64)
    left, unused, picks = initial.copy(), np.ones(len(fits), bool), []
    while len(picks) < needed and unused.any():
        covered = (fits & (left > 0)).sum(axis=1) * unused
        if not covered.any():
            left = initial.copy()
            covered = (fits & (left > 0)).sum(axis=1) * unused
            if not covered.any():
                break
        best = int(covered.argmax())
        unused[best] = False
        left = left - (fits[best] & (left > 0))
        picks.append((best, int(covered[best])))
    return picks


def addon_cover(links: DataFrame) -> DataFrame:
    """Greedy picks per (store, pair).

    ``links``: store_id, pair, product_id, addon_id, needed, demand (of the base product), hub_sales, network_sales (of
    the add-on). A group without a wanted number picks nothing."""

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        needed = pdf["needed"].max()
        addons = pdf.drop_duplicates("addon_id").sort_values(["hub_sales", "network_sales", "addon_id"], ascending=False)["addon_id"].to_numpy()
        bases = pdf.drop_duplicates("product_id")
        fits = np.zeros((len(addons), len(bases)), bool)
        fits[pd.Index(addons).get_indexer(pdf["addon_id"]), pd.Index(bases["product_id"]).get_indexer(pdf["product_id"])] = True
        picks = [] if pd.isna(needed) else greedy_cover(fits, bases["demand"], int(needed))
        rows = [(pdf["store_id"].iloc[0], pdf["pair"].iloc[0], i + 1, addons[a], covered, int(needed)) for i, (a, covered) in enumerate(picks)]
        return pd.DataFrame(rows, columns=["store_id", "pair", "round", "addon_id", "covered", "needed"])

    return links.groupBy("store_id", "pair").applyInPandas(per_group, PICK_SCHEMA)
