"""Segment search: peel off, one leaf at a time, parts of the data where a score works
much better than on the rest, or where it is no better than chance (noise).

Each round scores every quantile split of every column on the remaining rows with
one distributed job (see :mod:`shelfwise.operators.splits`); only the small table of
candidates (columns x thresholds x 2 sides) is collected to choose the leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.classify import roc_auc
from shelfwise.operators.splits import split_candidates

OPS = {"le": "<=", "gt": ">"}
OTHER = {"le": "gt", "gt": "le"}


def side_condition(column: str, side: str, threshold: float) -> F.Column:
    c = F.col(column)
    return (c <= threshold) if side == "le" else (c > threshold)


def choose_leaf(candidates: list, parent_auc: float, gain: float = 0.02, noise: float = 0.51,
                min_rows: int = 2000):
    """Pick the next leaf from split candidates, or None.

    A split counts when its better side reaches the parent AUC plus ``gain``. Its worse
    side becomes a noise leaf if that scores at most ``noise``; otherwise the better
    side becomes a strong leaf. The worse side and the side that continues need
    ``min_rows`` rows each. Among accepted splits the smallest remainder wins,
    then the larger leaf AUC gap, then column and threshold for determinism.
    """
    by_split = {}
    for c in candidates:
        by_split.setdefault((c["column"], c["threshold"]), {})[c["side"]] = c
    accepted = []
    for (column, threshold), sides in by_split.items():
        if len(sides) != 2 or sides["le"]["auc"] is None or sides["gt"]["auc"] is None:
            continue
        better, worse = sorted(sides.values(), key=lambda s: (-s["auc"], s["side"]))
        if worse["n"] < min_rows:
            continue
        if better["auc"] < parent_auc + gain:
            continue
        if worse["auc"] <= noise:
            leaf, rest, kind = worse, better, "noise"
        else:
            leaf, rest, kind = better, worse, "strong"
        if rest["n"] < min_rows:
            continue
        accepted.append((rest["n"], -abs(leaf["auc"] - parent_auc), column, threshold, leaf, kind))
    if not accepted:
        return None
    accepted.sort(key=lambda a: a[:4])
    _, _, column, threshold, leaf, kind = accepted[0]
    return {"column": column, "threshold": float(threshold), "side": leaf["side"], "kind": kind,
            "n": int(leaf["n"]), "auc": float(leaf["auc"])}


def segment_search(scored: DataFrame, cols: Sequence[str], score: str, label: str,
                   min_rows: int = 2000, gain: float = 0.02, noise: float = 0.51) -> list[dict]:
    """Leaves in the order they were peeled, then the remainder (kind ``rest``).

    ``scored`` should be checkpointed by the caller: every round re-reads it.
    """
    remaining = F.lit(True)
    leaves = []
    for depth in count(1):
        rows = scored.filter(remaining)
        parent = roc_auc(rows, score, label).first()
        if parent["auc"] is None:
            break
        candidates = [r.asDict() for r in split_candidates(rows, cols, score, label).collect()]
        leaf = choose_leaf(candidates, parent["auc"], gain, noise, min_rows)
        if leaf is None:
            break
        leaf.update({"leaf_id": depth, "op": OPS[leaf["side"]], "parent_auc": float(parent["auc"])})
        leaves.append(leaf)
        remaining = remaining & ~side_condition(leaf["column"], leaf["side"], leaf["threshold"])
    rest = roc_auc(scored.filter(remaining), score, label).first()
    leaves.append({"leaf_id": len(leaves) + 1, "column": None, "op": None, "threshold": None, "side": None,
                   "kind": "rest", "n": int(rest["n"]), "auc": rest["auc"], "parent_auc": rest["auc"]})
    return leaves


def simplify_rules(rules: DataFrame, segment: str = "segment", column: str = "column", op: str = "op",
                   threshold: str = "threshold") -> DataFrame:
    """Collapse a rule table to the binding bound per segment, column and direction.

    Of several ``>`` rules on a column only the largest threshold binds, and of
    several ``<=`` rules only the smallest; other operators pass through unchanged
    (duplicates removed).
    """
    t = F.col(threshold)
    bounded = rules.filter(F.col(op).isin(">", "<=")).groupBy(segment, column, op).agg(
        F.when(F.first(op) == ">", F.max(t)).otherwise(F.min(t)).alias(threshold)
    )
    others = rules.filter(~F.col(op).isin(">", "<=") | F.col(op).isNull()).select(segment, column, op, threshold)
    return bounded.unionByName(others.distinct())


def rank_segmentations(leaves: DataFrame, chain: str = "chain", good_auc: float = 0.8) -> DataFrame:
    """Score competing segmentations (chains of leaves) and rank them.

    Per chain: ``weighted_auc`` = row-weighted mean leaf AUC, ``good_share`` = share
    of rows in leaves whose AUC reaches ``good_auc``, and the number and rows of
    noise leaves. Rank 1 is the highest weighted AUC, then the most rows in good
    leaves, then the fewest noise rows. The ranking window sees one row per chain,
    so it sorts a table of candidate segmentations, not the data.
    """
    n, auc = F.col("n").cast("double"), F.col("auc")
    per_chain = leaves.groupBy(chain).agg(
        F.count(F.lit(1)).alias("leaves"),
        F.sum("n").alias("rows"),
        F.try_divide(F.sum(F.when(auc.isNotNull(), n * auc)), F.sum(F.when(auc.isNotNull(), n))).alias("weighted_auc"),
        F.try_divide(F.sum(F.when(auc >= good_auc, n).otherwise(0.0)), F.sum(n)).alias("good_share"),
        F.count_if(F.col("kind") == "noise").alias("noise_leaves"),
        F.coalesce(F.sum(F.when(F.col("kind") == "noise", F.col("n"))), F.lit(0)).alias("noise_rows"),
    )
    order = [F.col("weighted_auc").desc_nulls_last(), F.col("good_share").desc_nulls_last(), F.col("noise_rows"),
             F.col(chain)]
    return per_chain.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
