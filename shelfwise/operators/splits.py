"""Quantile split candidates scored by AUC on both sides, in one pass over the rows in order of their score."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ordered import range_running_sum

DEFAULT_SHARES = (0.05, 0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75, 0.85, 0.95)
RANGE_SCHEMA = "column string, threshold double, side string, first double, n bigint, pos double, neg double, won double"


def lower_quantile_thresholds(long: DataFrame, shares=DEFAULT_SHARES) -> DataFrame:
    """Per column, the distinct values among the smallest values with at least each share at or below them."""
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).cast("long").alias("c"))
    # a column's distinct values may be as many as its rows: range-partitioned running counts
    cum = range_running_sum(counts, ["column"], "value", "c", out="cum", total="total")
    share = F.col("cum") / F.col("total")
    picks = cum.select(
        "column", "value",
        F.explode(F.array(*[F.when(share >= s, F.lit(s)) for s in shares])).alias("s"),
    ).filter(F.col("s").isNotNull())
    return picks.groupBy("column", "s").agg(F.min("value").alias("threshold")).select("column", "threshold").distinct()


def split_candidates(df: DataFrame, cols: Sequence[str], score: str, label: str, shares=DEFAULT_SHARES) -> DataFrame:
    """``(column, threshold, side, n, auc)`` for every quantile threshold of every column.

    Rows are dealt out once, by ranges of the score. Each task adds up its range for all thresholds together, so rows
    are never replicated per column or threshold; a small table of range totals joins the ranges.
    """
    numbers = df.select(F.col(score).cast("double").alias("_score"), F.when(F.col(label).isin(0, 1), F.col(label)).cast("int").alias("_label"),
                        *[F.col(x).cast("double").alias(x) for x in cols])
    long = numbers.select(*cols).unpivot([], list(cols), "column", "value").filter(F.col("value").isNotNull())
    bounds = {x: [] for x in cols}
    for row in lower_quantile_thresholds(long, shares).collect():
        bounds[row["column"]].append(row["threshold"])
    bounds = {x: np.sort(ts) for x, ts in bounds.items() if ts}
    ranges = numbers.repartitionByRange("_score").sortWithinPartitions("_score").mapInArrow(partial(range_sums, bounds=bounds), RANGE_SCHEMA)
    before = Window.partitionBy("column", "threshold", "side").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.withColumn("below", F.coalesce(F.sum("neg").over(before), F.lit(0.0))).groupBy("column", "threshold", "side").agg(
        F.sum("n").alias("n"), F.sum("pos").alias("p"), F.sum("neg").alias("q"), F.sum(F.col("won") + F.col("pos") * F.col("below")).alias("won"))
    auc = F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("won") / (F.col("p") * F.col("q")))
    return totals.where("n > 0").select("column", "threshold", "side", "n", auc.alias("auc"))


def range_sums(batches: Iterator[pa.RecordBatch], bounds: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Totals of one range of scores, whose rows come in order, for both sides of every threshold.

    ``won`` counts the pairs of a positive and a negative row in which the positive one scores higher; ties count one half.
    A score may go on in the next batch, so the counts of a batch's last score wait for that.
    """
    sizes = {x: len(ts) + 1 for x, ts in bounds.items()}
    totals = {x: np.zeros((4, 2, len(ts))) for x, ts in bounds.items()}  # n, pos, neg, won by side and threshold
    first = last = waiting = None

    def sides(counts: np.ndarray) -> np.ndarray:
        """Counts by interval as counts at or below, and above, every threshold."""
        below = counts.cumsum(axis=-1)
        return np.stack([below[..., :-1], below[..., -1:] - below[..., :-1]])

    def add(column: str, counts: np.ndarray) -> None:
        n, pos, neg, won = totals[column]
        p, q = sides(counts[0]), sides(counts[1])  # side, score, threshold
        won += (p * (neg[:, None] + q.cumsum(axis=1) - q / 2)).sum(axis=1)
        pos += p.sum(axis=1)
        neg += q.sum(axis=1)

    for batch in batches:
        if not batch.num_rows:
            continue
        scores = batch.column("_score").fill_null(-np.inf).to_numpy(zero_copy_only=False)
        labels = batch.column("_label").fill_null(-1).to_numpy(zero_copy_only=False)
        new = np.concatenate(([True], (scores[1:] != scores[:-1]) & ~(np.isnan(scores[1:]) & np.isnan(scores[:-1]))))
        at, same = np.cumsum(new) - 1, last is not None and (scores[0] == last or np.isnan(scores[0]) and np.isnan(last))
        first, last, waits = scores[0] if first is None else first, scores[-1], {}
        for column, ts in bounds.items():
            values, size = batch.column(column), sizes[column]
            known = values.is_valid().to_numpy(zero_copy_only=False)
            interval = np.searchsorted(ts, values.fill_null(0).to_numpy(zero_copy_only=False))
            totals[column][0] += sides(np.bincount(interval[known], minlength=size))
            counts = np.stack([np.bincount((at * size + interval)[known & (labels == kind)], minlength=(at[-1] + 1) * size).reshape(-1, size)
                               for kind in (1, 0)]).astype(float)
            if same:
                counts[:, 0] += waiting[column][:, 0]
            elif waiting:
                counts = np.concatenate((waiting[column], counts), axis=1)
            add(column, counts[:, :-1])
            waits[column] = counts[:, -1:]
        waiting = waits
    for column, ts in bounds.items() if waiting else ():
        add(column, waiting[column])
        for side, sums in zip(("le", "gt"), totals[column].swapaxes(0, 1)):
            n = len(ts)
            yield pa.RecordBatch.from_pydict({"column": [column] * n, "threshold": ts, "side": [side] * n, "first": np.full(n, first),
                                              "n": sums[0].astype(np.int64), "pos": sums[1], "neg": sums[2], "won": sums[3]})
