"""Boosted classification trees for many training sets and settings in one go.

All fits grow together: each level of their next trees takes one pass over the rows,
in which tasks add up counts and residuals per tree node and feature bin. These sums
are merged and searched for the best splits in tasks too; only chosen splits reach the
Spark driver. The number of passes therefore depends on the number of trees and their
depth, not on the number of fits, and rows stay spread over the cluster.

The trees minimise the logistic loss of labels -1 and 1. The first tree fits the
labels, every other one the loss's negative gradient, shrunk by ``stepSize``. Numeric
features are cut at up to 31 quantiles of the training rows; missing values count as
their median. A one-hot encoded feature splits one level from all others, and missing
or unseen values are a level of their own. Rows without a label are scored only.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import ceil, log2, sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import checkpoint_dir

QUANTILES = [i / 32 for i in range(1, 32)]
BLOCK_ROWS = 16384
#: Residuals are summed as whole multiples of 1 / UNIT, so sums do not depend on the order of rows.
UNIT = 2.0**20
#: Every pass reads all blocks, so they stay as they are instead of being compressed and unpacked each time.
KEPT = StorageLevel.MEMORY_AND_DISK_DESER
SCORE_STEPS = 10000
DEFAULTS = {"maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 1.0, "featureSubsetStrategy": "all",
            "minInstancesPerNode": 1}


@dataclass(frozen=True)
class Fit:
    """One model: the name of its training set, its settings and the feature to encode one-hot."""

    train: str
    settings: dict = field(default_factory=dict)
    one_hot: str | None = None


@dataclass(frozen=True)
class Binned:
    """How one feature becomes bin numbers; the last bin holds missing values (and unseen levels)."""

    feature: str
    edges: np.ndarray
    levels: bool = False
    median_bin: int = 0

    @property
    def width(self) -> int:
        return len(self.edges) + (1 if self.levels else 2)

    def codes(self, x: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.edges, x)
        if self.levels:
            known = self.edges[np.minimum(at, len(self.edges) - 1)] == x if len(self.edges) else False
            return np.where(known, at, self.width - 1)
        return np.where(np.isnan(x), self.width - 1, at)


def fit_boosted(df: DataFrame, features: Sequence[str], label: str, training: Mapping[str, Column],
                fits: Mapping[str, Fit], keep: Sequence[str] = (), max_iter: int = 30, seed: int = 7) -> BoostedFits:
    """Fit every model of ``fits`` on the rows that its set in ``training`` selects.

    All rows of ``df`` are scored by all models. ``keep`` names the columns that
    :meth:`BoostedFits.scores` returns beside the scores.
    """
    sc = df.sparkSession.sparkContext
    encoded = sorted({f.one_hot for f in fits.values() if f.one_hot})
    marks = {name: f"_in_{i}" for i, name in enumerate(training)}
    numbers = [F.col(c).cast("double") for c in (*features, label)]
    rows = df.select(*[F.col(c).alias(f"_keep_{c}") for c in keep],
                     *[F.when(~F.isnan(x), x).alias(c) for c, x in zip((*features, label), numbers)],
                     *[F.coalesce(cond, F.lit(False)).alias(marks[name]) for name, cond in training.items()])
    if rows.rdd.getNumPartitions() < sc.defaultParallelism:
        rows = rows.repartition(sc.defaultParallelism)
    bins = learn_bins(rows, features, encoded, marks)
    models = []
    for f in fits.values():
        used = [i for i, b in enumerate(bins[f.train]) if b.levels == (b.feature == f.one_hot)]
        models.append((list(training).index(f.train), used, DEFAULTS | f.settings))
    blocks = rows.mapInArrow(partial(to_blocks, label=label, marks=list(marks.values()), bins=list(bins.values()),
                                     n_fits=len(models)), "block binary")
    state = blocks.repartition(sc.defaultParallelism).rdd.map(lambda r: pickle.loads(r[0]))
    state = state.persist(KEPT)
    columns = list(bins.values())
    before = None
    for t in range(max_iter):
        trees = grow_trees(state, models, columns, t, seed)
        if before:
            before.unpersist()
        weights = [1.0 if t == 0 else s["stepSize"] for _, _, s in models]
        before, state = state, state.map(partial(add_trees, models=models, trees=trees, weights=weights))
        state = state.persist(KEPT)
    state.count()
    if before:
        before.unpersist()
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in keep])
    return BoostedFits(df.sparkSession, state, list(fits), [m[0] for m in models], schema)


class BoostedFits:
    """Scores of all rows by all fitted models, spread over the cluster."""

    def __init__(self, spark, state, names: list[str], train_sets: list[int], schema: T.StructType):
        self.spark, self.state, self.names, self.train_sets, self.schema = spark, state, names, train_sets, schema

    def scores(self) -> DataFrame:
        """The kept columns and, named like each fit, its probability of label 1."""
        schema = T.StructType([*self.schema.fields, *[T.StructField(n, T.DoubleType()) for n in self.names]])
        packed = self.spark.createDataFrame(self.state.map(partial(with_scores, names=self.names)), "rows binary")
        checkpoint_dir(self.spark)
        out = packed.mapInArrow(unpack_rows, schema).checkpoint()
        self.state.unpersist()
        return out

    def held_out_auc(self) -> dict[str, float | None]:
        """Each fit's AUC over the labelled rows outside its training set, by scores in steps of 1 / 10,000."""
        counts = self.state.mapPartitions(partial(held_out_counts, train_sets=self.train_sets)).reduceByKey(add)
        areas = counts.mapValues(area_under_curve).collectAsMap()
        return {name: areas.get(i) for i, name in enumerate(self.names)}

    def release(self) -> None:
        self.state.unpersist()


def learn_bins(rows: DataFrame, features, encoded, marks: Mapping[str, str]) -> dict[str, list[Binned]]:
    """Quantile edges, medians and levels of every training set, from one pass."""
    def of(mark, f):
        return F.when(F.col(mark), F.col(f))

    found = rows.agg(*[F.percentile_approx(of(m, f), [*QUANTILES, 0.5, 1.0], 1000).alias(f"{m}.{f}")
                       for m in marks.values() for f in features],
                     *[F.collect_set(of(m, f)).alias(f"{m}.{f}.levels") for m in marks.values() for f in encoded]
                     ).first()
    out = {}
    for name, m in marks.items():
        out[name] = []
        for f in features:
            q = found[f"{m}.{f}"] or [0.0] * (len(QUANTILES) + 2)
            edges = np.unique([x for x in q[:-2] if x < q[-1]])
            out[name].append(Binned(f, edges, median_bin=int(np.searchsorted(edges, q[-2]))))
        out[name] += [Binned(f, np.sort(np.array(found[f"{m}.{f}.levels"], dtype=float)), levels=True) for f in encoded]
    return out


def to_blocks(batches, label: str, marks: list[str], bins: list[list[Binned]], n_fits: int):
    """Rows as pickled blocks: kept columns, labels, and per training set its rows and bin numbers."""
    def pack(parts):
        t = pa.Table.from_batches(parts).combine_chunks()
        kept = [c for c in t.column_names if c.startswith("_keep_")]
        numbers = {c: t[c].to_numpy() for c in {label, *[b.feature for b in bins[0]]}}
        numbers = {c: x.astype(float) for c, x in numbers.items()}
        y = np.select([numbers[label] == 1, numbers[label] == 0], [1, -1], 0).astype(np.int8)
        sets = []
        for mark, columns in zip(marks, bins):
            codes = np.stack([b.codes(numbers[b.feature]) for b in columns])
            codes = codes.astype(np.min_scalar_type(max(b.width for b in columns)))
            sets.append((t[mark].to_numpy().astype(bool) & (y != 0), codes))
        rows = table_bytes(t.select(kept).rename_columns([c.removeprefix("_keep_") for c in kept]))
        block = (rows, y, zlib.crc32(rows + sets[0][1].tobytes()), sets, np.zeros((n_fits, len(y)), dtype=np.float32))
        return pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block, protocol=5)], pa.binary())})

    waiting, n = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield pack(waiting)
            waiting, n = [], 0
    if waiting:
        yield pack(waiting)


def table_bytes(t: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, t.schema) as writer:
        writer.write_table(t)
    return sink.getvalue().to_pybytes()


def grow_trees(state, models, columns, t: int, seed: int) -> list[list]:
    """The next tree of every model: per level the split features and the bins that go left, then the leaf values."""
    trees = [[] for _ in models]
    alive = [np.ones(1, dtype=bool) for _ in models]
    values = [np.zeros(1) for _ in models]
    for level in range(max(s["maxDepth"] for _, _, s in models)):
        growing = [i for i, (_, _, s) in enumerate(models) if level < s["maxDepth"] and alive[i].any()]
        if not growing:
            break
        sums = state.mapPartitions(partial(node_sums, models=models, columns=columns, trees=trees, growing=growing,
                                           t=t, seed=seed))
        merged = sums.reduceByKey(add, min(len(growing), state.getNumPartitions()))
        chosen = merged.map(partial(best_splits, models=models, columns=columns, alive=alive, values=values, t=t,
                                    seed=seed)).collectAsMap()
        for i in growing:
            if i in chosen:
                split, values[i], alive[i] = chosen[i]
                trees[i].append(split)
            else:  # no training rows
                alive[i] = np.zeros_like(alive[i])
    return [[*levels, v] for levels, v in zip(trees, values)]


def node_of(levels, codes: np.ndarray) -> np.ndarray:
    """The node that each row reaches after the given levels."""
    n = codes.shape[1]
    if not levels:
        return np.zeros(n, dtype=np.intp)
    flat, at = codes.ravel(), np.arange(n)
    feature, right = levels[0]
    node = right[0].take(codes[feature[0]]).astype(np.intp)
    for feature, right in levels[1:]:
        code = flat.take((feature * n).take(node) + at)
        node = 2 * node + right.ravel().take(node * right.shape[1] + code)
    return node


def node_sums(blocks, models, columns, trees, growing, t: int, seed: int):
    """``(model, sums)`` of one partition: row counts and residuals per node and bin, feature after feature."""
    out = {}
    for _, y, mark, sets, margins in blocks:
        for i in growing:
            which, used, s = models[i]
            trains, codes = sets[which]
            if s["subsamplingRate"] < 1:
                trains = trains & (np.random.default_rng((seed, i, t, mark)).random(len(y), np.float32)
                                   < s["subsamplingRate"])
            picked = np.flatnonzero(trains)
            if not len(picked):
                continue
            sign, codes = y.take(picked).astype(np.float32), codes.take(picked, axis=1)
            residual = sign if t == 0 else 4 * sign / (1 + np.exp(2 * sign * margins[i].take(picked)))
            residual = np.rint(residual.astype(float) * UNIT)
            node, nodes = node_of(trees[i], codes), 2 ** len(trees[i])
            parts = []
            for c in used:
                width = columns[which][c].width
                cell = node * width + codes[c]
                parts += [np.bincount(cell, minlength=nodes * width),
                          np.bincount(cell, weights=residual, minlength=nodes * width)]
            sums = np.concatenate(parts)
            out[i] = out[i] + sums if i in out else sums
    return iter(out.items())


def subset_size(strategy: str, n: int) -> int:
    named = {"all": n, "sqrt": ceil(sqrt(n)), "onethird": ceil(n / 3), "log2": ceil(log2(n)) if n > 1 else 1}
    return max(1, named[strategy] if strategy in named else ceil(float(strategy) * n))


def best_splits(item, models, columns, alive, values, t: int, seed: int):
    """``(model, (split, values, alive))``: the split of every node that lowers the squared error most.

    A node without such a split stays a leaf: its rows go on together with its value.
    """
    i, sums = item
    which, used, s = models[i]
    nodes, least = len(alive[i]), max(1, s["minInstancesPerNode"])
    rng = np.random.default_rng((seed, i, t, nodes))
    allowed = rng.random((nodes, len(used))).argsort(axis=1).argsort(axis=1) < subset_size(
        s["featureSubsetStrategy"], len(used))
    widest = max(columns[which][c].width for c in used)
    gain, feature = np.zeros(nodes), np.zeros(nodes, dtype=np.intp)
    right, value = np.zeros((nodes, widest), dtype=bool), np.repeat(values[i], 2)
    at = 0
    for k, c in enumerate(used):
        b = columns[which][c]
        n, r = sums[at:at + 2 * nodes * b.width].reshape(2, nodes, b.width).copy()
        at += 2 * nodes * b.width
        if b.levels:
            n_left, r_left = n, r
        else:
            for x in (n, r):
                x[:, b.median_bin] += x[:, -1]
                x[:, -1] = 0
            n_left, r_left = n.cumsum(axis=1)[:, :-2], r.cumsum(axis=1)[:, :-2]
        if not n_left.shape[1]:
            continue
        n_all, r_all = n.sum(axis=1, keepdims=True), r.sum(axis=1, keepdims=True)
        n_right, r_right = n_all - n_left, r_all - r_left
        fits = (n_left >= least) & (n_right >= least) & (alive[i] & allowed[:, k])[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (r_left**2 / n_left + r_right**2 / n_right - r_all**2 / n_all) / UNIT**2 / n_all
        gains = np.where(fits, gains, 0)
        cut = gains.argmax(axis=1)
        for j in np.flatnonzero(gains.max(axis=1) > np.maximum(gain, 1e-12)):
            x = cut[j]
            gain[j], feature[j] = gains[j, x], c
            right[j] = np.arange(widest) != x if b.levels else np.arange(widest) > x
            if not b.levels:
                right[j, b.width - 1] = b.median_bin > x
            value[2 * j:2 * j + 2] = r_left[j, x] / n_left[j, x] / UNIT, r_right[j, x] / n_right[j, x] / UNIT
    if nodes == 1 and not gain[0]:  # the tree is a single leaf
        value[:] = r.sum() / n.sum() / UNIT
    return i, ((feature, right), value, np.repeat(gain > 0, 2))


def add_trees(block, models, trees, weights):
    """The block with every model's next tree added to its margins."""
    rows, y, mark, sets, margins = block
    margins = margins.copy()
    for i, (which, _, _) in enumerate(models):
        *levels, value = trees[i]
        margins[i] += (weights[i] * value).astype(np.float32).take(node_of(levels, sets[which][1]))
    return rows, y, mark, sets, margins


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * margins.astype(float)))


def with_scores(block, names: list[str]) -> tuple[bytes]:
    rows, _, _, _, margins = block
    t = pa.ipc.open_stream(rows).read_all()
    for name, m in zip(names, margins):
        t = t.append_column(name, pa.array(probability(m)))
    return (table_bytes(t),)


def unpack_rows(batches):
    for batch in batches:
        for rows in batch.column(0):
            yield from pa.ipc.open_stream(rows.as_buffer()).read_all().to_batches()


def held_out_counts(blocks, train_sets: list[int]):
    """``(model, counts)``: rows per score step, those with label 0 before those with label 1."""
    out = {}
    for _, y, _, sets, margins in blocks:
        for i, which in enumerate(train_sets):
            held = np.flatnonzero((y != 0) & ~sets[which][0])
            step = np.rint(probability(margins[i].take(held)) * SCORE_STEPS).astype(np.intp)
            n = np.bincount(step + (SCORE_STEPS + 1) * (y.take(held) == 1), minlength=2 * (SCORE_STEPS + 1))
            out[i] = out[i] + n if i in out else n
    return iter(out.items())


def area_under_curve(counts: np.ndarray) -> float | None:
    negative, positive = counts.reshape(2, -1).astype(float)
    pairs = negative.sum() * positive.sum()
    return float((positive * (negative.cumsum() - negative / 2)).sum() / pairs) if pairs else None
