"""Documents that hold benchmark passages, found by SimHash over windows of the items' own sizes.

For every size in words that a benchmark item has, a document's windows of that size get a SimHash of
their shingles; a document shorter than that is one window. A multi-index finds all items whose fingerprint is within RADIUS bits: cut into BLOCKS
parts, two such fingerprints differ by at most RADIUS // BLOCKS bits in one part, and those variants are
looked up. Candidates are confirmed by the exact weighted similarity of their shingles (each counts as
often as it occurs). Windows that share too few shingles with any item of their size to reach the
threshold are passed over beforehand; that loses nothing.

Items of fewer than five words, and null texts, match nothing.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import SHINGLE_WORDS, mix, shingle_hashes, text_slices, word_hashes

SIMILARITY = 0.8
BITS = 128
RADIUS = 32  # similar windows differ in about 19 of the bits, by chance rarely in over 32
BLOCKS = 11
PASS_BYTES = 32 << 20  # benchmark text that one pass over the documents looks for
FILTER_BITS = 24
RESULT = "array<struct<item_id: bigint, first_word: int, n_words: int, similarity: double>>"
_EDGES = np.linspace(0, BITS, BLOCKS + 1).astype(int)


def shingle_signs(shingles: np.ndarray) -> np.ndarray:
    """One +1 or -1 per shingle and fingerprint bit."""
    both = np.stack([mix(shingles), mix(~shingles)], 1)
    return np.unpackbits(both.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def block_values(bits: np.ndarray) -> list[np.ndarray]:
    return [bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(_EDGES[:-1], _EDGES[1:])]


class ItemIndex:
    def __init__(self, items: tuple[tuple[int | None, str], ...]):
        words, first = word_hashes(pa.array([t for _, t in items], pa.large_string()))
        shingles, starts = shingle_hashes(words, first)
        long_enough = np.flatnonzero(np.diff(first) >= SHINGLE_WORDS)
        self.ids = [items[i][0] for i in long_enough]
        own = [shingles[starts[i]: starts[i + 1]] for i in long_enough]
        self.counts = [Counter(s.tolist()) for s in own]
        bits = np.array([shingle_signs(s).sum(0, dtype=np.int32) > 0 for s in own]).reshape(-1, BITS)
        self.bits = bits.astype(np.uint8)
        self.by_block = []
        for values, width in zip(block_values(self.bits), np.diff(_EDGES)):
            order = np.argsort(values, kind="stable")
            self.by_block.append((order, np.searchsorted(values[order], np.arange((1 << width) + 1))))
        self.errors = [np.array([sum(1 << b for b in flips) for n in range(RADIUS // BLOCKS + 1) for flips in combinations(range(width), n)])
                       for width in np.diff(_EDGES)]
        # Shingles of the items of each size, counted in shingles.
        pairs = np.unique(np.array([(s, len(o)) for o in own for s in o.tolist()], np.uint64).reshape(-1, 2), axis=0)
        self.shingles, self.sizes = pairs[:, 0], pairs[:, 1].astype(np.int64)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.shingles >> np.uint64(64 - FILTER_BITS)] = True

    def windows(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """(start, size) of the windows that hold enough shingles of items of their size."""
        hits = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.shingles, shingles[hits], side) for side in ("left", "right"))
        at = np.repeat(hits, high - low)
        sizes = self.sizes[np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange(len(at))] if len(at) else at
        out, whole = [], []
        for size in np.unique(sizes).tolist():
            places = at[sizes == size]
            if len(places) < SIMILARITY * size:
                continue
            if size > len(shingles):
                whole = [(0, len(shingles))]
                continue
            starts = np.unique((places[:, None] - np.arange(size)).ravel())
            starts = starts[(starts >= 0) & (starts <= len(shingles) - size)]
            inside = np.searchsorted(places, starts + size) - np.searchsorted(places, starts)
            out += [(s, size) for s in starts[inside >= SIMILARITY * size - 1e-9].tolist()]
        return out + whole

    def near(self, bits: np.ndarray) -> set[int]:
        """Items with a fingerprint within RADIUS of one window's."""
        found = []
        for (order, first), errors, value in zip(self.by_block, self.errors, block_values(bits[None])):
            variants = value[0] ^ errors
            found += [order[first[v]: first[v + 1]] for v in variants[first[variants] < first[variants + 1]]]
        items = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return set(items[(self.bits[items] != bits).sum(1) <= RADIUS].tolist())

    def matches(self, shingles: np.ndarray) -> list[dict]:
        """The best window for every item found in one document's shingles."""
        windows = self.windows(shingles)
        if not windows:
            return []
        used = np.unique(np.concatenate([np.arange(s, s + n) for s, n in windows]))
        sums = np.concatenate((np.zeros((1, BITS), np.int32), np.cumsum(shingle_signs(shingles[used]), 0, dtype=np.int32)))
        best: dict[int, tuple[float, int, int]] = {}
        for start, size in windows:
            at = np.searchsorted(used, start)
            bits = (sums[at + size] - sums[at] > 0).astype(np.uint8)
            if near := self.near(bits):
                own = Counter(shingles[start: start + size].tolist())
                for item in near:
                    common = (own & self.counts[item]).total()
                    similarity = common / (size + self.counts[item].total() - common)
                    if similarity >= SIMILARITY:
                        best[item] = max(best.get(item, (0.0, 0, 0)), (similarity, -start, size))
        return [{"item_id": self.ids[i], "first_word": -start, "n_words": size + SHINGLE_WORDS - 1, "similarity": s}
                for i, (s, start, size) in sorted(best.items())]


@lru_cache(maxsize=1)
def item_index(items: tuple[tuple[int | None, str], ...]) -> ItemIndex:
    """One index per Python worker, for all its batches."""
    return ItemIndex(items)


def leaks(text: Column, items: tuple[tuple[int | None, str], ...]) -> Column:
    """Benchmark items found in a text, each with the place of its most similar window."""

    def find(texts: pa.Array) -> pa.Array:
        index, out = item_index(items), []
        for part in text_slices(texts):
            shingles, first = shingle_hashes(*word_hashes(part))
            out += [index.matches(shingles[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        kinds = [("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())]
        return pa.array(out, pa.list_(pa.struct(kinds)))

    return F.arrow_udf(find, RESULT)(text)


def benchmark_passes(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> list[tuple[tuple[int | None, str], ...]]:
    """The items, in groups of about PASS_BYTES: each is small enough to send to every task."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    share = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    groups = (items.where(share == i).collect() for i in range(passes))
    return [tuple(sorted(((r.id, r.text) for r in g), key=lambda r: (r[0] is None, r[0], r[1]))) for g in groups]


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "leaks") -> DataFrame:
    """``docs`` with the benchmark items each text holds, as an array in column ``out``."""
    found = [leaks(F.col(text), items) for items in benchmark_passes(benchmark) if items]
    return docs.withColumn(out, F.flatten(F.array(*found)) if found else F.array().cast(RESULT))
