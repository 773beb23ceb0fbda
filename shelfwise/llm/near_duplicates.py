"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A signature holds SYMBOLS MinHash values cut to 16 bits. Two texts are candidates when at most
MAX_MISMATCHES symbols differ: the signature is split into CHUNKS parts, one of which then has at
most MAX_MISMATCHES // CHUNKS differing symbols, so keys that leave out every such choice of symbols
meet for all those pairs. A pair that shares 80 percent exceeds MAX_MISMATCHES with a chance of about
1 in 7,000, one that shares 85 percent with about 1 in 290,000.

Each set also has PARITY_BITS bits: every shingle turns over one of them. Two sets differ in at least as many
shingles as these bits, which rules out most candidates that are too different and never a similar pair. The
others are confirmed on their full shingle sets.

Copies with equal shingle sets are one vertex from the start. In a bucket, members first meet its
leaders; only members that stay in different components are compared with each other. So large groups
of near copies cost about one comparison a member, not one a pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import distinct_per_text, mix, shingle_hashes, text_slices, word_hashes
from shelfwise.session import checkpoint_dir

SYMBOLS = 32
MAX_MISMATCHES = 15
CHUNKS = 8
LEADER_ROUNDS = 2
PARITY_BITS = 512
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, SYMBOLS), dtype=np.uint64) | np.uint64(1)
_PARTS = [tuple(p) for p in np.array_split(np.arange(SYMBOLS), CHUNKS)]
_KEPT = [kept for p in _PARTS for kept in combinations(p, len(p) - MAX_MISMATCHES // CHUNKS)]
SKETCHED = ["n", "lanes", "parity"]
SKETCH = "struct<n: bigint, high: bigint, low: bigint, lanes: array<bigint>, parity: array<bigint>>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_text(*shingle_hashes(*word_hashes(texts)))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SYMBOLS 16-bit MinHash values for every text with shingles; zeros for the others."""
    out = np.zeros((len(first) - 1, SYMBOLS), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for k in range(SYMBOLS):
            out[full, k] = np.minimum.reduceat((shingles ^ _SEEDS[0, k]) * _SEEDS[1, k], first[full])
    return mix(out) & np.uint64(0xFFFF)


def parities(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether an odd number of a text's shingles falls on each of PARITY_BITS places, as 64-bit words."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    places = text * PARITY_BITS + (mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(places, minlength=(len(first) - 1) * PARITY_BITS).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view("<u8").reshape(-1, PARITY_BITS // 64)


def bucket_keys(lanes: Column) -> Column:
    """One key for each choice of symbols that the join compares, from the packed signature."""
    keys = []
    for j, kept in enumerate(_KEPT):
        masks = [sum(0xFFFF << 16 * (k % 4) for k in kept if k // 4 == i) for i in range(SYMBOLS // 4)]
        used = [lanes[i].bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)) for i, m in enumerate(masks) if m]
        keys.append(F.xxhash64(F.lit(j), *used))
    return F.array(*keys)


def sketch(texts: pa.Array) -> pa.Array:
    """Set size, 128-bit digest of the set, packed signature and parity bits of every text."""
    columns = [[], [], [], [], []]
    for part in text_slices(texts):
        shingles, first = shingle_sets(part)
        symbols = signatures(shingles, first)
        sums = np.zeros((2, len(shingles) + 1), np.uint64)
        np.cumsum(shingles, out=sums[0, 1:])
        np.cumsum(mix(shingles ^ _SEEDS[0, 0]), out=sums[1, 1:])
        lanes = symbols.reshape(len(part), -1, 4) << (np.arange(4, dtype=np.uint64) * np.uint64(16))
        for column, values in zip(columns, (np.diff(first), *(sums[:, first[1:]] - sums[:, first[:-1]]), np.bitwise_or.reduce(lanes, 2),
                                           parities(shingles, first))):
            column.append(values.astype(np.uint64).view(np.int64))
    arrays = []
    for parts, width in zip(columns, (0, 0, 0, SYMBOLS // 4, PARITY_BITS // 64)):
        values = np.concatenate(parts) if parts else np.zeros((0, width) if width else 0, np.int64)
        flat = pa.array(values.ravel())
        arrays.append(pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()), flat) if width else flat)
    return pa.StructArray.from_arrays(arrays, ["n", "high", "low", "lanes", "parity"])


def shingle_array(texts: pa.Array) -> pa.Array:
    sets = [shingle_sets(part) for part in text_slices(texts)]
    sizes = np.concatenate([np.diff(first) for _, first in sets]) if sets else np.zeros(0, np.int64)
    values = np.concatenate([s for s, _ in sets]) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values.view(np.int64)))


def mismatches(a: str, b: str) -> Column:
    """Number of signature symbols in which two rows differ, counted in 16-bit lanes of the packed words."""
    total = F.lit(0)
    for i in range(SYMBOLS // 4):
        x = F.col(f"{a}.lanes")[i].bitwiseXOR(F.col(f"{b}.lanes")[i])
        for shift in (8, 4, 2, 1):  # gathers each lane's bits in its lowest one
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x0001000100010001)))
    return total


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether signatures, sizes and parity bits of two rows leave room for ``percent`` of the union to be shared."""
    differ = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return ((100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))) & (mismatches(a, b) <= MAX_MISMATCHES)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for all ends of ``links`` (a, b); component is the smallest id reachable.

    Labels spread to neighbours and jump to their label's label, so long chains shorten quickly."""
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(F.inline(ways)).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        closer = (labels.join(near, labels.id == near.a)
                  .select("id", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = closer.join(jump, "next", "left").select("id", "old", F.least("next", "further").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("old != component").isEmpty():
            return labels


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, further columns) whose shingle sets share at least ``percent`` of their union."""
    one, two = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    # The shorter way round first: a pair's sizes alone may rule it out.
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select(pairs.columns))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: key, ``n_shingles``, ``component`` (smallest key it is linked with, directly or not).

    Texts without words are linked with nothing. Rows that repeat a key count as one document; rows
    without a key have no component."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("_text"))
    rows = docs.select("id", F.arrow_udf(sketch, SKETCH)("_text").alias("s")).select("id", "s.*").checkpoint()
    classes = (rows.where("n > 0 and id is not null").groupBy("high", "low")
               .agg(F.min("id").alias("member"), *(F.min(c).alias(c) for c in SKETCHED)))
    classes = classes.select("high", "low", F.col("member").alias("id"), *SKETCHED).checkpoint()
    sketches = classes.select("id", *SKETCHED)
    in_bucket = classes.select("id", F.explode(bucket_keys(F.col("lanes"))).alias("key"))
    shared = in_bucket.groupBy("key").agg(F.min("id").alias("low_id"), F.max("id").alias("high_id")).where("low_id < high_id")
    buckets = in_bucket.join(shared, "key").checkpoint()

    needed = buckets.select("id").distinct()
    sets = (docs.where("id is not null").join(needed, "id").select("id", F.arrow_udf(shingle_array, "array<bigint>")("_text").alias("shingles"))
            .checkpoint())

    # Of a bucket's two leaders each member meets the one with which it shares most buckets.
    met = (buckets.select("id", F.explode(F.array("low_id", "high_id")).alias("leader")).where("id != leader")
           .groupBy("id", "leader").count().groupBy("id")
           .agg(F.max(F.struct("count", "leader")).alias("most"), F.min("leader").alias("least")))
    pairs = met.select(F.explode(F.array_distinct(F.array("most.leader", "least"))).alias("a"), F.col("id").alias("b"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().alias("pair")
    one, two = sketches.alias("one"), sketches.alias("two")
    pairs = (pairs.join(one, F.col("pair.a") == F.col("one.id")).join(two, F.col("pair.b") == F.col("two.id"))
             .where(may_be_similar("one", "two", percent)).select("pair.a", "pair.b"))
    linked = connected_components(similar(pairs, sets, percent))
    components = classes.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component")).checkpoint()

    for last in (*[False] * LEADER_ROUNDS, True):
        placed = buckets.select("key", "id").join(components, "id")
        # A leader from the bucket's first component, another one for each key: members meet many of it.
        open_keys = (placed.groupBy("key").agg(F.max("component").alias("d"), F.min(F.struct("component", F.xxhash64("key", "id").alias("turn"), "id")).alias("first"))
                     .where("first.component < d").select("key", F.col("first.component").alias("c"), F.col("first.id").alias("leader")))
        left = placed.join(open_keys, "key").join(sketches, "id").checkpoint()
        if left.isEmpty():
            break
        if last:
            a, b = left.alias("a"), left.alias("b")
            close = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & may_be_similar("a", "b", percent)
            pairs = a.join(b, close).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.component").alias("one"), F.col("b.component").alias("two"))
        else:
            a, b = left.where("component != c").alias("a"), sketches.withColumnRenamed("id", "leader").alias("b")
            pairs = (a.join(b, F.col("a.leader") == F.col("b.leader")).where(may_be_similar("a", "b", percent))
                     .select(F.col("a.id").alias("a"), F.col("b.leader").alias("b"), F.col("a.component").alias("one"), F.col("a.c").alias("two")))
        # New links join whole components, so only these are linked anew, not their members.
        more = similar(pairs.distinct(), sets, percent).select(F.col("one").alias("a"), F.col("two").alias("b")).distinct().checkpoint()
        if not more.isEmpty():
            joined = connected_components(more).select(F.col("id").alias("component"), F.col("component").alias("whole"))
            components = components.join(joined, "component", "left").select("id", F.coalesce("whole", "component").alias("component")).checkpoint()

    found = classes.join(components, "id").select("high", "low", "component")
    return (rows.select("id", "n", F.when(F.col("n") > 0, F.col("high")).alias("high"), "low").join(found, ["high", "low"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")))
