"""Removal of repeated passages: every byte that lies in a LENGTH-byte string seen earlier in the corpus.

Windows of LENGTH bytes are sorted into groups by an anchor: the SEED-byte string in the window whose hash is
smallest. Equal windows have equal anchors, wherever they stand. Neighbouring windows with the same anchor make
a stretch. Only anchors that occur twice go on. Copies of a whole stretch are found by its hash and reduced to
the first one; different stretches around one anchor are compared as suffixes: from their Burrows-Wheeler
transform, intervals of suffixes with a common prefix are extended backwards, one byte longer in each round, up
to LENGTH. Suffixes left together share a window.

Order is by key, then by place. Null texts count as empty. Rows without a key come last. Rows that repeat both
key and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import base_powers, mix, text_bytes, text_slices
from shelfwise.session import checkpoint_dir

LENGTH = 100
SEED = 24
BLOCK_BYTES = 1 << 20
LAST_KEY = 2**63 - 1
STRETCHES = "array<struct<anchor: bigint, content: bigint, start: int, n: int>>"
_CODE = np.random.default_rng(17).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size:]) if width > size else values


def stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, start in its text and number of windows of all stretches; each text's first one."""
    data, offsets = text_bytes(texts)
    if len(data) < LENGTH:
        return *(np.zeros(0, np.int64),) * 4, np.zeros(len(texts) + 1, np.int64)
    up, down = base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * up[:-1], out=sums[1:])
    seeds = mix((sums[SEED:] - sums[:-SEED]) * down[: len(data) - SEED + 1])
    # Smallest hash first, then leftmost.
    ranked = seeds & np.uint64(2**64 - 2**32) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (sliding_minimum(ranked, LENGTH - SEED + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    # A stretch ends where the anchor changes and where its text has no more windows.
    change = np.zeros(len(anchor) + 1, bool)
    change[1:-1] = anchor[1:] != anchor[:-1]
    last = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    change[np.minimum(np.append(offsets, last), len(anchor))] = True
    start = np.flatnonzero(change)
    n = np.diff(start)
    start = start[:-1]
    text = np.searchsorted(offsets, start, "right") - 1
    whole = start < last[text]
    start, n, text = start[whole], n[whole], text[whole]
    content = mix((sums[start + n + LENGTH - 1] - sums[start]) * down[start])
    return seeds[anchor[start]], mix(content + n.astype(np.uint64)), start - offsets[text], n, np.searchsorted(start, offsets)


def find_stretches(texts: pa.Array) -> pa.Array:
    parts = [stretches(part) for part in text_slices(texts)] or [(np.zeros(0, np.int64),) * 4 + (np.zeros(1, np.int64),)]
    columns = [np.concatenate([p[i] for p in parts]) for i in range(4)]
    sizes = np.concatenate([np.diff(p[4]) for p in parts])
    rows = pa.StructArray.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), pa.array(columns[2], pa.int32()),
                                       pa.array(columns[3], pa.int32())], ["anchor", "content", "start", "n"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), rows)


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` codes (each under 512)."""
    n, known = len(codes), 7
    padded = np.concatenate((codes, np.zeros(known, codes.dtype))).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = key << 9 | padded[k: k + n]
    while True:
        order = np.argsort(key, kind="stable")
        if known >= depth:
            return order
        rank = np.zeros(n + known, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        key = rank[:n] * (n + 1) + rank[known: known + n]
        known *= 2


def common_prefix_groups(codes: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix, equal for suffixes that share their first ``length`` codes.

    Breadth-first: borders between suffixes with exactly k common codes give those with k + 1. For a border
    and a byte, the first suffix after the border that this byte precedes opens an interval one byte longer."""
    n = len(codes)
    order = suffix_order(codes, length)
    before = codes[order - 1]  # the Burrows-Wheeler transform
    by_byte = np.argsort(before, kind="stable")
    extended, same_before = np.empty(n, np.int64), np.full(n, -1)
    extended[by_byte] = np.arange(n)
    again = np.flatnonzero(before[by_byte][1:] == before[by_byte][:-1])
    same_before[by_byte[again + 1]] = by_byte[again]
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    firsts = extended[np.flatnonzero(same_before < 0)]
    new = np.union1d(firsts, [0])
    border[new] = True
    for _ in range(1, length):
        ends = np.flatnonzero(border)
        sizes = ends[np.searchsorted(ends, new, "right")] - new
        inside = np.repeat(new - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
        opened = extended[inside[same_before[inside] < np.repeat(new, sizes)]]
        new = np.unique(opened[~border[opened]])
        if not len(new):
            break
        border[new] = True
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(border[:n])
    return group


def repeated_windows(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, the starts of its windows that an earlier piece, or it itself further left, also has."""
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = np.zeros(sizes.sum() + len(pieces), np.int64)  # 0 parts the pieces
    inside = np.ones(len(codes), bool)
    inside[starts + sizes] = False
    codes[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
    group = common_prefix_groups(codes, LENGTH)
    windows = np.concatenate([np.arange(s, s + n - LENGTH + 1) for s, n in zip(starts, sizes)])
    later = np.ones(len(windows), bool)
    later[np.unique(group[windows], return_index=True)[1]] = False
    found = windows[later]
    return [found[a:b] - s for s, a, b in zip(starts, np.searchsorted(found, starts), np.searchsorted(found, starts + sizes))]


def compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans (_key, _check, start, end) of repeated windows; rows come sorted by anchor, then in corpus order."""
    rows: list[tuple] = []
    size, anchor = 0, None

    def spans() -> pa.RecordBatch:
        out = []
        for (_, key, check, start, _), found in zip(rows, repeated_windows([r[4] for r in rows])):
            if len(found):
                breaks = np.flatnonzero(np.diff(found) > 1)
                firsts, lasts = found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)]
                out += [(key, check, start + a, start + b + LENGTH) for a, b in zip(firsts.tolist(), lasts.tolist())]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                          ["_key", "_check", "start", "end"])

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != anchor and size > BLOCK_BYTES:
                yield spans()
                rows, size = [], 0
            rows.append(row)
            size, anchor = size + len(row[4]), row[0]
    if rows:
        yield spans()


def cut_pieces(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    out = []
    for text, places in zip(texts, wanted.to_pylist()):
        data = (text.as_py() or "").encode()
        out.append([data[p["start"]: p["start"] + p["n"] + LENGTH - 1] for p in places])
    return pa.array(out, pa.list_(pa.binary()))


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes left of each text and the joined spans taken out."""
    left, removed = [], []
    for text, places in zip(texts, spans.to_pylist()):
        data, joined, kept, at = (text.as_py() or "").encode(), [], [], 0
        for start, end in sorted((p["start"], p["end"]) for p in places or []):
            if joined and start <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], end)
            else:
                joined.append({"start": start, "end": end})
        for span in joined:
            kept.append(data[at: span["start"]])
            at = span["end"]
        left.append(b"".join([*kept, data[at:]]))
        removed.append(joined)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays([pa.array(left, pa.binary()), pa.array(removed, span)], ["kept", "removed"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_bytes``, ``kept`` (the bytes left, which may cut a character) and ``removed`` (spans of bytes)."""
    checkpoint_dir(docs.sparkSession)
    # The check tells rows apart that share a key but not their text.
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY)).alias("_key"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("_check"),
                        F.coalesce(text, F.lit("")).alias("_text"))
    every = texts.select("_key", "_check", F.inline(F.arrow_udf(find_stretches, STRETCHES)("_text")))
    shared = every.groupBy("anchor").count().where("count > 1").select("anchor")
    found = every.join(shared, "anchor").checkpoint()
    place = F.struct("_key", "_check", "start")
    firsts = found.groupBy("anchor", "content", "n").agg(F.min(place).alias("first"))
    copies = (found.join(firsts, ["anchor", "content", "n"]).where(place != F.col("first"))
              .select("_key", "_check", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end")))

    varied = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = (firsts.join(varied, "anchor").groupBy("first._key", "first._check")
              .agg(F.collect_list(F.struct("anchor", F.col("first.start").alias("start"), "n")).alias("wanted")))
    pieces = (texts.join(wanted, ["_key", "_check"]).dropDuplicates(["_key", "_check"])
              .withColumn("piece", F.arrow_udf(cut_pieces, "array<binary>")("_text", "wanted"))
              .select("_key", "_check", F.inline(F.arrays_zip("wanted", "piece"))).select("wanted.anchor", "_key", "_check", "wanted.start", "piece"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (pieces.repartition(parts, "anchor").sortWithinPartitions("anchor", "_key", "_check", "start")
                .mapInArrow(compare_stretches, "_key bigint, _check bigint, start int, end int"))

    spans = copies.union(compared).groupBy("_key", "_check").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = texts.join(spans, ["_key", "_check"], "left").select("_key", F.octet_length("_text").alias("n_bytes"),
                                                              F.arrow_udf(cut_spans, "struct<kept: binary, removed: array<struct<start: int, end: int>>>")("_text", "spans").alias("c"))
    return cut.select(F.when(F.col("_key") != LAST_KEY, F.col("_key")).alias(key), "n_bytes", "c.kept", "c.removed")
