"""Word and shingle hashes of whole Arrow text columns, computed with array operations.

Words are the maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``; A-Z are lower-cased
first. A shingle is ``SHINGLE_WORDS`` consecutive words; a text with fewer words has its whole word
sequence as its only shingle. Null texts count as empty. All hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240131)
_BYTE_CODE = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[ord("A"): ord("Z") + 1] = _BYTE_CODE[ord("a"): ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORD_STEPS = [np.uint64(pow(0xD6E8FEB86659FD93, k, 2**64)) for k in range(SHINGLE_WORDS)]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, step in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), step, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``max_bytes`` (one longer text stays whole)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return body[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more for the end)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[1:] = inside[:-1] & (~inside[1:] | edge[1:])
    return starts, np.flatnonzero(after), np.searchsorted(starts, offsets)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``codes`` (one 64-bit code per byte)."""
    up, down = base_powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more for the end)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    return span_hashes(_BYTE_CODE[data], starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order (repeats included), and the index of each text's first one."""
    counts, size = np.diff(first), SHINGLE_WORDS
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for k, step in enumerate(_WORD_STEPS):
        total += np.where(k < length, padded[at + k], np.uint64(k)) * step
    return mix(total + length.astype(np.uint64)), out_first


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and the index of each text's first one."""
    parts = [np.unique(values[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate(parts) if parts else values, np.concatenate(([0], np.cumsum(sizes)))
