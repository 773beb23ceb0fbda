"""Document fingerprints by one-permutation MinHash.

Each distinct shingle hash is used once: its low bits choose one of BINS bins, which keeps its
smallest hash. An empty bin copies a full one chosen by its own random order of the bins (optimal
densification). The lowest BITS bits of every bin make the fingerprint. Unrelated bins agree by
chance once in 2**BITS; ``likeness`` takes that off. A text without words has an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.key_order import with_followers
from shelfwise.llm.wordhash import SLICE_BYTES, mix, shingle_hashes, word_hashes

BINS = 256
BITS = 4
_EMPTY = np.uint64(2**64 - 1)
_DONORS = np.argsort(np.random.default_rng(23).random((BINS, BINS)), axis=1)
COMPARED = "id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def bin_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The low BITS bits of all bins (texts x BINS), and which texts have any words."""
    shingles, first = shingle_hashes(*word_hashes(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    bins = np.full(len(texts) * BINS, _EMPTY)
    place = text * BINS + (shingles & np.uint64(BINS - 1)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    if len(order):
        starts = np.flatnonzero(np.diff(place[order], prepend=-1))
        bins[place[order][starts]] = np.minimum.reduceat(shingles[order] >> np.uint64(8), starts)
    bins = bins.reshape(-1, BINS)
    full = np.diff(first) > 0
    own = bins != _EMPTY
    row, column = np.nonzero(~own & full[:, None])
    attempt = 0
    while len(row):
        donor = _DONORS[column, attempt]
        found = own[row, donor]
        bins[row[found], column[found]] = bins[row[found], donor[found]]
        row, column, attempt = row[~found], column[~found], attempt + 1
    return (mix(bins) & np.uint64(2**BITS - 1)).astype(np.uint8), full


def packed(bins: np.ndarray, full: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, one digit per bin."""
    pairs = bins[:, ::2] << 4 | bins[:, 1::2]
    return [row.tobytes().hex() if some else "" for row, some in zip(pairs, full)]


def likeness(a: np.ndarray, b: np.ndarray, full_a: np.ndarray, full_b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1; two texts without words are alike."""
    chance = 2.0**-BITS
    same = np.clip(((a == b).mean(1) - chance) / (1 - chance), 0, 1)
    return np.where(full_a & full_b, same, (full_a == full_b).astype(float))


def swap_second_half(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document by key.

    Measures how fingerprints answer to edits of known size. Null texts count as empty; rows without a key
    come first; rows with equal keys are ordered by text; after the last document comes the first."""

    def flush(ids: list, texts: list[str]) -> pa.RecordBatch:
        edited = [swap_second_half(a, b) for a, b in zip(texts, texts[1:])]
        own, own_full = bin_values(pa.array(texts, pa.large_string()))
        new, new_full = bin_values(pa.array(edited, pa.large_string()))
        columns = [ids, texts[:-1], edited, packed(own[:-1], own_full[:-1]), packed(new, new_full),
                   likeness(own[:-1], new, own_full[:-1], new_full), likeness(own[:-1], own[1:], own_full[:-1], own_full[1:])]
        types = [pa.int64(), *[pa.string()] * 4, pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], COMPARED.replace(",", "").split()[::2])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for follows, doc, body in zip(*(batch.column(i).to_pylist() for i in range(3))):
                texts.append(body)
                size += len(body)
                if follows or size > SLICE_BYTES and ids:
                    yield flush(ids, texts)
                    texts, size = ([] if follows else [body]), 0 if follows else len(body)
                    ids = []
                if not follows:
                    ids.append(doc)

    return with_followers(docs, key, text).select("_follows", "id", "text").mapInArrow(compare, COMPARED)

