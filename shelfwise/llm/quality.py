"""Document quality from random-indexing word vectors and a small two-layer network.

Every word falls into one of BUCKETS hashed vocabulary slots. A slot has a sparse random index
vector; its word vector is the sum of the index vectors of the words next to it, over the whole
corpus. A document is the mean of its words' vectors, once for the words themselves and once for
their written form (letter case, digits and punctuation without the letters' identity, and whether
the word repeats the one before it). A two-layer network, fitted on a bounded sample of labelled
documents and calibrated with a temperature on documents held out from the fit, gives the
probability of label 1. Null and empty texts have an all-zero vector and get the score of that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import span_hashes, text_bytes, text_slices, word_bounds
from shelfwise.session import limit_text_batches

BUCKETS = 1 << 14
DIM = 32
NONZERO = 4
WINDOW = 2
ROWS_PER_BLOCK = 256
FIT_DOCUMENTS = 20_000  # bound on the labelled documents that the network is fitted on
HIDDEN = 48
EPOCHS = 60
FEATURES = 2 * DIM + 2
HASHED_BYTES = 1 << 17  # of text at a time; hashing takes some fifty times their memory

_RNG = np.random.default_rng(7)
INDEX_PLACE = _RNG.integers(0, DIM, (NONZERO, BUCKETS))  # where a slot's index vector isn't zero
INDEX_SIGN = _RNG.choice([-1.0, 1.0], (NONZERO, BUCKETS))
_WORD_CODE = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FORM = np.arange(256)
_FORM[ord("a"): ord("z") + 1], _FORM[ord("A"): ord("Z") + 1], _FORM[ord("0"): ord("9") + 1] = ord("a"), ord("A"), ord("0")
_FORM[128:] = ord("a")


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary slots of all words and of their written forms, and the index of each text's first word."""
    words, forms, counts = zip(*[hashed_slots(part) for part in text_slices(texts, HASHED_BYTES)])
    return np.concatenate(words), np.concatenate(forms), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def hashed_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary slots of all words and of their written forms, and each text's number of words."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    words = span_hashes(_WORD_CODE[data], starts, ends)
    forms = _FORM[data]
    change = np.ones(len(data), bool)
    change[1:] = forms[1:] != forms[:-1]
    change[starts] = True
    kept = np.concatenate(([0], np.cumsum(change)))
    form_hash = span_hashes(_WORD_CODE[forms[change]], kept[starts], kept[ends])
    repeat = np.zeros(len(words), bool)
    repeat[1:] = words[1:] == words[:-1]
    repeat[first[:-1][first[:-1] < len(words)]] = False
    slots = np.uint64(BUCKETS - 1)
    return (words & slots).astype(np.int64), ((form_hash + repeat) & slots).astype(np.int64), np.diff(first)


def add_neighbours(table: np.ndarray, slots: np.ndarray, first: np.ndarray) -> None:
    """Add to each word's row the index vectors of the words up to WINDOW places away in its text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for gap in range(1, WINDOW + 1):
        near = text[gap:] == text[:-gap]
        later, earlier = slots[gap:][near], slots[:-gap][near]
        for word, other in ((later, earlier), (earlier, later)):
            for place, sign in zip(INDEX_PLACE, INDEX_SIGN):
                table += np.bincount(word * DIM + place[other], sign[other], BUCKETS * DIM).reshape(BUCKETS, DIM)


def word_vectors(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Unit-length word vectors from all texts: a table of fixed size (BUCKETS x 2 x DIM).

    Tasks sum their own rows; rows then meet in blocks, so no task or message grows with the corpus."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, BUCKETS, DIM))
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words, forms, first = word_slots(part)
                add_neighbours(tables[0], words, first)
                add_neighbours(tables[1], forms, first)
        blocks = tables.astype(np.int32).reshape(-1, ROWS_PER_BLOCK * DIM)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "sums"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["block", "sums"])

    schema = "block int, sums binary"
    parts = texts.select(text).mapInArrow(local, schema).repartition("block").mapInArrow(total, schema)
    table = np.zeros((2 * BUCKETS // ROWS_PER_BLOCK, ROWS_PER_BLOCK * DIM), np.float32)
    for row in parts.toLocalIterator():
        table[row.block] = np.frombuffer(row.sums, np.int64)
    table = table.reshape(2, BUCKETS, DIM)
    return table / np.maximum(np.linalg.norm(table, axis=2, keepdims=True), 1e-9)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean form vector, and the length of both, for every text."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    row = 0
    for part in text_slices(texts):
        words, forms, first = word_slots(part)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b > a:
                out[row, :DIM] = vectors[0][words[a:b]].sum(0) / (b - a)
                out[row, DIM: 2 * DIM] = vectors[1][forms[a:b]].sum(0) / (b - a)
            row += 1
    for k in (0, 1):
        out[:, 2 * DIM + k] = np.linalg.norm(out[:, k * DIM: (k + 1) * DIM], axis=1)
    return out


@dataclass
class QualityModel:
    """Word vectors, the network's weights, and the temperature that calibrates its output."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(document_vectors(texts, self.vectors)) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, seed: int = 3) -> QualityModel:
    """Two-layer network by mini-batch Adam; every fifth row is kept back to choose the temperature."""
    rng = np.random.default_rng(seed)
    held = np.arange(len(y)) % 5 == 4
    fit_x, fit_y = x[~held], y[~held]
    mean, scale = fit_x.mean(0), fit_x.std(0) + 1e-3
    model = QualityModel(vectors, mean, scale, rng.normal(0, (2 / FEATURES) ** 0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN),
                         rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), 0.0)
    weights = [model.w1, model.b1, model.w2, np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    scaled = (fit_x - mean) / scale
    for _ in range(EPOCHS):
        order = rng.permutation(len(fit_y))
        for at in range(0, len(order), 128):
            rows, step = order[at: at + 128], step + 1
            hidden = np.maximum(scaled[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - fit_y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [scaled[rows].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.w1, model.b1, model.w2, model.b2 = *weights[:3], float(weights[3][0])
    if held.any():
        logits, truth = model.logits(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Word vectors from all ``documents``; the network from at most about FIT_DOCUMENTS of those in ``labels``.

    Keys without a label or with both labels teach nothing. Without any usable label every score is 0.5."""
    limit_text_batches(documents.sparkSession)
    vectors = word_vectors(documents, text)
    agreed = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
              .agg(F.min(label).alias("_label"), F.max(label).alias("_other")).where("_label = _other"))
    share = min(1.0, FIT_DOCUMENTS / max(agreed.count(), 1))
    place = F.pmod(F.xxhash64(F.col("_key").cast("string")), F.lit(1_000_003)) / 1_000_003
    sample = agreed.where(place < share).select("_key", F.col("_label").cast("double").alias("_label"))

    @F.arrow_udf("binary")  # as lists of Python floats the sample would take eight times the memory
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in document_vectors(texts, vectors)], pa.binary())

    rows = (documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")
            .select("_key", "_label", pooled("_text").alias("_x")).collect())
    rows.sort(key=lambda r: (r[0], r[2]))
    if not rows:
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), 0.0)
    x = np.frombuffer(b"".join(r[2] for r in rows), np.float32).reshape(-1, FEATURES)
    return fit_network(x.astype(float), np.array([r[1] for r in rows]), vectors)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text has label 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)
