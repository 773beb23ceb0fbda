"""Token-id files: documents as raw 16-bit ids in key order, with constant-time access by key.

A file holds blocks. A block is a line-feed-terminated record with, in this order:

- header: magic ``TOKB``, then as 64-bit integers the range and place of the block in the whole order,
  the counts of documents, of index slots and of ids, and the payload's size in bytes
- the documents' keys (64 bits each; the least value stands for a missing key) and where each one's ids start
- the index, a minimal perfect hash of the block's distinct keys: levels of bits, each with its length;
  a key's slot is the number of bits set before its own, on the first level where its bit is set.
  A slot stores 16 bits of the key's hash and the number of its first document
- the ids of all documents, 16 bits each

Spark writes and reads the files, so they can lie in any store that it reaches, and a task that is run
again leaves no partial file.
"""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.key_order import FIRST, in_ranges, order_of, range_bounds, range_number
from shelfwise.llm.wordhash import mix

MAGIC = b"TOKB"
HEADER = struct.Struct("<4s6q")
BLOCK_IDS = 1 << 22
CACHED_WORDS = 800_000
CACHED_WORD_CHARS = 64
RUN_WORDS = 500
DOCUMENTS = "range long, block long, key long, local_start long, n_tokens long, ids binary"


class WordEncoder:
    """Ids of whole texts from a vocabulary that drops white space, so that words encode on their own."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token files hold 16-bit ids; this vocabulary has more")
        self.cache: dict[str, bytes] = {}
        tokens, suffix = self.tokenizer.get_vocab(), json.loads(vocabulary)["model"].get("end_of_word_suffix")
        self.closes = np.zeros(1 << 16, bool)  # ids that end a piece of text
        if suffix and all(c + suffix in tokens for c in ByteLevel.alphabet()):
            self.closes[[i for token, i in tokens.items() if token.endswith(suffix)]] = True

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word. Words of letters are one piece of text, with closing marks two, so many can be encoded in one run.

        No word has fewer pieces than that; a run with more of them than expected is encoded word by word."""
        groups: tuple[list[str], ...] = ([], [], [])
        for w in words:
            body = w.rstrip(string.punctuation)
            groups[1 + (len(body) < len(w)) if body.isalpha() else 0].append(w)
        out, alone = {}, groups[0]
        for pieces in (1, 2):
            runs = [groups[pieces][i: i + RUN_WORDS] for i in range(0, len(groups[pieces]), RUN_WORDS)]
            for run, coded in zip(runs, self.tokenizer.encode_batch_fast([" ".join(r) for r in runs], add_special_tokens=False)):
                ids = np.array(coded.ids, "<u2")
                ends = np.flatnonzero(self.closes[ids]) + 1
                if len(ends) != pieces * len(run):
                    alone += run
                    continue
                data, cuts = ids.tobytes(), [0, *(2 * ends[pieces - 1:: pieces]).tolist()]
                out.update((w, data[a:b]) for w, a, b in zip(run, cuts, cuts[1:]))
        coded = self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        out.update((w, np.array(c.ids, "<u2").tobytes()) for w, c in zip(alone, coded))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        found = [list(map(self.cache.get, words)) for words in cut]
        gaps = [[i for i, ids in enumerate(row) if ids is None] for row in found]
        coded = self.encode_words(list({words[i] for words, row in zip(cut, gaps) for i in row}))
        for words, row, missing in zip(cut, found, gaps):
            for i in missing:
                row[i] = coded[words[i]]
        if len(self.cache) + len(coded) > CACHED_WORDS:
            self.cache.clear()
        self.cache.update((w, ids) for w, ids in coded.items() if len(w) <= CACHED_WORD_CHARS)
        return [b"".join(row) for row in found]


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def level_places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def key_checks(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys.astype(np.int64).view(np.uint64)) >> np.uint64(48)).astype("<u2")


def build_index(keys: np.ndarray) -> bytes:
    """Minimal perfect hash of distinct ``keys`` to their positions."""
    levels, slots, at = [], [], np.arange(len(keys))
    while len(at):
        size = 2 * len(at)
        places = level_places(keys[at], len(levels), size)
        alone = np.bincount(places, minlength=size)[places] == 1
        bits = np.zeros(size, bool)
        bits[places[alone]] = True
        slots.append(at[alone][np.argsort(places[alone])])
        levels.append(struct.pack("<q", size) + np.packbits(bits).tobytes())
        at = at[~alone]
    found = np.concatenate(slots) if slots else at
    return struct.pack("<q", len(levels)) + b"".join(levels) + key_checks(keys[found]).tobytes() + found.astype("<u4").tobytes()


def pack_block(range_number: int, block: int, keys: list[int], ids: list[bytes]) -> bytes:
    key_array = np.array(keys, "<i8")
    starts = np.concatenate(([0], np.cumsum([len(i) // 2 for i in ids]))).astype("<i8")
    distinct, first = np.unique(key_array, return_index=True)
    distinct, first = distinct[distinct != FIRST], first[distinct != FIRST]
    index = build_index(distinct)
    body = key_array.tobytes() + starts.tobytes() + first.astype("<u4").tobytes() + index + b"".join(ids)
    return HEADER.pack(MAGIC, range_number, block, len(keys), len(distinct), int(starts[-1]), len(body)) + body


class Block:
    """One block, read in place."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        magic, self.range, self.block, n, slots, n_ids, size = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError("not a token block")
        at += HEADER.size
        self.end = at + size + 1  # with the line feed

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        self.keys, self.starts, first = take("<i8", n), take("<i8", n + 1), take("<u4", slots)
        self.levels = []
        before = 0
        for _ in range(int(take("<q", 1)[0])):
            length = int(take("<q", 1)[0])
            bits = np.unpackbits(take("u1", -(-length // 8)), count=length)
            self.levels.append((length, bits, before + np.cumsum(bits) - bits))
            before += int(bits.sum())
        self.checks, self.first = take("<u2", slots), first[take("<u4", slots)]
        self.ids = take("<u2", n_ids)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.starts[i]: self.starts[i + 1]]

    def find(self, key: int) -> np.ndarray | None:
        """Ids of the first document with ``key``; None where the stored check shows that there is none."""
        one = np.array([key])
        for level, (length, bits, rank) in enumerate(self.levels):
            place = level_places(one, level, length)[0]
            if bits[place]:
                slot = rank[place]
                at = self.first[slot]
                return self.document(at) if self.checks[slot] == key_checks(one)[0] and self.keys[at] == key else None
        return None


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts (null: empty), end each with ``end_id`` and write them in ascending key order.

    Rows without a key come first; rows with equal keys are ordered by text. An empty table writes no block."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = word_encoder(vocabulary), np.array([end_id], "<u2").tobytes()
        keys, ids, size, place, number = [], [], 0, 0, 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                number = part.column(0)[0].as_py()
                coded = coder.encode(part.column(2).to_pylist())
                keys += part.column(1).to_pylist()
                ids += [c + end for c in coded]
                size += sum(map(len, coded)) // 2
                if size > BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([pack_block(number, place, keys, ids)], pa.binary())], ["block"])
                    keys, ids, size, place = [], [], 0, place + 1
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array([pack_block(number, place, keys, ids)], pa.binary())], ["block"])

    bounds = range_bounds(docs, key)
    rows = docs.select(range_number(key, bounds).cast("int").alias("_range"), order_of(key).alias("_order"), F.coalesce(text, F.lit("")).alias("text"))
    blocks = in_ranges(rows, bounds, "_order", "text").mapInArrow(encode, "block binary")
    blocks.select(F.col("block").cast("string")).write.text(path, lineSep="\n")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files in ``path``: its key, place (``range``, ``block``, ``local_start`` within the
    block), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                data, at = memoryview(value.as_buffer()), 0
                while at < len(data):
                    block = Block(data, at)
                    at, n = block.end, len(block.keys)
                    ids = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(block.starts * 4), pa.py_buffer(block.ids.astype("<u4"))])
                    keys = pa.array(block.keys, mask=block.keys == FIRST)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block.range)), pa.array(np.full(n, block.block)), keys, pa.array(block.starts[:-1]),
                                                      pa.array(np.diff(block.starts)), ids.cast(pa.binary())], DOCUMENTS.replace(",", "").split()[::2])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(unpack, DOCUMENTS)


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids before a document in the whole order. Reads ``documents`` twice."""
    sizes = documents.groupBy("range", "block").agg(F.sum("n_tokens").alias("size"))
    # One row per block of about BLOCK_IDS ids.
    before = F.sum("size").over(Window.orderBy("range", "block")) - F.col("size")
    return (documents.join(sizes.select("range", "block", before.alias("before")), ["range", "block"])
            .withColumn("start", F.col("before") + F.col("local_start")))
