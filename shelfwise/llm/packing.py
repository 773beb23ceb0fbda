"""Documents packed into training sequences of a fixed number of tokens, by harmonic classes.

Class k takes pieces of at most 1/k of a sequence, and each of its sequences holds exactly k of them. A document's full
sequences come first. What is left is a piece of its class if k pieces as long as it would leave no more than
MAX_GAP tokens unused; otherwise as much as fills class k + 1 exactly is cut off, and the rest is placed by the same
rule. So a document is cut a few times, and sequences are nearly full.

Every task packs its own documents and holds less than one sequence of each class. At its end it lays the pieces
of unfinished sequences end to end and cuts them into full ones; the last tokens become sequences whose lengths
are powers of two, which need no padding.

A null text is empty, so its document is the end id alone. Repeated rows and rows without a key are packed like all
others. Which documents share a sequence depends on how rows are dealt to tasks and on their order there; a task that
is run again packs the same way as long as it gets its rows in the same order, as from files.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import text_slices

CAPACITY = 2048
MAX_GAP = CAPACITY // 32
ID_BYTES = 4
CACHED_WORDS = 1_500_000
CACHED_WORD_CHARS = 64
RUN_WORDS = 500
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class SpacedEncoder:
    """Ids of whole texts from a byte-level vocabulary, with a cache of what stands between spaces.

    Such a vocabulary never joins anything across a space that a visible character follows. Texts with other
    spaces are encoded as they are."""

    loose_space = re.compile(r" (?:\s|$)")

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        space = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(" ")[0][0]
        tokens = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(tokens.values()) + 1, bool)  # ids that begin with a space
        self.opens[[i for token, i in tokens.items() if token.startswith(space)]] = True
        self.marks = dict(zip(string.punctuation, self.encode_whole(list(string.punctuation))))
        self.cache: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(c.ids, "<u4").tobytes() for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that each follow a space, many in one run; each word has one id that begins with its space.

        A mark after letters has an id of its own, so such words are put together from both."""
        marked = {w: w[:-1] for w in words if w[-1] in self.marks and w[:-1].isalpha()}
        out, alone = {}, [w for w in {marked.get(w, w) for w in words} if w not in self.cache]
        for at in range(0, len(alone), RUN_WORDS):
            run = alone[at: at + RUN_WORDS]
            data = self.encode_whole(["".join(" " + w for w in run)])[0]
            cuts = [*(ID_BYTES * np.flatnonzero(self.opens[np.frombuffer(data, "<u4")])).tolist(), len(data)]
            out.update((w, data[a:b]) for w, a, b in zip(run, cuts[:-1], cuts[1:], strict=True))
        out.update((w, (out.get(stem) or self.cache[stem]) + self.marks[w[-1]]) for w, stem in marked.items())
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        first, words = zip(*map(self.split, texts))
        seen = set().union(*words)
        new = [w for w in seen if w not in self.cache]
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache, new = {}, list(seen)
        self.cache.update(self.encode_words(new))
        find = self.cache.__getitem__
        out = [start + b"".join(map(find, rest)) for start, rest in zip(self.encode_whole(list(first)), words)]
        for w in new:
            if len(w) > CACHED_WORD_CHARS:
                del self.cache[w]
        return out

    def split(self, text: str) -> tuple[str, list[str]]:
        """What is encoded as it stands, and the words after it."""
        if self.loose_space.search(text):
            return text, []
        first, *words = text.split(" ")
        return first, words


@lru_cache(maxsize=2)
def spaced_encoder(vocabulary: str) -> SpacedEncoder:
    """One encoder per Python worker, so that its cache serves all batches."""
    return SpacedEncoder(vocabulary)


class Packer:
    """Places pieces (key, start, ids, doc_tokens) in sequences numbered from ``number``; finished rows gather in ``rows``."""

    def __init__(self, number: int):
        self.number, self.open, self.rows = number, {}, []

    def finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, doc_tokens in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((key, start, length, ids, doc_tokens, self.number, offset))
            offset += length
        self.number += 1

    def add(self, key: int | None, ids: bytes) -> None:
        n, start = len(ids) // ID_BYTES, 0
        while start < n:
            left = min(n - start, CAPACITY)
            k = CAPACITY // left
            if CAPACITY - k * left > MAX_GAP:
                k += 1
                left = CAPACITY // k
            pieces = self.open.setdefault(k, [])
            pieces.append((key, start, ids[ID_BYTES * start: ID_BYTES * (start + left)], n))
            if len(pieces) == k:
                self.finish(self.open.pop(k))
            start += left

    def close(self) -> None:
        """Pack the pieces of unfinished sequences end to end."""
        rest = [piece for _, pieces in sorted(self.open.items()) for piece in pieces]
        total, sequence = sum(len(ids) // ID_BYTES for _, _, ids, _ in rest), []
        size = room = self.next_size(total)
        for key, start, ids, doc_tokens in rest:
            while ids:
                part, ids = ids[: ID_BYTES * room], ids[ID_BYTES * room:]
                sequence.append((key, start, part, doc_tokens))
                start, room = start + len(part) // ID_BYTES, room - len(part) // ID_BYTES
                if not room:
                    self.finish(sequence)
                    total, sequence = total - size, []
                    size = room = self.next_size(total)
        self.open = {}

    @staticmethod
    def next_size(total: int) -> int:
        """A full sequence or, for fewer tokens, the greatest power of two among them."""
        return CAPACITY if total >= CAPACITY else 1 << total.bit_length() >> 1


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: its key, ``start`` among the document's ids, ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), the document's length ``doc_tokens`` with its end id, and its place in the packed
    sequences: ``sequence_id`` and ``offset``. ``vocabulary`` is the text of a byte-level vocabulary file."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end, packer = spaced_encoder(vocabulary), np.array([end_id], "<u4").tobytes(), Packer(TaskContext.get().partitionId() << 32)

        def finished() -> pa.RecordBatch:
            columns = zip(*packer.rows) if packer.rows else [[]] * len(schema)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                keys = batch.column(0).slice(at, len(part)).to_pylist()
                for k, ids in zip(keys, coder.encode([t or "" for t in part.to_pylist()])):
                    packer.add(k, ids + end)
                at += len(part)
                yield finished()
        packer.close()
        yield finished()

    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text))
    schema = pa.schema([(key, pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return rows.mapInArrow(pack, f"`{key}` long, {PIECES}")
