"""Byte-level BPE encoding and decoding that proposes tokens first and merges only where needed.

A word's tokens are proposed by greedy longest match. A token sequence is what BPE would produce
exactly when every adjacent pair is: the merges that built the two tokens are replayed backwards,
for all pairs of a batch at once, looking for a merge across the border that would have come first.
Only words with a failing pair go through the merge loop. Words are cached per Python worker.

Null texts encode as empty texts. Special tokens of the vocabulary file found in a text become
their own ids. Ids are exactly those of the vocabulary's reference encoder.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import text_slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 800_000
CACHED_WORD_CHARS = 64
SHORT_WORD = 24  # bytes up to which a plain scan beats a heap
NEVER = 1 << 60
RESULT = "struct<ids: binary, decoded: string>"


def byte_symbols() -> dict[str, int]:
    """The printable characters that vocabulary files use for the 256 byte values."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file (JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        # Tokens are numbered by age: the 256 bytes, then one per merge.
        tokens = [bytes([b]) for b in range(256)]
        self.age = {t: i for i, t in enumerate(tokens)}
        self.left, self.right = list(range(256)), list(range(256))
        for merge in spec["model"]["merges"]:
            a, b = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.age[a + b] = len(tokens)
            tokens.append(a + b)
            self.left.append(self.age[a])
            self.right.append(self.age[b])
        self.merged = {(a, b): i for i, (a, b) in enumerate(zip(self.left, self.right)) if i >= 256}
        self.left, self.right = np.array(self.left), np.array(self.right)
        keys = self.left[256:] * len(tokens) + self.right[256:]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ages = keys[order], order + 256
        self.ids = np.array([ids[t] for t in tokens], "<u4")
        self.longest: dict[bytes, int] = {}  # of the tokens that begin with these bytes
        for t in tokens:
            for start in (t[:1], t[:3]):
                self.longest[start] = max(self.longest.get(start, 0), len(t))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        in_order = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.token_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.token_ends = np.cumsum([len(t) for t in in_order])
        self.token_sizes = np.diff(self.token_ends, prepend=0)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def propose(self, word: bytes) -> list[int]:
        age, longest, out, at, n = self.age, self.longest, [], 0, len(word)
        while at < n:
            end = min(n, at + (longest.get(word[at: at + 3]) or longest[word[at: at + 1]]))
            while (found := age.get(word[at:end])) is None:
                end -= 1
            out.append(found)
            at = end
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves tokens ``a`` and ``b`` side by side, for arrays of pairs."""
        good = np.ones(len(a), bool)
        live, until = np.arange(len(a)), np.full(len(a), len(self.left) + 1)
        while len(live):
            keys = a * len(self.left) + b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == keys) & (self.pair_ages[at] < until)
            good[live[crossed]] = False
            on = ~crossed & (np.maximum(a, b) >= 256)
            live, a, b = live[on], a[on], b[on]
            # Undo the younger edge token. Equal merges run from left to right, so on a tie the right one is younger.
            undo_a = a > b
            until = np.where(undo_a, a, b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: apply the oldest possible merge, leftmost first, until none is left."""
        token, n, merged = list(word), len(word), self.merged
        if n <= SHORT_WORD:
            while len(token) > 1:
                ages = [merged.get(pair, NEVER) for pair in zip(token, token[1:])]
                if (m := min(ages)) == NEVER:
                    break
                i = ages.index(m)
                token[i: i + 2] = [m]
            return token
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i) for i in range(n - 1) if (m := self.merged.get((token[i], token[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            m, i = heapq.heappop(heap)
            j = after[i]
            if token[i] is None or j >= n or self.merged.get((token[i], token[j])) != m:
                continue
            token[i], token[j], after[i] = m, None, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (x := self.merged.get((m, token[after[i]]))) is not None:
                    heapq.heappush(heap, (x, i))
            if before[i] >= 0 and (x := self.merged.get((token[before[i]], m))) is not None:
                heapq.heappush(heap, (x, before[i]))
        return [t for t in token if t is not None]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words as little-endian unsigned 32-bit integers."""
        if not words:
            return {}
        raw = [w.encode() for w in words]
        proposed = list(map(self.propose, raw))
        first = np.concatenate(([0], np.cumsum([len(p) for p in proposed])))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, first[-1])
        inner = np.ones(len(flat), bool)
        inner[first[1:] - 1] = False
        pairs = np.flatnonzero(inner)
        failing = pairs[~self.compatible(flat[pairs], flat[pairs + 1])]
        ids = self.ids[flat].tobytes()
        out = {w: ids[4 * a: 4 * b] for w, a, b in zip(words, first[:-1].tolist(), first[1:].tolist())}
        for i in np.unique(np.searchsorted(first, failing, "right") - 1).tolist():
            out[words[i]] = self.ids[self.merge(raw[i])].tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special else [text]
            cut.append([WORDS.findall(p) if i % 2 == 0 else p for i, p in enumerate(parts)])
        seen = set(chain.from_iterable(p for parts in cut for p in parts[::2]))
        new = [w for w in seen if w not in self.cache]
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache, new = {}, list(seen)
        self.cache.update(self.encode_words(new))
        find = self.cache.__getitem__
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        out = [b"".join(b"".join(map(find, p)) if i % 2 == 0 else special[p] for i, p in enumerate(parts)) for parts in cut]
        for w in new:
            if len(w) > CACHED_WORD_CHARS:
                del self.cache[w]
        return out

    def decode(self, encoded: list[bytes]) -> list[str]:
        """Texts of many id strings; bytes that aren't UTF-8 become replacement characters."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        sizes = self.token_sizes[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data = self.token_bytes[np.repeat(self.token_ends[ids] - ends[1:], sizes) + np.arange(ends[-1])].tobytes()
        cuts = ends[np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64)))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """One codec per Python worker, so that its cache of words serves all batches."""
    return BytePairCodec(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's text; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.

    It is read where the job is planned and travels with the function, so tasks open no local files."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def bpe_round_trip(text: Column, vocabulary: str) -> Column:
    """``ids`` (little-endian unsigned 32-bit integers) of a text, and the text decoded from them."""

    @F.arrow_udf(RESULT)
    def round_trip(texts: pa.Array) -> pa.Array:
        own, ids, decoded = codec(vocabulary), [], []
        for part in text_slices(texts):
            encoded = own.encode([t or "" for t in part.to_pylist()])
            ids += encoded
            decoded += own.decode(encoded)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return round_trip(text)
