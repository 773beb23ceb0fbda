import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.packing import CAPACITY, Packer, SpacedEncoder, pack_documents

ODD = ["", None, " ", "  a", "a  b ", "x \n y", "end.\n\nStart it's", " x  y", "a<|endoftext|> b <|endoftext|>", "\x1c \x1d", "日本語 🎉🎉 é", "same", "same"]


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def padding(rows):
    """Unused share of all sequences, after checks that they are gapless and not too long."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r[5]].append((r[6], r[2]))
    padded = used = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= CAPACITY
        used += at
        padded += at if at & (at - 1) == 0 else CAPACITY
    return 1 - used / padded


def test_all_ids_are_packed_once(spark):
    rng = np.random.default_rng(2)
    rows = [*enumerate(ODD), (None, "no key"), (5, "x \n y")] + [(100 + i, "made up text, word%d. " % i * int(rng.integers(0, 700))) for i in range(150)]
    rows.append((99, "one very long text " * 60_000))
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, length int").repartition(5)
    out = [tuple(r) for r in pack_documents(docs, vocabulary(), 1).collect()]
    assert padding(out) < 0.02
    coder, expected, found = Tokenizer.from_str(vocabulary()), defaultdict(list), defaultdict(dict)
    for key, text in rows:
        expected[key].append(np.array(coder.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
    for key, start, length, ids, doc_tokens, *_ in out:
        assert len(ids) == 4 * length
        found[key, doc_tokens].setdefault(start, []).append(ids)
    for key, texts in expected.items():
        for text in set(texts):
            pieces = found.pop((key, len(text) // 4))
            assert [len(p) for p in pieces.values()] == [texts.count(text)] * len(pieces)
            assert b"".join(p[0] for _, p in sorted(pieces.items())) == text
    assert not found
    assert pack_documents(docs.limit(0), vocabulary(), 1).count() == 0


def test_little_padding_at_any_length():
    rng = np.random.default_rng(5)
    for most in (3, 60, 700, 2047, 9000):
        packer = Packer(0)
        sizes = rng.integers(1, most + 1, 3000)
        for i, n in enumerate(sizes.tolist()):
            packer.add(i, bytes(4 * n))
        packer.close()
        assert sum(r[2] for r in packer.rows) == sizes.sum() and padding(packer.rows) < 0.02


def test_words_encode_as_in_whole_texts():
    coder, whole = SpacedEncoder(vocabulary()), Tokenizer.from_str(vocabulary())
    texts = [t or "" for t in ODD] + ["".join(map(chr, range(1, 0x3100))), " ".join(map(chr, range(0x21, 0x3100))), "don't. ' 's (a) " + "z" * 300 + " 12ab3\t4\n"]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
