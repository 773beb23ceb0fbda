import os

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.token_files import Block, WordEncoder, pack_block, read_token_files, with_starts, write_token_files

ODD = ["", None, "Plain text, isn't it?\n\nYES 12", "a<|endoftext|>b  ", "x" * 700, "\x1c\x1d a\x85b c d e\t\r\n x", "日本語テキスト 🎉🎉 é ́a ΑΣ Σ",
       "".join(map(chr, range(1, 0x2000))), "same", "same"]


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_files_hold_the_ids_of_all_documents_in_key_order(spark, tmp_path):
    rows = list(zip([9, 4, -3, 12, 700, 8, 1, 0, 5, 5], ODD)) + [(None, "no key")] + [(1000 + i, f"word{i} " * (i % 50)) for i in range(300)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, ids string").repartition(4)
    write_token_files(docs, str(tmp_path / "out"), vocabulary(), 2)
    out = with_starts(read_token_files(spark, str(tmp_path / "out"))).orderBy("start").collect()
    coder = Tokenizer.from_str(vocabulary())
    start = 0
    for got, (key, text) in zip(out, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got.key, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (key, start, ids)
        start += len(ids)


def test_words_encoded_in_runs_keep_their_own_ids():
    odd = ["", "\u0130stanbul", "\u0958\u0958", "e\u0301", "\u0301a", "it's", "it'", "...", "a</w>", "x<|endoftext|>", "\u65e5\u672c\u8a9e", "9a", "a9.", "\u03a3", "A\u03a3,"]
    plain = [a + b + c for a in ("Tree", "\u00e9t\u00e9", "on", "ABC") for b in map(chr, range(97, 123)) for c in ("", ".", "$$$", "'", "</")]
    coder, alone = WordEncoder(vocabulary()), Tokenizer.from_str(vocabulary())
    for words in (plain, odd, plain + odd):
        out = coder.encode_words(words)
        assert {w: np.frombuffer(ids, "<u2").tolist() for w, ids in out.items()} == {w: alone.encode(w, add_special_tokens=False).ids for w in words}


def test_index_finds_every_key_and_no_other():
    rng = np.random.default_rng(6)
    keys = np.unique(rng.integers(-(2**60), 2**60, 20_000))
    ids = [np.array([k % 999, i % 7], "<u2").tobytes() for i, k in enumerate(keys)]
    block = Block(pack_block(0, 0, keys.tolist(), ids) + b"\n")
    for i in range(0, len(keys), 37):
        assert block.find(int(keys[i])).tobytes() == ids[i]
    assert len(block.checks) == len(keys) and sorted(block.first.tolist()) == list(range(len(keys)))
    assert all(block.find(int(k) + 1) is None for k in keys[:300] if k + 1 not in keys)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "out"), vocabulary(), 2)
    assert with_starts(read_token_files(spark, str(tmp_path / "out"))).count() == 0
