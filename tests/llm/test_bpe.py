import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.bpe import BytePairCodec, bpe_round_trip, read_vocabulary

ODD = [
    "", " ", "This is plain text, isn't it?\n\nYes.", "a<|endoftext|>b  ", "x" * 3000, " " * 500 + "a", "aaaa" * 77 + " abababab" * 9,
    "\x1c\x1d a\x85b c d\n\n\r\n x", "日本語テキスト 🎉🎉 é́", "".join(map(chr, range(1, 0x3000))), "=-" * 400,
    " ".join(f"a{chr(i)}1" for i in range(1, 0xD7FF, 7)),
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_text_equal_the_reference_encoder(reference):
    codec = BytePairCodec(read_vocabulary())
    for text, ids in zip(ODD, codec.encode(ODD)):
        expected = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode([ids]) == [reference.decode(expected, skip_special_tokens=False)]


def test_random_words_equal_the_reference_encoder(reference):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("theranoingESTlyüç '1.,#"), rng.integers(1, 30))) for _ in range(5000)]
    got = BytePairCodec(read_vocabulary()).encode(words)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [e.ids for e in reference.encode_batch(words, add_special_tokens=False)]


def test_column_handles_null_texts_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "two words", None)], "doc_id long, text string, ids string")
    out = {r.doc_id: r for r in rows.select("doc_id", bpe_round_trip(F.col("text"), read_vocabulary()).alias("c")).collect()}
    assert (bytes(out[1].c.ids), out[1].c.decoded, out[3].c.decoded) == (b"", "", "two words")
    assert rows.limit(0).select(bpe_round_trip(F.col("text"), read_vocabulary())).count() == 0
