import duckdb
import pytest

from shelfwise.llm.divergence import PIECE_BYTES, SOURCE_DIVERGENCE_SQL, source_divergence, term_lists
from tests.compare import assert_same_rows

WORDS = ["Apple", "apple", "pear", "été", "ÉTÉ", "naïve", "日本語", "x1y", "it's", "plum"]


def compare(spark, docs):
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert_same_rows(source_divergence(docs), con, SOURCE_DIVERGENCE_SQL)


def test_small_tables_with_odd_rows(spark):
    """Made-up documents: nulls everywhere, empty texts, repeated rows, a language without terms, ties and clashing columns."""
    rows = [(i, " ".join(WORDS[(i * k) % 10] for k in range(i % 23)), ["en", "de", None][i % 3], ["a", "b", "c", "", None][i % 5]) for i in range(300)]
    rows += [(None, None, None, None), (1, "apple", "en", "a"), (1, "apple", "en", "a"), (7, "", "fr", "a"), (8, "12 !", "fr", "b"), (9, "rare", "fr", None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, n int").repartition(7)
    compare(spark, docs)
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, root, scale):
    compare(spark, spark.read.parquet(f"{root}/../{scale}/documents.parquet"))


def test_long_texts_are_cut_between_terms():
    text = b"word " * (PIECE_BYTES // 2) + b"y" * (2 * PIECE_BYTES) + b" Z"
    pieces = list(term_lists(text))
    assert len(pieces) > 3 and [t for p in pieces for t in p] == text.lower().split()
