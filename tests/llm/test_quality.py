import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm.quality import fit_quality, quality_score, word_slots, word_vectors


def corpus(spark, n=400):
    """Made-up documents: ordinary ones, and junk that shouts or repeats a word."""
    rng = np.random.default_rng(2)
    words = ["river", "stone", "walks", "under", "green", "light", "of", "the", "a", "and"]
    rows = []
    for i in range(n):
        own = rng.choice(words, 30).tolist()
        text = " ".join(own) if i % 4 else " ".join(w.upper() + "!!" for w in own) if i % 8 else " ".join([own[0]] * 30)
        rows.append((i, text, int(i % 4 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_accuracy(spark):
    rows = corpus(spark)
    model = fit_quality(rows, rows.where("doc_id % 3 > 0").select("doc_id", "quality"))
    held = rows.where("doc_id % 3 = 0").select("quality", quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score > 0.5) == r.quality for r in held]) > 0.97


def test_vectors_do_not_depend_on_partitions(spark):
    rows = corpus(spark, 80)
    assert np.allclose(word_vectors(rows.coalesce(1)), word_vectors(rows.repartition(5)))


def test_nulls_ties_and_empty_tables(spark):
    rows = corpus(spark, 80)
    odd = spark.createDataFrame([(None, None, 1), (1, "", 0), (2, None, None)], "doc_id long, text string, quality int")
    model = fit_quality(rows.union(odd), rows.union(odd).select("doc_id", "quality"))
    scores = [r[0] for r in odd.select(quality_score(F.col("text"), model)).collect()]
    assert len(set(scores)) == 1 and 0 <= scores[0] <= 1
    unfitted = fit_quality(rows.limit(0), odd.limit(0))
    assert {r[0] for r in rows.select(quality_score(F.col("text"), unfitted)).collect()} == {0.5}


def test_memory_of_long_texts(spark):
    """Made-up texts: hashing holds few copies of them, and workers get them a few MB at a time."""
    texts = pa.array(["a few words of text " * 500] * 200)
    tracemalloc.start()
    word_slots(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * texts.nbytes
    rows = corpus(spark, 40)
    fit_quality(rows, rows)

    @F.arrow_udf("long")
    def batch_rows(column: pa.Array) -> pa.Array:
        return pa.array([len(column)] * len(column))

    long_texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.concat("id", F.lit(" word")), 1000).alias("text"))
    assert max(r[0] for r in long_texts.select(batch_rows("text")).collect()) < 1000
