import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.langid import UNDETERMINED, learn_dictionaries, predict_language

# Made-up word lists for the test, one per invented language.
VOCABULARY = {"aa": ["torven", "malik", "sundor", "ekta", "brin"], "bb": ["qufe", "xilozo", "wapu", "yiki", "zezu"]}


def sentence(lang, rng, n=40):
    return " ".join(rng.choice(VOCABULARY[lang], n))


def test_held_out_texts_get_their_language(spark):
    rng = np.random.default_rng(1)
    rows = [(i, sentence(lang, rng), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = learn_dictionaries(texts.where("doc_id < 60"))
    out = texts.where("doc_id >= 60").select("lang", predict_language(F.upper("text"), learned).alias("p")).collect()
    assert all(r.lang == r.p.lang and r.p.score > 0.9 for r in out)


def test_nulls_letterless_texts_and_nothing_learned(spark):
    texts = spark.createDataFrame([(1, None, "aa"), (2, "12 + 3", "aa"), (3, "malik", None), (None, "brin", "aa")], "doc_id long, text string, lang string")
    learned = learn_dictionaries(texts)
    out = {r[0]: r[1] for r in texts.select("doc_id", predict_language(F.col("text"), learned).lang).collect()}
    assert out == {1: UNDETERMINED, 2: UNDETERMINED, 3: "aa", None: "aa"}
    assert learn_dictionaries(texts.limit(0)) == {}
    assert {r[0] for r in texts.select(predict_language(F.col("text"), {}).lang).collect()} == {UNDETERMINED}
