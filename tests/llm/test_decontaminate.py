import numpy as np

from shelfwise.llm.decontaminate import with_leaks


def weighted_similarity(a, b):
    from collections import Counter

    a, b = (Counter(tuple(t[i: i + 5]) for i in range(len(t) - 4)) for t in (a, b))
    return (a & b).total() / (a | b).total()


def test_found_items_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(300)]
    items = [rng.choice(words, rng.integers(12, 60)).tolist() for _ in range(12)] + [["tie"] * 20]
    texts = []
    for i in range(60):
        text = rng.choice(words, rng.integers(0, 200)).tolist()
        passage = list(items[i % 13])
        if i % 3 == 1:
            passage[rng.integers(len(passage))] = "edited"
        if i % 3 == 2:
            passage = passage[2:]
        at = int(rng.integers(0, len(text) + 1))
        texts.append(text[:at] + (passage if i % 4 else passage[: len(passage) // 2]) + text[at:])
    texts += [item[:-cut] for item in items for cut in (1, 2)]
    expected = {(d, k) for d, text in enumerate(texts) for k, item in enumerate(items)
                if any(weighted_similarity(text[s: s + len(item)], item) >= 0.8 for s in range(max(1, len(text) - len(item) + 1)))}
    docs = spark.createDataFrame([(i, " ".join(t).upper(), 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, x.item_id) for r in with_leaks(docs, benchmark).collect() for x in r.leaks}
    assert found == expected and len(expected) > 20


def test_nulls_short_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, None), (2, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "a b c d e f"), (1, "a b"), (2, None), (3, "")], "item_id long, text string")
    out = {r.doc_id: [(x.item_id, x.first_word, x.similarity) for x in r.leaks] for r in with_leaks(docs, benchmark).collect()}
    assert out == {None: [(None, 0, 1.0)], 1: [], 2: []}
    assert {len(r.leaks) for r in with_leaks(docs, benchmark.limit(0)).collect()} == {0}
    assert with_leaks(docs.limit(0), benchmark).count() == 0
