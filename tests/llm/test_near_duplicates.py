import re

import numpy as np
import pyarrow as pa

from corpus_pipeline import drop_near_copies
from shelfwise.llm.near_duplicates import connected_components, near_duplicates, parities, shingle_sets
from shelfwise.session import checkpoint_dir


def brute_force(rows, percent=85):
    """Smallest linked id of each document, from all pairs of shingle sets."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts(rng):
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = rng.choice(words, rng.integers(20, 300)).tolist()
        for _ in range(rng.integers(1, 9)):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = str(rng.choice(words))
            rows.append(" ".join(copy))
    return rows


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = made_up_texts(rng) + [None, "", " \n ", "one two", "One  TWO", "é x y", "tie tie tie tie tie tie tie", "tie tie tie tie tie"]
    rows = list(zip(rng.permutation(len(texts)).tolist(), texts))
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, component string")
    out = {r.doc_id: (r.n_shingles, r.component) for r in near_duplicates(docs).collect()}
    assert out == brute_force(rows)


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(100)]
    copies = [" ".join("x" if i in changed else w for i, w in enumerate(words)) for changed in ((), (30, 60), (20, 50, 80))]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {r.doc_id for r in drop_near_copies(spark, docs, "").collect()} == {0, 2}


def test_empty_table_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert {(r.doc_id, r.component) for r in near_duplicates(docs).collect()} == {(None, None), (1, 1), (2, 1)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    checkpoint_dir(spark)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    out = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_parity_bits_never_differ_more_than_the_sets():
    shingles, first = shingle_sets(pa.array([*made_up_texts(np.random.default_rng(6)), "", None, "one"]))
    sets = [set(shingles[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
    bits = [int.from_bytes(row.tobytes(), "little") for row in parities(shingles, first)]
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert (x ^ y).bit_count() <= len(a ^ b) and (a != b or x == y)


def test_large_group_of_near_copies(spark):
    """Copies with one to forty words replaced: some linked only through others, some not at all."""
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):
        copy = list(base)
        for at in rng.integers(0, len(copy), 1 + i % 40):
            copy[at] = f"x{rng.integers(1000)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component) for r in near_duplicates(docs).collect()} == brute_force(rows)
