import numpy as np
import pyarrow as pa

from shelfwise.llm.fingerprints import bin_values, compare_with_edits, likeness, swap_second_half


def test_likeness_follows_the_share_of_common_shingles():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(3000)]
    for share in (0.0, 0.3, 0.7, 1.0):
        estimates = []
        for _ in range(20):
            a, b = rng.choice(words, 600).tolist(), rng.choice(words, 600).tolist()
            b[: int(600 * share)] = a[: int(600 * share)]
            sets = [{tuple(t[i: i + 5]) for i in range(596)} for t in (a, b)]
            (x, y), full = bin_values(pa.array([" ".join(a), " ".join(b)]))
            estimates.append(likeness(x[None], y[None], full[:1], full[1:])[0] - len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
        assert abs(np.mean(estimates)) < 0.03


def test_next_documents_follow_key_order(spark):
    texts = {7: "b" * 9, 3: "déjà vu", -5: None, 900: "one two three four five six", 12: "", 13: "x y"}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, _range int").repartition(3)
    out = {r.id: r for r in compare_with_edits(docs).collect()}
    order = sorted(texts)
    for key, following in zip(order, order[1:] + order[:1]):
        assert out[key].edited == swap_second_half(texts[key] or "", texts[following] or "")
        assert 0 <= out[key].near_edited <= 1 and 0 <= out[key].near_next <= 1
    assert len(out) == len(texts) and out[12].fingerprint == ""


def test_repeated_and_missing_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "same text"), (1, "same text"), (2, "same text")], "doc_id long, text string")
    out = compare_with_edits(docs).collect()
    assert len(out) == 4 and len({r.fingerprint for r in out if r.id}) == 1
    assert [r.edited for r in out if r.id is None] == ["a s"]
    assert compare_with_edits(docs.limit(0)).count() == 0
