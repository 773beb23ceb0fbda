import numpy as np

from shelfwise.llm.repeats import LENGTH, common_prefix_groups, remove_repeats


def brute_force(rows):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LENGTH + 1):
            if data[i: i + LENGTH] in seen:
                gone[i: i + LENGTH] = True
            seen.add(data[i: i + LENGTH])
        out[key] = bytes(np.frombuffer(data, np.uint8)[~gone]), int(np.diff(np.append(0, gone.astype(int))).clip(0).sum())
    return out


def test_suffix_groups_share_their_prefix():
    codes = np.random.default_rng(1).integers(1, 4, 3000)
    for length in (1, 2, 5, 9):
        group = common_prefix_groups(np.append(codes, [0] * length), length)[: len(codes) - length]
        prefixes = {}
        for i, g in enumerate(group.tolist()):
            prefixes.setdefault(tuple(codes[i: i + length]), set()).add(g)
        assert all(len(g) == 1 for g in prefixes.values()) and len(set(group.tolist())) == len(prefixes)


def test_removed_bytes_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    letters = list("abcdefgh é ")
    passages = ["".join(rng.choice(letters, n)) for n in (60, 98, 99, 100, 101, 150, 400, 900)]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rng.integers(1, 5)):
            p = passages[rng.integers(8)]
            a, b = sorted(rng.integers(0, len(p), 2)) if rng.integers(2) else (0, len(p))
            parts += [p[a:b], "".join(rng.choice(letters, rng.integers(0, 80)))]
        rows.append((i * 7 - 50, "".join(parts)))
    rows += [(1000, None), (1001, ""), (1002, "ab" * 300), (1003, "ab" * 120 + "c"), (1004, "x" * 99), (1005, rows[3][1]), (1006, "\x00" * 205)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(5)
    out = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(docs).collect()}
    assert out == brute_force(rows)


def test_missing_and_repeated_keys_and_empty_table(spark):
    text = "".join(np.random.default_rng(2).choice(list("abcdefgh"), 150))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "other" + text)], "doc_id long, text string")
    out = sorted((str(r.doc_id), r.n_bytes - len(r.kept)) for r in remove_repeats(docs).collect())
    assert out in ([("1", 0), ("1", 0), ("1", 150), ("None", 150)], [("1", 0), ("1", 150), ("1", 150), ("None", 150)])
    assert remove_repeats(docs.limit(0)).count() == 0
