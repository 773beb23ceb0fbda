import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.line_dedup import CLASSES, EDITS, FILTER_BITS, MIN_CHARS, drop_repeated_lines, filter_size, letter_counts, line_keys
from shelfwise.llm.line_dedup import nearly_equal as close_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearly_equal(a, b):
    allowed = next(n for least, n in EDITS.items() if min(len(a), len(b)) >= least)
    return abs(len(a) - len(b)) <= allowed and edits(a, b) <= allowed


def brute_force(rows):
    home = {}
    for key, text in rows:
        for line in (text or "").split("\n"):
            if len(line) >= MIN_CHARS:
                home[line] = min(home.get(line, key), key)
    rank = {line: (key, -len(line), line) for line, key in home.items()}
    kept = {a for a in home if not any(rank[b] < rank[a] and nearly_equal(a, b) for b in home)}
    out = {}
    for key, text in rows:
        seen, lines = set(), []
        for line in (text or "").split("\n"):
            if len(line) < MIN_CHARS or line in kept and home[line] == key and line not in seen:
                lines.append(line)
            seen.add(line)
        out[key] = None if text is None else "\n".join(lines)
    return out


def test_kept_lines_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    pool = ["".join(rng.choice(list("abcdé "), rng.integers(15, 40))) for _ in range(60)]

    def changed(line):
        at, kind = int(rng.integers(len(line))), rng.integers(4)
        return [line, line[:at] + "X" + line[at:], line[:at] + line[at + 1:], line[:at] + "Y" + line[at + 1:]][kind]

    rows = [(i, "\n".join(changed(pool[k]) for k in rng.integers(0, 60, rng.integers(1, 9)))) for i in range(-5, 60)]
    rows += [(100, None), (101, ""), (102, "short\nshort\n\n" + pool[0] + "\n" + pool[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_lines string")
    out = drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in out} == brute_force(rows)
    assert all(r.n_lines - r.n_removed == (0 if r.text is None else len(r.text.split("\n"))) or r.text == "" for r in out)


def test_lines_several_edits_apart(spark):
    """Made-up lines, each with one copy of one to six edits, at all lengths around which the cuts change."""
    rng = np.random.default_rng(12)
    rows = []
    for i, length in enumerate([n for least in CLASSES for n in range(max(MIN_CHARS, least - 4), least + 5)] * 9):
        line = copy = "".join(rng.choice(list("abcdefghijklé "), length))
        for _ in range(rng.integers(1, 7)):
            at, kind = int(rng.integers(len(copy))), int(rng.integers(3))
            copy = copy[:at] + ["", "X", "Y" + copy[at]][kind] + copy[at + 1:]
        rows += [(i, line), (10_000 + i, copy)]
    first = dict(rows)
    expected = {k: "" if k >= 10_000 and len(t) >= MIN_CHARS and nearly_equal(first[k - 10_000], t) else t for k, t in rows}
    assert {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == expected
    assert sum(not t for t in expected.values()) > 200


def test_rows_without_key_repeated_rows_and_empty_table(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(None, line), (3, line), (3, line), (4, line + "!")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.text) for r in drop_repeated_lines(docs).collect()) == [("3", line), ("3", line), ("4", ""), ("None", line)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_many_lines_with_one_beginning(spark):
    """Made-up lines that share their first 60 characters and their last 30, some of them one edit from another."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(3000):
        middle = " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(12))
        rows.append((i, "the same licence header stands at the start of all lines of " + middle + " and the same words close them"))
    rows += [(10_000 + i, rows[i][1].replace("licence", "license")) for i in range(0, 3000, 100)]
    out = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {k: "" if k >= 10_000 else t for k, t in rows}


def test_an_edit_changes_two_bits_of_the_letter_counts_at_most(spark):
    """Made-up lines with up to 25 of one letter, so that its number starts again, and one letter replaced or dropped."""
    rows = [("e" * n + "t", changed) for n in range(1, 26) for changed in ("e" * (n - 1) + "ot", "e" * (n - 1) + "t", "e" * n + "tx")]
    bits = F.bit_count(letter_counts(F.col("a")).bitwiseXOR(letter_counts(F.col("b"))))
    assert [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(bits).collect()] == [2, 1, 0] * 25


def test_two_lines_are_compared_once_however_many_windows_they_share(spark):
    text = "the quick brown fox jumps over the lazy dog near the old river bank"
    rows = spark.createDataFrame([(1, text), (2, text.replace("lazy", "lazier"))], "_key long, line string")
    placed = rows.select("_key", "line", F.length("line").alias("n"), letter_counts(F.col("line")).alias("letters"), line_keys(F.col("line")).alias("pieces"))
    placed = placed.withColumn("piece", F.explode("pieces"))
    a, b = placed.where("_key = 1").alias("a"), placed.where("_key = 2").alias("b")
    shared = a.join(b, F.col("a.piece") == F.col("b.piece"))
    assert shared.count() > 1
    assert shared.where(close_lines("a", "b")).count() == 1


def test_the_filter_of_few_values_is_small():
    assert filter_size(1000) <= 1 << 15
    assert filter_size(10**9) == FILTER_BITS
