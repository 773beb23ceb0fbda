"""Repeated and nearly repeated lines, by a segment-partition edit join. DataFrame functions only.

Two lines of 40 or more characters are nearly equal at up to four edits, shorter ones at up to three or two
(EDITS; the shorter line counts). A line is cut into one segment more than it may have edits, half of them
counted from its start and half from its end. Then one segment is whole in both lines and has no more edits
between it and its end of the line than there are segments, so that it is displaced by no more than these. A
line is indexed by windows of each segment, one for each such displacement. Where the windows lie depends on the
line's length class (CLASSES); a line just over a class's least length is also cut as those below it. Lines that
meet are compared by their lengths, then by how often common letters occur, and if both leave room by a banded
edit distance, once for each pair however many windows it shares. One nearly equal line that stays ahead of a line
is enough, so large groups make no pairs.

A line is known by the smallest key of the documents that hold it. Its copies elsewhere go, and so do later
ones in the same document. Of two nearly equal lines the one known from the smaller key stays; from the same
document the longer one, then the one first in the alphabet. Lines of under MIN_CHARS characters always stay.
Null texts and rows without a key stay as they are. Rows that repeat a key count as one document and get
the other columns of the row that comes first in their order.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import work_dir

MIN_CHARS = 20
EDITS = {40: 4, 32: 3, MIN_CHARS: 2}  # by least length; each length is one that step() leaves as it is
MAX_EDITS = max(EDITS.values())
CLASSES = (320, 160, 80, 60, 40, 32, 26, MIN_CHARS)  # least lengths; windows lie alike in all lines of a class
COUNTED = "etaonihsrldu"
FILTER_BITS = 1 << 25
BITS_PER_VALUE = 16


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def by_length(length: Column, value: Callable[[int], Column]) -> Column:
    """``value`` of the number of edits that a line of ``length`` characters may have."""
    first, *others = EDITS.items()
    chosen = F.when(length >= first[0], value(first[1]))
    for least, edits in others:
        chosen = chosen.when(length >= least, value(edits))
    return chosen


def windows(line: Column, base: int) -> list[Column]:
    """Hashes of the windows of a line's segments, cut as for lines of at least ``base`` characters."""
    edits = next(n for least, n in EDITS.items() if base >= least)
    size, keys = base // (edits + 1), []
    for part in range(edits + 1):
        before = min(part, edits - part)
        for moved in range(before + 1):
            start = size * before + moved + 1 if part == before else -(size * (before + 1) + moved - before)
            keys.append(F.xxhash64(F.substring(line, start, size - before), F.lit(part), F.lit(base)))
    return keys


def line_keys(line: Column) -> Column:
    """Windows of the line's own length class and, if it is just over its least length, also those of the class below."""
    length, own, also = F.length(line), None, F.array().cast("array<bigint>")
    for base, below in zip(CLASSES, (*CLASSES[1:], None)):
        keys = F.array(*windows(line, base))
        own = F.when(length >= base, keys) if own is None else own.when(length >= base, keys)
        if below:
            also = F.when(length.between(base, base + MAX_EDITS - 1), F.array(*windows(line, below))).otherwise(also)
    return F.when(F.size(also) > 0, F.concat(own, also)).otherwise(own)


def letter_counts(line: Column) -> Column:
    """How often each of the COUNTED letters occurs, in five bits each of one number.

    A number of letters is coded so that one letter more or less changes one bit (it starts again after ten). An edit
    changes two of these numbers by one at most, and so two bits."""
    code = F.lit(0).cast("long")
    for i, c in enumerate(COUNTED):
        n = F.length(line) - F.length(F.replace(line, F.lit(c), F.lit("")))
        bits = F.call_function("shiftright", F.lit(0b1111100000), n % 10).bitwiseAND(F.lit(0b11111))
        code = code.bitwiseOR(F.shiftleft(bits.cast("long"), 5 * i))
    return code


def within(a: str, b: str, allowed: Column) -> Column:
    """Whether two rows' lines are at most ``allowed`` edits apart. Equal beginnings or ends don't count, so long ones are left out."""
    line_a, line_b = F.col(f"{a}.line"), F.col(f"{b}.line")

    def near(x: Column, y: Column) -> Column:
        return F.call_function("levenshtein", x, y, allowed) >= 0

    found = F.when(F.lit(False), F.lit(False))
    for quarters in (3, 2, 1):
        n = F.floor(F.least(f"{a}.n", f"{b}.n") * quarters / 4).cast("int")
        found = found.when(F.left(line_a, n) == F.left(line_b, n), near(F.substr(line_a, n + 1), F.substr(line_b, n + 1)))
        found = found.when(F.right(line_a, n) == F.right(line_b, n), near(F.left(line_a, F.col(f"{a}.n") - n), F.left(line_b, F.col(f"{b}.n") - n)))
    return found.otherwise(near(line_a, line_b))


def nearly_equal(a: str, b: str) -> Column:
    """Whether two rows' lines are within the allowed edits, said only where they meet in the first of their common ``pieces``.

    The edit distance is worked out only where lengths and letters leave room."""
    allowed = by_length(F.least(f"{a}.n", f"{b}.n"), F.lit)
    apart = F.bit_count(F.col(f"{a}.letters").bitwiseXOR(F.col(f"{b}.letters")))
    room = (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= allowed) & (apart <= 2 * allowed)
    first = F.array_min(F.array_intersect(f"{a}.pieces", f"{b}.pieces")) == F.col(f"{a}.piece")
    return F.when(room & first, within(a, b, allowed)).otherwise(False)


def stays_before(a: str, b: str) -> Column:
    """Whether of two rows' lines, if nearly equal, that of ``a`` stays: smaller key, then longer, then first in the alphabet."""
    key_a, key_b, n_a, n_b = (F.col(c) for c in (f"{a}._key", f"{b}._key", f"{a}.n", f"{b}.n"))
    return (key_a < key_b) | ((key_a == key_b) & ((n_a > n_b) | ((n_a == n_b) & (F.col(f"{a}.line") < F.col(f"{b}.line")))))


def filter_size(n_values: int) -> int:
    return min(FILTER_BITS, 1 << (BITS_PER_VALUE * n_values).bit_length())


def may_hold(values: DataFrame, name: str) -> Callable[[Column], Column]:
    """A test for the values of a column that may say yes wrongly, but never no.

    It is a bitmap of about BITS_PER_VALUE bits for each value, at most FILTER_BITS: it passes through the driver, again
    for each stage that uses it. Rows that fail it needn't be dealt out for a join."""
    size = filter_size(values.count())

    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(size)) + 1

    bits = values.groupBy(F.bitmap_bucket_number(place(F.col(name))).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(F.col(name)))).alias("bits"))
    parts = bits.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits")))).scalar()

    def test(value: Column) -> Column:
        at = F.bitmap_bit_position(place(value))
        byte = F.conv(F.hex(F.substring(F.element_at(parts, F.bitmap_bucket_number(place(value))), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.coalesce(F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1, F.lit(False))

    return test


def one_window_each(met: DataFrame) -> DataFrame:
    """``met`` (id, piece) with one window for each set of lines; near copies share most of their windows with the same lines."""
    sets = met.groupBy("piece").agg(F.count("id").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor(F.xxhash64("id")).alias("all"))
    return met.join(sets.groupBy("n", "low", "high", "all").agg(F.min("piece").alias("piece")).select("piece"), "piece", "left_semi")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the repeated lines of ``text``, and ``n_lines`` and ``n_removed`` (replaced if present)."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "lines", uuid4().hex)
    others = [c for c in docs.columns if c not in (key, text, "n_lines", "n_removed")]
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))

    def lines(some: DataFrame) -> DataFrame:
        return some.select("_key", F.explode(F.array_distinct(lines_of(F.col("_text")))).alias("line")).where(F.length("line") >= MIN_CHARS)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Lines travel as hashes and numbers; only those that share a window with another one are fetched as text.
    known = (lines(texts).groupBy(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2"), line_keys(F.col("line")).alias("pieces"))
             .agg(F.min("_key").alias("_key")).select("_key", "h", "pieces", F.monotonically_increasing_id().alias("id")))
    known = written(known, "known")
    piece = known.select("id", F.explode("pieces").alias("piece"))
    # Conditions on both sides at once leave the two sides alike, so that they are dealt out only once.
    a, b = piece.alias("a"), piece.alias("b")
    met = written(a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.id") != F.col("b.id")), "left_semi"), "met")

    # A line has few windows, so they travel with its number and meet its text in the join that fetches it.
    wanted = written(known.select("id", "_key", "h").join(one_window_each(met).groupBy("id").agg(F.collect_set("piece").alias("pieces")), "id"), "wanted")
    in_text, in_lines = may_hold(wanted, "_key"), may_hold(wanted, "h")
    found = lines(texts.where(in_text(F.col("_key")))).withColumn("h", F.xxhash64("line")).where(in_lines(F.col("h"))).join(wanted, ["_key", "h"])
    placed = found.select("_key", "h", "line", F.length("line").alias("n"), letter_counts(F.col("line")).alias("letters"), "pieces", F.explode("pieces").alias("piece"))
    a, b = placed.alias("a"), placed.alias("b")
    # Different lines always differ in hash or text. Naming the hash of both sides leaves them alike here too.
    differ = (F.col("a.h") != F.col("b.h")) | (F.col("a.line") != F.col("b.line"))
    later = written(a.join(b, (F.col("a.piece") == F.col("b.piece")) & stays_before("b", "a") & nearly_equal("a", "b") & differ, "left_semi")
                    .select("_key", "h").distinct(), "later")

    kept = known.select("_key", "h").join(later, ["_key", "h"], "left_anti").groupBy("_key").agg(F.collect_set("h").alias("kept"))
    all_lines = lines_of(F.col("_text"))
    stays = F.filter("lines", lambda line, i: (F.length(line) < MIN_CHARS) | (
        F.array_contains("kept", F.element_at("hashes", i + 1)) & (F.array_position("hashes", F.element_at("hashes", i + 1)) == i + 1)))
    cleaned = (texts.join(kept, "_key", "left").withColumns({"lines": all_lines, "hashes": F.transform(all_lines, lambda line: F.xxhash64(line)),
                                                             "kept": F.coalesce("kept", F.array().cast("array<bigint>"))})
               # inline() keeps the lines from being chosen again for every later use of them, such as a filter on the result.
               .select("_key", F.inline(F.array(F.struct("_text", F.size("lines").alias("n"), stays.alias("stays"))))))
    if others:  # joined where the texts already lie, so that only the small columns move
        rows = docs.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*others)).alias("row"))
        cleaned = cleaned.join(rows, "_key")
    no_text = F.col("_text").isNull()
    cleaned = cleaned.select(F.col("_key").alias(key), F.array_join("stays", "\n").alias(text), F.when(no_text, 0).otherwise(F.col("n")).alias("n_lines"),
                             F.when(no_text, 0).otherwise(F.col("n") - F.size("stays")).alias("n_removed"), *[F.col("row")[c].alias(c) for c in others])
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(lines_of(F.col(text))))
    return cleaned.union(docs.where(F.col(key).isNull()).select(key, text, n_lines, F.lit(0), *others))
