"""How differently the sources of each language use its words.

A term is a run of letters A-Z, a-z and characters beyond ASCII; only A-Z are lower-cased. A language keeps
the terms that at least MIN_DOCUMENTS of its documents hold. A source's share of a term is smoothed by one
occurrence and given in whole billionths, so all results are exact. Two sources differ in a term by
floor((p - q)^2 / q), where p and q are their shares of it.

The kept terms are numbered, frequent ones first. For each 64 numbers, a source has one 64-bit set of terms for
each count that it has there. Two sets' common bits, counted, are the terms with that pair of counts, so a
difference is worked out once for all of them. Terms that a source lacks are what its other sets leave over.

Null texts, languages and sources count as ''. Every row is a document, repeated ones too. An empty table gives an
empty result. The number of rows that compare sources is by nature the square of a language's sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

MIN_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
PIECE_BYTES = 1 << 20
HELD_TERMS = 400_000  # counted terms that a task holds before it passes them on
CELLS = 1 << 20  # of count pairs compared at a time
COMPARED_TERMS = 1 << 15  # about so many terms of a language are compared in one group
COUNTED = "lang string, source string, term string, n long, docs long"
COMPARED = "lang string, source string, item string, value long"
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, about a million bytes at a time."""
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed over many rows before they are passed on."""
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in uses.items():
            columns = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(list(n), pa.binary()).cast(pa.string()),
                       pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        uses.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
            n, docs = uses.setdefault((lang, source), (Counter(), Counter()))
            found = set()
            for terms in term_lists(text.as_py()):
                n.update(terms)
                found.update(terms)
            docs.update(found)
        if sum(len(n) for n, _ in uses.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def compare_sets(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Differences between all sources of a language over some of its terms.

    ``rows`` (word, source, n, p, bits) hold each source's term sets and, as n = 0, all terms of the word."""
    rows = rows.sort_by([("word", "ascending"), ("source", "ascending"), ("n", "ascending")])
    names, source = np.unique(rows["source"].to_numpy(), return_inverse=True)
    word, p, bits = (rows[c].to_numpy() for c in ("word", "p", "bits"))
    bits, total = bits.astype(np.uint64), np.zeros((len(names), len(names)), np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(word)) + 1).tolist(), len(word)]
    for start, end in zip(cuts, cuts[1:]):
        q, own, of = p[start:end], bits[start:end], source[start:end]
        first = np.flatnonzero(np.diff(of, prepend=-1))
        own[first] = np.bitwise_xor.reduceat(own, first)  # what the source's other sets leave over
        step = max(1, CELLS // len(own))
        for at in range(0, len(own), step):
            some = slice(at, at + step)
            differ = q[some, None] - q
            value = np.bitwise_count(own[some, None] & own).astype(np.int64) * (differ * differ // q)
            np.add.at(total, of[some], np.add.reduceat(value, first, axis=1))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    columns = [pa.array([key[0].as_py()] * len(a), pa.string()), pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), pa.array(total[a, b])]
    return pa.Table.from_arrays(columns, ["lang", "source", "item", "value"])


def share(n: Column, size: Column, terms: Column) -> Column:
    """Smoothed share of ``n`` occurrences among ``size``, in billionths and at least one. Decimals keep it exact."""
    return F.lit(1) + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(BILLION), (size + terms).cast("decimal(20,0)"))


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of a language.

    Part ``pair``: the difference to each other source (``item``) of the language. Part ``term``: the ``top_terms``
    terms that the source uses more than the language as a whole does, by their difference."""
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Dealt by term once: the sums, the choice of terms and their numbers all follow from that.
    terms = (docs.mapInArrow(count_terms, COUNTED).repartition("lang", "term")
             .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= MIN_DOCUMENTS).sortWithinPartitions("lang", F.desc("n_lang"), "term")
             .select("lang", "term", "uses", "n_lang", F.monotonically_increasing_id().alias("id")).checkpoint())
    uses = terms.select("lang", "term", "n_lang", "id", F.inline("uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("lang_size"))
    groups = (docs.select("lang", "source").distinct().join(uses.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0).checkpoint())

    word, bit = F.shiftright("id", 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(63).cast("int"))
    counts = uses.groupBy("lang", word, "source", "n").agg(F.bit_or(bit).alias("bits"))
    whole = terms.groupBy("lang", word).agg(F.bit_or(bit).alias("bits")).join(groups.select("lang", "source"), "lang")
    sets = counts.unionByName(whole.withColumn("n", F.lit(0).cast("long"))).join(groups, ["lang", "source"])
    part = F.pmod(F.xxhash64("word"), F.ceil(F.col("terms") / COMPARED_TERMS)).alias("part")
    compared = (sets.select("lang", part, "word", "source", "n", share(F.col("n"), F.col("size"), F.col("terms")).alias("p"), "bits")
                .groupBy("lang", "part").applyInArrow(compare_sets, COMPARED).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item").join(compared, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    p, q = share(F.col("n"), F.col("size"), F.col("terms")), share(F.col("n_lang"), F.col("lang_size"), F.col("terms"))
    above = uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    above = above.select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    return ranked(pairs).union(ranked(above).where(F.col("rank") <= top_terms))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{80}-\x{10FFFF}]+') AS terms
    FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*) AS terms, sum(n) AS size FROM kept GROUP BY lang),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, source, coalesce(sum(n), 0) AS size FROM sources LEFT JOIN used USING (lang, source) GROUP BY ALL),
shares AS (
    SELECT lang, source, term, coalesce(used.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(used.n, 0) + 1) // (sizes.size + terms)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (kept.n + 1) // (langs.size + terms)::HUGEINT AS q
    FROM sizes JOIN kept USING (lang) JOIN langs USING (lang) LEFT JOIN used USING (lang, source, term)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
