"""Text analytics over the document table: per-document statistics and word frequencies.

Whole texts are processed; words are maximal runs of non-space characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import table

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def words(col: str = "text"):
    return F.filter(F.split(F.coalesce(F.col(col), F.lit("")), r"\s+"), lambda w: w != "")


def text_stats(spark: SparkSession, root: str, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Per document: words, letters, mean word length and matches of a pattern (e-mail addresses by default)."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    w = words()
    n_words = F.size(w)
    letters = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{L}]", ""))
    total_len = F.aggregate(w, F.lit(0).cast("long"), lambda acc, x: acc + F.length(x))
    return docs.select(
        "doc_id", "lang", n_words.alias("n_words"), letters.cast("long").alias("letters"),
        F.when(n_words > 0, total_len / n_words).alias("mean_word_length"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(pattern)).cast("long").alias("pattern_matches"),
    )


def word_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased word vocabulary with occurrences, documents holding it, and a seen-once flag."""
    docs = table(spark, root, "documents").select("doc_id", F.explode(words()).alias("w"))
    per_doc = docs.groupBy(F.lower("w").alias("word"), "doc_id").agg(F.count(F.lit(1)).alias("c"))
    out = per_doc.groupBy("word").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("docs"))
    return out.select("word", F.col("n").cast("long"), F.col("docs").cast("long"), (F.col("n") == 1).alias("seen_once"))
