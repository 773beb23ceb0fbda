"""From raw documents to token ids: keep good documents, drop repeated lines and copies, remove benchmark leaks, encode.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps; all but the last return the
columns of ``documents``. ``run`` writes each stage's result as Parquet and reads it again as the next one's
input, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import bpe_round_trip, read_vocabulary
from shelfwise.llm.decontaminate import with_leaks
from shelfwise.llm.jobs import ACCEPTED_QUALITY
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.quality import fit_quality, quality_score
from shelfwise.session import limit_text_batches, work_dir
from shelfwise.sources.tables import read_table

NEAR_COPY_PERCENT = 80  # of the union of two documents' shingles


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network accepts."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPTED_QUALITY)


def drop_known_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines seen before; those with nothing else go."""
    left = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    copies = near_duplicates(docs, percent=NEAR_COPY_PERCENT).where("doc_id != component").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return with_leaks(docs, read_table(spark, root, "benchmark"), out="_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) and the text that they decode to."""
    limit_text_batches(spark)
    coded = docs.withColumn("_coded", bpe_round_trip(F.col("text"), read_vocabulary()))
    return coded.select("doc_id", "lang", "source", F.col("_coded.decoded").alias("text"),
                        (F.length("_coded.ids") / 4).cast("long").alias("n_tokens"), F.col("_coded.ids").alias("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_known_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs, folder = read_table(spark, root, "documents"), work_dir(spark, "corpus", uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
