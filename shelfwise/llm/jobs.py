"""Training-data jobs over a folder of tables: one function ``(spark, root) -> DataFrame`` each."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import bpe_round_trip, read_vocabulary
from shelfwise.llm.centroids import centroid_clusters
from shelfwise.llm.decontaminate import with_leaks
from shelfwise.llm.divergence import source_divergence
from shelfwise.llm.fingerprints import compare_with_edits
from shelfwise.llm.langid import MIN_MARGIN, learn_dictionaries, predict_language
from shelfwise.llm.line_dedup import drop_repeated_lines
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.quality import fit_quality, quality_score
from shelfwise.llm.repeats import remove_repeats
from shelfwise.llm.token_files import read_token_files, with_starts, write_token_files
from shelfwise.llm.url_rules import UrlRule, judge_urls
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table

ACCEPTED_QUALITY = 0.7
END_ID = 2  # closes every document in token files
PACKED_END_ID = 1  # closes every document in packed sequences
SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def key_share(parts: int) -> Column:
    """Which of ``parts`` shares a document falls into; one share is held out from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts, to compare encodings without storing them."""
    coded = read_table(spark, root, "documents").select("doc_id", bpe_round_trip(F.col("text"), read_vocabulary()).alias("c"))
    return coded.select("doc_id", (F.length("c.ids") / 4).cast("long").alias("n_tokens"), F.sha2("c.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("c.decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(key_share(3) == 1, F.lit(False))
    learned = learn_dictionaries(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), learned).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"),
                        (F.col("p.margin") >= MIN_MARGIN).alias("certain"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(key_share(4) == 2, F.lit(False))
    model = fit_quality(documents, read_table(spark, root, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document; the one with the smallest id is kept."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced copies, with how alike they look."""
    found = compare_with_edits(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.length("text").cast("long").alias("n_chars"),
                        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs to keep, by the site rules below and the general ones for pages without prose."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold for each."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    path = work_dir(spark, "token-files", uuid4().hex)
    write_token_files(read_table(spark, root, "documents").select("doc_id", "text"), path, vocabulary, END_ID)
    found = read_token_files(spark, path)
    checks = found.select("range", "block", F.col("key").alias("doc_id"), "local_start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_starts(checks.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each item found."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = with_leaks(documents, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents after line deduplication."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once passages seen earlier in the corpus are cut out."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    packed = pack_documents(read_table(spark, root, "documents"), read_vocabulary(), PACKED_END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_word_use(spark: SparkSession, root: str) -> DataFrame:
    """How differently the sources of each language use its words, pair by pair and word by word."""
    return source_divergence(read_table(spark, root, "documents"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every usable embedding, with a digest of the cluster's centroid."""
    found = centroid_clusters(read_table(spark, root, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",").cast("binary"), 256).alias("centroid_sha256"))
