"""Output columns of the jobs over whole tables, and digests against those of what they stand for."""

import hashlib
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm import jobs
from shelfwise.llm.centroids import centroid_clusters


def test_embedding_clusters(spark, root):
    out, whole = jobs.embedding_clusters(spark, root), centroid_clusters(spark.read.parquet(f"{root}/embeddings.parquet"))
    assert out.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string")]
    digests = {r.cluster: hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest() for r in whole.collect()}
    assert {(r.cluster, r.centroid_sha256) for r in out.collect()} == set(digests.items())


def test_packed_sequences(spark, root):
    out = jobs.packed_sequences(spark, root)
    assert [t for _, t in out.dtypes] == ["bigint"] * 7
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.no_truncation()
    ids = {r.doc_id: np.array(coder.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
           for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = out.collect()
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start: r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
