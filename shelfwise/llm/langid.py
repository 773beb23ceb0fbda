"""Language identification by compression: the language whose dictionary compresses a text best wins.

Each language has a raw-content dictionary cut from labelled texts. A text is encoded in blocks
against every dictionary and the encoded sizes are summed, so every part of a long text counts.
Letter case is ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DICTIONARY_BYTES = 1 << 14
SAMPLED_TEXTS = 400  # labelled texts read for each language's dictionary, about
PIECE_CHARS = 400
BLOCK_BYTES = 2048
LEVEL = 5
SCORE_BYTES = 4.0
MIN_MARGIN = 0.01
RESULT = "struct<lang: string, score: double, margin: double>"


def learn_dictionaries(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary of at most DICTIONARY_BYTES per language, from a sample of about SAMPLED_TEXTS texts each.

    Rows without a language or text teach nothing. The sample depends on the keys alone, so reruns agree."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return {}
    share = F.coalesce(*[F.when(F.col(lang) == name, F.lit(min(1.0, SAMPLED_TEXTS / n))) for name, n in counts.items()])
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_003)) / 1_000_003
    # Of a sampled text a piece from its middle is enough to learn from; predictions read whole texts.
    piece = F.substring(F.col(text), F.greatest(F.lit(1), (F.length(text) / 2).cast("int") - PIECE_CHARS // 2), F.lit(PIECE_CHARS))
    sample = rows.where(place < share).select(F.col(lang).alias("lang"), piece.alias("piece")).distinct().collect()
    pieces: dict[str, list[str]] = {}
    for row in sorted(sample):
        pieces.setdefault(row.lang, []).append(row.piece)
    return {name: "\n".join(own).lower().encode()[-DICTIONARY_BYTES:] for name, own in sorted(pieces.items())}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False))
    return out


def encoded_sizes(text: str, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    data = text.lower().encode()
    blocks = [data[i: i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    return np.array([sum(len(c.compress(b)) for b in blocks) for c in _compressors(dictionaries)], float)


def predict_language(text: Column, dictionaries: Mapping[str, bytes]) -> Column:
    """``lang``, ``score`` (0 to 1) and ``margin`` (how much smaller than the runner-up, as a share).

    Texts that are null or hold no letter, and all texts when nothing was learned, are ``und`` with score 0.
    Ties go to the language first in the alphabet. A margin under MIN_MARGIN means the text can't be told apart."""
    names, contents = tuple(dictionaries), tuple(dictionaries.values())
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("margin"))
    if not names:
        return nothing

    @F.arrow_udf(RESULT)
    def smallest(texts: pa.Array) -> pa.Array:
        langs, scores, margins = [], [], []
        for value in texts:
            sizes = encoded_sizes(value.as_py() or "", contents)
            order = np.argsort(sizes, kind="stable")
            best, second = sizes[order[0]], sizes[order[min(1, len(order) - 1)]]
            langs.append(names[order[0]])
            scores.append(1 / np.exp((best - sizes) / SCORE_BYTES).sum())
            margins.append((second - best) / max(second, 1.0))
        return pa.StructArray.from_arrays([pa.array(langs), pa.array(scores, pa.float64()), pa.array(margins, pa.float64())],
                                          ["lang", "score", "margin"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), smallest(text)).otherwise(nothing)
