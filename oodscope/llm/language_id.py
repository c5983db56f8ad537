"""The language of a text by compression.

A compressor that has a sample of a language at hand writes text of that
language in fewer bytes. Each language gets a Zstandard raw-content dictionary of
excerpts of its documents; a whole text is compressed with each, piece by piece, and the
smallest result names the language. If another one is nearly as small, or the
result without any dictionary, the text is in none of them, or in several, and
can be rejected.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Excerpts for each language and their characters: the dictionaries' bound, whatever the corpus.
EXCERPTS = 128
EXCERPT_CHARS = 1000
# Matches of five bytes and a lazy search tell languages apart in texts of a few dozen words, where
# faster searches find next to nothing in the dictionary. The window holds a dictionary and a piece.
SEARCH = {"window_log": 19, "chain_log": 17, "hash_log": 17, "search_log": 4, "min_match": 5, "target_length": 8,
          "strategy": zstandard.STRATEGY_LAZY, "write_content_size": 0, "write_dict_id": 0}
# Bytes compressed at a time. Each piece gains from the dictionary anew, so scores don't fall with a text's length.
PIECE_BYTES = 4096
# Texts with a lower score are rejected. Of held-out documents this keeps 98% in the learned languages,
# and 1% in a language left out of learning.
MIN_MARGIN = 0.09
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def _plain(text: str) -> bytes:
    """The lower-cased words of a text: signs and digits say little about the language."""
    return " ".join(_WORD.findall(text.lower())).encode("utf-8", "replace")


def learn_dictionaries(labelled: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> dict[str, bytes]:
    """One dictionary for each `lang` of `labelled` (text, lang); rows with nulls are left out.

    Texts are dealt into `excerpts` bins by their hash and the smallest hash of
    each bin gives an excerpt, so the choice doesn't depend on order or copies. An
    excerpt starts anywhere in its text, again by hash.
    """
    start = F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.char_length("text") - chars + 1, F.lit(1))) + 1
    rows = labelled.select("lang", F.xxhash64("text").alias("h"), F.substring("text", start.cast("int"), chars).alias("excerpt")) \
                   .where("lang is not null and text is not null")
    picked = [r.h for r in rows.groupBy("lang", F.pmod("h", F.lit(excerpts))).agg(F.min("h").alias("h")).collect()]
    found: dict[str, dict[int, str]] = {}
    for r in rows.where(F.col("h").isin(picked)).dropDuplicates(["lang", "h"]).collect():
        found.setdefault(r.lang, {})[r.h] = r.excerpt
    return {lang: _plain(" ".join(x for _, x in sorted(texts.items())))
            for lang, texts in sorted(found.items())}


@cache
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor for each language, and one without a dictionary as UNKNOWN."""
    search = zstandard.ZstdCompressionParameters(**SEARCH)

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=search)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=search)
    return {lang: compressor(content) for lang, content in dictionaries} | \
           {UNKNOWN: zstandard.ZstdCompressor(compression_params=search)}


def identify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """Language and score of a whole text: how much smaller its result is than the next, as a share of that.

    The next is the smallest of the other languages' results and the one without a dictionary; the score is 0 if
    that one is smaller. Texts that are null or have no letter are `und`, with score 0. The first of equally
    small languages, by name, wins.
    """
    if not dictionaries or not any(map(str.isalpha, text or "")):
        return UNKNOWN, 0.0
    data = _plain(text)
    pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
    sizes = {lang: sum(len(c.compress(p)) for p in pieces) for lang, c in _compressors(dictionaries).items()}
    best = min((lang for lang, _ in dictionaries), key=lambda lang: (sizes[lang], lang))
    return best, max(0.0, 1 - sizes.pop(best) / min(sizes.values()))


def with_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1), from `text` alone.

    Columns of these names are replaced; all others stay as they are. Repeated
    rows are judged one by one, and an empty table stays empty.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, known.value) for t in texts], columns=["lang", "score"])
    judged = docs.select(F.struct("*").alias("row"), predict("text").alias("found"))
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("lang_pred", "score")),
                         F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
    """`docs` without texts that are in no known language, or not clearly in one: those
    without letters, and those with a score below `min_margin`.

    Learns from the rows that have a `lang`.
    """
    names = docs.columns
    judged = with_language(docs.select(F.struct("*").alias("row"), "text"), learn_dictionaries(docs))
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_margin)) \
                 .select(*(F.col("row")[c].alias(c) for c in names))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's predicted language, learned from four fifths of the documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    learned = learn_dictionaries(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), learned) \
        .select("doc_id", "held_out", "lang_pred", "score")
