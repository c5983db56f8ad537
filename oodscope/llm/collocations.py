"""Phrases whose words belong together, by Toivonen's sampling method.

Which of the countless phrases of a corpus occur often can't be seen without
counting, and counting them all is out of reach. A phrase can only be frequent if
its parts are, though. A sample of the documents proposes the frequent phrases. One pass over all
documents then counts exactly those, and their negative border: phrases that the
sample doesn't propose although it proposes both their parts. If none of the
border turns out frequent, nothing was missed. Otherwise a further pass counts
all phrases that the missed ones could be part of, which closes the gap.

What is proposed reaches the tasks as a filter of fixed size. Where it errs, a
phrase more is counted, never one less. The border is counted by 40-bit hashes, which take
little room; where phrases that share one look frequent together, they are counted again in full. Frequencies are kept apart by language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oodscope.config import checkpoint_dir

MIN_COUNT = 100
MAX_WORDS = 5
# Phrases reported for each language.
TOP = 2000
UNKNOWN = "und"
# Share of documents in the sample, and the share of a phrase's expected count there that proposes it.
SAMPLE = 0.25
LOWERED = 0.5
# Bits of the filter of proposed phrases, as a power of two.
FILTER_BITS = 26
# Text that a task counts at a time.
CHUNK_BYTES = 2 << 20
# Characters that end a piece, in which phrases lie, become a full stop.
_PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")
_STEP = 0x9E3779B97F4A7C15  # odd, to mix hashes of neighbouring words
# Bits of a hash that counts carry. Fewer take less room to shuffle, and more phrases to count again.
_KEPT = np.uint64((1 << 64) - (1 << 24))
_COUNTED = ["lang", "phrase", "words", "hash", "n"]


def _word_hashes(words: Iterable[bytes], langs: Iterable[str]) -> Iterator[int]:
    """64-bit hashes of words, each with its language as the seed."""
    return map(xxhash.xxh64_intdigest, words, map(cache(xxhash.xxh32_intdigest), langs))


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes' bits are set."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str], list[int]]]:
    """Lower-cased words of a few MB of text, with a full stop after each piece, and how many each language has in turn."""
    words: list[bytes] = []
    langs, sizes, held = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            data, start = (text.as_py() or b"").lower().translate(_PLAIN) + b".", 0
            while start < len(data):  # whole pieces, so that long texts take little more room than their own
                end = data.find(b".", start + CHUNK_BYTES) + 1 or len(data)
                some = data[start:end].replace(b".", b" . ").split()
                words += some
                langs.append(lang)
                sizes.append(len(some))
                held, start = held + end - start, end
                if held >= CHUNK_BYTES:
                    yield words, langs, sizes
                    words, langs, sizes, held = [], [], [], 0
    if words:
        yield words, langs, sizes


def _count_chunk(words: list[bytes], langs: list[str], sizes: list[int], known: np.ndarray,
                 counted: np.ndarray | None, closing: bool) -> Iterator[pa.RecordBatch]:
    """The chunk's counts of phrases with both parts in `known`; not of those with both in `counted`.

    Phrases in `known` are spelled out. The many others, hardly any of them frequent, are told apart by their hashes.
    When `closing`, all are spelled out: those that turned out frequent since `counted`, and whatever could grow from them.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    stop = numbers[b"."]
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    spelled, is_word = list(numbers), ids != stop
    vocabulary = pa.array(spelled, pa.binary()).cast(pa.string())
    names = sorted(set(langs))
    spoken = np.repeat([names.index(lang) for lang in langs], sizes)
    # Words, told apart by language: exact numbers to compare them, and hashes to look them up.
    _, first, token, n = np.unique(spoken * len(numbers) + ids, return_index=True, return_inverse=True, return_counts=True)
    word_hash = np.fromiter(_word_hashes(map(spelled.__getitem__, ids[first].tolist()), map(names.__getitem__, spoken[first].tolist())),
                            np.uint64, len(first))[token]
    number, hashes = token.copy(), word_hash.copy()

    def rows(at: np.ndarray, size: int, n: np.ndarray, done: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases that start at `at`, but for those `done`."""
        proposed = _has(known, hashes[at])
        shown = ~done | (proposed & ~_has(counted, hashes[at])) if closing else ~done
        for some, named in ((shown & (proposed | closing), True), (shown & ~(proposed | closing), False)):
            start, nothing = at[some], pa.nulls(np.count_nonzero(some), pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array(names, pa.string()).take(pa.array(spoken[start])) if named else nothing,
                pc.binary_join_element_wise(*(vocabulary.take(pa.array(ids[start + k])) for k in range(size)), " ") if named else nothing,
                pa.array(np.full(len(start), size, np.int32)), pa.array((hashes[start] & _KEPT).view(np.int64)), pa.array(n[some])], _COUNTED)

    if counted is None:
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([""] * len(names)), pa.array([0] * len(names), pa.int32()),
                                          pa.array([0] * len(names)), pa.array(np.bincount(spoken[is_word], minlength=len(names)))], _COUNTED)
    real = is_word[first]
    yield from rows(first[real], 1, n[real], np.full(np.count_nonzero(real), counted is not None))
    # Marks where a phrase starts that is known, and one that an earlier pass knew.
    marked = _has(known, word_hash) & is_word
    earlier = np.zeros(len(ids), bool) if counted is None else _has(counted, word_hash) & is_word
    for size in range(2, MAX_WORDS + 1):
        at = np.flatnonzero(marked[:-1] & marked[1:])
        if not len(at):
            return
        done = earlier[at] & earlier[at + 1]
        hashes[at] = hashes[at] * np.uint64(_STEP) + word_hash[at + size - 1]
        _, first, number[at], n = np.unique(number[at] << 32 | token[at + size - 1], return_index=True, return_inverse=True,
                                            return_counts=True)
        yield from rows(at[first], size, n, done[first])
        marked, earlier = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        marked[at] = _has(known, hashes[at]) | (closing & ~done)
        if counted is not None:
            earlier[at] = done & _has(counted, hashes[at])


def _count(docs: DataFrame, min_count: int, known: np.ndarray, counted: np.ndarray | None, closing: bool = False) -> DataFrame:
    """(lang, phrase, words, hash, n) of the phrases that `_count_chunk` selects, if they are frequent in `docs`.

    Without `counted`, each language also has a row of 0 words, which counts all its words.
    """
    filters = docs.sparkSession.sparkContext.broadcast((known, counted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs, sizes in _chunks(batches):
            yield from _count_chunk(words, langs, sizes, *filters.value, closing)

    return (docs.mapInArrow(run, "lang string, phrase string, words int, hash long, n long").groupBy("lang", "phrase", "words", "hash")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0)).checkpoint())


def _as_filter(phrases: DataFrame) -> np.ndarray:
    """The bits of the phrases' hashes. Its size doesn't depend on their number."""
    at = phrases.where("words > 0").select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("at"))
    found = (at.groupBy(F.shiftright("at", 6).alias("block"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, min_count: int, sample: float = SAMPLE) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of `docs` (lang, text) that occurs `min_count` times.

    Each language also has a row of 0 words, which counts all its words.
    """
    checkpoint_dir(docs.sparkSession)
    sampled, proposing = docs.sample(sample, seed=0), max(2, ceil(min_count * sample * LOWERED))
    known, counted = np.zeros(1 << (FILTER_BITS - 6), np.uint64), None
    for _ in range(MAX_WORDS):  # each pass over the sample finds phrases of a word more
        known, counted = known | _as_filter(_count(sampled, proposing, known, counted)), known
    counts = _count(docs, min_count, known, None)
    phrases, more = counts.where("phrase is not null"), known | _as_filter(counts)
    if (more != known).any():
        phrases = phrases.unionByName(_count(docs, min_count, more, known, closing=True))
    return phrases.drop("hash")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, sample: float = SAMPLE) -> DataFrame:
    """The `top` phrases of each language whose words occur together most beyond chance.

    Returns lang, rank, phrase, a, l, r, n and score. Letters A-Z are lower-cased; a
    phrase has 2 to 5 words within a piece of text, occurs a times and at least
    `min_count` times. Cut in two, its parts occur l and r times among the
    language's n words: score = floor(1000 a n / (l r)), at the cut where that is
    lowest, the first of these. Phrases that always occur inside the same longer one are left out. Ties
    in score go to the larger a, then to the phrase that sorts first. Null texts are
    empty and rows without a language are `und`. Repeated rows count each; other columns aren't read.
    An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases = frequent_phrases(docs, min_count, sample)
    counts = phrases.where("words > 0").select("lang", "phrase", "n")
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("total"))
    # A longer phrase that holds this one as often also does so with one word more: that one tells enough.
    inner = F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substr(phrase, instr(phrase, ' ') + 1))"))
    outer = (phrases.where("words > 2").select("lang", inner.alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("in_longer")))
    own = (phrases.where("words > 1").withColumnRenamed("n", "a").join(outer, ["lang", "phrase"], "left")
           .where("in_longer is null or in_longer < a"))
    cuts = (own.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substr(phrase, length(left) + 2)"))
            .join(counts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang"))
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * total) div (cast(l as decimal(38, 0)) * r)")
    best = (cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("*", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that stand out in each language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
