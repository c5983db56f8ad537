"""Token ids of a corpus in Parquet files that can be read selectively.

One row per document, in ascending order of doc_id over all files. Token ids
are dictionary-encoded lists, ids and counts delta-encoded. Row groups and pages
are small and indexed, so that a reader fetches only the pages of the documents
it wants, and never touches the tokens to learn lengths and positions.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from oodscope.config import run_folder
from oodscope.llm.texts import Remembered

# The id that ends each document.
END_ID = 2
# Distinct units of text whose ids a Python worker remembers.
MEMO_WORDS = 400_000
# Bytes of text that are cut into units at a time.
SLAB_BYTES = 4 << 20
# Token lists repeat few values, so they get a dictionary; ids and positions rise, so they get deltas.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}

# Byte-level tokenizers write bytes that aren't visible characters as those from 256 on.
_SHOWN = dict(zip((b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)), range(256, 512)))


def _kinds() -> np.ndarray:
    """The kind of each byte: white space, sign, apostrophe, ASCII letter or digit, part of any other character."""
    kinds = np.full(256, 1, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[ord("'")] = 2
    kinds[[b for b in range(128) if chr(b).isalnum()]] = 3
    kinds[128:] = 4
    return kinds


_KINDS = _kinds()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Whether a unit starts at a byte of the second kind that follows one of the first. An apostrophe may be
# part of the ending after it ('s, 'll), and other characters may be signs or change the letter before them.
_STARTS = np.zeros((5, 5), bool)
_STARTS[0, 1:] = _STARTS[3, 1:3] = _STARTS[1, 3] = True
_STARTS_AFTER_SPACE = np.zeros((5, 5), bool)
_STARTS_AFTER_SPACE[0, 1:] = True


class WordEncoder:
    """Encodes texts in units of a word or less, remembering the ids of those seen before.

    Exact for tokenizers that ignore white space and case and part letters and digits from
    signs before anything else: no token then spans two units, and a text's ids are those
    of its units in turn. Texts are cut and put together again as whole arrays; only the
    distinct units among them are looked up one by one. Where special tokens may be spelled
    out, units are whole words as written.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known = Remembered(self._unit)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (UTF-8) in turn, and how many each text has."""
        found, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for numbers, parts in _slabs(texts):
            ids, counts = self._slab(parts)
            found.append(ids)
            np.add.at(sizes, numbers, counts)
        return np.concatenate(found), sizes

    def _slab(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        self.known.forget(MEMO_WORDS)
        joined = b" " + b" ".join(parts)
        written, special = np.frombuffer(joined, np.uint8), b"<|" in joined
        kinds = _KINDS[written]
        starts = np.flatnonzero((_STARTS_AFTER_SPACE if special else _STARTS).ravel()[kinds[:-1] * 5 + kinds[1:]]) + 1
        if special:
            letters = written
        else:
            letters = _LOWER[written]
            # A mark may combine with a capital in another way than with the small letter.
            marked = np.flatnonzero(kinds[1:] == 4)
            letters[marked] = written[marked]
        shown = kinds > 0
        before = np.cumsum(shown, dtype=np.int32)
        offsets = np.append(before[starts] - 1, before[-1]).astype(np.int32)
        units = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters[shown])])
        units = units.dictionary_encode()
        ids = [self.known[unit] for unit in units.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        # Ids up to each unit, and from them up to each part.
        in_turn = lists.take(units.indices)
        part_ends = np.searchsorted(starts, np.cumsum([len(part) + 1 for part in parts]))
        return in_turn.flatten().to_numpy(), np.diff(in_turn.offsets.to_numpy()[part_ends], prepend=0)

    def _unit(self, written: bytes) -> bytes:
        unit, small = written.decode(), written.isalpha() and written.islower()
        if small or unit.isalpha() and unit == unit.lower() and is_normalized("NFC", unit):
            # Nothing is left to normalise or to split: the merges alone take a third of the time.
            shown = unit if small else written.decode("latin-1").translate(_SHOWN)
            return array("i", [token.id for token in self.tokenizer.model.tokenize(shown)]).tobytes()
        return array("i", self.tokenizer.encode(unit, add_special_tokens=False).ids).tobytes()


def _slabs(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in slabs of about SLAB_BYTES, as numbers of texts and their parts; long texts are cut at spaces."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = text.find(b" ", start + SLAB_BYTES - size) if len(text) - start > SLAB_BYTES - size else -1
            end = len(text) if end < 0 else end
            numbers.append(number)
            parts.append(text[start:end])
            size, start = size + end - start, end
            if size >= SLAB_BYTES:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode `text` of every row and write the token files to the new folder `path`.

    Null texts are empty: only the end id is written. Rows without an id come
    first; repeated rows and ids stay, next to each other. `tokenizer_file` must be readable
    on every executor. Columns of `docs` other than doc_id and text are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, batch.num_rows, 5000):
                some = batch.slice(k, 5000)
                ids, sizes = encoder.encode([text or b"" for text in some["text"].cast(pa.binary()).to_pylist()])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(np.full(len(sizes), part, np.int32)),
                     pa.array(start + ends - sizes), pa.array(sizes), tokens],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                start += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, start_in_part, start, n_tokens) of each document; token pages are not read.

    start counts the ids of all documents before this one. Only one total for
    each written part is gathered to add up the parts.
    """
    rows = spark.read.parquet(path).select("doc_id", "part", "start_in_part", "n_tokens")
    return rows.join(F.broadcast(_part_starts(rows)), "part").withColumn("start", F.expr("start_in_part + part_start"))


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, tokens), of the documents from first_id to last_id if these are given."""
    files = spark.read.parquet(path)
    starts = F.broadcast(_part_starts(files))
    wanted = files if first_id is None else files.where(F.col("doc_id") >= first_id)
    wanted = wanted if last_id is None else wanted.where(F.col("doc_id") <= last_id)
    return wanted.join(starts, "part").select("doc_id", F.expr("start_in_part + part_start").alias("start"),
                                              "n_tokens", "tokens")


def _part_starts(rows: DataFrame) -> DataFrame:
    """One row for each written part: how many ids come before it."""
    totals = rows.groupBy("part").agg(F.max(F.expr("start_in_part + n_tokens")).alias("total"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))


@F.pandas_udf(LongType())
def ids_crc32(tokens: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of each token list as little-endian unsigned 32-bit integers."""
    return tokens.map(lambda ids: zlib.crc32(np.asarray(ids).astype("<u4").tobytes()))


def corpus_token_positions(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files and return, from the files, where each document's ids lie and their checksum."""
    path = run_folder(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))
