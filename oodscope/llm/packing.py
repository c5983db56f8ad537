"""Packing documents into training sequences of fixed length, shortest pack first.

Only how many documents have which length decides a good packing, so it is found on
the histogram of lengths, whatever the number of documents: from the longest length
down, documents go to the packs that are filled least, all alike ones at once. Each pack ends
up full: a document that is longer than the most room left is cut, and its rest waits
among the documents of that length. The plan says which ranks of which length go to
which packs; a join then gives each document its place by its rank.

Documents that fill sequences of their own are cut there first, and only their ends are packed.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oodscope.config import run_folder
from oodscope.llm.token_files import ids_crc32

SEQUENCE = 2048
# The id that ends each document.
END_ID = 1
# Texts encoded before their ids are handed on.
ROWS_AT_A_TIME = 500
# How the tokenizer splits text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PLAN = ["tail", "first", "last", "skip", "length", "pack", "at"]


def plan_packs(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where documents go, from how many have each length below `sequence`.

    A row (tail, first, last, skip, length, pack, at) says: of the documents of length
    `tail`, those ranked first to last have `length` ids, after `skip` others, at position `at` of
    the packs from `pack` on, one each. All packs are full; those after the last of `sequence` ids hold a
    power of two of them, so none needs padding.
    """
    full, rest = divmod(sum(length * n for length, n in histogram.items()), sequence)
    # Packs alike: by the room left in them, the first one's number, how many follow, and what they hold.
    packs: defaultdict[int, list[tuple[int, int, int]]] = defaultdict(list)
    rooms: list[int] = []

    def put_back(room: int, alike: tuple[int, int, int]) -> None:
        if not packs[room]:
            heappush(rooms, -room)
        packs[room].append(alike)

    if full:
        put_back(sequence, (0, full, 0))
    for k, bit in enumerate(b for b in reversed(range(rest.bit_length())) if rest >> b & 1):
        put_back(1 << bit, (full + k, 1, 0))
    waiting = {length: [(length, 0, n, 0)] for length, n in histogram.items() if length and n}
    plan = []
    for length in range(max(waiting, default=0), 0, -1):
        for tail, first, n, skip in waiting.get(length, ()):
            while n:
                room = -rooms[0]
                pack, count, at = packs[room].pop()
                if not packs[room]:
                    heappop(rooms)
                some, fits = min(n, count), min(length, room)
                plan.append((tail, first, first + some - 1, skip, fits, pack, at))
                if some < count:
                    put_back(room, (pack + some, count - some, at))
                if fits < room:
                    put_back(room - fits, (pack, some, at + fits))
                if fits < length:
                    waiting.setdefault(length - fits, []).append((tail, first, some, skip + fits))
                first, n = first + some, n - some
    return plan


class ByteEncoder:
    """The ids of a byte-level BPE tokenizer, from its ranks; `directory` holds it in both libraries' formats."""

    def __init__(self, directory: str):
        import tiktoken
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(os.path.join(directory, "byte_bpe_50k.json"))
        with open(os.path.join(directory, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.ranked = tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.ranked.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern can't take very long runs of white space
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def _encoder(directory: str) -> ByteEncoder:
    return ByteEncoder(directory)


def write_encoded(docs: DataFrame, path: str, tokenizer_dir: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> None:
    """Encode every document once and write its ids to the new folder `path`, with what packing needs to know.

    That is the length of its end, which fills no sequence of its own, and how many ends of that length and how many
    full sequences come before it in its part of the table. Null texts are empty: only the end id is written.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_dir), TaskContext.get().partitionId()
        alike, full = np.zeros(sequence, np.int64), 0
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_A_TIME):
                some = batch.slice(k, ROWS_AT_A_TIME)
                ids = [np.append(encoder(text or ""), np.uint32(end_id)) for text in some["text"].to_pylist()]
                sizes, nth, full_before = np.array([len(x) for x in ids]), [], []
                for own, tail in zip(*map(np.ndarray.tolist, divmod(sizes, sequence))):
                    nth.append(alike[tail])
                    full_before.append(full)
                    alike[tail] += 1
                    full += own
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(sizes), pa.array(sizes % sequence, pa.int32()),
                     pa.array(nth, pa.int64()), pa.array(full_before, pa.int64()), tokens],
                    ["doc_id", "part", "doc_tokens", "tail", "nth", "full_before", "tokens"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(encode, f"doc_id {kind}, part int, doc_tokens long, tail int, nth long, full_before long, tokens array<int>") \
        .write.parquet(path)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of `docs` (doc_id, text) in sequences of `sequence` ids.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and the piece's tokens. Each id of a document lies in one piece. Sequences are
    full, but for at most one of each smaller power of two. Rows that repeat a doc_id are packed each on their own. An
    empty table gives an empty result. `tokenizer_dir` must be readable on every executor.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "packing")
    write_encoded(docs, f"{folder}/encoded", tokenizer_dir or os.environ["TOKENIZER_DIR"], sequence, end_id)
    encoded = spark.read.parquet(f"{folder}/encoded")
    own = F.floor(F.col("doc_tokens") / sequence)
    counts = encoded.groupBy("part", "tail").agg(F.count("*").alias("n"), F.sum(own).alias("full"))
    # One row for each length below `sequence`.
    lengths = counts.groupBy("tail").agg(F.sum("n").alias("n"), F.sum("full").alias("full")).collect()
    full = sum(r.full for r in lengths)
    plan = pd.DataFrame(plan_packs({r.tail: r.n for r in lengths}, sequence), columns=_PLAN, dtype="int64")

    # Ranks and numbers of sequences go on from part to part. Written, so that Spark knows whether it may broadcast them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    parts = counts.groupBy("part").agg(F.sum("full").alias("full")).select("part", sum_before("full", earlier).alias("full_of_parts"))
    counts.select("part", "tail", sum_before("n", earlier.partitionBy("tail")).alias("of_parts")).join(parts, "part") \
          .write.parquet(f"{folder}/before")
    ranked = (encoded.join(spark.read.parquet(f"{folder}/before"), ["part", "tail"])
              .withColumn("rank", F.col("of_parts") + F.col("nth")).withColumn("own", own))
    placed = ranked.join(spark.createDataFrame(plan, ", ".join(f"{c} long" for c in _PLAN)).withColumnRenamed("tail", "of"),
                         F.expr("tail = of and rank between first and last"), "left")
    # A document's full sequences come with the first piece of its end, or alone if it has none.
    pieces = F.expr(f"""concat(
        if(own > 0 and coalesce(skip, 0) = 0, transform(sequence(0, own - 1), i -> named_struct(
            'start', i * {sequence}L, 'length', {sequence}L, 'sequence_id', full_of_parts + full_before + i, 'offset', 0L)), array()),
        if(pack is null, array(), array(named_struct(
            'start', own * {sequence}L + skip, 'length', length, 'sequence_id', {full}L + pack + rank - first, 'offset', at))))""")
    return (placed.select("doc_id", "doc_tokens", "tokens", F.explode(pieces).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset",
                    F.expr("slice(tokens, cast(piece.start as int) + 1, cast(piece.length as int))").alias("tokens")))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with the checksum of its ids."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_dir).select(
        "doc_id", "start", "length", ids_crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
