"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is a bitwise majority vote over the hashes of
its word shingles, so that texts with nearly the same shingles get nearly the
same bits. Documents link when their fingerprints differ in few bits, and a
group of near-duplicates is a connected component of these links.

The comparison is exact. Equal fingerprints are merged first, so that a group
of copies costs one comparison. Each fingerprint is then described by the
population counts of its parts. If two fingerprints differ in r bits, their
counts differ by r at most in total, so only tiles of fingerprints with counts
that near to each other meet; numpy compares them by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.config import checkpoint_dir
from oodscope.llm.components import connected_components

# Words to a shingle and the seed of its hash.
SHINGLE_WORDS = 3
HASH_SEED = 42
# Fingerprints link at this many differing bits or fewer.
MAX_BITS = 2
# Parts of a fingerprint with a population count each. More parts skip more tile
# pairs and send each fingerprint to more tiles: 4 suit up to 10^9 distinct fingerprints, 8 more.
PARTS = 4
# Rows and columns of a tile of comparisons.
TILE = (512, 8192)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of a whole text; zero if it has no words.

    Letters A-Z are lower-cased and words end at ASCII white space. A text of
    fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    ways = [tokens[i:] for i in range(min(words, len(tokens)))]
    set_bits, total = np.zeros(64, np.int64), 0
    for part in batched(zip(*ways), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), HASH_SEED) for x in part], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(part)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS, name: str = "bits") -> DataFrame:
    """`docs` with the fingerprint of `text` as a signed long."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))
    return docs.withColumn(name, bits("text"))


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Links (a, b) that join all distinct `bits` within `max_bits` of each other, chains included.

    Each tile pair returns a spanning forest of its matches rather than all of
    them: the components are the same and a dense group can't flood the output.
    """
    width = 64 // parts
    counts = [F.bit_count(F.shiftrightunsigned("bits", i * width).bitwiseAND((1 << width) - 1)).cast("long")
              for i in range(parts)]
    home = sum((F.shiftleft(c + max_bits, 8 * i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    moves = sorted(sum(d << 8 * i for i, d in enumerate(move))
                   for move in product(range(-max_bits, max_bits + 1), repeat=parts)
                   if sum(map(abs, move)) <= max_bits)
    # Of two neighbouring tiles the lower one visits the higher one, once.
    ahead = F.explode(F.array(*(F.lit(m).cast("long") for m in moves if m >= 0)))
    tiles = (fingerprints.select("bits", home.alias("home"), ahead.alias("move"))
             .select((F.col("home") + F.col("move")).alias("tile"), (F.col("move") != 0).alias("visits"), "bits"))
    return (tiles.repartition("tile").sortWithinPartitions("tile", "visits")
            .mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long"))


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare each tile's own rows with each other and with its visitors, which come after them."""
    tile, own = None, np.empty(0, np.uint64)
    for batch in batches:
        tiles, visits, bits = (batch[c].to_numpy(zero_copy_only=False) for c in ("tile", "visits", "bits"))
        bits = bits.view(np.uint64)
        cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if tiles[start] != tile:
                tile, own = tiles[start], np.empty(0, np.uint64)
            here = bits[start:end]
            own = np.concatenate([own, here[~visits[start:end]]])
            for rows in range(0, len(own), TILE[0]):
                for columns in range(0, len(here), TILE[1]):
                    a, b = _forest(own[rows:rows + TILE[0]], here[columns:columns + TILE[1]], max_bits)
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                         ["a", "b"])


def _forest(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each matched fingerprint to one that stands for its component within the tile."""
    near = np.bitwise_count(left[:, None] ^ right[None, :]) <= max_bits
    i, j = np.nonzero(near)
    nodes, j = np.concatenate([left, right]), j + len(left)
    root = np.arange(len(nodes))
    while len(i):
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        i, j = i[apart], j[apart]
        root[high[apart]] = low[apart]
        while (root[root] != root).any():
            root = root[root]
    linked = nodes != nodes[root]
    return nodes[linked], nodes[root[linked]]


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of `docs`: doc_id, text_key, bits, component_id.

    component_id is the smallest doc_id of the row's group, the row's own
    included; rows without an id join groups but never name one (null if no row
    of the group has an id). text_key is a hash of the text that tells apart
    rows sharing an id. Null and blank texts have fingerprint zero and link like
    any other. Other columns are not read; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    marked = (with_fingerprint(docs.select("doc_id", "text"), words)
              .select("doc_id", F.xxhash64("text").alias("text_key"), "bits").checkpoint())
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("bits"), max_bits))
    linked = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left") \
                     .withColumn("root", F.coalesce("root", "bits"))
    named = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(linked.join(named, "root").select("bits", "root", "component_id"), "bits")


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one row of each near-duplicate group, that of the smallest doc_id.

    Rows without an id count as the largest; ties and repeated rows leave one row.
    """
    groups = near_duplicate_groups(docs, words, max_bits)
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    kept = (groups.groupBy("root").agg(F.min(order).alias("kept"))
            .select(*_keys(F.col("kept.doc_id"), F.col("kept.text_key"))))
    keyed = docs.select(F.struct("*").alias("row"), *_keys(F.col("doc_id"), F.xxhash64("text")))
    names = ["_no_id", "_id", "_text_key"]
    return keyed.join(kept, names, "left_semi").dropDuplicates(names).select("row.*")


def _keys(doc_id, text_key) -> list:
    """Join keys that are never null."""
    return [F.isnull(doc_id).alias("_no_id"), F.coalesce(doc_id, F.lit(0)).alias("_id"), text_key.alias("_text_key")]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
