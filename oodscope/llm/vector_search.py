"""Exact search for the vectors with the largest inner products.

Queries and candidates are cut into blocks, and each pair of blocks meets once in
a task of bounded memory: numpy multiplies them tile by tile and keeps only the
best candidates of each query. The short lists are then merged in a tree, a few
at a time, so no task sees all lists of a query and the driver sees none.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.config import checkpoint_dir

TOP = 20
# Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 64
# Rows of a block of candidates and of queries, and queries multiplied at a time.
SHARD_ROWS = 16384
QUERY_ROWS = 8192
TILE_ROWS = 128
# Lists merged in one step.
FAN_IN = 16


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, dims): one row for each id, without null vectors and null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(finite).dropDuplicates(["vec_id"]).withColumn("dims", F.size("embedding")))


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP, shard_rows: int = SHARD_ROWS,
                 query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `top` largest integer inner products.

    `vectors` and `queries` hold vec_id and embedding. A query doesn't meet the
    candidate of its own id. Ties go to the smaller vec_id. Vectors that are null,
    or have null or non-finite components, take no part, rows that repeat an id
    count once, and only vectors of equal length meet. A score beyond the range
    of a long is the nearest long. Queries without candidates have no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    candidates = usable(vectors).checkpoint()
    asked = usable(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), "dims").checkpoint()
    shards, blocks = ceil(candidates.count() / shard_rows) or 1, ceil(asked.count() / query_rows) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64(rows[0]), F.lit(parts))) \
                   .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    pair = ["dims", "shard", "block"]
    lists = (dealt(asked, "block", blocks, "shard", shards).groupBy(*pair)
             .cogroup(dealt(candidates, "shard", shards, "block", blocks).groupBy(*pair))
             .applyInArrow(lambda q, c: _best(q, c, top),
                           "query_id long, shard long, best array<struct<lost: long, vec_id: long>>"))
    while shards > 1:
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, top).alias("best")))
        shards = ceil(shards / FAN_IN)
    return (lists.select("query_id", F.posexplode("best").alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", F.expr("-found.lost").alias("score")))


def _matrix(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and the scaled vectors, whole numbers held as doubles."""
    ids, flat = ids.to_numpy(), vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids)
    return ids[order], np.floor(SCALE * flat.astype(np.float64)).reshape(len(ids), -1)[order]


def _best(queries: pa.Table, candidates: pa.Table, top: int) -> pa.Table:
    """The best candidates of each query in this pair of blocks, best first."""
    out = pa.schema([("query_id", pa.int64()), ("shard", pa.int64()),
                     ("best", pa.list_(pa.struct([("lost", pa.int64()), ("vec_id", pa.int64())])))])
    if not queries.num_rows or not candidates.num_rows:
        return out.empty_table()
    (asked, Q), (ids, C) = _matrix(queries["query_id"], queries["query"]), _matrix(candidates["vec_id"], candidates["embedding"])
    largest = max(1.0, np.abs(Q).max(initial=0)) * max(1.0, np.abs(C).max(initial=0)) * max(1, Q.shape[1])
    if largest >= 2.0 ** 53:  # beyond the whole numbers that doubles hold: Python's have no limit
        Q, C = (np.array([[int(x) for x in row] for row in M], object).reshape(M.shape) for M in (Q, C))
    lists = []
    for start in range(0, len(asked), TILE_ROWS):
        own, scores = asked[start:start + TILE_ROWS], Q[start:start + TILE_ROWS] @ C.T
        if scores.dtype == object:
            scores = np.clip(scores, -2 ** 63 + 1, 2 ** 63 - 1).astype(np.int64)
        keep = _largest(scores, ids[None, :] != own[:, None], top)
        for query, row, kept in zip(own, scores, keep):
            at = np.flatnonzero(kept)
            at = at[np.argsort(-row[at], kind="stable")]
            lists.append((query, -row[at].astype(np.int64), ids[at]))
    ends = np.cumsum([0] + [len(x[2]) for x in lists])
    found = pa.StructArray.from_arrays([pa.array(np.concatenate([x[i] for x in lists])) for i in (1, 2)], ["lost", "vec_id"])
    return pa.table([pa.array([x[0] for x in lists], pa.int64()),
                     pa.array(np.full(len(lists), candidates["shard"][0].as_py())),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)], schema=out)


def _largest(scores: np.ndarray, allowed: np.ndarray, top: int) -> np.ndarray:
    """Marks the `top` largest allowed scores of each row, the first of equal ones."""
    if scores.shape[1] <= top:
        return allowed
    # One more than asked, since the query's own row may be among them.
    least = np.partition(scores, -(top + 1), axis=1)[:, -(top + 1)] if scores.shape[1] > top + 1 else scores.min(1)
    above = allowed & (scores > least[:, None])
    ties = allowed & (scores == least[:, None])
    marked = above | ties & (np.cumsum(ties, axis=1) <= top - above.sum(1)[:, None])
    for row in np.flatnonzero(above.sum(1) > top):  # the query's own row wasn't among them
        at = np.flatnonzero(above[row])
        marked[row] = False
        marked[row, at[np.argsort(-scores[row, at], kind="stable")[:top]]] = True
    return marked


def most_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of each one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    found = top_products(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
