"""Materialising an intermediate table that several branches of a plan read.

A scored table read by several branches would otherwise be recomputed, with
its validation shuffles and Python kernels, once per branch. A reliable
checkpoint writes it once to the cluster's shared checkpoint folder and cuts
the lineage; when the session names no such folder the table is persisted
instead, which Spark recomputes from lineage if an executor is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` when spark.checkpoint.dir is set, else persist it to memory and disk."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def drop_copies(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep one row per id of a table whose rows sharing an id are copies.

    Keyed deduplication keeps exactly one row per id; it measured faster here
    than grouping on every column, whose keys include whole arrays.
    """
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))
