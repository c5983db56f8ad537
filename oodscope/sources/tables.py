"""Table access by name under a data root, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table `name` under `root`."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root`."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` as a stream of arriving Parquet files.

    A table stored as a folder is watched for new files; a table stored as one
    file is matched by a pattern so that the stream source sees its folder.
    All files that wait form one micro-batch: each batch has a fixed cost and may read what
    earlier ones stored, so a batch for each file would take time with the square of their number.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if os.path.isdir(path):
        return reader.parquet(path)
    head, tail = os.path.split(path)
    return reader.parquet(os.path.join(head, tail[:-1] + f"[{tail[-1]}]"))
