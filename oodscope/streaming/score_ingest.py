"""Exactly-once ingestion of arriving per-sample scores into the score store.

Each micro-batch drops repeated score_ids within itself and those already in
the store (an anti-join that only touches the store partitions of the batch's
runs), then appends to the store partitioned by uid. The stream's checkpoint
records which input files each batch covered, so a restart resumes after the
last committed batch; a batch that is replayed after a failure finds its rows
already stored and adds nothing. No unbounded deduplication state is kept.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.config import run_folder
from oodscope.functions.lineage import drop_copies
from oodscope.sources.tables import stream_table

COLUMNS = ["score_id", "uid", "dataset", "split", "sample_id", "score", "scored_at"]
# Named when reading, since Spark would take a partition folder of digits for a number.
SCHEMA = ("score_id long, uid string, dataset string, split string, sample_id long, score double, "
          "scored_at timestamp")


def _stored(spark: SparkSession, store: str) -> DataFrame | None:
    """The store's rows, or None if nothing has been written yet; any other failure is raised."""
    try:
        return spark.read.schema(SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_batch(batch: DataFrame, store: str) -> None:
    """Append the batch's new score_ids to the store, reading only the partitions of the batch's runs."""
    rows = drop_copies(batch.select(*COLUMNS), "score_id")
    if (stored := _stored(batch.sparkSession, store)) is not None:
        uids = [r.uid for r in rows.select("uid").distinct().collect()]
        rows = rows.join(stored.where(F.col("uid").isin(uids)).select("score_id"), on="score_id", how="left_anti")
    # A run's rows are brought together first: if every task wrote to every run's folder, there would be tasks times
    # runs files, and each reader has to list them all. Only runs too large for a task are split.
    rows.hint("rebalance", "uid").write.mode("append").partitionBy("uid").parquet(store)


def start_score_ingest(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: ingest_batch(df, store)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The score store in its source column order."""
    return spark.read.schema(SCHEMA).parquet(store).select(*COLUMNS)


def streaming_score_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest `run_scores` as a stream into a fresh store and return the stored rows."""
    base = run_folder(spark, "score-ingest")
    store, ckpt = os.path.join(base, "store"), os.path.join(base, "checkpoint")
    start_score_ingest(stream_table(spark, root, "run_scores"), store, ckpt).awaitTermination()
    return read_store(spark, store)


STREAMING_SCORE_INGEST_SQL = """
SELECT DISTINCT ON (score_id) score_id, uid, dataset, split, sample_id, score,
  scored_at AT TIME ZONE 'UTC' AS scored_at
FROM run_scores
"""
