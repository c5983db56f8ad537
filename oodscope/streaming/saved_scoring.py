"""Activations scored by saved detectors as they arrive.

Each micro-batch writes its scores to a folder of its own, named by its number.
A batch that is replayed after a failure replaces that folder, so
nothing is lost or written twice. Rows that arrive repeatedly are scored each time with the same
result and count once when the scores are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oodscope.config import run_folder
from oodscope.functions.lineage import drop_copies
from oodscope.operators.saved_detectors import SavedDetectors, fit_and_save
from oodscope.sources.tables import read_table, stream_table


def start_scoring(stream: DataFrame, detectors: SavedDetectors, folder: str):
    """Score what has arrived, with results and progress kept in `folder`; returns the StreamingQuery."""
    def score_batch(batch: DataFrame, number: int) -> None:
        detectors.score(batch).write.mode("overwrite").parquet(os.path.join(folder, "scores", f"batch={number}"))

    return (stream.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .foreachBatch(score_batch).trigger(availableNow=True).start())


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feat_id and method of all that was scored."""
    return drop_copies(spark.read.parquet(os.path.join(folder, "scores")).drop("batch"), ["feat_id", "method"])


def score_with_saved_detectors(spark: SparkSession, root: str) -> DataFrame:
    """Fit, calibrate and save all feature detectors, then score `activations` as a stream."""
    folder = run_folder(spark, "saved-detectors")
    saved = os.path.join(folder, "detectors")
    fit_and_save(spark, *(read_table(spark, root, name) for name in
                          ("activations", "layer_packs", "dataset_splits", "classifier_heads")), saved)
    start_scoring(stream_table(spark, root, "activations"), SavedDetectors(spark, saved), folder).awaitTermination()
    return read_scores(spark, folder)
