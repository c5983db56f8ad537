"""ROC metrics of each run, kept current while its scores arrive.

Every micro-batch first enters the score store, which keeps each score once.
The metrics of the runs it touched are then computed from the store and replace
those runs' partitions. A batch replayed after a failure does the same again, so
neither restarts nor the cut into batches change the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oodscope.config import run_folder
from oodscope.operators.metrics import evaluate_scores
from oodscope.sources.tables import read_table, stream_table
from oodscope.streaming.score_ingest import ingest_batch, read_store

SCHEMA = ("uid string, id_dataset string, ood_group string, ood_dataset string, n_id long, n_ood long, "
          "auroc double, tpr5fpr double, fpr95tpr double, ap_score double, evaluated boolean")


def run_metrics(scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Metrics per (uid, ood_dataset); a run is `evaluated` once all its OOD datasets have an AUROC."""
    whole_run = Window.partitionBy("uid")
    return (evaluate_scores(scores, sweep_runs, benchmarks).drop("n_null")
            .withColumn("evaluated", F.min(F.col("auroc").isNotNull()).over(whole_run)))


def update_metrics(batch: DataFrame, store: str, metrics: str, sweep_runs: DataFrame,
                   benchmarks: DataFrame) -> None:
    """Store the batch's new scores and rewrite the metrics of its runs."""
    uids = [r.uid for r in batch.select("uid").distinct().collect()]
    ingest_batch(batch, store)
    scores = read_store(batch.sparkSession, store).where(F.col("uid").isin(uids))
    (run_metrics(scores, sweep_runs, benchmarks).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("uid").parquet(metrics))


def start_run_metrics(stream: DataFrame, folder: str, sweep_runs: DataFrame, benchmarks: DataFrame):
    """Process what has arrived, with scores, metrics and progress kept in `folder`; returns the StreamingQuery."""
    store, metrics = os.path.join(folder, "scores"), os.path.join(folder, "metrics")
    return (stream.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .foreachBatch(lambda batch, _: update_metrics(batch, store, metrics, sweep_runs, benchmarks))
            .trigger(availableNow=True).start())


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The current metrics kept in `folder`."""
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return spark.read.schema(SCHEMA).parquet(os.path.join(folder, "metrics")).select(*names)


def streaming_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of every run after its scores have arrived as a stream."""
    folder = run_folder(spark, "run-metrics")
    start_run_metrics(stream_table(spark, root, "run_scores"), folder, read_table(spark, root, "sweep_runs"),
                      read_table(spark, root, "ood_benchmarks")).awaitTermination()
    return read_metrics(spark, folder)
