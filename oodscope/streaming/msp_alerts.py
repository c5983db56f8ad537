"""Low-confidence alerts on arriving logit rows, counted per event hour.

Rows are validated as in the logit quarantine, repeated logit_ids are dropped
within a 48-hour event-time watermark, and each row is flagged when its top
softmax probability is below one half. Hourly windows of extracted_at are
aggregated with the same 48-hour allowance, so a late row counts in its own
hour. Every micro-batch writes the windows it updated, tagged with its batch
id, and the newest version of each window is the result; replaying a batch
rewrites identical rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oodscope.config import run_folder
from oodscope.operators.logit_detectors import msp_score
from oodscope.operators.validation import logit_reason
from oodscope.operators.catalog import class_counts
from oodscope.sources.tables import read_table, stream_table

KEYS = ["id_dataset", "model", "dataset"]


def flagged_rows(stream: DataFrame, splits: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Valid, deduplicated stream rows with their MSP score and flag."""
    counts = F.broadcast(class_counts(splits).withColumnRenamed("dataset", "id_dataset"))
    rows = stream.withWatermark("extracted_at", lateness).join(counts, on="id_dataset", how="left")
    rows = rows.where(logit_reason(F.col("num_classes")).isNull())
    rows = rows.dropDuplicatesWithinWatermark(["logit_id"])
    score = msp_score(F.col("logits"))
    return rows.select("logit_id", *KEYS, "sample_id", "extracted_at", score.alias("score"),
                       (score > -0.5).alias("flagged"))


def hourly_counts(flagged: DataFrame) -> DataFrame:
    """Rows and flags per (id_dataset, model, dataset, event hour)."""
    return flagged.groupBy(*KEYS, F.window("extracted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("flagged"), 1)).alias("n_flagged"))


def start_msp_alerts(stream: DataFrame, splits: DataFrame, counts_path: str, alerts_path: str,
                     checkpoint: str, available_now: bool = True):
    """Start the hourly-count stream and the alert stream; returns both queries."""
    flagged = flagged_rows(stream, splits)
    counts = hourly_counts(flagged)
    q1 = (counts.writeStream.outputMode("update")
          .option("checkpointLocation", os.path.join(checkpoint, "counts"))
          .foreachBatch(lambda df, bid: df.select(
              *KEYS, F.col("w.start").alias("window_start"), "n_rows", "n_flagged",
              F.lit(bid).cast("long").alias("batch_id"))
              .write.mode("overwrite").parquet(os.path.join(counts_path, f"batch={bid}"))))
    q2 = (flagged.where("flagged").writeStream.outputMode("append").format("parquet")
          .option("checkpointLocation", os.path.join(checkpoint, "alerts")))
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    return q1.start(), q2.start(alerts_path)


def final_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest version of every window across all written batches."""
    c = spark.read.parquet(counts_path)
    w = Window.partitionBy(*KEYS, "window_start").orderBy(F.col("batch_id").desc())
    return (c.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*KEYS, "window_start", F.col("n_rows").cast("long"),
                    F.col("n_flagged").cast("long")))


def streaming_msp_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run the alert stream over `logit_rows` into fresh folders; return the hourly counts."""
    base = run_folder(spark, "msp-alerts")
    counts_path, alerts = os.path.join(base, "counts"), os.path.join(base, "alerts")
    q1, q2 = start_msp_alerts(stream_table(spark, root, "logit_rows"),
                              read_table(spark, root, "dataset_splits"), counts_path, alerts,
                              os.path.join(base, "checkpoint"))
    q1.awaitTermination()
    q2.awaitTermination()
    return final_counts(spark, counts_path)


STREAMING_MSP_ALERTS_SQL = """
WITH c AS (
  SELECT dataset, max(num_classes) AS num_classes FROM dataset_splits
  WHERE num_classes IS NOT NULL GROUP BY dataset
), v AS (
  SELECT DISTINCT ON (l.logit_id) l.*, list_max(l.logits) AS m
  FROM logit_rows l JOIN c ON c.dataset = l.id_dataset
  WHERE l.logits IS NOT NULL AND len(l.logits) = c.num_classes
    AND len(list_filter(l.logits, lambda x: isnan(x) OR isinf(x))) = 0
)
SELECT id_dataset, model, dataset,
  date_trunc('hour', extracted_at AT TIME ZONE 'UTC') AS window_start,
  count(*) AS n_rows,
  count(*) FILTER (WHERE 1.0 / list_sum(list_transform(logits, lambda x: exp(x - m))) < 0.5) AS n_flagged
FROM v GROUP BY ALL
"""
