"""Validation of stored activations and exported logits.

Rows equal in their id are copies and count once. A bad row is set aside with
the first matching reason; clean rows are what every detector reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oodscope.functions.arrays import all_finite, product
from oodscope.functions.lineage import drop_copies
from oodscope.operators.catalog import class_counts


def activation_reason() -> Column:
    """Reason an activation row is invalid, or null when it is valid."""
    act = F.col("activation")
    return (F.when(act.isNull(), F.lit("null_activation"))
            .when(F.size(act).cast("long") != product(F.col("shape")), F.lit("shape_mismatch"))
            .when(~all_finite(act), F.lit("non_finite")))


def valid_activations(acts: DataFrame, where: Column | None = None) -> DataFrame:
    """Valid activation rows, each feat_id once, after an optional filter.

    The filter runs first so that it reaches the Parquet scan and shrinks the
    shuffle that removes repeated rows.
    """
    rows = acts if where is None else acts.where(where)
    return drop_copies(rows.where(activation_reason().isNull()), "feat_id")


def activation_rejects(acts: DataFrame) -> DataFrame:
    """One row per distinct rejected feat_id with model, layer and reason."""
    return drop_copies(acts.select("feat_id", "model", "layer", activation_reason().alias("reason"))
                       .where(F.col("reason").isNotNull()), "feat_id")


def logit_reason(num_classes: Column) -> Column:
    """Reason a logit row is invalid, or null when it is valid."""
    z = F.col("logits")
    return (F.when(z.isNull(), F.lit("null_logits"))
            .when(~F.coalesce(F.size(z) == num_classes, F.lit(False)), F.lit("wrong_length"))
            .when(~all_finite(z), F.lit("non_finite")))


def with_logit_reason(logit_rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Logit rows with `num_classes` of their id_dataset and a `reason` column."""
    counts = F.broadcast(class_counts(splits).withColumnRenamed("dataset", "id_dataset"))
    rows = logit_rows.join(counts, on="id_dataset", how="left")
    return rows.withColumn("reason", logit_reason(F.col("num_classes")))


def valid_logits(logit_rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Valid logit rows, each logit_id once."""
    return drop_copies(with_logit_reason(logit_rows, splits).where(F.col("reason").isNull())
                       .drop("reason"), "logit_id")


def logit_rejects(logit_rows: DataFrame, splits: DataFrame) -> DataFrame:
    """One row per distinct rejected logit_id with its reason."""
    return drop_copies(with_logit_reason(logit_rows, splits).where(F.col("reason").isNotNull())
                       .select("logit_id", "id_dataset", "model", "reason"), "logit_id")


def reason_counts(rejects: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per reason within `keys`, for quarantine reports."""
    return rejects.groupBy(*keys, "reason").agg(F.count(F.lit(1)).alias("n"))


def write_validated(clean: DataFrame, rejects: DataFrame, clean_path: str,
                    rejects_path: str, partition_by: list[str] | None = None) -> None:
    """Write the clean table and the quarantine table."""
    writer = clean.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(clean_path)
    rejects.write.mode("overwrite").parquet(rejects_path)


VALIDATE_LOGITS_SQL = """
WITH c AS (
  SELECT dataset, max(num_classes) AS num_classes FROM dataset_splits
  WHERE num_classes IS NOT NULL GROUP BY dataset
), r AS (
  SELECT DISTINCT ON (l.logit_id) l.logit_id, l.id_dataset, l.model,
    CASE WHEN l.logits IS NULL THEN 'null_logits'
         WHEN c.num_classes IS NULL OR len(l.logits) <> c.num_classes THEN 'wrong_length'
         WHEN len(list_filter(l.logits, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
    END AS reason
  FROM logit_rows l LEFT JOIN c ON c.dataset = l.id_dataset
)
SELECT logit_id, id_dataset, model, reason FROM r WHERE reason IS NOT NULL
"""

VALIDATE_ACTIVATIONS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (feat_id) feat_id, model, layer,
    CASE WHEN activation IS NULL THEN 'null_activation'
         WHEN len(activation) <> list_reduce(list_transform(shape, lambda x: x::BIGINT), lambda a, b: a * b)
           THEN 'shape_mismatch'
         WHEN len(list_filter(activation, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
    END AS reason
  FROM activations
)
SELECT feat_id, model, layer, reason FROM r WHERE reason IS NOT NULL
"""
