"""Stored results: reading files with drifting schemas, and score arrays.

Result files written over a long sweep do not share one schema: parameter
structs gain fields and empty layer lists are typed differently. Each file
group is read with its own schema and the groups are unioned by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.functions.lineage import drop_copies


def read_results(spark: SparkSession, pattern: str) -> DataFrame:
    """Union by name of every Parquet file matching `pattern`; no match is an error.

    Spark lists and opens the files, so they may lie on any file system that the
    cluster shares. Files are grouped by schema, each group is read by its own
    schema, and the groups are combined with missing columns as null.
    """
    def schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pq.read_schema(pa.BufferReader(f.as_buffer())).to_string(show_schema_metadata=False)
                     for f in batch["content"]]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(found, pa.string())], ["path", "schema"])

    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no result files match {pattern}") from error
    groups = (files.select("path", "content").mapInArrow(schemas, "path string, schema string")
              .groupBy("schema").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("schema").collect())
    if not groups:
        raise FileNotFoundError(f"no result files match {pattern}")
    frames = [_typed(spark.read.parquet(*group.paths)) for group in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# Method and shaping parameters that runs are stored with.
PARAMETERS = {
    "output_activation": "string", "temperature": "bigint", "eps": "double", "gamma": "double", "k": "bigint",
    "nearest": "bigint", "use_gpu": "boolean", "princ_dims": "double", "pca_origin": "string",
    "orders": "array<bigint>", "aggregator": "string", "use_react": "boolean", "react_quantile": "double",
    "use_scale": "boolean", "scale_percentile": "double", "use_ash": "boolean", "ash_percentile": "double",
}


def flat_results(results: DataFrame) -> DataFrame:
    """Stored results with a column for each parameter and the fitted layers; repeated rows stay."""
    stored = results.schema["init_params"].dataType.fieldNames()
    parameters = [(F.col(f"init_params.{name}") if name in stored else F.lit(None)).cast(kind).alias(name)
                  for name, kind in PARAMETERS.items()]
    metrics = ["auroc", "tpr5fpr", "fpr95tpr", "ap_score"]
    return results.select(
        "uid", "id_dataset", "ood_group", "ood_dataset", "model", "layer_pack", "method", *parameters,
        F.col("fit_params.feature_layers_id").alias("feature_layers"),
        *[F.col(f"{m}_val").cast("double").alias(f"{m}_val") for m in metrics], *metrics)


def _typed(df: DataFrame) -> DataFrame:
    """Cast columns whose type drifts between files to their stored types.

    An empty layer list is written as a list of integers, and empty score
    lists likewise; without the cast a union would coerce every layer name
    to a number.
    """
    if "fit_params" in df.columns:
        fields = df.schema["fit_params"].dataType.fieldNames()
        if "feature_layers_id" in fields:
            df = df.withColumn("fit_params", F.struct(
                F.col("fit_params.feature_layers_id").cast("array<string>").alias("feature_layers_id")))
    for c in ("id_scores", "ood_scores"):
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("array<double>"))
    return df


def pack_scores(run_scores: DataFrame) -> DataFrame:
    """One row per (uid, dataset, split) with sample ids and scores in sample order."""
    s = drop_copies(run_scores, "score_id")
    g = s.groupBy("uid", "dataset", "split").agg(
        F.sort_array(F.collect_list(F.struct("sample_id", "score_id", "score"))).alias("_r"))
    return g.select("uid", "dataset", "split", F.size("_r").cast("int").alias("n"),
                    F.transform("_r", lambda r: r["sample_id"]).alias("sample_ids"),
                    F.transform("_r", lambda r: r["score"]).alias("scores"))


def unpack_scores(packed: DataFrame) -> DataFrame:
    """Long (uid, dataset, split, sample_id, score) rows from score arrays."""
    z = packed.select("uid", "dataset", "split",
                      F.arrays_zip(F.col("sample_ids").alias("sample_id"),
                                   F.col("scores").alias("score")).alias("_z"))
    return z.select("uid", "dataset", "split", F.inline("_z"))


PACK_SCORE_ARRAYS_SQL = """
SELECT uid, dataset, split, count(*)::INT AS n,
  list(sample_id ORDER BY sample_id, score_id) AS sample_ids,
  list(score ORDER BY sample_id, score_id) AS scores
FROM (SELECT DISTINCT ON (score_id) * FROM run_scores) GROUP BY ALL
"""
