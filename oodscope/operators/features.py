"""Feature-table operators: scored layers, pack selection, pooling and head logits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oodscope.functions.lineage import drop_copies
from oodscope.functions.kernels import ModelStates, collect_heads, map_by_key, stack
from oodscope.operators.catalog import heads as dedup_heads
from oodscope.operators.catalog import layer_predicate, pack_layers, scored_layers
from oodscope.operators.validation import valid_activations

ROW_COLUMNS = ["feat_id", "id_dataset", "model", "dataset", "split", "sample_id", "label"]


def last_layer_rows(acts: DataFrame, packs: DataFrame, where: Column | None = None) -> DataFrame:
    """Valid rows of each model's scored layer (largest pos of its 'full' pack)."""
    rows = acts.where(layer_predicate(scored_layers(packs)))
    return valid_activations(rows, where)


def select_pack_layers(acts: DataFrame, packs: DataFrame) -> DataFrame:
    """(layer_pack, feat_id, model, layer, pos) for activation rows named by a pack."""
    layers = F.broadcast(pack_layers(packs))
    rows = drop_copies(acts.select("feat_id", "model", "layer"), "feat_id")
    return rows.join(layers, on=["model", "layer"]).select(
        "layer_pack", "feat_id", "model", "layer", F.col("pos").cast("int"))


def pooled(activation: Column, shape: Column) -> Column:
    """Channel means of a [C, ...] map, token means of a [T, D] map, or the vector itself."""
    a = activation
    ndim = F.size(shape)
    c0 = F.element_at(shape, 1).cast("int")
    spatial = (F.size(activation) / c0).cast("int")
    channel_mean = F.transform(
        F.sequence(F.lit(0), c0 - 1),
        lambda c: F.aggregate(F.slice(a, c * spatial + 1, spatial), F.lit(0.0),
                              lambda acc, x: acc + x) / spatial)
    t = F.element_at(shape, 1).cast("int")
    d = F.element_at(shape, 2).cast("int")
    token_mean = F.transform(
        F.sequence(F.lit(0), d - 1),
        lambda j: F.aggregate(F.sequence(F.lit(0), t - 1), F.lit(0.0),
                              lambda acc, i: acc + F.element_at(a, i * d + j + 1)) / t)
    return (F.when(ndim == 1, activation.cast("array<double>")).when(ndim == 2, token_mean)
            .otherwise(channel_mean))


def first_token(activation: Column, shape: Column) -> Column:
    """The first token's vector of a [T, D] map; null for other shapes."""
    return F.when(F.size(shape) == 2, F.slice(activation, 1, F.element_at(shape, 2)).cast("array<double>"))


def pool_features(acts: DataFrame) -> DataFrame:
    """(feat_id, model, layer, pooled) for every valid activation row."""
    valid = valid_activations(acts)
    return valid.select("feat_id", "model", "layer",
                        pooled(F.col("activation"), F.col("shape")).alias("pooled"))


def head_logits(spark: SparkSession, rows: DataFrame, heads: DataFrame,
                keep_activation: bool = False) -> DataFrame:
    """logits = W h + b for rows whose width matches their model's head.

    One NumPy matrix product per model and Arrow batch.
    """
    states = ModelStates(spark, collect_heads(dedup_heads(heads)))

    def fn(key, part: pd.DataFrame):
        st = states.get(key)
        if st is None:
            return None
        W, b = st
        ok = part["activation"].map(len) == W.shape[1]
        part = part[ok.values]
        if part.empty:
            return None
        Z = stack(part["activation"].values) @ W.T + b
        out = part[ROW_COLUMNS].copy()
        out["logits"] = list(Z)
        if keep_activation:
            out["activation"] = part["activation"].values
        return out

    schema = ("feat_id long, id_dataset string, model string, dataset string, split string, "
              "sample_id long, label int, logits array<double>")
    if keep_activation:
        schema += ", activation array<float>"
    return map_by_key(rows.select(*ROW_COLUMNS, "activation"), ["id_dataset", "model"], schema, fn)


def first_per_sample(df: DataFrame, id_col: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the row with the smallest id per (id_dataset, model, dataset, split, sample_id).

    `within` names further columns (such as a detector variant) that each keep their own row.
    """
    keys = ["id_dataset", "model", "dataset", "split", "sample_id", *within]
    w = Window.partitionBy(*keys).orderBy(id_col)
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")


POOL_FEATURES_SQL = """
WITH v AS (
  SELECT DISTINCT ON (feat_id) * FROM activations
  WHERE activation IS NOT NULL
    AND len(activation) = list_reduce(list_transform(shape, lambda x: x::BIGINT), lambda a, b: a * b)
    AND len(list_filter(activation, lambda x: isnan(x) OR isinf(x))) = 0
)
SELECT feat_id, model, layer,
  CASE WHEN len(shape) = 1 THEN list_transform(activation, lambda x: x::DOUBLE)
       WHEN len(shape) = 2 THEN list_transform(range(shape[2]),
         lambda j: list_avg(list_transform(range(shape[1]), lambda t: activation[t * shape[2] + j + 1]::DOUBLE)))
       ELSE list_transform(range(shape[1]),
         lambda c: list_avg(list_transform(activation[c * (len(activation) // shape[1]) + 1 :
                                                 (c + 1) * (len(activation) // shape[1])], lambda x: x::DOUBLE)))
  END AS pooled
FROM v
"""

SELECT_PACK_LAYERS_SQL = """
WITH a AS (SELECT DISTINCT ON (feat_id) feat_id, model, layer FROM activations),
p AS (SELECT DISTINCT model, layer_pack, pos, layer FROM layer_packs WHERE layer IS NOT NULL)
SELECT p.layer_pack, a.feat_id, a.model, a.layer, p.pos::INT AS pos
FROM a JOIN p ON a.model = p.model AND a.layer = p.layer
"""

HEAD_LOGITS_SQL = """
WITH fl AS (
  SELECT model, layer FROM layer_packs WHERE layer_pack = 'full' AND layer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY pos DESC) = 1
), v AS (
  SELECT DISTINCT ON (a.feat_id) a.* FROM activations a JOIN fl USING (model, layer)
  WHERE a.activation IS NOT NULL
    AND len(a.activation) = list_reduce(list_transform(a.shape, lambda x: x::BIGINT), lambda p, q: p * q)
    AND len(list_filter(a.activation, lambda x: isnan(x) OR isinf(x))) = 0
), h AS (SELECT DISTINCT ON (id_dataset, model, class) * FROM classifier_heads),
w AS (SELECT id_dataset, model, min(len(weights)) AS d FROM h GROUP BY ALL)
SELECT v.feat_id, v.id_dataset, v.model, v.dataset, v.split, v.sample_id, v.label,
  list(list_dot_product(h.weights, v.activation::DOUBLE[]) + h.bias ORDER BY h.class) AS logits
FROM v JOIN w USING (id_dataset, model) JOIN h USING (id_dataset, model)
WHERE len(v.activation) = w.d
GROUP BY ALL
"""
