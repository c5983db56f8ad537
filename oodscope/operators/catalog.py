"""Catalog lookups: class counts, layer packs, scored layers and linear heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_counts(splits: DataFrame) -> DataFrame:
    """(dataset, num_classes) for datasets whose catalog rows state a class count."""
    return (splits.where(F.col("num_classes").isNotNull())
            .groupBy("dataset").agg(F.max("num_classes").alias("num_classes")))


def pack_layers(packs: DataFrame, pack: str | None = None) -> DataFrame:
    """Distinct (model, layer_pack, pos, layer) rows naming a layer."""
    rows = packs.where(F.col("layer").isNotNull())
    if pack is not None:
        rows = rows.where(F.col("layer_pack") == pack)
    return rows.select("model", "layer_pack", "pos", "layer").distinct()


def scored_layers(packs: DataFrame) -> DataFrame:
    """(model, layer): the layer at the largest pos of each model's 'full' pack."""
    full = pack_layers(packs, "full")
    w = Window.partitionBy("model").orderBy(F.col("pos").desc())
    return (full.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("model", "layer"))


def heads(head_rows: DataFrame) -> DataFrame:
    """Classifier head rows, one per (id_dataset, model, class)."""
    return head_rows.select("id_dataset", "model", "class", "weights", "bias").dropDuplicates(
        ["id_dataset", "model", "class"])


def distinct_pairs(benchmarks: DataFrame) -> DataFrame:
    """Distinct (id_dataset, ood_group, ood_dataset) pairings."""
    return benchmarks.select("id_dataset", "ood_group", "ood_dataset").distinct()


def layer_predicate(layers: DataFrame):
    """A literal (model, layer) predicate from a small catalog selection.

    A literal predicate reaches the Parquet scan as a pushed filter, and prunes
    partitions when the feature table is partitioned by model and layer.
    """
    from functools import reduce

    pairs = sorted({(r["model"], r["layer"]) for r in layers.select("model", "layer").collect()})
    if not pairs:
        return F.lit(False)
    by_model: dict = {}
    for m, l_ in pairs:
        by_model.setdefault(m, []).append(l_)
    terms = [(F.col("model") == m) & F.col("layer").isin(ls) for m, ls in by_model.items()]
    return reduce(lambda a, b: a | b, terms)
