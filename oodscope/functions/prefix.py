"""Exact running sums over groups of any size.

A window partitioned by a group key puts the whole group into one task, which
fails when one key holds a large share of all rows. Here rows are
range-partitioned on (group key, order), each task sums its own slice, and each
slice adds the totals of the slices of the same group that precede it. Only
one small table of (group, partition) totals is windowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oodscope.functions.lineage import materialize

def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 values: Sequence[str], outputs: Sequence[str],
                 num_partitions: int | None = None, with_totals: bool = False) -> DataFrame:
    """Add inclusive running sums of `values` per `keys` in `order` as `outputs`.

    `order` must be a total order within each group (for example distinct
    scores), so that "inclusive" is well defined. With `with_totals`, each
    group's total of every value is added as `<output>_total`, taken from the
    small per-slice table at no extra shuffle.
    """
    keys = list(keys)
    ranged = (df.repartitionByRange(num_partitions, *keys, *order) if num_partitions
              else df.repartitionByRange(*keys, *order))
    # Written once: two branches read the slices, and each would otherwise draw its own bounds.
    ranged = materialize(ranged.withColumn("_slice", F.spark_partition_id()))
    local_w = (Window.partitionBy(*keys, "_slice").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_loc_{o}")
                                 for v, o in zip(values, outputs)])
    totals = ranged.groupBy(*keys, "_slice").agg(
        *[F.sum(v).alias(f"_tot_{o}") for v, o in zip(values, outputs)])
    before_w = (Window.partitionBy(*keys).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    group_w = Window.partitionBy(*keys)
    offsets = totals.select(*keys, "_slice", *[
        F.coalesce(F.sum(f"_tot_{o}").over(before_w), F.lit(0)).alias(f"_off_{o}")
        for o in outputs], *[F.sum(f"_tot_{o}").over(group_w).alias(f"{o}_total")
                             for o in outputs if with_totals])
    joined = local.join(offsets, on=[*keys, "_slice"], how="inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_loc_{o}") + F.col(f"_off_{o}")).alias(o) for o in outputs],
        *[F.col(f"{o}_total") for o in outputs if with_totals])
