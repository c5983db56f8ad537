"""Array expressions evaluated inside the JVM (no Python on the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def product(arr: Column) -> Column:
    """Product of an integer array, as a long (1 for an empty array)."""
    return F.aggregate(arr, F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def array_sum(arr: Column) -> Column:
    """Sum of a numeric array in double."""
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def all_finite(arr: Column) -> Column:
    """True when no entry is NaN or infinite."""
    return F.forall(arr, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(INF)))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two arrays in double."""
    return array_sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))


def _lse_step(acc: Column, x: Column) -> Column:
    """Streaming log-sum-exp: keep the running maximum m and sum s of exp(x - m)."""
    return F.when(x > acc["m"], F.struct(x.alias("m"), (acc["s"] * F.exp(acc["m"] - x) + 1).alias("s"))) \
        .otherwise(F.struct(acc["m"].alias("m"), (acc["s"] + F.exp(x - acc["m"])).alias("s")))


def with_softmax_stats(z: Column, finish) -> Column:
    """One pass over z that yields (m = max z, s = sum exp(z - m)), then `finish(acc)`.

    Later passes run inside `finish`, where m and s are lambda variables, so
    nothing is recomputed per element however the optimizer merges projections.
    """
    z = z.cast("array<double>")
    init = F.struct(F.lit(float("-inf")).alias("m"), F.lit(0.0).alias("s"))
    return F.aggregate(z, init, _lse_step, finish)


def logsumexp(z: Column) -> Column:
    """ln sum exp(z), computed with a running maximum so that large magnitudes stay finite."""
    return with_softmax_stats(z, lambda acc: acc["m"] + F.log(acc["s"]))


def softmax(z: Column) -> Column:
    """Softmax of a logit array, shifted by the maximum."""
    zd = z.cast("array<double>")
    return with_softmax_stats(z, lambda acc: F.transform(zd, lambda x: F.exp(x - acc["m"]) / acc["s"]))


def argmax(z: Column) -> Column:
    """0-based index of the largest entry, ties to the lower index."""
    return F.array_position(z, F.array_max(z)).cast("int") - 1


def to_double_array(arr: Column) -> Column:
    """Cast an array to array<double>."""
    return arr.cast("array<double>")
