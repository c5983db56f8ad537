"""Deciding with scored runs: alarm thresholds, and which runs differ from the best one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oodscope.functions.lineage import drop_copies, materialize
from oodscope.functions.prefix import running_sums
from oodscope.operators.catalog import distinct_pairs
from oodscope.operators.metrics import auroc_only, dedup_scores, role_rows, usable


def false_alarm_thresholds(scores: DataFrame, keys: Sequence[str], percent: int = 5) -> DataFrame:
    """(keys, threshold): the smallest usable `score` of each key that at most `percent` of them exceed."""
    keys = list(keys)
    counts = scores.groupBy(*keys, "score").agg(F.count(F.lit(1)).alias("c"))
    above = running_sums(counts, keys, [F.col("score").desc()], ["c"], ["at_least"], with_totals=True)
    return (above.where((F.col("at_least") - F.col("c")) * 100 <= F.col("at_least_total") * percent)
            .groupBy(*keys).agg(F.min("score").alias("threshold")))


def alarm_threshold_report(run_scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame,
                           percent: int = 5) -> DataFrame:
    """Alarm rate of every run on every test dataset, at its threshold for `percent` false alarms.

    The threshold is the smallest ID validation score that at most `percent` of
    them exceed; scores strictly above it raise an alarm. Runs without
    validation scores get no threshold and no rates.
    """
    runs = drop_copies(sweep_runs.select("uid", "id_dataset"), "uid")
    scores = materialize(dedup_scores(run_scores).where(usable(F.col("score"))).join(runs, on="uid")
                         .select("uid", "id_dataset", "dataset", "split", "score"))
    thresholds = false_alarm_thresholds(scores.where("split = 'val' AND dataset = id_dataset"), ["uid"], percent)
    roles = distinct_pairs(benchmarks).groupBy("id_dataset", F.col("ood_dataset").alias("dataset")).agg(
        F.max("ood_group").alias("ood_group"))  # near before far
    out = (scores.where("split = 'test'").join(thresholds, on="uid", how="left")
           .groupBy("uid", "dataset", "id_dataset", "threshold")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("score") > F.col("threshold")).alias("above"))
           .join(F.broadcast(roles), on=["id_dataset", "dataset"], how="left"))
    n_alarms = F.when(F.col("threshold").isNotNull(), F.col("above"))
    return out.select(
        "uid", "dataset", "id_dataset",
        F.when(F.col("dataset") == F.col("id_dataset"), "id").otherwise(F.col("ood_group")).alias("role"),
        "threshold", "n", n_alarms.alias("n_alarms"), (n_alarms / F.col("n")).alias("alarm_rate"))


def runs_tied_with_best(run_scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """For each ID and OOD dataset, whether a run's AUROC differs from the best run's beyond noise.

    Runs are compared on the samples that both scored. A sample's placement is
    the share of the other role's samples on its right side; the spread of the
    two runs' placement differences gives the standard error of their AUROC
    difference, and a difference within 1.96 of it is a tie.
    """
    pair = ["id_dataset", "ood_dataset"]
    rows = materialize(role_rows(run_scores, sweep_runs, benchmarks).where(usable(F.col("score")))
                       .select(*pair, "uid", "is_ood", "sample_id", "score_id", "score")
                       .dropDuplicates([*pair, "uid", "is_ood", "score_id"]))
    board = auroc_only(rows, [*pair, "uid"]).where(F.col("auroc").isNotNull())
    first = Window.partitionBy(*pair).orderBy(F.col("auroc").desc(), "uid")
    board = materialize(board.select(*pair, "uid", F.first("uid").over(first).alias("best_uid")))

    sample = [*pair, "is_ood", "sample_id"]
    one = rows.groupBy(*sample, "uid").agg(F.min_by("score", "score_id").alias("score"))
    one = materialize(one.join(board, on=[*pair, "uid"]))
    best = one.where("uid = best_uid").select(*sample, F.col("score").alias("best_score"))
    both = one.join(best, on=sample).select(
        *sample, "uid", F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("best_score").alias("score")),
                                         F.struct(F.lit(-1).alias("sign"), F.col("score").alias("score")))))
    both = materialize(both)

    side = [*pair, "uid", "sign"]
    counts = both.groupBy(*side, "score").agg(F.sum("is_ood").alias("ood"), F.sum(1 - F.col("is_ood")).alias("id"))
    table = running_sums(counts, side, [F.col("score")], ["ood", "id"], ["ood_to", "id_to"], with_totals=True)
    # Shares of ID scores below this one, and of OOD scores above it; ties count half.
    table = table.select(
        *side, "score", F.try_divide(F.col("id_to") - F.col("id") / 2, F.col("id_to_total")).alias("id_below"),
        F.try_divide(F.col("ood_to_total") - F.col("ood_to") + F.col("ood") / 2, F.col("ood_to_total"))
        .alias("ood_above"))
    placement = F.when(F.col("is_ood") == 1, F.col("id_below")).otherwise(F.col("ood_above"))
    gains = (both.join(table, on=[*side, "score"]).groupBy(*sample, "uid")
             .agg(F.sum(F.col("sign") * placement).alias("gain")))

    is_id, is_ood = F.col("is_ood") == 0, F.col("is_ood") == 1
    spread = gains.groupBy(*pair, "uid").agg(
        F.count_if(is_id).alias("n_id"), F.count_if(is_ood).alias("n_ood"),
        F.avg(F.when(is_ood, F.col("gain"))).alias("diff"),
        F.var_samp(F.when(is_ood, F.col("gain"))).alias("v_ood"),
        F.var_samp(F.when(is_id, F.col("gain"))).alias("v_id"))
    out = board.join(spread, on=[*pair, "uid"], how="left")
    enough = (F.col("n_id") >= 2) & (F.col("n_ood") >= 2)
    error = F.sqrt(F.try_divide("v_ood", "n_ood") + F.try_divide("v_id", "n_id"))
    return out.select(
        *pair, "uid", "best_uid", F.coalesce("n_id", F.lit(0)).cast("long").alias("n_id"),
        F.coalesce("n_ood", F.lit(0)).cast("long").alias("n_ood"), F.when(enough, F.col("diff")).alias("auroc_diff"),
        F.when(enough, error).alias("std_error"),
        F.when(enough, F.abs("diff") <= 1.96 * error).alias("tied"))


ALARM_THRESHOLD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT uid, id_dataset FROM sweep_runs),
s AS (SELECT DISTINCT ON (score_id) uid, id_dataset, dataset, split, score FROM run_scores JOIN r USING (uid)
      WHERE score IS NOT NULL AND NOT isnan(score)),
cal AS (SELECT uid, score, rank() OVER (PARTITION BY uid ORDER BY score DESC) - 1 AS above,
               count(*) OVER (PARTITION BY uid) AS n FROM s WHERE split = 'val' AND dataset = id_dataset),
t AS (SELECT uid, min(score) AS threshold FROM cal WHERE above * 100 <= n * 5 GROUP BY uid),
p AS (SELECT id_dataset, ood_dataset AS dataset, max(ood_group) AS ood_group FROM ood_benchmarks GROUP BY ALL)
SELECT uid, dataset, id_dataset, CASE WHEN dataset = id_dataset THEN 'id' ELSE any_value(ood_group) END AS role,
  threshold, count(*) AS n, CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (score > threshold) END AS n_alarms,
  CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (score > threshold) / count(*) END AS alarm_rate
FROM s LEFT JOIN t USING (uid) LEFT JOIN p USING (id_dataset, dataset)
WHERE split = 'test' GROUP BY uid, dataset, id_dataset, threshold
"""
