"""Exact ROC metrics from per-sample scores.

Every metric comes from one threshold table per group: for each distinct
score it holds the OOD count `pos`, the ID count `neg`, and their inclusive
running sums `tp` and `fp` in descending score order, built with the
partition-safe running sums of `oodscope.functions.prefix`. OOD is positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oodscope.functions.lineage import drop_copies, materialize
from oodscope.functions.prefix import running_sums
from oodscope.operators.catalog import distinct_pairs


def usable(score: Column) -> Column:
    """True for a non-null, non-NaN score."""
    return score.isNotNull() & ~F.isnan(score)


def threshold_table(labeled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct scores per group with pos, neg, inclusive running tp, fp and totals P, N.

    `labeled` holds `keys`, a usable `score` and `is_ood` (1 for OOD, 0 for ID).
    """
    keys = list(keys)
    dist = labeled.groupBy(*keys, "score").agg(
        F.sum("is_ood").cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col("is_ood")).cast("long").alias("neg"))
    t = running_sums(dist, keys, [F.col("score").desc()], ["pos", "neg"], ["tp", "fp"],
                     with_totals=True)
    return t.withColumnRenamed("tp_total", "P").withColumnRenamed("fp_total", "N")


def paired_threshold_table(scores: DataFrame, keys: Sequence[str], benchmarks: DataFrame) -> DataFrame:
    """`threshold_table` by `keys` and ood_dataset, for every OOD dataset paired with the scores' id_dataset.

    `scores` holds `keys`, id_dataset, dataset, a usable `score` and `is_id`, true for ID rows. All
    OOD datasets share one table with a count for each, so that an ID score is moved once, not once for each of them.
    """
    place = Window.partitionBy("id_dataset").orderBy("ood_dataset")
    pairs = benchmarks.select("id_dataset", "ood_dataset").distinct().withColumn("slot", F.row_number().over(place) - 1)
    slots = range((pairs.agg(F.max("slot")).first()[0] or 0) + 1)  # as many as an ID dataset has OOD datasets
    groups = list(dict.fromkeys([*keys, "id_dataset"]))
    tagged = scores.join(F.broadcast(pairs.withColumnRenamed("ood_dataset", "dataset")), on=["id_dataset", "dataset"], how="left")
    dist = tagged.where("is_id OR slot IS NOT NULL").groupBy(*groups, "score").agg(
        F.count_if("is_id").alias("neg"), *[F.count_if(F.col("slot") == i).alias(f"pos{i}") for i in slots])
    t = running_sums(dist, groups, [F.col("score").desc()], ["neg", *[f"pos{i}" for i in slots]],
                     ["fp", *[f"tp{i}" for i in slots]], with_totals=True)
    each = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"pos{i}").alias("pos"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"tp{i}_total").alias("P")) for i in slots])
    return (t.select(*groups, "score", "neg", "fp", F.col("fp_total").alias("N"),
                     F.inline(F.filter(each, lambda x: (x["pos"] > 0) | (F.col("neg") > 0))))
            .join(F.broadcast(pairs), on=["id_dataset", "slot"])
            .select(*keys, "ood_dataset", "score", "pos", "neg", "tp", "fp", "P", "N"))


def metrics_from_table(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """AUROC, TPR at 5% FPR, FPR at 95% TPR and average precision per group.

    Ties count half in AUROC: sum neg * (2 tp - pos) / (2 P N).
    """
    keys = list(keys)
    t = table
    P = F.col("P").cast("double")
    N = F.col("N").cast("double")
    tpr = F.try_divide(F.col("tp").cast("double"), P)
    fpr = F.try_divide(F.col("fp").cast("double"), N)
    agg = t.groupBy(*keys, "P", "N").agg(
        F.sum(F.col("neg").cast("double") * (F.lit(2.0) * F.col("tp") - F.col("pos"))).alias("_au"),
        F.max(F.when(fpr <= 0.05, tpr)).alias("_tpr5"),
        F.min(F.when(tpr >= 0.95, fpr)).alias("_fpr95"),
        F.sum(F.when(F.col("pos") > 0, F.try_divide(F.col("pos").cast("double"), P)
                     * F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *keys, "P", "N",
        F.when(ok, F.col("_au") / (F.lit(2.0) * P * N)).alias("auroc"),
        F.when(ok, F.coalesce(F.col("_tpr5"), F.lit(0.0))).alias("tpr5fpr"),
        F.when(ok, F.col("_fpr95")).alias("fpr95tpr"),
        F.when(ok, F.col("_ap")).alias("ap_score"))


def auroc_only(labeled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """AUROC per group (null when a role is empty)."""
    return metrics_from_table(threshold_table(labeled, keys), keys).select(*keys, "auroc")


def dedup_scores(run_scores: DataFrame) -> DataFrame:
    """Score rows with each score_id once."""
    return drop_copies(run_scores, "score_id")


def role_rows(run_scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Scores labelled by role for every (uid, ood_dataset) of a registered run.

    ID rows are the run's id_dataset 'test' rows and are paired with each
    distinct OOD dataset of that id_dataset; OOD rows are that dataset's rows.
    Output: uid, id_dataset, ood_group, ood_dataset, score_id, sample_id, score, is_ood.
    """
    runs = drop_copies(sweep_runs.select("uid", "id_dataset"), "uid")
    pairs = F.broadcast(distinct_pairs(benchmarks))
    scores = dedup_scores(run_scores).join(runs, on="uid")
    cols = ["uid", "id_dataset", "ood_group", "ood_dataset", "score_id", "sample_id", "score"]
    id_rows = (scores.where((F.col("split") == "test") & (F.col("dataset") == F.col("id_dataset")))
               .join(pairs, on="id_dataset").select(*cols, F.lit(0).alias("is_ood")))
    ood_rows = (scores.join(pairs, on=(scores["id_dataset"] == pairs["id_dataset"])
                            & (scores["dataset"] == pairs["ood_dataset"]))
                .select(scores["uid"], scores["id_dataset"], "ood_group", "ood_dataset",
                        "score_id", "sample_id", "score", F.lit(1).alias("is_ood")))
    return id_rows.unionByName(ood_rows)


def expected_pairs(run_scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """(uid, id_dataset, ood_group, ood_dataset) for every scored, registered run."""
    runs = drop_copies(sweep_runs.select("uid", "id_dataset"), "uid")
    scored = run_scores.select("uid").distinct().join(runs, on="uid")
    return scored.join(F.broadcast(distinct_pairs(benchmarks)), on="id_dataset")


def registered_scores(run_scores: DataFrame, sweep_runs: DataFrame) -> DataFrame:
    """(uid, id_dataset, dataset, score, is_id) of every registered run's scores; is_id marks ID 'test' rows."""
    runs = drop_copies(sweep_runs.select("uid", "id_dataset"), "uid")
    return dedup_scores(run_scores).join(runs, on="uid").select(
        "uid", "id_dataset", "dataset", "score", ((F.col("split") == "test") & (F.col("dataset") == F.col("id_dataset"))).alias("is_id"))


def evaluate_scores(run_scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """AUROC, TPR at 5% FPR, FPR at 95% TPR and AP per (uid, ood_dataset).

    Null and NaN scores are excluded and counted in n_null.
    """
    keys = ["uid", "ood_dataset"]
    rows = materialize(registered_scores(run_scores, sweep_runs))
    good = usable(F.col("score"))
    counts = materialize(rows.groupBy("uid", "id_dataset", "dataset").agg(
        F.count_if(good).alias("n_ood"), F.count_if(~good).alias("null_ood"),
        F.count_if(good & F.col("is_id")).alias("n_id"), F.count_if(~good & F.col("is_id")).alias("null_id")))
    runs = counts.groupBy("uid", "id_dataset").agg(F.sum("n_id").alias("n_id"), F.sum("null_id").alias("null_id"))
    ood = counts.select("uid", F.col("dataset").alias("ood_dataset"), "n_ood", "null_ood")
    metrics = metrics_from_table(paired_threshold_table(rows.where(good), ["uid"], benchmarks), keys)
    out = (runs.join(F.broadcast(distinct_pairs(benchmarks)), on="id_dataset").join(ood, on=keys, how="left")
           .join(metrics.drop("P", "N"), on=keys, how="left"))
    return out.select(
        "uid", "id_dataset", "ood_group", "ood_dataset", "n_id", F.coalesce("n_ood", F.lit(0)).alias("n_ood"),
        (F.col("null_id") + F.coalesce("null_ood", F.lit(0))).alias("n_null"),
        "auroc", "tpr5fpr", "fpr95tpr", "ap_score")


def roc_curve(run_scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """One ROC operating point per (uid, ood_dataset, distinct score threshold)."""
    t = paired_threshold_table(registered_scores(run_scores, sweep_runs).where(usable(F.col("score"))), ["uid"], benchmarks)
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return t.select(
        "uid", "ood_dataset", F.col("score").alias("threshold"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        F.when(ok, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(ok, F.col("fp") / F.col("N")).alias("fpr"))


def holdout_evaluation(run_scores: DataFrame, sweep_runs: DataFrame,
                       benchmarks: DataFrame) -> DataFrame:
    """Metrics on the first (validation) and second (test) half of every role set.

    Within each (uid, dataset) role set the usable rows are ordered by
    sample_id then score_id; the first floor(n/2) are validation.
    """
    keys = ["uid", "ood_dataset"]
    runs = drop_copies(sweep_runs.select("uid", "id_dataset"), "uid")
    scores = dedup_scores(run_scores).where(usable(F.col("score"))).join(runs, on="uid")
    pairs = F.broadcast(distinct_pairs(benchmarks))
    is_id = (F.col("split") == "test") & (F.col("dataset") == F.col("id_dataset"))
    is_ood_ds = scores.join(pairs.select("id_dataset", F.col("ood_dataset").alias("dataset")).distinct(),
                            on=["id_dataset", "dataset"], how="left_semi")
    members = drop_copies(scores.where(is_id).unionByName(is_ood_ds), "score_id")
    # Position within each (uid, dataset) role set, from partition-safe running counts.
    ranked = running_sums(members.withColumn("_one", F.lit(1)), ["uid", "dataset"],
                          [F.col("sample_id"), F.col("score_id")], ["_one"], ["_pos1"])
    sizes = members.groupBy("uid", "dataset").agg(F.count(F.lit(1)).alias("_n"))
    halves = materialize(ranked.join(sizes, on=["uid", "dataset"])
                         .withColumn("half", F.when(F.col("_pos1") <= F.floor(F.col("_n") / 2), "val")
                                     .otherwise("test")))
    id_half = (halves.where(is_id).join(pairs, on="id_dataset")
               .select("uid", "ood_group", "ood_dataset", "half", "score", F.lit(0).alias("is_ood")))
    ood_half = (halves.join(pairs, on=(halves["id_dataset"] == pairs["id_dataset"])
                            & (halves["dataset"] == pairs["ood_dataset"]))
                .select("uid", "ood_group", "ood_dataset", "half", "score", F.lit(1).alias("is_ood")))
    labeled = id_half.unionByName(ood_half)
    hk = [*keys, "half"]
    m = metrics_from_table(threshold_table(labeled, hk), hk)
    val = m.where("half = 'val'").select(*keys, *[F.col(c).alias(f"{c}_val") for c in
                                                 ["auroc", "tpr5fpr", "fpr95tpr", "ap_score"]])
    test = m.where("half = 'test'").select(*keys, "auroc", "tpr5fpr", "fpr95tpr", "ap_score")
    base = expected_pairs(run_scores, sweep_runs, benchmarks).select("uid", "ood_group", "ood_dataset")
    return (base.join(val, on=keys, how="left").join(test, on=keys, how="left")
            .select("uid", "ood_group", "ood_dataset", "auroc_val", "tpr5fpr_val", "fpr95tpr_val",
                    "ap_score_val", "auroc", "tpr5fpr", "fpr95tpr", "ap_score"))


def conformal_pvalues(run_scores: DataFrame, sweep_runs: DataFrame) -> DataFrame:
    """p = (1 + #calibration scores >= s) / (n + 1) for every test score.

    Calibration scores are a run's ID 'val' scores. Calibration and test rows
    share one running count in descending score order, so no pairs are formed.
    """
    runs = drop_copies(sweep_runs.select("uid", "id_dataset"), "uid")
    scores = dedup_scores(run_scores).where(usable(F.col("score"))).join(runs, on="uid")
    is_cal = (F.col("split") == "val") & (F.col("dataset") == F.col("id_dataset"))
    cal = scores.where(is_cal)
    n_cal = cal.groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    per_score = (scores.where(is_cal | (F.col("split") == "test"))
                 .groupBy("uid", "score")
                 .agg(F.count(F.when(is_cal, 1)).alias("c")))
    cum = running_sums(per_score, ["uid"], [F.col("score").desc()], ["c"], ["ge"])
    tests = scores.where(F.col("split") == "test")
    out = (tests.join(cum.select("uid", "score", "ge"), on=["uid", "score"])
           .join(n_cal, on="uid", how="left"))
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.select("score_id", "uid", "dataset", "sample_id",
                      ((F.lit(1.0) + F.coalesce("ge", F.lit(0))) / (n + 1)).alias("p_value"))


# Quantiles of the ID scores at which bins begin: closer together towards 0, so that low AUROCs
# keep their relative error too.
BIN_EDGES = (0.0, *(1.015 ** -k for k in range(464, -1, -1)))


def approx_auroc(run_scores: DataFrame, sweep_runs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """AUROC per (uid, ood_dataset) over binned scores.

    Bins begin at quantiles of the run's own ID scores, taken from a sketch, and
    every edge is a bin by itself. Only scores between two edges become ties, and
    few ID scores lie there, however closely a run packs its scores. Counts per
    bin are combined before the shuffle, so that little is left to sort.
    """
    keys = ["uid", "ood_dataset"]
    rows = materialize(role_rows(run_scores, sweep_runs, benchmarks).where(usable(F.col("score")))
                       .select(*keys, "score", "is_ood"))
    edges = rows.where("is_ood = 0").groupBy("uid").agg(F.array_distinct(F.percentile_approx(
        "score", list(BIN_EDGES), 100_000)).alias("edges"))
    below = F.size(F.filter("edges", lambda edge: edge < F.col("score")))
    binned = rows.join(edges, on="uid").select(
        *keys, (below * 2 + F.array_contains("edges", F.col("score")).cast("int")).alias("score"), "is_ood")
    m = metrics_from_table(threshold_table(binned, keys), keys)
    base = expected_pairs(run_scores, sweep_runs, benchmarks).select(*keys)
    return base.join(m.select(*keys, "auroc"), on=keys, how="left")


EVALUATE_SCORES_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM run_scores),
r AS (SELECT DISTINCT ON (uid) uid, id_dataset FROM sweep_runs),
p AS (SELECT DISTINCT id_dataset, ood_group, ood_dataset FROM ood_benchmarks),
sr AS (SELECT s.*, r.id_dataset FROM s JOIN r USING (uid)),
base AS (SELECT DISTINCT sr.uid, sr.id_dataset, p.ood_group, p.ood_dataset
         FROM sr JOIN p USING (id_dataset)),
lab AS (
  SELECT b.uid, b.ood_dataset, sr.score, 0 AS o FROM base b JOIN sr
    ON sr.uid = b.uid AND sr.split = 'test' AND sr.dataset = b.id_dataset
  UNION ALL
  SELECT b.uid, b.ood_dataset, sr.score, 1 AS o FROM base b JOIN sr
    ON sr.uid = b.uid AND sr.dataset = b.ood_dataset
),
cnt AS (
  SELECT uid, ood_dataset,
    count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND o = 0) AS n_id,
    count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND o = 1) AS n_ood,
    count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS n_null
  FROM lab GROUP BY ALL
),
d AS (
  SELECT uid, ood_dataset, score, sum(o) AS pos, sum(1 - o) AS neg FROM lab
  WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL
),
t AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY uid, ood_dataset) AS P,
         sum(neg) OVER (PARTITION BY uid, ood_dataset) AS N
  FROM d WINDOW w AS (PARTITION BY uid, ood_dataset ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT uid, ood_dataset,
    sum(neg * (2.0 * tp - pos)) / (2.0 * any_value(P) * any_value(N)) AS auroc,
    coalesce(max(CASE WHEN fp / N <= 0.05 THEN tp / P END), 0.0) AS tpr5fpr,
    min(CASE WHEN tp / P >= 0.95 THEN fp / N END) AS fpr95tpr,
    sum(CASE WHEN pos > 0 THEN pos / P * tp / (tp + fp) END) AS ap_score,
    any_value(P) AS P, any_value(N) AS N
  FROM t GROUP BY ALL
)
SELECT b.uid, b.id_dataset, b.ood_group, b.ood_dataset,
  coalesce(c.n_id, 0) AS n_id, coalesce(c.n_ood, 0) AS n_ood, coalesce(c.n_null, 0) AS n_null,
  CASE WHEN m.P > 0 AND m.N > 0 THEN m.auroc END AS auroc,
  CASE WHEN m.P > 0 AND m.N > 0 THEN m.tpr5fpr END AS tpr5fpr,
  CASE WHEN m.P > 0 AND m.N > 0 THEN m.fpr95tpr END AS fpr95tpr,
  CASE WHEN m.P > 0 AND m.N > 0 THEN m.ap_score END AS ap_score
FROM base b LEFT JOIN cnt c USING (uid, ood_dataset) LEFT JOIN m USING (uid, ood_dataset)
"""

CONFORMAL_PVALUES_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM run_scores),
r AS (SELECT DISTINCT ON (uid) uid, id_dataset FROM sweep_runs),
sr AS (SELECT s.*, r.id_dataset FROM s JOIN r USING (uid)
       WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
cal AS (SELECT uid, score FROM sr WHERE split = 'val' AND dataset = id_dataset),
n AS (SELECT uid, count(*) AS n FROM cal GROUP BY uid)
SELECT t.score_id, t.uid, t.dataset, t.sample_id,
  (1.0 + (SELECT count(*) FROM cal WHERE cal.uid = t.uid AND cal.score >= t.score))
    / (coalesce(n.n, 0) + 1) AS p_value
FROM sr t LEFT JOIN n USING (uid) WHERE t.split = 'test'
"""

HOLDOUT_EVALUATION_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM run_scores),
r AS (SELECT DISTINCT ON (uid) uid, id_dataset FROM sweep_runs),
p AS (SELECT DISTINCT id_dataset, ood_group, ood_dataset FROM ood_benchmarks),
sr AS (SELECT s.*, r.id_dataset FROM s JOIN r USING (uid)),
base AS (SELECT DISTINCT sr.uid, sr.id_dataset, p.ood_group, p.ood_dataset FROM sr JOIN p USING (id_dataset)),
mem AS (
  SELECT * FROM sr WHERE score IS NOT NULL AND NOT isnan(score)
    AND ((split = 'test' AND dataset = id_dataset)
         OR EXISTS (SELECT 1 FROM p WHERE p.id_dataset = sr.id_dataset AND p.ood_dataset = sr.dataset))
),
h AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY uid, dataset ORDER BY sample_id, score_id)
                   <= floor(count(*) OVER (PARTITION BY uid, dataset) / 2) THEN 'val' ELSE 'test' END AS half
  FROM mem
),
lab AS (
  SELECT b.uid, b.ood_dataset, h.half, h.score, 0 AS o FROM base b JOIN h
    ON h.uid = b.uid AND h.split = 'test' AND h.dataset = b.id_dataset
  UNION ALL
  SELECT b.uid, b.ood_dataset, h.half, h.score, 1 FROM base b JOIN h ON h.uid = b.uid AND h.dataset = b.ood_dataset
),
d AS (SELECT uid, ood_dataset, half, score, sum(o) AS pos, sum(1 - o) AS neg FROM lab GROUP BY ALL),
t AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY uid, ood_dataset, half) AS P,
    sum(neg) OVER (PARTITION BY uid, ood_dataset, half) AS N
  FROM d WINDOW w AS (PARTITION BY uid, ood_dataset, half ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT uid, ood_dataset, half,
    CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN
      sum(neg * (2.0 * tp - pos)) / (2.0 * any_value(P) * any_value(N)) END AS auroc,
    CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN
      coalesce(max(CASE WHEN fp / N <= 0.05 THEN tp / P END), 0.0) END AS tpr5fpr,
    CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN
      min(CASE WHEN tp / P >= 0.95 THEN fp / N END) END AS fpr95tpr,
    CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN
      sum(CASE WHEN pos > 0 THEN pos / P * tp / (tp + fp) END) END AS ap_score
  FROM t GROUP BY ALL
)
SELECT b.uid, b.ood_group, b.ood_dataset, v.auroc AS auroc_val, v.tpr5fpr AS tpr5fpr_val,
  v.fpr95tpr AS fpr95tpr_val, v.ap_score AS ap_score_val, te.auroc, te.tpr5fpr, te.fpr95tpr, te.ap_score
FROM base b
LEFT JOIN (SELECT * FROM m WHERE half = 'val') v USING (uid, ood_dataset)
LEFT JOIN (SELECT * FROM m WHERE half = 'test') te USING (uid, ood_dataset)
"""

ROC_CURVE_SQL = EVALUATE_SCORES_SQL[:EVALUATE_SCORES_SQL.index("m AS (")] + """
x AS (SELECT 1)
SELECT uid, ood_dataset, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN P > 0 AND N > 0 THEN tp / P END AS tpr, CASE WHEN P > 0 AND N > 0 THEN fp / N END AS fpr
FROM t
"""
