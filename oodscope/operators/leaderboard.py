"""Leaderboards and comparative analytics over stored run results.

The board has one row per (id_dataset, uid): the run's method label, its mean
near- and far-OOD AUROC and its rank. Every analysis below starts from it and
handles all ID datasets at once. "Best row of a group" always means the
highest value (nulls last), ties to the lowest uid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oodscope.config import DEFAULT_FILTER, SHAPING_FLAGS

BOARD_COLUMNS = ["id_dataset", "uid", "model", "method_label", "layer_pack", "near", "far", "rank"]


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_results(results: DataFrame) -> DataFrame:
    """Stored results with exact repeats removed and NaN metrics as null."""
    out = results.dropDuplicates()
    for m in ["auroc", "tpr5fpr", "fpr95tpr", "ap_score"]:
        if m in out.columns:
            out = out.withColumn(m, _nan_to_null(F.col(m)))
    return out


def _flag(results: DataFrame, name: str) -> Column:
    fields = results.schema["init_params"].dataType.fieldNames()
    if name not in fields:
        return F.lit(False)
    return F.coalesce(F.col(f"init_params.`{name}`").cast("boolean"), F.lit(False))


def method_label(results: DataFrame) -> Column:
    """Method name plus its true shaping flags, e.g. 'energy (react + ash)'."""
    flags = [F.when(_flag(results, field), F.lit(name)) for field, name in SHAPING_FLAGS]
    joined = F.concat_ws(" + ", *flags)
    return F.when(joined == "", F.col("method")).otherwise(
        F.concat(F.col("method"), F.lit(" ("), joined, F.lit(")")))


def rank_from_zero(df: DataFrame, partition: Sequence[str], by: str = "near") -> DataFrame:
    """Add `rank` from 0 per partition: `by` descending, nulls last, then uid."""
    w = Window.partitionBy(*partition).orderBy(F.col(by).desc_nulls_last(), F.col("uid"))
    return df.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def leaderboard(results: DataFrame) -> DataFrame:
    """Mean near and far AUROC per (id_dataset, uid), labelled and ranked."""
    res = clean_results(results).withColumn("method_label", method_label(results))
    board = res.groupBy("id_dataset", "uid").agg(
        F.max("model").alias("model"), F.max("method_label").alias("method_label"),
        F.max("layer_pack").alias("layer_pack"),
        F.avg(F.when(F.col("ood_group") == "near", F.col("auroc"))).alias("near"),
        F.avg(F.when(F.col("ood_group") == "far", F.col("auroc"))).alias("far"))
    return rank_from_zero(board, ["id_dataset"]).select(*BOARD_COLUMNS)


def best_rows(board: DataFrame, group: Sequence[str], by: str = "near") -> DataFrame:
    """The best row of each group by `by` (nulls last, then lowest uid)."""
    w = Window.partitionBy(*group).orderBy(F.col(by).desc_nulls_last(), F.col("uid"))
    return board.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def best_per_config(board: DataFrame) -> DataFrame:
    """Best run per (id_dataset, model, method_label, layer_pack), ranked again."""
    best = best_rows(board, ["id_dataset", "model", "method_label", "layer_pack"]).drop("rank")
    return rank_from_zero(best, ["id_dataset"]).select(
        "id_dataset", "model", "method_label", "layer_pack", "uid", "near", "far", "rank")


def filter_leaderboard(board: DataFrame, models: Sequence[str] = DEFAULT_FILTER["models"],
                       method_labels: Sequence[str] = DEFAULT_FILTER["method_labels"],
                       packs: Sequence[str] = DEFAULT_FILTER["packs"],
                       search: str = DEFAULT_FILTER["search"]) -> DataFrame:
    """Rows whose model, label and pack are listed and whose text matches `search`.

    `search` is a regular expression found anywhere in the lower-cased
    'model label pack'; an empty list keeps nothing; ranks are kept as they are.
    """
    cond = (F.col("model").isin(list(models)) & F.col("method_label").isin(list(method_labels))
            & F.col("layer_pack").isin(list(packs)))
    if search:
        text = F.lower(F.concat_ws(" ", "model", "method_label", "layer_pack"))
        cond = cond & text.rlike(search)
    return board.where(cond)


def leaderboard_facets(board: DataFrame, shown: DataFrame) -> DataFrame:
    """Distinct models, labels and packs per id_dataset with total and shown counts."""
    flagged = board.join(shown.select("id_dataset", "uid", F.lit(1).alias("_shown")),
                         on=["id_dataset", "uid"], how="left")
    long = flagged.select(
        "id_dataset", "_shown",
        F.explode(F.array(
            F.struct(F.lit("model").alias("facet"), F.col("model").alias("value")),
            F.struct(F.lit("method_label").alias("facet"), F.col("method_label").alias("value")),
            F.struct(F.lit("layer_pack").alias("facet"), F.col("layer_pack").alias("value")),
        )).alias("f"))
    return long.groupBy("id_dataset", F.col("f.facet").alias("facet"),
                        F.col("f.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count("_shown").alias("n_shown"))


def pareto_front(board: DataFrame) -> DataFrame:
    """Distinct (near, far) points not beaten on both axes, per id_dataset.

    Points are visited by near then far descending; a point is kept when its
    far exceeds that of every earlier point.
    """
    pts = board.where(F.col("near").isNotNull() & F.col("far").isNotNull()).select(
        "id_dataset", "near", "far").distinct()
    w = (Window.partitionBy("id_dataset").orderBy(F.col("near").desc(), F.col("far").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    best_before = F.max("far").over(w)
    return (pts.withColumn("_b", best_before)
            .where(F.col("_b").isNull() | (F.col("far") > F.col("_b")))
            .select("id_dataset", "near", "far"))


def box_stats(values: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """n, quartiles (linear interpolation), 1.5 IQR whiskers and outlier count."""
    keys = list(keys)
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(value, 0.25).alias("q1"), F.percentile(value, 0.5).alias("median"),
        F.percentile(value, 0.75).alias("q3"))
    j = values.join(stats, on=keys)
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value)
    return j.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count(F.when((v < lo) | (v > hi), 1)).alias("n_outliers"))


def _best_long(board: DataFrame, group: Sequence[str]) -> DataFrame:
    best = best_rows(board, group)
    return best.select(*group, F.explode(F.array(
        F.struct(F.lit("near").alias("ood_group"), F.col("near").alias("value")),
        F.struct(F.lit("far").alias("ood_group"), F.col("far").alias("value")))).alias("v")
    ).select(*group, "v.ood_group", "v.value").where(F.col("value").isNotNull())


def method_distribution(board: DataFrame) -> DataFrame:
    """Box statistics of each label's best near and far AUROC across models."""
    vals = _best_long(board, ["id_dataset", "model", "method_label"])
    return box_stats(vals, ["id_dataset", "method_label", "ood_group"]).select(
        "id_dataset", "method_label", "ood_group", F.col("n").cast("long"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long"))


def method_model_matrix(board: DataFrame) -> DataFrame:
    """Best run's mean of near and far (or whichever exists) per label and model."""
    best = best_rows(board, ["id_dataset", "method_label", "model"])
    value = F.coalesce((F.col("near") + F.col("far")) / 2, F.col("near"), F.col("far"))
    return best.select("id_dataset", "method_label", "model", value.alias("value"))


def _avg_rank(value: str, partition: Sequence[str], ascending: bool = True) -> Column:
    order = F.col(value).asc() if ascending else F.col(value).desc()
    r = F.rank().over(Window.partitionBy(*partition).orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, value))
    return r + (ties - 1) / 2.0


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is 0 for a constant side, clipped to [-1, 1]."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(r, F.lit(0.0))))


def rank_correlation(values: DataFrame, entity: str, item: str) -> DataFrame:
    """Spearman rho between every ordered pair of entities over shared items.

    `values` holds (id_dataset, entity, item, value). Each pair ranks only the
    items both have, with average ranks for ties; rho is 0 when fewer than two
    items are shared or a side is constant.
    """
    a = values.where(F.col("value").isNotNull()).select(
        "id_dataset", F.col(entity).alias("a"), item, F.col("value").alias("va"))
    b = values.where(F.col("value").isNotNull()).select(
        "id_dataset", F.col(entity).alias("b"), item, F.col("value").alias("vb"))
    pairs = a.join(b, on=["id_dataset", item])
    part = ["id_dataset", "a", "b"]
    ranked = (pairs.withColumn("ra", _avg_rank("va", part))
              .withColumn("rb", _avg_rank("vb", part)))
    rho = ranked.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), guarded_corr(F.col("ra"), F.col("rb")).alias("_rho"))
    ents = values.select("id_dataset", F.col(entity).alias("a")).distinct()
    all_pairs = ents.join(ents.withColumnRenamed("a", "b"), on="id_dataset")
    out = all_pairs.join(rho, on=part, how="left")
    return out.select(*part, F.when(F.col("_n") >= 2, F.col("_rho")).otherwise(F.lit(0.0))
                      .alias("rho"))


def _best_near_value(board: DataFrame) -> DataFrame:
    return board.groupBy("id_dataset", "model", "method_label").agg(F.max("near").alias("value"))


def model_rank_correlation(board: DataFrame) -> DataFrame:
    """Spearman rho between models over method labels by best near AUROC."""
    r = rank_correlation(_best_near_value(board), "model", "method_label")
    return r.select("id_dataset", F.col("a").alias("model_a"), F.col("b").alias("model_b"), "rho")


def method_rank_correlation(board: DataFrame) -> DataFrame:
    """Spearman rho between method labels over models by best near AUROC."""
    r = rank_correlation(_best_near_value(board), "method_label", "model")
    return r.select("id_dataset", F.col("a").alias("method_label_a"),
                    F.col("b").alias("method_label_b"), "rho")


_LABEL_RE = r"^(.*?)(?: \((.*)\))?$"


def _split_label(board: DataFrame) -> DataFrame:
    return (board.withColumn("method", F.regexp_extract("method_label", _LABEL_RE, 1))
            .withColumn("mode", F.regexp_extract("method_label", _LABEL_RE, 2)))


def _delta_rows(shaped: DataFrame, base: DataFrame, keys: Sequence[str],
                extra: Sequence[str]) -> DataFrame:
    keys = list(keys)
    j = shaped.alias("s").join(base.alias("b"), on=keys, how="left")
    return j.select(*keys, *[F.col(f"s.{c}") for c in extra], F.explode(F.array(
        F.struct(F.lit("near").alias("ood_group"),
                 (F.col("s.near") - F.col("b.near")).alias("delta")),
        F.struct(F.lit("far").alias("ood_group"),
                 (F.col("s.far") - F.col("b.far")).alias("delta")))).alias("d")
    ).select(*keys, *extra, "d.ood_group", "d.delta")


def shaping_impact(board: DataFrame) -> DataFrame:
    """Gain of each single shaping mode over the same method unshaped, per model.

    Both rows are the best-by-near ones; a missing baseline gives null.
    """
    b = _split_label(board)
    shaped = best_rows(b.where(F.col("mode").isin("react", "ash", "scale")),
                       ["id_dataset", "method", "mode", "model"])
    base = best_rows(b.where(F.col("mode") == ""), ["id_dataset", "method", "model"])
    d = _delta_rows(shaped.select("id_dataset", "method", "model", "mode", "near", "far"),
                    base.select("id_dataset", "method", "model", "near", "far"),
                    ["id_dataset", "method", "model"], ["mode"])
    return d.select("id_dataset", "ood_group", "method", "mode", "model", "delta")


def layer_pack_impact(board: DataFrame) -> DataFrame:
    """Gain of the 'partial' and 'full' packs over 'penultimate', per label and model."""
    b = board.where(F.col("layer_pack") != "none")
    best = best_rows(b, ["id_dataset", "method_label", "layer_pack", "model"])
    shaped = best.where(F.col("layer_pack").isin("partial", "full"))
    base = best.where(F.col("layer_pack") == "penultimate")
    keys = ["id_dataset", "method_label", "model"]
    d = _delta_rows(shaped.select(*keys, "layer_pack", "near", "far"),
                    base.select(*keys, "near", "far"), keys, ["layer_pack"])
    return d.select("id_dataset", "ood_group", "method_label", "model", "layer_pack", "delta")


def impact_distribution(deltas: DataFrame) -> DataFrame:
    """Box statistics of shaping gains per method and mode, with 1% and 99% bounds."""
    vals = deltas.where(F.col("delta").isNotNull()).withColumnRenamed("delta", "value")
    box = box_stats(vals, ["id_dataset", "ood_group", "method", "mode"])
    bounds = vals.groupBy("id_dataset", "ood_group").agg(
        F.percentile("value", 0.01).alias("p01"), F.percentile("value", 0.99).alias("p99"))
    return box.join(bounds, on=["id_dataset", "ood_group"]).select(
        "id_dataset", "ood_group", "method", "mode", F.col("n").cast("long"), "q1", "median",
        "q3", "lower_whisker", "upper_whisker", "p01", "p99")


_RANKED_LABELS = ["energy (react)", "energy (ash)", "energy (scale)"]


def method_rank_stats(board: DataFrame) -> DataFrame:
    """Mean and sample deviation of each method's rank among methods, over models."""
    kept = board.where(~F.col("method_label").contains("(")
                       | F.col("method_label").isin(_RANKED_LABELS))
    parts = []
    for g in ["near", "far"]:
        best = best_rows(kept, ["id_dataset", "model", "method_label"], by=g)
        best = best.where(F.col(g).isNotNull())
        ranked = best.withColumn("_rank", _avg_rank(g, ["id_dataset", "model"], ascending=False))
        parts.append(ranked.groupBy("id_dataset", "method_label").agg(
            F.avg("_rank").alias(f"{g}_mean_rank"), F.stddev_samp("_rank").alias(f"{g}_std_rank")))
    out = parts[0].join(parts[1], on=["id_dataset", "method_label"], how="full_outer")
    return out.select("id_dataset", "method_label", "near_mean_rank", "near_std_rank",
                      "far_mean_rank", "far_std_rank")


def run_summary(results: DataFrame) -> DataFrame:
    """Per-run means of every metric over near and far datasets, and harmonic AUROC."""
    res = clean_results(results)
    aggs = []
    for m in ["auroc", "tpr5fpr", "fpr95tpr", "ap_score"]:
        for g in ["near", "far"]:
            aggs.append(F.avg(F.when(F.col("ood_group") == g, F.col(m))).alias(f"{g}_{m}"))
    s = res.groupBy("uid").agg(F.max("id_dataset").alias("id_dataset"), *aggs)
    near, far = F.col("near_auroc"), F.col("far_auroc")
    ok = near.isNotNull() & far.isNotNull() & (near != 0) & (far != 0)
    harmonic = F.when(ok, F.lit(2.0) / (F.lit(1.0) / near + F.lit(1.0) / far))
    return s.select("uid", "id_dataset", "near_auroc", "far_auroc", "near_tpr5fpr", "far_tpr5fpr",
                    "near_fpr95tpr", "far_fpr95tpr", "near_ap_score", "far_ap_score",
                    harmonic.alias("harmonic_auroc"))


def ood_dataset_difficulty(results: DataFrame) -> DataFrame:
    """Spread of stored AUROC over runs per OOD dataset and the best run."""
    res = clean_results(results).where(F.col("auroc").isNotNull())
    return res.groupBy("id_dataset", "ood_group", "ood_dataset").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("auroc").alias("mean_auroc"),
        F.percentile("auroc", 0.5).alias("median_auroc"), F.max("auroc").alias("max_auroc"),
        F.min_by("uid", F.struct((-F.col("auroc")).alias("a"), F.col("uid").alias("u")))
        .alias("best_uid"))


def _param_text(field: str, dtype) -> Column:
    from pyspark.sql import types as T
    c = F.col(f"init_params.`{field}`")
    if isinstance(dtype, T.ArrayType):
        return F.concat(F.lit("["), F.array_join(F.transform(c, lambda x: x.cast("string")), ","),
                        F.lit("]"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, T.DoubleType):
        # Small and large doubles are written with an exponent; as decimals they are written out.
        plain = F.rtrim(F.format_string("%.24f", c), F.lit("0"))
        return F.when(~c.cast("string").contains("E"), c.cast("string")).otherwise(
            F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain))
    return c.cast("string")


def run_params(results: DataFrame) -> DataFrame:
    """(uid, params, feature_layers) from the stored row with the smallest ood_dataset."""
    fields = results.schema["init_params"].dataType.fields
    kv = []
    for f in fields:
        if f.name == "null":
            continue
        kv += [F.lit(f.name), _param_text(f.name, f.dataType)]
    params = F.map_filter(F.create_map(*kv), lambda k, v: v.isNotNull()) if kv else \
        F.create_map().cast("map<string,string>")
    w = Window.partitionBy("uid").orderBy(F.col("ood_dataset"))
    one = results.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return one.select("uid", params.alias("params"),
                      F.col("fit_params.feature_layers_id").alias("feature_layers"))


def run_details(board: DataFrame, results: DataFrame, uid: str | None = None) -> DataFrame:
    """Board rows with each run's parameters as text and its fitted layers."""
    out = board.join(run_params(results), on="uid", how="left").select(
        "id_dataset", "uid", "rank", "near", "far", "params", "feature_layers")
    if uid is not None:
        out = out.where(F.col("uid") == uid)
    return out


BOARD_SQL = """
WITH res AS (
  SELECT DISTINCT * FROM run_results
), lab AS (
  SELECT *, CASE WHEN isnan(auroc) THEN NULL ELSE auroc END AS au,
    method || CASE WHEN coalesce(init_params.use_react, false) OR coalesce(init_params.use_ash, false)
                        OR coalesce(init_params.use_scale, false)
      THEN ' (' || concat_ws(' + ',
              CASE WHEN coalesce(init_params.use_react, false) THEN 'react' END,
              CASE WHEN coalesce(init_params.use_ash, false) THEN 'ash' END,
              CASE WHEN coalesce(init_params.use_scale, false) THEN 'scale' END) || ')'
      ELSE '' END AS method_label
  FROM res
), b AS (
  SELECT id_dataset, uid, max(model) AS model, max(method_label) AS method_label,
    max(layer_pack) AS layer_pack,
    avg(au) FILTER (WHERE ood_group = 'near') AS near,
    avg(au) FILTER (WHERE ood_group = 'far') AS far
  FROM lab GROUP BY id_dataset, uid
), board AS (
  SELECT *, (row_number() OVER (PARTITION BY id_dataset ORDER BY near DESC NULLS LAST, uid) - 1)::INT AS rank
  FROM b
)
"""

BUILD_LEADERBOARD_SQL = BOARD_SQL + """
SELECT id_dataset, uid, model, method_label, layer_pack, near, far, rank FROM board
"""

BEST_PER_CONFIG_SQL = BOARD_SQL + """
, best AS (
  SELECT * FROM board QUALIFY row_number() OVER (
    PARTITION BY id_dataset, model, method_label, layer_pack ORDER BY near DESC NULLS LAST, uid) = 1
)
SELECT id_dataset, model, method_label, layer_pack, uid, near, far,
  (row_number() OVER (PARTITION BY id_dataset ORDER BY near DESC NULLS LAST, uid) - 1)::INT AS rank
FROM best
"""

FILTER_LEADERBOARD_SQL = BOARD_SQL + """
SELECT id_dataset, uid, model, method_label, layer_pack, near, far, rank FROM board
WHERE model IN ('resnet18', 'resnet50', 'vitb16', 'regnety16')
  AND method_label IN ('energy', 'energy (react)', 'energy (ash)', 'msp', 'dknn', 'vim',
                       'mahalanobis', 'gen (scale)')
  AND layer_pack IN ('none', 'penultimate', 'partial')
  AND regexp_matches(lower(model || ' ' || method_label || ' ' || layer_pack), 'vim|react')
"""

PARETO_FRONT_SQL = BOARD_SQL + """
, pts AS (SELECT DISTINCT id_dataset, near, far FROM board WHERE near IS NOT NULL AND far IS NOT NULL),
w AS (
  SELECT *, max(far) OVER (PARTITION BY id_dataset ORDER BY near DESC, far DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
  FROM pts
)
SELECT id_dataset, near, far FROM w WHERE b IS NULL OR far > b
"""

METHOD_MODEL_MATRIX_SQL = BOARD_SQL + """
SELECT id_dataset, method_label, model, coalesce((near + far) / 2, near, far) AS value
FROM board QUALIFY row_number() OVER (
  PARTITION BY id_dataset, method_label, model ORDER BY near DESC NULLS LAST, uid) = 1
"""

RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_results),
c AS (
  SELECT uid, id_dataset, ood_group,
    CASE WHEN isnan(auroc) THEN NULL ELSE auroc END AS auroc,
    CASE WHEN isnan(tpr5fpr) THEN NULL ELSE tpr5fpr END AS tpr5fpr,
    CASE WHEN isnan(fpr95tpr) THEN NULL ELSE fpr95tpr END AS fpr95tpr,
    CASE WHEN isnan(ap_score) THEN NULL ELSE ap_score END AS ap_score
  FROM r
), s AS (
  SELECT uid, max(id_dataset) AS id_dataset,
    avg(auroc) FILTER (WHERE ood_group = 'near') AS near_auroc,
    avg(auroc) FILTER (WHERE ood_group = 'far') AS far_auroc,
    avg(tpr5fpr) FILTER (WHERE ood_group = 'near') AS near_tpr5fpr,
    avg(tpr5fpr) FILTER (WHERE ood_group = 'far') AS far_tpr5fpr,
    avg(fpr95tpr) FILTER (WHERE ood_group = 'near') AS near_fpr95tpr,
    avg(fpr95tpr) FILTER (WHERE ood_group = 'far') AS far_fpr95tpr,
    avg(ap_score) FILTER (WHERE ood_group = 'near') AS near_ap_score,
    avg(ap_score) FILTER (WHERE ood_group = 'far') AS far_ap_score
  FROM c GROUP BY uid
)
SELECT *, CASE WHEN near_auroc <> 0 AND far_auroc <> 0
  THEN 2.0 / (1.0 / near_auroc + 1.0 / far_auroc) END AS harmonic_auroc FROM s
"""

OOD_DATASET_DIFFICULTY_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_results),
c AS (SELECT *, CASE WHEN isnan(auroc) THEN NULL ELSE auroc END AS au FROM r)
SELECT id_dataset, ood_group, ood_dataset, count(*) AS n_runs, avg(au) AS mean_auroc,
  quantile_cont(au, 0.5) AS median_auroc, max(au) AS max_auroc,
  arg_min(uid, (-au, uid)) AS best_uid
FROM c WHERE au IS NOT NULL GROUP BY ALL
"""

LEADERBOARD_FACETS_SQL = FILTER_LEADERBOARD_SQL.replace(
    "SELECT id_dataset, uid, model, method_label, layer_pack, near, far, rank FROM board\nWHERE",
    ", shown AS (SELECT id_dataset, uid FROM board WHERE") + """)
, f AS (
  SELECT b.id_dataset, s.uid IS NOT NULL AS shown, unnest([
    {'facet': 'model', 'value': b.model},
    {'facet': 'method_label', 'value': b.method_label},
    {'facet': 'layer_pack', 'value': b.layer_pack}]) AS fv
  FROM board b LEFT JOIN shown s USING (id_dataset, uid)
)
SELECT id_dataset, fv.facet AS facet, fv.value AS value, count(*) AS n_runs,
  count(*) FILTER (WHERE shown) AS n_shown
FROM f GROUP BY ALL
"""

METHOD_DISTRIBUTION_SQL = BOARD_SQL + """
, best AS (
  SELECT * FROM board QUALIFY row_number() OVER (
    PARTITION BY id_dataset, model, method_label ORDER BY near DESC NULLS LAST, uid) = 1
), v AS (
  SELECT id_dataset, method_label, 'near' AS ood_group, near AS value FROM best WHERE near IS NOT NULL
  UNION ALL
  SELECT id_dataset, method_label, 'far', far FROM best WHERE far IS NOT NULL
), s AS (
  SELECT id_dataset, method_label, ood_group, count(*) AS n, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY ALL
)
SELECT s.id_dataset, s.method_label, s.ood_group, any_value(n) AS n, any_value(q1) AS q1,
  any_value(median) AS median, any_value(q3) AS q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM s JOIN v USING (id_dataset, method_label, ood_group) GROUP BY ALL
"""

LAYER_PACK_IMPACT_SQL = BOARD_SQL + """
, best AS (
  SELECT * FROM board WHERE layer_pack <> 'none' QUALIFY row_number() OVER (
    PARTITION BY id_dataset, method_label, layer_pack, model ORDER BY near DESC NULLS LAST, uid) = 1
), s AS (SELECT * FROM best WHERE layer_pack IN ('partial', 'full')),
p AS (SELECT * FROM best WHERE layer_pack = 'penultimate')
SELECT s.id_dataset, g.ood_group, s.method_label, s.model, s.layer_pack,
  CASE WHEN g.ood_group = 'near' THEN s.near - p.near ELSE s.far - p.far END AS delta
FROM s LEFT JOIN p USING (id_dataset, method_label, model)
CROSS JOIN (VALUES ('near'), ('far')) g(ood_group)
"""

SHAPING_IMPACT_SQL = BOARD_SQL + """
, sp AS (
  SELECT *, regexp_extract(method_label, '^(.*?)(?: \\((.*)\\))?$', 1) AS method,
    regexp_extract(method_label, '^(.*?)(?: \\((.*)\\))?$', 2) AS mode FROM board
), s AS (
  SELECT * FROM sp WHERE mode IN ('react', 'ash', 'scale') QUALIFY row_number() OVER (
    PARTITION BY id_dataset, method, mode, model ORDER BY near DESC NULLS LAST, uid) = 1
), base AS (
  SELECT * FROM sp WHERE mode = '' QUALIFY row_number() OVER (
    PARTITION BY id_dataset, method, model ORDER BY near DESC NULLS LAST, uid) = 1
)
SELECT s.id_dataset, g.ood_group, s.method, s.mode, s.model,
  CASE WHEN g.ood_group = 'near' THEN s.near - base.near ELSE s.far - base.far END AS delta
FROM s LEFT JOIN base USING (id_dataset, method, model)
CROSS JOIN (VALUES ('near'), ('far')) g(ood_group)
"""

_RANK_CORRELATION_SQL = BOARD_SQL + """
, val AS (SELECT id_dataset, model, method_label, max(near) AS value FROM board GROUP BY ALL),
ents AS (SELECT DISTINCT id_dataset, {e} AS a FROM val),
pr AS (
  SELECT x.id_dataset, x.{e} AS a, y.{e} AS b, x.value AS va, y.value AS vb
  FROM val x JOIN val y ON x.id_dataset = y.id_dataset AND x.{i} = y.{i}
  WHERE x.value IS NOT NULL AND y.value IS NOT NULL
),
rk AS (
  SELECT *, rank() OVER (PARTITION BY id_dataset, a, b ORDER BY va)
      + (count(*) OVER (PARTITION BY id_dataset, a, b, va) - 1) / 2.0 AS ra,
    rank() OVER (PARTITION BY id_dataset, a, b ORDER BY vb)
      + (count(*) OVER (PARTITION BY id_dataset, a, b, vb) - 1) / 2.0 AS rb
  FROM pr
),
c AS (
  SELECT id_dataset, a, b, count(*) AS n,
    CASE WHEN stddev_pop(ra) > 0 AND stddev_pop(rb) > 0
      THEN greatest(-1.0, least(1.0, covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)))) ELSE 0.0 END AS rho
  FROM rk GROUP BY ALL
)
SELECT e1.id_dataset, e1.a AS {e}_a, e2.a AS {e}_b,
  CASE WHEN c.n >= 2 THEN c.rho ELSE 0.0 END AS rho
FROM ents e1 JOIN ents e2 USING (id_dataset) LEFT JOIN c ON c.id_dataset = e1.id_dataset AND c.a = e1.a AND c.b = e2.a
"""

MODEL_RANK_CORRELATION_SQL = _RANK_CORRELATION_SQL.format(e="model", i="method_label")
METHOD_RANK_CORRELATION_SQL = _RANK_CORRELATION_SQL.format(e="method_label", i="model")

METHOD_RANK_STATS_SQL = BOARD_SQL + """
, kept AS (
  SELECT * FROM board WHERE NOT contains(method_label, '(')
    OR method_label IN ('energy (react)', 'energy (ash)', 'energy (scale)')
), gs AS (
  SELECT id_dataset, model, method_label, 'near' AS g, near AS v FROM kept QUALIFY row_number() OVER (
    PARTITION BY id_dataset, model, method_label ORDER BY near DESC NULLS LAST, uid) = 1
  UNION ALL
  SELECT id_dataset, model, method_label, 'far', far FROM kept QUALIFY row_number() OVER (
    PARTITION BY id_dataset, model, method_label ORDER BY far DESC NULLS LAST, uid) = 1
), rk AS (
  SELECT *, rank() OVER (PARTITION BY id_dataset, model, g ORDER BY v DESC)
      + (count(*) OVER (PARTITION BY id_dataset, model, g, v) - 1) / 2.0 AS r
  FROM gs WHERE v IS NOT NULL
), st AS (
  SELECT id_dataset, method_label, g, avg(r) AS mean_rank, stddev_samp(r) AS std_rank FROM rk GROUP BY ALL
)
SELECT coalesce(n.id_dataset, f.id_dataset) AS id_dataset, coalesce(n.method_label, f.method_label) AS method_label,
  n.mean_rank AS near_mean_rank, n.std_rank AS near_std_rank, f.mean_rank AS far_mean_rank,
  f.std_rank AS far_std_rank
FROM (SELECT * FROM st WHERE g = 'near') n
FULL OUTER JOIN (SELECT * FROM st WHERE g = 'far') f USING (id_dataset, method_label)
"""

IMPACT_DISTRIBUTION_SQL = "WITH si AS (" + SHAPING_IMPACT_SQL + """),
v AS (SELECT id_dataset, ood_group, method, mode, delta AS value FROM si WHERE delta IS NOT NULL),
s AS (
  SELECT id_dataset, ood_group, method, mode, count(*) AS n, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY ALL
), w AS (
  SELECT s.id_dataset, s.ood_group, s.method, s.mode, any_value(n) AS n, any_value(q1) AS q1,
    any_value(median) AS median, any_value(q3) AS q3,
    min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM s JOIN v USING (id_dataset, ood_group, method, mode) GROUP BY ALL
), b AS (
  SELECT id_dataset, ood_group, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99
  FROM v GROUP BY ALL
)
SELECT w.*, b.p01, b.p99 FROM w JOIN b USING (id_dataset, ood_group)
"""


def method_cost_quality(board: DataFrame, costs: DataFrame) -> DataFrame:
    """Each method's best near and far AUROC beside its profiled cost per implementation.

    Quality is the best unshaped board row of the method per ID dataset (best
    by near); cost is the mean time of each phase over distinct profiler
    records, and total_time_s their sum over the fit, ID and OOD scoring phases.
    """
    plain = board.where(~F.col("method_label").contains("("))
    best = best_rows(plain, ["id_dataset", "method_label"]).select(
        "id_dataset", F.col("method_label").alias("method"), "uid", "near", "far")
    c = costs.dropDuplicates(["profile_id"]).groupBy("method", "implementation").agg(
        F.avg(F.when(F.col("phase") == "fit", F.col("time_s"))).alias("fit_time_s"),
        F.avg(F.when(F.col("phase") == "id_score", F.col("time_s"))).alias("id_score_time_s"),
        F.avg(F.when(F.col("phase") == "ood_score", F.col("time_s"))).alias("ood_score_time_s"))
    total = (F.coalesce("fit_time_s", F.lit(0.0)) + F.coalesce("id_score_time_s", F.lit(0.0))
             + F.coalesce("ood_score_time_s", F.lit(0.0)))
    return best.join(c, on="method").select(
        "id_dataset", "method", "implementation", "uid", "near", "far", "fit_time_s",
        "id_score_time_s", "ood_score_time_s", total.alias("total_time_s"))


METHOD_COST_QUALITY_SQL = BOARD_SQL + """
, best AS (
  SELECT * FROM board WHERE NOT contains(method_label, '(') QUALIFY row_number() OVER (
    PARTITION BY id_dataset, method_label ORDER BY near DESC NULLS LAST, uid) = 1
), c AS (
  SELECT method, implementation,
    avg(time_s) FILTER (WHERE phase = 'fit') AS fit_time_s,
    avg(time_s) FILTER (WHERE phase = 'id_score') AS id_score_time_s,
    avg(time_s) FILTER (WHERE phase = 'ood_score') AS ood_score_time_s
  FROM (SELECT DISTINCT ON (profile_id) * FROM cost_samples) GROUP BY ALL
)
SELECT b.id_dataset, b.method_label AS method, c.implementation, b.uid, b.near, b.far, c.fit_time_s,
  c.id_score_time_s, c.ood_score_time_s,
  coalesce(c.fit_time_s, 0) + coalesce(c.id_score_time_s, 0) + coalesce(c.ood_score_time_s, 0) AS total_time_s
FROM best b JOIN c ON c.method = b.method_label
"""
