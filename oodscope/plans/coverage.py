"""Sample coverage: which expected samples have valid activations for every stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oodscope.operators.catalog import distinct_pairs, pack_layers
from oodscope.operators.validation import valid_activations

KEYS = ["id_dataset", "model", "dataset", "split"]


def sample_coverage(samples: DataFrame, acts: DataFrame, packs: DataFrame,
                    benchmarks: DataFrame) -> DataFrame:
    """Expected, covered, missing and extra sample counts per (id_dataset, model, dataset, split).

    Expected splits are the ID dataset's train, val and test splits and the
    test split of each paired OOD dataset. A sample is covered when every
    layer of the model's 'full' pack has a valid row for it.
    """
    models = acts.select("id_dataset", "model").distinct()
    own = models.withColumn("dataset", F.col("id_dataset")).withColumn(
        "split", F.explode(F.array(F.lit("train"), F.lit("val"), F.lit("test"))))
    ood = (models.join(F.broadcast(distinct_pairs(benchmarks)), on="id_dataset")
           .select("id_dataset", "model", F.col("ood_dataset").alias("dataset"),
                   F.lit("test").alias("split")))
    expected_keys = own.select(*KEYS).unionByName(ood.select(*KEYS)).distinct()
    expected = (samples.select("dataset", "split", "sample_id").distinct()
                .join(expected_keys, on=["dataset", "split"]))
    full = F.broadcast(pack_layers(packs, "full").select("model", "layer").distinct())
    sizes = full.groupBy("model").agg(F.count(F.lit(1)).alias("_n_layers"))
    valid = valid_activations(acts.join(full, on=["model", "layer"], how="left_semi"))
    covered = (valid.select(*KEYS, "sample_id", "layer").distinct()
               .groupBy(*KEYS, "sample_id").agg(F.count(F.lit(1)).alias("_n"))
               .join(F.broadcast(sizes), on="model").where(F.col("_n") == F.col("_n_layers"))
               .select(*KEYS, "sample_id", F.lit(1).alias("_covered")))
    per_key = (expected.join(covered, on=[*KEYS, "sample_id"], how="left")
               .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_expected"),
                                   F.count("_covered").alias("n_covered")))
    stored = acts.select(*KEYS, "sample_id").distinct()
    extra = (stored.join(expected, on=[*KEYS, "sample_id"], how="left_anti")
             .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_extra")))
    out = (expected_keys.join(per_key, on=KEYS, how="left").join(extra, on=KEYS, how="left"))
    n_exp = F.coalesce("n_expected", F.lit(0)).cast("long")
    n_cov = F.coalesce("n_covered", F.lit(0)).cast("long")
    return out.select(*KEYS, n_exp.alias("n_expected"), n_cov.alias("n_covered"),
                      (n_exp - n_cov).alias("n_missing"),
                      F.coalesce("n_extra", F.lit(0)).cast("long").alias("n_extra"))


def sample_coverage_sql(samples_sql: str) -> str:
    """DuckDB SQL for sample coverage, given SQL for the parsed samples."""
    return "WITH s AS (" + samples_sql + """),
m AS (SELECT DISTINCT id_dataset, model FROM activations),
p AS (SELECT DISTINCT id_dataset, ood_group, ood_dataset FROM ood_benchmarks),
ek AS (
  SELECT DISTINCT * FROM (
    SELECT id_dataset, model, id_dataset AS dataset, unnest(['train', 'val', 'test']) AS split FROM m
    UNION ALL
    SELECT m.id_dataset, m.model, p.ood_dataset, 'test' FROM m JOIN p USING (id_dataset))
),
e AS (SELECT DISTINCT ek.*, s.sample_id FROM ek JOIN s USING (dataset, split)),
full_layers AS (SELECT DISTINCT model, layer FROM layer_packs WHERE layer_pack = 'full' AND layer IS NOT NULL),
sz AS (SELECT model, count(*) AS n FROM full_layers GROUP BY model),
v AS (
  SELECT DISTINCT ON (feat_id) * FROM activations
  WHERE activation IS NOT NULL
    AND len(activation) = list_reduce(list_transform(shape, lambda x: x::BIGINT), lambda a, b: a * b)
    AND len(list_filter(activation, lambda x: isnan(x) OR isinf(x))) = 0
),
cov AS (
  SELECT c.id_dataset, c.model, c.dataset, c.split, c.sample_id FROM (
    SELECT id_dataset, model, dataset, split, sample_id, count(*) AS k FROM (
      SELECT DISTINCT v.id_dataset, v.model, v.dataset, v.split, v.sample_id, v.layer
      FROM v JOIN full_layers USING (model, layer))
    GROUP BY ALL) c JOIN sz ON sz.model = c.model AND sz.n = c.k
),
pk AS (
  SELECT e.id_dataset, e.model, e.dataset, e.split, count(*) AS n_expected,
    count(cov.sample_id) AS n_covered
  FROM e LEFT JOIN cov USING (id_dataset, model, dataset, split, sample_id) GROUP BY ALL
),
st AS (SELECT DISTINCT id_dataset, model, dataset, split, sample_id FROM activations),
ex AS (
  SELECT id_dataset, model, dataset, split, count(*) AS n_extra FROM st
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.id_dataset = st.id_dataset AND e.model = st.model
                    AND e.dataset = st.dataset AND e.split = st.split AND e.sample_id = st.sample_id)
  GROUP BY ALL
)
SELECT ek.id_dataset, ek.model, ek.dataset, ek.split, coalesce(pk.n_expected, 0) AS n_expected,
  coalesce(pk.n_covered, 0) AS n_covered,
  coalesce(pk.n_expected, 0) - coalesce(pk.n_covered, 0) AS n_missing,
  coalesce(ex.n_extra, 0) AS n_extra
FROM ek LEFT JOIN pk USING (id_dataset, model, dataset, split)
LEFT JOIN ex USING (id_dataset, model, dataset, split)
"""
