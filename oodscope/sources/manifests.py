"""Image-list manifests: parsing, quarantine, class balance and sample subsets.

A manifest line is `<relative path> <payload>`, split at the first space. The
payload is an integer label (negative for "no class") or a dict literal kept
verbatim, which gives label 0. Each kept line is one sample whose id is the
line id, so repeated lines stay separate samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oodscope.functions.prefix import running_sums
from oodscope.operators.catalog import class_counts

INT_PAYLOAD = r"^[+-]?[0-9]+$"


def catalog_rows(splits: DataFrame) -> DataFrame:
    """Catalog rows, copies removed."""
    return splits.dropDuplicates(["dataset", "split", "pos"])


def parsed_lines(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Every manifest line under each catalog row that lists it, parsed, with a reason.

    `reason` is null for kept lines, 'blank' for empty ones, and
    'missing_payload', 'bad_payload' or 'absolute_path' for rejected ones.
    """
    cat = F.broadcast(catalog_rows(splits).select("dataset", "split", "pos", "manifest"))
    rows = lines.join(cat, on="manifest")
    text = F.regexp_replace(F.col("line"), r"\s+$", "")
    parts = F.split(text, " ", 2)
    path = F.element_at(parts, 1)
    payload = F.when(F.size(parts) > 1, F.element_at(parts, 2))
    parsed = rows.select("dataset", "split", "pos", "manifest", "line_id", "line",
                         text.alias("_text"), path.alias("path"), payload.alias("_payload"))
    reason = (F.when(F.col("_text") == "", F.lit("blank"))
              .when(F.col("_payload").isNull(), F.lit("missing_payload"))
              .when(F.col("path").startswith("/"), F.lit("absolute_path"))
              .when(~(F.col("_payload").rlike(INT_PAYLOAD)
                      | (F.col("_payload").startswith("{") & F.col("_payload").endswith("}"))),
                    F.lit("bad_payload"))
              .when(F.col("_payload").rlike(INT_PAYLOAD)
                    & F.expr("try_cast(regexp_replace(_payload, '^\\\\+', '') AS INT)").isNull(),
                    F.lit("bad_payload")))
    return parsed.select(
        "dataset", "split", "pos", "manifest", "line_id", "line", "path",
        F.when(F.col("_payload").rlike(INT_PAYLOAD),
               F.expr("try_cast(regexp_replace(_payload, '^\\\\+', '') AS INT)"))
        .otherwise(F.lit(0)).alias("label"),
        F.when(F.col("_payload").startswith("{") & F.col("_payload").endswith("}"),
               F.col("_payload")).alias("extras"),
        reason.alias("reason"))


def ingest_manifests(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Typed samples: dataset, split, sample_id, path, label, extras."""
    p = parsed_lines(lines, splits).where(F.col("reason").isNull())
    return p.select("dataset", "split", F.col("line_id").alias("sample_id"), "path",
                    F.col("label").cast("int"), "extras")


def samples_with_manifest(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Kept samples with the manifest they came from."""
    p = parsed_lines(lines, splits).where(F.col("reason").isNull())
    return p.select("dataset", "split", "manifest", F.col("line_id").alias("sample_id"), "path",
                    F.col("label").cast("int"), "extras")


def manifest_rejects(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Quarantined lines: manifest, line_id, text and reason (blank lines are skipped)."""
    p = parsed_lines(lines, splits).where(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
    return p.select("manifest", "line_id", F.col("line").alias("text"), "reason").distinct()


def manifest_counts(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Kept and rejected line counts per manifest."""
    p = parsed_lines(lines, splits).select("manifest", "line_id", "reason").distinct()
    return p.groupBy("manifest").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_kept"),
        F.count(F.when(F.col("reason").isNotNull() & (F.col("reason") != "blank"), 1))
        .alias("n_rejected"))


def write_samples(samples: DataFrame, path: str) -> None:
    """Store samples partitioned by dataset and split."""
    samples.write.mode("overwrite").partitionBy("dataset", "split").parquet(path)


def class_balance(samples: DataFrame) -> DataFrame:
    """Samples per (dataset, split, label) and their share of the split."""
    counts = samples.groupBy("dataset", "split", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("dataset", "split").agg(F.sum("n").alias("_t"))
    return counts.join(totals, on=["dataset", "split"]).select(
        "dataset", "split", "label", "n", (F.col("n") / F.col("_t")).alias("share"))


def head_limit_samples(samples_m: DataFrame, maxlen: int = 1000) -> DataFrame:
    """The first `maxlen` kept samples of each manifest in line order, with `pos`.

    The filter on the row number lets Spark keep only each task's first
    `maxlen` rows per manifest before the shuffle.
    """
    w = Window.partitionBy("dataset", "split", "manifest").orderBy("sample_id")
    ranked = samples_m.withColumn("_rn", F.row_number().over(w))
    if maxlen and maxlen > 0:
        ranked = ranked.where(F.col("_rn") <= maxlen)
    return ranked.select("dataset", "split", "sample_id", "path", "label",
                         (F.col("_rn") - 1).cast("int").alias("pos"))


def _split_classes(splits: DataFrame) -> DataFrame:
    return (catalog_rows(splits).where(F.col("num_classes").isNotNull())
            .groupBy("dataset", "split").agg(F.max("num_classes").alias("C")))


def soft_labels_all(samples: DataFrame, splits: DataFrame) -> DataFrame:
    """Samples with class count C and soft label; label >= C is marked as an error."""
    j = samples.join(F.broadcast(_split_classes(splits)), on=["dataset", "split"])
    C = F.col("C")
    onehot = F.transform(F.sequence(F.lit(0), C - 1),
                         lambda c: F.when(c == F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0)))
    uniform = F.array_repeat(F.lit(1.0) / C, C)
    return j.select("dataset", "split", "sample_id", "label",
                    F.when(F.col("label") < 0, uniform).when(F.col("label") < C, onehot)
                    .alias("soft_label"),
                    (F.col("label") >= C).alias("error"))


def soft_labels(samples: DataFrame, splits: DataFrame) -> DataFrame:
    """One-hot soft labels for known classes and uniform ones for unlabelled samples."""
    return soft_labels_all(samples, splits).where(~F.col("error")).drop("error")


def soft_label_rejects(samples: DataFrame, splits: DataFrame) -> DataFrame:
    """Samples whose label is not below the class count."""
    return soft_labels_all(samples, splits).where(F.col("error")).drop("soft_label", "error")


def benchmark_roles(samples: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Role (id, near, far) of every test sample in each ID dataset's benchmark."""
    pairs = benchmarks.select("id_dataset", "ood_group", "ood_dataset").distinct()
    test = samples.where(F.col("split") == "test").select("dataset", "sample_id")
    ids = pairs.select("id_dataset").distinct()
    id_rows = test.join(F.broadcast(ids), test["dataset"] == ids["id_dataset"]).select(
        "id_dataset", "sample_id", "dataset", F.lit("id").alias("role"))
    ood_rows = test.join(F.broadcast(pairs), test["dataset"] == pairs["ood_dataset"]).select(
        "id_dataset", "sample_id", "dataset", F.col("ood_group").alias("role"))
    rows = id_rows.unionByName(ood_rows)
    prio = F.when(F.col("role") == "id", 0).when(F.col("role") == "near", 1).otherwise(2)
    w = Window.partitionBy("id_dataset", "sample_id").orderBy(prio, "dataset")
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("id_dataset", "sample_id", "dataset", "role"))


def _seeded(seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col("dataset"), F.col("sample_id"))


def balanced_fit_subset(samples: DataFrame, splits: DataFrame, per_class: int | None = 200,
                        max_samples: int | None = 200_000, seed: int = 0) -> DataFrame:
    """A seeded, class-balanced, capped subset of each ID dataset's training samples.

    Rows are drawn by hashing (seed, dataset, sample_id), so the choice depends
    on the seed and the candidates only, never on partitioning. The per-class
    limit is a bounded per-group top-k; the total cap uses exact running
    counts, so no dataset is funnelled into one task.
    """
    id_sets = class_counts(splits).select("dataset")
    cand = (samples.where((F.col("split") == "train") & (F.col("label") >= 0))
            .join(F.broadcast(id_sets), on="dataset", how="left_semi")
            .select("dataset", "sample_id", "label"))
    if per_class:
        w = Window.partitionBy("dataset", "label").orderBy(_seeded(seed, "class"), "sample_id")
        cand = (cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_class)
                .drop("_r"))
    if max_samples:
        keyed = cand.withColumn("_h", _seeded(seed, "cap")).withColumn("_one", F.lit(1))
        ranked = running_sums(keyed, ["dataset"], [F.col("_h"), F.col("sample_id")],
                              ["_one"], ["_rank"])
        cand = ranked.where(F.col("_rank") <= max_samples)
    return cand.select("dataset", "sample_id", F.col("label").cast("int"))


INGEST_MANIFESTS_SQL = """
WITH cat AS (SELECT DISTINCT ON (dataset, split, pos) * FROM dataset_splits),
l AS (
  SELECT c.dataset, c.split, m.line_id,
    regexp_replace(m.line, '\\s+$', '') AS t
  FROM manifest_lines m JOIN cat c ON c.manifest = m.manifest
), p AS (
  SELECT *, CASE WHEN strpos(t, ' ') > 0 THEN t[1:strpos(t, ' ') - 1] ELSE t END AS path,
    CASE WHEN strpos(t, ' ') > 0 THEN t[strpos(t, ' ') + 1:] END AS payload
  FROM l WHERE t <> ''
)
SELECT dataset, split, line_id AS sample_id, path,
  CASE WHEN regexp_matches(payload, '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(payload, '+') AS INT) ELSE 0 END AS label,
  CASE WHEN NOT regexp_matches(payload, '^[+-]?[0-9]+$') THEN payload END AS extras
FROM p
WHERE payload IS NOT NULL AND NOT starts_with(path, '/')
  AND ((regexp_matches(payload, '^[+-]?[0-9]+$') AND TRY_CAST(ltrim(payload, '+') AS INT) IS NOT NULL)
       OR (starts_with(payload, '{') AND ends_with(payload, '}')))
"""

CLASS_BALANCE_SQL = "WITH s AS (" + INGEST_MANIFESTS_SQL + """)
SELECT dataset, split, label, n, n / sum(n) OVER (PARTITION BY dataset, split) AS share
FROM (SELECT dataset, split, label, count(*) AS n FROM s GROUP BY ALL)
"""

BENCHMARK_ROLES_SQL = "WITH s AS (" + INGEST_MANIFESTS_SQL + """),
p AS (SELECT DISTINCT id_dataset, ood_group, ood_dataset FROM ood_benchmarks),
r AS (
  SELECT i.id_dataset, s.sample_id, s.dataset, 'id' AS role
  FROM (SELECT DISTINCT id_dataset FROM p) i JOIN s ON s.dataset = i.id_dataset AND s.split = 'test'
  UNION ALL
  SELECT p.id_dataset, s.sample_id, s.dataset, p.ood_group
  FROM p JOIN s ON s.dataset = p.ood_dataset AND s.split = 'test'
)
SELECT id_dataset, sample_id, dataset, role FROM r
QUALIFY row_number() OVER (PARTITION BY id_dataset, sample_id
  ORDER BY CASE role WHEN 'id' THEN 0 WHEN 'near' THEN 1 ELSE 2 END, dataset) = 1
"""

SOFT_LABELS_SQL = "WITH s AS (" + INGEST_MANIFESTS_SQL + """),
c AS (
  SELECT dataset, split, max(num_classes) AS C
  FROM (SELECT DISTINCT ON (dataset, split, pos) * FROM dataset_splits)
  WHERE num_classes IS NOT NULL GROUP BY ALL
)
SELECT s.dataset, s.split, s.sample_id, s.label,
  CASE WHEN s.label < 0 THEN list_transform(range(c.C), lambda i: 1.0 / c.C)
       ELSE list_transform(range(c.C), lambda i: CASE WHEN i = s.label THEN 1.0 ELSE 0.0 END) END
    AS soft_label
FROM s JOIN c USING (dataset, split) WHERE s.label < c.C
"""

HEAD_LIMIT_SAMPLES_SQL = INGEST_MANIFESTS_SQL.replace(
    "SELECT c.dataset, c.split, m.line_id,", "SELECT c.dataset, c.split, c.manifest, m.line_id,"
).replace("SELECT dataset, split, line_id AS sample_id, path,",
          "SELECT dataset, split, manifest, line_id AS sample_id, path,")
HEAD_LIMIT_SAMPLES_SQL = "WITH s AS (" + HEAD_LIMIT_SAMPLES_SQL + """)
SELECT dataset, split, sample_id, path, label, pos::INT AS pos FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, split, manifest ORDER BY sample_id) - 1 AS pos FROM s)
WHERE pos < 1000
"""
