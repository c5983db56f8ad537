"""Mixing the sources of a corpus to target weights by pivotal dependent rounding.

Each source gets a target number of words. Its documents would each have to be
taken the same fractional number of times to meet it; the whole part is taken as
it is, and the fractions are rounded together. Two documents duel: words move at
random from one's fraction to the other's until one of the two is taken or left
as a whole. The other goes on to the next duel. No duel changes the source's
expected words, so a source misses its target by part of one document at most.

The duels form a tree: blocks of documents leave one open fraction each, and
those meet in the next level, until each source has a single one. All of it is
DataFrame and SQL expressions.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from oodscope.config import checkpoint_dir

# Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix per word of the corpus, and at most per word of a source.
SHARE = 1.5
MOST = 2.0
# Documents, or open fractions, that meet in one node of the tree.
FAN_IN = 512
WORD = r"[^\x20\x09-\x0D]+"

# One duel of the open item o with the next item x. Per word of o, x can give `gives` of its
# fraction to o and take `takes` from it. Rising and falling are as likely as keeps both
# fractions at their expected value; the item whose fraction ends at 0 or 1 is done.
_DUEL = """
aggregate(slice(items, 2, size(items)),
  named_struct('o', items[0], 'done', slice(transform(items, i -> named_struct('key', i.key, 'extra', 0)), 1, 0)),
  (s, x) -> transform(array(named_struct(
      'ratio', s.o.words / x.words,
      'gives', x.p * x.words / s.o.words,
      'takes', (1 - x.p) * x.words / s.o.words,
      'chance', shiftrightunsigned(xxhash64(s.o.key, x.key), 11) / 9007199254740992D)),
    d -> transform(array(d.chance * (least(1 - s.o.p, d.gives) + least(s.o.p, d.takes)) < least(s.o.p, d.takes)),
      rises -> if(if(rises, 1 - s.o.p <= d.gives, s.o.p <= d.takes),
        named_struct(
          'o', named_struct('h', x.h, 'key', x.key, 'words', x.words,
                            'p', greatest(0D, least(1D, x.p - if(rises, 1 - s.o.p, -s.o.p) * d.ratio))),
          'done', array_append(s.done, named_struct('key', s.o.key, 'extra', if(rises, 1, 0)))),
        named_struct(
          'o', named_struct('h', s.o.h, 'key', s.o.key, 'words', s.o.words,
                            'p', s.o.p + if(rises, d.gives, -d.takes)),
          'done', array_append(s.done, named_struct('key', x.key, 'extra', if(rises, 0, 1))))))[0])[0])
"""


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target) from rows with source and size.

    The sources share `share` times all words by weight; a target stops at
    `most` times the source's words and its excess goes to the others. That ends
    with a common level: target = least(most * source_size, level * weight),
    where level is the largest that any set of the first-filled sources implies.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = W.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                       (F.row_number().over(order) - 1) % len(weights) + 1))
    filled = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = W.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("source_size").over(filled.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)) * most
    level = ((F.sum("source_size").over(every) * share - full)
             / F.sum("weight").over(filled.rowsBetween(0, W.unboundedFollowing)))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size",
                    F.least(F.col("source_size") * most, F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, rows, source_size, target, copies.

    size is the number of words in `text` (null: 0). Rows that repeat a
    document's id, source and size are one row here, counted in `rows`, and
    share its fate. Documents without words are rounded each on its own. The
    choice depends only on the documents, so reruns agree. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    units = sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.struct("doc_id", "source", "size")
    # One row for each source: a join that Spark splits where a source is hot.
    rated = (units.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("whole", F.floor(rate)).withColumn("p", rate - F.floor(rate)).withColumn("key", key).checkpoint())
    extra = _round(rated.where("p > 0 and size > 0").select("key", "p", (F.col("size") * F.col("rows")).cast("double").alias("words")))
    alone = F.when(_uniform("key") < F.col("p"), 1).otherwise(0)
    fields = ["doc_id", "source", "size", "rows", "source_size", "target"]
    kept = rated.select(*fields, "whole", F.when(F.expr("p > 0 and size > 0"), F.lit(None)).otherwise(alone).alias("extra"))
    settled = rated.join(extra, "key").select(*fields, "whole", "extra")
    return kept.where("extra is not null").union(settled).select(*fields, (F.col("whole") + F.col("extra")).alias("copies"))


def _uniform(key: str):
    """A number in [0, 1) that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("alone")), 11) / F.lit(float(1 << 53))


def _round(items: DataFrame) -> DataFrame:
    """(key, extra): each item's fraction p rounded to 0 or 1 so that the words of each source stay."""
    levels = max(1, ceil(log(max(2, items.count()), FAN_IN)))
    h = F.xxhash64("key")
    open_items = items.select(F.col("key.source").alias("source"), F.pmod(h, F.lit(FAN_IN ** (levels - 1))).alias("node"),
                              F.struct(h.alias("h"), "key", "words", "p").alias("item"))
    done = []
    for level in range(levels):
        met = (open_items.groupBy("source", "node").agg(F.array_sort(F.collect_list("item")).alias("items"))
               .select("source", "node", F.expr(_DUEL).alias("met")).checkpoint())
        done.append(met.select(F.explode("met.done").alias("d")).select("d.key", "d.extra"))
        open_items = met.select("source", F.floor(F.col("node") / FAN_IN).alias("node"), F.col("met.o").alias("item"))
    done.append(open_items.select("item.key", F.when(_uniform("item.key") < F.col("item.p"), 1).otherwise(0).alias("extra")))
    settled = done[0]
    for more in done[1:]:
        settled = settled.union(more)
    return settled


def take(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The mixed corpus: `docs` with each row as often as the mix takes it."""
    chosen = mix(docs, weights, share, most).where("copies > 0")
    names = ["_no_id", "_id", "_source", "_size"]
    keys = lambda size: [F.isnull("doc_id").alias("_no_id"), F.coalesce("doc_id", F.lit(0)).alias("_id"),
                         F.xxhash64("source").alias("_source"), size.alias("_size")]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), *keys(size))
    chosen = chosen.select(*keys(F.col("size")), "copies")
    return rows.join(chosen, names).select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all documents takes from each, beside its source's size and target."""
    mixed = mix(spark.read.parquet(f"{root}/documents.parquet"))
    return (mixed.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"))
