"""Exact URL filtering with cascades of Bloom filters.

A Bloom filter never misses a listed key but lets some others pass. If every key
that can be asked about is known, those false positives can be put into a second
filter, the listed keys that this one lets pass by mistake into a third, and so
on until none is left. Looking a key up in the levels in turn is then exact, with
no join against the list, and takes a few bytes for each listed key.

Here the keys are all pairs of a host's suffix and a path's prefix in the corpus.
All of it is DataFrame and SQL expressions.
"""

from __future__ import annotations

from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.config import checkpoint_dir, max_state_bytes

# (host, path, verdict) of each rule; a rule holds for all subdomains of its host
# and all paths that start with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


class BloomFilter:
    """A bit array, as a literal array of longs, with the hashes that read it."""

    def __init__(self, keys: DataFrame, n_keys: int, false_rate: float, seed: int):
        """`keys` has one column, `key`, with `n_keys` rows."""
        bits_per_key = max(1.0, -log(false_rate) / log(2) ** 2)
        self.bits, self.hashes, self.seed = 64 * ceil(n_keys * bits_per_key / 64), max(1, round(bits_per_key * log(2))), seed
        if self.bits / 8 > max_state_bytes(keys.sparkSession):
            raise ValueError(f"a filter of {n_keys} keys takes {self.bits // 8} bytes, over oodscope.maxStateBytes")
        at = keys.select(F.explode(F.transform(self._steps(), lambda i: self._at(F.col("key"), i))).alias("at"))
        words = dict(at.groupBy(F.shiftright("at", 6).alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).collect())
        self.words = F.lit([words.get(w, 0) for w in range(self.bits // 64)]).cast("array<bigint>")

    def _steps(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.hashes - 1))

    def _at(self, key: Column, i: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.seed), i), F.lit(self.bits))

    def may_hold(self, key: Column) -> Column:
        """True for every key in the filter and for few others."""
        def is_set(i: Column) -> Column:
            at = self._at(key, i)
            return F.getbit(F.get(self.words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(63).cast("int")) == 1
        return F.forall(self._steps(), is_set)


class FilterCascade:
    """Exact membership in `listed` for every key of `universe`; both have one column, `key`."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        checkpoint_dir(listed.sparkSession)
        inside = listed.where("key is not null").distinct().checkpoint()
        others = universe.agg(F.approx_count_distinct("key")).first()[0]
        n_inside, outside, self.levels = inside.count(), universe, []
        while n_inside:
            # Few enough false positives that the next level is smaller than this one.
            rate = min(0.5, n_inside / (sqrt(2) * max(1, others)))
            level = BloomFilter(inside, n_inside, rate, len(self.levels))
            self.levels.append(level)
            # `outside` is the whole universe at first, and the keys of the level before it later on.
            passed = outside.where(level.may_hold(F.col("key"))).distinct().subtract(inside).checkpoint()
            inside, outside, others, n_inside = passed, inside, n_inside, passed.count()

    def holds(self, key: Column) -> Column:
        """Whether the key, one of the universe, is listed."""
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.may_hold(key) & ~answer
        return answer


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """`pages` with host (A-Z lower-cased) and path of `url`; both empty if it is null or has no `://`."""
    part = lambda i: F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("host", F.translate(part(1), upper, upper.lower())).withColumn("path", part(2))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """`page_id`, host, path, rule and verdict of each row of `pages`.

    `rules` holds host, path and verdict (allow or block). The longest rule that
    fits decides; one listed both ways blocks. A url that no listed key fits has
    a null rule and is allowed. Columns of `pages` other than page_id and url are not read.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = sorted(n for n, in listed.where("key is not null").select("n").distinct().collect())
    urls = with_host_and_path(pages.select("page_id", "url"))
    labels = F.split("host", r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)).cast("array<string>"),
                     lambda p: p.isNotNull())
    keyed = urls.withColumn("keys", F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))
    known = FilterCascade(listed.select("key"), keyed.select(F.explode("keys").alias("key")))
    blocked = FilterCascade(listed.where("verdict = 'block'").select("key"), listed.select("key"))
    fits = F.transform(F.filter("keys", known.holds), lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))
    return (keyed.withColumn("rule", F.array_max(fits)["key"])
            .select("page_id", "host", "path", "rule",
                    F.when(F.col("rule").isNotNull() & blocked.holds(F.col("rule")), "block").otherwise("allow").alias("verdict")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used by their urls, under the library's rules."""
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)))
                                                     for rule in RULES))))
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
