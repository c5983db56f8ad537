"""SimHash groups, vector search, fingerprints and mixing against brute force on small rows."""

from __future__ import annotations

import collections
import functools
import random
import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from oodscope.llm import mixing, order_minhash, simhash, vector_search

DOCS = "doc_id long, text string, lang string, source string, size string"


def random_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("one two three four five six seven eight".split(), k=rng.randint(1, 60))) for _ in range(n)]
    return texts + [t + " end" for t in texts[: n // 3]] + texts[: n // 4]


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [*random_texts(120), None, "", " \n", "A B", "a b"]
    rows = [(i, t, None, None, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    bits = [slow_fingerprint(t) for t in texts]
    assert [got[i].bits % (1 << 64) for i in range(len(texts))] == bits
    first = list(range(len(texts)))
    for _ in texts:  # as many rounds as the longest chain could need
        first = [min(first[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == first


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "x y z w", "en", "s", "c"), (2, "x y z w", "en", "s", "c"), (2, "x y z w", "en", "s", "c"),
            (3, "something else entirely now", None, None, None), (None, "a third text of its own", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows_in_block", [7, 1000])
def test_top_products_match_brute_force_with_ties(spark, rows_in_block):
    rng = np.random.default_rng(0)
    vectors = {i: [float(x) for x in rng.integers(-2, 3, 4) / 4] for i in range(60)}
    odd = [(100, None), (101, [None, 1.0, 1.0, 1.0]), (102, [float("nan"), 1.0, 1.0, 1.0]), (103, [float("inf")] * 4), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = vector_search.top_products(table, table.where("vec_id % 20 = 0"), top=5, shard_rows=rows_in_block, query_rows=rows_in_block)
    scaled = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in (0, 20, 40):
        best = sorted((-int(scaled[q] @ scaled[i]), i) for i in scaled if i != q)[:5]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_scores_beyond_doubles_are_exact_or_the_nearest_long(spark):
    table = spark.createDataFrame([(0, [2.0 ** 25, 1.0]), (1, [2.0 ** 25, 1.0]), (2, [3e38, 0.0])], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id): r.score for r in vector_search.top_products(table, table).collect()}
    assert found[0, 1] == 2 ** 62 + 64 * 64 and found[0, 2] == 2 ** 63 - 1


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"w{i}" for i in range(200)]
    pairs = {"same": words, "edited": words[:190] + ["new"] * 10, "swapped": words[100:] + words[:100], "other": [f"v{i}" for i in range(200)],
             "repeated": words[:5] * 40}
    table = spark.createDataFrame([(k, " ".join(words), " ".join(v)) for k, v in pairs.items()] + [("empty", None, "")], "k string, a string, b string")
    signed = order_minhash.with_fingerprint(order_minhash.with_fingerprint(table, "a", "x"), "b", "y")
    near = {r.k: r.near for r in signed.select("k", order_minhash.likeness("x", "y").alias("near")).collect()}
    assert near["same"] == near["empty"] == 1.0 and near["other"] == 0.0
    assert near["edited"] > 0.7 > near["swapped"] > near["repeated"]


def slow_signature(text: str | None, k: int = 5, size: int = 2, part_bits: int = 6) -> list[int]:
    """Every k-mer numbered by occurrence, the smallest of each part back in text order, hashed as a tuple."""
    signed = lambda x: x - (x >> 63 << 64)
    chain = lambda values: functools.reduce(lambda seed, v: xxhash.xxh64_intdigest(struct.pack("<q", v), seed), values, 42)
    words = [signed(xxhash.xxh64_intdigest(w.encode(), 42)) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    seen, numbered = collections.Counter(), []
    for at in range(max(len(words) - k + 1, min(len(words), 1))):
        kmer = signed(chain(words[at:at + k])) >> 24
        h = signed(xxhash.xxh64_intdigest(struct.pack("<i", seen[kmer] - 1), chain([kmer]))) >> 24 if seen[kmer] else kmer
        seen[kmer] += 1
        numbered.append((h, at))
    parts = collections.defaultdict(list)
    for h, at in sorted(numbered):
        part = (h % (1 << 40)) >> (40 - part_bits)
        if len(parts[part]) < size:
            parts[part].append((at, h))
    return sorted(part << 16 | chain([h for _, h in sorted(chosen)]) & 65535 for part, chosen in parts.items())


def test_fingerprints_match_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a b c", "a " * 50, *(" ".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(60)),
             *(" ".join(f"é{rng.randrange(500)}" for _ in range(400)) for _ in range(20))]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "k int, text string, part string")
    found = {r.k: sorted(r.signature) for r in order_minhash.with_fingerprint(rows).collect()}
    assert found == {i: slow_signature(t) for i, t in enumerate(texts)}
    assert order_minhash.with_fingerprint(rows.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 1000, "c": 30, "d": 700, None: 90}, {"a": 0, "b": 7}, {None: 3}])
def test_targets_match_resharing_the_excess(spark, sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, open_sources = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, {}, set(names)
    while open_sources:
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        over = {s for s in open_sources if shares[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in over} if over else shares
        open_sources = open_sources - over if over else set()
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r.source: (r.source_size, r.target) for r in mixing.source_targets(rows).collect()}
    assert found == {s: (sizes[s], pytest.approx(target[s])) for s in names}


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), None, rng.choice(["a", "a", "b", "c", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs)
    assert {tuple(r) for r in mixed.collect()} == {tuple(r) for r in mixing.mix(docs.repartition(5)).collect()}
    totals = mixed.groupBy("source").agg(F.first("source_size").alias("s"), F.first("target").alias("t"), F.sum(F.expr("copies * size")).alias("taken"),
                                         F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.t) <= 40 and r.most <= 2 and r.t <= 2 * r.s for r in totals)
    assert sum(r.t for r in totals) == pytest.approx(1.5 * sum(r.s for r in totals))
    taken = mixing.take(docs)
    assert taken.columns == docs.columns and taken.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0
