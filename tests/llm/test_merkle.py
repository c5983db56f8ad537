"""Merkle proofs against a tree built in one place, on small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from oodscope.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def slow_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    beside, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = nodes[at // fanout * fanout:at // fanout * fanout + fanout]
            beside[i] += run[:at % fanout] + run[at % fanout + 1:]
        above = [at // fanout for at in above]
        nodes = [h(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], beside


ROWS = "doc_id long, source string, lang string, n_chars long, text string"


def make_rows(n: int):
    rng = random.Random(n)
    rows = [(i * 3, rng.choice(["a", None, ""]), rng.choice(["en"] * 6 + ["de", "é", None, ""]), rng.choice([5, None, -1]),
             rng.choice(["x:y", "É\n", "", None])) for i in range(n)]
    return rows + [rows[0], rows[0], (None, "s", "en", 1, "t"), (7, None, "solo", None, None)]


@pytest.mark.parametrize(("n", "fanout", "levels"), [(70, 2, 2), (70, 3, 1), (33, 2, 14), (64, 4, 1), (0, 2, 1)])
def test_proofs_match_one_tree(spark, n, fanout, levels):
    rows = make_rows(n) if n else [(1, None, None, None, None)]
    docs = spark.createDataFrame(rows, ROWS).repartition(3)
    leaves = docs.select("doc_id", "lang", merkle.leaf(*map(F.col, merkle.FIELDS)).alias("leaf"))
    got = merkle.with_proofs(leaves, "lang", "doc_id", fanout, levels)
    got = got.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof"),
                     merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()

    trees = {}
    for row in rows:
        digest = h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, digest, row[0]))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [slow_tree([digest for *_, digest, _ in sorted(trees[lang])], fanout) for lang in langs]
    root, upper = slow_tree([top for top, _ in subtrees], fanout)
    expected = [(doc_id, digest, top, root, h(*own, *up), root) for lang, (top, beside), up in zip(langs, subtrees, upper)
                for (*_, digest, doc_id), own in zip(sorted(trees[lang]), beside)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_audit_finds_what_was_changed(spark):
    docs = spark.createDataFrame(make_rows(40), ROWS)
    changed = F.col("doc_id") == 9
    received = F.struct(*(F.when(changed, F.lit("forged")).otherwise(F.col(c)).alias(c) if c == "text" else F.col(c) for c in merkle.FIELDS))
    found = merkle.audit(docs.withColumn("received", received)).collect()
    assert len(found) == 44 and [r.doc_id for r in found if not r.verified] == [9]


def test_no_rows(spark):
    docs = spark.createDataFrame([], ROWS)
    assert merkle.audit(docs.withColumn("received", F.struct(*merkle.FIELDS))).count() == 0
