"""A Merkle manifest of a dataset: one hash that fixes every row, and a proof for each.

Rows are leaves of a hash tree for each group, and the groups' roots are leaves of
a last tree. A row's proof holds the hashes beside its way up. Whoever has the row,
its proof and the root can tell that the row belongs to the dataset unchanged,
without reading the rest.

Leaves are cut into aligned blocks, whose trees are computed apart. Blocks then
learn what lies above them by a butterfly exchange: in each round, aligned sets
of blocks swap the roots of the ever larger subtrees that they stand for, and
every block hashes the common ancestor itself. After the last round each block holds its whole
way to the root, so no pass leads back down.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oodscope.functions.prefix import running_sums

# Nodes that hash to one parent.
FANOUT = 2
# Leaves whose tree one task computes at a time, as a power of the fanout.
BLOCK_LEVELS = 14
_PROOF = "array<struct<before: string, after: string>>"


def leaf(*fields: Column) -> Column:
    """The SHA-256 of a row's fields, in hexadecimal digits: each with its length in bytes before it, or - if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all hashes in a proof, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _beside(nodes: list[str], fanout: int) -> tuple[list[str], list[str], list[str]]:
    """What stands before and after each node among those with its parent, and the parents."""
    sets = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
    return (["".join(s[:k]) for s in sets for k in range(len(s))], ["".join(s[k + 1:]) for s in sets for k in range(len(s))],
            [sha256("".join(s).encode()).hexdigest() for s in sets])


def _levels(nodes: list[str], fanout: int, height: int | None) -> tuple[list[tuple[list[str], list[str]]], str]:
    """The neighbours of all nodes on each level of a tree, and its top: `height` levels up, or where one node is left."""
    found = []
    while len(nodes) > 1 if height is None else len(found) < height:
        before, after, nodes = _beside(nodes, fanout)
        found.append((before, after))
    return found, nodes[0]


def _exchange(parts: DataFrame, most: int, fanout: int) -> DataFrame:
    """The butterfly exchange: `parts` (g, at, parts, node) with the top of their group as `node`, and `proof`.

    at counts a group's parts, from 0 to parts - 1; no group has more than `most`.
    Places up to the next power of the fanout take part without a node, so that every
    part meets all others. A part is in one set of `fanout` parts each round.
    """
    steps = [1]
    while steps[-1] < most:
        steps.append(steps[-1] * fanout)
    places = F.element_at(F.filter(F.array(*map(F.lit, steps)), lambda step: step >= F.col("parts")), 1)
    vacant = (parts.where("at = 0").withColumn("places", places).where("places > parts")
              .select("g", F.explode(F.expr("sequence(parts, places - 1L)")).alias("at"), "parts",
                      F.lit(None).cast("string").alias("node")))
    met = parts.select("g", "at", "parts", "node").union(vacant).withColumn("proof", F.array().cast(_PROOF))
    for step in steps[:-1]:
        peers = (Window.partitionBy("g", F.floor(F.col("at") / (step * fanout)), F.col("at") % step).orderBy("at")
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        own = (F.floor(F.col("at") / step) % fanout).cast("int")
        met = met.withColumn("nodes", F.collect_list("node").over(peers))  # of places without one, nothing is collected
        level = F.struct(F.array_join(F.slice("nodes", F.lit(1), own), "").alias("before"),
                         F.array_join(F.slice("nodes", own + 2, F.lit(fanout)), "").alias("after"))
        climbs = F.col("parts") > step
        met = met.select("g", "at", "parts",
                         F.when(~climbs, F.col("node")).when(F.size("nodes") > 0, F.sha2(F.array_join("nodes", ""), 256)).alias("node"),
                         F.when(climbs, F.array_append("proof", level)).otherwise(F.col("proof")).alias("proof"))
    return met.where(F.col("at") < F.col("parts"))


def with_proofs(leaves: DataFrame, group: str, order: str, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """`leaves` with subroot, root and proof, from their column `leaf`.

    Within each value of `group`, leaves stand in ascending `order`, nulls first; rows that
    tie stand in order of their leaf. Every `fanout` neighbours hash to their parent, the last ones also if they are
    fewer, until one node is left, the subroot. The subroots, in order of the group, lead to the
    root likewise. A group may be null, and may hold most rows. `leaves` must not have columns of the names
    added, nor any that starts with an underscore. An empty table gives an empty result.
    """
    names, size = leaves.columns, fanout ** block_levels
    # Sorts as the groups do, without nulls.
    keyed = leaves.withColumn("_g", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))).withColumn("_one", F.lit(1))
    ranked = running_sums(keyed, ["_g"], [F.col(order), F.col("leaf")], ["_one"], ["_nth"], with_totals=True)
    ranked = ranked.select(*names, "_g", F.col("_nth").alias("_nth"), F.floor((F.col("_nth") - 1) / size).alias("_at"),
                           F.ceil(F.col("_nth_total") / size).alias("_parts")).checkpoint()

    def tree(block: pa.Table):
        block = block.sort_by("_nth")
        return block, *_levels(block["leaf"].to_pylist(), fanout, block_levels if block["_parts"][0].as_py() > 1 else None)

    def top(block: pa.Table) -> pa.Table:
        block, _, node = tree(block)
        return block.slice(0, 1).select(["_g", "_at", "_parts"]).rename_columns(["g", "at", "parts"]).append_column("node", pa.array([node]))

    tops = (ranked.select("_g", "_at", "_parts", "_nth", "leaf").groupBy("_g", "_at")
            .applyInArrow(top, "g string, at long, parts long, node string").checkpoint())
    most, groups = tops.agg(F.coalesce(F.max("parts"), F.lit(1)), F.count_if(F.col("at") == 0)).first()
    blocks = _exchange(tops, most, fanout).checkpoint()
    # One row for each group.
    roots = blocks.where("at = 0").select(F.lit("").alias("g"), (F.row_number().over(Window.orderBy("g")) - 1).cast("long").alias("at"),
                                          F.lit(groups).cast("long").alias("parts"), "node", F.col("g").alias("of"))
    above = _exchange(roots, groups, fanout).join(roots.select("at", "of", F.col("node").alias("subroot")), "at")
    ways = blocks.select("g", "at", "proof").join(above.select(F.col("of").alias("g"), "subroot", F.col("node").alias("root"),
                                                               F.col("proof").alias("upper")), "g") \
                 .select("g", "at", "subroot", "root", F.concat("proof", "upper").alias("proof"))

    def prove(block: pa.Table, way: pa.Table) -> pa.Table:
        block, levels, _ = tree(block)
        way, n = way.to_pylist()[0], block.num_rows
        before = [[b[i // fanout ** k] for i in range(n)] for k, (b, _) in enumerate(levels)] + [[p["before"]] * n for p in way["proof"]]
        after = [[a[i // fanout ** k] for i in range(n)] for k, (_, a) in enumerate(levels)] + [[p["after"]] * n for p in way["proof"]]
        flat = [pa.array([x for row in zip(*side) for x in row], pa.string()) for side in (before, after)]
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(before), pa.int32()),
                                          pa.StructArray.from_arrays(flat, ["before", "after"]))
        return (block.select(names).append_column("subroot", pa.array([way["subroot"]] * n))
                .append_column("root", pa.array([way["root"]] * n)).append_column("proof", proofs))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return (ranked.groupBy("_g", "_at").cogroup(ways.groupBy("g", "at"))
            .applyInArrow(prove, f"{schema}, subroot string, root string, proof {_PROOF}"))


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def audit(docs: DataFrame) -> DataFrame:
    """Check documents as they were received against the manifest of the originals.

    `docs` holds the original fields doc_id, source, lang, n_chars and text, and `received`,
    a struct of the same fields. Returns doc_id, leaf, subroot, root, the digest of its proof,
    the root that the received fields lead to, and whether that is the manifest's.
    Any field may be null; repeated rows are leaves of their own.
    """
    leaves = docs.select("doc_id", "lang", leaf(*map(F.col, FIELDS)).alias("leaf"),
                         leaf(*(F.col(f"received.{name}") for name in FIELDS)).alias("received"))
    proven = with_proofs(leaves, "lang", "doc_id")
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         fold(F.col("received"), F.col("proof")).alias("folded_root")) \
                 .withColumn("verified", F.col("folded_root") == F.col("root"))
