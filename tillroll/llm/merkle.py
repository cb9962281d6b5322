"""Merkle manifest of a dataset: a digest per row, tree roots, and a proof for every row.

Rows are leaves of one tree per key, and the roots of these trees are the leaves
of a last tree, whose root stands for the whole dataset.  ``fanout`` neighbouring
nodes make one parent: the SHA-256 of their hex digests, joined.

Leaves are cut into aligned partitions of ``fanout ** depth`` rows.  Each hashes
its own subtree.  Then partitions swap subtree roots as in a butterfly network:
in every round, groups of ``fanout ** SWAP_LEVELS`` partitions, one of each
neighbouring subtree, exchange their nodes, and every member hashes the common
ancestors for itself.  Afterwards each partition knows its siblings on every
level up to the root, so nothing has to be sent back down the tree.

A proof has one string per level: the siblings' digests in order, with ``*`` in
the place of the node itself.

Null values count as ``-``, so they differ from empty ones.  Null keys form a tree
of their own, before all others.  Rows with equal or null order values are ordered
by their digests, nulls first.  An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.operators.ranking import ordinal_rank

FANOUT = 2
DEPTH = 10  # levels inside a partition
SWAP_LEVELS = 4  # levels that a round of swaps adds
NODE = "*"

_PATHS = pa.list_(pa.list_(pa.string()))


def leaf(*values: Column | str) -> Column:
    """Digest of a row: every value as byte count, colon and text, ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(nodes: list[str], levels: int, fanout: int) -> tuple[list[str], list[list[str]]]:
    """The ancestors of ``nodes`` after some levels, and every node's proof up to there."""
    paths: list[list[str]] = [[] for _ in nodes]
    width = 1  # given nodes under a node of the level
    for _ in range(levels):
        parents = []
        for first in range(0, len(nodes), fanout):
            run = nodes[first : first + fanout]
            parents.append(sha256("".join(run).encode()).hexdigest())
            for i in range(len(run)):
                level = "".join(run[:i]) + NODE + "".join(run[i + 1 :])
                for path in paths[(first + i) * width : (first + i + 1) * width]:
                    path.append(level)
        nodes, width = parents, width * fanout
    return nodes, paths


def fold(node: str, path: list[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for level in path:
        node = sha256(level.replace(NODE, node).encode()).hexdigest()
    return node


def folded_root(leaf_digest: Column | str, path: Column | str) -> Column:
    """``fold`` as a column."""

    @F.arrow_udf("string")
    def folded(nodes: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([fold(n, p) for n, p in zip(nodes.to_pylist(), paths.to_pylist())], pa.string())

    return folded(leaf_digest, path)


def proof_digest(path: Column | str) -> Column:
    """Digest of all siblings' digests, level by level."""
    return F.sha2(F.translate(F.array_join(path, ""), NODE, ""), 256)


def _subtree_root(fanout: int):
    @F.arrow_udf("string")
    def root(nodes: pa.Array, levels: pa.Array) -> pa.Array:
        return pa.array([climb(n, k, fanout)[0][0] for n, k in zip(nodes.to_pylist(), levels.to_pylist())], pa.string())

    return root


def _paths(fanout: int):
    @F.arrow_udf("array<array<string>>")
    def paths(nodes: pa.Array, levels: pa.Array) -> pa.Array:
        return pa.array([climb(n, k, fanout)[1] for n, k in zip(nodes.to_pylist(), levels.to_pylist())], _PATHS)

    return paths


def _levels(leaves: Column, fanout: int) -> Column:
    """Levels above so many leaves: the least n with fanout ** n >= leaves."""
    powers = F.array(*[F.lit(fanout**n) for n in range(64) if fanout**n < 2**63])
    return F.size(F.filter(powers, lambda p: p < leaves))


def _swap_roots(partitions: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Swap nodes until every partition (tree, part, parts, levels, node) has its ``path`` and the tree's root as ``node``."""
    group = fanout**SWAP_LEVELS
    most = partitions.agg(F.max("parts")).first()[0] or 0
    state = partitions.withColumn("path", F.array().cast("array<string>"))
    stride, done = 1, depth  # partitions and levels below a node
    while stride < most:
        # The last subtree of a tree can lack partitions; those it has stand in for the missing ones, so that groups are whole.
        place = F.col("part") % stride
        present = F.least(F.lit(stride), F.col("parts") - F.col("part") + place)
        sent = state.select(
            "tree", "parts", "levels", F.floor(F.col("part") / (stride * group)).alias("group"), F.explode(F.sequence(place, F.lit(stride - 1), present)).alias("place"),
            F.struct("part", "node", "path").alias("member"),
        )
        groups = sent.groupBy("tree", "parts", "levels", "group", "place").agg(F.array_sort(F.collect_list("member")).alias("members"))
        nodes, more = F.col("members.node"), F.greatest(F.lit(0), F.least(F.lit(SWAP_LEVELS), F.col("levels") - done))
        known = groups.select(
            "tree", "parts", "levels", "place", _subtree_root(fanout)(nodes, more).alias("node"),
            F.explode(F.arrays_zip("members", _paths(fanout)(nodes, more).alias("more"))).alias("m"),
        ).filter(F.col("m.members.part") % stride == F.col("place"))
        state = stored(known.select("tree", F.col("m.members.part").alias("part"), "parts", "levels", "node", F.concat("m.members.path", "m.more").alias("path")))
        stride, done = stride * group, done + SWAP_LEVELS
    return state


def _prove(leaves: DataFrame, fanout: int, depth: int) -> tuple[DataFrame, DataFrame]:
    """Proofs of leaves (tree, key, node, row) as (tree, row, path), and the roots (tree, node)."""
    ranked = ordinal_rank(leaves, ["tree", "key", "node"], "place")
    # One row per tree, so small as a rule; Spark decides by its size how to join it.
    trees = stored(ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves")))
    per_part = fanout**depth
    placed = ranked.join(trees, "tree").select(
        "tree", F.floor((F.col("place") - F.col("first")) / per_part).alias("part"), F.ceil(F.col("leaves") / per_part).alias("parts"),
        _levels(F.col("leaves"), fanout).alias("levels"), F.struct("place", "node", "row").alias("leaf"),
    )
    parts = stored(placed.groupBy("tree", "part", "parts", "levels").agg(F.array_sort(F.collect_list("leaf"), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("leaves")))
    nodes, inner = F.col("leaves.node"), F.least("levels", F.lit(depth))
    upper = _swap_roots(parts.select("tree", "part", "parts", "levels", _subtree_root(fanout)(nodes, inner).alias("node")), fanout, depth)
    lower = parts.select("tree", "part", F.col("leaves.row").alias("row"), _paths(fanout)(nodes, inner).alias("lower"))
    each = lower.join(upper, ["tree", "part"]).select("tree", "path", F.explode(F.arrays_zip("row", "lower")).alias("leaf"))
    return each.select("tree", "leaf.row", F.concat("leaf.lower", "path").alias("path")), upper.filter("part = 0").select("tree", "node")


def add_proofs(rows: DataFrame, key: str, order: str, leaf_col: str = "leaf", fanout: int = FANOUT, depth: int = DEPTH) -> DataFrame:
    """Add ``subroot`` (root of the key's tree), ``root`` and ``path`` (the row's proof up to ``root``).

    Columns of these names are replaced.  All columns travel with the leaves, so leave out long texts.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "path")])
    tree = F.coalesce(F.concat(F.lit("+"), F.col(key).cast("string")), F.lit(""))
    proofs, subroots = _prove(rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf_col).alias("node"), kept.alias("row")), fanout, depth)
    tops, roots = _prove(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", "node").alias("row")), fanout, depth)
    tops = tops.join(roots, "tree").select("row.tree", F.col("row.node").alias("subroot"), F.col("node").alias("root"), F.col("path").alias("top"))
    return proofs.join(stored(tops), "tree").select("row.*", "subroot", "root", F.concat("path", "top").alias("path"))


def audit(rows: DataFrame, key: str, order: str, listed: Sequence[str], found: Sequence[str]) -> DataFrame:
    """Hold the values ``found`` in each row now against a manifest of its ``listed`` values.

    Returns key and order columns with leaf, subroot, root, path, folded_root (from
    the found values and the proof) and verified (whether that is the root).
    """
    digests = rows.select(*dict.fromkeys([order, key]), leaf(*listed).alias("leaf"), leaf(*found).alias("found"))
    proved = add_proofs(digests, key, order).withColumn("folded_root", folded_root("found", "path"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).drop("found")
