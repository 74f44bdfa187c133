"""Merkle manifest of a table: one root hash, and for every row a proof that it is part of it.

Rows are leaves of a tree per value of one column, in key order; every eight neighbours become one node
until one is left, and the trees' tops form the tree above. Consecutive leaves form partitions of whole
subtrees. For its proofs a partition needs the nodes of its own subtree, which it derives from its leaves,
and a few nodes outside it. These are the same for all its leaves, so each partition fetches the union
of missing nodes once and expands the proofs of its leaves from it.

Only keys and hashes are shuffled, never the rows' texts. A partition has a fixed number of leaves at
every size of table, and the tops of all partitions are the leaves of the next level of partitions.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shared import stored

#: Neighbouring nodes that become one.
ARITY = 8
#: Levels of the tree inside a partition of leaves, which so has ARITY ** INNER_LEVELS of them.
INNER_LEVELS = 3
PROOF = "array<struct<left: string, right: string>>"


def record_hash(*values: Column) -> Column:
    """SHA-256 of a record: each value as its UTF-8 length, a colon and the value, or - for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: equal to the manifest's root if both are genuine."""
    return F.aggregate(proof, node, lambda n, step: F.sha2(F.concat(step["left"], n, step["right"]), 256))


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(leaves: list[str], size: int) -> list[list[str]]:
    """The levels of nodes over a partition's leaves, in a tree with ``size`` leaves."""
    levels = [leaves]
    while size > 1 and len(levels) <= INNER_LEVELS:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
        size = -(-size // ARITY)
    return levels


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows``, stored, with ``at`` (their place in their tree, from 0) and ``size`` (the tree's rows).

    Rows are sorted over the whole cluster, so a tree of any size is spread over many tasks.
    """
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    sorted_rows = stored(sorted_rows.withColumn("id", F.monotonically_increasing_id()), "manifest_leaves")
    part = F.shiftright("id", 33)  # the task that wrote the row; the other bits count its rows
    parts = sorted_rows.groupBy(F.col(tree).alias("part_of"), part.alias("part")).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("part_of")
    parts = parts.select("part_of", "part", F.sum("n").over(whole).alias("size"), (
        F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (sorted_rows.join(parts, (F.col(tree) == F.col("part_of")) & (part == F.col("part")))
            .withColumn("at", F.col("id") + F.col("shift")).drop("part_of", "part", "shift", "id"))


def _partition_of(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / ARITY ** INNER_LEVELS))


def tops(nodes: DataFrame) -> DataFrame:
    """The top node of each partition of leaves: the leaves of the next level of partitions."""
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        size = block["size"][0].as_py()
        levels = subtree(block["node"].to_pylist(), size)
        return pa.table({"tree": block["tree"][:1], "at": block["block"][:1], "node": levels[-1],
                         "size": pa.array([-(-size // ARITY ** INNER_LEVELS)], pa.int64())})

    return (_partition_of(nodes.select("tree", "at", "node", "size")).groupBy("tree", "block")
            .applyInArrow(top, "tree string, at long, node string, size long"))


def expanded(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with the ``proof`` of each; ``above`` has that of each partition's top node.

    Other columns of ``above``, such as the root, are handed down to all leaves of the partition.
    """
    handed = [c for c in above.columns if c not in ("tree", "at", "proof")]

    def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels = subtree(block["node"].to_pylist(), block["size"][0].as_py())[:-1]
        outer = fetched["proof"][0].as_py()
        left, right, ends = [], [], [0]
        for i in range(len(block)):
            for level in levels:
                first = i - i % ARITY
                left.append("".join(level[first:i]))
                right.append("".join(level[i + 1:first + ARITY]))
                i //= ARITY
            left += [step["left"] for step in outer]
            right += [step["right"] for step in outer]
            ends.append(len(left))
        steps = pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in (left, right)], ["left", "right"])
        proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
        block = block.drop_columns("block").append_column("proof", proofs)
        for c in handed:
            block = block.append_column(c, pa.array(fetched[c].to_pylist() * len(block), pa.string()))
        return block

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), f"proof {PROOF}",
                        *(f"{c} string" for c in handed)])
    # Named anew, because both sides may come from one table.
    fetched = above.select(*(F.col(c).alias("block" if c == "at" else c) for c in above.columns))
    return (_partition_of(nodes).groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
            .applyInArrow(expand, schema))


def levels_above(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their partitions, the tops of those and so on, to one node a tree."""
    levels = [leaves]
    while levels[-1].filter("size > 1").limit(1).count():
        levels.append(stored(tops(levels[-1]), "manifest_nodes"))
    return levels


def handed_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proofs, from what is known ``above`` the top node of each tree."""
    for nodes in reversed(levels):
        above = expanded(nodes, above.drop("node", "size"))
    return above


def manifest(docs: DataFrame, columns: list[str], by: str = "lang", key: str = "doc_id",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns to ``carry``, and leaf, subroot, root and proof of every row.

    A leaf is the hash of the row's ``columns`` in this order. The trees of the values of ``by`` are
    joined in bytewise order, NULL first. A proof has one step a level, from the leaf up: the hashes left
    and right of the node in its run, joined (see ``folded``). Rows that repeat a key stand in the order
    of their hashes, a NULL key comes first, and equal rows are leaves of their own.
    """
    names = list(dict.fromkeys([key, *carry]))
    value = F.col(by).cast("string")
    leaves = docs.select(
        F.when(value.isNull(), "").otherwise(F.concat(F.lit("="), value)).alias("tree"),
        record_hash(*map(F.col, columns)).alias("node"), *(F.col(c).alias(f"own {c}") for c in names))
    levels = levels_above(numbered(leaves, "tree", [f"own {key}", "node"]))

    trees = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    upper = levels_above(numbered(trees, "tree", ["of"]))
    root = upper[-1].select("tree", "at", F.array().cast(PROOF).alias("proof"), F.col("node").alias("root"))
    trees = handed_down(upper, root).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("node").alias("subroot"), "root")
    return handed_down(levels, trees).select(
        *(F.col(f"own {c}").alias(c) for c in names), F.col("node").alias("leaf"), "subroot", "root", "proof")
