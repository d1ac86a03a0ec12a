"""A dataset manifest: one digest for all rows, and for each row a short proof that it belongs to it.

Rows are the leaves of a Merkle tree for each group of rows, such as a source,
and the roots of these trees are the leaves of one more. Of the levels between
only every few are stored. A proof needs the siblings on every level: they are
made again for one small subtree at a time, from its stored lowest nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

# Consecutive nodes with one parent.
ARITY = 3
# Levels from one stored level to the next.
KEPT_EVERY = 6
SPAN = ARITY ** KEPT_EVERY

NODE = "tree string, place long, size long, node string"
PATH = "before array<string>, after array<string>, subroot string, root string"


def row_digest(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that follows from a leaf and its siblings, level by level."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks at once, so that a large tree takes many. A
    row's place follows from its place in its task and the counts of the tasks before.
    """
    ranked = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id()), "manifest")
    ranked = ranked.withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    tasks = (ranked.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("row").alias("first"))
             .select("tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")))
    return ranked.join(tasks, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """Nodes of one subtree from its lowest level up; ``size`` is how many the whole tree has on that level."""
    found = [nodes]
    while size > 1 and len(found) <= KEPT_EVERY:
        found.append([sha256("".join(found[-1][k:k + ARITY]).encode()).hexdigest() for k in range(0, len(found[-1]), ARITY)])
        size = -(-size // ARITY)
    return found


def parents(group: pa.Table) -> pa.Table:
    """The top of one subtree, as a node of the next stored level."""
    group = group.sort_by("place")
    size, place = group["size"][0].as_py(), group["place"][0].as_py()
    top = levels(group["node"].to_pylist(), size)[-1][0]
    return pa.table({"tree": group["tree"][:1], "place": [place // SPAN], "size": [-(-size // SPAN)], "node": [top]})


def siblings(group: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of one subtree with their siblings up to the root, those ``above`` the subtree included."""
    group = group.sort_by("place")
    known = {c: above[c][0].as_py() for c in ("before", "after", "subroot", "root")}
    found = levels(group["node"].to_pylist(), group["size"][0].as_py())[:-1]
    before, after = [], []
    for k in range(len(group)):
        left, right = [], []
        for nodes in found:
            start = k - k % ARITY
            left.append("".join(nodes[start:k]))
            right.append("".join(nodes[k + 1:start + ARITY]))
            k //= ARITY
        before.append(left + known["before"])
        after.append(right + known["after"])
    text = pa.list_(pa.string())
    columns = {"before": pa.array(before, text), "after": pa.array(after, text), **{c: pa.array([known[c]] * len(group), pa.string()) for c in ("subroot", "root")}}
    for name, column in columns.items():
        group = group.append_column(name, column)
    return group.drop_columns(["size", "subtree"])


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every few levels above them; the last has one node for each tree."""
    found = [leaves]
    while len(found) == 1 or not found[-1].where("size > 1").isEmpty():
        nodes = found[-1].select("tree", "place", "size", "node", F.floor(F.col("place") / SPAN).alias("subtree"))
        found.append(stored(nodes.groupBy("tree", "subtree").applyInArrow(parents, NODE), "manifest"))
    return found


def proofs(found: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their siblings on all levels, from the top down. ``above`` has those of each tree's root."""
    for nodes in reversed(found[:-1]):
        kept = [f for f in nodes.schema if f.name != "size"]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + f", {PATH}"
        down = nodes.withColumn("subtree", F.floor(F.col("place") / SPAN)).groupBy("tree", "subtree")
        above = down.cogroup(above.select("tree", F.col("place").alias("subtree"), "before", "after", "subroot", "root").groupBy("tree", "subtree")).applyInArrow(siblings, schema)
    return above


def verify(docs: DataFrame, received: dict[str, str] | None = None, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
           id_column: str = "doc_id", tree_column: str = "source") -> DataFrame:
    """Build the manifest of ``docs`` and check every row as it was received against it.

    ``received`` names, for columns that may have changed on their way, the
    column that has the received value. Returns per row: the id, its ``leaf``,
    the ``subroot`` of its tree, the ``root``, ``proof_sha256`` (digest of all
    siblings in order), ``folded_root``, which follows from the received row
    and the siblings, and ``verified``, whether that is the root. Leaves are in
    ascending order of their ids, nulls first; equal ids are ordered by digest.
    Rows with a null in ``tree_column`` have a tree of their own. An empty table gives no rows.
    """
    arrived = [F.col((received or {}).get(c, c)) for c in columns]
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    rows = stored(docs.select(tree.alias("tree"), F.col(id_column).alias("id"), row_digest([F.col(c) for c in columns]).alias("node"), row_digest(arrived).alias("received")), "manifest")
    trees = stored_levels(placed(rows, ["id", "node"]))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node")
    top = stored_levels(placed(tops, ["id"]))
    none = F.array().cast("array<string>")
    root = top[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    over = proofs(top, root)
    proven = proofs(trees, over.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("node").alias("subroot"), "root"))
    both = F.zip_with("before", "after", lambda a, b: F.concat(a, b))
    return (proven.select(F.col("id").alias(id_column), F.col("node").alias("leaf"), "subroot", "root", F.sha2(F.array_join(both, ""), 256).alias("proof_sha256"),
                          fold(F.col("received"), F.col("before"), F.col("after")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
