"""A Merkle manifest of a dataset: one root hash, and for each row the proof that it belongs to it.

Every row is a leaf.  The leaves of a group (say, a source) stand in the order of their ids.  While more than
one node remains, every `FANOUT` consecutive ones become their common hash; what remains is the group's root.
The groups' roots, in the order of their names, are joined likewise to the root of the dataset.

Each level is one aggregation.  Conditional aggregates spread a parent's children into slots, one column each.
All slot columns together give the parent's hash; all but a child's own give its siblings.  A group may hold most
of the rows: ids are put in order by a distributed sort, and no task ever holds a whole group.

A null value is a leaf's `-`, so a null text differs from an empty one.  Rows without a group come first, as do
rows without an id within their group.  Rows that repeat an id are ordered by their leaves, and equal rows have
equal leaves.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

FANOUT = 16


def leaf_hash(*values: Column) -> Column:
    """The SHA-256 of all values, each with its length in bytes, so that no two rows read alike."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(v) for v in values]).cast("binary"), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings, from the lowest level up."""
    return F.aggregate(siblings, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def joined(siblings: Column) -> Column:
    """All siblings of all levels as one string, from the lowest level up."""
    return F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), "")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's `position` in its `tree`, from 0, and the tree's `total`.

    The sort deals large trees over many partitions.  Only the number of nodes that a tree has in each
    partition is summed up in turn.
    """
    nodes = materialize(nodes.orderBy("tree", *[F.asc_nulls_first(c) for c in order])
                        .withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    # The upper bits of `place` number the partition, the lower ones the rows in it.
    nodes = nodes.withColumn("part", F.shiftright("place", 33))
    parts = nodes.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("total"))
    return nodes.join(parts, ["tree", "part"]).select("tree", (F.col("place") + F.col("shift")).alias("position"), "total", "node")


def _parents(nodes: DataFrame) -> DataFrame:
    """One row for each parent, with its children in slot columns.  The node of a finished tree is its own parent."""
    slots = [F.max(F.when(F.col("position") % FANOUT == s, F.col("node"))).alias(f"slot{s}") for s in range(FANOUT)]
    spread = nodes.groupBy("tree", F.expr(f"position div {FANOUT}").alias("position"), "total").agg(*slots)
    together = F.sha2(F.concat_ws("", *[f"slot{s}.hash" for s in range(FANOUT)]).cast("binary"), 256)
    return spread.withColumn("hash", F.when(F.col("total") > 1, together).otherwise(F.col("slot0.hash")))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The parents of each level, up to the one that has one node for each tree."""
    levels = []
    while True:
        levels.append(materialize(_parents(nodes), "manifest-level"))
        if levels[-1].where(f"total > {FANOUT}").isEmpty():
            return levels
        nodes = levels[-1].select("tree", "position", F.ceil(F.col("total") / FANOUT).alias("total"), F.struct("hash").alias("node"))


def _children(parents: DataFrame, known: DataFrame) -> DataFrame:
    """Each child with what is `known` of its parent (`tree`, `position`, `above`), and its own siblings in front."""
    def child(s: int) -> Column:
        others = lambda slots: F.concat_ws("", *[f"slot{i}.hash" for i in slots]) if slots else F.lit("")
        return F.struct((F.col("position") * FANOUT + s).alias("position"), F.col(f"slot{s}").alias("node"),
                        others(range(s)).alias("before"), others(range(s + 1, FANOUT)).alias("after"))

    each = (parents.join(known, ["tree", "position"])
            .select("tree", "total", "above", F.explode(F.array(*[child(s) for s in range(FANOUT)])).alias("c")).where("c.node is not null"))
    longer = F.concat(F.array(F.struct("c.before", "c.after")), F.col("above.siblings"))
    siblings = F.when(F.col("total") > 1, longer).otherwise(F.col("above.siblings"))
    return each.select("tree", "c.position", "c.node", F.col("above").withField("siblings", siblings).alias("above"))


def _descend(levels: list[DataFrame], known: DataFrame) -> DataFrame:
    """From the roots of all trees down to their leaves."""
    for parents in reversed(levels):
        known = _children(parents, known.select("tree", "position", "above"))
    return known


def merkle_manifest(rows: DataFrame, leaf: Column, group_column: str = "source", id_column: str = "doc_id",
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """Hash all rows into one tree; for each row, its id, `leaf`, `subroot`, `root`, `siblings` and what to `keep`.

    `leaf` is the hash of a row, as `leaf_hash` gives it.  `siblings` lists, for each level from the lowest
    up, the hashes `before` and `after` the row's own node; `fold` recomputes the root from them.
    """
    kept = F.struct(*[value.alias(name) for name, value in (keep or {"none": F.lit(None).cast("string")}).items()])
    # A name that no group lacks, and which puts rows without a group first.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group_column).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf.alias("hash"), kept.alias("kept"))
    leaves = materialize(leaves.select("tree", "id", "hash", F.struct("hash", "id", "kept").alias("node")), "manifest-leaves")
    groups = _levels(_placed(leaves, "id", "hash"))

    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.struct("hash", F.col("tree").alias("name")).alias("node"))
    top = _levels(_placed(subroots, "name"))
    root = top[-1].select("tree", "position", F.struct(F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("siblings")).alias("above"))
    known = _descend(top, root).select(
        F.col("node.name").alias("tree"), F.lit(0).cast("long").alias("position"),
        F.struct(F.col("node.hash").alias("subroot"), "above.root", "above.siblings").alias("above"))
    found = _descend(groups, known)
    return found.select(F.col("node.id").alias(id_column), F.col("node.hash").alias("leaf"), "above.subroot", "above.root", "above.siblings",
                        *[F.col(f"node.kept.{name}").alias(name) for name in keep or {}])
