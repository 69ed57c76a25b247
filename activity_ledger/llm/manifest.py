"""A Merkle tree over a table: proof of what a data set held, row by row.

Each row is hashed to a leaf.  Leaves are numbered in order within their
group, and every run of ``fanout`` consecutive nodes has a parent, the hash of
the run, until one node is left: the group's root.  The groups' roots are the
leaves of one more tree, whose root stands for the whole table.

A level is built by shifted self-joins.  A node's slot in its run follows from
its number, and so does the number of the sibling whose part comes next: nodes
in even slots take up the node one to the right, every fourth node then the
one two to the right, and so on.  The node in slot 0 ends up with its whole
run and emits the parent.  All keys are unique, so no task gets more than its
share, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_ledger.llm.tables import keep

FANOUT = 8
HEX = 64  # length of a SHA-256 digest as text
PATH = "array<struct<slot:int,run:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text; NULL is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0 in the given order, and the tree's ``size``.

    Rows are sorted by ranges, so a tree can span many tasks.  A place is the
    row's own in its partition plus the tree's rows in earlier partitions.
    """
    keys = [F.asc_nulls_first(c) for c in ["tree", *order]]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Spark's row id holds the partition's number above its lower 33 bits, which count the rows.
    rows = keep(rows.withColumn("id", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("part", F.shiftright("id", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy("tree")
    earlier = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(of_tree).alias("size")
    )
    placed = rows.join(parts, ["tree", "part"]).withColumn("place", F.col("before") + F.col("id") - F.col("first"))
    return placed.drop("id", "part", "first", "before")


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Join the nodes of each run in its slot 0, which emits the parent: (tree, size, place, run)."""
    runs = nodes.select("tree", "size", "place", F.col("node").alias("run"))
    slot, shift = F.col("place") % fanout, 1
    while shift < fanout:
        siblings = runs.where(slot % (2 * shift) == shift)
        siblings = siblings.select("tree", (F.col("place") - shift).alias("place"), F.col("run").alias("next"))
        runs = runs.where(slot % (2 * shift) == 0).join(siblings, ["tree", "place"], "left")
        runs = runs.select("tree", "size", "place", F.concat("run", F.coalesce("next", F.lit(""))).alias("run"))
        shift *= 2
    return runs.select("tree", F.ceil(F.col("size") / fanout).alias("size"), F.floor(F.col("place") / fanout).alias("place"), "run")


def _add_paths(nodes: DataFrame, above: DataFrame | None, roots: DataFrame | None, fanout: int) -> DataFrame:
    """Add each node's path: its slot and run, then those of its parent, up to the root.

    ``above`` has the runs of this level with their parents' paths.  A root's
    path goes on in the tree above, as ``roots`` tells, or ends.  Nodes also
    get their own tree's root, ``subroot``.
    """
    tops = nodes.where("size = 1")
    if roots is None:
        tops = tops.withColumns({"path": F.array().cast(PATH), "subroot": F.lit(None).cast("string")})
    else:
        tops = tops.join(roots, "tree")
    if above is None:
        return tops
    up = above.select("tree", F.col("place").alias("up"), F.col("run").alias("own"), F.col("path").alias("on"), "subroot")
    others = nodes.where("size > 1").withColumn("up", F.floor(F.col("place") / fanout)).join(up, ["tree", "up"])
    step = F.struct((F.col("place") % fanout).cast("int").alias("slot"), F.col("own").alias("run"))
    others = others.withColumn("path", F.concat(F.array(step), "on")).drop("up", "own", "on")
    return others.unionByName(tops)


def _grow(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of runs over (tree, size, place, node), lowest first, and each tree's root."""
    nodes = leaves.select("tree", "size", "place", "node")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels: list[DataFrame] = []
    roots = nodes.where("size = 1")
    while largest > 1:
        levels.append(keep(_runs(nodes.where("size > 1"), fanout), "manifest-level"))
        nodes = levels[-1].select("tree", "size", "place", F.sha2("run", 256).alias("node"))
        roots = roots.unionByName(nodes.where("size = 1"))
        largest = -(-largest // fanout)
    return levels, roots.select("tree", "node")


def _proved(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame | None, fanout: int) -> DataFrame:
    """The leaves with their paths, found level by level from the root down."""
    above = None
    for runs in reversed(levels):
        above = keep(_add_paths(runs, above, roots, fanout), "manifest-paths")
    return _add_paths(leaves, above, roots, fanout)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to: at each level it takes its slot among the siblings, and the run is hashed."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.overlay(s["run"], node, s["slot"] * HEX + 1, F.lit(HEX)), 256))


def siblings(path: Column) -> Column:
    """The digests that a proof needs: the other nodes of each run on the path, from left to right, concatenated."""
    return F.array_join(F.transform(path, lambda s: F.overlay(s["run"], F.lit(""), s["slot"] * HEX + 1, F.lit(HEX))), "")


def merkle_manifest(
    rows: DataFrame, columns: Sequence[str], *, key: str, group: str, carry: Column | None = None, fanout: int = FANOUT
) -> DataFrame:
    """Hash every row, and link it to a root for its group and one for the whole table.

    Returns (key, leaf, subroot, root, path, carried).  ``leaf`` is the digest
    of ``columns``; ``path`` lists the row's slot and run of nodes for each
    level up to ``root``, for :func:`fold` and :func:`siblings`.  ``carry`` is
    a value taken along for each row, such as the digest of a copy to check.

    The rows of a group are ordered by ``key``, NULL first, and then by their
    leaf, so that repeated keys and rows give the same root in any order.  NULL
    is a group of its own and comes first; the others follow by their UTF-8
    bytes.  An empty text differs from NULL.  An empty table has no rows here
    and no root.  Other columns of the input, whatever their names, play no part.
    """
    name = F.col(group).cast("string")
    leaves = rows.select(
        F.col(key).alias("key"),
        row_digest([F.col(c) for c in columns]).alias("node"),
        F.coalesce(F.concat(F.lit(":"), name), F.lit("")).alias("tree"),
        (F.lit(None).cast("string") if carry is None else carry).alias("carried"),
    )
    leaves = keep(_numbered(leaves, ["key", "node"]), "manifest-leaves")
    levels, subroots = _grow(leaves, fanout)

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    groups = keep(_numbered(groups, ["name"]), "manifest-groups")
    group_levels, _ = _grow(groups, fanout)
    groups = _proved(groups, group_levels, None, fanout).drop("subroot")
    roots = keep(groups.select(F.col("name").alias("tree"), "path", F.col("node").alias("subroot")), "manifest-subroots")

    proved = _proved(leaves, levels, roots, fanout)
    return proved.select("key", F.col("node").alias("leaf"), "subroot", fold(F.col("node"), F.col("path")).alias("root"), "path", "carried")
