"""A Merkle manifest of a table: one root digest, proofs of single rows, and versions of the tree.

Rows are leaves. In every group they lie in order, and each run of ``FANOUT``
nodes has a parent until one node is left: the group's root. The roots of the
groups form one more tree, whose top stands for the whole table.

The tree is persistent. A changed leaf makes a new version of it that copies
the ancestors of this leaf only and shares every other node with the original,
so checking a row needs its siblings, not the table.

Groups are cut into aligned blocks of ``BLOCK`` leaves, each folded in one
row; the digests of the blocks are the leaves of the next, much smaller round.
A hot group has many blocks, so no task holds more than a block of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.ordering import with_global_position
from pricelens.session import materialize

FANOUT = 16
#: Two levels of the tree.
BLOCK = FANOUT**2


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the texts joined together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; nulls as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda r: digest(F.array_join(F.slice(nodes, r * FANOUT + 1, FANOUT), "")))


def _siblings(nodes: Column, at: Column) -> Column:
    """The run of the node at position ``at``, without it, as the digests before and after."""
    first = at - at % FANOUT
    return F.struct(F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, first + FANOUT - at - 1), "").alias("after"))


def _fold(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes`` (``g``, ``i``, ``n``, ``digest``, ``row``): its nodes, their parents and its own digest.

    The last step of a group ends at a single node; all others have two levels.
    """
    block = nodes.groupBy("g", F.floor(F.col("i") / BLOCK).alias("b"), "n").agg(
        F.sort_array(F.collect_list(F.struct("i", "digest", "row"))).alias("nodes"))
    low = block.withColumn("low", F.col("nodes.digest")).withColumn("high", F.when(F.col("n") > 1, _parents(F.col("low"))))
    top = F.when(F.col("n") == 1, F.col("low")[0]).when(F.col("n") <= FANOUT, F.col("high")[0]).otherwise(_parents(F.col("high"))[0])
    return materialize(low.withColumn("top", top))


def _unfold(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of the blocks with its whole path: what lies beside it in the block, then the block's own path."""

    def path(node: Column) -> Column:
        at = (node["i"] % BLOCK).cast("int")
        low, high = _siblings(F.col("low"), at), _siblings(F.col("high"), F.floor(at / FANOUT).cast("int"))
        own = F.when(F.col("n") == 1, F.array().cast("array<struct<before:string,after:string>>")).when(
            F.col("n") <= FANOUT, F.array(low)).otherwise(F.array(low, high))
        return F.struct(node["i"].alias("i"), node["digest"].alias("digest"), node["row"].alias("row"),
                        F.concat(own, F.col("path")).alias("path"))

    return blocks.join(above.withColumnRenamed("i", "b"), ["g", "b"]).select(
        "g", "subroot", "root", F.inline(F.transform("nodes", path)))


def _grow(nodes: DataFrame, roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Build the trees of all groups upwards, then hand paths down to their leaves.

    ``roots`` turns the groups' root digests (``g``, ``top``) into what lies
    above them: ``path``, ``subroot`` and ``root``.
    """
    levels = []
    while True:
        blocks = _fold(nodes)
        levels.append(blocks)
        nodes = blocks.where(F.col("n") > BLOCK).select(
            "g", F.col("b").alias("i"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("row"))
        if nodes.isEmpty():
            break
    done = [blocks.where(F.col("n") <= BLOCK).select("g", "top") for blocks in levels]
    ends = done[0]
    for more in done[1:]:
        ends = ends.union(more)
    ends = materialize(roots(ends))
    below = None
    for blocks, finished in zip(reversed(levels), reversed(done)):
        above = ends.join(finished.select("g"), "g", "left_semi").select("g", F.lit(0).cast("long").alias("i"), "path", "subroot", "root")
        if below is not None:
            above = above.unionByName(below.select("g", "i", "path", "subroot", "root"))
        below = _unfold(blocks, above)
    return below


def build_manifest(rows: DataFrame, group: str, order: str, digest_col: str = "digest") -> DataFrame:
    """The Merkle tree over ``rows``, as one row per leaf.

    Leaves are the values of ``digest_col`` (see :func:`row_digest`). Groups
    are the values of ``group``, null first; in a group, leaves ascend by
    ``order``, null first. Rows that are equal in both are put in the order of
    their digests.

    Returns ``rows`` with ``subroot``, the digest of the group's tree; ``root``,
    that of the table; and ``path``, the leaf's siblings on every level up to
    the root, as digests ``before`` and ``after`` it. The three must not be
    among the columns of ``rows``. An empty table gives no rows.
    """
    entry = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("at"),
                        F.col(digest_col).alias("digest"))
    placed = with_global_position(entry, [F.col("group"), F.col("at"), F.col("digest")], "i")
    groups = materialize(placed.groupBy("group").agg(F.min("i").alias("first"), F.count("*").alias("n")))
    numbered = with_global_position(groups, [F.col("group")], "g")
    leaves = placed.join(numbered, placed["group"].eqNullSafe(numbered["group"])).select(
        "g", (F.col("i") - F.col("first")).alias("i"), "n", "digest", "row")

    def top(ends: DataFrame) -> DataFrame:
        return ends.select("g", F.array().cast("array<struct<before:string,after:string>>").alias("path"),
                           F.col("top").alias("subroot"), F.col("top").alias("root"))

    def join_groups(ends: DataFrame) -> DataFrame:
        nodes = ends.select(F.lit(0).cast("long").alias("g"), (F.col("g") - 1).alias("i"), F.lit(groups.count()).cast("long").alias("n"),
                            F.col("top").alias("digest"), F.lit(None).cast("string").alias("row"))
        return _grow(nodes, top).select((F.col("i") + 1).alias("g"), "path", F.col("digest").alias("subroot"), "root")

    return _grow(leaves, join_groups).select("row.*", "subroot", "root", "path")


def copied_nodes(path: Column | str, leaf: Column | str) -> Column:
    """The nodes that a new version of the tree has for itself if the leaf at the end of ``path`` is ``leaf``.

    They are the leaf and its ancestors, up to the version's root, which comes
    last. All other nodes are those of the original tree.
    """
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, F.array(leaf), lambda made, run: F.concat(
        made, F.array(digest(run["before"], F.element_at(made, -1), run["after"]))))


def proof(path: Column | str) -> Column:
    """All siblings on ``path`` as one text, from the leaf's run to the root's."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")
