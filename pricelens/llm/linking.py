"""Groups of linked items: connected components and candidate pairs.

Both work on tables of ids, never on lists of members, so a group of any
size stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id``, ``component_id``.

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each step
    keeps the groups and shortens the paths, so the number of rounds grows
    with the logarithm of the longest chain. Ids without links are not
    listed. Every round is written to the shared folder, so a lost executor
    repeats one round at most.
    """
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).union(
                edges.select("lo", "lo").distinct()
            )
        seen = state
        ends = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = ends.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = ends.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = up.groupBy("hi").agg(F.min("lo").alias("m"))
        down = up.join(least, "hi").select("hi", "lo", "m")
        edges = materialize(
            down.select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                          F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
            .select("e.*").where("hi != lo").distinct()
        )


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each member (``key``, ``id``) with the smallest id of its key.

    One pair per member, so a key shared by very many members costs no more
    than as many rare ones.
    """
    pivots = members.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("top")).where("a != top")
    return members.join(pivots, "key").where("id != a").select("a", F.col("id").alias("b")).distinct()


def sketched_pairs(pairs: DataFrame, sketches: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches are ``alike``; ``sketches`` lists ``id``, ``sketch``."""
    left = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sa"))
    right = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sb"))
    return pairs.join(left, "a").join(right, "b").where(alike(F.col("sa"), F.col("sb"))).select("a", "b")


def open_pairs(members: DataFrame, groups: DataFrame, sketches: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs that share a key but lie in different groups so far, with sketches that are ``alike``.

    ``groups`` lists ``id``, ``component_id``; ids that it lacks are groups
    of their own. Keys whose members are all in one group add nothing.
    """
    own = materialize(members.join(groups, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("g")))
    split = own.groupBy("key").agg(F.min("g").alias("g0"), F.max("g").alias("g1")).where("g0 != g1").select("key")
    mixed = materialize(own.join(split, "key", "left_semi").join(sketches, "id"))
    return (
        mixed.select("key", F.col("id").alias("a"), F.col("g").alias("ga"), F.col("sketch").alias("sa"))
        .join(mixed.select("key", F.col("id").alias("b"), F.col("g").alias("gb"), F.col("sketch").alias("sb")), "key")
        .where("a < b and ga != gb").where(alike(F.col("sa"), F.col("sb"))).select("a", "b").distinct()
    )


#: Tables of ids with at most so many rows are broadcast.
SMALL = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int = SMALL) -> DataFrame:
    """Store ``df`` and mark it for broadcast if it has at most ``rows`` rows; else leave the join to shuffle."""
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= rows else stored
