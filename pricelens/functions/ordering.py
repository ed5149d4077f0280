"""Global positions and ranks without a single-partition window.

A window without ``partitionBy`` moves the whole table into one task. Here a
range-partitioned sort spreads the rows, ``monotonically_increasing_id``
numbers them inside each sorted partition, and a tiny table of per-partition
counts (one row per partition, so bounded by the partition count) gives
each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize

_PART_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken by a unique column), so
    that the numbering does not depend on partitioning.
    """
    ids = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a whole-table window here touches only that many rows.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(part, _PART_BITS)
    return (
        ids.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
        .drop("_mid", "_part", "_off")
    )


def with_average_rank(df: DataFrame, value: str, out: str, keys: list[str] | None = None) -> DataFrame:
    """Add ``out``: the average rank (ties share the mean rank) of ``value``.

    Rows with a null value get a null rank. With ``keys`` ranks restart in
    every key group; without them they are global and computed from the
    distinct values, so the sort only sees one row per value.
    """
    keys = keys or []
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_ties"))
    # All keys are numbered together over range partitions, so a key with very many values is spread like any other.
    pos = with_global_position(counts, [F.col(c) for c in (*keys, value)], "_vpos")
    # Each distinct value's first row position: the ties before it come from
    # a prefix sum, taken per range partition with the same offset trick.
    ranked = _prefix_sum(pos, "_vpos", "_ties", "_below")
    if keys:
        ranked = materialize(ranked)
        first = ranked.groupBy(*keys).agg(F.min("_below").alias("_before"))
        ranked = ranked.join(first, keys).withColumn("_below", F.col("_below") - F.col("_before"))
    ranked = ranked.select(*keys, value, (F.col("_below") + (F.col("_ties") + 1) / 2.0).alias(out))
    return df.join(ranked, [*keys, value], "left")


def _prefix_sum(df: DataFrame, order: str, weight: str, out: str) -> DataFrame:
    """Sum of ``weight`` over all rows strictly before each row in ``order``."""
    bucket_rows = 1 << 20
    b = F.floor((F.col(order) - 1) / bucket_rows)
    with_b = df.withColumn("_bkt", b)
    totals = with_b.groupBy("_bkt").agg(F.sum(weight).alias("_bt"))
    offsets = totals.select(
        "_bkt", F.sum("_bt").over(Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)).alias("_boff")
    )
    w = Window.partitionBy("_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_b.join(F.broadcast(offsets), "_bkt")
        .withColumn(out, F.coalesce(F.col("_boff"), F.lit(0)) + F.coalesce(F.sum(weight).over(w), F.lit(0)))
        .drop("_bkt", "_boff")
    )


def with_average_ranks(df: DataFrame, values: list[str], outs: list[str]) -> DataFrame:
    """Add global average ranks of several numeric columns in one numbering pass.

    The distinct values of all columns, tagged by column, are numbered
    together by (column, value); a value's rank in its own column is its
    prefix sum of ties minus the rows of the columns numbered before it.
    Rows with a null value get a null rank for that column.
    """
    parts = [
        df.where(F.col(v).isNotNull()).groupBy(v).agg(F.count(F.lit(1)).alias("_ties"))
        .select(F.lit(i).alias("_k"), F.col(v).cast("double").alias("_v"), "_ties")
        for i, v in enumerate(values)
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    pos = with_global_position(counts, [F.col("_k"), F.col("_v")], "_vpos")
    ranked = _prefix_sum(pos, "_vpos", "_ties", "_below")
    before = counts.groupBy("_k").agg(F.sum("_ties").alias("_n")).select(
        "_k", F.coalesce(F.sum("_n").over(Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_prev")
    )
    ranked = ranked.join(F.broadcast(before), "_k").select(
        "_k", "_v", (F.col("_below") - F.col("_prev") + (F.col("_ties") + 1) / 2.0).alias("_rank")
    )
    out = df
    for i, (v, o) in enumerate(zip(values, outs)):
        r = ranked.where(F.col("_k") == i).select(F.col("_v").alias(f"_v{i}"), F.col("_rank").alias(o))
        out = out.join(r, F.col(v).cast("double") == F.col(f"_v{i}"), "left").drop(f"_v{i}")
    return out
