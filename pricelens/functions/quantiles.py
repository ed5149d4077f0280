"""Exact quantiles without an aggregation buffer that grows with the rows.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Here the
range that holds a quantile is narrowed first: a sketch of fixed size proposes
two values around it, one pass counts what lies on either side of them, and only
what is between them is looked at again. Each round leaves about a two-hundredth,
so a thousand million rows take three.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

#: Values of one group that are sorted in one place.
FEW = 10_000
#: The sketch proposes this many steps; its error is a tenth of a step.
STEPS = 1_000


def exact_quantiles(df: DataFrame, value: str, shares: dict[str, float], keys: Iterable[str] = (), few: int = FEW) -> DataFrame:
    """Quantiles of ``value`` per group, equal to those of ``percentile``.

    ``shares`` maps the name of each result column to a share from 0 to 1.
    Returns ``keys`` and these columns, one row per group with a value; without
    keys, one row in all, of nulls if there is no value. Null values don't
    count; null keys are groups.
    """
    keys = list(keys)
    rows = materialize(df.where(F.col(value).isNotNull()).select(F.struct(F.lit(0), *keys).alias("k"), F.col(value).cast("double").alias("v")))
    each = F.explode(F.create_map(*(F.lit(x) for item in shares.items() for x in item))).alias("name", "share")
    at = (F.col("left") - 1) * F.col("share")
    # ``below`` values lie below the range (low, high), ``left`` in it; x and y are the values around position ``at``.
    wanted = rows.groupBy("k").agg(F.count("*").alias("left")).select("k", "left", each).select(
        "k", "name", at.alias("at"), F.lit(0).cast("long").alias("below"), "left",
        *(F.lit(None).cast("double").alias(c) for c in ("low", "high", "x", "y")))
    wanted = materialize(wanted)
    while not (wide := wanted.where(f"x is null and left > {few}")).isEmpty():
        wanted = materialize(wanted.where(f"x is not null or left <= {few}").unionByName(_narrowed(rows, wide)))
    ends = _inside(rows, wanted.where("x is null")).groupBy("k", "name", "at", "below").agg(F.sort_array(F.collect_list("v")).alias("vs")).select(
        "k", "name", "at", *(F.col("vs")[(f("at") - F.col("below")).cast("int")].alias(c) for c, f in (("x", F.floor), ("y", F.ceil))))
    ends = ends.unionByName(wanted.where("x is not null").select("k", "name", "at", "x", "y"))
    up, down = F.ceil("at") - F.col("at"), F.col("at") - F.floor("at")
    value_at = F.when(F.col("x") == F.col("y"), F.col("x")).otherwise(up * F.col("x") + down * F.col("y"))
    found = ends.select("k", "name", value_at.alias("q"))
    results = [F.max(F.when(F.col("name") == name, F.col("q"))).alias(name) for name in shares]
    return found.groupBy("k").agg(*results).select(*(F.col("k")[key].alias(key) for key in keys), *shares) if keys else found.agg(*results)


def _inside(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    return rows.join(wanted, "k").where("(low is null or v > low) and (high is null or v < high)")


def _narrowed(rows: DataFrame, wide: DataFrame) -> DataFrame:
    """The same quantiles with smaller ranges, or with their values where a proposed one is among them."""
    state = ["k", "name", "at", "below", "left", "low", "high"]
    grid = F.percentile_approx("v", F.array(*(F.lit(i / STEPS) for i in range(STEPS + 1))), 10 * STEPS)
    step = (F.col("at") - F.col("below")) / F.col("left") * STEPS
    tried = _inside(rows, wide).groupBy(*state).agg(grid.alias("grid")).select(
        *state, F.col("grid")[F.greatest(F.floor(step) - 2, F.lit(0)).cast("int")].alias("p"),
        F.col("grid")[F.least(F.ceil(step) + 3, F.lit(STEPS)).cast("int")].alias("q"))
    tried = materialize(tried)
    v = F.col("v")
    counts = _inside(rows, tried).groupBy(*state, "p", "q").agg(
        F.count_if(v < F.col("p")).alias("under_p"), F.count_if(v <= F.col("p")).alias("upto_p"), F.min(F.when(v > F.col("p"), v)).alias("after_p"),
        F.count_if(v < F.col("q")).alias("under_q"), F.count_if(v <= F.col("q")).alias("upto_q"), F.max(F.when(v < F.col("q"), v)).alias("before_q"))
    a, b = F.floor("at") - F.col("below"), F.ceil("at") - F.col("below")

    def among(rank: Column, end: str) -> Column:
        return (rank >= F.col(f"under_{end}")) & (rank < F.col(f"upto_{end}"))

    x = F.when(among(a, "p"), F.col("p")).when(among(b, "q"), F.when(a >= F.col("under_q"), F.col("q")).otherwise(F.col("before_q")))
    y = F.when(among(a, "p"), F.when(b < F.col("upto_p"), F.col("p")).otherwise(F.col("after_p"))).when(among(b, "q"), F.col("q"))
    cut_low, cut_high = a >= F.col("upto_p"), b < F.col("under_q")
    skipped = F.when(cut_low, F.col("upto_p")).otherwise(0)
    return counts.select(
        "k", "name", "at", (F.col("below") + skipped).alias("below"),
        (F.when(cut_high, F.col("under_q")).otherwise(F.col("left")) - skipped).alias("left"),
        F.when(cut_low, F.col("p")).otherwise(F.col("low")).alias("low"), F.when(cut_high, F.col("q")).otherwise(F.col("high")).alias("high"),
        x.alias("x"), y.alias("y"))
