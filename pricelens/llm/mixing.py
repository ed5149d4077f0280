"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, at most ``max_copies``
times its own words; what it cannot use is shared among the others. The
share is spread over the source's documents so that longer ones are repeated
more, which gives each document an expected number of copies. The whole part
of that number is certain. For the rest, documents are ranked by random odds
over inclusion odds, and the first in that order are taken until the source
has its words: a sample of fixed size with unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.linking import broadcast_if_small
from pricelens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source's sampling order that are added up apart, so that no source needs a single task.
SLICES = 1024


def _share_out(parts: DataFrame, by: list[str], total: Column, weight: Column, cap: Column, out: str) -> DataFrame:
    """Share ``total`` among the rows of each ``by`` group by weight, with no share above its cap.

    Rows in order of cap over weight fill up first. The level at which the
    rest can be shared by weight alone is found from running sums.
    """
    filled = parts.withColumns({"_w": weight, "_c": cap}).withColumn("_r", F.when(F.col("_w") > 0, F.col("_c") / F.col("_w")))
    order = Window.partitionBy(*by).orderBy(F.col("_r").asc_nulls_first(), "part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum("_c").over(before), F.lit(0.0))) / F.sum("_w").over(onward)
    filled = filled.withColumn("_c", F.when(F.col("_w") > 0, F.col("_c")).otherwise(0.0))
    filled = filled.withColumn("_l", F.when(F.col("_w") > 0, level)).withColumn(
        "_l", F.min(F.when(F.col("_l") <= F.col("_r"), F.struct("_r", "_l"))).over(Window.partitionBy(*by))["_l"]
    )
    return filled.withColumn(
        out, F.when(F.col("_w") > 0, F.least("_c", F.coalesce(F.col("_l") * F.col("_w"), "_c"))).otherwise(0.0)
    ).drop("_w", "_c", "_r", "_l")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 0,
) -> DataFrame:
    """How often each document enters the mix.

    Sources in code point order, null last, weigh ``weights`` in turn and
    together get as many words as all documents have. Returns one row per
    document: the id, ``row`` (hash of id and text), ``size`` in words,
    ``source_size``, ``target`` (words that the source should give),
    ``copies`` (0 to ``max_copies``) and ``taken`` (words times copies).

    A null text has size 0; documents without words are never taken. The
    random numbers come from the id, the text and ``seed``, so reruns agree
    and a repeated row draws the same number. A source's taken words miss
    its target by half the size of its longest document at most. Columns
    other than the three named are not read.
    """
    draw = F.pmod(F.xxhash64(id_col, text_col, F.lit(f"mix {seed}")), F.lit(1 << 52))
    sized = materialize(docs.select(
        F.col(id_col).alias("doc"), F.col(source_col).alias("source"), F.xxhash64(source_col).alias("source_key"),
        F.xxhash64(id_col, text_col).alias("row"), ((draw + 0.5) / float(1 << 52)).alias("u"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("part", F.length(F.bin("size")) * (F.col("size") > 0).cast("int")))

    parts = materialize(sized.groupBy("source_key", "part").agg(F.sum("size").alias("part_size"),
                                                                F.first("source").alias("source")))
    sources = parts.groupBy("source_key").agg(F.sum("part_size").alias("source_size"), F.first("source").alias("part"))
    turn = F.row_number().over(Window.orderBy(F.col("part").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    sources = _share_out(
        sources.withColumn("w", weight).withColumn("all", F.sum("source_size").over(Window.partitionBy(F.lit(1)))),
        [], F.col("all"), F.when(F.col("source_size") > 0, F.col("w")).otherwise(0.0),
        F.col("source_size") * float(max_copies), "target",
    ).select("source_key", "source_size", "target")

    # Longer documents weigh more, by the number of binary digits of their size.
    shared = _share_out(
        parts.join(sources, "source_key"), ["source_key"], F.col("target"), F.col("part") * F.col("part_size").cast("double"),
        F.col("part_size") * float(max_copies), "part_target",
    )
    expected = F.when(F.col("part_size") > 0, F.col("part_target") / F.col("part_size")).otherwise(0.0)
    shared = shared.select("source_key", "part", "part_size", "source_size", "target", expected.alias("expected"))
    shared = shared.withColumn("whole", F.floor(F.col("expected") + 1e-9)).withColumn(
        "chance", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole"))
    ).withColumn(
        "rest", F.col("target") - F.sum(F.col("whole") * F.col("part_size")).over(Window.partitionBy("source_key"))
    ).drop("part_size", "expected")

    odds = F.col("u") / (1 - F.col("u")) * (1 - F.col("chance")) / F.col("chance")
    ranked = sized.drop("source").join(broadcast_if_small(shared), ["source_key", "part"]).withColumn(
        "rank", F.when(F.col("chance") > 0, odds / (1 + odds)))
    ranked = materialize(ranked.withColumn("slice", F.floor(F.col("rank") * SLICES)).drop("u", "chance", "part"))
    sums = ranked.where("rank is not null").groupBy("source_key", "slice").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = broadcast_if_small(sums.select(
        "source_key", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_key", "slice").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, 0)
    drawn = ranked.where("rank is not null").withColumn("upto", F.sum("size").over(within)).join(
        sums, ["source_key", "slice"])
    taken = drawn.withColumn("copies", F.col("whole") + (
        F.col("offset") + F.col("upto") - F.col("size") / 2 <= F.col("rest")).cast("int"))
    columns = ["doc", "row", "size", "source_size", "target", "copies"]
    return (
        taken.select(*columns).union(ranked.where("rank is null").withColumn("copies", F.col("whole")).select(*columns))
        .select(F.col("doc").alias(id_col), "row", "size", "source_size", "target",
                F.when(F.col("size") > 0, F.col("copies")).otherwise(0).cast("long").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )
