"""Entity resolution: the same product across stores.

Two passes. Exact matching groups rows on (brand, quantity, unit) when the
key spans at least two stores. The rest is blocked by (category, unit);
each block of bounded size is clustered greedily on name similarity inside
``applyInPandas``, so Spark spreads blocks over the cluster while a block's
sequential greedy walk stays in one task. Groups are numbered globally
without a single-partition window, then price statistics are attached by
an aggregate per group.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.config import DEFAULT, Params
from pricelens.functions.ordering import with_global_position
from pricelens.functions.similarity import block_pairs, greedy_clusters
from pricelens.functions.text import block_category, has_key
from pricelens.session import materialize, python_parallelism, ship_library

EXACT = "exact"
FUZZY = "fuzzy"

BLOCK_KEYS = ["block_category", "block_unit"]


def _with_unkeyed(df: DataFrame) -> DataFrame:
    return df.withColumn("_unkeyed", ~has_key(F.col("product_id")))


def _exact_candidate(keys: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    if "brand_clean" in keys:
        cond = cond & (F.col("brand_clean") != "")
    return cond


def exact_keys(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Keys (brand_clean, quantity, unit) whose rows span at least two stores.

    ``count_distinct`` is planned as a two-level aggregate on (key, store),
    so a key holding a large share of rows is combined map-side.
    """
    keys = list(params.exact_keys)
    return (
        processed.where(_exact_candidate(params.exact_keys) & F.col("store").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("store").alias("_stores"))
        .where(F.col("_stores") >= 2)
        .select(*keys)
    )


def exact_match_groups(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows of qualifying exact keys, with method 'exact' and confidence 100."""
    keys = list(params.exact_keys)
    rows = processed.where(_exact_candidate(params.exact_keys)).join(exact_keys(processed, params), keys, "left_semi")
    return rows.select(
        "row_ord", *keys, F.lit(EXACT).alias("match_method"), F.lit(100.0).alias("match_confidence")
    )


def fuzzy_candidates(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows left after exact matching, with their block key."""
    keys = list(params.exact_keys)
    left = processed.join(exact_keys(processed, params), keys, "left_anti")
    return left.withColumns({"block_category": block_category(F.col("category")), "block_unit": F.col("unit")})


def block_sizes(candidates: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per block: its row count and whether it is small enough to match."""
    return (
        candidates.groupBy(*BLOCK_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("kept", (F.col("rows") >= 2) & (F.col("rows") <= params.block_cap))
    )


def fuzzy_blocks(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Blocks of the rows left after exact matching; oversized blocks have kept = false."""
    return block_sizes(fuzzy_candidates(processed, params), params)


def skipped_blocks(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Blocks with too many rows to be matched."""
    return fuzzy_blocks(processed, params).where(~F.col("kept") & (F.col("rows") > params.block_cap))


def kept_block_rows(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Rows of kept blocks, projected to what similarity needs."""
    cand = fuzzy_candidates(processed, params)
    kept = block_sizes(cand, params).where("kept").select(
        F.col("block_category").alias("_bc"), F.col("block_unit").alias("_bu")
    )
    on = (F.col("block_category") == F.col("_bc")) & F.col("block_unit").eqNullSafe(F.col("_bu"))
    return (
        _with_unkeyed(cand).join(kept, on, "left_semi")
        .select(*BLOCK_KEYS, "row_ord", "_unkeyed", "store", "name_clean", "brand_clean")
    )


def _block_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.sort_values(["_unkeyed", "row_ord"])
    return list(zip(
        pdf["row_ord"].tolist(),
        [None if pd.isna(s) else s for s in pdf["store"]],
        ["" if pd.isna(n) else n for n in pdf["name_clean"]],
        ["" if pd.isna(b) else b for b in pdf["brand_clean"]],
    ))


def _by_block(rows: DataFrame):
    """Rows grouped by block, spread over a fixed number of partitions.

    A block holds at most ``block_cap`` rows, so one group's pandas frame is
    bounded. The explicit repartition keeps AQE from merging the small (in
    bytes) but Python-heavy shuffle into a single task; the grouping then
    reuses this partitioning without another exchange.
    """
    spark = rows.sparkSession
    ship_library(spark)
    return rows.repartition(python_parallelism(spark), *BLOCK_KEYS).groupBy(*BLOCK_KEYS)


PAIR_SCHEMA = "row_a long, row_b long, score double"
CLUSTER_SCHEMA = (
    "block_category string, block_unit string, row_ord long, seed_row long, "
    "seed_unkeyed boolean, match_confidence double"
)


def name_similarity_pairs(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Pairs (a before b) in kept blocks, from different stores, scoring at least the threshold."""
    bonus, threshold = params.brand_bonus, params.fuzzy_threshold

    def pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        out = list(block_pairs(_block_rows(pdf), bonus, threshold))
        return pd.DataFrame(out, columns=["row_a", "row_b", "score"]).astype(
            {"row_a": "int64", "row_b": "int64", "score": "float64"}
        )

    return _by_block(kept_block_rows(processed, params)).applyInPandas(pairs, PAIR_SCHEMA)


def greedy_fuzzy_clusters(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Greedy star clusters of every kept block: each assigned row with its seed."""
    bonus, threshold = params.brand_bonus, params.fuzzy_threshold

    def cluster(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = _block_rows(pdf)
        unkeyed = dict(zip(pdf["row_ord"].tolist(), pdf["_unkeyed"].tolist()))
        out = greedy_clusters(rows, bonus, threshold)
        res = pd.DataFrame(out, columns=["row_ord", "seed_row", "match_confidence"])
        res.insert(0, "block_category", pdf["block_category"].iloc[0] if len(pdf) else None)
        res.insert(1, "block_unit", pdf["block_unit"].iloc[0] if len(pdf) else None)
        res["seed_unkeyed"] = [bool(unkeyed[s]) for s in res["seed_row"]]
        return res[["block_category", "block_unit", "row_ord", "seed_row", "seed_unkeyed", "match_confidence"]].astype(
            {"row_ord": "int64", "seed_row": "int64", "match_confidence": "float64"}
        )

    return _by_block(kept_block_rows(processed, params)).applyInPandas(cluster, CLUSTER_SCHEMA)


MEMBER = ["row_ord", "store", "price", "match_group_id", "match_method", "match_confidence"]


def clustered_rows(processed: DataFrame, clusters: DataFrame, ids: DataFrame) -> DataFrame:
    """Members of the clusters with their ``seed_row`` and group id, which ``ids`` names per seed."""
    return (
        processed.select("row_ord", "store", "price")
        .join(clusters.select("row_ord", "seed_row", "match_confidence"), "row_ord")
        .join(ids, "seed_row")
        .withColumn("match_method", F.lit(FUZZY))
        .select(*MEMBER, "seed_row")
    )


@dataclass
class Matching:
    """Result of matching: the grouped rows, the groups and the blocks left out."""

    rows: DataFrame
    groups: DataFrame
    skipped_blocks: DataFrame


def number_groups(exact_key_table: DataFrame, clusters: DataFrame, params: Params = DEFAULT, after: int = 0) -> DataFrame:
    """Global group numbers from ``after`` + 1: exact keys in key order, then fuzzy groups by block and seed.

    The two group tables are unioned under one sort key and numbered by a
    range-partitioned sort with per-partition offsets.
    """
    k1, k2, k3 = params.exact_keys
    ex = exact_key_table.select(
        F.lit(0).alias("_kind"), F.col(k1).alias("_k1"), F.col(k2).cast("double").alias("_k2"),
        F.col(k3).alias("_k3"), F.lit(None).cast("string").alias("block_category"),
        F.lit(None).cast("string").alias("block_unit"), F.lit(None).cast("boolean").alias("seed_unkeyed"),
        F.lit(None).cast("long").alias("seed_row"),
    )
    fz = clusters.select("block_category", "block_unit", "seed_unkeyed", "seed_row").distinct().select(
        F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_k1"), F.lit(None).cast("double").alias("_k2"),
        F.lit(None).cast("string").alias("_k3"), "block_category", "block_unit", "seed_unkeyed", "seed_row",
    )
    order = [
        F.col("_kind"), F.col("_k1"), F.col("_k2"), F.col("_k3"), F.col("block_category"),
        F.col("block_unit").asc_nulls_last(), F.col("seed_unkeyed"), F.col("seed_row"),
    ]
    pos = with_global_position(ex.unionByName(fz), order, "_gnum")
    return pos.select(
        F.format_string("G%08d", F.col("_gnum") + after).alias("match_group_id"),
        F.when(F.col("_kind") == 0, F.lit(EXACT)).otherwise(F.lit(FUZZY)).alias("match_method"),
        F.col("_k1").alias(k1), F.col("_k2").alias(k2), F.col("_k3").alias(k3), "seed_row",
    )


def assign_groups(processed: DataFrame, params: Params = DEFAULT) -> Matching:
    """Every processed row that joins a group: its place, store and price, with group id, method and confidence.

    The clusters are stored first: numbering and both outputs read them, and
    comparing names is the dearest step. Only these few columns are moved
    and stored; a row's other columns meet its group once, at the end.
    """
    keys = list(params.exact_keys)
    ekeys = exact_keys(processed, params)
    clusters = materialize(greedy_fuzzy_clusters(processed, params))
    numbered = number_groups(ekeys, clusters, params)
    ex_ids = numbered.where(F.col("match_method") == EXACT).select("match_group_id", *keys)
    fz_ids = numbered.where(F.col("match_method") == FUZZY).select("match_group_id", "seed_row")
    ex_rows = (
        processed.where(_exact_candidate(params.exact_keys)).select("row_ord", "store", "price", *keys)
        .join(ex_ids, keys)
        .withColumns({"match_method": F.lit(EXACT), "match_confidence": F.lit(100.0)})
    )
    fz_rows = clustered_rows(processed, clusters, fz_ids)
    rows = materialize(ex_rows.select(*MEMBER).unionByName(fz_rows.select(*MEMBER)))
    skipped = skipped_blocks(processed, params)
    groups = numbered.join(rows.groupBy("match_group_id").agg(F.count(F.lit(1)).alias("rows")), "match_group_id")
    return Matching(rows=rows, groups=groups.select("match_group_id", "match_method", "rows"), skipped_blocks=skipped)


def number_match_groups(processed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per match group: id, method and size in rows."""
    return assign_groups(processed, params).groups


GROUP_STATS = [
    "group_mean_price", "group_median_price", "group_std_price", "group_min_price", "group_max_price",
    "group_n_stores", "n_distinct_stores", "group_cv", "group_price_range", "group_spread_ratio",
]


def _nz_divide(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def group_price_stats(rows: DataFrame, with_iqr: bool = False) -> DataFrame:
    """Price statistics per match group over its priced rows.

    One partial-then-final aggregation keyed on the group id; the exact
    median keeps a group's distinct prices in its buffer.
    """
    aggs = [
        F.avg("price").alias("group_mean_price"),
        F.median("price").alias("group_median_price"),
        F.stddev_samp("price").alias("group_std_price"),
        F.min("price").alias("group_min_price"),
        F.max("price").alias("group_max_price"),
        F.count("price").alias("group_n_stores"),
        F.count_distinct("store").alias("n_distinct_stores"),
    ]
    if with_iqr:
        aggs += [F.percentile("price", 0.25).alias("_q1"), F.percentile("price", 0.75).alias("_q3")]
    g = rows.groupBy("match_group_id").agg(*aggs)
    g = g.withColumns({
        "group_cv": _nz_divide(F.col("group_std_price"), F.col("group_mean_price")),
        "group_price_range": F.col("group_max_price") - F.col("group_min_price"),
        "group_spread_ratio": _nz_divide(F.col("group_max_price"), F.col("group_min_price")),
    })
    if with_iqr:
        g = g.withColumn("iqr_price", F.col("_q3") - F.col("_q1")).drop("_q1", "_q3")
    return g


def match_products(processed: DataFrame, params: Params = DEFAULT) -> Matching:
    """The matched layer: rows of cross-store groups with group statistics.

    Groups whose rows span fewer than two distinct stores are dropped. The
    statistics table has one row per group and is joined to the members on
    the group id. It is stored first, as AQE splits a skewed group partition
    only where no aggregate lies between the join and the shuffle.
    """
    m = assign_groups(processed, params)
    stats = materialize(group_price_stats(m.rows).where(F.col("n_distinct_stores") >= 2))
    groups = m.groups.join(stats.select("match_group_id"), "match_group_id", "left_semi")
    return Matching(rows=with_group_stats(processed, m.rows, stats), groups=groups, skipped_blocks=m.skipped_blocks)


def with_group_stats(processed: DataFrame, members: DataFrame, stats: DataFrame) -> DataFrame:
    """Processed rows of the groups in ``stats``, followed by the matched layer's own columns and others of ``members``."""
    found = members.drop("store", "price").join(stats, "match_group_id")
    rows = processed.join(found, "row_ord")
    rows = rows.withColumn("rel_price_position", _nz_divide(F.col("price"), F.col("group_mean_price")))
    more = [c for c in members.columns if c not in MEMBER]
    return rows.select(
        *processed.columns, "match_group_id", "match_method", "match_confidence", *GROUP_STATS, "rel_price_position", *more)
