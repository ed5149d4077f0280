"""Name matching in blocks too large for one task.

The groups are those that a greedy walk over the whole block would give.
Rows with equal store, name and brand are one offer: they link to the same
rows, so only offers are compared.

The walk goes by rounds. Each takes the first undecided offers of every
block, compares them with each other, and lets those that no earlier one
claims claim all later offers that they link to. Claimed offers leave at
once, so most are compared with a few hundred others, however large the
block, and links between claimed offers are never listed. Offers are dealt
into tiles, and every pair of tiles is scored in a task of its own.

The first offers need no order of tasks either. One without an earlier
undecided partner is free, everything that it links to is claimed, and both
leave the table. A few joins settle them all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.config import DEFAULT, Params
from pricelens.functions.similarity import token_set_score
from pricelens.functions.text import has_key
from pricelens.operators import match
from pricelens.session import materialize, python_parallelism, ship_library

#: Offers per tile, which bounds a task to the square of it in comparisons.
TILE = 1000
#: Offers of each block that the first round settles; every later round takes ``GROWTH`` times as many.
FIRST, GROWTH = 250, 4
_BUCKETS = 64
_OFFER = [*match.BLOCK_KEYS, "store", "name_clean", "brand_clean"]


def _large_block_rows(processed: DataFrame, params: Params) -> DataFrame:
    """Rows that can match in blocks above the cap, with their listing position ``at``."""
    candidates = match.fuzzy_candidates(processed, params)
    large = match.block_sizes(candidates, params).where((F.col("rows") > params.block_cap) & (F.col("rows") >= 2))
    large = large.select(F.col("block_category").alias("_bc"), F.col("block_unit").alias("_bu"))
    on = F.col("block_category").eqNullSafe(F.col("_bc")) & F.col("block_unit").eqNullSafe(F.col("_bu"))
    unkeyed = ~has_key(F.col("product_id"))
    return candidates.join(large, on, "left_semi").where("store is not null and name_clean != ''").select(
        *match.BLOCK_KEYS, "store", "name_clean", F.coalesce("brand_clean", F.lit("")).alias("brand_clean"),
        F.struct(unkeyed.alias("unkeyed"), "row_ord").alias("at"))


def _shape(names: list[str], words: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per name: which words it has, how often each bucket of characters occurs, and its length without repeated words."""
    has = np.zeros((len(names), len(words)), np.float32)
    chars = np.zeros((len(names), _BUCKETS), np.float32)
    for i, name in enumerate(names):
        own = set(name.split())
        has[i, [words[w] for w in own]] = 1
        codes = [ord(c) % _BUCKETS for c in " ".join(own)]
        chars[i] = np.bincount(codes, minlength=_BUCKETS)
    return has, chars, chars.sum(axis=1)


def _most(left: list[str], right: list[str]) -> np.ndarray:
    """What the token-set score of each pair of names is at most."""
    words = {w: i for i, w in enumerate({w for n in left + right for w in n.split()})}
    size = np.array([len(w) + 1 for w in words], np.float32)
    (has_a, chars_a, len_a), (has_b, chars_b, len_b) = _shape(left, words), _shape(right, words)
    shared = np.maximum((has_a * size) @ has_b.T - 1, 0)
    common = np.zeros_like(shared)
    for c in np.flatnonzero(chars_a.any(axis=0) & chars_b.any(axis=0)):
        common += np.minimum(chars_a[:, c, None], chars_b[None, :, c])
    shorter = np.minimum(len_a[:, None], len_b[None, :])
    return np.maximum(200 * shared / np.maximum(shared + shorter, 1), 200 * common / np.maximum(len_a[:, None] + len_b[None, :], 1))


def _scorer(a: pd.DataFrame, b: pd.DataFrame, bonus: float, threshold: float):
    """Which pairs of offers may reach the threshold, and a function that gives the score of one."""
    names_a, names_b = a["name_clean"].tolist(), b["name_clean"].tolist()
    brands_a, brands_b = a["brand_clean"].to_numpy(object), b["brand_clean"].to_numpy(object)
    stores_a, stores_b = a["store"].to_numpy(object), b["store"].to_numpy(object)
    open_ = stores_a[:, None] != stores_b[None, :]
    extra = np.where((brands_a[:, None] == brands_b[None, :]) & (brands_a != "")[:, None], bonus, 0.0)
    if open_.any():
        # Single precision may fall short of the exact score by a little.
        open_ &= _most(names_a, names_b) + extra >= threshold - 0.01
    scores: dict[tuple[str, str, float], float] = {}

    def score(i: int, j: int) -> float:
        more = float(extra[i, j])
        pair = names_a[i], names_b[j], more
        if pair not in scores:
            scores[pair] = token_set_score(names_a[i], names_b[j], threshold - more)
        return min(scores[pair] + more, 100.0)

    return open_, score


def _places(offers: pd.DataFrame) -> list[tuple[bool, int]]:
    return list(zip(offers["unkeyed"].tolist(), offers["row_ord"].tolist()))


def _pairs(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["ua", "a", "ub", "b", "score"]).astype(
        {"ua": bool, "a": "int64", "ub": bool, "b": "int64", "score": "float64"})


def _score_tiles(bonus: float, threshold: float):
    """All links between two tiles, or within one."""
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        first, second = key[-2:]
        a, b = pdf[pdf["tile"] == first], pdf[pdf["tile"] == second]
        at_a, at_b = _places(a), _places(b)
        open_, score = _scorer(a, b, bonus, threshold)
        if first == second:
            open_ = np.triu(open_, 1)
        scored = ((i, j, score(i, j)) for i, j in zip(*(x.tolist() for x in np.nonzero(open_))))
        return _pairs([(*min(at_a[i], at_b[j]), *max(at_a[i], at_b[j]), s) for i, j, s in scored if s >= threshold])

    return run


def _claim_tiles(bonus: float, threshold: float):
    """The earliest seed of a tile that each offer of another links to."""
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        seeds = pdf[pdf["seeds"]].sort_values(["unkeyed", "row_ord"])
        others = pdf[~pdf["seeds"]]
        at_a, at_b = _places(seeds), _places(others)
        open_, score = _scorer(seeds, others, bonus, threshold)
        found = []
        for j in range(len(others)):
            for i in np.flatnonzero(open_[:, j]).tolist():
                s = score(i, j)
                if s >= threshold:
                    found.append((*at_a[i], *at_b[j], s))
                    break
        return _pairs(found)

    return run


_PAIRS = "ua boolean, a long, ub boolean, b long, score double"


def _placed(scored: DataFrame) -> DataFrame:
    """Scored pairs, stored as ``a``, ``b``, ``score``."""
    place = lambda unkeyed, row: F.struct(F.col(unkeyed).alias("unkeyed"), F.col(row).alias("row_ord"))
    return materialize(scored.select(place("ua", "a").alias("a"), place("ub", "b").alias("b"), "score"))


def _with_tiles(offers: DataFrame, counted: DataFrame, tile: int, name: str) -> DataFrame:
    """``offers`` with the number of tiles that their block's offers in ``counted`` fill; blocks without any go."""
    tiles = counted.groupBy(*match.BLOCK_KEYS).agg(F.ceil(F.count("*") / tile).cast("int").alias(name)).select(
        F.col("block_category").alias("_bc"), F.col("block_unit").alias("_bu"), name)
    on = F.col("block_category").eqNullSafe(F.col("_bc")) & F.col("block_unit").eqNullSafe(F.col("_bu"))
    return offers.join(tiles, on).drop("_bc", "_bu")


def _tile(tiles: str) -> Column:
    """Tiles go by name, so that equal names are scored once."""
    return F.pmod(F.xxhash64("name_clean"), F.col(tiles)).cast("int")


def _each(tiles: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(tiles) - 1))


def _links(offers: DataFrame, params: Params, tile: int) -> DataFrame:
    """Similar offers of different stores as ``a``, ``b``, ``score``, where ``a`` is listed first."""
    spark = offers.sparkSession
    ship_library(spark)
    dealt = _with_tiles(offers, offers, tile, "tiles").withColumn("tile", _tile("tiles"))
    paired = dealt.withColumn("other", _each("tiles")).select(
        *_OFFER, "at.*", "tile", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"))
    keys = [*match.BLOCK_KEYS, "first", "second"]
    return _placed(paired.repartition(python_parallelism(spark), *keys).groupBy(*keys).applyInPandas(
        _score_tiles(params.brand_bonus, params.fuzzy_threshold), _PAIRS))


def _claims(seeds: DataFrame, others: DataFrame, params: Params, tile: int) -> DataFrame:
    """The earliest of ``seeds`` that each later offer links to, as ``a``, ``b``, ``score``; one row per tile of seeds."""
    spark = seeds.sparkSession
    ship_library(spark)
    sides = [
        _with_tiles(_with_tiles(side, seeds, tile, "rows"), others, tile, "columns").withColumn("seeds", F.lit(side is seeds))
        for side in (seeds, others)
    ]
    keys = [*match.BLOCK_KEYS, "row", "column"]
    columns = [*_OFFER, "at.*", "seeds", "row", "column"]
    paired = sides[0].withColumn("row", _tile("rows")).withColumn("column", _each("columns")).select(*columns).union(
        sides[1].withColumn("column", _tile("columns")).withColumn("row", _each("rows")).select(*columns))
    return _placed(paired.repartition(python_parallelism(spark), *keys).groupBy(*keys).applyInPandas(
        _claim_tiles(params.brand_bonus, params.fuzzy_threshold), _PAIRS))


def _claimed(links: DataFrame) -> DataFrame:
    """Offers ``b`` that an earlier seed claims."""
    live, claimed = links.select("a", "b"), links.select("b").limit(0)
    while not live.isEmpty():
        free = live.select("a").distinct().join(live.select(F.col("b").alias("a")).distinct(), "a", "left_anti")
        gone = materialize(live.join(free, "a", "left_semi").select("b").distinct())
        claimed = claimed.union(gone)
        live = materialize(live.join(gone, "b", "left_anti").join(gone.select(F.col("b").alias("a")), "a", "left_anti"))
    return claimed


def _members(offers: DataFrame, params: Params, tile: int, first: int) -> DataFrame:
    """Claimed offers ``at`` with the ``seed`` that claims them and their score with it."""
    found = offers.select("at", F.col("at").alias("seed"), F.lit(0.0).alias("match_confidence")).limit(0)
    order = Window.partitionBy(*match.BLOCK_KEYS).orderBy("at")
    while not offers.isEmpty():
        front = materialize(offers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= first).drop("place"))
        later = materialize(offers.join(front.select("at"), "at", "left_anti").select(*offers.columns))
        links = _links(front, params, tile)
        claimed = _claimed(links)
        links = links.join(claimed.select(F.col("b").alias("a")), "a", "left_anti").select("a", "b", "score")
        seeds = materialize(front.join(claimed.select(F.col("b").alias("at")), "at", "left_anti").select(*offers.columns))
        links = links.union(_claims(seeds, later, params, tile))
        members = materialize(links.groupBy("b").agg(F.min(F.struct("a", "score")).alias("s")).select(
            F.col("b").alias("at"), F.col("s.a").alias("seed"), F.col("s.score").alias("match_confidence")))
        found = found.union(members)
        offers = materialize(later.join(members, "at", "left_anti"))
        first *= GROWTH
    return found


def large_block_clusters(processed: DataFrame, params: Params = DEFAULT, tile: int = TILE, first: int = FIRST) -> DataFrame:
    """Greedy clusters of the blocks above the cap, as ``match.greedy_fuzzy_clusters`` gives for smaller ones."""
    rows = materialize(_large_block_rows(processed, params))
    offers = materialize(rows.groupBy(*_OFFER).agg(F.min("at").alias("at")))
    members = _members(offers, params, tile, first)
    leading = members.groupBy("seed").agg(F.min(F.struct("at", "match_confidence")).alias("s")).select(
        F.col("seed").alias("at"), "seed", F.col("s.match_confidence").alias("match_confidence"))
    claimed = offers.join(members, "at").select(*(F.col(c).alias(f"_{c}") for c in _OFFER), "seed", "match_confidence")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _OFFER]
    kept = [*match.BLOCK_KEYS, F.col("at.row_ord").alias("row_ord"), F.col("seed.row_ord").alias("seed_row"),
            F.col("seed.unkeyed").alias("seed_unkeyed"), "match_confidence"]
    return rows.join(claimed, same).select(*kept).union(offers.join(leading, "at").select(*kept))


def match_large_blocks(processed: DataFrame, params: Params = DEFAULT, after: int = 0, tile: int = TILE) -> DataFrame:
    """Matched rows of the blocks that :func:`match.match_products` skips for their size.

    Columns are those of the matched layer and ``seed_row``, the row that
    the group began with. Group numbers start at ``after`` + 1; pass the
    number of groups of the matched layer to continue its ids. With a block
    cap of 1 every block is matched here.
    """
    clusters = materialize(large_block_clusters(processed, params, tile))
    ids = match.number_groups(match.exact_keys(processed, params).limit(0), clusters, params, after)
    members = materialize(match.clustered_rows(processed, clusters, ids.select("match_group_id", "seed_row")))
    stats = materialize(match.group_price_stats(members).where(F.col("n_distinct_stores") >= 2))
    return match.with_group_stats(processed, members, stats)
