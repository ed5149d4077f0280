"""Current offers: the newest price of each product per store and city, and what a basket of them costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.config import DEFAULT, Params
from pricelens.functions.text import clean_name, has_key
from pricelens.operators.clean import coerce_types
from pricelens.session import materialize

OFFER_KEY = ["store", "city", "by_id", "product_key"]
OFFER_VALUES = ["row_ord", "name", "price", "scraped_at", "product_url"]


def latest_offers(offers: DataFrame, values: Sequence[str] = OFFER_VALUES) -> DataFrame:
    """The newest row of each product: latest scrape time, then greatest ``row_ord``; rows without a time are oldest.

    The result is the same for any order of the rows and for repeated rows, so
    offers can be reduced in parts and the parts again. Only the named
    ``values`` are returned and moved.
    """
    newest = F.max_by(F.struct(*values), F.struct("scraped_at", "row_ord"))
    return offers.groupBy(*OFFER_KEY).agg(newest.alias("o")).select(*OFFER_KEY, "o.*")


def listed_offers(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Raw listings with a valid price as offers of a product.

    A product is known by its id (``by_id``) or, without one, by its cleaned
    name; rows with neither are left out.
    """
    by_id, name = has_key(F.col("product_id")), clean_name(F.col("name"))
    rows = coerce_types(raw).withColumns({"by_id": by_id, "product_key": F.when(by_id, F.col("product_id")).when(name != "", name)})
    return rows.where(F.col("product_key").isNotNull() & F.col("price").between(params.price_min, params.price_max)).select(*OFFER_KEY, *OFFER_VALUES)


def current_offers(raw: DataFrame, params: Params = DEFAULT, values: Sequence[str] = OFFER_VALUES) -> DataFrame:
    """Current price of each product per store and city."""
    return latest_offers(listed_offers(raw, params), values)


def grouped_offers(offers: DataFrame, matched: DataFrame) -> DataFrame:
    """Offers with the match group of their product: columns ``city``, ``store``, ``match_group_id``, ``price``.

    Products without an id take the group of the first matched row of the same
    store and name. Offers without a group are left out.
    """
    by_id = has_key(F.col("product_id"))
    groups = matched.select("store", by_id.alias("by_id"), F.when(by_id, F.col("product_id")).otherwise(F.col("name_clean")).alias("product_key"),
                            "row_ord", "match_group_id")
    groups = groups.groupBy("store", "by_id", "product_key").agg(F.min_by("match_group_id", "row_ord").alias("match_group_id"))
    return offers.join(groups, ["store", "by_id", "product_key"]).select("city", "store", "match_group_id", "price")


def basket_costs(grouped: DataFrame) -> DataFrame:
    """What a city's basket costs at each store or pair of stores, against buying each product where it is cheapest.

    The basket holds the match groups that at least two stores of the city
    offer. A pair's products and costs are the sums of its two stores less
    what both of them count: of a product that both offer, the dearer price.
    So only products that two stores share make a row for the pair.
    """
    lowest = grouped.groupBy("city", "match_group_id", "store").agg(F.min("price").alias("price"))
    market = lowest.groupBy("city", "match_group_id").agg(F.count("*").alias("stores"), F.min("price").alias("best")).where("stores > 1")
    basket = materialize(lowest.join(market.drop("stores"), ["city", "match_group_id"]))
    sums = [F.count("*").alias("products"), F.sum("price").alias("cost"), F.sum("best").alias("best_cost")]
    single = materialize(basket.groupBy("city", "store").agg(*sums))
    a = basket.withColumnsRenamed({"store": "store_a", "price": "price_a"})
    b = basket.drop("best").withColumnsRenamed({"store": "store_b", "price": "price_b"})
    shared = a.join(b, ["city", "match_group_id"]).where("store_a < store_b").withColumn("price", F.greatest("price_a", "price_b")).groupBy(
        "city", "store_a", "store_b").agg(*sums).withColumnsRenamed({"products": "n", "cost": "c", "best_cost": "m"})
    first, second = (single.withColumnsRenamed({"store": f"store_{s}", "products": f"n_{s}", "cost": f"c_{s}", "best_cost": f"m_{s}"}) for s in "ab")
    pairs = first.join(second, "city").where("store_a < store_b").join(shared, ["city", "store_a", "store_b"], "left").select(
        "city", "store_a", "store_b", *((F.col(f"{x}_a") + F.col(f"{x}_b") - F.coalesce(x, F.lit(0))).alias(name)
                                        for x, name in (("n", "products"), ("c", "cost"), ("m", "best_cost"))))
    every = pairs.unionByName(single.select("city", F.col("store").alias("store_a"), F.col("store").alias("store_b"), "products", "cost", "best_cost"))
    size = market.groupBy("city").agg(F.count("*").alias("size"))
    extra = F.round(F.col("cost") / F.col("best_cost") - 1, 4)
    return every.join(size, "city").select("city", "store_a", "store_b", "products", (F.col("products") / F.col("size")).alias("basket_share"),
                                           "cost", "best_cost", F.greatest(extra, F.lit(0.0)).alias("extra_share"))
