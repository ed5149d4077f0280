"""Price cuts and copied prices, from the price of each product in every crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.config import DEFAULT, Params
from pricelens.functions.prices import strict_double
from pricelens.functions.quantiles import exact_quantiles
from pricelens.functions.text import has_key, null_words_to_null
from pricelens.operators.history import crawl_time
from pricelens.session import materialize
from pricelens.sources.crawl_files import SOURCE_FILE, is_checkpoint_file

PRODUCT = ["store", "city", "product_id"]


def valid_crawl_prices(listings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """The first valid price of each (store, city, product id) in every crawl: ``crawl``, ``price``."""
    rows = listings.where(~is_checkpoint_file(F.col(SOURCE_FILE))).select(
        "store", "city", null_words_to_null(F.col("product_id")).alias("product_id"), "row_ord",
        strict_double(F.col("price")).alias("price"), crawl_time(F.col(SOURCE_FILE)).alias("crawl"))
    valid = has_key(F.col("product_id")) & F.col("crawl").isNotNull() & F.col("price").between(params.price_min, params.price_max)
    return rows.where(valid).groupBy(*PRODUCT, "crawl").agg(F.min_by("price", "row_ord").alias("price"))


def find_promotions(prices: DataFrame, min_cut: float = 0.1) -> DataFrame:
    """Runs of crawls in which a product cost at least ``min_cut`` less than its usual price, the median over its crawls.

    Crawls that don't price the product neither count nor break a run.
    ``ended`` says whether a later crawl prices it again.
    """
    product = Window.partitionBy(*PRODUCT)
    cut = F.round(1 - F.col("price") / F.col("usual_price"), 6) >= min_cut
    rows = prices.withColumns({"usual_price": F.median("price").over(product), "latest": F.max("crawl").over(product)}).withColumn("cut", cut)
    runs = rows.withColumn("run", F.count_if(~F.col("cut")).over(product.orderBy("crawl"))).where("cut")
    found = runs.groupBy(*PRODUCT, "run", "usual_price", "latest").agg(
        F.min("crawl").alias("first_crawl"), F.max("crawl").alias("last_crawl"), F.count("*").alias("crawls"), F.min("price").alias("lowest_price"))
    return found.select(*PRODUCT, "first_crawl", "last_crawl", "crawls", "usual_price", "lowest_price",
                        (1 - F.col("lowest_price") / F.col("usual_price")).alias("depth"), (F.col("last_crawl") < F.col("latest")).alias("ended"))


def find_copied_prices(prices: DataFrame) -> DataFrame:
    """How far a store's prices in one city are those of another city times a constant.

    Compares prices of the same product and crawl. ``factor`` is the median
    ratio of city b's price to city a's, ``same_share`` the share of ratios
    within a thousandth of it: near 1 if the prices were copied.
    """
    a = prices.withColumnsRenamed({"city": "city_a", "price": "price_a"})
    b = prices.withColumnsRenamed({"city": "city_b", "price": "price_b"})
    keys = ["store", "city_a", "city_b"]
    ratios = materialize(a.join(b, ["store", "product_id", "crawl"]).where("city_a < city_b").select(
        *keys, (F.col("price_b") / F.col("price_a")).alias("ratio")))
    factors = exact_quantiles(ratios, "ratio", {"factor": 0.5}, keys)
    same = F.round(F.col("ratio") / F.col("factor"), 6).between(0.999, 1.001)
    return ratios.join(factors, keys).groupBy(*keys).agg(F.count("*").alias("pairs"), F.first("factor").alias("factor"),
                                                         F.avg(same.cast("int")).alias("same_share"))
