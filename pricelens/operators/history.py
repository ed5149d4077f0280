"""Price history across crawls.

The crawl tables hold the same (store, city, product id) in several crawls,
each a file stamped with its crawl time. Deduplication keeps only the
first; these jobs look across crawls instead. Rows are first reduced to one
per (product, crawl), so the window that pairs consecutive crawls sees at
most as many rows per product as there are crawls, however often a product
repeats inside a crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.config import DEFAULT, Params
from pricelens.functions.prices import strict_double
from pricelens.functions.text import clean_name, has_key, null_words_to_null
from pricelens.operators.clean import parse_utc_timestamp
from pricelens.sources.crawl_files import SOURCE_FILE, is_checkpoint_file

# Crawl time stamped into a crawl file name: <store>_<city>_<yyyyMMddTHHmmss>[_ckpt].csv
CRAWL_STAMP = r"_([0-9]{8}T[0-9]{6})(?:_ckpt)?\.[A-Za-z]+$"


def crawl_time(path: Column) -> Column:
    """UTC time of a crawl, from its file name; null when the name carries no stamp."""
    stamp = F.regexp_extract(path, CRAWL_STAMP, 1)
    return F.when(stamp != "", F.to_timestamp(F.concat(stamp, F.lit("Z")), "yyyyMMdd'T'HHmmssX"))


def crawl_prices(listings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per (store, city, product id, crawl): the first listed price of that crawl.

    Checkpoint files and rows without an id are left out; prices are typed
    strictly and kept only within the valid bounds.
    """
    rows = listings.where(~is_checkpoint_file(F.col(SOURCE_FILE)) & has_key(F.col("product_id")))
    price = strict_double(F.col("price"))
    rows = rows.select(
        "store", "city", "product_id", "row_ord", crawl_time(F.col(SOURCE_FILE)).alias("crawl_at"),
        F.when(price.between(params.price_min, params.price_max), price).alias("price"),
    ).where(F.col("crawl_at").isNotNull())
    return rows.groupBy("store", "city", "product_id", "crawl_at").agg(
        F.min_by("price", "row_ord").alias("price")
    )


def crawl_price_changes(listings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Price change of each product between consecutive crawls of its store and city.

    One row per product and crawl that has an earlier crawl, with both
    prices present: the crawl time, price, previous crawl time and price,
    absolute and relative change.
    """
    per_crawl = crawl_prices(listings, params)
    w = Window.partitionBy("store", "city", "product_id").orderBy("crawl_at")
    paired = per_crawl.select(
        "*", F.lag("crawl_at").over(w).alias("previous_crawl_at"), F.lag("price").over(w).alias("previous_price")
    )
    change = F.col("price") - F.col("previous_price")
    return paired.where(F.col("price").isNotNull() & F.col("previous_price").isNotNull()).select(
        "store", "city", "product_id", "crawl_at", "price", "previous_crawl_at", "previous_price",
        change.alias("change"), F.when(F.col("previous_price") != 0, change / F.col("previous_price")).alias("change_pct"),
    )


def late_rows_by_crawl(listings: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per crawl file: rows, rows with a readable time, and rows scraped long before the crawl.

    A row is late when its scrape time is more than ``late_after_hours``
    before the crawl time in its file name. Checkpoint files are left out.
    """
    rows = listings.where(~is_checkpoint_file(F.col(SOURCE_FILE)))
    at = parse_utc_timestamp(F.col("scraped_at"))
    crawl = crawl_time(F.col(SOURCE_FILE))
    late = at < crawl - F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    per_file = rows.groupBy(SOURCE_FILE, "store", "city").agg(
        F.min(crawl).alias("crawl_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(at).alias("timed_rows"),
        F.count_if(late).alias("late_rows"),
    )
    return per_file.withColumn("late_share", F.col("late_rows") / F.col("rows")).withColumnRenamed(SOURCE_FILE, "source_file")


def assortment_changes(listings: DataFrame) -> DataFrame:
    """Per crawl of a store and city: products listed, new, back again and gone.

    A product is known by its id or, without one, by its cleaned name; rows
    with neither and files without a crawl time are left out. ``returned``
    products were seen before, but not in the crawl just before, and
    ``dropped`` ones were in that crawl and are missing here.
    """
    name = clean_name(null_words_to_null(F.col("name")))
    pid = null_words_to_null(F.col("product_id"))
    product = F.when(has_key(pid), F.struct(F.lit("id").alias("by"), pid.alias("value"))).when(
        name != "", F.struct(F.lit("name").alias("by"), name.alias("value")))
    listed = listings.where(~is_checkpoint_file(F.col(SOURCE_FILE))).select(
        "store", "city", crawl_time(F.col(SOURCE_FILE)).alias("crawl_time"), product.alias("product")
    ).where("crawl_time is not null and product is not null").distinct()
    earlier = Window.partitionBy("store", "city", "product").orderBy("crawl_time")
    # From here on there is one row per crawl and earlier crawl, however many products a store has.
    seen = listed.withColumn("last_seen", F.lag("crawl_time").over(earlier)).groupBy(
        "store", "city", "crawl_time", "last_seen").agg(F.count(F.lit(1)).alias("n"))
    crawls = Window.partitionBy("store", "city").orderBy("crawl_time")
    before = seen.groupBy("store", "city", "crawl_time").agg(F.sum("n").alias("products")).withColumns({
        "crawl_before": F.lag("crawl_time").over(crawls), "products_before": F.lag("products", 1, 0).over(crawls)})
    stayed = F.coalesce(F.sum(F.when(F.col("last_seen") == F.col("crawl_before"), F.col("n"))), F.lit(0))
    added = F.coalesce(F.sum(F.when(F.col("last_seen").isNull(), F.col("n"))), F.lit(0))
    return seen.join(before, ["store", "city", "crawl_time"]).groupBy(
        "store", "city", "crawl_time", "products", "products_before").agg(added.alias("added"), stayed.alias("stayed")).select(
        "store", "city", "crawl_time", "products", "added", (F.col("products") - F.col("added") - F.col("stayed")).alias("returned"),
        (F.col("products_before") - F.col("stayed")).alias("dropped"))
