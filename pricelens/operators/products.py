"""One catalogue of products across stores, cities and crawls, and what their pack sizes cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.graph import least_linked
from pricelens.functions.sizes import without_sizes
from pricelens.functions.text import clean_brand, clean_name, block_category, has_key, strip_ws
from pricelens.session import materialize


def link_products(raw: DataFrame) -> DataFrame:
    """Which product each listing is of: ``row_ord``, ``product``, the least ``row_ord`` of all its listings.

    Listings are of the same product if they share a store and product id or a
    barcode, or if other listings link them so. Those with neither are left
    out. Every id and barcode stands for its first listing, so links are made
    between two numbers and a common barcode costs no more than a rare one.
    """
    code = strip_ws(F.col("barcode"))
    rows = materialize(raw.select("row_ord", "store", F.when(has_key(F.col("product_id")), F.col("product_id")).alias("id"),
                                  F.when(code != "", code).alias("code")).where("id is not null or code is not null"))
    by_id = rows.where("id is not null").groupBy("store", "id").agg(F.min("row_ord").alias("a"))
    by_code = rows.where("code is not null").groupBy("code").agg(F.min("row_ord").alias("b"))
    placed = materialize(rows.join(by_id, ["store", "id"], "left").join(by_code, "code", "left").select("row_ord", "a", "b"))
    least = least_linked(placed.where("a is not null and b is not null").select("a", "b").distinct())
    return placed.withColumn("node", F.coalesce("a", "b")).join(least, "node", "left").select("row_ord", F.coalesce("least", "node").alias("product"))


def product_master(raw: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per product of :func:`link_products`, described by its most frequent name, brand and category.

    ``listings`` counts its rows, ``stores`` and ``barcodes`` their distinct
    values. Ties go to the first value in code point order; a value that no row
    has is null.
    """
    values = {"store": F.col("store"), "barcode": strip_ws(F.col("barcode")), "name": clean_name(F.col("name")),
              "brand": clean_brand(F.col("brand")), "category": block_category(F.col("category"))}
    each = F.explode(F.create_map(*(x for kind, v in values.items() for x in (F.lit(kind), v)))).alias("kind", "value")
    counted = raw.join(linked, "row_ord").select("product", each).groupBy("product", "kind", "value").agg(F.count("*").alias("n"))
    given = F.col("value").isNotNull() & (F.col("value") != "")

    def distinct(kind: str):
        return F.count_if(given & (F.col("kind") == kind))

    def usual(kind: str):
        return F.min(F.when(given & (F.col("kind") == kind), F.struct((-F.col("n")).alias("n"), "value")))["value"].alias(kind)

    # Each listing has one value of every kind, so one kind counts them.
    listings = F.sum(F.when(F.col("kind") == "store", F.col("n"))).alias("listings")
    return counted.groupBy("product").agg(listings, distinct("store").alias("stores"), distinct("barcode").alias("barcodes"),
                                          *map(usual, ("name", "brand", "category")))


def pack_size_savings(processed: DataFrame) -> DataFrame:
    """Unit prices of the same product in different sizes at one store, against its smallest pack.

    A product is a name without its size. ``unit_price`` is the lowest price of
    a size in any city, per 100 g or ml; ``saving`` is the share by which it is
    below that of the smallest size, negative if the larger pack is dearer.
    """
    large = F.col("unit").isin("kg", "L")
    size = F.round(F.col("quantity") * F.when(large, 1000).otherwise(1), 3)
    rows = processed.where(F.col("price").isNotNull() & F.col("unit").isin("g", "kg", "ml", "L")).select(
        "store", without_sizes(F.col("name_clean")).alias("product"), F.when(F.col("unit").isin("g", "kg"), "g").otherwise("ml").alias("measure"),
        size.alias("size"), "price").where("size > 0 and product != ''")
    packs = rows.groupBy("store", "product", "measure", "size").agg((F.min("price") / F.col("size") * 100).alias("unit_price"))
    same = Window.partitionBy("store", "product", "measure")
    smallest = F.first("unit_price").over(same.orderBy("size"))
    return packs.withColumns({"sizes": F.count("*").over(same), "saving": 1 - F.col("unit_price") / smallest}).where("sizes > 1").drop("sizes")
