"""Weekly prices of single products, and what they say about categories and stores.

Comparisons only use products that are priced in both of two successive weeks,
so a changing range doesn't look like changing prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.config import DEFAULT, Params
from pricelens.functions.prices import strict_double
from pricelens.functions.text import block_category, has_key
from pricelens.operators.correlate import pearson
from pricelens.operators.history import crawl_time
from pricelens.session import materialize
from pricelens.sources.crawl_files import SOURCE_FILE, is_checkpoint_file, merge_crawl_by_id

PRODUCT = ["store", "city", "product_id"]


def weekly_prices(listings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per product and week (starting Monday) in which a crawl priced it.

    A product is a (store, city, product id). ``level`` is the mean logarithm of
    its prices in the week's crawls, ``change`` its difference to the week
    before, null if the product had no price then. ``category`` is the
    product's first category in listing order, trimmed and in lower case.
    """
    first = merge_crawl_by_id(listings.where(~is_checkpoint_file(F.col(SOURCE_FILE)) & has_key(F.col("product_id"))), "none", ("category",))
    label = block_category(F.col("category"))
    rows = first.select(*PRODUCT, "row_ord", strict_double(F.col("price")).alias("price"), F.when(label != "", label).alias("category"),
                        F.date_trunc("week", crawl_time(F.col(SOURCE_FILE))).cast("date").alias("week"))
    rows = rows.where(F.col("price").between(params.price_min, params.price_max) & F.col("week").isNotNull())
    weeks = rows.groupBy(*PRODUCT, "week").agg(F.avg(F.log("price")).alias("level"), F.min(
        F.when(F.col("category").isNotNull(), F.struct("row_ord", "category"))).alias("labelled"))
    product = Window.partitionBy(*PRODUCT)
    before = product.orderBy("week")
    change = F.when(F.lag("week").over(before) == F.date_sub("week", 7), F.col("level") - F.lag("level").over(before))
    return weeks.select(*PRODUCT, "week", F.min("labelled").over(product)["category"].alias("category"), "level", change.alias("change"))


def category_inflation(weekly: DataFrame) -> DataFrame:
    """Chained price index per category and, as category '', of all products together.

    Every week from the first to the last of ``weekly`` has a row:
    ``products`` priced in it and the week before, ``change``, the geometric
    mean of their price ratios, and ``price_index``, 100 in the first week and
    multiplied by each change. A week without such products keeps the index.
    """
    weekly = materialize(weekly.select("category", "week", "change"))
    labelled = weekly.where("category is not null")
    both = labelled.unionByName(weekly.withColumn("category", F.lit("")))
    moves = both.groupBy("category", "week").agg(F.count("change").alias("products"), F.avg("change").alias("move"))
    calendar = weekly.agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias("week"))
    # One row per category and week: both are few.
    grid = moves.select("category").distinct().crossJoin(F.broadcast(calendar)).join(moves, ["category", "week"], "left")
    move = F.coalesce("move", F.lit(0.0))
    chain = F.sum(move).over(Window.partitionBy("category").orderBy("week"))
    return grid.select("category", "week", F.coalesce("products", F.lit(0)).alias("products"), F.exp(move).alias("change"),
                       (100 * F.exp(chain)).alias("price_index"))


def price_followers(weekly: DataFrame, matched: DataFrame) -> DataFrame:
    """How one store's weekly price moves go with another's a week later, on the same products.

    A store's move is the mean change of its products in a city and match
    group. Returns per ordered pair of stores ``n``, the moves of the leader
    that the follower has one after, and their Pearson correlation ``r``, null for
    fewer than two moves or if either side never varies. Pairs are made within
    a match group and city, of which each store has one move a week.
    """
    groups = matched.where(has_key(F.col("product_id"))).groupBy("store", "product_id").agg(F.min("match_group_id").alias("match_group_id"))
    moves = materialize(weekly.where("change is not null").join(groups, ["store", "product_id"]).groupBy(
        "store", "city", "match_group_id", "week").agg(F.round(F.avg("change"), 9).alias("move")))
    led = moves.select(F.col("store").alias("leader"), "city", "match_group_id", F.date_add("week", 7).alias("week"), F.col("move").alias("x"))
    pairs = led.join(moves.withColumnsRenamed({"store": "follower", "move": "y"}), ["city", "match_group_id", "week"]).where("leader != follower")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return pairs.groupBy("leader", "follower").agg(F.count("*").alias("n"), F.when(varies, pearson(F.col("y"), F.col("x"))).alias("r"))
