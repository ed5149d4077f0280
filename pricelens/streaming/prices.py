"""A table of current prices that is kept up to date as crawl files land.

Every micro-batch is reduced to the newest row of each product and merged with
what the table has for the same stores and cities. Newest wins whatever the
order of arrival, so late, repeated and retried files change nothing that they
shouldn't.

The table is cut into parts by store and city. A batch writes new versions of the parts
it touches, then lists them in ``log``; readers take each part's last listed
version. A batch that stops half-way has listed nothing and is repeated by
the stream's checkpoint. The checkpoint and the table belong together: a new
checkpoint needs a new table. Superseded versions are left for the owner to
remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.offers import OFFER_KEY, OFFER_VALUES, latest_offers, listed_offers
from pricelens.session import materialize
from pricelens.sources.layers import path_exists
from pricelens.streaming.files import crawl_file_stream

PARTS = 256
_ROWS = ("store string, city string, by_id boolean, product_key string, row_ord long, name string, price double, "
         "scraped_at timestamp, product_url string, batch long, part int")


def read_current_prices(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """One row per store, city and product; with ``before``, as the table was before that batch."""
    if not path_exists(spark, f"{table}/log"):
        return spark.createDataFrame([], _ROWS).select(*OFFER_KEY, *OFFER_VALUES)
    log = spark.read.schema("part int, batch long").parquet(f"{table}/log")
    if before is not None:
        log = log.where(F.col("batch") < before)
    # One row per part at most.
    last = log.groupBy("part").agg(F.max("batch").alias("batch"))
    rows = spark.read.schema(_ROWS).parquet(f"{table}/rows")
    return rows.join(F.broadcast(last), ["part", "batch"], "left_semi").select(*OFFER_KEY, *OFFER_VALUES)


def merge_offers(offers: DataFrame, table: str, batch: int) -> None:
    """Merge offers into the table as batch number ``batch``; repeating a batch gives the same table."""
    part = F.pmod(F.hash("store", "city"), F.lit(PARTS)).alias("part")
    fresh = materialize(latest_offers(offers))
    touched = materialize(fresh.select(part).distinct())
    if touched.isEmpty():
        return
    known = read_current_prices(offers.sparkSession, table, batch).select("*", part).join(F.broadcast(touched), "part", "left_semi").drop("part")
    merged = latest_offers(known.unionByName(fresh)).select("*", part)
    merged.repartition("part", "product_key").write.mode("overwrite").partitionBy("part").parquet(f"{table}/rows/batch={batch}")
    # A single file appears at once, which makes it the commit.
    touched.coalesce(1).write.mode("overwrite").parquet(f"{table}/log/batch={batch}")


def start_current_prices(
    spark: SparkSession, landing: str, checkpoint: str, table: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) keeping ``table`` up to date with the crawl files landing under ``landing``."""
    offers = listed_offers(crawl_file_stream(spark, landing, max_files_per_trigger))
    writer = offers.writeStream.foreachBatch(lambda rows, batch: merge_offers(rows, table, batch)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
