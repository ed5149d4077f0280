"""Incremental ingest: files arriving in waves, a restart in between, and the
final table equal to the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pricelens.operators.offers import OFFER_KEY, current_offers, listed_offers
from pricelens.schemas import CRAWL_FILE
from pricelens.sources.crawl_files import load_raw_listings
from pricelens.sources.extract import capture_listings
from pricelens.streaming.captures import read_extracted, start_capture_ingest
from pricelens.streaming.files import read_ingested, start_crawl_file_ingest
from pricelens.streaming.prices import merge_offers, read_current_prices, start_current_prices


def test_crawl_files_stream_equals_batch(spark, small_dir, scratch_dir):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet").select(*[f.name for f in CRAWL_FILE.fields])
    files = sorted(r[0] for r in listings.select("_source_file").distinct().collect())
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    for wave, chosen in enumerate((files[1::2], files[0::2])):
        for i, name in enumerate(chosen):
            part = listings.where(F.col("_source_file") == name).coalesce(1)
            part.write.parquet(os.path.join(landing, f"w{wave}-{i}-{os.path.basename(name)}"))
        start_crawl_file_ingest(spark, f"{landing}/*", ckpt, out, max_files_per_trigger=3).awaitTermination()
    got = read_ingested(spark, out)
    batch = load_raw_listings(listings)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    # a restart with nothing new adds nothing
    start_crawl_file_ingest(spark, f"{landing}/*", ckpt, out).awaitTermination()
    assert read_ingested(spark, out).count() == batch.count()


def test_capture_stream_equals_batch(spark, small_dir, scratch_dir):
    caps = spark.read.parquet(f"{small_dir}/captures.parquet")
    landing, ckpt, out = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "out"))
    caps.where("capture_id % 2 = 0").repartition(3).write.parquet(os.path.join(landing, "a"))
    start_capture_ingest(spark, f"{landing}/*", ckpt, out, max_files_per_trigger=1).awaitTermination()
    caps.where("capture_id % 2 = 1").repartition(3).write.parquet(os.path.join(landing, "b"))
    start_capture_ingest(spark, f"{landing}/*", ckpt, out, max_files_per_trigger=2).awaitTermination()
    got = read_extracted(spark, out)
    batch = capture_listings(caps)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_current_prices_in_any_order_and_after_a_stop(spark, small_dir, scratch_dir):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet").select(*[f.name for f in CRAWL_FILE.fields])
    landing, ckpt, table = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "table"))
    expected = current_offers(load_raw_listings(listings))
    files = sorted(r[0] for r in listings.select("_source_file").distinct().collect())
    newest, older = files[1::2], [*files[0::2], *files[1::6]]
    for wave, chosen in (("a", newest), ("b", older)):
        part = listings.where(F.col("_source_file").isin(chosen))
        part.repartition(3, "_source_file").write.parquet(os.path.join(landing, wave))
        start_current_prices(spark, f"{landing}/*", ckpt, table, max_files_per_trigger=2).awaitTermination()
        got = read_current_prices(spark, table)
        assert got.count() == got.select(*OFFER_KEY).distinct().count()
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    # A batch that stopped before its commit left rows, but readers don't see them; repeating any batch changes nothing.
    spark.createDataFrame([(0, 99)], "part int, batch int").write.partitionBy("part").parquet(f"{table}/rows/batch=99")
    merge_offers(listed_offers(load_raw_listings(listings)), table, 98)
    merge_offers(listed_offers(load_raw_listings(listings)), table, 98)
    assert sorted(map(str, read_current_prices(spark, table).collect())) == sorted(map(str, expected.collect()))
