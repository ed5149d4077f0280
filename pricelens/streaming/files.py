"""Incremental loading of crawl files as they land.

A file-source stream over the landing folder picks up each new file once;
the checkpoint folder records which files each micro-batch read, and the
Parquet sink's commit log makes the output exactly-once across restarts,
including a stop in the middle of a batch. Rows keep ``row_ord``, so
listing order does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.schemas import CRAWL_FILE
from pricelens.sources.crawl_files import CHECKPOINT_MARK, load_raw_listings


def crawl_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming raw listings from Parquet crawl files landing under ``landing``.

    Checkpoint files are skipped by their landed file name and by the crawl
    file name they carry.
    """
    reader = spark.readStream.schema(CRAWL_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(landing)
    rows = rows.where(~F.col("_metadata.file_path").contains(CHECKPOINT_MARK))
    return load_raw_listings(rows.select(*[f.name for f in CRAWL_FILE.fields]))


def start_crawl_file_ingest(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the ingest of landed crawl files into ``output``."""
    writer = (
        crawl_file_stream(spark, landing, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Rows committed by the ingest so far (the sink's log hides uncommitted files)."""
    return spark.read.parquet(output)
