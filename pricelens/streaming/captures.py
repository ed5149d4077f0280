"""Incremental extraction of listings from captures as they arrive.

Each micro-batch is a bounded set of newly landed capture files; it is
extracted with the same batch extractors and written to a folder named by
its batch id, replacing anything a failed attempt of that batch left. The
checkpoint records which files each batch id read, so a restarted query
replays an unfinished batch over the same files and the output ends up
with every capture extracted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelens.sources.extract import capture_listings

CAPTURE_SCHEMA = (
    "capture_id bigint, store string, city string, branch string, kind string, pass int, url string, "
    "context string, body string, captured_at timestamp"
)


def start_capture_ingest(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) extraction of captures landing as Parquet files under ``landing``."""
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = capture_listings(batch)
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_extracted(spark: SparkSession, output: str) -> DataFrame:
    """All listing rows extracted so far."""
    return spark.read.parquet(output).drop("batch_id")
