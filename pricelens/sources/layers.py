"""Stored layers: snapshots under run ids, metric tables, CSV exports and the
partitioned raw layer.

A layer lives under ``<root>/<layer>/run_id=<id>/``. Spark's file committer
writes ``_SUCCESS`` only after every task has committed, so a snapshot
without it (a failed or running write) is never read. Run ids sort in time
order, so the newest committed snapshot is the greatest committed run id,
and reading it prunes every other ``run_id`` partition.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_SUCCESS"
RUN_PREFIX = "run_id="


def new_run_id() -> str:
    """A run id that sorts in time order: UTC time to the microsecond plus a short random tag."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:6]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_runs(spark: SparkSession, layer_dir: str) -> list[str]:
    """Run ids under a layer folder whose write completed, in ascending order."""
    fs, p = _fs(spark, layer_dir)
    if not fs.exists(p):
        return []
    runs = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(RUN_PREFIX):
            marker = st.getPath().suffix("/" + COMMIT_MARKER)
            if fs.exists(marker):
                runs.append(name[len(RUN_PREFIX):])
    return sorted(runs)


def write_snapshot(df: DataFrame, root: str, layer: str, run_id: str) -> str:
    """Write a Snappy Parquet snapshot of a layer under its run id; returns its folder."""
    target = f"{root.rstrip('/')}/{layer}/{RUN_PREFIX}{run_id}"
    df.write.mode("error").option("compression", "snappy").parquet(target)
    return target


def read_latest_snapshot(spark: SparkSession, root: str, layer: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest committed snapshot of a layer, with its run id.

    No committed snapshot gives an empty table with the layer's schema.
    """
    layer_dir = f"{root.rstrip('/')}/{layer}"
    runs = committed_runs(spark, layer_dir)
    full = T.StructType([T.StructField("run_id", T.StringType())] + list(schema.fields))
    if not runs:
        return spark.createDataFrame([], full)
    latest = runs[-1]
    df = spark.read.schema(schema).parquet(f"{layer_dir}/{RUN_PREFIX}{latest}")
    return df.select(F.lit(latest).alias("run_id"), *[F.col(f.name) for f in schema.fields])


def write_tables(tables: dict[str, DataFrame], root: str, run_id: str) -> DataFrame:
    """Write each table under ``<root>/<name>/run_id=<id>`` and return (table_name, rows).

    Row counts are read back from the written files, so they describe what
    was stored. Empty tables are written with their full schema.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        path = write_snapshot(df, root, name, run_id)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType], run_id: str | None = None) -> dict[str, DataFrame]:
    """Read stored tables with their declared schemas, from one run or the newest committed run."""
    out = {}
    for name, schema in schemas.items():
        if run_id is None:
            out[name] = read_latest_snapshot(spark, root, name, schema).drop("run_id")
        else:
            out[name] = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}/{RUN_PREFIX}{run_id}")
    return out


def export_csv(df: DataFrame, target: str, store: str | None = None, overwrite: bool = False) -> DataFrame:
    """CSV copy of a layer (optionally one store) with a header row.

    Quotes inside text are doubled and fields with commas, quotes or line
    breaks are quoted, so a standard CSV reader gets the values back; null
    is an empty field and no byte-order mark is written. Existing output is
    left alone unless ``overwrite``. Returns (store, rows_written, skipped).
    """
    spark = df.sparkSession
    rows = df if store is None else df.where(F.col("store") == store)
    exists = path_exists(spark, target)
    skipped = exists and not overwrite
    written = 0
    if not skipped:
        (
            rows.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("lineSep", "\n").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(target)
        )
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(target).count()
    return spark.createDataFrame([(store, written, skipped)], "store string, rows_written bigint, skipped boolean")


def write_raw_layer(df: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write raw listings partitioned by run, store and city, with helper columns.

    Each row keeps ``_store``, ``_city`` and ``_scraped_at`` copies of its
    partition values. Empty input writes nothing. Returns (store, city,
    rows) for what was written.
    """
    spark = df.sparkSession
    # Kept for the emptiness test and the write, so the input plan runs once.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return spark.createDataFrame([], "store string, city string, rows bigint")
        out = df.withColumns({
            "_store": F.col("store"), "_city": F.col("city"), "_scraped_at": F.col("scraped_at"),
            "run_id": F.lit(run_id),
        })
        target = f"{root.rstrip('/')}/raw"
        # Rebalance on the partition columns: each (store, city) folder gets few
        # files, and AQE still splits a (store, city) holding a large share of rows.
        out.hint("rebalance", "store", "city").write.mode("append").partitionBy("run_id", "store", "city").parquet(target)
    finally:
        df.unpersist()
    back = spark.read.parquet(target).where(F.col("run_id") == run_id)
    return back.groupBy(F.col("_store").alias("store"), F.col("_city").alias("city")).agg(
        F.count(F.lit(1)).alias("rows")
    )
