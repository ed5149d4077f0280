"""Crawl files: the raw listing table as crawlers wrote it.

Every scraped value is text. Reading keeps it text (ids and barcodes keep
their leading zeros); typing is the cleaning step's job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.ordering import with_global_position
from pricelens.functions.text import has_key, null_words_to_null
from pricelens.schemas import RAW_TEXT, RAW_TEXT_COLUMNS

SOURCE_FILE = "_source_file"
CHECKPOINT_MARK = "ckpt"


def is_checkpoint_file(path: F.Column) -> F.Column:
    """True for crash-recovery checkpoint files, whose rows repeat real crawl files."""
    return path.contains(CHECKPOINT_MARK)


def load_raw_listings(listings: DataFrame) -> DataFrame:
    """Raw listing table from stored crawl rows.

    Drops rows of checkpoint files, drops helper columns (names starting
    with ``_``), turns whole-cell missing-value words into null and keeps
    every other value as text. Columns absent from the input are added as
    null, so the result always has the raw schema.
    """
    rows = listings
    if SOURCE_FILE in listings.columns:
        rows = rows.where(~is_checkpoint_file(F.col(SOURCE_FILE)))
    present = set(rows.columns)
    cols = [F.col("row_ord").cast("bigint").alias("row_ord")]
    for c in RAW_TEXT_COLUMNS:
        v = F.col(c).cast("string") if c in present else F.lit(None).cast("string")
        cols.append(null_words_to_null(v).alias(c))
    return rows.select(*cols)


def union_sources(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _first_line(spark: SparkSession, path: str) -> str:
    """Header line of a text file, read through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return (reader.readLine() or "").lstrip("\ufeff")
    finally:
        reader.close()


def crawl_csv_files(spark: SparkSession, root: str) -> list[str]:
    """CSV crawl files under ``root`` (recursively), checkpoint files left out, in name order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        path = it.next().getPath()
        name = path.getName()
        if name.endswith(".csv") and CHECKPOINT_MARK not in name:
            found.append(path.toString())
    return sorted(found)


def read_crawl_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Crawl CSV files as raw text rows with their file name and listing order.

    Files are grouped by header line and each group is read in one pass with
    its own header, then the groups are unioned by column name: one read of
    files with different column orders would bind columns by position.
    Quoted line breaks stay inside their field; unreadable files are
    skipped. ``row_ord`` follows file name order, then position in the file.
    """
    if not paths:
        return spark.createDataFrame([], RAW_TEXT.add(SOURCE_FILE, "string"))
    groups: dict[str, list[str]] = {}
    for path in sorted(paths):
        groups.setdefault(_first_line(spark, path), []).append(path)
    parts = []
    for files in groups.values():
        df = (
            spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("inferSchema", False).option("encoding", "UTF-8").option("ignoreCorruptFiles", True)
            .csv(files)
        )
        df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
        # A multi-line CSV file is never split, so this id rises with the position in the file.
        parts.append(df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                               F.monotonically_increasing_id().alias("_pos")))
    rows = union_sources(*parts)
    if "row_ord" in rows.columns:
        return rows.drop("_pos")
    return with_global_position(rows, [F.col(SOURCE_FILE), F.col("_pos")], "row_ord").drop("_pos")


def read_raw_dir(spark: SparkSession, root: str) -> DataFrame:
    """Raw listing table of every crawl CSV under ``root``; no files give an empty table."""
    return load_raw_listings(read_crawl_csv(spark, crawl_csv_files(spark, root)))


def layer_report(listings: DataFrame) -> DataFrame:
    """Files and rows per (store, city) of the crawl table, checkpoint files included.

    ``files`` counts distinct source files, ``checkpoint`` how many of those
    are checkpoint files, ``rows`` all rows (repeats counted) and ``share``
    the pair's fraction of all rows.
    """
    per_file = listings.groupBy("store", "city", SOURCE_FILE).agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_file.groupBy("store", "city").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_checkpoint_file(F.col(SOURCE_FILE))).alias("checkpoint"),
        F.sum("_n").alias("rows"),
    )
    total = listings.agg(F.count(F.lit(1))).scalar()
    return pairs.select(
        "store", "city", "files", "checkpoint", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / total).alias("share"),
    )


def merge_crawl_by_id(listings: DataFrame, keep_unkeyed: str = "all", more: tuple[str, ...] = ()) -> DataFrame:
    """First row per product id within each crawl file, with the columns ``more`` besides the usual ones.

    Rows without an id follow ``keep_unkeyed``: ``all`` keeps them,
    ``none`` drops them and ``first`` keeps the first such row per crawl.
    The minimum is a partial aggregate, so a crawl with one very common id
    is combined map-side instead of being sorted in one task.
    """
    if keep_unkeyed not in ("all", "none", "first"):
        raise ValueError("keep_unkeyed must be 'all', 'none' or 'first'")
    cols = ["row_ord", SOURCE_FILE, "store", "city", "product_id", "name", "price", *more]
    keyed = has_key(F.col("product_id"))
    row = F.struct(*[F.col(c) for c in cols])
    firsts = (
        listings.where(keyed).groupBy(SOURCE_FILE, "product_id")
        .agg(F.min_by(row, F.col("row_ord")).alias("_r")).select("_r.*")
    )
    rest = listings.where(~keyed).select(*cols)
    if keep_unkeyed == "none":
        return firsts
    if keep_unkeyed == "first":
        rest = rest.groupBy(SOURCE_FILE).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("row_ord")).alias("_r"))
        rest = rest.select("_r.*")
    return firsts.unionByName(rest)
