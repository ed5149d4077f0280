"""Session-level helpers: the shared folder for checkpoints and layers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "pricelens.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local
    session without it gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="pricelens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which layers and metric tables are written."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return shared_dir(spark) + "/pricelens-warehouse"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared folder.

    Used where a result is read more than once and must not be recomputed
    differently (ordering ids) or where a lost executor should not force a
    long recomputation. One columnar write and a pruned, splittable read
    back are cheaper than an RDD checkpoint, which recomputes the plan to
    save it and stores Java-serialised rows.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/pricelens-stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _STAGES.append(path)
    return spark.read.schema(df.schema).parquet(path)


_STAGES: list[str] = []


def release_stages(spark: SparkSession) -> int:
    """Delete the stage tables this process wrote with :func:`materialize`.

    Only folders created here are removed. DataFrames read from them must
    not be used afterwards; returns how many folders were deleted.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    done = 0
    while _STAGES:
        p = jvm.org.apache.hadoop.fs.Path(_STAGES.pop())
        fs = p.getFileSystem(conf)
        if fs.exists(p) and fs.delete(p, True):
            done += 1
    return done


def python_parallelism(spark: SparkSession) -> int:
    """Partitions for Python-heavy stages: at least the shuffle partitions and the cores.

    AQE sizes partitions by bytes, which says little about Python work per
    row, so these stages repartition to this count explicitly.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python on executors (``applyInPandas``,
    ``mapInPandas``, Pandas UDFs) call this first. The package is zipped
    into the shared folder and added with ``addPyFile``, so every executor
    fetches the same copy.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = shared_dir(spark)
    if "://" in folder:
        # A remote file system: Spark serves the archive from the driver instead.
        folder = tempfile.mkdtemp(prefix="pricelens-lib-")
    base = os.path.join(folder.removeprefix("file:"), f"pricelens-lib-{uuid.uuid4().hex}")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Spark SQL settings sized for a given input volume and core count.

    Shuffle partitions aim at ``partition_bytes`` of input each (and at
    least three waves of the cores), scan splits are the same size, and AQE
    coalesces small partitions, splits skewed joins and broadcasts only
    sides measured below the threshold at run time.
    """
    partitions = max(3 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
