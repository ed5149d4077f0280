"""Price adjustments by lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjust_prices(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Scale prices by each (store, city) factor, rounded half-even to 2 decimals.

    Pairs without a factor keep their price (factor 1); unit prices are not
    changed. The factor table has at most one row per (store, city), a
    bounded lookup that AQE broadcasts when its measured size allows.
    """
    f = factors.select("store", "city", F.col("factor").cast("double").alias("_f")).dropDuplicates(["store", "city"])
    out = df.join(f, ["store", "city"], "left").withColumn("factor", F.coalesce(F.col("_f"), F.lit(1.0))).drop("_f")
    return out.withColumn("price_adjusted", F.bround(F.col("price") * F.col("factor"), 2))
