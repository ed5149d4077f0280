"""How well matching works, with barcodes as the truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.match import EXACT, FUZZY


def _store_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of pairs of rows with equal ``keys`` from different stores, counted without making them."""
    n = F.col("n").cast("decimal(18,0)")
    per_store = rows.groupBy(*keys, "store").agg(F.count(F.lit(1)).alias("n"))
    return per_store.groupBy(*keys).agg(((F.sum(n) * F.sum(n) - F.sum(n * n)) / 2).cast("long").alias("pairs"))


def match_accuracy(processed: DataFrame, matched: DataFrame) -> DataFrame:
    """Precision and recall of match groups over pairs of listings from different stores.

    Rows with a barcode count. A pair is true if its barcodes are equal as
    text, and matched if both rows are in one group. Returns a row for each
    matching method and one for ``all``; a ratio without pairs is null.
    """
    coded = lambda df: df.where("store is not null and trim(barcode) != ''")
    true = _store_pairs(coded(processed), "barcode").agg(F.coalesce(F.sum("pairs"), F.lit(0))).scalar()
    grouped = coded(matched)
    zero = F.lit(0).cast("long")
    counts = (
        processed.sparkSession.createDataFrame([(EXACT, 0, 0), (FUZZY, 0, 0)], "match_method string, matched long, correct long")
        .union(_store_pairs(grouped, "match_group_id", "match_method").select("match_method", "pairs", zero))
        .union(_store_pairs(grouped, "match_group_id", "match_method", "barcode").select("match_method", zero, "pairs"))
        .select(F.explode(F.array("match_method", F.lit("all"))).alias("method"), "matched", "correct")
        .groupBy("method").agg(F.sum("matched").alias("matched_pairs"), F.sum("correct").alias("correct_pairs"))
        .withColumn("true_pairs", true)
    )
    share = lambda of: F.when(F.col(of) > 0, F.col("correct_pairs") / F.col(of))
    return counts.select("method", "true_pairs", "matched_pairs", "correct_pairs",
                         share("matched_pairs").alias("precision"), share("true_pairs").alias("recall"))
