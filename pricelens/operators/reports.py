"""Reporting queries behind the price dashboards, returned as tables.

Top-k results use ``orderBy(...).limit(k)``, which Spark plans as a
distributed top-k (each partition keeps k rows). Global cut-offs such as
the 97th percentile are scalar subqueries. Histogram bins are generated
from a small range and left-joined to the counts, so empty bins appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.ordering import with_global_position
from pricelens.functions.quantiles import exact_quantiles
from pricelens.functions.text import has_key

GID = "match_group_id"

REPRESENTATIVE_COLUMNS = [
    "match_group_id", "row_ord", "name", "category", "store", "group_cv", "group_spread_ratio",
    "group_price_range", "group_min_price", "group_max_price",
]


def _unkeyed() -> Column:
    return ~has_key(F.col("product_id"))


def overview_counts(processed: DataFrame, matched: DataFrame) -> DataFrame:
    """Processed listings, stores, cities, matched rows and match groups, as one row."""
    p = processed.agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("store").alias("stores"),
        F.count_distinct("city").alias("cities"),
    )
    m = matched.agg(F.count(F.lit(1)).alias("matched_rows"), F.count_distinct(GID).alias("groups"))
    return p.select(
        "listings", "stores", "cities", m.select("matched_rows").scalar().alias("matched_rows"),
        m.select("groups").scalar().alias("groups"),
    )


def listings_by(processed: DataFrame, dim: str, ascending: bool) -> DataFrame:
    """Rows per non-null value of ``dim`` and their share of all rows."""
    total = processed.agg(F.count(F.lit(1))).scalar()
    counts = processed.where(F.col(dim).isNotNull()).groupBy(dim).agg(F.count(F.lit(1)).alias("rows"))
    order = F.col("rows").asc() if ascending else F.col("rows").desc()
    return counts.select(dim, "rows", (F.col("rows") / total).alias("share")).orderBy(order, F.col(dim))


def listings_by_store(processed: DataFrame) -> DataFrame:
    """Listings per store, fewest first."""
    return listings_by(processed, "store", ascending=True)


def listings_by_city(processed: DataFrame) -> DataFrame:
    """Listings per city, most first."""
    return listings_by(processed, "city", ascending=False)


def group_representatives(matched: DataFrame) -> DataFrame:
    """First row of each match group in listing order, with the group statistics.

    ``min_by`` keyed on (id missing, row_ord) is a partial aggregate, so a
    very large group is reduced map-side. ``_unkeyed`` is kept for ordering
    and ``group_n_stores`` for competition reports.
    """
    cols = [c for c in REPRESENTATIVE_COLUMNS if c != GID] + ["group_n_stores"]
    first = matched.groupBy(GID).agg(
        F.min_by(F.struct(_unkeyed().alias("_unkeyed"), *cols), F.struct(_unkeyed(), F.col("row_ord"))).alias("_r")
    )
    return first.select(GID, "_r.*")


def dispersion_kpis(reps: DataFrame) -> DataFrame:
    """Group count and mean variation, spread ratio and price range over groups."""
    return reps.agg(
        F.count(F.lit(1)).alias("groups"), F.avg("group_cv").alias("mean_cv"),
        F.avg("group_spread_ratio").alias("mean_spread_ratio"), F.avg("group_price_range").alias("mean_price_range"),
    )


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins 1..bins from the minimum to the maximum of ``col``.

    The maximum goes into the last bin and equal values all fall into bin
    1. Empty bins are included; no values give no rows.
    """
    spark = values.sparkSession
    rng = values.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n"))).scalar()
    width = (rng["hi"] - rng["lo"]) / bins
    b = F.when(width > 0, F.least(F.floor((F.col(col) - rng["lo"]) / width) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = values.where(F.col(col).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(rng["n"] > 0)
    return grid.join(counts, "bin", "left").select(
        "bin",
        (rng["lo"] + (F.col("bin") - 1) * width).alias("lower"),
        (rng["lo"] + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def trimmed_histogram(reps: DataFrame, measure: str = "group_spread_ratio", bins: int = 50, quantile: float = 0.97) -> DataFrame:
    """Histogram of a group measure strictly below its quantile, with the trimmed mean."""
    if measure not in ("group_spread_ratio", "group_cv"):
        raise ValueError("measure must be 'group_spread_ratio' or 'group_cv'")
    vals = reps.where(F.col(measure).isNotNull()).select(F.col(measure).alias("v"))
    cut = exact_quantiles(vals, "v", {"cut": quantile}).scalar()
    kept = vals.where(F.col("v") < cut)
    mean = kept.agg(F.avg("v")).scalar()
    return equal_width_histogram(kept, "v", bins).withColumn("trimmed_mean", mean).orderBy("bin")


def most_dispersed_groups(reps: DataFrame, k: int = 12) -> DataFrame:
    """Top k groups by variation, ties in listing order of their first row."""
    return (
        reps.where(F.col("group_cv").isNotNull())
        .orderBy(F.col("group_cv").desc(), F.col("_unkeyed"), F.col("row_ord"))
        .limit(k)
        .select(GID, "name", "category", "group_cv", "group_min_price", "group_max_price", "group_price_range",
                "group_spread_ratio")
    )


def category_dispersion(matched: DataFrame, k: int = 18, min_values: int = 5) -> DataFrame:
    """Categories with the highest mean group variation over rows, with at least ``min_values`` values."""
    per = matched.groupBy("category").agg(F.avg("group_cv").alias("mean_cv"), F.count("group_cv").alias("values"))
    return per.where(F.col("values") >= min_values).orderBy(F.col("mean_cv").desc(), "category").limit(k)


def category_leader_matrix(cat_ldi: DataFrame, k: int = 20) -> DataFrame:
    """Store by category matrix of category leader dominance; gaps are 0.

    The k categories carried by the most stores (ties by name) become the
    columns; only those k labels are collected for the pivot.
    """
    top = (
        cat_ldi.groupBy("category").agg(F.count_distinct("store").alias("_stores"))
        .orderBy(F.col("_stores").desc(), "category").limit(k)
    )
    labels = [r[0] for r in top.select("category").collect()]
    rows = cat_ldi.join(top.select("category"), "category", "left_semi")
    return rows.groupBy("store").pivot("category", labels).agg(F.first("cat_ldi")).fillna(0.0).orderBy("store")


def dispersion_by_competition(reps: DataFrame) -> DataFrame:
    """Mean group variation by the number of priced rows in the group."""
    return reps.groupBy("group_n_stores").agg(F.count(F.lit(1)).alias("groups"), F.avg("group_cv").alias("mean_cv"))


def city_price_summary(processed: DataFrame) -> DataFrame:
    """Priced rows, mean and median price per city."""
    return processed.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count("price").alias("priced"), F.avg("price").alias("mean_price"), F.median("price").alias("median_price")
    )


def city_price_distribution(processed: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Box statistics of prices per city, for prices up to the global quantile."""
    cap = exact_quantiles(processed, "price", {"cap": quantile}).scalar()
    rows = processed.where(F.col("city").isNotNull() & (F.col("price") <= cap))
    return rows.groupBy("city").agg(
        F.count("price").alias("n"), F.min("price").alias("min_price"), F.percentile("price", 0.25).alias("q1"),
        F.median("price").alias("median_price"), F.percentile("price", 0.75).alias("q3"), F.max("price").alias("max_price"),
    )


def chain_by_city(processed: DataFrame, store: str, category: str | None = None) -> DataFrame:
    """One chain's priced rows and mean price per city, optionally within one category."""
    rows = processed.where((F.col("store") == store) & F.col("price").isNotNull() & F.col("city").isNotNull())
    if category is not None:
        rows = rows.where(F.col("category") == category)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("priced"), F.avg("price").alias("mean_price"))


def price_cap(processed: DataFrame, quantile: float = 0.99) -> Column:
    """Default explore cap: the floor of the price quantile, as a scalar subquery."""
    return exact_quantiles(processed, "price", {"cap": quantile}).select(F.floor("cap")).scalar()


def explore_facets(processed: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Sorted distinct stores, cities and categories, and the price cap."""
    vals = processed.select(F.inline(F.array(
        F.struct(F.lit("store").alias("facet"), F.col("store").alias("value")),
        F.struct(F.lit("city").alias("facet"), F.col("city").alias("value")),
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
    ))).where(F.col("value").isNotNull()).distinct().withColumn("cap", F.lit(None).cast("bigint"))
    cap = exact_quantiles(processed, "price", {"cap": quantile}).select(
        F.lit("price_cap").alias("facet"), F.lit(None).cast("string").alias("value"), F.floor("cap").alias("cap")
    )
    return vals.unionByName(cap).orderBy("facet", "value")


EXPLORE_COLUMNS = [
    "row_ord", "store", "city", "name", "brand", "category", "price", "quantity", "unit", "price_per_unit",
    "in_stock", "product_url",
]


def explore_filter(
    processed: DataFrame, stores: Sequence[str] = (), cities: Sequence[str] = (),
    categories: Sequence[str] = (), cap: float | Column | None = None,
) -> DataFrame:
    """Rows in every given list (empty lists do not filter) with price at most ``cap``."""
    rows = processed
    for col, values in (("store", stores), ("city", cities), ("category", categories)):
        if values:
            rows = rows.where(F.col(col).isin(list(values)))
    if cap is not None:
        rows = rows.where(F.col("price") <= cap)
    else:
        rows = rows.where(F.col("price").isNotNull())
    return rows


def explore_listings(
    processed: DataFrame, stores: Sequence[str] = (), cities: Sequence[str] = (),
    categories: Sequence[str] = (), cap: float | Column | None = None, limit: int = 5000,
) -> DataFrame:
    """The first ``limit`` filtered rows in listing order."""
    rows = explore_filter(processed, stores, cities, categories, cap)
    return rows.orderBy(_unkeyed(), F.col("row_ord")).limit(limit).select(*EXPLORE_COLUMNS)


def explore_summary(
    processed: DataFrame, stores: Sequence[str] = (), cities: Sequence[str] = (),
    categories: Sequence[str] = (), cap: float | Column | None = None, bins: int = 60,
) -> DataFrame:
    """Count, mean, median, distinct stores and a price histogram of the whole selection."""
    rows = explore_filter(processed, stores, cities, categories, cap)
    s = rows.agg(F.struct(
        F.count(F.lit(1)).alias("rows"), F.avg("price").alias("mean_price"), F.median("price").alias("median_price"),
        F.count_distinct("store").alias("stores"),
    )).scalar()
    hist = equal_width_histogram(rows.select("price"), "price", bins)
    return hist.select(
        "bin", "lower", "upper", "count", s["rows"].alias("rows"), s["mean_price"].alias("mean_price"),
        s["median_price"].alias("median_price"), s["stores"].alias("stores"),
    ).orderBy("bin")


RANK_MEASURES = {
    "avg_category_price_index": True,
    "price_leadership_freq": False,
    "price_volatility_score": True,
    "median_price_deviation": True,
    "ldi": False,
}


def store_rankings(scorecard: DataFrame, by: str = "avg_category_price_index") -> DataFrame:
    """(store, city) ranked by a scorecard measure, or stores by ``ldi`` of the leader dominance table.

    Leadership and dominance are ranked descending, others ascending, nulls
    last. A table without cities has null ones in the result.
    """
    if by not in RANK_MEASURES:
        raise ValueError(f"by must be one of {sorted(RANK_MEASURES)}")
    v = F.col("value")
    order = [v.asc_nulls_last() if RANK_MEASURES[by] else v.desc_nulls_last(), F.col("store"), F.col("city")]
    city = F.col("city") if "city" in scorecard.columns else F.lit(None).cast("string").alias("city")
    ranked = with_global_position(scorecard.select("store", city, F.col(by).alias("value")), order, "rank")
    return ranked.select("store", "city", "value", F.col("rank").cast("int").alias("rank")).orderBy("rank")


def approx_price_quantiles(
    processed: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.95, 0.97, 0.99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate global price quantiles with a bounded rank error, and the exact count.

    ``percentile_approx`` keeps a fixed-size sketch per partition and merges
    them, so memory does not grow with the data.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = [float(p) for p in probabilities]
    row = processed.agg(
        F.percentile_approx("price", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v"),
        F.count("price").alias("n"),
    )
    values = F.coalesce(F.col("_v").cast("array<double>"), F.array_repeat(F.lit(None).cast("double"), len(probs)))
    return row.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), values.alias("v"))), "n"
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("value"), "n")
