"""Data checks over the processed listing layer.

Each check is a row (check, status, observed, detail). The checks are a few
fused aggregations over the layer, with global statistics as scalar
subqueries; failures are reported, never raised, so a run continues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.config import DEFAULT, Params
from pricelens.functions.quantiles import exact_quantiles

REQUIRED_COLUMNS = ["store", "city", "name", "price"]
MISSING_CHECK_COLUMNS = ["name", "price", "category", "store", "city"]

CHECK_SCHEMA = "check string, status string, observed double, detail string"


def _status(ok: Column) -> Column:
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("pass")).otherwise(F.lit("fail"))


def _check(name: str, ok: Column, observed: Column, detail: Column | None = None) -> Column:
    return F.struct(
        F.lit(name).alias("check"),
        _status(ok).alias("status"),
        observed.cast("double").alias("observed"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
    )


def _emit(one_row: DataFrame, checks: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*checks)))


def completeness_checks(df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Required columns exist; name, price, category, store and city at most 30% null."""
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    present = [c for c in MISSING_CHECK_COLUMNS if c in df.columns]
    shares = df.agg(
        F.lit(1).alias("_one"), *[F.avg(F.col(c).isNull().cast("double")).alias(f"_m_{c}") for c in present]
    )
    checks = [_check("required_columns", F.lit(not missing), F.lit(len(missing)))]
    checks += [
        _check(f"missing_{c}", F.col(f"_m_{c}") <= params.max_missing_share, F.col(f"_m_{c}")) for c in present
    ]
    return _emit(shares, checks).drop("detail")


def _surplus(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows minus distinct rows over ``cols``, nulls equal, as a one-row table."""
    per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_surplus"))


def duplicate_checks(df: DataFrame) -> DataFrame:
    """Exact repeats over all columns but row_ord, and surplus (name, store, city) rows."""
    exact = _surplus(df, [c for c in df.columns if c != "row_ord"]).scalar()
    soft = _surplus(df, ["name", "store", "city"]).scalar()
    one = df.sparkSession.range(1)
    return _emit(one, [
        _check("exact_duplicates", exact == 0, exact),
        _check("soft_duplicates", soft == 0, soft),
    ]).drop("detail")


def range_checks(df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Prices and unit prices outside their bounds, and litre rows with tiny quantities."""
    has_units = "unit" in df.columns and "quantity" in df.columns
    aggs = [
        F.count_if((F.col("price") < params.price_min) | (F.col("price") > params.price_max)).alias("_p"),
        F.count_if(
            (F.col("price_per_unit") < params.unit_price_min) | (F.col("price_per_unit") > params.unit_price_max)
        ).alias("_u"),
    ]
    if has_units:
        aggs.append(F.count_if((F.col("unit") == "L") & (F.col("quantity") < params.litre_min_quantity)).alias("_l"))
    else:
        aggs.append(F.lit(0).alias("_l"))
    row = df.agg(*aggs)
    return _emit(row, [
        _check("price_range", F.col("_p") == 0, F.col("_p")),
        _check("unit_price_range", F.col("_u") == 0, F.col("_u")),
        _check("unit_consistency", F.col("_l") == 0, F.col("_l")),
    ]).drop("detail")


def global_outlier_checks(df: DataFrame, params: Params = DEFAULT, exact: bool = True) -> DataFrame:
    """Share of all prices that are global z-score or IQR outliers, each below 5%.

    The statistics are one scalar subquery; the counts are a second pass.
    """
    prices = df.where(F.col("price").isNotNull()).select("price")
    quartiles = {"q1": 0.25, "q3": 0.75}
    if exact:
        fences = exact_quantiles(prices, "price", quartiles)
    else:
        fences = prices.agg(*(F.percentile_approx("price", p, 10000).cast("double").alias(q) for q, p in quartiles.items()))
    moments = prices.agg(F.avg("price").alias("mean"), F.stddev_pop("price").alias("sd"))
    st = moments.crossJoin(fences).select(F.struct("*")).scalar()
    p = F.col("price")
    iqr = st["q3"] - st["q1"]
    counts = prices.agg(
        F.count_if((st["sd"] > 0) & (F.abs(p - st["mean"]) / st["sd"] > params.z_threshold)).alias("_z"),
        F.count_if((p < st["q1"] - params.iqr_multiplier * iqr) | (p > st["q3"] + params.iqr_multiplier * iqr)).alias("_i"),
        F.count(F.lit(1)).alias("_n"),
    )
    few = counts.where(F.col("_n") < params.min_outlier_group)
    many = counts.where(F.col("_n") >= params.min_outlier_group)
    z_share, i_share = F.col("_z") / F.col("_n"), F.col("_i") / F.col("_n")
    return (
        _emit(few, [_check("price_outliers", F.lit(True), F.lit(None))])
        .unionByName(_emit(many, [
            _check("outliers_z", z_share < params.max_outlier_share, z_share),
            _check("outliers_iqr", i_share < params.max_outlier_share, i_share),
        ]))
        .drop("detail")
    )


def coverage_checks(df: DataFrame) -> DataFrame:
    """At least three stores, and at least one store spanning two or more cities."""
    per_store = df.where(F.col("store").isNotNull()).groupBy("store").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("city").alias("_cities")
    )
    row = per_store.agg(
        F.count(F.lit(1)).alias("_stores"),
        F.count_if(F.col("_cities") >= 2).alias("_multi"),
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("store", "_rows"))),
                lambda s: F.concat(s["store"], F.lit("="), s["_rows"].cast("string")),
            ),
            " | ",
        ).alias("_detail"),
    )
    return _emit(row, [
        _check("store_coverage", F.col("_stores") >= 3, F.col("_stores"), F.col("_detail")),
        _check("city_coverage", F.col("_multi") >= 1, F.col("_multi")),
    ])


def validate(df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """All fifteen checks in order, each row carrying the report totals.

    The check table has at most fifteen rows, so the totals window over it
    is trivially small.
    """
    parts = [
        completeness_checks(df, params),
        duplicate_checks(df),
        range_checks(df, params),
        global_outlier_checks(df, params),
    ]
    checks = parts[0]
    for p in parts[1:]:
        checks = checks.unionByName(p)
    checks = checks.withColumn("detail", F.lit(None).cast("string")).unionByName(coverage_checks(df))
    order = {
        "required_columns": 0, "missing_name": 1, "missing_price": 2, "missing_category": 3, "missing_store": 4,
        "missing_city": 5, "exact_duplicates": 6, "soft_duplicates": 7, "price_range": 8, "unit_price_range": 9,
        "unit_consistency": 10, "outliers_z": 11, "outliers_iqr": 12, "price_outliers": 11,
        "store_coverage": 13, "city_coverage": 14,
    }
    pos = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy(F.lit(1))
    return (
        checks.withColumn("position", F.element_at(pos, F.col("check")))
        .withColumns({
            "total": F.count(F.lit(1)).over(w),
            "passed": F.count_if(F.col("status") == "pass").over(w),
            "failed": F.count_if(F.col("status") == "fail").over(w),
        })
        .orderBy("position")
        .select("position", "check", "status", "observed", "detail", "total", "passed", "failed")
    )
