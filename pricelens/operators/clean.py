"""Cleaning: from raw text listings to the processed listing layer.

The steps run in a fixed order because each one reads the previous
result: typing, exact deduplication, keyed deduplication, text
normalisation, size filling, unit prices, price bounds, outlier flags.
Every step is built-in expressions, aggregations and joins, so Catalyst
fuses the row-wise steps into one stage and only deduplication and the
outlier statistics shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.config import DEFAULT, Params
from pricelens.functions.prices import strict_double
from pricelens.functions.sizes import size_from_name, unit_price
from pricelens.functions.text import clean_brand, clean_category, clean_name, has_key
from pricelens.schemas import NUMERIC_COLUMNS, PROCESSED, PROCESSED_COLUMNS, RAW_TEXT_COLUMNS

# ISO date-time: 'T' or space, optional fraction, optional 'Z' or numeric offset.
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_HAS_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Stock words, compared after lower-casing the whole cell (no trimming).
TRUE_WORDS = ["true", "1", "yes"]
FALSE_WORDS = ["false", "0", "no"]

# Columns compared when looking for exact repeats: every raw column but row_ord.
DATA_COLUMNS = list(RAW_TEXT_COLUMNS)


def parse_utc_timestamp(c: Column) -> Column:
    """Timestamp of an ISO text; naive times are UTC; anything else is null."""
    ok = c.rlike(ISO_TIMESTAMP)
    zoned = F.when(c.rlike(_HAS_OFFSET), F.regexp_replace(c, r"([+-][0-9]{2})$", "$1:00")).otherwise(F.concat(c, F.lit("Z")))
    return F.when(ok, zoned.try_cast("timestamp"))


def parse_stock(c: Column) -> Column:
    """Three-valued stock flag from true/1/yes and false/0/no in any case."""
    low = F.lower(c)
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


def coerce_types(raw: DataFrame) -> DataFrame:
    """Type the raw text: four numbers, a UTC timestamp and a stock flag.

    Unreadable values become null; other columns are unchanged.
    """
    typed = {c: strict_double(F.col(c)) for c in NUMERIC_COLUMNS}
    typed["in_stock"] = parse_stock(F.col("in_stock"))
    typed["scraped_at"] = parse_utc_timestamp(F.col("scraped_at"))
    return raw.withColumns(typed)


def exact_duplicate_survivors(typed: DataFrame) -> DataFrame:
    """(row_ord, copies): the first row of every set of exact repeats.

    Two rows repeat when all data columns are equal, nulls equal. One
    aggregation keyed on the data columns; the partial aggregate combines
    repeats map-side, so a heavily repeated row does not load one task.
    """
    return typed.groupBy(*DATA_COLUMNS).agg(
        F.min("row_ord").alias("row_ord"), F.count(F.lit(1)).alias("copies")
    ).select("row_ord", "copies")


def drop_exact_duplicates(typed: DataFrame) -> DataFrame:
    """Rows that do not repeat an earlier row in every data column."""
    cols = typed.columns
    return typed.groupBy(*DATA_COLUMNS).agg(F.min("row_ord").alias("row_ord")).select(*cols)


def dedup_by_key(df: DataFrame, keys: tuple[str, ...] = DEFAULT.dedup_keys) -> DataFrame:
    """First row (least row_ord) per key; rows with a null or empty id all survive.

    ``min_by`` over a struct of the row is a partial aggregate, so one key
    holding a large share of rows is combined map-side.
    """
    cols = df.columns
    keyed = has_key(F.col("product_id"))
    firsts = (
        df.where(keyed)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("row_ord")).alias("_r"))
        .select("_r.*")
    )
    return firsts.unionByName(df.where(~keyed))


def dedup_listings(typed: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Exact deduplication followed by keyed deduplication, with fewer shuffles.

    For keyed rows the first row per key is also the first of its exact
    repeat set, so keyed rows need only the key aggregation; the exact
    aggregation runs on rows without an id only.
    """
    keyed = has_key(F.col("product_id"))
    if tuple(params.dedup_keys) != ("store", "product_id"):
        return dedup_by_key(drop_exact_duplicates(typed), params.dedup_keys)
    cols = typed.columns
    firsts = (
        typed.where(keyed)
        .groupBy(*params.dedup_keys)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("row_ord")).alias("_r"))
        .select("_r.*")
    )
    return firsts.unionByName(drop_exact_duplicates(typed.where(~keyed)))


def normalize_text(df: DataFrame) -> DataFrame:
    """Add ``name_clean`` and ``brand_clean`` and trim ``category``."""
    return df.withColumns({
        "name_clean": clean_name(F.col("name")),
        "brand_clean": clean_brand(F.col("brand")),
        "category": clean_category(F.col("category")),
    })


def fill_sizes(df: DataFrame) -> DataFrame:
    """Where quantity or unit is missing, take both from the name."""
    q, u = size_from_name(F.col("name"))
    complete = F.col("quantity").isNotNull() & F.col("unit").isNotNull()
    return df.withColumns({
        "quantity": F.when(complete, F.col("quantity")).otherwise(q),
        "unit": F.when(complete, F.col("unit")).otherwise(u),
    })


def fill_unit_prices(df: DataFrame) -> DataFrame:
    """Fill missing unit prices from price, quantity and unit."""
    return df.withColumn(
        "price_per_unit",
        F.coalesce(F.col("price_per_unit"), unit_price(F.col("price"), F.col("quantity"), F.col("unit"))),
    )


def enforce_price_bounds(df: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Null prices outside the valid range and flag missing price or quantity."""
    ok = F.col("price").between(params.price_min, params.price_max)
    price = F.when(ok, F.col("price"))
    return df.withColumns({
        "price": price,
        "_missing_price": price.isNull(),
        "_missing_qty": F.col("quantity").isNull(),
    })


def _quantile(c: str, p: float, exact: bool) -> Column:
    return F.percentile(c, p) if exact else F.percentile_approx(c, p, 10000).cast("double")


def flag_outliers(df: DataFrame, params: Params = DEFAULT, exact: bool = True) -> DataFrame:
    """Flag prices that are outliers within their (store, category).

    Groups with at least ``min_outlier_group`` prices are tested: absolute
    z-score (population deviation) above the threshold, or outside the IQR
    fences with linearly interpolated quartiles. Statistics are one row per
    group, joined back on the group key; the join side is small and AQE
    broadcasts it when its measured size allows.
    """
    # No filter before the aggregate: the aggregates skip null prices, a null
    # store never joins back, and an unfiltered plan lets Spark reuse the
    # deduplication shuffle the rows themselves come from.
    stats = (
        df.groupBy("store", "category")
        .agg(
            F.count("price").alias("_n"),
            F.avg("price").alias("_mean"),
            F.stddev_pop("price").alias("_sd"),
            _quantile("price", 0.25, exact).alias("_q1"),
            _quantile("price", 0.75, exact).alias("_q3"),
        )
        .where(F.col("_n") >= params.min_outlier_group)
    )
    joined = df.join(stats, ["store", "category"], "left")
    p = F.col("price")
    iqr = F.col("_q3") - F.col("_q1")
    z_out = (F.col("_sd") > 0) & (F.abs(p - F.col("_mean")) / F.col("_sd") > params.z_threshold)
    fence_out = (p < F.col("_q1") - params.iqr_multiplier * iqr) | (p > F.col("_q3") + params.iqr_multiplier * iqr)
    flag = F.coalesce(p.isNotNull() & F.col("_n").isNotNull() & (z_out | fence_out), F.lit(False))
    return joined.withColumn("_is_outlier_price", flag).drop("_n", "_mean", "_sd", "_q1", "_q3")


def conform_columns(df: DataFrame) -> DataFrame:
    """Processed layer column order; absent columns are added as null, extras kept last."""
    have = set(df.columns)
    cols = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in PROCESSED.fields]
    extras = [c for c in df.columns if c not in PROCESSED_COLUMNS]
    return df.select(*cols, *extras)


def clean_listings(raw: DataFrame, params: Params = DEFAULT, exact_quantiles: bool = True) -> DataFrame:
    """Processed listing layer from raw text listings.

    Typed, deduplicated (exact repeats, then first row per key), names and
    brands normalised, sizes and unit prices filled, bad prices nulled and
    outliers flagged, in that order.
    """
    typed = coerce_types(raw)
    deduped = dedup_listings(typed, params)
    df = fill_unit_prices(fill_sizes(normalize_text(deduped)))
    df = enforce_price_bounds(df, params)
    df = flag_outliers(df, params, exact_quantiles)
    return conform_columns(df)


def missing_profile(df: DataFrame, threshold: float = DEFAULT.max_missing_share) -> DataFrame:
    """Null share of every column but row_ord, flagged above ``threshold``.

    One aggregation computes all shares; ``stack`` turns the single row into
    one row per column.
    """
    cols = [c for c in df.columns if c != "row_ord"]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, share double, over boolean")
    aggs = [F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    stacked = row.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("share")) for i, c in enumerate(cols)
        ]))
    )
    return stacked.withColumn("over", F.coalesce(F.col("share") > threshold, F.lit(False)))
