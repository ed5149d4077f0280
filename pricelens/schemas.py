"""Declared schemas of the listing layers and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TEXT_COLUMNS = [
    "store", "city", "product_id", "name", "brand", "category", "subcategory",
    "price", "sale_price", "currency", "quantity", "unit", "price_per_unit",
    "in_stock", "image_url", "product_url", "barcode", "description",
    "scraped_at", "extra",
]

RAW_TEXT = T.StructType(
    [T.StructField("row_ord", T.LongType(), False)]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

# Crawl files as stored: raw text columns plus the file they came from.
CRAWL_FILE = T.StructType(RAW_TEXT.fields + [T.StructField("_source_file", T.StringType())])

NUMERIC_COLUMNS = ["price", "sale_price", "quantity", "price_per_unit"]

_TYPED = {c: T.DoubleType() for c in NUMERIC_COLUMNS}
_TYPED["in_stock"] = T.BooleanType()
_TYPED["scraped_at"] = T.TimestampType()

RAW_TYPED = T.StructType(
    [T.StructField("row_ord", T.LongType(), False)]
    + [T.StructField(c, _TYPED.get(c, T.StringType())) for c in RAW_TEXT_COLUMNS]
)

PROCESSED_COLUMNS = [
    "row_ord", "store", "city", "product_id", "name", "name_clean", "brand",
    "brand_clean", "category", "subcategory", "price", "sale_price", "currency",
    "quantity", "unit", "price_per_unit", "in_stock", "image_url", "product_url",
    "barcode", "description", "scraped_at", "_is_outlier_price",
    "_missing_price", "_missing_qty", "extra",
]

_PROC_TYPES = {f.name: f.dataType for f in RAW_TYPED.fields}
_PROC_TYPES.update({
    "name_clean": T.StringType(), "brand_clean": T.StringType(),
    "_is_outlier_price": T.BooleanType(), "_missing_price": T.BooleanType(),
    "_missing_qty": T.BooleanType(),
})
PROCESSED = T.StructType([T.StructField(c, _PROC_TYPES[c]) for c in PROCESSED_COLUMNS])

GROUP_STAT_COLUMNS = [
    "group_mean_price", "group_median_price", "group_std_price", "group_min_price",
    "group_max_price", "group_n_stores", "n_distinct_stores", "group_cv", "group_price_range",
    "group_spread_ratio",
]

MATCH_COLUMNS = ["match_group_id", "match_method", "match_confidence"]

MATCHED = T.StructType(
    PROCESSED.fields
    + [
        T.StructField("match_group_id", T.StringType()),
        T.StructField("match_method", T.StringType()),
        T.StructField("match_confidence", T.DoubleType()),
    ]
    + [
        T.StructField(c, T.LongType() if c in ("group_n_stores", "n_distinct_stores") else T.DoubleType())
        for c in GROUP_STAT_COLUMNS
    ]
    + [T.StructField("rel_price_position", T.DoubleType())]
)

_SIMPLE_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "long": T.LongType(),
    "int": T.IntegerType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
}


def ddl(spec: str) -> T.StructType:
    """StructType of a flat 'name type, name type' list of simple types."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ]))
    return T.StructType(fields)
