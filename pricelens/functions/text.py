"""String expressions: null words, whitespace, names, brands, categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that crawl-file readers treat as missing, compared as whole cells.
NULL_WORDS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA",
]

# Company-form words removed from brands, each with one following dot.
BRAND_SUFFIX_WORDS = ["pvt", "ltd", "limited", "co", "corp"]

_WS = r"(?U)\s+"


def null_words_to_null(c: Column) -> Column:
    """Null for cells that are exactly one of the missing-value words."""
    return F.when(c.isin(NULL_WORDS), F.lit(None).cast("string")).otherwise(c)


def collapse_ws(c: Column) -> Column:
    """Runs of Unicode white space (no-break space included) to one space, trimmed."""
    return F.trim(F.regexp_replace(c, _WS, " "))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space only."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def clean_name(c: Column) -> Column:
    """Matching form of a product name: '' for null, single spaces, lower case."""
    return F.lower(collapse_ws(F.coalesce(c, F.lit(""))))


def clean_brand(c: Column) -> Column:
    """Matching form of a brand: lower case, company-form words dropped, trimmed."""
    words = "|".join(BRAND_SUFFIX_WORDS)
    dropped = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), rf"(?U)\b(?:{words})\b\.?", "")
    return strip_ws(dropped)


def clean_category(c: Column) -> Column:
    """Category label trimmed of white space, '' for null, case kept."""
    return strip_ws(F.coalesce(c, F.lit("")))


def block_category(c: Column) -> Column:
    """Category key used to block fuzzy matching: lower case and trimmed."""
    return strip_ws(F.lower(F.coalesce(c, F.lit(""))))


def has_key(c: Column) -> Column:
    """True where a product id is present (neither null nor empty)."""
    return c.isNotNull() & (c != "")
