"""Numeric text: strict number typing and lenient price-text parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional decimals or a leading dot, optional exponent.
STRICT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strict_double(c: Column) -> Column:
    """The double a plain numeric string spells, else null (no NaN, no infinity)."""
    v = F.when(c.rlike(STRICT_NUMBER), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_price_text(c: Column) -> Column:
    """First unsigned decimal in the text once commas are removed; null if none.

    'Rs. 1,234.50' gives 1234.5, 'PKR250' gives 250, a range gives its first
    value and a sign is ignored.
    """
    s = F.regexp_replace(c, ",", "")
    num = F.regexp_extract(s, r"([0-9]+(\.[0-9]+)?)", 1)
    return F.when(num != "", num.try_cast("double"))


_NUMBER = re.compile(r"[0-9]+(?:\.[0-9]+)?")


def price_in_text(text: str) -> float | None:
    """:func:`parse_price_text` for one text: the first unsigned decimal once commas are removed."""
    found = _NUMBER.search(text.replace(",", ""))
    return float(found[0]) if found else None
