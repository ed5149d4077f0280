"""Pack sizes: the first number-and-unit found in a product name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import collapse_ws

# Unit words accepted after a number (any case) and the canonical unit each maps to.
UNIT_WORDS = {
    "l": "L", "ltr": "L", "litre": "L", "liter": "L", "litres": "L", "liters": "L",
    "ml": "ml", "millilitre": "ml", "milliliter": "ml",
    "kg": "kg", "kilogram": "kg", "kilograms": "kg",
    "g": "g", "gm": "g", "gram": "g", "grams": "g",
    "mg": "mg",
    "pc": "pcs", "pcs": "pcs", "piece": "pcs", "pieces": "pcs",
    "pack": "pack", "pkt": "pack", "packet": "pack",
    "doz": "doz", "dozen": "doz",
}

# Longer words first so that alternation never stops at a shorter prefix.
_WORDS = "|".join(sorted(UNIT_WORDS, key=lambda w: (-len(w), w)))
SIZE_PATTERN = rf"(?iU)([0-9]+(?:\.[0-9]+)?)\s*({_WORDS})\b"

# Units whose unit price is quoted per 100 rather than per 1.
PER_HUNDRED_UNITS = ["g", "ml"]


def _unit_map() -> Column:
    pairs = []
    for word, unit in UNIT_WORDS.items():
        pairs += [F.lit(word), F.lit(unit)]
    return F.create_map(*pairs)


def size_from_name(name: Column) -> tuple[Column, Column]:
    """(quantity, unit) parsed from a name; millilitres of 1000 or more become litres."""
    hit = F.regexp_extract(name, SIZE_PATTERN, 0)
    qty = F.when(hit != "", F.regexp_extract(name, SIZE_PATTERN, 1).try_cast("double"))
    unit = F.when(hit != "", F.element_at(_unit_map(), F.lower(F.regexp_extract(name, SIZE_PATTERN, 2))))
    to_litre = (unit == "ml") & (qty >= 1000)
    return (
        F.when(to_litre, qty / 1000).otherwise(qty),
        F.when(to_litre, F.lit("L")).otherwise(unit),
    )


def without_sizes(name: Column) -> Column:
    """A name without any number-and-unit, with single spaces."""
    return collapse_ws(F.regexp_replace(name, SIZE_PATTERN, " "))


def unit_price(price: Column, quantity: Column, unit: Column) -> Column:
    """Price per unit, per 100 for g and ml, 4 decimals; null for missing or zero quantity."""
    scale = F.when(unit.isin(PER_HUNDRED_UNITS), F.lit(100.0)).otherwise(F.lit(1.0))
    v = F.when(
        price.isNotNull() & quantity.isNotNull() & unit.isNotNull() & (quantity != 0),
        price / quantity * scale,
    )
    return F.bround(v, 4)
