"""Listings from captured API payloads.

The ``captures`` table holds one payload per row (``body``) with its store,
city, branch, crawl pass and the context it was captured under. Each
extractor parses bodies with ``from_json`` against a declared schema, in
which every scalar is read as text so that numbers and strings both
survive, then explodes the arrays with their positions and applies the
field rules as column expressions. Bad or cut-off JSON parses to null and
yields no rows. Everything stays in the JVM except the nested-object
harvest, which walks arbitrary documents in ``mapInArrow``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.payloads import is_one_json_value
from pricelens.functions.prices import parse_price_text, price_in_text, strict_double
from pricelens.functions.sizes import size_from_name
from pricelens.functions.text import collapse_ws
from pricelens.session import python_parallelism, ship_library

CURRENCY = "PKR"

# Keys searched, in this order, for the item array of an API response object.
ITEM_ARRAY_KEYS = ["data", "items", "products", "results", "hits", "docs"]


#: Columns of a capture that extracted rows keep.
CARRIED = ("capture_id", "store", "city", "context")
_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}


def parse_bodies(captures: DataFrame, parse: Callable[[str], Iterable[tuple]], fields: str) -> DataFrame:
    """The rows that ``parse`` finds in each body, as ``fields``, with the capture's id, store, city and context.

    Parsing a page in Python costs far more than its bytes suggest, so
    captures are spread over the Python parallelism instead of following the
    input's file splits.
    """
    schema = f"capture_id long, store string, city string, context string, {fields}"
    types = [(name, _ARROW[kind]) for name, kind in (f.split() for f in schema.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*carried, *row) for *carried, body in zip(*(c.to_pylist() for c in batch.columns)) for row in parse(body or "")]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, types)], [name for name, _ in types])

    spark = captures.sparkSession
    ship_library(spark)
    return captures.select(*CARRIED, "body").repartition(python_parallelism(spark), "capture_id").mapInArrow(run, schema)


def of_kind(captures: DataFrame, *kinds: str) -> DataFrame:
    """Captures of the given kinds."""
    return captures.where(F.col("kind").isin(list(kinds)))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _text(c: Column) -> Column:
    """White space collapsed and trimmed; null when blank."""
    t = collapse_ws(c)
    return F.when(t != "", t)


def _json_of_kind(captures: DataFrame, *kinds: str) -> DataFrame:
    """Captures of the given kinds whose body is one whole JSON value."""
    return of_kind(captures, *kinds).where(is_one_json_value(F.col("body")))


def unwrap_items(captures: DataFrame, kinds: tuple[str, ...] = ("aliased", "tiered"), carried: tuple[str, ...] = ("capture_id",)) -> DataFrame:
    """One row per item of each payload: the ``carried`` columns, pos, and item as compact JSON.

    A bare top-level array is the item list; for an object the first of
    the keys data, items, products, results, hits, docs holding an array.
    Items are read as text, so each keeps its own key order.
    """
    caps = _json_of_kind(captures, *kinds)
    # A value that isn't an array is null under this schema, whatever text it holds.
    top = F.from_json(F.col("body"), "struct<" + ", ".join(f"{k}: array<string>" for k in ITEM_ARRAY_KEYS) + ">")
    items = F.coalesce(F.from_json("body", "array<string>"), *[top[k] for k in ITEM_ARRAY_KEYS])
    return caps.select(*carried, F.posexplode_outer(items).alias("pos", "item")).where(F.col("pos").isNotNull())


_VARIANTS_SCHEMA = (
    "struct<products: array<struct<title: string, vendor: string, product_type: string, handle: string, "
    "images: array<struct<src: string>>, variants: array<struct<id: string, title: string, price: string, "
    "compare_at_price: string, available: string, barcode: string>>>>>"
)


def _variants(captures: DataFrame) -> DataFrame:
    caps = _json_of_kind(captures, "variants")
    parsed = caps.select(
        "capture_id", "store", "city", "context",
        F.posexplode(F.coalesce(F.from_json("body", _VARIANTS_SCHEMA)["products"], F.array())).alias("product_pos", "p"),
    )
    return parsed.select(
        "*", F.posexplode(F.coalesce(F.col("p.variants"), F.array())).alias("variant_pos", "v")
    )


def _is_default_title(t: Column) -> Column:
    return _blank(t) | (F.lower(collapse_ws(t)) == "default title")


def _stock(c: Column) -> Column:
    """Stock flag from a JSON scalar read as text; absent means in stock."""
    low = F.lower(F.trim(c))
    num = strict_double(low)
    return (
        F.when(c.isNull(), F.lit(True))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .when(num.isNotNull(), num != 0)
        .otherwise(low != "")
    )


def flatten_variants(captures: DataFrame) -> DataFrame:
    """One raw listing per variant of product-with-variants payloads.

    Products need a title of at least 3 characters; the name gets ' - ' and
    the variant title unless that is blank or a default title; the price
    falls back to the compare-at price and must be above 0; the category
    falls back to the capture context; the first image is kept.
    """
    v = _variants(captures)
    title = collapse_ws(F.coalesce(F.col("p.title"), F.lit("")))
    vt = collapse_ws(F.coalesce(F.col("v.title"), F.lit("")))
    name = F.when(_is_default_title(vt), title).otherwise(F.concat(title, F.lit(" - "), vt))
    first = parse_price_text(F.col("v.price"))
    price = F.when(first > 0, first).otherwise(parse_price_text(F.col("v.compare_at_price")))
    out = v.select(
        "capture_id", "variant_pos", "product_pos", "store", "city",
        F.col("v.id").alias("product_id"),
        _text(name).alias("name"),
        _text(F.col("p.vendor")).alias("brand"),
        F.coalesce(_text(F.col("p.product_type")), F.col("context")).alias("category"),
        price.alias("price"),
        _stock(F.col("v.available")).alias("in_stock"),
        F.try_element_at(F.col("p.images"), F.lit(1))["src"].alias("image_url"),
        _text(F.col("v.barcode")).alias("barcode"),
        F.lit(CURRENCY).alias("currency"),
        F.when(F.length(title) >= 3, F.lit(True)).alias("_ok"),
    )
    return out.where(F.col("_ok") & (F.col("price") > 0)).drop("_ok")


def flatten_unbranded_variants(captures: DataFrame) -> DataFrame:
    """Second variant profile: en-dash separator, strict numeric price, no brand or unit.

    The variant title is kept as the quantity text; the category is the
    capture context.
    """
    v = _variants(captures)
    title = collapse_ws(F.coalesce(F.col("p.title"), F.lit("")))
    vt = collapse_ws(F.coalesce(F.col("v.title"), F.lit("")))
    name = F.when(_is_default_title(vt), title).otherwise(F.concat(title, F.lit(" – "), vt))
    price = strict_double(F.trim(F.col("v.price")))
    out = v.select(
        "capture_id", "product_pos", "variant_pos",
        F.col("v.id").alias("product_id"),
        _text(name).alias("name"),
        price.alias("price"),
        F.when(~_is_default_title(vt), vt).alias("quantity"),
        F.col("context").alias("category"),
        "store", "city",
        _stock(F.col("v.available")).alias("in_stock"),
        F.try_element_at(F.col("p.images"), F.lit(1))["src"].alias("image_url"),
        _text(F.col("v.barcode")).alias("barcode"),
        (title != "").alias("_ok"),
    )
    return out.where(F.col("_ok") & (F.col("price") > 0)).drop("_ok")


_TIERED_FIELDS = [
    "id", "product_name", "brand_name", "price", "sell_price", "sale_price", "mrp_price", "weight", "unit_type",
    "product_code_app", "url", "seo_url_slug", "available_stock", "active", "storeId", "tier1Id", "tier2Id",
    "tier3Id", "tier4Id", "vat_perc", "article_mgb",
]
TIERED_ITEM = "struct<" + ", ".join(f"{f}: string" for f in _TIERED_FIELDS) + ">"


def tiered_items(captures: DataFrame) -> DataFrame:
    """Items of tiered-price payloads with their capture's columns."""
    caps = _json_of_kind(captures, "tiered")
    arr = F.from_json("body", f"struct<data: array<{TIERED_ITEM}>>")["data"]
    return caps.select(
        "capture_id", "store", "city", "branch", "context", "pass",
        F.posexplode(F.coalesce(arr, F.array())).alias("pos", "t"),
    )


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def extract_tiered_prices(captures: DataFrame) -> DataFrame:
    """Raw listings from tiered-price items.

    The price is the first non-zero of sell, sale, shelf and list price; a
    list price that differs from it is kept as ``sale_price``. Size comes
    from weight and unit type, or from the name when both are blank.
    """
    items = tiered_items(captures)
    num = {k: strict_double(F.trim(F.col(f"t.{k}"))) for k in ("price", "sell_price", "sale_price", "mrp_price")}
    price = F.coalesce(_nonzero(num["sell_price"]), _nonzero(num["sale_price"]), _nonzero(num["price"]), _nonzero(num["mrp_price"]))
    mrp = _nonzero(num["mrp_price"])
    weight, utype = _text(F.col("t.weight")), _text(F.col("t.unit_type"))
    name = _text(F.col("t.product_name"))
    nq, nu = size_from_name(name)
    either = weight.isNotNull() | utype.isNotNull()
    stock = strict_double(F.trim(F.col("t.available_stock")))
    extra = F.to_json(F.struct(
        strict_double(F.col("t.storeId")).cast("bigint").alias("storeId"),
        stock.alias("available_stock"),
        strict_double(F.col("t.vat_perc")).alias("vat_perc"),
        num["mrp_price"].alias("mrp_price"),
        F.col("t.article_mgb").alias("article_mgb"),
    ))
    out = items.select(
        "capture_id", "pos",
        F.col("t.id").alias("product_id"),
        name.alias("name"),
        _text(F.col("t.brand_name")).alias("brand"),
        price.alias("price"),
        F.when(mrp.isNotNull() & (mrp != price), mrp).alias("sale_price"),
        F.when(either, weight).otherwise(nq.cast("string")).alias("quantity"),
        F.when(either, utype).otherwise(nu).alias("unit"),
        _text(F.col("t.product_code_app")).alias("barcode"),
        F.coalesce(stock > 0, F.lit(False)).alias("in_stock"),
        F.coalesce(F.col("t.storeId"), F.col("branch")).alias("branch"),
        extra.alias("extra"),
        "store", "city", F.col("context").alias("category"), F.col("t.url").alias("image_url"),
    )
    return out.where(F.col("name").isNotNull() & F.col("price").isNotNull())


_DISCOUNTED_FIELDS = [
    "id", "name", "dish_name", "price", "base_price", "discount_price", "tp_product_code", "barcode", "img_url",
    "image", "slug", "availability", "brand_name", "desc",
]


def extract_discounted(captures: DataFrame) -> DataFrame:
    """Raw listings from discount-style items.

    The sale price is the discount price when non-zero and below the
    price, else the base price on the same test. Name, barcode and image
    fall back to a second field; stock defaults to true when absent.
    """
    caps = _json_of_kind(captures, "discounted")
    item = "struct<" + ", ".join(f"{f}: string" for f in _DISCOUNTED_FIELDS) + ">"
    arr = F.from_json("body", f"struct<data: struct<items: array<{item}>>>")["data"]["items"]
    rows = caps.select("capture_id", "store", "city", "context", "url", F.posexplode(F.coalesce(arr, F.array())).alias("pos", "d"))
    site = F.regexp_extract("url", "^https?://[^/]+", 0)
    price = strict_double(F.trim(F.col("d.price")))
    disc = _nonzero(strict_double(F.trim(F.col("d.discount_price"))))
    base = _nonzero(strict_double(F.trim(F.col("d.base_price"))))
    sale = F.when(disc < price, disc).when(base < price, base)
    name = F.coalesce(_text(F.col("d.name")), _text(F.col("d.dish_name")))
    out = rows.select(
        "capture_id", "pos",
        F.col("d.id").alias("product_id"),
        name.alias("name"),
        _text(F.col("d.brand_name")).alias("brand"),
        price.alias("price"),
        sale.alias("sale_price"),
        F.coalesce(_text(F.col("d.barcode")), _text(F.col("d.tp_product_code"))).alias("barcode"),
        F.coalesce(_text(F.col("d.img_url")), _text(F.col("d.image"))).alias("image_url"),
        _stock(F.col("d.availability")).alias("in_stock"),
        _text(F.col("d.desc")).alias("description"),
        "store", "city", F.col("context").alias("category"), F.concat(site, F.lit("/"), _text(F.col("d.slug"))).alias("product_url"),
    )
    return out.where(F.col("name").isNotNull() & (F.col("price") > 0))


# Keys tried, in order, for an aliased item's name, price and image.
ALIAS_NAME_KEYS = ["name", "title", "item_name", "product_name", "label", "display_name"]
ALIAS_PRICE_KEYS = ["price", "sale_price", "selling_price", "base_price", "amount", "cost"]


def extract_aliased(captures: DataFrame) -> DataFrame:
    """Raw listings from search items with varying name and price keys.

    Name: first key whose trimmed value is longer than 2 characters. Price:
    first key whose text parses to a number above 0. Relative images get
    the capture address's scheme and host. The capture context, when not
    blank, wins as category.
    """
    items = unwrap_items(captures, ("aliased",), (*CARRIED, "url"))
    keys = sorted(set(ALIAS_NAME_KEYS + ALIAS_PRICE_KEYS + ["image", "category", "brand"]))
    obj = F.from_json("item", "struct<" + ", ".join(f"{k}: string" for k in keys) + ">")
    rows = items.select("*", obj.alias("o"))
    name = F.coalesce(*[F.when(F.length(collapse_ws(F.col(f"o.{k}"))) > 2, collapse_ws(F.col(f"o.{k}"))) for k in ALIAS_NAME_KEYS])
    price = F.coalesce(*[F.when(parse_price_text(F.col(f"o.{k}")) > 0, parse_price_text(F.col(f"o.{k}"))) for k in ALIAS_PRICE_KEYS])
    host = F.regexp_extract(F.col("url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    img = F.col("o.image")
    image = F.when(img.startswith("/"), F.concat(host, img)).otherwise(img)
    out = rows.select(
        "capture_id", "pos", name.alias("name"), price.alias("price"), _text(F.col("o.brand")).alias("brand"),
        F.coalesce(_text(F.col("context")), _text(F.col("o.category"))).alias("category"),
        image.alias("image_url"), "store", "city",
    )
    return out.where(F.col("name").isNotNull() & F.col("price").isNotNull())


# Keys under which captured payloads hold a nested product's fields, tried in order.
NESTED_NAME_KEYS = ("name", "title", "product_name", "item_name", "productName", "sku_name", "product_title", "label")
NESTED_PRICE_KEYS = ("price", "final_price", "special_price", "sale_price", "regular_price", "selling_price", "current_price",
                     "priceValue", "finalPrice", "base_price")
NESTED_CATEGORY_KEYS = ("category", "category_name", "categoryName", "type_name")
NESTED_BRAND_KEYS = ("brand", "brand_name", "brandName", "manufacturer")

def _nested_price(v) -> float | None:
    """A price value: numbers as they are, text by its first unsigned decimal (commas removed)."""
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, str):
        return price_in_text(v)
    if isinstance(v, (int, float)):
        return float(v)
    return None


def _objects(doc: object, max_depth: int) -> Iterator[dict]:
    """JSON objects of a document in reading order, at most ``max_depth`` levels down.

    An object in an array counts as being on the array's level.
    """
    ahead = [(doc, 0, 0)]
    while ahead:
        value, depth, listed = ahead.pop()
        if depth - listed > max_depth or not isinstance(value, (dict, list)):
            continue
        if isinstance(value, dict):
            yield value
        inner = value.values() if isinstance(value, dict) else value
        ahead += [(v, depth + 1, int(isinstance(value, list) and isinstance(v, dict))) for v in inner][::-1]


def harvest_document(doc: object, max_depth: int = 8) -> list[tuple[str, float, str, str]]:
    """(name, price, brand, category) of the products in a document, the first of each name.

    A product is an object with a name of four characters or more and a
    price above 0.
    """
    found: dict[str, tuple[str, float, str, str]] = {}
    for item in _objects(doc, max_depth):
        names = [v.strip() for k in NESTED_NAME_KEYS if isinstance(v := item.get(k), str)]
        prices = [p for k in NESTED_PRICE_KEYS if (p := _nested_price(item.get(k))) and p > 0]
        name = next((n for n in names if len(n) >= 4), None)
        if name and prices:
            brand, category = ([str(item[k]).strip() for k in keys if item.get(k)] for keys in (NESTED_BRAND_KEYS, NESTED_CATEGORY_KEYS))
            found.setdefault(name.lower(), (name, prices[0], *(x[0] if x else "" for x in (brand, category))))
    return list(found.values())


def harvest_nested(captures: DataFrame, max_depth: int = 8) -> DataFrame:
    """Product-like objects found anywhere in arbitrary JSON payloads, up to ``max_depth``.

    Each payload is walked on its own in Python, as document order matters
    and JSON recursion has no column expression.
    """

    def walk(body: str) -> list[tuple]:
        try:
            found = harvest_document(json.loads(body), max_depth)
        except (ValueError, RecursionError):  # the last for too deep a document
            return []
        return [(i, name, price, brand or None, category or None) for i, (name, price, brand, category) in enumerate(found)]

    found = parse_bodies(of_kind(captures, "nested"), walk, "pos int, name string, price double, brand string, category string")
    return found.withColumn("category", F.coalesce("category", _text(F.col("context"))))
