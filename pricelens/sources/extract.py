"""From captured payloads to the raw listing table.

Every payload kind has its extractor; their rows are projected onto the
raw listing fields (all text, as crawl files store them), crawl passes are
merged by name and crawls by product id, and the result can be written as
the partitioned raw layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import collapse_ws, has_key
from pricelens.schemas import RAW_TEXT_COLUMNS
from pricelens.sources import captures as cap
from pricelens.sources import pages

CURRENCY = "PKR"

# Columns carried with every extracted row so merges can order by capture.
ORIGIN_COLUMNS = ["capture_id", "pass", "pos", "kind", "branch"]


def to_listings(rows: DataFrame, kind: str, pos: Column | str = "pos") -> DataFrame:
    """Project extractor output onto the raw listing fields as text.

    Missing fields are null, the currency is PKR, and supplied strings have
    white space collapsed. Extra fields of the extractor are dropped. What
    only the capture knows is added by :func:`with_origin`.
    """
    have = set(rows.columns)
    cols = []
    for c in RAW_TEXT_COLUMNS:
        if c == "currency":
            v = F.lit(CURRENCY)
        elif c in have:
            v = F.col(c).cast("string")
            if c in ("name", "brand", "category", "description"):
                v = F.when(collapse_ws(v) != "", collapse_ws(v))
        else:
            v = F.lit(None).cast("string")
        cols.append(v.alias(c))
    branch = F.col("branch") if "branch" in have else F.lit(None)
    p = F.col(pos) if isinstance(pos, str) else pos
    return rows.select(
        *cols, "capture_id", p.cast("long").alias("pos"), F.lit(kind).alias("kind"), branch.cast("string").alias("branch")
    )


#: Kinds whose payloads hold addresses and branches of their own; a missing one stays missing.
_OWN_URL, _OWN_BRANCH = ("discounted",), ("tiered",)


def with_origin(listings: DataFrame, captures: DataFrame) -> DataFrame:
    """Add each row's crawl pass, capture time, and the address and branch of its capture where its kind has none."""
    meta = captures.select("capture_id", "pass", F.col("branch").alias("_branch"), "captured_at", F.col("url").alias("_url"))
    df = listings.join(meta, "capture_id").withColumns({
        "scraped_at": F.date_format(F.col("captured_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
        "product_url": F.when(F.col("kind").isin(*_OWN_URL), F.col("product_url")).otherwise(F.col("_url")),
        "branch": F.when(F.col("kind").isin(*_OWN_BRANCH), F.col("branch")).otherwise(F.col("_branch")),
    })
    return df.select(*RAW_TEXT_COLUMNS, *ORIGIN_COLUMNS)


def capture_listings(captures: DataFrame, unbranded_stores: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows of every product payload, with their origin columns.

    Variant payloads of ``unbranded_stores`` use the second variant
    profile; all other variant payloads the first.
    """
    variants = cap.of_kind(captures, "variants")
    branded = variants.where(~F.col("store").isin(list(unbranded_stores))) if unbranded_stores else variants
    parts = [
        to_listings(cap.flatten_variants(branded), "variants",
                    F.col("product_pos").cast("long") * F.lit(1 << 32) + F.col("variant_pos")),
        to_listings(cap.extract_tiered_prices(captures), "tiered"),
        to_listings(cap.extract_discounted(captures), "discounted"),
        to_listings(cap.extract_aliased(captures), "aliased"),
        to_listings(cap.harvest_nested(captures), "nested"),
        to_listings(pages.extract_cards(captures), "cards"),
        to_listings(pages.extract_id_cards(captures), "id_cards", "card"),
    ]
    if unbranded_stores:
        ub = variants.where(F.col("store").isin(list(unbranded_stores)))
        parts.append(to_listings(cap.flatten_unbranded_variants(ub), "variants",
                                 F.col("product_pos").cast("long") * F.lit(1 << 32) + F.col("variant_pos")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_origin(out, captures)


def merge_passes_by_name(rows: DataFrame) -> DataFrame:
    """First row per (store, city, lower-cased trimmed name): lowest pass, then capture, then position.

    Rows with a blank name are dropped. ``min_by`` is a partial aggregate,
    so a name repeated across many captures is reduced map-side.
    """
    key = F.lower(F.trim(F.col("name")))
    keyed = rows.where(F.col("name").isNotNull() & (F.trim(F.col("name")) != "")).withColumn("name_key", key)
    cols = [c for c in keyed.columns if c not in ("store", "city", "name_key")]
    first = keyed.groupBy("store", "city", "name_key").agg(
        F.min_by(F.struct(*cols), F.struct("pass", "capture_id", "pos")).alias("r")
    )
    return first.select("store", "city", "name_key", "r.*")


def merge_by_id(rows: DataFrame, keep_unkeyed: str = "all") -> DataFrame:
    """First row per product id within one crawl of a store, city and branch.

    Rows without an id are all kept (``all``), dropped (``none``) or
    reduced to the first per crawl (``first``).
    """
    if keep_unkeyed not in ("all", "none", "first"):
        raise ValueError("keep_unkeyed must be 'all', 'none' or 'first'")
    keyed = has_key(F.col("product_id"))
    crawl = ["store", "city", "branch"]
    order = F.struct("pass", "capture_id", "pos")
    cols = [c for c in rows.columns if c not in crawl + ["product_id"]]
    firsts = rows.where(keyed).groupBy(*crawl, "product_id").agg(F.min_by(F.struct(*cols), order).alias("r")).select(
        *crawl, "product_id", "r.*"
    )
    rest = rows.where(~keyed)
    if keep_unkeyed == "none":
        return firsts.select(*rows.columns)
    if keep_unkeyed == "first":
        cols2 = [c for c in rows.columns if c not in crawl]
        rest = rest.groupBy(*crawl).agg(F.min_by(F.struct(*cols2), order).alias("r")).select(*crawl, "r.*")
    return firsts.select(*rows.columns).unionByName(rest.select(*rows.columns))


def extract_raw_listings(captures: DataFrame, unbranded_stores: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows from all captures: extracted, passes merged by name, crawls by id."""
    return merge_by_id(merge_passes_by_name(capture_listings(captures, unbranded_stores)).drop("name_key"))
