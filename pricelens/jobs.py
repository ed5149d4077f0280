"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the Parquet input
tables (``listings``, ``captures``, ``city_aliases``, ``price_factors``,
``known_handles``) and returns a DataFrame. They chain the library's
operators the way a scheduled run would and select the documented output
columns. Shared intermediate layers (the processed and matched listings)
are materialised in the session's checkpoint folder once per session and
version of the input table, so later jobs read them back instead of
recomputing their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.ordering import with_global_position
from pricelens.functions.prices import parse_price_text as parse_price_value
from pricelens.functions.text import clean_category
from pricelens.operators import (accuracy, categories, clean, correlate, history, large_blocks, match, metrics, offers,
                                 prices, products, promotions, reports, validate, weekly)
from pricelens.plans import runs
from pricelens.schemas import MATCHED, PROCESSED
from pricelens.session import materialize, release_stages, warehouse_dir
from pricelens.sources import captures as cap
from pricelens.sources import crawl_files, extract, layers, pages, triage
from pricelens.sources.crawl_files import load_raw_listings
from pricelens.sources.layers import new_run_id
from pricelens.tables import read_table


def release_layers(spark: SparkSession) -> int:
    """Forget the session's cached layers and delete the stage tables behind them."""
    _LAYERS.clear()
    return release_stages(spark)


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing table of the folder's crawl rows."""
    return load_raw_listings(read_table(spark, folder, "listings"))


_LAYERS: dict[tuple, DataFrame] = {}


def _layer_key(spark: SparkSession, folder: str, layer: str) -> tuple:
    """Identity of a derived layer: the application, the input table's path, size and change time."""
    path = f"{folder.rstrip('/')}/listings.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    latest = max(s.getModificationTime() for s in fs.listStatus(p))
    return (spark.sparkContext.applicationId, path, summary.getLength(), summary.getFileCount(), latest, layer)


def _layer(spark: SparkSession, folder: str, layer: str, build) -> DataFrame:
    """A derived layer, materialised once per session and input version, then reused."""
    key = _layer_key(spark, folder, layer)
    if key not in _LAYERS:
        _LAYERS[key] = materialize(build())
    return _LAYERS[key]


def processed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Processed listing layer, materialised once per session and input version."""
    return _layer(spark, folder, "processed", lambda: clean.clean_listings(raw_listings(spark, folder)))


def matched_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Matched listing layer, materialised once per session and input version."""
    return _layer(spark, folder, "matched", lambda: match.match_products(processed_listings(spark, folder)).rows)


def dispersed_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Matched rows with their group's dispersion columns."""
    return metrics.product_dispersion(matched_listings(spark, folder))


# Cleaning -----------------------------------------------------------------

def load_raw_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings without checkpoint files or helper columns, all text."""
    return raw_listings(spark, folder)


def coerce_listing_types(spark: SparkSession, folder: str) -> DataFrame:
    """Typed numeric, timestamp and stock columns of every raw row."""
    typed = clean.coerce_types(raw_listings(spark, folder))
    return typed.select("row_ord", "price", "sale_price", "quantity", "price_per_unit", "in_stock", "scraped_at")


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving row of every set of exact repeats, with how many rows it stands for."""
    return clean.exact_duplicate_survivors(clean.coerce_types(raw_listings(spark, folder)))


def dedup_store_product(spark: SparkSession, folder: str) -> DataFrame:
    """First row per (store, product id) after exact deduplication, with its listing position."""
    typed = clean.coerce_types(raw_listings(spark, folder))
    kept = clean.dedup_listings(typed).select("row_ord", "store", "city", "product_id")
    unkeyed = ~(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    return with_global_position(kept, [unkeyed, F.col("row_ord")], "listing_pos")


def normalize_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Matching forms of name and brand, and the trimmed category, of every raw row."""
    return clean.normalize_text(raw_listings(spark, folder)).select("row_ord", "name_clean", "brand_clean", "category")


def _sized(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_sizes(clean.coerce_types(raw_listings(spark, folder)))


def fill_sizes_from_names(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and unit, taken from the name where either is missing."""
    return _sized(spark, folder).select("row_ord", "quantity", "unit")


def fill_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Unit prices, filled from price and size where missing."""
    return clean.fill_unit_prices(_sized(spark, folder)).select("row_ord", "price_per_unit")


def _bounded(spark: SparkSession, folder: str) -> DataFrame:
    return clean.enforce_price_bounds(clean.fill_unit_prices(_sized(spark, folder)))


def enforce_price_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Prices within bounds, with missing-price and missing-quantity flags."""
    return _bounded(spark, folder).select("row_ord", "price", "_missing_price", "_missing_qty")


def flag_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier flags of bounded prices within (store, category)."""
    df = _bounded(spark, folder).withColumn("category", clean_category(F.col("category")))
    return clean.flag_outliers(df).select("row_ord", "_is_outlier_price")


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The processed listing layer, stored under a new run id together with its missing-value profile."""
    root, run_id = _run_root(spark, "clean"), new_run_id()
    path = layers.write_snapshot(processed_listings(spark, folder), root, runs.PROCESSED_LAYER, run_id)
    stored = spark.read.schema(PROCESSED).parquet(path)
    layers.write_snapshot(clean.missing_profile(stored), root, runs.PROFILE_TABLE, run_id)
    return stored


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null share of every processed column, flagged above 30 percent."""
    return clean.missing_profile(processed_listings(spark, folder))


# Matching -----------------------------------------------------------------

def exact_match_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Processed rows of (brand, quantity, unit) keys spanning two or more stores."""
    return match.exact_match_groups(processed_listings(spark, folder))


def fuzzy_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of rows left after exact matching, with sizes and whether each is matched."""
    return match.fuzzy_blocks(processed_listings(spark, folder))


def name_similarity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-store pairs of similar names within kept blocks."""
    return match.name_similarity_pairs(processed_listings(spark, folder))


def greedy_fuzzy_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy clusters of similar names within kept blocks."""
    c = match.greedy_fuzzy_clusters(processed_listings(spark, folder))
    return c.select("row_ord", "seed_row", F.lit(match.FUZZY).alias("match_method"), "match_confidence")


def number_match_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group ids with their method and size."""
    return match.number_match_groups(processed_listings(spark, folder))


def match_products(spark: SparkSession, folder: str) -> DataFrame:
    """The matched listing layer, stored under a new run id together with the blocks skipped for their size."""
    root, run_id = _run_root(spark, "match"), new_run_id()
    path = layers.write_snapshot(matched_listings(spark, folder), root, runs.MATCHED_LAYER, run_id)
    layers.write_snapshot(match.skipped_blocks(processed_listings(spark, folder)), root, runs.SKIPPED_LAYER, run_id)
    return spark.read.schema(MATCHED).parquet(path)


def match_large_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Groups from the blocks that ``match_products`` skips, stored as a layer of their own; ids continue after its last."""
    root, run_id = _run_root(spark, "match"), new_run_id()
    groups = matched_listings(spark, folder).select("match_group_id").distinct().count()
    found = large_blocks.match_large_blocks(processed_listings(spark, folder), after=groups)
    return spark.read.schema(found.schema).parquet(layers.write_snapshot(found, root, runs.LARGE_LAYER, run_id))


def match_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of matching by barcodes, in total and per method."""
    return accuracy.match_accuracy(processed_listings(spark, folder), matched_listings(spark, folder))


def group_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics per match group."""
    g = match.group_price_stats(matched_listings(spark, folder))
    return g.select(
        "match_group_id", "group_mean_price", "group_median_price", "group_std_price", "group_min_price",
        "group_max_price", "group_n_stores", "n_distinct_stores", "group_cv", "group_price_range",
        "group_spread_ratio",
    )


# Metrics ------------------------------------------------------------------

def product_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Group dispersion attached to every matched row."""
    return dispersed_listings(spark, folder).select("row_ord", "match_group_id", *metrics.DISPERSION_COLUMNS)


def store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Price index, deviation, volatility and leadership per store and city."""
    return metrics.store_scorecard(dispersed_listings(spark, folder))


def leader_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Leader Dominance Index per store."""
    return metrics.leader_dominance(matched_listings(spark, folder))


def weighted_leader_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Category-weighted Leader Dominance Index per store."""
    return metrics.weighted_leader_dominance(matched_listings(spark, folder))


def unit_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-price index per store and city against group median unit prices."""
    return metrics.unit_price_index(matched_listings(spark, folder))


def category_leader_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Leader dominance per store and category."""
    return metrics.category_leader_dominance(matched_listings(spark, folder), "store")


# Correlations -------------------------------------------------------------

def size_vs_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Pack quantity against group price variation."""
    return correlate.size_vs_dispersion(dispersed_listings(spark, folder))


def competition_vs_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stores against price range, over groups."""
    return correlate.competition_vs_spread(matched_listings(spark, folder))


def brand_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Premium and economy brands by median price."""
    return correlate.brand_tiers(processed_listings(spark, folder))


def tier_vs_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Premium flag against group price variation."""
    processed = processed_listings(spark, folder)
    matched = matched_listings(spark, folder)
    return correlate.tier_vs_volatility(metrics.product_dispersion(matched), correlate.brand_tiers(processed))


def city_price_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of mean group prices between cities."""
    return correlate.city_price_pearson(matched_listings(spark, folder))


def city_price_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of mean group prices between cities."""
    return correlate.city_price_spearman(matched_listings(spark, folder))


def store_price_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of mean group prices between stores."""
    return correlate.store_price_sync(matched_listings(spark, folder))


def sync_score(spark: SparkSession, folder: str) -> DataFrame:
    """Market synchronisation score over store pairs."""
    return correlate.sync_score(correlate.store_price_sync(matched_listings(spark, folder)))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Store price sync as a square matrix with a unit diagonal."""
    return correlate.correlation_matrix(correlate.store_price_sync(matched_listings(spark, folder)), unit_diagonal=True)


# Validation ---------------------------------------------------------------

def completeness_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns and null shares of the processed layer."""
    return validate.completeness_checks(processed_listings(spark, folder))


def duplicate_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and soft duplicates in the processed layer."""
    return validate.duplicate_checks(processed_listings(spark, folder))


def range_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Price, unit price and litre quantity ranges."""
    return validate.range_checks(processed_listings(spark, folder))


def global_outlier_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Global z-score and IQR outlier shares."""
    return validate.global_outlier_checks(processed_listings(spark, folder))


def coverage_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Store and city coverage."""
    return validate.coverage_checks(processed_listings(spark, folder))


def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen checks with totals."""
    return validate.validate(processed_listings(spark, folder))


# Reports ------------------------------------------------------------------

def overview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of listings, stores, cities, matched rows and groups."""
    return reports.overview_counts(processed_listings(spark, folder), matched_listings(spark, folder))


def listings_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and share per store."""
    return reports.listings_by_store(processed_listings(spark, folder))


def listings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and share per city."""
    return reports.listings_by_city(processed_listings(spark, folder))


def _reps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_representatives(matched_listings(spark, folder))


def group_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """First matched row of each group."""
    return _reps(spark, folder).select(*reports.REPRESENTATIVE_COLUMNS)


def dispersion_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Market dispersion headline figures over groups."""
    return reports.dispersion_kpis(_reps(spark, folder))


def trimmed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of group spread ratios below their 97th percentile."""
    return reports.trimmed_histogram(_reps(spark, folder), "group_spread_ratio")


def most_dispersed_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve groups with the highest price variation."""
    return reports.most_dispersed_groups(_reps(spark, folder), 12)


def category_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Eighteen categories with the highest mean group variation."""
    return reports.category_dispersion(matched_listings(spark, folder), 18)


def category_leader_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Store by category leader dominance matrix for the twenty most carried categories."""
    cat = metrics.category_leader_dominance(matched_listings(spark, folder), "store")
    return reports.category_leader_matrix(cat, 20)


def dispersion_by_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Mean group variation by priced rows per group."""
    return reports.dispersion_by_competition(_reps(spark, folder))


def city_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median price per city."""
    return reports.city_price_summary(processed_listings(spark, folder))


def city_price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics per city below the global 95th percentile."""
    return reports.city_price_distribution(processed_listings(spark, folder))


def chain_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The largest chain's mean price and priced rows per city."""
    processed = processed_listings(spark, folder)
    top = processed.where(F.col("store").isNotNull()).groupBy("store").count().orderBy(F.desc("count"), "store").limit(1)
    return reports.chain_by_city(processed.join(top.select("store"), "store", "left_semi"), top.select("store").scalar())


def explore_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Filter choices and price cap for listing exploration."""
    return reports.explore_facets(processed_listings(spark, folder))


def explore_listings(spark: SparkSession, folder: str) -> DataFrame:
    """First 5,000 listings under the default price cap, no other filter."""
    processed = processed_listings(spark, folder)
    return reports.explore_listings(processed, cap=reports.price_cap(processed))


def explore_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary and 60-bin histogram of listings under the default price cap."""
    processed = processed_listings(spark, folder)
    return reports.explore_summary(processed, cap=reports.price_cap(processed))


def store_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and cities ranked by their price index, cheapest first."""
    return reports.store_rankings(metrics.store_scorecard(dispersed_listings(spark, folder)), "avg_category_price_index")


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate global price quantiles."""
    return reports.approx_price_quantiles(processed_listings(spark, folder))


# Sources and sinks ---------------------------------------------------------

def _run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job's stored layers, under the session's warehouse."""
    return f"{warehouse_dir(spark)}/{job}-{new_run_id()}"


def layer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl files and rows per store and city, saved as a JSON document."""
    report = crawl_files.layer_report(read_table(spark, folder, "listings"))
    target = _run_root(spark, "layer_report")
    report.coalesce(1).write.json(target)
    return spark.read.schema(report.schema).json(target)


def merge_crawl_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """First row per product id within each crawl file; rows without ids kept."""
    return crawl_files.merge_crawl_by_id(read_table(spark, folder, "listings"), "all")


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed layer as a snapshot, then read the newest committed one."""
    root = _run_root(spark, "snapshots")
    processed = processed_listings(spark, folder)
    layers.write_snapshot(processed, root, runs.PROCESSED_LAYER, new_run_id())
    latest = layers.read_latest_snapshot(spark, root, runs.PROCESSED_LAYER, PROCESSED)
    return latest.select("run_id", "row_ord", "store", "city", "name", "price")


def write_metric_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven metric tables of a run and count them back with declared schemas."""
    root = _run_root(spark, "metrics")
    run_id = new_run_id()
    layers.write_tables(runs.metric_tables(matched_listings(spark, folder)), root, run_id)
    back = layers.read_tables(spark, root, runs.METRIC_SCHEMAS, run_id)
    counts = [(name, df.count()) for name, df in back.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def write_analysis_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary document of counts, dispersion, correlations and sync, also written as JSON."""
    summary = runs.analysis_summary(processed_listings(spark, folder), matched_listings(spark, folder))
    target = _run_root(spark, "summary")
    summary.coalesce(1).write.json(target)
    return spark.read.schema(summary.schema).json(target)


def export_layer_csv(spark: SparkSession, folder: str) -> DataFrame:
    """CSV copy of the processed layer, all stores."""
    target = _run_root(spark, "export") + "/processed_csv"
    return layers.export_csv(processed_listings(spark, folder), target, None, overwrite=False)


def analyse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Metric tables and summary of a run, written under one run id."""
    processed, matched = processed_listings(spark, folder), matched_listings(spark, folder)
    return runs.analyse_prices(processed, matched, _run_root(spark, "analysis"), new_run_id())


def full_price_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load, clean, validate, match and analyse, every layer written under one run id."""
    return runs.full_price_run(raw_listings(spark, folder), _run_root(spark, "run"))


def reanalyse_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Store processed and matched layers, then recompute all metrics from the newest ones."""
    root = _run_root(spark, "reanalysis")
    runs.full_price_run(raw_listings(spark, folder), root, skip_analysis=True).collect()
    return runs.reanalyse_latest(spark, root)


def adjust_city_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Processed prices scaled by each chain's city factor."""
    processed = processed_listings(spark, folder)
    factors = read_table(spark, folder, "price_factors")
    return prices.adjust_prices(processed, factors).select("row_ord", "store", "city", "price", "factor", "price_adjusted")


def parse_price_text(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric value of every listing's price text."""
    raw = read_table(spark, folder, "listings")
    return raw.select("row_ord", F.col("price").alias("price_text"), parse_price_value(F.col("price")).alias("price_value"))


def derive_product_links(spark: SparkSession, folder: str) -> DataFrame:
    """Derived product links, unwrapped image links and category labels of processed listings."""
    processed = processed_listings(spark, folder)
    base = F.regexp_extract(F.col("product_url"), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    out = pages.derive_links(processed, base)
    return out.select("row_ord", "store", "name", "product_id", "derived_url", "image_url_unwrapped", "category_label")


# Extraction from captures ---------------------------------------------------

def _captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def unwrap_payload_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of aliased and tiered payloads as compact JSON text."""
    return cap.unwrap_items(_captures(spark, folder))


def flatten_variant_products(spark: SparkSession, folder: str) -> DataFrame:
    """One raw listing per variant of product-with-variants payloads."""
    return cap.flatten_variants(_captures(spark, folder)).drop("currency")


def flatten_unbranded_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variant payloads under the second profile."""
    return cap.flatten_unbranded_variants(_captures(spark, folder)).select(
        "capture_id", "product_pos", "variant_pos", "product_id", "name", "price", "quantity", "category"
    )


def extract_tiered_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings from tiered-price items."""
    return cap.extract_tiered_prices(_captures(spark, folder)).select(
        "capture_id", "pos", "product_id", "name", "brand", "price", "sale_price", "quantity", "unit", "barcode",
        "in_stock", "branch", "extra",
    )


def extract_discounted_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings from discount-style items."""
    return cap.extract_discounted(_captures(spark, folder)).select(
        "capture_id", "pos", "product_id", "name", "brand", "price", "sale_price", "barcode", "image_url", "in_stock",
        "description",
    )


def extract_aliased_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings from search items with varying keys."""
    return cap.extract_aliased(_captures(spark, folder)).select(
        "capture_id", "pos", "name", "price", "brand", "category", "image_url"
    )


def harvest_nested_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product-like objects found anywhere in nested JSON payloads."""
    return cap.harvest_nested(_captures(spark, folder)).select(
        "capture_id", "pos", "store", "city", "name", "price", "brand", "category"
    )


def extract_product_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Product cards from captured HTML pages."""
    return pages.extract_cards(_captures(spark, folder)).select("capture_id", "pos", "store", "city", "name", "price", "category")


def extract_id_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with id product-item-N from captured HTML pages."""
    return pages.extract_id_cards(_captures(spark, folder)).select("capture_id", "card", "name", "price", "image_url")


def catalog_links(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue links one level below /catalog/."""
    return pages.catalog_links(_captures(spark, folder), 1)


def new_collection_handles(spark: SparkSession, folder: str) -> DataFrame:
    """Sitemap collection handles a chain does not know yet."""
    return pages.new_collection_handles(_captures(spark, folder), read_table(spark, folder, "known_handles"))


def flatten_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Category menu sections and subsections."""
    return pages.flatten_taxonomy(_captures(spark, folder))


def branches_for_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Branches matching each city the captures were taken in."""
    caps = _captures(spark, folder)
    cities = caps.select("city").where(F.col("city").isNotNull()).distinct()
    return pages.branches_for_cities(caps, read_table(spark, folder, "city_aliases"), cities)


def assign_item_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Tiered items assigned to the menu categories their tier ids name."""
    caps = _captures(spark, folder)
    return pages.assign_item_categories(caps, pages.flatten_taxonomy(caps))


def merge_passes_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted rows merged across passes by lower-cased trimmed name."""
    rows = extract.capture_listings(_captures(spark, folder))
    merged = extract.merge_passes_by_name(rows)
    return merged.select(
        "store", "city", "name_key", "capture_id", "pass", "name", F.col("price").cast("double").alias("price")
    )


def extract_capture_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings from all captures, merged and written as the partitioned raw layer."""
    raw = extract.extract_raw_listings(_captures(spark, folder))
    return layers.write_raw_layer(raw, _run_root(spark, "raw"), new_run_id())


def raw_layer_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted raw listings written partitioned by run, store and city."""
    rows = extract.capture_listings(_captures(spark, folder))
    return layers.write_raw_layer(rows, _run_root(spark, "raw"), new_run_id())


# Price history across crawls -------------------------------------------------

def crawl_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price change of each store product between consecutive crawls."""
    return history.crawl_price_changes(read_table(spark, folder, "listings"))


def assortment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products listed, new, back again and gone in each crawl of a store and city."""
    return history.assortment_changes(read_table(spark, folder, "listings"))


def late_rows_by_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per crawl file scraped more than a day before the crawl."""
    return history.late_rows_by_crawl(read_table(spark, folder, "listings"))


# Market questions across crawls ---------------------------------------------

def fill_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest category of every processed listing that has a name but no category."""
    return categories.suggest_categories(processed_listings(spark, folder))


def category_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price index per category and overall."""
    return weekly.category_inflation(weekly.weekly_prices(read_table(spark, folder, "listings")))


def price_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each store's weekly price moves with every other store's a week later."""
    return weekly.price_followers(weekly.weekly_prices(read_table(spark, folder, "listings")), matched_listings(spark, folder))


def basket_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of each city's basket of matched products at every store and pair of stores."""
    current = offers.current_offers(raw_listings(spark, folder), values=["price"])
    return offers.basket_costs(offers.grouped_offers(current, matched_listings(spark, folder)))


def triage_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every capture; empty and broken ones are also written to a quarantine table."""
    captures = read_table(spark, folder, "captures")
    sorted_out = materialize(triage.triage_captures(captures))
    layers.write_snapshot(triage.quarantined(captures, sorted_out), _run_root(spark, "triage"), "quarantine", new_run_id())
    return sorted_out


def find_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Temporary price cuts of ten percent or more, with their length and depth."""
    return promotions.find_promotions(promotions.valid_crawl_prices(read_table(spark, folder, "listings")))


def find_copied_city_prices(spark: SparkSession, folder: str) -> DataFrame:
    """How far each store's prices in one city are those of another city times a constant."""
    return promotions.find_copied_prices(promotions.valid_crawl_prices(read_table(spark, folder, "listings")))


def pack_size_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Unit prices of each product's pack sizes at a store, against its smallest pack."""
    return products.pack_size_savings(processed_listings(spark, folder))


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product across stores, cities and crawls; the product of every listing is written to a table."""
    raw = raw_listings(spark, folder)
    path = layers.write_snapshot(products.link_products(raw), _run_root(spark, "products"), "listing_products", new_run_id())
    return products.product_master(raw, spark.read.parquet(path))
