"""End-to-end runs: load, clean, validate, match, analyse, with every layer
written under one run id.

Each phase builds a lazy plan; writing its layer executes it, and the next
phase reads the written layer back. The written layers cut lineage, so a
lost executor late in the run recomputes from the last layer, not from the
crawl files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.config import DEFAULT, Params
from pricelens.operators import clean, correlate, large_blocks, match, metrics, reports, validate
from pricelens.schemas import MATCHED, PROCESSED, ddl
from pricelens.sources.layers import (
    committed_runs,
    new_run_id,
    read_latest_snapshot,
    read_tables,
    write_snapshot,
    write_tables,
)

PROCESSED_LAYER = "processed"
MATCHED_LAYER = "matched"
SKIPPED_LAYER = "skipped_blocks"
LARGE_LAYER = "matched_large_blocks"
PROFILE_TABLE = "missing_profile"
VALIDATION_TABLE = "validation"
SUMMARY_TABLE = "analysis_summary"


# Declared schemas of the seven metric tables of a run.
METRIC_SCHEMAS: dict[str, T.StructType] = {
    "product_dispersion": ddl(
        "row_ord bigint, match_group_id string, mean_price double, median_price double, std_price double, "
        "min_price double, max_price double, n_stores bigint, cv double, price_range double, iqr_price double, "
        "spread_ratio double"
    ),
    "store_metrics": ddl(
        "store string, city string, avg_category_price_index double, median_price_deviation double, "
        "price_volatility_score double, price_leadership_freq double"
    ),
    "ldi": ddl("store string, n_leader bigint, ldi double"),
    "ldi_by_category": ddl("store string, category string, cat_ldi double, leader_count bigint, total_groups bigint"),
    "city_price_corr_pearson": ddl("city_a string, city_b string, n bigint, r double"),
    "city_price_corr_spearman": ddl("city_a string, city_b string, n bigint, r double"),
    "cross_store_sync": ddl("store_a string, store_b string, n bigint, r double"),
}


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def metric_tables(matched: DataFrame) -> dict[str, DataFrame]:
    """The seven metric tables of a run, in their declared schemas."""
    tables = {
        "product_dispersion": metrics.product_dispersion(matched),
        "store_metrics": metrics.store_scorecard(metrics.stored_dispersion(matched)),
        "ldi": metrics.leader_dominance(matched),
        "ldi_by_category": metrics.category_leader_dominance(matched, "store"),
        "city_price_corr_pearson": correlate.city_price_pearson(matched),
        "city_price_corr_spearman": correlate.city_price_spearman(matched),
        "cross_store_sync": correlate.store_price_sync(matched),
    }
    return {k: _conform(v, METRIC_SCHEMAS[k]) for k, v in tables.items()}


def _one_row_struct(df: DataFrame, name: str) -> F.Column:
    """The first row of a small result as a struct scalar (null when empty)."""
    return df.select(F.struct(*df.columns).alias(name)).limit(1).scalar().alias(name)


def _all_rows(df: DataFrame, name: str) -> F.Column:
    """All rows of a result per store, city or pair of them as a sorted array scalar."""
    return df.agg(F.sort_array(F.collect_list(F.struct(*df.columns)))).scalar().alias(name)


# Metric tables that the summary repeats: they grow with stores and cities, not with listings.
_SUMMARY_TABLES = ["store_metrics", "ldi", "city_price_corr_pearson", "city_price_corr_spearman"]


def analysis_summary(
    processed: DataFrame, matched: DataFrame, params: Params = DEFAULT, tables: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One-row nested summary of a run: counts, dispersion, correlations, sync, scorecard and leader dominance.

    ``tables`` are the run's metric tables when they have been written
    already; otherwise they are computed.
    """
    tables = tables or metric_tables(matched)
    dispersed = metrics.stored_dispersion(matched)
    # All rows of a group carry its figures, so any one of them will do.
    groups = matched.select("match_group_id", "group_cv", "group_spread_ratio", "group_price_range").dropDuplicates(["match_group_id"])
    counts = reports.overview_counts(processed, matched)
    kpis = reports.dispersion_kpis(groups)
    sync = correlate.sync_score(tables["cross_store_sync"])
    tiers = correlate.brand_tiers(processed, params)
    parts = {
        "size_vs_dispersion": correlate.size_vs_dispersion(dispersed, params),
        "competition_vs_spread": correlate.competition_vs_spread(matched, params),
        "brand_tier_vs_volatility": correlate.tier_vs_volatility(dispersed, tiers, params),
    }
    return counts.select(
        F.struct(*counts.columns).alias("counts"),
        _one_row_struct(kpis, "dispersion"),
        F.struct(*[_one_row_struct(v, k) for k, v in parts.items()]).alias("correlations"),
        _one_row_struct(sync, "cross_store_sync"),
        *(_all_rows(tables[name], name) for name in _SUMMARY_TABLES),
    )


def analyse_prices(processed: DataFrame, matched: DataFrame, root: str, run_id: str, params: Params = DEFAULT) -> DataFrame:
    """Write the metric tables and the JSON summary of a run; returns (table_name, rows)."""
    written = write_tables(metric_tables(matched), root, run_id)
    stored = read_tables(processed.sparkSession, root, METRIC_SCHEMAS, run_id)
    summary = analysis_summary(processed, matched, params, stored)
    summary.coalesce(1).write.mode("error").json(f"{root.rstrip('/')}/{SUMMARY_TABLE}/run_id={run_id}")
    spark = processed.sparkSession
    return written.unionByName(spark.createDataFrame([(SUMMARY_TABLE, 1)], "table_name string, rows bigint"))


def _read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def full_price_run(
    raw: DataFrame, root: str, run_id: str | None = None, skip_analysis: bool = False, params: Params = DEFAULT,
) -> DataFrame:
    """Load, clean, validate, match and (unless skipped) analyse raw listings.

    Every layer is written under ``run_id`` below ``root``; validation never
    stops the run. Returns (table_name, rows) for everything written.
    """
    spark = raw.sparkSession
    run_id = run_id or new_run_id()
    p_path = write_snapshot(clean.clean_listings(raw, params), root, PROCESSED_LAYER, run_id)
    processed = _read_layer(spark, p_path, PROCESSED)
    write_snapshot(clean.missing_profile(processed), root, PROFILE_TABLE, run_id)
    v_path = write_snapshot(validate.validate(processed, params), root, VALIDATION_TABLE, run_id)
    m = match.match_products(processed, params)
    m_path = write_snapshot(m.rows, root, MATCHED_LAYER, run_id)
    write_snapshot(m.skipped_blocks, root, SKIPPED_LAYER, run_id)
    matched = _read_layer(spark, m_path, MATCHED)
    groups = matched.select("match_group_id").distinct().count()
    l_path = write_snapshot(large_blocks.match_large_blocks(processed, params, groups), root, LARGE_LAYER, run_id)
    out = spark.createDataFrame(
        [
            (PROCESSED_LAYER, processed.count()),
            (VALIDATION_TABLE, spark.read.parquet(v_path).count()),
            (MATCHED_LAYER, matched.count()),
            (LARGE_LAYER, spark.read.parquet(l_path).count()),
        ],
        "table_name string, rows bigint",
    )
    if not skip_analysis:
        out = out.unionByName(analyse_prices(processed, matched, root, run_id, params))
    return out


def reanalyse_latest(spark: SparkSession, root: str, params: Params = DEFAULT) -> DataFrame:
    """Recompute all metrics from the newest stored processed and matched layers.

    A missing matched layer is rebuilt from the processed one; a missing
    processed layer is an error. Returns (table_name, rows) of the new run.
    """
    if not committed_runs(spark, f"{root.rstrip('/')}/{PROCESSED_LAYER}"):
        raise FileNotFoundError(f"no committed processed layer under {root}")
    processed = read_latest_snapshot(spark, root, PROCESSED_LAYER, PROCESSED).drop("run_id")
    run_id = new_run_id()
    if committed_runs(spark, f"{root.rstrip('/')}/{MATCHED_LAYER}"):
        matched = read_latest_snapshot(spark, root, MATCHED_LAYER, MATCHED).drop("run_id")
    else:
        path = write_snapshot(match.match_products(processed, params).rows, root, MATCHED_LAYER, run_id)
        matched = _read_layer(spark, path, MATCHED)
    return analyse_prices(processed, matched, root, run_id, params)
