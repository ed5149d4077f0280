"""Full runs and reanalysis: every layer written under one run id, and
metrics recomputed from the stored layers equal those of the full run."""

from __future__ import annotations

import json
import os

import pytest

from pricelens.operators import clean
from pricelens.plans import runs
from pricelens.sources import layers
from pricelens.sources.crawl_files import load_raw_listings


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reanalysis_equals_full_run(spark, small_dir, scratch_dir):
    raw = load_raw_listings(spark.read.parquet(f"{small_dir}/listings.parquet"))
    written = {r.table_name: r.rows for r in runs.full_price_run(raw, scratch_dir, run_id="20260101T000000000000Z-run001").collect()}
    for name in ["processed", "validation", "matched", *runs.METRIC_SCHEMAS, "analysis_summary"]:
        assert name in written
    first = layers.read_tables(spark, scratch_dir, runs.METRIC_SCHEMAS, "20260101T000000000000Z-run001")
    again = {r.table_name: r.rows for r in runs.reanalyse_latest(spark, scratch_dir).collect()}
    latest = layers.read_tables(spark, scratch_dir, runs.METRIC_SCHEMAS)
    for name in runs.METRIC_SCHEMAS:
        assert again[name] == written[name]
        assert _rows(latest[name]) == _rows(first[name]), name
    summary_dir = os.path.join(scratch_dir, "analysis_summary", "run_id=20260101T000000000000Z-run001")
    doc = json.loads(open([os.path.join(summary_dir, f) for f in os.listdir(summary_dir) if f.endswith(".json")][0]).read())
    assert len(doc["store_metrics"]) == first["store_metrics"].count() and len(doc["ldi"]) == first["ldi"].count()
    assert len(doc["city_price_corr_pearson"]) == len(doc["city_price_corr_spearman"]) == first["city_price_corr_pearson"].count()
    assert doc["counts"]["listings"] == written["processed"] and doc["counts"]["matched_rows"] == written["matched"]


def test_reanalysis_rebuilds_missing_matched_layer(spark, small_dir, scratch_dir):
    raw = load_raw_listings(spark.read.parquet(f"{small_dir}/listings.parquet"))
    processed_only = os.path.join(scratch_dir, "p")
    layers.write_snapshot(clean.clean_listings(raw), processed_only, runs.PROCESSED_LAYER, "r1")
    out = {r.table_name for r in runs.reanalyse_latest(spark, processed_only).collect()}
    assert "product_dispersion" in out
    assert layers.committed_runs(spark, os.path.join(processed_only, runs.MATCHED_LAYER))


def test_reanalysis_needs_processed_layer(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        runs.reanalyse_latest(spark, os.path.join(scratch_dir, "nothing"))
