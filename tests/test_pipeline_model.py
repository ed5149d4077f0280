"""The cleaning, matching and metric jobs against a plain pandas model, on
the small tables and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

import model
from pricelens.operators import clean, match
from pricelens.session import materialize
from pricelens.sources.crawl_files import load_raw_listings

FOLDERS = os.environ.get("MODEL_FOLDERS", "sf0.001,odd").split(",")


def _close(a, b, tol=1e-9) -> bool:
    if model.is_missing(a) or model.is_missing(b):
        return model.is_missing(a) and model.is_missing(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


@pytest.fixture(scope="module", params=FOLDERS)
def layers(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    listings = spark.read.parquet(f"{folder}/listings.parquet")
    processed = materialize(clean.clean_listings(load_raw_listings(listings)))
    matched = materialize(match.match_products(processed).rows)
    expected_processed = model.clean(pd.read_parquet(f"{folder}/listings.parquet"))
    return processed, matched, expected_processed


def test_clean_listings_matches_model(layers):
    processed, _, exp = layers
    got = processed.toPandas().set_index("row_ord").sort_index()
    exp = exp.set_index("row_ord").sort_index()
    assert list(got.index) == list(exp.index)
    for col in ["store", "city", "product_id", "name_clean", "brand_clean", "category", "price", "quantity", "unit",
                "in_stock", "_missing_price", "_missing_qty", "_is_outlier_price"]:
        bad = [r for r in got.index if not _close(got.at[r, col], exp.at[r, col])]
        assert not bad, (col, bad[:5], [(got.at[r, col], exp.at[r, col]) for r in bad[:5]])
    # unit prices are rounded to 4 decimals; a tie may round either way
    bad = [r for r in got.index if not _close(got.at[r, "price_per_unit"], exp.at[r, "price_per_unit"], 2e-4)]
    assert not bad


def test_scraped_at_is_utc(layers):
    processed, _, exp = layers
    got = processed.select("row_ord", "scraped_at").toPandas().set_index("row_ord").sort_index()
    exp = exp.set_index("row_ord").sort_index()
    for r in got.index:
        a, b = got.at[r, "scraped_at"], exp.at[r, "scraped_at"]
        assert (pd.isna(a) and pd.isna(b)) or pd.Timestamp(a) == pd.Timestamp(b), r


def test_match_products_matches_model(layers):
    processed, matched, _ = layers
    exp = model.match(processed.toPandas())
    got = matched.select("row_ord", "match_group_id", "match_method", "match_confidence").toPandas()
    exp = exp.set_index("row_ord").sort_index()
    got = got.set_index("row_ord").sort_index()
    assert list(got.index) == list(exp.index)
    assert (got["match_group_id"] == exp["match_group_id"]).all()
    assert (got["match_method"] == exp["match_method"]).all()
    assert all(_close(a, b) for a, b in zip(got["match_confidence"], exp["match_confidence"]))


def test_group_stats_match_model(layers):
    _, matched, _ = layers
    got = match.group_price_stats(matched, with_iqr=True).toPandas().set_index("match_group_id").sort_index()
    exp = model.group_stats(matched.select("row_ord", "match_group_id", "store", "price").toPandas())
    exp = exp.set_index("match_group_id").sort_index()
    assert list(got.index) == list(exp.index)
    for col in exp.columns:
        bad = [g for g in exp.index if not _close(got.at[g, col], exp.at[g, col], 1e-9)]
        assert not bad, (col, bad[:3])
    assert (got["n_distinct_stores"] >= 2).all()


def test_relative_position_averages_one(layers):
    _, matched, _ = layers
    pdf = matched.where("price is not null").groupBy("match_group_id").avg("rel_price_position").toPandas()
    assert all(abs(v - 1.0) < 1e-9 for v in pdf.iloc[:, 1])


def test_name_similarity_pairs_match_model(layers):
    processed, _, _ = layers
    got = {(r.row_a, r.row_b, round(r.score, 9)) for r in match.name_similarity_pairs(processed).collect()}
    assert got == model.similar_pairs(processed.toPandas())
