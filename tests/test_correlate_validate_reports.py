"""Correlations, data checks and reporting queries on small built tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pricelens.operators import reports, validate


def _avg_ranks(x):
    return pd.Series(x).rank(method="average").to_numpy()


def test_checks_on_built_rows(spark):
    rows = [
        (1, "n1", 0.5, "c", "s1", "x", 1.0, "L", 0.001),
        (2, "n1", 0.5, "c", "s1", "x", 1.0, "L", 0.001),
        (3, "n2", 600000.0, None, "s2", "y", -1.0, "g", 1.0),
        (4, "n3", 20.0, "c", "s2", "x", 60000.0, "ml", 2.0),
    ]
    df = spark.createDataFrame(rows, "row_ord long, name string, price double, category string, store string, "
                                     "city string, price_per_unit double, unit string, quantity double")
    comp = {r.check: (r.status, r.observed) for r in validate.completeness_checks(df).collect()}
    assert comp["required_columns"] == ("pass", 0.0) and comp["missing_category"] == ("pass", 0.25)
    dup = {r.check: (r.status, r.observed) for r in validate.duplicate_checks(df).collect()}
    assert dup == {"exact_duplicates": ("fail", 1.0), "soft_duplicates": ("fail", 1.0)}
    rng = {r.check: (r.status, r.observed) for r in validate.range_checks(df).collect()}
    assert rng == {"price_range": ("fail", 3.0), "unit_price_range": ("fail", 2.0), "unit_consistency": ("fail", 2.0)}
    glob = {r.check: r.status for r in validate.global_outlier_checks(df).collect()}
    assert glob == {"price_outliers": "pass"}
    cov = {r.check: (r.status, r.observed, r.detail) for r in validate.coverage_checks(df).collect()}
    assert cov["store_coverage"] == ("fail", 2.0, "s1=2 | s2=2") and cov["city_coverage"][:2] == ("pass", 1.0)
    full = validate.validate(df).collect()
    assert len(full) == 14 and full[0].total == 14 and full[0].failed == 6


def test_histogram_edges(spark):
    vals = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (5.0,)], "v double")
    h = reports.equal_width_histogram(vals, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 1, 2] and h[0].lower == 1.0 and h[-1].upper == 5.0
    same = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    h = reports.equal_width_histogram(same, "v", 3).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 0, 0]
    none = spark.createDataFrame([], "v double")
    assert reports.equal_width_histogram(none, "v", 3).count() == 0


def test_top_k_and_rankings(spark):
    reps = spark.createDataFrame(
        [("G1", 5, False, "a", "c", 0.5, 1.0, 2.0, 1.0, 2.0), ("G2", 3, True, "b", "c", 0.5, 1.0, 2.0, 1.0, 2.0),
         ("G3", 9, False, "c", "c", 0.9, 1.0, 2.0, 1.0, 2.0), ("G4", 1, False, "d", "c", None, 1.0, 2.0, 1.0, 2.0)],
        "match_group_id string, row_ord long, _unkeyed boolean, name string, category string, group_cv double, "
        "group_spread_ratio double, group_price_range double, group_min_price double, group_max_price double",
    )
    top = [r.match_group_id for r in reports.most_dispersed_groups(reps, 2).collect()]
    assert top == ["G3", "G1"]
    card = spark.createDataFrame([("a", "x", 0.5), ("b", "x", None), ("a", "y", 0.9)],
                                 "store string, city string, price_leadership_freq double")
    ranks = [(r.store, r.city, r.rank) for r in reports.store_rankings(card, "price_leadership_freq").collect()]
    assert ranks == [("a", "y", 1), ("a", "x", 2), ("b", "x", 3)]


def test_explore_filters_and_summary(spark):
    df = spark.createDataFrame(
        [(1, "s", "x", "p1", "c", 10.0), (2, "s", "y", None, "c", 20.0), (3, "t", "x", "p3", "d", None),
         (4, "t", "x", "p4", "d", 30.0)],
        "row_ord long, store string, city string, product_id string, category string, price double",
    )
    for c in ["name", "brand", "unit", "product_url"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ["quantity", "price_per_unit"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    df = df.withColumn("in_stock", F.lit(None).cast("boolean"))
    rows = [r.row_ord for r in reports.explore_listings(df, cities=["x"], cap=100).collect()]
    assert rows == [1, 4]
    rows = [r.row_ord for r in reports.explore_listings(df, cap=25, limit=2).collect()]
    assert rows == [1, 2]
    s = reports.explore_summary(df, stores=["s", "t"], cap=1000, bins=2).orderBy("bin").collect()
    assert [r["count"] for r in s] == [1, 2] and s[0].rows == 3 and s[0].stores == 2 and s[0].median_price == 20.0


def test_category_leader_matrix_fills_gaps(spark):
    cat = spark.createDataFrame(
        [("a", "Tea", 0.5), ("b", "Tea", 1.0), ("c", "Tea", 0.25), ("a", "Rice", 1.0), ("b", "Rice", 0.5),
         ("c", "Soap", 1.0)],
        "store string, category string, cat_ldi double",
    )
    m = reports.category_leader_matrix(cat, 2).collect()
    assert [r.store for r in m] == ["a", "b", "c"]
    assert list(m[0].asDict()) == ["store", "Tea", "Rice"]
    assert (m[2]["Tea"], m[2]["Rice"]) == (0.25, 0.0)
