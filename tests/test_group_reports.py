"""Reports over match groups, on small tables worked out by hand."""

from __future__ import annotations

import pytest

from pricelens.operators import  reports
from pricelens.schemas import MATCHED


@pytest.fixture(scope="module")
def matched(spark):
    g1 = {"match_group_id": "G1", "group_cv": 0.2, "group_spread_ratio": 1.5, "group_price_range": 5.0, "group_n_stores": 3}
    g2 = {"match_group_id": "G2", "group_cv": 0.4, "group_spread_ratio": 2.0, "group_price_range": 10.0, "group_n_stores": 3}
    g3 = {"match_group_id": "G3", "group_price_range": 0.0, "group_n_stores": 1}
    rows = [
        g1 | {"row_ord": 2, "product_id": None, "category": "b"}, g1 | {"row_ord": 5, "product_id": "p5", "category": "b"},
        g2 | {"row_ord": 9, "product_id": "p9", "category": "c"}, g2 | {"row_ord": 7, "product_id": "p7", "category": "a"},
        g1 | {"row_ord": 8, "product_id": "p8", "category": "a"}, g1 | {"row_ord": 6, "product_id": "p6", "category": "a"},
        g2 | {"row_ord": 10, "product_id": "p10", "category": "b"}, g3 | {"row_ord": 1, "product_id": "p1", "category": "c"},
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in MATCHED.fields) for r in rows], MATCHED)


def test_representative_is_the_first_row_with_an_id(matched):
    found = {r.match_group_id: r.row_ord for r in reports.group_representatives(matched).collect()}
    assert found == {"G1": 5, "G2": 7, "G3": 1}


def test_dispersion_over_groups(matched):
    reps = reports.group_representatives(matched)
    assert tuple(reports.dispersion_kpis(reps).first()) == pytest.approx((3, 0.3, 1.75, 5.0))
    found = {r.group_n_stores: (r.groups, r.mean_cv) for r in reports.dispersion_by_competition(reps).collect()}
    assert found == {3: (2, pytest.approx(0.3)), 1: (1, None)}


def test_category_dispersion_needs_enough_values(matched):
    # c has the highest mean but one value only; a and b tie, and a comes first.
    found = [(r.category, r["values"]) for r in reports.category_dispersion(matched, 2, 2).collect()]
    assert found == [("a", 3), ("b", 3)]


def test_trimmed_histogram(spark):
    reps = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 5.0, None]], "group_spread_ratio double")
    found = [tuple(r) for r in reports.trimmed_histogram(reps, bins=2, quantile=0.75).collect()]
    assert found == [(1, 1.0, 2.0, 1, 2.0), (2, 2.0, 3.0, 2, 2.0)]


def test_facets(spark):
    rows = [("s2", "x", "c", 1.0), ("s1", None, "c", 2.9), ("s1", "x", None, 4.0), ("s1", "x", "c", None)]
    df = spark.createDataFrame(rows, "store string, city string, category string, price double")
    assert [tuple(r) for r in reports.explore_facets(df, 0.5).collect()] == [
        ("category", "c", None), ("city", "x", None), ("price_cap", None, 2), ("store", "s1", None), ("store", "s2", None)]


def test_overview_counts(spark, matched):
    processed = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), ("b", None)], "store string, city string")
    assert tuple(reports.overview_counts(processed, matched).first()) == (5, 2, 2, matched.count(), 3)


def test_approximate_quantiles_are_near_their_rank(spark):
    prices = sorted((i * 7919 % 10_007) / 4 for i in range(10_000))
    table = spark.createDataFrame([(p,) for p in [*prices[::2], None, *prices[1::2]]], "price double").repartition(7)
    found = reports.approx_price_quantiles(table, [0.0, 0.25, 0.5, 0.97, 1.0], 0.01).collect()
    assert [r.p for r in found] == [0.0, 0.25, 0.5, 0.97, 1.0] and {r.n for r in found} == {10_000}
    for r in found:
        assert abs(prices.index(r.value) + 1 - r.p * 10_000) <= 101
