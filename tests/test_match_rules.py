"""Matching and metric rules on small built processed rows."""

from __future__ import annotations

import math

import pytest

from pricelens.functions.similarity import greedy_clusters, lcs_length, token_set_score
from pricelens.operators import match
from pricelens.operators.prices import adjust_prices
from pricelens.schemas import PROCESSED


def processed_rows(spark, rows):
    """Processed-layer rows from dicts; absent fields are null, flags false."""
    defaults = {"_is_outlier_price": False, "_missing_price": False, "_missing_qty": False, "name_clean": "",
                "brand_clean": "", "category": ""}
    data = []
    for r in rows:
        full = {**defaults, **r}
        data.append(tuple(full.get(f.name) for f in PROCESSED.fields))
    return spark.createDataFrame(data, PROCESSED)


def test_lcs_against_dynamic_programming():
    def dp(a, b):
        prev = [0] * (len(b) + 1)
        for ch in a:
            cur = [0]
            for j, cb in enumerate(b):
                cur.append(prev[j] + 1 if ch == cb else max(prev[j + 1], cur[j]))
            prev = cur
        return prev[-1]

    pairs = [("green tea", "tea green"), ("abcbdab", "bdcaba"), ("", "x"), ("crème", "creme"), ("aaaa", "aa")]
    for a, b in pairs:
        assert lcs_length(a, b) == dp(a, b)


def test_token_set_examples():
    assert token_set_score("green tea", "tea green") == 100.0
    assert token_set_score("green tea", "green tea jasmine") == 100.0
    assert token_set_score("", "x") == 0.0
    assert 0 < token_set_score("cola 1l", "milk 1l") < 85


def test_greedy_order_matters():
    # X 'green tea', Y 'green tea jasmine', Z 'green tea cardamom' in different stores
    rows = [(1, "s1", "green tea", ""), (2, "s2", "green tea jasmine", ""), (3, "s3", "green tea cardamom", "")]
    out = greedy_clusters(rows, 10.0, 85.0)
    assert sorted(r[0] for r in out) == [1, 2, 3] and {r[1] for r in out} == {1}
    order_yxz = [rows[1], rows[0], rows[2]]
    out = greedy_clusters(order_yxz, 10.0, 85.0)
    assert sorted(r[0] for r in out) == [1, 2]


def test_greedy_skips_same_store_and_blank_names():
    rows = [(1, "s1", "green tea", ""), (2, "s1", "green tea", ""), (3, None, "green tea", ""), (4, "s2", "", "")]
    assert greedy_clusters(rows, 10.0, 85.0) == []


def _matching_rows():
    return [
        # exact key (acme, 100, g) in two stores; name plays no part
        {"row_ord": 1, "store": "a", "city": "x", "product_id": "1", "brand_clean": "acme", "quantity": 100.0,
         "unit": "g", "price": 100.0, "name_clean": "acme soap", "category": "Care"},
        {"row_ord": 2, "store": "b", "city": "x", "product_id": "2", "brand_clean": "acme", "quantity": 100.0,
         "unit": "g", "price": 100.0, "name_clean": "acme cream", "category": "Care"},
        {"row_ord": 3, "store": "b", "city": "y", "product_id": "3", "brand_clean": "acme", "quantity": 100.0,
         "unit": "g", "price": 130.0, "name_clean": "acme cream", "category": "Care"},
        # key in one store only: goes to fuzzy matching
        {"row_ord": 4, "store": "a", "city": "x", "product_id": "4", "brand_clean": "zed", "quantity": 1.0,
         "unit": "L", "price": 50.0, "name_clean": "zed cola", "category": "Drinks"},
        {"row_ord": 5, "store": "a", "city": "y", "product_id": "5", "brand_clean": "zed", "quantity": 1.0,
         "unit": "L", "price": 55.0, "name_clean": "zed cola", "category": "Drinks"},
        # blank brand: fuzzy; same block as 4 and 5 (category lower/trim, unit L)
        {"row_ord": 6, "store": "c", "city": "x", "product_id": None, "brand_clean": "", "quantity": 1.0,
         "unit": "L", "price": 60.0, "name_clean": "zed cola", "category": " drinks"},
        # an earlier exact key in code point order
        {"row_ord": 7, "store": "a", "city": "x", "product_id": "7", "brand_clean": "Zulu", "quantity": 2.0,
         "unit": "kg", "price": 10.0, "name_clean": "zulu rice", "category": "Rice"},
        {"row_ord": 8, "store": "c", "city": "x", "product_id": "8", "brand_clean": "Zulu", "quantity": 2.0,
         "unit": "kg", "price": None, "name_clean": "zulu rice", "category": "Rice"},
    ]


def test_match_products_groups_and_numbering(spark):
    m = match.match_products(processed_rows(spark, _matching_rows()))
    rows = {r.row_ord: r for r in m.rows.collect()}
    # 'Zulu' sorts before 'acme' in code point order
    assert rows[7].match_group_id == rows[8].match_group_id == "G00000001"
    assert rows[1].match_group_id == rows[2].match_group_id == rows[3].match_group_id == "G00000002"
    assert rows[1].match_method == "exact" and rows[1].match_confidence == 100.0
    # fuzzy: seed 4 claims 6 (different store); 5 shares store a with the seed
    assert rows[4].match_group_id == rows[6].match_group_id == "G00000003"
    assert rows[4].match_method == "fuzzy" and 5 not in rows
    g = rows[1]
    assert g.group_mean_price == pytest.approx(110.0) and g.group_median_price == 100.0
    assert g.group_std_price == pytest.approx(17.3205, abs=1e-4) and g.group_cv == pytest.approx(0.1575, abs=1e-4)
    assert g.group_price_range == 30.0 and g.group_spread_ratio == pytest.approx(1.3)
    assert rows[8].rel_price_position is None and rows[7].group_std_price is None
    assert rows[7].group_n_stores == 1


def test_match_is_partition_independent(spark):
    base = processed_rows(spark, _matching_rows())
    a = sorted(tuple(r) for r in match.match_products(base).rows.select("row_ord", "match_group_id").collect())
    b = sorted(tuple(r) for r in match.match_products(base.repartition(5, "row_ord")).rows
               .select("row_ord", "match_group_id").collect())
    assert a == b


def test_blocks_report_oversized(spark):
    rows = [{"row_ord": i, "store": f"s{i % 3}", "name_clean": f"thing {i}", "category": "X", "unit": None,
             "brand_clean": ""} for i in range(6)]
    rows.append({"row_ord": 99, "store": "s1", "name_clean": "lone", "category": "Y", "unit": "g", "brand_clean": ""})
    blocks = {(r.block_category, r.block_unit): (r.rows, r.kept) for r in
              match.fuzzy_blocks(processed_rows(spark, rows), match.Params(block_cap=5)).collect()}
    assert blocks == {("x", None): (6, False), ("y", "g"): (1, False)}


def test_names_are_clustered_once(spark):
    rows = match.match_products(processed_rows(spark, _matching_rows())).rows
    assert "InPandas" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_adjust_prices(spark):
    rows = spark.createDataFrame(
        [(1, "a", "x", 100.0, 7.0), (2, "a", "y", 10.125, 7.0), (3, "b", "x", None, 7.0), (4, "a", "x", 2.675, None)],
        "row_ord long, store string, city string, price double, price_per_unit double",
    )
    factors = spark.createDataFrame([("a", "x", 1.025), ("b", "x", 0.95)], "store string, city string, factor double")
    out = {r.row_ord: r for r in adjust_prices(rows, factors).collect()}
    assert (out[1].factor, out[1].price_adjusted, out[1].price_per_unit) == (1.025, 102.5, 7.0)
    assert (out[2].factor, out[2].price_adjusted) == (1.0, 10.12)
    assert out[3].price_adjusted is None and out[3].factor == 0.95
    assert out[4].price_adjusted == 2.74


def test_columns_that_matching_ignores_are_read_once(spark, scratch_dir):
    processed_rows(spark, _matching_rows()).write.parquet(f"{scratch_dir}/processed")
    rows = match.match_products(spark.read.parquet(f"{scratch_dir}/processed")).rows
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "subcategory" in line for line in plan.splitlines()) == 1
