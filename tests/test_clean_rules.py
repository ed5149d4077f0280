"""Cleaning rules on small built rows, including boundary and odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelens.functions.prices import parse_price_text
from pricelens.operators import clean
from pricelens.schemas import RAW_TEXT
from pricelens.sources.crawl_files import load_raw_listings


def raw_rows(spark, rows):
    """Raw text rows from dicts; absent fields are null."""
    names = [f.name for f in RAW_TEXT.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, RAW_TEXT)


def test_load_raw_drops_checkpoints_helpers_and_null_words(spark):
    df = spark.createDataFrame(
        [(1, "a", "x", "NA", "f.csv", "h"), (2, "a", " NA", "007", "f_ckpt.csv", "h"), (3, "b", "None", "", "g.csv", "h")],
        "row_ord long, store string, city string, product_id string, _source_file string, _helper string",
    )
    out = {r.row_ord: r for r in load_raw_listings(df).collect()}
    assert set(out) == {1, 3}
    assert out[1].product_id is None and out[1].city == "x"
    assert out[3].city is None and out[3].product_id is None
    assert "_helper" not in load_raw_listings(df).columns and "_source_file" not in load_raw_listings(df).columns


def test_coerce_numbers_times_and_stock(spark):
    rows = [
        {"row_ord": 1, "price": "255.5", "quantity": ".5", "sale_price": "1e3", "in_stock": "YES",
         "scraped_at": "2026-02-01T10:00:00+05:00"},
        {"row_ord": 2, "price": "1,250.00", "quantity": "Large", "sale_price": "NaN", "in_stock": " true",
         "scraped_at": "2026-02-01 10:00:00"},
        {"row_ord": 3, "price": "12d", "quantity": "-2", "sale_price": "1e999", "in_stock": "1.0",
         "scraped_at": "2026-02-01T10:00:00.123456"},
        {"row_ord": 4, "price": "Rs. 250", "in_stock": "No", "scraped_at": "not available"},
    ]
    out = {r.row_ord: r for r in clean.coerce_types(raw_rows(spark, rows)).collect()}
    assert out[1].price == 255.5 and out[1].quantity == 0.5 and out[1].sale_price == 1000.0
    assert out[2].price is None and out[2].quantity is None and out[2].sale_price is None
    assert out[3].price is None and out[3].quantity == -2.0 and out[3].sale_price is None
    assert out[4].price is None
    assert [out[i].in_stock for i in (1, 2, 3, 4)] == [True, None, None, False]
    assert out[1].scraped_at == dt.datetime(2026, 2, 1, 5, 0)
    assert out[2].scraped_at == dt.datetime(2026, 2, 1, 10, 0)
    assert out[3].scraped_at == dt.datetime(2026, 2, 1, 10, 0, 0, 123456)
    assert out[4].scraped_at is None


def test_exact_and_keyed_dedup(spark):
    rows = [
        {"row_ord": 5, "store": "s", "product_id": "1", "city": "a", "price": "10"},
        {"row_ord": 2, "store": "s", "product_id": "1", "city": "b", "price": "11"},
        {"row_ord": 3, "store": "t", "product_id": "1", "city": "a", "price": "10"},
        {"row_ord": 7, "store": "s", "product_id": None, "name": "x", "price": "1.0"},
        {"row_ord": 8, "store": "s", "product_id": None, "name": "x", "price": "1"},
        {"row_ord": 9, "store": "s", "product_id": "", "name": "x", "price": "1.0"},
        {"row_ord": 10, "store": "s", "product_id": "A1 ", "name": "y"},
        {"row_ord": 11, "store": "s", "product_id": "a1", "name": "y"},
    ]
    typed = clean.coerce_types(raw_rows(spark, rows))
    survivors = {r.row_ord: r.copies for r in clean.exact_duplicate_survivors(typed).collect()}
    # 7 and 8 are equal after typing (1.0 == 1); 9 differs by its empty id
    assert survivors[7] == 2 and 8 not in survivors and survivors[9] == 1
    kept = sorted(r.row_ord for r in clean.dedup_listings(typed).collect())
    assert kept == [2, 3, 7, 9, 10, 11]
    assert kept == sorted(r.row_ord for r in clean.dedup_by_key(clean.drop_exact_duplicates(typed)).collect())


def test_normalize_text_examples(spark):
    rows = [
        {"row_ord": 1, "name": "  Green  TEA  ", "brand": "Acme Pvt. Ltd.", "category": "  Tea "},
        {"row_ord": 2, "name": None, "brand": "Acme (Pvt) Ltd", "category": None},
        {"row_ord": 3, "name": "x", "brand": "Co-op", "category": "a"},
        {"row_ord": 4, "name": "x", "brand": "Cocoa", "category": "a"},
        {"row_ord": 5, "name": "x", "brand": "Ltd  Acme  Foods", "category": "a"},
    ]
    out = {r.row_ord: r for r in clean.normalize_text(raw_rows(spark, rows)).collect()}
    assert out[1].name_clean == "green tea" and out[1].brand_clean == "acme" and out[1].category == "Tea"
    assert out[2].name_clean == "" and out[2].brand_clean == "acme ()" and out[2].category == ""
    assert out[3].brand_clean == "-op" and out[4].brand_clean == "cocoa"
    assert out[5].brand_clean == "acme  foods"


def test_fill_sizes_examples(spark):
    names = {
        1: "cola 6 x 250ml", 2: "tea 200gms", 3: "water 1,500ml", 4: "juice 1000ml", 5: "Milk 1.5 Ltr",
        6: "Sugar 5KG", 7: "eggs 1 dozen", 8: "pills 500 MG", 9: "no size", 10: "bags 3pack",
    }
    rows = [{"row_ord": k, "name": v} for k, v in names.items()]
    rows.append({"row_ord": 11, "name": "juice 1000ml", "quantity": "2", "unit": "kg"})
    rows.append({"row_ord": 12, "name": "juice 1000ml", "quantity": "2"})
    out = {r.row_ord: (r.quantity, r.unit) for r in clean.fill_sizes(clean.coerce_types(raw_rows(spark, rows))).collect()}
    assert out[1] == (250.0, "ml") and out[2] == (None, None) and out[3] == (500.0, "ml")
    assert out[4] == (1.0, "L") and out[5] == (1.5, "L") and out[6] == (5.0, "kg")
    assert out[7] == (1.0, "doz") and out[8] == (500.0, "mg") and out[9] == (None, None)
    assert out[10] == (3.0, "pack") and out[11] == (2.0, "kg") and out[12] == (1.0, "L")


def test_unit_prices_and_bounds(spark):
    rows = [
        {"row_ord": 1, "price": "50", "quantity": "200", "unit": "g"},
        {"row_ord": 2, "price": "500", "quantity": "2", "unit": "kg"},
        {"row_ord": 3, "price": "10", "quantity": "500", "unit": "mg"},
        {"row_ord": 4, "price": "10", "quantity": "0", "unit": "g"},
        {"row_ord": 5, "price": "0.99", "quantity": "1", "unit": "L", "price_per_unit": "7"},
        {"row_ord": 6, "price": "500000.01", "quantity": "1", "unit": "L"},
        {"row_ord": 7, "price": "1"}, {"row_ord": 8, "price": "500000", "quantity": "1"},
    ]
    df = clean.enforce_price_bounds(clean.fill_unit_prices(clean.coerce_types(raw_rows(spark, rows))))
    out = {r.row_ord: r for r in df.collect()}
    assert out[1].price_per_unit == 25.0 and out[2].price_per_unit == 250.0 and out[3].price_per_unit == 0.02
    assert out[4].price_per_unit is None and out[5].price_per_unit == 7.0
    assert out[6].price_per_unit == 500000.01
    assert out[5].price is None and out[5]._missing_price and out[6].price is None
    assert out[7].price == 1.0 and out[8].price == 500000.0 and not out[8]._missing_price
    assert out[7]._missing_qty and not out[8]._missing_qty


def test_outlier_example_and_small_groups(spark):
    rows = [{"row_ord": i, "store": "s", "category": "c", "price": p} for i, p in enumerate(["10", "11", "12", "13", "100"])]
    rows += [{"row_ord": 10 + i, "store": "s", "category": "d", "price": p} for i, p in enumerate(["1", "1000"])]
    rows += [{"row_ord": 20, "store": None, "category": "c", "price": "100000"}]
    rows += [{"row_ord": 21, "store": "s", "category": "c", "price": None}]
    df = clean.flag_outliers(clean.coerce_types(raw_rows(spark, rows)))
    flags = {r.row_ord: r._is_outlier_price for r in df.collect()}
    assert [k for k, v in flags.items() if v] == [4]
    assert all(v is not None for v in flags.values())


def test_constant_group_has_no_z_flag(spark):
    rows = [{"row_ord": i, "store": "s", "category": "c", "price": "5"} for i in range(6)]
    df = clean.flag_outliers(clean.coerce_types(raw_rows(spark, rows)))
    assert not any(r._is_outlier_price for r in df.collect())


def test_missing_profile(spark):
    rows = [{"row_ord": 1, "name": "a", "brand": None}, {"row_ord": 2, "name": "", "brand": None},
            {"row_ord": 3, "name": None, "brand": "b"}]
    prof = {r.column_name: (r.share, r.over) for r in clean.missing_profile(raw_rows(spark, rows)).collect()}
    assert "row_ord" not in prof
    assert prof["name"] == (1 / 3, True) and prof["brand"] == (2 / 3, True) and prof["store"] == (1.0, True)
    empty = clean.missing_profile(raw_rows(spark, []))
    assert all(r.share is None and r.over is False for r in empty.collect())


def test_parse_price_text_examples(spark):
    df = spark.createDataFrame(
        [("Rs. 1,234.50",), ("PKR250",), ("Rs.80 - Rs.95",), ("-5",), ("NaN",), (None,), ("abc",)], "t string"
    )
    assert [r.v for r in df.select(parse_price_text(F.col("t")).alias("v")).collect()] == [
        1234.5, 250.0, 80.0, 5.0, None, None, None
    ]


def test_clean_listings_empty_input_keeps_schema(spark):
    out = clean.clean_listings(raw_rows(spark, []))
    assert out.count() == 0
    assert out.columns[:3] == ["row_ord", "store", "city"] and out.columns[-1] == "extra"
