"""Extraction from captured payloads. All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pricelens.sources import captures as cap
from pricelens.sources import extract

CAPTURE_SCHEMA = (
    "capture_id long, store string, city string, branch string, kind string, pass int, url string, "
    "context string, body string, captured_at timestamp"
)
WHEN = dt.datetime(2026, 2, 1, 12, 0)


def captures(spark, rows):
    data = [(i, r.get("store", "s1"), r.get("city", "c1"), r.get("branch"), r["kind"], r.get("pass", 1),
             r.get("url", "https://shop.example/x"), r.get("context", ""), r["body"], WHEN) for i, r in rows]
    return spark.createDataFrame(data, CAPTURE_SCHEMA)


def test_unwrap_items(spark):
    rows = [
        (1, {"kind": "aliased", "body": '[{"b": 1, "a": 2}, {"name": "x"}]'}),
        (2, {"kind": "aliased", "body": '{"meta": {"n": 1}, "items": "no", "results": [{"z": 1}], "hits": [1]}'}),
        (3, {"kind": "aliased", "body": '{"data": {"items": [1]}}'}),
        (4, {"kind": "tiered", "body": '{"data": [{"id": 5}'}),
        (5, {"kind": "aliased", "body": ""}),
    ]
    got = sorted((r.capture_id, r.pos, json.loads(r.item)) for r in cap.unwrap_items(captures(spark, rows)).collect())
    assert got == [(1, 0, {"b": 1, "a": 2}), (1, 1, {"name": "x"}), (2, 0, {"z": 1})]
    first = [r.item for r in cap.unwrap_items(captures(spark, rows)).collect() if r.capture_id == 1 and r.pos == 0][0]
    assert first.index('"b"') < first.index('"a"')


def test_variant_profiles(spark):
    body = json.dumps({"products": [
        {"title": "  Green   Tea ", "vendor": " ", "product_type": "", "images": [{"src": "i1"}, {"src": "i2"}],
         "variants": [{"id": 11, "title": "Default Title", "price": "0", "compare_at_price": "120.50",
                       "available": True, "barcode": ""},
                      {"id": 12, "title": "Large", "price": "Rs. 1,200", "available": False, "barcode": "0012"}]},
        {"title": "ab", "variants": [{"id": 13, "title": "", "price": "5"}]},
    ]})
    caps = captures(spark, [(1, {"kind": "variants", "body": body, "context": "Drinks"})])
    a = {r.product_id: r for r in cap.flatten_variants(caps).collect()}
    assert set(a) == {"11", "12"}
    assert a["11"].name == "Green Tea" and a["11"].price == 120.5 and a["11"].brand is None
    assert a["11"].category == "Drinks" and a["11"].image_url == "i1" and a["11"].barcode is None
    assert a["12"].name == "Green Tea - Large" and a["12"].price == 1200.0 and a["12"].in_stock is False
    b = {r.product_id: r for r in cap.flatten_unbranded_variants(caps).collect()}
    assert set(b) == {"13"}
    assert b["13"].name == "ab" and b["13"].price == 5.0 and b["13"].quantity is None


def test_tiered_prices(spark):
    items = [
        {"id": 1, "product_name": "Milk 1L", "price": 100, "sell_price": 0, "sale_price": 95, "mrp_price": 110,
         "weight": "", "unit_type": "", "available_stock": 3, "storeId": 7, "product_code_app": "001"},
        {"id": 2, "product_name": "Rice", "price": 50, "sell_price": 50, "mrp_price": 50, "weight": "5",
         "unit_type": "kg", "available_stock": 0, "storeId": 7},
        {"id": 3, "product_name": "", "price": 10},
        {"id": 4, "product_name": "Free", "price": 0, "sell_price": 0, "sale_price": 0, "mrp_price": 0},
    ]
    caps = captures(spark, [(1, {"kind": "tiered", "body": json.dumps({"data": items}), "branch": "7"})])
    out = {r.product_id: r for r in cap.extract_tiered_prices(caps).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"].price == 95.0 and out["1"].sale_price == 110.0 and out["1"].quantity == "1.0"
    assert out["1"].unit == "L" and out["1"].in_stock and out["1"].branch == "7" and out["1"].barcode == "001"
    assert out["2"].sale_price is None and (out["2"].quantity, out["2"].unit) == ("5", "kg") and not out["2"].in_stock
    assert json.loads(out["1"].extra)["mrp_price"] == 110.0


def test_discounted_items(spark):
    items = [
        {"id": 1, "name": "", "dish_name": "Tea", "price": 100, "discount_price": 0, "base_price": 90,
         "barcode": None, "tp_product_code": "TP1", "img_url": None, "image": "/i.jpg", "desc": " "},
        {"id": 2, "name": "Cola", "price": 50, "discount_price": 40, "base_price": 45, "availability": 0},
        {"id": 3, "name": "Free", "price": 0},
        {"id": 4, "name": " ", "dish_name": None, "price": 5},
    ]
    caps = captures(spark, [(1, {"kind": "discounted", "body": json.dumps({"data": {"items": items}})})])
    out = {r.product_id: r for r in cap.extract_discounted(caps).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"].name == "Tea" and out["1"].sale_price == 90.0 and out["1"].barcode == "TP1"
    assert out["1"].image_url == "/i.jpg" and out["1"].in_stock is True and out["1"].description is None
    assert out["2"].sale_price == 40.0 and out["2"].in_stock is False


def test_aliased_items(spark):
    body = json.dumps({"data": [
        {"ti": "x", "title": "ab", "label": "Butter 200g", "price": "free", "amount": "PKR 1,250", "image": "/m/1.png"},
        {"name": "Jam", "price": "Rs.80 - Rs.95", "category": "Spreads", "image": "https://cdn.example/j.png"},
        {"name": "Nope", "price": "0"},
    ]})
    caps = captures(spark, [(1, {"kind": "aliased", "body": body, "url": "https://www.shop.example/search?q=a",
                                 "context": ""})])
    out = {r.pos: r for r in cap.extract_aliased(caps).collect()}
    assert set(out) == {0, 1}
    assert out[0].name == "Butter 200g" and out[0].price == 1250.0
    assert out[0].image_url == "https://www.shop.example/m/1.png"
    assert out[1].price == 80.0 and out[1].category == "Spreads"


def test_nested_harvest(spark):
    deep = {"productName": "Deep item here", "finalPrice": "Rs. 99"}
    for _ in range(12):
        deep = {"block": [deep]}
    body = json.dumps({"a": {"productName": "Chips 50g", "finalPrice": 40, "brandName": "Crunch"},
                       "b": [{"name": "Chips 50G ", "price": 45}, {"title": "Soda", "price": 20}],
                       "deep": deep})
    caps = captures(spark, [(1, {"kind": "nested", "body": body, "context": "Snacks"})])
    out = [(r.name, r.price, r.brand, r.category) for r in cap.harvest_nested(caps).orderBy("pos").collect()]
    assert out == [("Chips 50g", 40.0, "Crunch", "Snacks"), ("Soda", 20.0, None, "Snacks")]
    assert cap.harvest_document({"x": [{"name": "Item four", "price": 3}]}) == [("Item four", 3.0, "", "")]


def test_merge_passes_by_name(spark):
    rows = spark.createDataFrame(
        [("s", "c", " Tea ", 2, 1, 0, 10.0), ("s", "c", "tea", 1, 9, 3, 11.0), ("s", "c", "tea", 1, 9, 1, 12.0),
         ("s", "c", " ", 1, 1, 0, 1.0), ("s", "d", "tea", 2, 1, 0, 13.0)],
        "store string, city string, name string, pass int, capture_id long, pos int, price double",
    )
    out = {(r.store, r.city, r.name_key): r.price for r in extract.merge_passes_by_name(rows).collect()}
    assert out == {("s", "c", "tea"): 12.0, ("s", "d", "tea"): 13.0}


def test_capture_listings_on_test_tables(spark, small_dir):
    caps = spark.read.parquet(f"{small_dir}/captures.parquet")
    raw = extract.extract_raw_listings(caps)
    assert raw.count() > 0
    assert raw.where("currency <> 'PKR' or store is null or name is null").count() == 0
    dup = raw.where("product_id is not null and product_id <> ''").groupBy("store", "city", "branch", "product_id").count()
    assert dup.where("count > 1").count() == 0


def test_merge_by_id_within_a_crawl(spark):
    rows = spark.createDataFrame(
        [("s", "c", "7", "p1", 2, 5, 0, "late pass"), ("s", "c", "7", "p1", 1, 9, 3, "first"),
         ("s", "c", "8", "p1", 1, 1, 0, "other branch"), ("s", "c", "7", None, 1, 1, 1, "no id a"),
         ("s", "c", "7", "", 1, 1, 2, "no id b")],
        "store string, city string, branch string, product_id string, pass int, capture_id long, pos int, name string",
    )
    names = lambda policy: sorted(r.name for r in extract.merge_by_id(rows, policy).collect())
    assert names("all") == ["first", "no id a", "no id b", "other branch"]
    assert names("none") == ["first", "other branch"]
    assert names("first") == ["first", "no id a", "other branch"]
