"""Very deep pages and payloads, and values that an export must not change. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from pricelens.sources import captures as cap
from pricelens.sources.layers import export_csv

CARD = '<div class="product-item"><a class="product-item-link">Green tea 100 g</a><span class="price">Rs. 1,250</span></div>'


def test_deep_json_does_not_stop_other_payloads(spark):
    good = '{"a": [{"productName": "Green tea", "finalPrice": "1,250"}]}'
    rows = [(1, "s", "c", "", "nested", "[" * 100_000 + "]" * 100_000), (2, "s", "c", "", "nested", good)]
    found = cap.harvest_nested(spark.createDataFrame(rows, "capture_id long, store string, city string, context string, kind string, body string"))
    assert [(r.capture_id, r.name, r.price) for r in found.collect()] == [(2, "Green tea", 1250.0)]


def test_export_keeps_spaces_and_microseconds(spark, scratch_dir):
    time = datetime(2026, 2, 3, 4, 5, 6, 542430)
    export_csv(spark.createDataFrame([(" tea ", time)], "name string, at timestamp"), f"{scratch_dir}/out")
    row = spark.read.option("header", True).schema("name string, at timestamp").csv(f"{scratch_dir}/out").first()
    assert tuple(row) == (" tea ", time)
