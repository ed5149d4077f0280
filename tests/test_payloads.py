"""Whole and broken payloads, and what extraction makes of them. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from test_extract import CAPTURE_SCHEMA, WHEN, captures
from pricelens.sources import captures as cap
from pricelens.sources import triage

WHOLE = ['{"a": [1, -2.5e+3, "x\\u00e9\\n", null, true], "b": {}}', "[]", ' "text" ', "0", "[[], {}]", '{"a":1,"a":2}', "1" * 5000]
BROKEN = ["", " ", "{", '{"a":1', '{"a" 1}', '{"a":1,}', "[1,]", "[1 2]", "01", "+1", "NaN", "[Infinity]", "'x'", '"\t"', '"\\x"', '{"a":1} tail',
          '{"a":1}{"b":2}', "[1]]", "[1]] x", '{"a":1}} x', "1,2", '1,"end":1} x', "{1:2}", "[}", "tru", '{"a":1}, x', "]["]


def test_triage(spark):
    def at(minute):
        return WHEN + dt.timedelta(minutes=minute)

    rows = [(5, "s", "c", None, "tiered", 1, "u", "x", "{}", at(0)), (1, "s", "c", None, "tiered", 1, "u", "x", "{}", at(3)),
            (4, "s", "c", None, "tiered", 1, "u", "x", "{}", at(0)), (2, "s", "c", "", "tiered", 1, "u", "x", "{}", at(9)),
            (3, "s", "c", None, "tiered", 1, "u", "x", "{} ", at(1)), (6, "s", "c", None, "cards", 1, "u", "x", "<p>a", at(1)),
            (7, "s", "c", None, "cards", 1, "u", "x", "<p>a</p>", at(1)), (8, "s", "c", None, "nested", 1, "u", "x", " \n", at(1)),
            (9, "s", "c", None, "nested", 1, "u", "x", "[" * 99_999 + "]" * 99_999, at(1)), (10, "s", "c", None, "nested", 1, "u", "x", "[1", at(1))]
    table = spark.createDataFrame(rows, CAPTURE_SCHEMA)
    found = triage.triage_captures(table)
    assert {r.capture_id: (r.status, r.first_capture_id) for r in found.collect()} == {
        4: ("new", 4), 5: ("repeat", 4), 1: ("repeat", 4), 2: ("new", 2), 3: ("new", 3), 6: ("broken", None), 7: ("new", 7), 8: ("empty", None),
        9: ("new", 9), 10: ("broken", None)}
    assert {(r.capture_id, r.body, r.status) for r in triage.quarantined(table, found).collect()} == {
        (6, "<p>a", "broken"), (8, " \n", "empty"), (10, "[1", "broken")}
    assert triage.triage_captures(table.limit(0)).count() == 0


def test_text_that_looks_like_an_array_is_not_one(spark):
    rows = [(1, {"kind": "aliased", "body": '{"data":"[new] milk","items":[{"name":"Milk","price":2}]}'}),
            (2, {"kind": "aliased", "body": '{"items":[{"name":"Milk","price":2}]} tail'}), (3, {"kind": "aliased", "body": '[{"data":[1]}]'})]
    assert sorted((r.capture_id, r.item) for r in cap.unwrap_items(captures(spark, rows)).collect()) == [(1, '{"name":"Milk","price":2}'), (3, '{"data":[1]}')]
    assert [r.name for r in cap.extract_aliased(captures(spark, rows)).collect()] == ["Milk"]


def test_variants_of_a_malformed_body_are_left_out(spark):
    body = '{"products":[{"title":"Green tea","variants":[{"id":1,"price":"5"}]}]}'
    rows = [(1, {"kind": "variants", "body": body}), (2, {"kind": "variants", "body": body + "}"})]
    assert [r.capture_id for r in cap.flatten_variants(captures(spark, rows)).collect()] == [1]


def test_nested_products_under_any_known_field_name():
    found = [cap.harvest_document({"x": [{name: "Black tea", price: 5, "manufacturer": "Acme", "type_name": "Tea"}]})
             for name in cap.NESTED_NAME_KEYS for price in cap.NESTED_PRICE_KEYS]
    assert found == [[("Black tea", 5.0, "Acme", "Tea")]] * 80
