"""Product catalogue, pack sizes, promotions and copied prices against plain versions, on the odd tables and made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.functions.graph import least_linked
from pricelens.operators import products, promotions


@pytest.mark.parametrize("links", [
    [], [(5, 5)], [(i, i + 1) for i in range(1, 60)], [(i + 1, i) if i % 3 else (i, i + 1) for i in range(60, 100)], [(0, i) for i in range(1, 200)],
    [tuple(random.Random(i).sample(range(300), 2)) for i in range(140)]])
def test_least_linked(spark, links):
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = least_linked(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.least for r in found.collect()} == least


def _groups(rows) -> dict[int, int]:
    """Product of each row, by merging groups that share a key."""
    first, owner = {}, {r.row_ord: r.row_ord for r in rows if r.product_id or (r.barcode or "").strip()}

    def top(i):
        while owner[i] != i:
            i = owner[i]
        return i

    for r in sorted(rows):
        code = (r.barcode or "").strip()
        keys = [("id", r.store, r.product_id)] * bool(r.product_id) + [("code", code)] * bool(code)
        for key in keys:
            a, b = top(first.setdefault(key, r.row_ord)), top(r.row_ord)
            owner[max(a, b)] = min(a, b)
    return {i: top(i) for i in owner}


def test_product_master_on_odd_listings(spark, odd_dir):
    raw = jobs.raw_listings(spark, odd_dir)
    rows = raw.select("row_ord", "store", "product_id", "barcode", F.lower("brand").alias("brand"), F.lower(F.trim("category")).alias("category")).collect()
    expected = _groups(rows)
    linked = products.link_products(raw)
    assert {r.row_ord: r.product for r in linked.collect()} == expected
    members = defaultdict(list)
    for r in rows:
        if r.row_ord in expected:
            members[expected[r.row_ord]].append(r)
    found = {r.product: r for r in products.product_master(raw, linked).collect()}
    assert set(found) == set(members)
    for product, group in members.items():
        counts = Counter(r.category for r in group if r.category)
        usual = min(counts, key=lambda c: (-counts[c], c)) if counts else None
        assert (found[product].listings, found[product].stores, found[product].barcodes, found[product].category) == (
            len(group), len({r.store for r in group}), len({r.barcode.strip() for r in group if (r.barcode or "").strip()}), usual)


def test_pack_sizes(spark):
    rows = [("s", "cola 500ml", 0.5, "L", 50.0), ("s", "cola  1.5 ltr", 1.5, "L", 120.0), ("s", "cola 500 ML", 500.0, "ml", 45.0),
            ("s", "cola 6 x 250ml", 250.0, "ml", 9.0), ("s", "cola 1 kg", 1.0, "kg", 10.0), ("t", "cola 500ml", 500.0, "ml", 5.0), ("s", "500ml", 500.0, "ml", 5.0),
            ("s", "cola 2l", 0.0, "L", 5.0), ("s", "cola 2l", 2.0, "L", None), ("s", "cola 3l", 3.0, "L", 300.0)]
    table = spark.createDataFrame(rows, "store string, name_clean string, quantity double, unit string, price double")
    found = sorted(tuple(r) for r in products.pack_size_savings(table).collect())
    assert found == [("s", "cola", "ml", 500.0, 9.0, 0.0), ("s", "cola", "ml", 1500.0, 8.0, pytest.approx(1 / 9)),
                     ("s", "cola", "ml", 3000.0, 10.0, pytest.approx(-1 / 9))]


PRICES = "store string, city string, product_id string, crawl timestamp, price double"


def test_promotions(spark):
    def crawls(product, *values):
        return [("s", "c", product, dt.datetime(2026, 2, 1 + i), v) for i, v in enumerate(values) if v]

    rows = crawls("a", 100.0, 90.0, None, 80.0, 100.0, 100.0, 85.0, 120.0, 100.0, 90.01) + crawls("b", 10.0, 10.0, 5.0) + crawls("c", 7.0)
    found = promotions.find_promotions(spark.createDataFrame(rows, PRICES).repartition(4)).collect()
    assert sorted((r.product_id, r.first_crawl.day, r.last_crawl.day, r.crawls, r.usual_price, r.lowest_price, round(r.depth, 6), r.ended) for r in found) == [
        ("a", 2, 4, 2, 100.0, 80.0, 0.2, True), ("a", 7, 7, 1, 100.0, 85.0, 0.15, True), ("b", 3, 3, 1, 10.0, 5.0, 0.5, False)]


def test_copied_prices(spark):
    rng, rows = random.Random(1), []
    for p in range(40):
        for day in (1, 5):
            price = round(rng.uniform(20, 900), 2)
            at = dt.datetime(2026, 2, day)
            rows += [("s", "a", f"p{p}", at, price), ("s", "b", f"p{p}", at, price * 1.025), ("s", "c", f"p{p}", at, rng.uniform(20, 900))]
    found = {(r.city_a, r.city_b): r for r in promotions.find_copied_prices(spark.createDataFrame(rows, PRICES)).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")} and {r.pairs for r in found.values()} == {80}
    assert found["a", "b"].factor == pytest.approx(1.025) and found["a", "b"].same_share == 1.0
    assert found["a", "c"].same_share < 0.1
    price = {(c, p, at): v for _, c, p, at, v in rows}
    assert found["a", "c"].factor == pytest.approx(median(v / price["a", p, at] for (c, p, at), v in price.items() if c == "c"))


def test_first_valid_price_of_a_crawl(spark):
    rows = [(3, "s", "c", "1", "9", "x_20260201T020000.csv"), (1, "s", "c", "1", "12d", "x_20260201T020000.csv"), (2, "s", "c", "1", "8", "x_20260201T020000.csv"),
            (4, "s", "c", "NA", "8", "x_20260201T020000.csv"), (5, "s", "c", "1", "8", "x_20260201T020000_ckpt.csv"), (6, "s", "c", "1", "8", "x.csv")]
    table = spark.createDataFrame(rows, "row_ord long, store string, city string, product_id string, price string, _source_file string")
    assert [(r.product_id, r.price) for r in promotions.valid_crawl_prices(table).collect()] == [("1", 8.0)]
