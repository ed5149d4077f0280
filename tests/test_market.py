"""Suggested categories, weekly prices and baskets, each against a plain Python version on made-up listings."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import correlation, fmean

import pytest
from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.operators import categories, offers, weekly
from pricelens.schemas import RAW_TEXT_COLUMNS

LISTING = "row_ord long, store string, city string, product_id string, name string, category string, price string, _source_file string"
MATCH = "store string, product_id string, name_clean string, row_ord long, match_group_id string"


def _file(store: str, day: dt.date, more: str = "") -> str:
    return f"raw/{store}/c/{store}_c_{day:%Y%m%d}T060000{more}.csv"


def test_blanked_categories_come_back(spark, data_root):
    rows = jobs.processed_listings(spark, f"{data_root}/sf0.01").select("row_ord", "name_clean", "brand_clean", "subcategory", "category")
    hidden = (F.xxhash64("row_ord") % 10 == 0) & (F.trim("category") != "")
    blanked = rows.withColumn("category", F.when(~hidden, F.col("category")))
    found = categories.suggest_categories(blanked)
    assert found.count() == blanked.where("trim(coalesce(category, '')) = '' and name_clean != ''").count()
    asked = found.withColumnRenamed("category", "suggested").join(rows.where(hidden), "row_ord")
    right, low, high, labels = asked.agg(F.avg((F.col("suggested") == F.lower(F.trim("category"))).cast("int")), F.min("confidence"),
                                         F.max("confidence"), F.count_if(F.col("suggested") == "")).first()
    assert right >= 0.9 and 0 <= low <= high <= 1 and labels == 0
    again = categories.suggest_categories(blanked.repartition(5, "name_clean"))
    assert sorted(again.collect()) == sorted(found.collect())


def test_suggestions_without_shared_words_or_labels(spark):
    schema = "row_ord long, name_clean string, brand_clean string, subcategory string, category string"
    rows = [(1, "green tea", "", None, " Tea"), (2, "black tea", "", None, "tea "), (3, "soap bar", "", None, "Soap"),
            (4, "tea bags", "", None, ""), (5, "xyz", "", None, None), (6, "", "", None, None), (7, "5", "", None, "  ")]
    table = spark.createDataFrame(rows, schema)
    found = {r.row_ord: r for r in categories.suggest_categories(table).collect()}
    assert {k: r.category for k, r in found.items()} == {4: "tea", 5: "tea", 7: "tea"}
    assert found[5].confidence == pytest.approx(2 / 3)
    filled = {r.row_ord: r.category for r in categories.fill_categories(table).collect()}
    assert filled == {1: " Tea", 2: "tea ", 3: "Soap", 4: "tea", 5: "tea", 6: None, 7: "tea"}
    assert categories.suggest_categories(table.where("row_ord > 3")).count() == 0


def _crawls(seed: int) -> list[tuple]:
    """Crawls of three stores over seven weeks, with gaps, repeats, bad prices and a week that nobody crawled."""
    rng, rows = random.Random(seed), []
    for week in (0, 1, 2, 4, 5, 6):
        for store in ("a", "b", "c"):
            for day in (1, 4):
                file = _file(store, dt.date(2026, 1, 5) + dt.timedelta(7 * week + day))
                for p in range(12):
                    if rng.random() < 0.8:
                        price = rng.choice(["12d", "0.5", None]) if rng.random() < 0.1 else str(round(rng.uniform(5, 90), 2))
                        label = rng.choice([None, " ", "Tea", "tea "]) if p % 3 else "Soap"
                        rows += [(len(rows), store, "c", f"p{p}" if p else "", "n", label, price, file)] * (1 + (rng.random() < 0.1))
                        rows[-1] = (len(rows) - 1, *rows[-1][1:])
    return [*rows, (len(rows), "a", "c", "p1", "n", "Tea", "7", _file("a", dt.date(2025, 12, 1), "_ckpt")), (len(rows) + 1, "a", "c", "p1", "n", "Tea", "7", "x.csv")]


def _weekly(rows: list[tuple]) -> tuple[dict, dict]:
    first = {}
    for r in sorted(rows):
        if r[3] and "ckpt" not in r[7] and r[7] != "x.csv":
            first.setdefault((r[7], r[3]), r)
    logs, labels = defaultdict(list), {}
    for row_ord, store, city, pid, _, label, price, file in sorted(first.values()):
        try:
            value = float(price)
        except (TypeError, ValueError):
            continue
        if 1 <= value <= 500_000:
            day = dt.datetime.strptime(file[-19:-11], "%Y%m%d").date()
            logs[store, city, pid, day - dt.timedelta(day.weekday())].append(math.log(value))
            if label and label.strip():
                labels.setdefault((store, city, pid), label.strip().lower())
    return {k: fmean(v) for k, v in logs.items()}, labels


def test_index_over_every_week(spark):
    rows = _crawls(1)
    logs, labels = _weekly(rows)
    found = {(r.category, r.week): r for r in weekly.category_inflation(weekly.weekly_prices(spark.createDataFrame(rows, LISTING))).collect()}
    weeks = [dt.date(2026, 1, 5) + dt.timedelta(7 * i) for i in range(7)]
    assert set(found) == {(c, w) for c in ("", "tea", "soap") for w in weeks}
    for c in ("", "tea", "soap"):
        index = 100.0
        for w in weeks:
            moves = [v - logs[*k[:3], before] for k, v in logs.items() if k[3] == w and (before := w - dt.timedelta(7)) and (*k[:3], before) in logs
                     and c in ("", labels.get(k[:3]))]
            index *= math.exp(fmean(moves)) if moves else 1
            assert (found[c, w].products, found[c, w].price_index) == (len(moves), pytest.approx(index))
    assert found["", weeks[3]].price_index == found["", weeks[2]].price_index == found["", weeks[4]].price_index
    dearer = spark.createDataFrame([(*r[:6], str(float(r[6]) * 3) if r[6] and r[6][-1].isdigit() and float(r[6]) >= 1 else r[6], r[7]) for r in rows], LISTING)
    for r in weekly.category_inflation(weekly.weekly_prices(dearer)).collect():
        assert r.price_index == pytest.approx(found[r.category, r.week].price_index)


def test_a_store_that_copies_another_a_week_later_is_found(spark):
    rng, rows = random.Random(4), []
    for p in range(6):
        price = [50.0]
        for _ in range(8):
            price.append(price[-1] * math.exp(rng.uniform(-0.2, 0.2)))
        for week in range(1, 9):
            file_day = dt.date(2026, 1, 5) + dt.timedelta(7 * week)
            rows += [(len(rows), "lead", "c", f"p{p}", "n", None, repr(price[week]), _file("lead", file_day)),
                     (len(rows) + 1, "copy", "c", f"q{p}", "n", None, repr(2 * price[week - 1]), _file("copy", file_day)),
                     (len(rows) + 2, "still", "c", f"r{p}", "n", None, "10", _file("still", file_day))]
    matched = spark.createDataFrame([(s, f"{k}{p}", "n", p, f"G{p}") for p in range(6) for s, k in (("lead", "p"), ("copy", "q"), ("still", "r"))], MATCH)
    table = weekly.weekly_prices(spark.createDataFrame(rows, LISTING))
    found = {(r.leader, r.follower): r for r in weekly.price_followers(table, matched).collect()}
    assert set(found) == {(a, b) for a in ("lead", "copy", "still") for b in ("lead", "copy", "still") if a != b}
    assert found["lead", "copy"].r == pytest.approx(1) and found["lead", "copy"].n == 6 * 6
    assert abs(found["copy", "lead"].r) < 0.5
    assert found["lead", "still"].r is None and found["still", "copy"].r is None


def test_followers_equal_a_plain_version(spark):
    rows = _crawls(7)
    logs, _ = _weekly(rows)
    group = {(s, f"p{p}"): f"G{p // 2}" for s in "abc" for p in range(1, 9)}
    moves = defaultdict(list)
    for (store, city, pid, week), v in logs.items():
        before = (store, city, pid, week - dt.timedelta(7))
        if before in logs and (store, pid) in group:
            moves[store, city, group[store, pid], week].append(v - logs[before])
    moves = {k: round(fmean(v), 9) for k, v in moves.items()}
    pairs = defaultdict(list)
    for (a, city, g, week), x in moves.items():
        for b in "abc":
            if b != a and (y := moves.get((b, city, g, week + dt.timedelta(7)))) is not None:
                pairs[a, b].append((x, y))
    matched = spark.createDataFrame([(s, p, "n", 1, g) for (s, p), g in group.items()], MATCH)
    found = weekly.price_followers(weekly.weekly_prices(spark.createDataFrame(rows, LISTING)), matched).collect()
    assert {(r.leader, r.follower): (r.n, round(r.r, 7)) for r in found} == {k: (len(v), round(correlation(*zip(*v)), 7)) for k, v in pairs.items()}


def test_baskets_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["c", "d"]), rng.choice("abcde"), f"G{rng.randrange(15)}", rng.randrange(100, 900) / 4) for _ in range(120)]
    rows.append(("lonely", "a", "G1", 5.0))
    lowest = {}
    for city, store, group, price in rows:
        lowest[city, group, store] = min(price, lowest.get((city, group, store), price))
    expected = {}
    for city in ("c", "d"):
        offered = defaultdict(dict)
        for (c, g, s), p in lowest.items():
            if c == city:
                offered[g][s] = p
        basket = {g: p for g, p in offered.items() if len(p) > 1}
        stores = sorted({s for p in basket.values() for s in p})
        for a in stores:
            for b in stores[stores.index(a):]:
                either = [p for p in basket.values() if a in p or b in p]
                cost, best = sum(min(p[s] for s in (a, b) if s in p) for p in either), sum(min(p.values()) for p in either)
                expected[city, a, b] = (len(either), len(either) / len(basket), cost, best, round(cost / best - 1, 4))
    found = offers.basket_costs(spark.createDataFrame(rows, "city string, store string, match_group_id string, price double")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: pytest.approx(v, abs=1e-4) for k, v in expected.items()}


def test_offers_take_the_group_of_their_id_or_name(spark):
    values = "store string, city string, by_id boolean, product_key string, price double"
    found = offers.grouped_offers(
        spark.createDataFrame([("s", "c", True, "7", 1.0), ("s", "c", False, "tea", 2.0), ("s", "c", False, "7", 3.0), ("t", "c", True, "7", 4.0)], values),
        spark.createDataFrame([("s", "7", "tea", 5, "G1"), ("s", None, "tea", 9, "G3"), ("s", "", "tea", 4, "G2")], MATCH))
    assert sorted((r.match_group_id, r.price) for r in found.collect()) == [("G1", 1.0), ("G2", 2.0)]


def test_newest_offer_wins_in_any_order(spark):
    blank = dict.fromkeys(RAW_TEXT_COLUMNS)
    rows = [blank | {"row_ord": i, "store": "s", "city": "c", "product_id": pid, "name": name, "price": price, "scraped_at": at} for i, (pid, name, price, at) in enumerate([
        ("1", "Tea", "5", "2026-02-02T10:00:00"), ("1", "Tea", "6", "2026-02-02 10:00:00+00:00"), ("1", "Tea", "7", None), ("1", "Tea", "0", "2026-03-01T00:00:00"),
        ("", " Green  TEA", "8", None), (None, "green tea", "9", "not available"), (None, "", "9", None), ("1", "Tea", "4", "2026-02-02T10:00:00+05")])]
    table = spark.createDataFrame(rows, "row_ord long, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS))
    found = offers.current_offers(table.unionByName(table).orderBy(F.desc("row_ord")))
    assert sorted((r.by_id, r.product_key, r.row_ord, r.price) for r in found.collect()) == [(False, "green tea", 5, 9.0), (True, "1", 1, 6.0)]


def test_offers_move_only_the_values_asked_for(spark):
    rows = [("s", "c", True, "1", i, "Tea", float(i), None, "https://shop.example/tea") for i in (1, 3, 2)]
    table = spark.createDataFrame(rows, "store string, city string, by_id boolean, product_key string, row_ord long, name string, "
                                        "price double, scraped_at timestamp, product_url string")
    found = offers.latest_offers(table, ["price"])
    assert [tuple(r) for r in found.collect()] == [tuple(r) for r in offers.latest_offers(table).select(found.columns).collect()]
    assert found.columns == [*offers.OFFER_KEY, "price"]
