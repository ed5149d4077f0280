"""Matching accuracy against pairs listed one by one, and ranking by leader dominance."""

from __future__ import annotations

import random
from itertools import combinations

from pricelens.operators import accuracy, reports

_COLUMNS = "store string, barcode string, match_group_id string, match_method string"


def test_accuracy_equals_listed_pairs(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(120):
        group = rng.choice(["G1", "G2", "G3", None])
        rows.append((rng.choice("abc"), rng.choice(["01", "1", "2", " ", None]), group, group and ("exact" if group == "G1" else "fuzzy")))
    df = spark.createDataFrame(rows, _COLUMNS)
    got = {r.method: tuple(r)[1:] for r in accuracy.match_accuracy(df, df.where("match_group_id is not null")).collect()}
    pairs = [(a, b) for a, b in combinations([r for r in rows if (r[1] or "").strip()], 2) if a[0] != b[0]]
    true = sum(a[1] == b[1] for a, b in pairs)
    for method in ("exact", "fuzzy", "all"):
        same = [(a, b) for a, b in pairs if a[2] and a[2] == b[2] and method in (a[3], "all")]
        correct = sum(a[1] == b[1] for a, b in same)
        assert got[method] == (true, len(same), correct, correct / len(same), correct / true)
    assert len(got) == 3


def test_accuracy_without_rows(spark):
    none = spark.createDataFrame([], _COLUMNS)
    assert {tuple(r) for r in accuracy.match_accuracy(none, none).collect()} == {
        (m, 0, 0, 0, None, None) for m in ("exact", "fuzzy", "all")}


def test_stores_rank_by_leader_dominance(spark):
    table = spark.createDataFrame([("a", 1, 0.2), ("b", 4, 0.9), ("c", 1, 0.2)], "store string, n_leader long, ldi double")
    assert [(r.store, r.city, r.rank) for r in reports.store_rankings(table, "ldi").collect()] == [
        ("b", None, 1), ("a", None, 2), ("c", None, 3)]
