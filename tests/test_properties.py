"""Property checks: name scoring and greedy clustering invariants, size
extraction in Spark against Python's regular expressions on generated names,
and symmetry of correlation tables."""

from __future__ import annotations

import os

import hypothesis.strategies as st
from hypothesis import given, settings
from pyspark.sql import functions as F

import model
from pricelens.functions.similarity import greedy_clusters, token_set_score
from pricelens.functions.sizes import size_from_name
from pricelens.operators import clean, match

WORDS = ["green", "tea", "milk", "1l", "500ml", "pack", "of", "2", "gold", "rice", "x", "crème"]
names = st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join)


@given(names, names)
@settings(max_examples=300, deadline=None)
def test_token_set_is_symmetric_and_bounded(a, b):
    s = token_set_score(a, b)
    assert s == token_set_score(b, a) and 0.0 <= s <= 100.0
    if a.split() and set(a.split()) <= set(b.split()):
        assert s == 100.0


rows_st = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3", None]), names, st.sampled_from(["", "acme", "zed"])),
    min_size=0, max_size=25,
)


@given(rows_st)
@settings(max_examples=200, deadline=None)
def test_greedy_invariants(rows):
    block = [(i, s, n, b) for i, (s, n, b) in enumerate(rows)]
    out = greedy_clusters(block, 10.0, 85.0)
    assigned = [r[0] for r in out]
    assert len(assigned) == len(set(assigned))
    seeds = {r[1] for r in out}
    by_row = {i: (s, n, b) for i, s, n, b in block}
    for row, seed, conf in out:
        assert seed <= row and 85.0 <= conf <= 100.0
        if row != seed:
            assert by_row[row][0] != by_row[seed][0] and by_row[row][0] is not None
    for seed in seeds:
        assert any(r[0] == seed and r[1] == seed for r in out)


size_text = st.lists(
    st.one_of(
        st.sampled_from(["Milk", "tea", "x", "6", "1,500", "2.5", "200", "pack of", "-", "Ltr"]),
        st.tuples(st.sampled_from(["1", "250", "1.5", "1000", "3"]),
                  st.sampled_from(["", " ", "\u00a0", "\u2009", "  "]),
                  st.sampled_from(["ml", "ML", "g", "gm", "gms", "Kg", "L", "litres", "pcs", "pc", "dozen",
                                   "doz", "pkt", "mg", "lx", "kgs"])).map("".join),
    ),
    min_size=0, max_size=5,
).map(" ".join)


@given(st.lists(size_text, min_size=1, max_size=40))
@settings(max_examples=15, deadline=None)
def test_size_extraction_matches_python(spark, texts):
    q, u = size_from_name(F.col("name"))
    got = spark.createDataFrame([(t,) for t in texts], "name string").select(q.alias("q"), u.alias("u")).collect()
    for t, r in zip(texts, got):
        assert (r.q, r.u) == model.size(t), t
