"""Exact quantiles against numpy, with ranges that have to be narrowed."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.functions.quantiles import exact_quantiles

SHARES = {"low": 0.0, "q1": 0.25, "middle": 0.5, "most": 0.97, "top": 1.0}


@pytest.fixture(scope="module")
def values(spark):
    """Four groups of 20,000 numbers: all different, mostly ties, of any size, and a constant; and some nulls."""
    r = F.rand(7)
    value = (F.when(F.col("k") == 0, r).when(F.col("k") == 1, F.when(r < 0.6, 5.0).otherwise(F.round(r * 20, 1)))
             .when(F.col("k") == 2, F.exp((r - 0.5) * 1000)).otherwise(3.0))
    rows = spark.range(80_000).select((F.col("id") % 4).alias("k"), F.when(F.col("id") % 97 != 0, value).alias("name"))
    return rows.withColumn("k", F.when(F.col("k") != 3, F.col("k"))).cache()


@pytest.mark.parametrize("few", [50, 10_000_000])
def test_per_group(values, few):
    table = values.toPandas()
    found = {r.k: r for r in exact_quantiles(values, "name", SHARES, ["k"], few).collect()}
    assert set(found) == {0, 1, 2, None}
    for k, row in found.items():
        group = table[table.k.isna() if k is None else table.k == k].name.dropna()
        assert list(row)[1:] == pytest.approx(list(np.quantile(group, list(SHARES.values()))), rel=1e-12)


def test_of_all_rows_equals_percentile(values):
    expected = values.agg(*(F.percentile("name", p) for p in SHARES.values())).first()
    assert tuple(exact_quantiles(values, "name", SHARES, few=50).first()) == tuple(expected)


def test_without_values(values):
    none = values.where("k > 9")
    assert tuple(exact_quantiles(none, "name", {"m": 0.5}).first()) == (None,)
    assert exact_quantiles(none, "name", {"m": 0.5}, ["k"]).count() == 0
