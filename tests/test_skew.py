"""A hot key: one exact product key holding a third of all rows. With AQE
splitting skewed join partitions, results still equal the plain model and
the hot partition is split rather than handled by one task."""

from __future__ import annotations

import random

import pandas as pd

import model
from pricelens.operators import match
from pricelens.schemas import PROCESSED

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def _rows(n: int):
    rnd = random.Random(3)
    out = []
    for i in range(n):
        hot = i % 3 == 0
        brand = "acme" if hot else f"b{rnd.randrange(40)}"
        qty = 100.0 if hot else float(rnd.choice([1, 2, 5, 250, 500]))
        unit = "g" if hot else rnd.choice(["g", "ml", "kg"])
        out.append({
            "row_ord": i, "store": f"s{rnd.randrange(6)}", "city": f"c{rnd.randrange(3)}", "product_id": str(i),
            "brand_clean": brand, "quantity": qty, "unit": unit, "price": float(rnd.randrange(50, 500)),
            "name_clean": f"{brand} item {rnd.randrange(5)}", "category": rnd.choice(["A", "B"]),
            "_is_outlier_price": False, "_missing_price": False, "_missing_qty": False,
        })
    return out


def test_hot_exact_key_is_split_and_correct(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        rows = _rows(3000)
        df = spark.createDataFrame([tuple(r.get(f.name) for f in PROCESSED.fields) for r in rows], PROCESSED)
        got = match.match_products(df).rows.select("row_ord", "match_group_id", "match_method")
        result = got.collect()
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    exp = model.match(pd.DataFrame(rows)).set_index("row_ord").sort_index()
    res = pd.DataFrame([r.asDict() for r in result]).set_index("row_ord").sort_index()
    assert list(res.index) == list(exp.index)
    assert (res["match_group_id"] == exp["match_group_id"]).all()
    hot = res.loc[[r["row_ord"] for r in rows if r["brand_clean"] == "acme"], "match_group_id"]
    assert hot.nunique() == 1 and len(hot) == 1000
    assert "skew=true" in plan
