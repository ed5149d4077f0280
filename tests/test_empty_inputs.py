"""Every operator accepts empty input and returns an empty (or all-null) table with its full schema."""

from __future__ import annotations

import pytest

from pricelens.operators import clean, match, reports, validate
from pricelens.schemas import MATCHED, PROCESSED, RAW_TEXT
from pricelens.sources import captures as cap

CAPTURES = (
    "capture_id long, store string, city string, branch string, kind string, pass int, url string, "
    "context string, body string, captured_at timestamp"
)


@pytest.fixture(scope="module")
def empty(spark):
    return {
        "raw": spark.createDataFrame([], RAW_TEXT),
        "processed": spark.createDataFrame([], PROCESSED),
        "matched": spark.createDataFrame([], MATCHED),
        "captures": spark.createDataFrame([], CAPTURES),
    }


def test_clean_and_match_on_empty(empty):
    assert clean.clean_listings(empty["raw"]).count() == 0
    m = match.match_products(empty["processed"])
    assert m.rows.count() == 0 and m.groups.count() == 0 and m.skipped_blocks.count() == 0
    assert m.rows.columns == [f.name for f in MATCHED.fields]


def test_reports_and_checks_on_empty(empty):
    processed, matched = empty["processed"], empty["matched"]
    reps = reports.group_representatives(matched)
    assert reps.count() == 0
    kpis = reports.dispersion_kpis(reps).collect()[0]
    assert kpis.groups == 0 and kpis.mean_cv is None
    for df in [reports.trimmed_histogram(reps), reports.most_dispersed_groups(reps), reports.category_dispersion(matched),
               reports.dispersion_by_competition(reps), reports.city_price_summary(processed),
               reports.city_price_distribution(processed), reports.explore_listings(processed),
               reports.explore_summary(processed), reports.listings_by_store(processed)]:
        assert df.count() == 0
    facets = reports.explore_facets(processed).collect()
    assert [(r.facet, r.cap) for r in facets] == [("price_cap", None)]
    q = reports.approx_price_quantiles(processed).collect()
    assert len(q) == 6 and all(r.value is None and r.n == 0 for r in q)
    checks = {r.check: r.status for r in validate.validate(processed).collect()}
    assert checks["price_outliers"] == "pass" and checks["store_coverage"] == "fail" and len(checks) == 14
