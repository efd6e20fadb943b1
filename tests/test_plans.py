"""Physical plans: no pairing of every row with every row, and filters reach the scans."""

from __future__ import annotations

import pytest

from accessgap.plans import serving, sites, zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    serving.double_burden, serving.double_burden_totals, zones.nearest_site_by_type, zones.severity_crosstab,
    sites.tag_retailers_to_tracts,
])
def test_no_cross_products(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_region_filter_reaches_the_tract_scan(spark, small_dir):
    from accessgap.plans.layers import census_tracts
    from accessgap.sources.tables import Tables
    raw = Tables(spark, small_dir)
    plan = census_tracts(raw.tract_shapes, raw.tract_atlas)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "statefp10" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(sites.retailers_by_state_and_type(spark, small_dir))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "store_name" not in schema and "latitude" not in schema
