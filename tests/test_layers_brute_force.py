"""The layer builds against a brute-force pandas model on whole small tables,
including the odd copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest

from accessgap.functions import taxonomy as tx
from accessgap.operators import cleaning as cl
from accessgap.plans import serving, sites, zones
from accessgap.plans.layers import AccessLayers

from . import brute_force_model as ref


def _pd(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas().astype(object).where(lambda d: d.notna(), None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    shapes, atlas = _pd(spark, folder, "tract_shapes"), _pd(spark, folder, "tract_atlas")
    tr = ref.tracts(shapes, atlas)
    fac = ref.facilities(_pd(spark, folder, "facility_listing"), tr)
    sto = ref.stores(_pd(spark, folder, "retailer_listing"), tr)
    z = ref.zones(tr, fac, sto)
    return folder, AccessLayers(spark, folder), tr, fac, sto, z


def test_tracts_match(case):
    folder, layers, tr, *_ = case
    got = layers.tracts.toPandas().set_index("census_tract_id")
    assert set(got.index) == set(tr.census_tract_id)
    exp = tr.set_index("census_tract_id")
    for k, row in exp.iterrows():
        g = got.loc[k]
        want = None if row.population is None or pd.isna(row.population) else int(row.population)
        assert (None if pd.isna(g.population) else int(g.population)) == want
        for c in ["pct_without_vehicle", "pct_snap"]:
            if row[c] is None or pd.isna(row[c]):
                assert pd.isna(g[c])
            else:
                assert g[c] == pytest.approx(row[c], rel=1e-12)
        for c in ["is_low_access", "is_low_income", "is_food_desert"]:
            want = None if row[c] is None or pd.isna(row[c]) else bool(row[c])
            assert (None if pd.isna(g[c]) else bool(g[c])) == want


def test_centroids_match(case):
    _, layers, tr, *_ = case
    got = layers.centroids.toPandas().set_index("census_tract_id")
    for _, row in tr.iterrows():
        assert got.loc[row.census_tract_id, "lon"] == pytest.approx(row.centroid[0], abs=1e-11)
        assert got.loc[row.census_tract_id, "lat"] == pytest.approx(row.centroid[1], abs=1e-11)


def test_facilities_match(case):
    _, layers, _, fac, *_ = case
    got = layers.facilities.toPandas()
    exp = sorted(zip(fac.facid, fac.census_tract, fac.type))
    assert sorted(zip(got.facid, got.census_tract, got.type)) == exp


def test_stores_match(case):
    _, layers, _, _, sto, _ = case
    got = layers.stores.toPandas()
    assert sorted(zip(got.record_id, got.census_tract)) == sorted(zip(sto.record_id, sto.census_tract))


def _same_distance(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= 1e-3


def test_zone_distances_and_bands_match(case):
    _, layers, _, _, _, z = case
    food = layers.food_zones.toPandas().set_index("census_tract_id")
    care = layers.care_zones.toPandas().set_index("census_tract_id")
    for _, row in z.iterrows():
        k = row.census_tract_id
        assert _same_distance(food.loc[k, "nearest_grocery_distance_m"], row.grocery_m)
        assert _same_distance(care.loc[k, "nearest_hospital_distance_m"], row.hospital_m)
        assert _same_distance(care.loc[k, "nearest_clinic_distance_m"], row.clinic_m)
        assert food.loc[k, "severity"] == row.food_severity
        assert care.loc[k, "severity"] == row.care_severity


def test_double_burden_totals_match(case, spark):
    folder, _, tr, _, _, z = case
    severe = z[z.food_severity.isin(["high", "critical"]) & z.care_severity.isin(["high", "critical"])]
    pop = sum(int(p) for p in severe.population if p is not None)
    got = serving.double_burden_totals(spark, folder).first()
    assert (got.tract_count, got.population_affected) == (len(severe), pop)
    rows = serving.double_burden(spark, folder).toPandas()
    assert sorted(rows.census_tract_id) == sorted(severe.census_tract_id)[:2000]


def test_funnel_ends_at_layer_size(case, spark):
    folder, layers, _, fac, sto, _ = case
    f = sites.facility_load_funnel(spark, folder).orderBy("step_no").collect()
    assert f[-1].rows_left == len(fac)
    r = sites.retailer_load_funnel(spark, folder).orderBy("step_no").collect()
    assert r[-1].rows_left == len(sto)
    assert all(x.rows_dropped >= 0 for x in f + r)
    for rows, steps, listing, region in [(f, cl.facility_filters, "facility_listing", [tx.DEFAULT_REGION]),
                                         (r, cl.retailer_filters, "retailer_listing", [])]:
        filtered = steps(spark.read.parquet(f"{folder}/{listing}.parquet"), *region)
        assert [(x.step, x.rows_left) for x in rows[:-1]] == [(k, df.count()) for k, df in filtered.items()]


def test_crosstab_adds_up(case, spark):
    folder = case[0]
    cells = zones.severity_crosstab(spark, folder).collect()
    assert len(cells) == 16
    severe = [c for c in cells if c.food_severity in ("high", "critical") and c.healthcare_severity in ("high", "critical")]
    tot = serving.double_burden_totals(spark, folder).first()
    assert sum(c.tracts for c in severe) == tot.tract_count
    assert sum(c.population for c in severe) == tot.population_affected


@pytest.mark.parametrize("case", ["sf0.001"], indirect=True)
def test_site_reports_match(case, spark):
    folder, _, tr, fac, sto, _ = case
    assert dict(map(tuple, sites.facility_type_counts(spark, folder).collect())) == Counter(fac.type)
    assert dict(map(tuple, sites.store_type_counts(spark, folder).collect())) == {"grocery_store": len(sto)}
    medicaid = sum("19" in (v or "") for v in fac.t18_19)
    beds = sum(ref.num(v) is not None for v in fac.capacity)
    assert tuple(sites.facility_profile(spark, folder).first()) == (len(fac), medicaid, beds)
    inside = Counter([*zip(fac.census_tract, fac.type), *((t, "grocery_store") for t in sto.census_tract)])
    found = {(r.census_tract_id, r.type): r.sites for r in zones.sites_per_tract_by_type(spark, folder).collect()}
    assert len(found) == 8 * len(tr) and {k: n for k, n in found.items() if n} == inside


@pytest.mark.parametrize("case", ["sf0.001"], indirect=True)
def test_zone_reports_match(case, spark):
    folder, _, tr, _, sto, z = case
    for query, severity in [(zones.food_severity_histogram, z.food_severity), (zones.care_severity_histogram, z.care_severity)]:
        assert {r.severity: r.tracts for r in query(spark, folder).collect()} == {**Counter(severity), "total": len(z)}
    for r in zones.hospital_coverage_curve(spark, folder).collect():
        near = z[z.hospital_m <= r.radius_m]
        assert (r.tracts, r.population) == (len(near), sum(int(p) for p in near.population if not pd.isna(p)))
    for query, column in [(zones.farthest_from_grocery, "grocery_m"), (zones.farthest_from_hospital, "hospital_m")]:
        far = z.dropna(subset=[column]).sort_values([column, "census_tract_id"], ascending=[False, True])[:3]
        found = sorted(query(spark, folder).collect(), key=lambda r: r["rank"])
        assert [r.census_tract_id for r in found] == list(far.census_tract_id)
        assert [r.distance_m for r in found] == pytest.approx(list(far[column]), abs=0.51)
    s = zones.food_coverage_summary(spark, folder).first()
    assert (s.with_distance, s.without_distance, s.stores_in_tracts) == (z.grocery_m.notna().sum(), z.grocery_m.isna().sum(), len(sto))
    assert (s.avg_distance_m, s.max_distance_m) == pytest.approx((z.grocery_m.mean(), z.grocery_m.max()), abs=0.51)
    assert s.tracts_without_store == len(set(tr.census_tract_id) - set(sto.census_tract))


@pytest.mark.parametrize("case", ["sf0.001"], indirect=True)
def test_map_filters_and_caps_match(case, spark):
    folder, _, tr, fac, _, z = case
    high = serving.food_deserts_layer(spark, folder, severity="high", cap=3).collect()
    assert sorted(r.census_tract_id for r in high) == sorted(z[z.food_severity == "high"].census_tract_id)[:3]
    open_to = fac[(fac.type == "clinic") & fac.t18_19.map(lambda v: "19" in (v or ""))]
    found = serving.healthcare_layer(spark, folder, type_="clinic", accepts_medicaid="true", cap=4).collect()
    assert sorted(r.facid for r in found) == sorted(open_to.facid)[:4]
    severe = z[z.food_severity.isin(["high", "critical"]) & z.care_severity.isin(["high", "critical"])]
    counties = Counter(tr.set_index("census_tract_id").county_fips[severe.census_tract_id])
    assert {r.county_fips: r.tract_count for r in serving.double_burden_by_county(spark, folder).collect()} == counties
