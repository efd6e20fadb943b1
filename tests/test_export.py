"""GeoJSON output parses back to the rows it came from."""

from __future__ import annotations

import json
import tempfile

from accessgap.plans import serving


def test_layer_export_round_trip(spark, small_dir):
    out = tempfile.mkdtemp(prefix="geojson-") + "/double_burden"
    serving.write_layer_geojson(spark, small_dir, out)
    feats = [json.loads(r.value) for r in spark.read.text(out).collect()]
    rows = {r.census_tract_id: r for r in serving.double_burden(spark, small_dir, cap=None).collect()}
    assert sorted(f["id"] for f in feats) == sorted(rows)
    for f in feats:
        r = rows[f["id"]]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon"
        assert f["geometry"]["coordinates"] == [[list(map(list, ring)) for ring in part] for part in r.geom]
        assert set(f["properties"]) == set(serving.DOUBLE_BURDEN_COLUMNS) - {"geom"}
        assert f["properties"]["population"] == r.population


def test_point_layer_export(spark, small_dir):
    feats = [json.loads(r.feature) for r in serving.layer_geojson_export(spark, small_dir, "healthcare").collect()]
    assert all(f["geometry"]["type"] == "Point" and len(f["geometry"]["coordinates"]) == 2 for f in feats)
    assert all("beds" in f["properties"] for f in feats)  # NULL properties are kept


def test_feature_collection_members(spark, small_dir):
    doc = json.loads(serving.double_burden_geojson(spark, small_dir).first().geojson)
    total = serving.double_burden_totals(spark, small_dir).first()
    assert doc["type"] == "FeatureCollection"
    assert doc["totals"] == {"tract_count": total.tract_count, "population_affected": total.population_affected}
    assert doc["viewport"] is None
    ids = [f["id"] for f in doc["features"]]
    assert ids == sorted(ids)
    with_view = json.loads(serving.double_burden_geojson(spark, small_dir, bounds=serving.SAMPLE_BOUNDS).first().geojson)
    in_view = serving.double_burden_in_bounds(spark, small_dir, serving.SAMPLE_BOUNDS).first()
    assert with_view["viewport"] == {"tract_count": in_view.tract_count, "population_affected": in_view.population}
