"""Load files of the layers, and layers stored in pieces."""

from __future__ import annotations

import math
import os

import pytest
from accessgap.plans import storage
from accessgap.plans.layers import AccessLayers
from accessgap.plans.serving import points_in_bounds, polygons_in_bounds


def test_rows_with_long_texts_are_set_aside(spark):
    # Made-up facilities: repeated keys, and a text one character too long in each column.
    rows = [("b", "x" * 255, "y"), ("a", "x" * 256, "y" * 256), ("c", "é", "y" * 256), ("b", None, None), ("a", "x", "y")]
    accepted, rejected = storage.load_rows(spark.createDataFrame(rows, "facid string, name string, address string"), "facid")
    assert [r["facid"] for r in accepted.orderBy("id").collect()] == ["a", "b", "b"]
    assert sorted(r["id"] for r in accepted.collect()) == [1, 2, 3]
    assert {(r["facid"], r["problem"]) for r in rejected.collect()} == {("a", "long_name"), ("c", "long_address")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_load_files_number_every_layer_the_same_way_twice(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    first, second = [sorted(map(tuple, storage.database_load_files(spark, folder, str(tmp_path)).collect()), key=str) for _ in range(2)]
    assert first == second
    for layer, rows in storage.all_layers(AccessLayers.shared(spark, folder)).items():
        key = storage.LAYER_KEYS[layer]
        texts = [c for c in ("name", "address") if c in rows.columns]
        keys = sorted(r[0] for r in rows.select(key, *texts).collect() if all(len(t or "") <= 255 for t in r[1:]))
        listed = sorted((i, k) for l, k, i, problem in first if l == layer and problem is None)
        assert listed == [(i, str(k)) for i, k in enumerate(keys, 1)]
        files = spark.read.parquet(f"{storage.current_run(spark, str(tmp_path))}/{layer}/accepted")
        assert files.columns == ["id", "loaded_at", *rows.columns] and files.where("loaded_at is null").isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pieces_answer_rectangles(spark, data_root, tmp_path, name):
    folder, root, most = os.path.join(data_root, name), str(tmp_path), 50
    pieces = storage.spatial_layer_pieces(spark, folder, most, root).collect()
    for layer, rows in storage.all_layers(AccessLayers.shared(spark, folder)).items():
        own, n = [p for p in pieces if p["layer"] == layer], rows.count()
        assert sum(p["rows"] for p in own) == n and len(own) == math.ceil(n / most) and max(p["rows"] for p in own) <= most
        west, south = min(p["min_lng"] for p in own), min(p["min_lat"] for p in own)
        east, north = max(p["max_lng"] for p in own), max(p["max_lat"] for p in own)
        areas = sum((p["max_lng"] - p["min_lng"]) * (p["max_lat"] - p["min_lat"]) for p in own)
        assert areas <= 3 * (east - west) * (north - south)
        bounds = (west, south, west + (east - west) / 5, south + (north - south) / 5)
        found = storage.layer_in_bounds(spark, root, layer, bounds)
        whole = (points_in_bounds if "longitude" in rows.columns else polygons_in_bounds)(rows, bounds)
        assert found.columns == rows.columns and sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))


def test_small_rectangles_skip_pieces(spark, data_root, tmp_path):
    storage.spatial_layer_pieces(spark, os.path.join(data_root, "sf0.01"), 50, str(tmp_path))
    found = storage.layer_in_bounds(spark, str(tmp_path), "food_access_points", (-123.4, 37.05, -123.39, 37.06))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.split("PartitionFilters")[1].split("\n")[0]
