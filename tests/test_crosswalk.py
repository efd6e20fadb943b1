"""Shared areas of polygons against counting points on a fine grid, and the shares of all tracts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from accessgap.operators import overlay
from accessgap.plans import boundaries


def star(chance, x: float, y: float, size: float) -> list:
    """A closed, jagged ring around a point."""
    turn = np.sort(chance.uniform(0, 2 * np.pi, 14))
    far = size * chance.uniform(0.4, 1, 14)
    points = np.stack((x + far * np.cos(turn), y + far * np.sin(turn)), axis=1).tolist()
    return [*points, points[0]]


def inside(geometry: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    odd = np.zeros(x.shape, bool)
    for ring in (r for part in geometry for r in part):
        for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
            if y0 != y1:
                odd ^= ((y0 > y) != (y1 > y)) & (x < x0 + (y - y0) * (x1 - x0) / (y1 - y0))
    return odd


def test_shared_area_of_polygons_with_holes():
    chance = np.random.default_rng(4)
    x, y = np.meshgrid(*[np.linspace(-1.5, 1.5, 700)] * 2)
    for _ in range(20):
        a = [[star(chance, 0, 0, 1), star(chance, 0, 0, 0.3)], [star(chance, 2.5, 0, 0.5)]]
        b = [[star(chance, *chance.uniform(-0.5, 0.5, 2), 1)]]
        counted = (inside(a, x, y) & inside(b, x, y)).mean() * 9
        exact = overlay.shared_area(overlay.turned_edges(a), overlay.turned_edges(b))
        assert abs(exact - counted) < 0.01
        own = overlay.turned_edges(a)
        assert overlay.shared_area(own, own) == pytest.approx(overlay.twice_area(own) / 2, rel=1e-9)


def square(x: float, y: float, side: float) -> list:
    return [[float(a), float(b)] for a, b in [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]]


def test_noise_and_missing_geometries_give_no_row(spark):
    old = [("a", [[square(0, 0, 2), square(0.5, 0.5, 1)]]), ("b", [[square(2, 0, 2)]]), ("none", None), ("empty", [])]
    new = [("a", [[square(0, 0, 2)]]), ("pond", [[square(0.5, 0.5, 1)]]), ("c", [[square(2 - 1e-6, 0, 2)]]), ("touches", [[square(0, 2, 1)]])]
    schema = "id string, geometry array<array<array<array<double>>>>"
    found = {(r[0], r[1]): (r[2], r[3]) for r in boundaries.crosswalk(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()}
    assert found.keys() == {("a", "a"), ("b", "c")}
    assert found["a", "a"] == pytest.approx((1, 0.75)) and found["b", "c"] == pytest.approx((1 - 5e-7, 1 - 5e-7))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_shares_of_all_tracts(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = boundaries.tract_crosswalk(spark, folder)
    assert rows.groupBy("old_tract_id").agg(F.sum("old_share").alias("s")).where("s > 1.000000001").count() == 0
    assert rows.groupBy("new_tract_id").agg(F.sum("new_share").alias("s")).where("s > 1.000000001").count() == 0
    old = {r[0]: overlay.turned_edges(r[1]) for r in spark.read.parquet(f"{folder}/tract_shapes.parquet").select("geoid10", "geometry").collect()}
    new = {r[0]: overlay.turned_edges(r[1]) for r in boundaries.read_boundary_files(spark, folder).select("geoid", "geometry").collect()}
    want = {}
    for a, x in old.items():
        for b, y in new.items():
            if len(y) and (shared := overlay.shared_area(x, y)) > 0:
                shares = 2 * shared / overlay.twice_area(x), 2 * shared / overlay.twice_area(y)
                if max(shares) >= 1e-5:
                    want[a, b] = pytest.approx(shares)
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows.collect()} == want and want
