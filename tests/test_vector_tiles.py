"""Tiles read back from their files, and areas that add up over each zoom."""

from __future__ import annotations

import os
import struct
from collections import defaultdict

import numpy as np
import pytest

from accessgap.operators import vector_tiles as vt
from accessgap.plans.tiles import food_desert_tiles


def fields(data: bytes) -> list[tuple[int, int | bytes]]:
    """The fields of a protocol buffer."""
    found, at = [], 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            found.append((tag >> 3, number()))
        else:
            size = 8 if tag & 7 == 1 else number()
            found.append((tag >> 3, data[at:at + size]))
            at += size
    return found


def numbers(data: bytes) -> list[int]:
    """Packed varints."""
    found, value, shift = [], 0, 0
    for byte in data:
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            found.append(value)
            value = shift = 0
    return found


def read_tile(data: bytes) -> tuple[str, list[tuple[dict, list]]]:
    """The layer's name and its features: properties and rings."""
    (_, layer), = fields(data)
    parts = defaultdict(list)
    for number, value in fields(layer):
        parts[number].append(value)
    keys = [k.decode() for k in parts[3]]
    values = [v.decode() if n == 1 else struct.unpack("<d", v)[0] if n == 3 else v for (n, v), in map(fields, parts[4])]
    features = []
    for feature in map(dict, map(fields, parts[2])):
        tags, commands = numbers(feature[2]), numbers(feature[4])
        rings, at, i = [], np.zeros(2, int), 0
        while i < len(commands):
            kind, count = commands[i] & 7, commands[i] >> 3
            i += 1
            for _ in range(count if kind != 7 else 0):
                at = at + [(v >> 1) ^ -(v & 1) for v in commands[i:i + 2]]
                i += 2
                rings.append([at]) if kind == 1 else rings[-1].append(at)
        features.append(({keys[k]: values[v] for k, v in zip(tags[::2], tags[1::2])}, [np.array(r) for r in rings]))
    assert parts[15] == [2] and parts[5] == [4096]
    return parts[1][0].decode(), features


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tiles_of_all_tracts(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    rows = food_desert_tiles(spark, folder, (4, 12), str(tmp_path)).collect()
    shapes = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/tract_shapes.parquet").select("geoid10", "geometry").collect()}
    total, tiles = defaultdict(float), defaultdict(dict)
    for r in rows:
        assert r["area"] > 0
        total[r["census_tract_id"], r["z"]] += r["area"]
        tiles[r["z"], r["x"], r["y"]][r["census_tract_id"]] = r
    assert len(total) == 9 * len(shapes)
    for (tract, z), area in total.items():
        whole = sum(vt.signed_area(ring) for _, ring in vt.projected(shapes[tract])) * (4096.0 * 2 ** z) ** 2
        assert area == pytest.approx(whole, rel=1e-6)
    assert sum(map(len, tiles.values())) == len(rows)
    assert sum(len(files) for _, _, files in os.walk(tmp_path)) - sum(f.endswith(".crc") for _, _, fs in os.walk(tmp_path) for f in fs) == len(tiles)
    for (z, x, y), tracts in tiles.items():
        layer, features = read_tile((tmp_path / str(z) / str(x) / f"{y}.mvt").read_bytes())
        assert layer == "food_deserts" and {p["census_tract_id"] for p, _ in features} == set(tracts)
        for properties, rings in features:
            r = tracts[properties["census_tract_id"]]
            assert properties["severity"] == r["severity"] and 0 <= properties["food_access_score"] <= 100
            drawn = sum(vt.signed_area(ring) for ring in rings)
            length = sum(np.abs(np.diff(ring, axis=0, append=ring[:1])).sum() for ring in rings)
            assert abs(drawn - r["area"]) <= length + 2 and all(((0 <= ring) & (ring <= 4096)).all() for ring in rings)


def test_touching_and_holes():
    # A square of 2 by 2 tiles at zoom 2 whose hole is one whole tile, and another that only touches its neighbours.
    def ring(x0: float, y0: float, x1: float, y1: float) -> np.ndarray:
        return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]])

    with_hole = [(0, ring(0, 0, 0.5, 0.5)), (0, ring(0.25, 0.25, 0.5, 0.5)[::-1])]
    assert {(t[1], t[2]): t[3] for t in vt.in_tiles(with_hole, 2) if t[0] == 2} == {(0, 0): 4096.0 ** 2, (0, 1): 4096.0 ** 2, (1, 0): 4096.0 ** 2}
    assert [(t[1], t[2]) for t in vt.in_tiles([(0, ring(0.25, 0.25, 0.5, 0.5))], 2) if t[0] == 2] == [(1, 1)]
    tiny = [(0, ring(0.3, 0.3, 0.3 + 1e-7, 0.3 + 1e-7))]
    assert len(numbers(vt.drawn(tiny, 0, 0, 0))) == 11 and list(vt.in_tiles([], 3)) == []
    assert numbers(vt.varints(np.array([0, 127, 128, 1 << 34]))) == [0, 127, 128, 1 << 34]
