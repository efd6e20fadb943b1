"""Shapefile sets written here byte by byte and read back: holes, islands, null shapes and deleted records."""

from __future__ import annotations

import os
import struct

import pytest

from accessgap.plans.boundaries import read_boundary_files
from accessgap.sources.shapefile import boundary_records, tract_boundaries

FIELDS = [("GEOID20", 11), ("NAMELSAD20", 20), ("AWATER20", 14)]


def square(x: float, y: float, side: float, hole: bool = False) -> list:
    """A closed square ring: clockwise for a shell, the other way round for a hole."""
    ring = [[x, y], [x, y + side], [x + side, y + side], [x + side, y], [x, y]]
    return ring[::-1] if hole else ring


def shapefile_set(records: list[tuple[list, dict, bool]]) -> dict[str, bytes]:
    """The files of a set from (rings, attributes, deleted)."""
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 0) + struct.pack("<2i", 1000, 5) + bytes(64)
    shp, shx, dbf = header, header, b""
    for i, (rings, attributes, deleted) in enumerate(records):
        body = struct.pack("<i", 0)
        if rings:
            points = [p for ring in rings for p in ring]
            starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
            body = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(points)) + struct.pack(f"<{len(starts)}i", *starts)
            body += b"".join(struct.pack("<2d", *p) for p in points)
        shx += struct.pack(">2i", len(shp) // 2, len(body) // 2)
        shp += struct.pack(">2i", i + 1, len(body) // 2) + body
        dbf += (b"*" if deleted else b" ") + b"".join(attributes.get(n, "").ljust(w).encode("latin-1") for n, w in FIELDS)
    fields = b"".join(n.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([w, 0]) + bytes(14) for n, w in FIELDS)
    head = struct.pack("<4BIHH20x", 3, 126, 1, 1, len(records), 33 + len(fields), 1 + sum(w for _, w in FIELDS)) + fields + b"\r"
    return {"shp": shp, "shx": shx, "dbf": head + dbf + b"\x1a", "prj": b'GEOGCS["GCS_WGS_1984"]'}


@pytest.mark.parametrize("size", [1, 3, 500])
def test_records_in_ranges(spark, size):
    ringed = [square(4, 4, 2), square(1, 1, 8, hole=True), square(0, 0, 10), square(4.5, 4.5, 1, hole=True)]  # an island with a pond
    records = [([square(i, 0, 1)], {"GEOID20": f"{i:011}", "NAMELSAD20": "Señal", "AWATER20": "7" * (i % 2)}, i == 2) for i in range(7)]
    records += [(ringed, {"GEOID20": "ringed"}, False), ([], {"GEOID20": "null shape"}, False)]
    files = [(f"a/{name}/tracts.{ext}", bytearray(data)) for name in ("one", "two") for ext, data in shapefile_set(records).items()]
    files.append(("a/three/tracts.shp", None))
    found = boundary_records(spark.createDataFrame(files, "path string, content binary"), size).collect()
    one = {r["record_no"]: r for r in found if r["stem"] == "a/one/tracts"}
    assert len(found) == 16 and sorted(one) == [1, 2, 4, 5, 6, 7, 8, 9]
    assert one[4]["attributes"] == {"GEOID20": "00000000003", "NAMELSAD20": "Señal", "AWATER20": "7"} and one[4]["srid"] == 4326
    assert one[4]["geometry"] == [[square(3, 0, 1)]] and one[4]["geom_kind"] == "Polygon" and one[9]["geometry"] == []
    assert sorted(one[8]["geometry"]) == sorted([[ringed[2], ringed[1]], [ringed[0], ringed[3]]])
    typed = {r["geoid"]: r for r in tract_boundaries(boundary_records(spark.createDataFrame(files, "path string, content binary"))).collect()}
    assert typed["00000000003"]["awater"] == 7 and typed["00000000004"]["awater"] is None and typed["ringed"]["aland"] is None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_valid_record_of_the_table(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = read_boundary_files(spark, folder).collect()
    sets = {r["path"]: bytes(r["content"]) for r in spark.read.parquet(f"{folder}/boundary_files.parquet").collect()}
    valid = 0
    for path, dbf in sets.items():
        if path.endswith(".dbf"):
            n, head, width = struct.unpack("<IHH", dbf[4:12])
            valid += sum(dbf[head + i * width] != ord("*") for i in range(n))
    assert len(rows) == len({r["geoid"] for r in rows}) == valid > 0
    assert all(len(r["geoid"]) == 11 and r["geoid"] == r["statefp"] + r["countyfp"] + r["tractce"] and r["srid"] in (4269, 4326) for r in rows)
