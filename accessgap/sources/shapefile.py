"""Distributed ingest of polygon shapefile sets.

A shapefile set is a `.shp` (geometry), a `.shx` (where each record starts), a `.dbf`
(attributes) and a `.prj` (coordinate system) sharing a stem. Spark reads the files as
binary, brings the parts of each set together and cuts them into ranges of records by
the offsets in the `.shx`. Ranges are decoded by many tasks, so one large set is no
slower than many small ones, and no file passes through the driver. Each polygon
record becomes one row: the set's stem, the record number, the attribute values as
text, the coordinate system code, the geometry kind and the rings nested as (polygon,
ring, vertex, [x, y]), with each hole placed in the smallest shell that contains it.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Coordinate systems recognised from the .prj text: (name fragment, EPSG code).
PRJ_CODES = [("GCS_North_American_1983", 4269), ("GCS_WGS_1984", 4326), ("NAD83", 4269), ("WGS 84", 4326)]

RANGE_RECORDS = 500

RECORD_SCHEMA = ("stem string, record_no int, attributes map<string,string>, srid int, geom_kind string, "
                 "geometry array<array<array<array<double>>>>")


def _signed_area(ring: list) -> float:
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:])) / 2.0


def _contains(ring: list, x: float, y: float) -> bool:
    inside = False
    for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
        if (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0):
            inside = not inside
    return inside


def decode_polygons(shp: bytes) -> list[list]:
    """Polygon records of a .shp without its header as nested rings; shells run clockwise, holes counter-clockwise."""
    out = []
    pos = 0
    while pos + 8 <= len(shp):
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        body = shp[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", body[:4])[0]
        if shape_type == 0:
            out.append([])
            continue
        if shape_type not in (5, 15, 25):
            raise ValueError(f"shape type {shape_type} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
        coords = struct.unpack(f"<{2 * n_points}d", body[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points])
        pts = [[coords[2 * i], coords[2 * i + 1]] for i in range(n_points)]
        rings = [pts[a:b] for a, b in zip(starts, starts[1:] + [n_points])]
        # Smallest first: a hole in an island belongs to the island, not to what lies around it.
        shells = sorted(([r] for r in rings if _signed_area(r) <= 0), key=lambda s: -_signed_area(s[0]))
        for hole in (r for r in rings if _signed_area(r) > 0):
            owner = next((s for s in shells if _contains(s[0], hole[0][0], hole[0][1])), None)
            if owner is None:
                shells.append([hole])  # a counter-clockwise ring in no shell stands alone
            else:
                owner.append(hole)
        out.append(shells)
    return out


def decode_dbf(header: bytes, records: bytes) -> list[dict | None]:
    """Records of a dBase table as {field: text}, values stripped; a deleted record is None in its place."""
    record_len = struct.unpack("<H", header[10:12])[0]
    fields = []
    pos = 32
    while header[pos] != 0x0D:
        name = header[pos:pos + 11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, header[pos + 16]))
        pos += 32
    out = []
    for i in range(len(records) // record_len):
        rec = records[i * record_len:(i + 1) * record_len]
        if rec[:1] == b"*":
            out.append(None)
            continue
        values, p = {}, 1
        for name, width in fields:
            values[name] = rec[p:p + width].decode("latin-1").strip()
            p += width
        out.append(values)
    return out


def srid_of(prj: str | None) -> int | None:
    if not prj:
        return None
    for fragment, code in PRJ_CODES:
        if fragment in prj:
            return code
    return None


def _decode_ranges(groups):
    for pdf in groups:
        for row in pdf.itertuples():
            geoms = decode_polygons(bytes(row.shapes))
            attrs = decode_dbf(bytes(row.header), bytes(row.records)) if row.header is not None else [{}] * len(geoms)
            if len(attrs) != len(geoms):
                raise ValueError(f"{row.stem}: {len(geoms)} shapes but {len(attrs)} attribute records from record {row.first} on")
            srid = srid_of(bytes(row.prj).decode("latin-1") if row.prj is not None else None)
            recs = [{"stem": row.stem, "record_no": row.first + i + 1, "attributes": a, "srid": srid,
                     "geom_kind": "Polygon" if len(g) == 1 else "MultiPolygon", "geometry": g}
                    for i, (g, a) in enumerate(zip(geoms, attrs)) if a is not None]
            yield pd.DataFrame(recs, columns=["stem", "record_no", "attributes", "srid", "geom_kind", "geometry"])


def _number(file: str, at: Column, size: int, little: bool) -> Column:
    """The unsigned number in `size` bytes of a binary column from byte `at` (from 0) on."""
    digits = F.hex(F.substring(file, at + 1, F.lit(size)))
    if little:
        digits = F.concat(*[F.substring(digits, 2 * i + 1, 2) for i in reversed(range(size))])
    return F.conv(digits, 16, 10).cast("long")


def boundary_records(files: DataFrame, range_records: int = RANGE_RECORDS) -> DataFrame:
    """Polygon records of the shapefile sets among `files` (path, content), `range_records` to a task's row.

    A set needs its .shp and .shx; without a .dbf its attributes are empty, without a .prj its srid is null. Null
    shapes give an empty geometry. Records marked as deleted are left out and keep their numbers.
    """
    ext = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    stem = F.regexp_replace("path", r"\.[A-Za-z]+$", "")
    parts = files.select(stem.alias("stem"), ext.alias("ext"), "content")
    sets = parts.groupBy("stem").agg(*[F.max(F.when(F.col("ext") == e, F.col("content"))).alias(e) for e in ("shp", "shx", "dbf", "prj")])
    count = ((F.length("shx") - 100) / 8).cast("int")
    sets = sets.where(F.col("shp").isNotNull() & (count > 0)).select(
        "*", count.alias("n"), _number("dbf", F.lit(8), 2, True).alias("head"), _number("dbf", F.lit(10), 2, True).alias("width"),
        F.explode(F.sequence(F.lit(0), count - 1, F.lit(range_records))).alias("first"))

    def start(record: Column) -> Column:  # the .shx counts in 16-bit words
        return F.when(record < F.col("n"), _number("shx", 100 + record * 8, 4, False) * 2).otherwise(F.length("shp")).cast("int")

    first, size = F.col("first"), F.least(F.lit(range_records), F.col("n") - F.col("first"))
    cut = sets.select(
        "stem", "first", F.substring("shp", start(first) + 1, start(first + range_records) - start(first)).alias("shapes"),
        F.substring("dbf", F.lit(1), F.col("head").cast("int")).alias("header"),
        F.substring("dbf", (F.col("head") + first * F.col("width") + 1).cast("int"), (size * F.col("width")).cast("int")).alias("records"), "prj")
    return cut.repartition("stem", "first").mapInPandas(_decode_ranges, RECORD_SCHEMA)


def read_boundary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Polygon records of every shapefile set under `folder` (searched recursively)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{shp,shx,dbf,prj}").load(folder))
    return boundary_records(files.select("path", "content"))


def tract_boundaries(records: DataFrame) -> DataFrame:
    """Boundary records with typed tract attributes, which the files name with or without the year at the end."""
    def value(name: str) -> Column:
        of_year = F.map_filter("attributes", lambda k, v: F.regexp_replace(k, "[0-9]{2}$", "") == name)
        return F.nullif(F.get(F.map_values(of_year), F.lit(0)), F.lit(""))

    text = [value(n.upper()).alias(n) for n in ("geoid", "statefp", "countyfp", "tractce", "namelsad")]
    return records.select(*text, value("ALAND").cast("bigint").alias("aland"), value("AWATER").cast("bigint").alias("awater"),
                          "srid", "geom_kind", "geometry")
