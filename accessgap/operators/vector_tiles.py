"""Polygons cut down a pyramid of map tiles, and tiles written as Mapbox vector tiles.

At zoom z the square Web Mercator world has 2^z by 2^z tiles of 4096 by 4096 units, x counted from longitude -180
eastwards and y from the north. A polygon is cut in two wherever a tile is halved on the way down, so each zoom works on
what the one above left in the tile, and a polygon that lies within a tile isn't touched at all.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructType

EXTENT = 4096
# Below this area in square units, what is left in a tile is a rounding error.
LEAST_AREA = 1e-6
# A ring and the number of its polygon; the first ring of each number is the shell.
Rings = list[tuple[int, np.ndarray]]


def projected(geometry: list) -> Rings:
    """Rings in Web Mercator, the world being 1 by 1, without the repeated last vertex. Shells turn one way, holes the other."""
    found = []
    for part, rings in enumerate(geometry or []):
        for i, ring in enumerate(rings):
            lon, lat = np.array(ring, float)[:-1].T
            points = np.stack(((lon + 180) / 360, (1 - np.arcsinh(np.tan(np.radians(lat))) / np.pi) / 2), axis=1)
            found.append((part, points if (signed_area(points) > 0) == (i == 0) else points[::-1]))
    return found


def signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float((x * np.roll(y, -1) - np.roll(x, -1) * y).sum() / 2)


def beyond(ring: np.ndarray, axis: int, at: float, side: int) -> np.ndarray:
    """The part of a ring on one side (-1 or 1) of a line across `axis`. Pieces stay joined by edges along the line."""
    far = (ring[:, axis] - at) * side
    after, far_after = np.roll(ring, -1, axis=0), np.roll(far, -1)
    crosses = far * far_after < 0
    share = np.where(crosses, far / np.where(crosses, far - far_after, 1), 0)
    cuts = ring + (after - ring) * share[:, None]
    cuts[:, axis] = at
    both, keep = np.stack((ring, cuts), axis=1).reshape(-1, 2), np.stack((far >= 0, crosses), axis=1).ravel()
    return both[keep]


def halves(rings: Rings, axis: int, at: float) -> tuple[Rings, Rings]:
    """The rings before and after a line across `axis`."""
    sides: tuple[Rings, Rings] = ([], [])
    for part, ring in rings:
        low, high = ring[:, axis].min(), ring[:, axis].max()
        if high <= at or low >= at:
            sides[int(high > at)].append((part, ring))
            continue
        for i, side in enumerate((-1, 1)):
            sides[i].append((part, beyond(ring, axis, at, side)))
    return sides


def in_tiles(rings: Rings, last: int, z: int = 0, x: int = 0, y: int = 0) -> Iterator[tuple[int, int, int, float, Rings]]:
    """(z, x, y, area in square units, rings) for each tile down to zoom `last` that the polygon has area in."""
    area = sum(signed_area(ring * 2.0 ** z * EXTENT) for _, ring in rings)
    if area < LEAST_AREA:
        return
    yield z, x, y, area, rings
    if z < last:
        for i, column in enumerate(halves(rings, 0, (2 * x + 1) / 2 ** (z + 1))):
            for j, tile in enumerate(halves(column, 1, (2 * y + 1) / 2 ** (z + 1))):
                yield from in_tiles(tile, last, z + 1, 2 * x + i, 2 * y + j)


def varints(values: np.ndarray) -> bytes:
    """Numbers of up to 35 bits, seven bits to a byte, the lowest first; all but a number's last byte have the top bit set."""
    rest = values.astype(np.uint64)[:, None] >> np.arange(0, 42, 7, dtype=np.uint64)
    used = rest > 0
    used[:, 0] = True
    return ((rest & np.uint64(127)) | (np.roll(used, -1, axis=1) * np.uint64(128)))[:, :5][used[:, :5]].astype(np.uint8).tobytes()


def field(number: int, data: bytes) -> bytes:
    """A length-delimited field of a protocol buffer."""
    return varints(np.array([number << 3 | 2, len(data)])) + data


def drawn(rings: Rings, z: int, x: int, y: int) -> bytes:
    """The rings as drawing commands in the tile's whole units.

    Rings that rounding makes vanish are left out. If nothing remains, a square of one unit stands for the polygon.
    """
    commands, at, lost = [], np.zeros(2, np.int64), set()
    shells: set[int] = set()
    for part, ring in [*rings, (-1, None)]:
        if ring is None:
            if commands:
                break
            corner = np.clip(np.floor((rings[0][1][0] * 2.0 ** z - (x, y)) * EXTENT), 0, EXTENT - 1).astype(np.int64)
            points = corner + np.array([[0, 0], [1, 0], [1, 1], [0, 1]])
        else:
            points = np.rint((ring * 2.0 ** z - (x, y)) * EXTENT).astype(np.int64)
            points = points[(points != np.roll(points, 1, axis=0)).any(axis=1)]
            shell = part not in shells
            shells.add(part)
            if len(points) < 3 or signed_area(points) == 0 or part in lost:
                lost |= {part} if shell else set()  # its holes go with it
                continue
        steps = np.diff(points, axis=0, prepend=at[None])
        at = points[-1]
        zigzag = ((steps << 1) ^ (steps >> 63)).ravel()
        commands.append(np.concatenate(([1 << 3 | 1], zigzag[:2], [(len(points) - 1) << 3 | 2], zigzag[2:], [1 << 3 | 7])))
    return varints(np.concatenate(commands))


def tile_parts(features: DataFrame, first: int, last: int) -> DataFrame:
    """(z, x, y, properties, area, shape) for each feature and each tile of zooms `first` to `last` that it has area in.

    `features` are (geometry, properties): polygons nested as (part, ring, vertex, [lon, lat]) with the shell first, and
    a struct. area is in square units of the tile before coordinates are rounded; shape is what a vector tile draws.
    Features without a geometry are in no tile.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                rows = [(i, z, x, y, area, drawn(rings, z, x, y)) for i, geometry in enumerate(part.column("geometry").to_pylist())
                        for z, x, y, area, rings in in_tiles(projected(geometry), last) if z >= first]
                of, z, x, y, area, shape = zip(*rows) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int32()) for c in (z, x, y)], part.column("properties").take(pa.array(of, pa.int64())),
                                                  pa.array(area, pa.float64()), pa.array(shape, pa.binary())], names=["z", "x", "y", "properties", "area", "shape"])

    schema = StructType().add("z", IntegerType()).add("x", IntegerType()).add("y", IntegerType()).add(features.schema["properties"]).add(
        "area", DoubleType()).add("shape", BinaryType())
    return features.select("geometry", "properties").mapInArrow(cut, schema)


def written_value(value: str | float | int | bool) -> bytes:
    """A property's value as a vector tile has it: text, a double, a whole number or a truth value."""
    if isinstance(value, str):
        return field(1, value.encode())
    if isinstance(value, bool):
        return bytes([7 << 3, value])
    if isinstance(value, float):
        return bytes([3 << 3 | 1]) + struct.pack("<d", value)
    return bytes([6 << 3]) + varints(np.array([value << 1 if value >= 0 else (-value << 1) - 1]))


def encoded_tile(layer: str, features: list[dict]) -> bytes:
    """A vector tile of one layer from features with `properties` and `shape`. Properties that are null are left out."""
    keys: dict[str, int] = {}
    values: dict[tuple, int] = {}
    body = []
    for f in features:
        tags = [n for k, v in f["properties"].items() if v is not None
                for n in (keys.setdefault(k, len(keys)), values.setdefault((type(v), v), len(values)))]
        body.append(field(2, field(2, varints(np.array(tags, np.int64))) + bytes([3 << 3, 3]) + field(4, f["shape"])))
    names = [field(3, k.encode()) for k in keys] + [field(4, written_value(v)) for _, v in values]
    return field(3, bytes([15 << 3, 2]) + field(1, layer.encode()) + b"".join(body + names) + bytes([5 << 3]) + varints(np.array([EXTENT])))


def write_tiles(parts: DataFrame, folder: str, layer: str) -> int:
    """Write each tile of `tile_parts` as `<folder>/<z>/<x>/<y>.mvt`, and return how many there are.

    `folder` is shared by all executors. A task that runs again writes the same files anew.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for i in range(batch.num_rows):
                z, x, y = (batch.column(c)[i].as_py() for c in "zxy")
                fs.create_dir(f"{path}/{z}/{x}", recursive=True)
                with fs.open_output_stream(f"{path}/{z}/{x}/{y}.mvt") as file:
                    file.write(encoded_tile(layer, batch.column("features")[i].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["tiles"])

    tiles = parts.groupBy("z", "x", "y").agg(F.sort_array(F.collect_list(F.struct("properties", "shape"))).alias("features"))
    return tiles.mapInArrow(write, "tiles long").agg(F.sum("tiles")).first()[0] or 0
