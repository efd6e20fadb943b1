"""Overlay of two sets of polygons: which of them overlap, and by what area.

Pairs are found by their boxes on a grid. Their shared area is exact and needs no clipping: each polygon is a sum of
strips between its edges and a base line below both, counted positive or negative by the direction of the edge. So
the shared area is the sum, over all pairs of edges, of the area below the lower of the two. Holes and several parts
need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessgap.operators.rect_join import overlapping_pairs
from accessgap.session import cut_lineage


def turned_edges(geometry: list) -> np.ndarray:
    """(n, 4) edges x1, y1, x2, y2 of nested rings: shells counter-clockwise, holes clockwise, whatever their order was."""
    found = [np.empty((0, 4))]
    for part in geometry or []:
        for i, ring in enumerate(part):
            points = np.array(ring, float).reshape(-1, 2)
            edges = np.hstack((points[:-1], points[1:]))
            if (twice_area(edges) > 0) != (i == 0):
                edges = edges[:, [2, 3, 0, 1]]
            found.append(edges)
    return np.concatenate(found)


def twice_area(edges: np.ndarray) -> float:
    """Twice the area that the edges enclose, positive if they run counter-clockwise."""
    # Measured from the first point, as far-off ones cost digits.
    x1, y1, x2, y2 = (edges - np.tile(edges[:1, :2], 2)).T
    return float((x1 * y2 - x2 * y1).sum())


def shared_area(a: np.ndarray, b: np.ndarray) -> float:
    """Area that two polygons share, each given by its turned edges."""
    # Only edges over the range of x that both have count, and upright ones have nothing below them.
    low, high = max(a[:, ::2].min(), b[:, ::2].min()), min(a[:, ::2].max(), b[:, ::2].max())
    a, b = (e[(np.minimum(e[:, 0], e[:, 2]) < high) & (np.maximum(e[:, 0], e[:, 2]) > low) & (e[:, 0] != e[:, 2])] for e in (a, b))
    if not len(a) or not len(b):
        return 0.0
    base = min(a[:, 1::2].min(), b[:, 1::2].min())

    def lines(e: np.ndarray) -> tuple[np.ndarray, ...]:
        x1, y1, x2, y2 = e.T
        left = np.where(x1 < x2, x1, x2)
        slope = (y2 - y1) / (x2 - x1)
        return left, np.where(x1 < x2, x2, x1), np.where(x1 < x2, y1, y2) - base, slope, np.where(x1 > x2, 1.0, -1.0)

    (la, ra, ya, ka, sa), (lb, rb, yb, kb, sb) = ([v[:, None] for v in lines(a)], lines(b))
    start, end = np.maximum(la, lb), np.minimum(ra, rb)
    i, j = np.nonzero(end > start)
    start, end = start[i, j], end[i, j]
    la, ya, ka, sa = (v[i, 0] for v in (la, ya, ka, sa))
    lb, yb, kb, sb = (v[j] for v in (lb, yb, kb, sb))
    a0, a1 = ya + ka * (start - la), ya + ka * (end - la)
    b0, b1 = yb + kb * (start - lb), yb + kb * (end - lb)
    # The lower line is the mean of both less half their distance; lines that cross are closer than their ends tell.
    d0, d1 = a0 - b0, a1 - b1
    ends = np.abs(d0) + np.abs(d1)
    apart = np.where(d0 * d1 < 0, (d0 * d0 + d1 * d1) / np.where(ends > 0, ends, 1.0), ends)
    return float((sa * sb * (end - start) * (a0 + a1 + b0 + b1 - apart)).sum() / 4)


def with_edges(areas: DataFrame, prefix: str) -> DataFrame:
    """(id, geometry) as id, box, area and turned edges in one flat list, all with names for one side of the overlay."""
    id_type = areas.schema["id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [turned_edges(g) for g in batch.column("geometry").to_pylist()]
            has = pa.array([len(e) > 0 for e in edges])
            edges = [e for e in edges if len(e)]
            boxes = np.array([[*e[:, :2].min(axis=0), *e[:, :2].max(axis=0)] for e in edges]).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(has), *map(pa.array, boxes.T), pa.array([twice_area(e) / 2 for e in edges], pa.float64()),
                 pa.array([e.ravel() for e in edges], pa.list_(pa.float64()))], names=["id", "xmin", "ymin", "xmax", "ymax", "area", "edges"])

    found = areas.select("id", "geometry").mapInArrow(
        measured, f"id {id_type}, xmin double, ymin double, xmax double, ymax double, area double, edges array<double>")
    return found.toDF(*[f"{prefix}_{c}" for c in found.columns])


def overlaps(a: DataFrame, b: DataFrame) -> DataFrame:
    """(a, b, shared, area_a, area_b) for each pair of polygons that share some area, measured in the plane.

    Both sides are (id, geometry), geometries nested as (part, ring, vertex, [x, y]) with the shell first. Polygons
    may overlap others of their own side. Null and empty geometries overlap nothing.
    """
    left, right = cut_lineage(with_edges(a, "r"), "overlay-edges"), cut_lineage(with_edges(b, "f"), "overlay-edges")
    boxes = ["id", "xmin", "ymin", "xmax", "ymax"]
    pairs = overlapping_pairs(left.select(*[f"r_{c}" for c in boxes]), right.select(*[f"f_{c}" for c in boxes])).select("r_id", "f_id")
    both = pairs.join(left.select("r_id", "r_area", "r_edges"), "r_id").join(right.select("f_id", "f_area", "f_edges"), "f_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*([e.values.to_numpy().reshape(-1, 4) for e in batch.column(c)] for c in ("r_edges", "f_edges")))
            shared = pa.array([shared_area(x, y) for x, y in sides], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("r_id", "f_id")] + [shared] + [batch.column(c) for c in ("r_area", "f_area")],
                                             names=["a", "b", "shared", "area_a", "area_b"])

    types = [frame.schema[c].dataType.simpleString() for frame, c in ((left, "r_id"), (right, "f_id"))]
    return both.mapInArrow(measured, f"a {types[0]}, b {types[1]}, shared double, area_a double, area_b double").where("shared > 0")
