"""Planar geometry as Spark column expressions.

Polygons are `array<array<array<array<double>>>>` (part, ring, vertex, [lon, lat]);
ring 0 of a part is its shell, later rings are holes, and rings are closed. Points
are `struct<x: double, y: double>` with x the longitude. Everything here is built
from higher-order SQL functions, so it runs inside the JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A crossing adds 1, touching an edge adds this much; it stays far above any
# crossing count and far below the 64-bit range.
_ON_EDGE = 1 << 32


def point(lng: Column, lat: Column) -> Column:
    """A point struct, longitude first."""
    return F.struct(lng.cast("double").alias("x"), lat.cast("double").alias("y"))


def vertices(geom: Column) -> Column:
    """All vertices of a polygon geometry as one array of [x, y]."""
    return F.flatten(F.flatten(geom))


def bbox(geom: Column) -> Column:
    """Bounding box struct<xmin, ymin, xmax, ymax> of a polygon geometry."""
    pts = vertices(geom)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def _ring_edges(ring: Column) -> Column:
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n),
                      lambda a, b: F.struct(a[0].alias("ax"), a[1].alias("ay"),
                                            b[0].alias("bx"), b[1].alias("by")))


def edges(geom: Column) -> Column:
    """Every ring segment of a polygon geometry as array<struct<ax, ay, bx, by>>."""
    return F.flatten(F.flatten(F.transform(geom, lambda part: F.transform(part, _ring_edges))))


def _edge_step(px: Column, py: Column):
    def step(acc, e):
        ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
        cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        on_edge = ((cross == 0) & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
                   & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))
        # The edge crosses the horizontal ray going right from the point: it
        # straddles the ray's line and the point lies left of the edge, judged by
        # the sign of the cross product rather than by a division.
        crosses = ((ay > py) != (by > py)) & F.when(by > ay, cross > 0).otherwise(cross < 0)
        return acc + F.when(on_edge, F.lit(_ON_EDGE)).when(crosses, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return step


def edge_tally(edge_array: Column, px: Column, py: Column, finish=None) -> Column:
    """Ray crossings of a point, plus a large mark if it lies on an edge."""
    if finish is None:
        return F.aggregate(edge_array, F.lit(0).cast("bigint"), _edge_step(px, py))
    return F.aggregate(edge_array, F.lit(0).cast("bigint"), _edge_step(px, py), finish)


def strictly_inside(edge_array: Column, px: Column, py: Column) -> Column:
    """True when the point is in the interior: an odd crossing count and on no edge.

    Holes and gaps between parts have even counts, so they are outside; a point on
    a shared boundary or a vertex is inside no polygon.
    """
    return edge_tally(edge_array, px, py, lambda t: (t < _ON_EDGE) & (t % 2 == 1))


def covers(edge_array: Column, px: Column, py: Column) -> Column:
    """True when the point is in the interior or on the boundary."""
    return edge_tally(edge_array, px, py, lambda t: (t >= _ON_EDGE) | (t % 2 == 1))


def intersects_rect(edge_array: Column, box: Column, xmin, ymin, xmax, ymax) -> Column:
    """Exact test of a polygon against a closed axis-aligned rectangle.

    They meet if an edge meets the rectangle or a rectangle corner lies in the
    polygon. An edge meets it when the boxes overlap and the four corners are not
    all strictly on one side of the edge's line. A rectangle wholly inside a hole
    or a gap between parts does not meet the polygon.
    """
    xmin, ymin, xmax, ymax = (F.lit(v) if not isinstance(v, Column) else v for v in (xmin, ymin, xmax, ymax))

    def edge_meets(e):
        ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
        overlap = ((F.least(ax, bx) <= xmax) & (F.greatest(ax, bx) >= xmin)
                   & (F.least(ay, by) <= ymax) & (F.greatest(ay, by) >= ymin))

        def side(cx, cy):
            return (bx - ax) * (cy - ay) - (cx - ax) * (by - ay)
        s = [side(xmin, ymin), side(xmin, ymax), side(xmax, ymin), side(xmax, ymax)]
        all_pos = (s[0] > 0) & (s[1] > 0) & (s[2] > 0) & (s[3] > 0)
        all_neg = (s[0] < 0) & (s[1] < 0) & (s[2] < 0) & (s[3] < 0)
        return overlap & ~all_pos & ~all_neg

    box_overlap = ((box["xmin"] <= xmax) & (box["xmax"] >= xmin)
                   & (box["ymin"] <= ymax) & (box["ymax"] >= ymin))
    # A polygon whose box lies inside the rectangle meets it (its vertices do), so
    # the edge walk runs only for boxes that straddle the rectangle's sides.
    box_inside = ((box["xmin"] >= xmin) & (box["xmax"] <= xmax) & (box["ymin"] >= ymin) & (box["ymax"] <= ymax))
    exact = F.exists(edge_array, edge_meets) | covers(edge_array, xmin, ymin)
    return F.when(~box_overlap, F.lit(False)).when(box_inside, F.lit(True)).otherwise(exact)


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """Shoelace sums of one ring relative to (ox, oy): struct<a2, mx, my>.

    a2 is twice the signed area; mx and my are six times the first moments.
    """
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc, t):
        c = t["c"]
        return F.struct((acc["a2"] + c).alias("a2"), (acc["mx"] + t["sx"] * c).alias("mx"),
                        (acc["my"] + t["sy"] * c).alias("my"))

    terms = F.zip_with(
        F.slice(ring, 1, n), F.slice(ring, 2, n),
        lambda a, b: F.struct(
            ((a[0] - ox) * (b[1] - oy) - (b[0] - ox) * (a[1] - oy)).alias("c"),
            (a[0] + b[0] - ox * 2).alias("sx"),
            (a[1] + b[1] - oy * 2).alias("sy")))
    return F.aggregate(terms, zero, add)


def _signed_rings(geom: Column, ox: Column, oy: Column) -> Column:
    """Per ring, its sums with shells positive and holes negative whatever the winding."""
    def sign(m, i):
        k = F.when(m["a2"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.struct((m["a2"] * k).alias("a2"), (m["mx"] * k).alias("mx"), (m["my"] * k).alias("my"))

    return F.flatten(F.transform(geom, lambda part: F.transform(
        F.transform(part, lambda ring: _ring_moments(ring, ox, oy)), sign)))


def centroid(geom: Column) -> Column:
    """Planar area-weighted centroid struct<x, y> of a polygon geometry, in degrees.

    Each ring's shoelace sums are taken relative to the first vertex to avoid
    cancellation. A shell counts positive and a hole negative whatever its winding,
    so parts are weighted by their net area. NULL for a geometry of zero area.
    """
    ox = geom[0][0][0][0]
    oy = geom[0][0][0][1]
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"),
                    ox.alias("ox"), oy.alias("oy"))

    def add(acc, r):
        return F.struct((acc["a2"] + r["a2"]).alias("a2"), (acc["mx"] + r["mx"]).alias("mx"),
                        (acc["my"] + r["my"]).alias("my"), acc["ox"].alias("ox"), acc["oy"].alias("oy"))

    def finish(acc):
        ok = acc["a2"] != 0
        return F.struct(F.when(ok, acc["ox"] + acc["mx"] / (acc["a2"] * 3)).alias("x"),
                        F.when(ok, acc["oy"] + acc["my"] / (acc["a2"] * 3)).alias("y"))

    return F.aggregate(_signed_rings(geom, ox, oy), zero, add, finish)
