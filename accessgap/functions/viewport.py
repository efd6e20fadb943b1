"""Map rectangles: parsing query bounds and turning a web-map view into bounds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the whole world in pixels at zoom 0 for the web map's 512-pixel tiles.
WORLD_PX_AT_ZOOM0 = 512.0


def parse_bounds(bounds) -> tuple[float, float, float, float] | None:
    """(minLng, minLat, maxLng, maxLat) from a tuple or "a,b,c,d"; None passes through.

    Malformed, non-finite or inverted bounds raise ValueError.
    """
    if bounds is None:
        return None
    parts = bounds.split(",") if isinstance(bounds, str) else list(bounds)
    if len(parts) != 4:
        raise ValueError(f"bounds need four numbers, got {bounds!r}")
    try:
        vals = tuple(float(p) for p in parts)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"bounds are not numbers: {bounds!r}") from exc
    if not all(math.isfinite(v) for v in vals):
        raise ValueError(f"bounds are not finite: {bounds!r}")
    if vals[0] > vals[2] or vals[1] > vals[3]:
        raise ValueError(f"bounds are inverted: {bounds!r}")
    return vals


def view_bounds(lat: Column, lng: Column, zoom: Column, width: Column, height: Column) -> Column:
    """struct<min_lng, min_lat, max_lng, max_lat> of a view centred on (lat, lng).

    The world is 512 * 2^zoom pixels wide; longitude spans 360 degrees of it and
    latitude follows the Mercator projection. Pitch and bearing are ignored and
    nothing is wrapped or clamped.
    """
    s = F.lit(WORLD_PX_AT_ZOOM0) * F.pow(F.lit(2.0), zoom)
    half_lng = F.lit(180.0) * width / s
    y = F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    dy = F.lit(math.pi) * height / s
    return F.struct((lng - half_lng).alias("min_lng"),
                    F.degrees(F.atan(F.sinh(y - dy))).alias("min_lat"),
                    (lng + half_lng).alias("max_lng"),
                    F.degrees(F.atan(F.sinh(y + dy))).alias("max_lat"))
