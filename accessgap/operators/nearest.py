"""Nearest site of each type for every origin, with no radius limit.

Spark has no nearest-neighbour join, and the brute-force pairing of every origin
with every site grows with the product of the two tables. Instead both sides are
put on a grid of cubes in Earth-centred coordinates. In a round with cube side
`r`, each pending origin meets the sites of its own and its 26 neighbouring cubes
(an equi-join on (type, cube)) and keeps the site with the smallest chord. A site
outside those cubes is more than `r` away in a straight line, so a best chord of
at most `r` is final. Origins not settled retry with a wider cube; the last round
uses a cube wider than the Earth, where every site is a neighbour, so the search is
exact without a cap. The chosen site's distance is then measured on the WGS84
ellipsoid (Vincenty).

Chord order and geodesic order can disagree only for two sites whose distances
differ by less than about 6e-4 * (c / R)^2 * c: under 2 mm at 50 km.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.functions import geodesic as gd
from accessgap.session import write_counted

DEFAULT_START_M = 2500.0
DEFAULT_FACTOR = 8.0


def search_radii(start_m: float = DEFAULT_START_M, factor: float = DEFAULT_FACTOR) -> list[float]:
    """Cube sides of the rounds, ending with one wider than the Earth."""
    radii = [start_m]
    while radii[-1] < gd.EARTH_DIAMETER_M:
        radii.append(radii[-1] * factor)
    return radii


def _offsets() -> Column:
    """The 27 cube offsets of a cube and its neighbours."""
    return F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])


def _cube(e: Column, r: float, axis: str) -> Column:
    return F.floor(e[axis] / F.lit(r))


def _closest(pairs: DataFrame) -> DataFrame:
    """The site with the smallest `_far` for each origin and type.

    Plain numbers are aggregated by hashing, where a struct would have every pair sorted. All three are of one site.
    """
    return pairs.groupBy("_key", "type", "_olng", "_olat").agg(
        *[F.min_by(c, "_far").alias(c) for c in ("_chord", "_slng", "_slat")])


def nearest_distance(origins: DataFrame, key: str, lng: Column, lat: Column,
                     sites: DataFrame, site_type: Column, site_lng: Column, site_lat: Column,
                     types: list[str], start_m: float = DEFAULT_START_M,
                     factor: float = DEFAULT_FACTOR) -> DataFrame:
    """(key, type, distance_m) for every origin and every listed type.

    distance_m is the geodesic distance in metres to the nearest site of that type,
    NULL when the type has no site or the origin has no coordinates.
    """
    o = (origins.select(F.col(key).alias("_key"), lng.cast("double").alias("_olng"), lat.cast("double").alias("_olat"))
         .withColumn("type", F.explode(F.array(*[F.lit(t) for t in types])))
         .withColumn("_oe", gd.ecef(F.col("_olng"), F.col("_olat"))))
    s = (sites.select(site_type.alias("type"), site_lng.cast("double").alias("_slng"), site_lat.cast("double").alias("_slat"))
         .where(F.col("type").isin(types) & F.col("_slng").isNotNull() & F.col("_slat").isNotNull())
         .withColumn("_se", gd.ecef(F.col("_slng"), F.col("_slat"))))
    # Types without any site can never settle; leave them out of the search.
    present = s.select("type").distinct()
    eligible = o.where(F.col("_olng").isNotNull() & F.col("_olat").isNotNull()).join(present, "type", "left_semi")
    pending, to_settle = write_counted(eligible, "nearest-origins")
    start = pending
    settled: list[DataFrame] = []
    settled_rows = 0
    radii = search_radii(start_m, factor)
    for n, r in enumerate(radii):
        last = n == len(radii) - 1
        cells = (pending.withColumn("_off", F.explode(_offsets()))
                 .select("_key", "type", "_olng", "_olat", "_oe",
                         (_cube(F.col("_oe"), r, "ex") + F.col("_off.i")).alias("_cx"),
                         (_cube(F.col("_oe"), r, "ey") + F.col("_off.j")).alias("_cy"),
                         (_cube(F.col("_oe"), r, "ez") + F.col("_off.k")).alias("_cz")))
        site_cells = s.select("type", "_slng", "_slat", "_se",
                              _cube(F.col("_se"), r, "ex").alias("_cx"),
                              _cube(F.col("_se"), r, "ey").alias("_cy"),
                              _cube(F.col("_se"), r, "ez").alias("_cz"))
        pairs = (cells.join(site_cells, ["type", "_cx", "_cy", "_cz"], "inner")
                 .withColumn("_chord", gd.chord(F.col("_oe"), F.col("_se")))
                 .withColumn("_far", gd.surface_distance(F.col("_oe"), F.col("_se"), F.col("_olng"), F.col("_olat"),
                                                         F.col("_slng"), F.col("_slat"))))
        best = _closest(pairs)
        if not last:
            best = best.where(F.col("_chord") <= F.lit(r))
        done, count = write_counted(best.select("_key", "type", "_olng", "_olat", "_slng", "_slat"), "nearest-settled")
        settled.append(done)
        settled_rows += count
        if last or settled_rows >= to_settle:
            break
        # Still pending: eligible rows not settled in any round so far (all stored tables).
        pending = start
        for d in settled:
            pending = pending.join(d.select("_key", "type"), ["_key", "type"], "left_anti")
    found = settled[0]
    for extra in settled[1:]:
        found = found.unionByName(extra)
    found = found.select(
        "_key", "type",
        gd.geodesic_distance(F.col("_olng"), F.col("_olat"), F.col("_slng"), F.col("_slat")).alias("distance_m"))
    every = origins.select(F.col(key).alias("_key")).withColumn("type", F.explode(F.array(*[F.lit(t) for t in types])))
    return (every.join(found, ["_key", "type"], "left")
            .select(F.col("_key").alias(key), "type", "distance_m"))


def nearest_by_type_wide(long_result: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Pivot selected types of a nearest_distance result into columns {type: column}."""
    aggs = [F.max(F.when(F.col("type") == t, F.col("distance_m"))).alias(c) for t, c in columns.items()]
    return long_result.groupBy(key).agg(*aggs)
