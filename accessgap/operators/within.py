"""Join of all points within a distance of each other, the two sites nearest to a point, and the choice of sites that serve the most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessgap.functions import geodesic as gd
from accessgap.session import cut_lineage
# No two points on the Earth are further apart.
HALF_ROUND_M = 20_040_000.0


def points_within(origins: DataFrame, targets: DataFrame, radius_m: float) -> DataFrame:
    """(origin, target, distance_m) for each pair at most `radius_m` metres apart along the surface.

    Both sides are (id, lon, lat). Points meet in cubes of the radius' size in Earth-centred coordinates, so a pair is
    only looked at if it is about as close as that. Points without coordinates are within reach of nothing.
    """
    def placed(df: DataFrame, name: str) -> DataFrame:
        known = df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        return known.select(F.col("id").alias(name), F.col("lon").alias(f"{name}_lon"), F.col("lat").alias(f"{name}_lat"),
                            gd.ecef(F.col("lon"), F.col("lat")).alias(f"{name}_at"))

    def cube(name: str, axis: str, step: int = 0):
        return F.floor(F.col(f"{name}_at.{axis}") / F.lit(float(radius_m))) + step

    steps = F.array(*[F.struct(*[F.lit(v).alias(axis) for v, axis in zip((i, j, k), ("ex", "ey", "ez"))])
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    near = placed(origins, "origin").withColumn("step", F.explode(steps))
    near = near.select("*", *[cube("origin", axis, F.col(f"step.{axis}")).alias(axis) for axis in ("ex", "ey", "ez")]).drop("step")
    there = placed(targets, "target").select("*", *[cube("target", axis).alias(axis) for axis in ("ex", "ey", "ez")])
    pairs = near.join(there, ["ex", "ey", "ez"]).where(gd.chord(F.col("origin_at"), F.col("target_at")) <= radius_m)
    measured = pairs.select("origin", "target", gd.geodesic_distance(
        F.col("origin_lon"), F.col("origin_lat"), F.col("target_lon"), F.col("target_lat")).alias("distance_m"))
    return measured.where(F.col("distance_m") <= radius_m)


def two_nearest(origins: DataFrame, sites: DataFrame, start_m: float = 5000.0) -> DataFrame:
    """(origin, site, distance_m, next_m): the nearest site of each origin and how far the one after it is.

    Both sides are (id, lon, lat). Of sites at the same distance the smaller id is named. An origin is done in the first
    round that finds two sites within its radius, as all others are further away; the radius then doubles. next_m is null
    if there is only one site; origins have no row if there is none, or if they have no coordinates.
    """
    pending = cut_lineage(origins.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("id", "lon", "lat"), "two-nearest")
    radius, found = start_m, None
    if len(sites.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).take(2)) < 2:
        radius = HALF_ROUND_M
    while True:
        place = F.row_number().over(Window.partitionBy("origin").orderBy("distance_m", "target"))
        ranked = points_within(pending, sites, radius).withColumn("place", place).where(F.col("place") <= 2)
        done = ranked.groupBy(F.col("origin")).agg(
            F.min_by("target", "place").alias("site"), F.min("distance_m").alias("distance_m"),
            F.max(F.when(F.col("place") == 2, F.col("distance_m"))).alias("next_m"))
        done = cut_lineage(done.where(F.col("next_m").isNotNull() | F.lit(radius >= HALF_ROUND_M)), "two-nearest")
        found = done if found is None else found.unionByName(done)
        pending = cut_lineage(pending.join(done, F.col("id") == F.col("origin"), "left_anti"), "two-nearest")
        if radius >= HALF_ROUND_M or pending.isEmpty():
            return found
        radius = min(2 * radius, HALF_ROUND_M)


def best_coverage(reach: DataFrame, k: int) -> list[tuple]:
    """(site, tracts, people) of up to `k` sites, each the one that serves the most people not served by those before.

    `reach` is (site, tract, people), one row for each tract that a site can serve. Ties go to the smaller site. After
    a choice only sites that reach a tract it serves are counted anew: what it takes from them is subtracted. Each
    step reads one site's tracts and their other sites; only the chosen rows come to the driver.
    """
    reach = cut_lineage(reach.select("site", "tract", F.coalesce("people", F.lit(0)).cast("long").alias("people")), "reach")
    gains = cut_lineage(reach.groupBy("site").agg(F.count("*").alias("tracts"), F.sum("people").alias("people")), "gains")
    chosen: list[tuple] = []
    served = None
    while len(chosen) < k:
        best = gains.orderBy(F.desc("people"), "site").first()
        if best is None or not best["people"]:
            break
        chosen.append((best["site"], best["tracts"], best["people"]))
        newly = reach.where(F.col("site") == F.lit(best["site"])).select("tract")
        if served is not None:
            newly = newly.join(served, "tract", "left_anti")
        newly = cut_lineage(newly, "newly-served")
        served = newly if served is None else served.unionByName(newly)
        lost = reach.join(newly, "tract", "left_semi").groupBy("site").agg(F.count("*").alias("lost"), F.sum("people").alias("lost_people"))
        gains = cut_lineage(gains.join(lost, "site", "left").select(
            "site", (F.col("tracts") - F.coalesce("lost", F.lit(0))).alias("tracts"),
            (F.col("people") - F.coalesce("lost_people", F.lit(0))).alias("people")), "gains")
    return chosen
