"""What single hospitals mean to the tracts around them: the beds that they share, and who would be hit by a closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import scoring as sc
from accessgap.functions import taxonomy as tx
from accessgap.operators.within import points_within, two_nearest
from accessgap.plans.layers import AccessLayers

REACH_M = 10_000.0


def hospitals(layers: AccessLayers) -> DataFrame:
    """(id, lon, lat, beds) of each hospital once, however often it is listed."""
    listed = layers.facilities.where(F.col("type") == "hospital").dropDuplicates(["facid"])
    return listed.select(F.col("facid").alias("id"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), "beds")


def hospital_bed_access(spark: SparkSession, data_dir: str, reach_m: float = REACH_M, region=tx.DEFAULT_REGION) -> DataFrame:
    """Hospitals that serve each tract, and their beds per 1,000 people, shared by all tracts that they serve.

    A hospital serves the tracts whose centroid is within `reach_m` metres. Its beds count once: population times
    beds_per_1000, summed over all tracts, is 1,000 times the beds of the hospitals that serve anyone.
    """
    layers = AccessLayers.shared(spark, data_dir, region)
    people = layers.tracts.select("census_tract_id", F.coalesce("population", F.lit(0)).cast("long").alias("population"))
    beds = hospitals(layers).where(F.col("beds") > 0)
    served = points_within(layers.centroids.withColumnRenamed("census_tract_id", "id"), beds, reach_m)
    served = served.select(F.col("origin").alias("census_tract_id"), F.col("target").alias("id"))
    shares = served.join(people, "census_tract_id").groupBy("id").agg(F.sum("population").alias("people"))
    shares = shares.join(beds, "id").select("id", F.when(F.col("people") > 0, 1000 * F.col("beds") / F.col("people")).otherwise(0.0).alias("share"))
    reached = served.join(shares, "id").groupBy("census_tract_id").agg(F.count("*").alias("hospitals"), F.sum("share").alias("beds_per_1000"))
    return people.join(reached, "census_tract_id", "left").select(
        "census_tract_id", F.coalesce("hospitals", F.lit(0)).cast("long").alias("hospitals"), F.coalesce("beds_per_1000", F.lit(0.0)).alias("beds_per_1000"))


def hospital_closure_impact(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """For each hospital, the tracts and people with a longer way if it alone closed.

    severe_* are those of them whose healthcare severity becomes high or critical, burden_* those of the latter that are
    short of food too. A tract only depends on its nearest hospital, and on none if two are equally near.
    """
    layers = AccessLayers.shared(spark, data_dir, region)
    sites = hospitals(layers)
    ways = two_nearest(layers.centroids.withColumnRenamed("census_tract_id", "id"), sites)
    hit = ways.where(F.col("next_m").isNull() | (F.col("next_m") > F.col("distance_m")))
    food = sc.food_severity(F.col("is_food_desert"), F.col("is_low_access"), F.col("is_low_income"))
    tracts = layers.tracts.select(F.col("census_tract_id").alias("origin"), F.col("population").cast("long").alias("people"), food.alias("food"))
    severe = sc.distance_severity(F.col("next_m")).isin(tx.SEVERE) & ~sc.distance_severity(F.col("distance_m")).isin(tx.SEVERE)
    groups = {"": F.lit(True), "severe_": severe, "burden_": severe & F.col("food").isin(tx.SEVERE)}
    counts = {}
    for name, within in groups.items():
        counts[f"{name}tracts"] = F.count_if(within)
        counts[f"{name}population"] = F.sum(F.when(within, F.col("people")))
    hurt = hit.join(tracts, "origin").groupBy(F.col("site").alias("id")).agg(*[c.alias(name) for name, c in counts.items()])
    return sites.join(hurt, "id", "left").select(F.col("id").alias("facid"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts])
