"""How access differs between poor and rich tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx
from accessgap.operators.ordering import total_before
from accessgap.plans.layers import AccessLayers


def access_by_income(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Mean distances and the share of people in double-burden tracts for each fifth of the people, the poorest first.

    Tracts are ordered by median income and belong to the fifth that the middle one of their people is in. Those without an
    income or people are left out.
    """
    layers = AccessLayers.shared(spark, data_dir, region)
    tracts = layers.tracts.where(F.col("median_income").isNotNull() & (F.col("population") > 0)).select(
        "census_tract_id", "median_income", F.col("population").cast("long").alias("people"))
    ranked = total_before(tracts, [F.col("median_income"), F.col("census_tract_id")], "people", "before")
    everyone = F.broadcast(tracts.agg(F.sum("people").alias("everyone")))
    # In whole numbers, so that a rank on the border of a fifth falls on the right side.
    ranked = ranked.join(everyone).withColumn("income_fifth", F.expr("cast((2 * before + people) * 5 div (2 * everyone) + 1 as int)"))
    food = layers.food_zones.select("census_tract_id", F.col("nearest_grocery_distance_m").alias("grocery"), F.col("severity").alias("food"))
    care = layers.care_zones.select("census_tract_id", F.col("nearest_hospital_distance_m").alias("hospital"), F.col("severity").alias("care"))
    both = ranked.join(food, "census_tract_id").join(care, "census_tract_id")

    def mean(distance: str):
        return F.sum(F.col(distance) * F.col("people")) / F.sum(F.when(F.col(distance).isNotNull(), F.col("people")))

    burdened = F.coalesce(F.col("food").isin(tx.SEVERE) & F.col("care").isin(tx.SEVERE), F.lit(False))
    return both.groupBy("income_fifth").agg(
        F.count("*").alias("tracts"), F.sum("people").alias("population"), mean("grocery").alias("grocery_m"), mean("hospital").alias("hospital_m"),
        (F.sum(F.when(burdened, F.col("people")).otherwise(0)) / F.sum("people")).alias("double_burden_share"))
