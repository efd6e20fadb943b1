"""Where new hospitals would help the most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx
from accessgap.operators.within import best_coverage, points_within
from accessgap.plans.layers import AccessLayers

REACH_M = 5000.0
IN_NEED = ["high", "critical"]


def new_hospital_sites(spark: SparkSession, data_dir: str, k: int = 10, reach_m: float = REACH_M, region=tx.DEFAULT_REGION) -> DataFrame:
    """Up to `k` tract centroids, one after another, where a hospital would serve the most people who lack one.

    A tract lacks one if its healthcare severity is high or critical; a hospital serves those whose centroid is within
    `reach_m` metres. tracts and population count what earlier choices do not serve.
    """
    layers = AccessLayers.shared(spark, data_dir, region)
    centroids = layers.centroids.withColumnRenamed("census_tract_id", "id")
    people = layers.tracts.select(F.col("census_tract_id").alias("target"), F.col("population").alias("people"))
    need = layers.care_zones.where(F.col("severity").isin(IN_NEED)).select(F.col("census_tract_id").alias("id"))
    reach = points_within(centroids, centroids.join(need, "id", "left_semi"), reach_m).join(people, "target")
    chosen = best_coverage(reach.select(F.col("origin").alias("site"), F.col("target").alias("tract"), "people"), k)
    return spark.createDataFrame([(i, *row) for i, row in enumerate(chosen, 1)],
                                 "rank int, census_tract_id string, tracts bigint, population bigint")
