"""Zone layer builds (food and healthcare access per tract) and their reports.

Every function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx
from accessgap.operators import reports as rp
from accessgap.plans.layers import AccessLayers


def build_food_desert_zones(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """The food_desert_zones layer: one row per tract with score, severity and grocery distance."""
    return AccessLayers.shared(spark, data_dir, region).food_zones


def build_healthcare_desert_zones(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """The healthcare_desert_zones layer: one row per tract with score, severity and hospital distance."""
    return AccessLayers.shared(spark, data_dir, region).care_zones


def food_severity_histogram(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Food zones per severity, worst first, with the total."""
    return rp.severity_histogram(AccessLayers.shared(spark, data_dir, region).food_zones.select("severity"))


def care_severity_histogram(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Healthcare zones per severity, worst first, with the total."""
    return rp.severity_histogram(AccessLayers.shared(spark, data_dir, region).care_zones.select("severity"))


def food_coverage_summary(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Distance coverage, mean and maximum grocery distance, stores in tracts and tracts without a store."""
    z = AccessLayers.shared(spark, data_dir, region).food_zones
    d = F.col("nearest_grocery_distance_m")
    return z.agg(
        F.count_if(d.isNotNull()).cast("bigint").alias("with_distance"),
        F.count_if(d.isNull()).cast("bigint").alias("without_distance"),
        rp.round_half_away(F.avg(d)).alias("avg_distance_m"),
        rp.round_half_away(F.max(d)).alias("max_distance_m"),
        F.coalesce(F.sum("num_food_access_points"), F.lit(0)).cast("bigint").alias("stores_in_tracts"),
        F.count_if(F.col("num_food_access_points") == 0).cast("bigint").alias("tracts_without_store"))


def worst_food_scores(spark: SparkSession, data_dir: str, k: int = 3, region=tx.DEFAULT_REGION) -> DataFrame:
    """The k tracts with the lowest food access score (ties by key)."""
    z = AccessLayers.shared(spark, data_dir, region).food_zones
    return rp.ranked(z, [F.col("food_access_score"), F.col("census_tract_id")], k,
                     [F.col("census_tract_id"), rp.round_half_away(F.col("food_access_score"), 1).alias("score"),
                      F.col("severity")])


def _farthest(zones: DataFrame, col: str, k: int) -> DataFrame:
    z = zones.where(F.col(col).isNotNull())
    return rp.ranked(z, [F.col(col).desc(), F.col("census_tract_id")], k,
                     [F.col("census_tract_id"), rp.round_half_away(F.col(col)).alias("distance_m"), F.col("severity")])


def farthest_from_grocery(spark: SparkSession, data_dir: str, k: int = 3, region=tx.DEFAULT_REGION) -> DataFrame:
    """The k tracts whose centroid is farthest from any grocery store."""
    return _farthest(AccessLayers.shared(spark, data_dir, region).food_zones, "nearest_grocery_distance_m", k)


def farthest_from_hospital(spark: SparkSession, data_dir: str, k: int = 3, region=tx.DEFAULT_REGION) -> DataFrame:
    """The k tracts whose centroid is farthest from any hospital."""
    return _farthest(AccessLayers.shared(spark, data_dir, region).care_zones, "nearest_hospital_distance_m", k)


def sites_per_tract_by_type(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Per tract and each of the eight site types, the sites strictly inside it (0 when none)."""
    layers = AccessLayers.shared(spark, data_dir, region)
    sites = (layers.facilities.select("census_tract", "type")
             .unionByName(layers.stores.select("census_tract", "type")))
    counts = sites.groupBy(F.col("census_tract").alias("census_tract_id"), "type").agg(F.count(F.lit(1)).alias("_n"))
    grid = rp.full_grid(layers.tracts.select("census_tract_id"), tx.SITE_TYPES, "type")
    return (grid.join(counts, ["census_tract_id", "type"], "left")
            .select("census_tract_id", "type", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("sites")))


def nearest_site_by_type(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Per tract and each of the eight site types, geodesic metres from the centroid to the nearest site."""
    return AccessLayers.shared(spark, data_dir, region).nearest(tx.SITE_TYPES)


def _severities(layers: AccessLayers) -> DataFrame:
    food = layers.food_zones.select("census_tract_id", F.col("severity").alias("food_severity"))
    care = layers.care_zones.select("census_tract_id", F.col("severity").alias("healthcare_severity"))
    pop = layers.tracts.select("census_tract_id", "population")
    return pop.join(food, "census_tract_id").join(care, "census_tract_id")


def severity_crosstab(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Tracts and people for each of the 16 (food severity, healthcare severity) pairs."""
    s = _severities(AccessLayers.shared(spark, data_dir, region))
    counts = s.groupBy("food_severity", "healthcare_severity").agg(
        F.count(F.lit(1)).alias("_t"), F.sum(F.col("population").cast("bigint")).alias("_p"))
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("food_severity"), F.lit(b).alias("healthcare_severity"))
                                for a in tx.SEVERITIES for b in tx.SEVERITIES]))
    grid = counts.sparkSession.range(1).select(pairs.alias("p")).select("p.*")
    return (grid.join(counts, ["food_severity", "healthcare_severity"], "left")
            .select("food_severity", "healthcare_severity",
                    F.coalesce(F.col("_t"), F.lit(0)).cast("bigint").alias("tracts"),
                    F.coalesce(F.col("_p"), F.lit(0)).cast("bigint").alias("population")))


DEFAULT_RADII_M = [1000 * i for i in range(1, 21)]


def hospital_coverage_curve(spark: SparkSession, data_dir: str, radii_m: list[int] = DEFAULT_RADII_M,
                            region=tx.DEFAULT_REGION) -> DataFrame:
    """For each radius, tracts and people with a hospital within that distance of the centroid.

    One pass: each tract counts toward every radius at or beyond its distance,
    expressed as conditional sums, so the table is read once whatever the number of radii.
    """
    layers = AccessLayers.shared(spark, data_dir, region)
    z = layers.care_zones.select("census_tract_id", "nearest_hospital_distance_m").join(
        layers.tracts.select("census_tract_id", "population"), "census_tract_id")
    d = F.col("nearest_hospital_distance_m")
    aggs = []
    for r in radii_m:
        within = d.isNotNull() & (d <= r)
        aggs.append(F.struct(F.lit(int(r)).alias("radius_m"), F.count_if(within).cast("bigint").alias("tracts"),
                             F.coalesce(F.sum(F.when(within, F.col("population").cast("bigint"))), F.lit(0))
                             .cast("bigint").alias("population")))
    return z.agg(F.array(*aggs).alias("c")).select(F.explode("c").alias("c")).select("c.*")


def approx_grocery_distance_quantiles(spark: SparkSession, data_dir: str, probabilities=(0.5, 0.9, 0.99),
                                      accuracy: int = 10000, region=tx.DEFAULT_REGION) -> DataFrame:
    """Per county, approximate quantiles (Greenwald-Khanna sketch) of the centroid-to-grocery distance.

    The sketch merges partial summaries, so a county holding a third of all tracts
    is still one bounded-size aggregation state; relative rank error is 1/accuracy.
    """
    layers = AccessLayers.shared(spark, data_dir, region)
    z = (layers.food_zones.select("census_tract_id", "nearest_grocery_distance_m")
         .where(F.col("nearest_grocery_distance_m").isNotNull())
         .join(layers.tracts.select("census_tract_id", "state_fips", "county_fips"), "census_tract_id"))
    probs = [float(p) for p in probabilities]
    agg = z.groupBy("state_fips", "county_fips").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("nearest_grocery_distance_m", probs, accuracy).alias("_q"))
    return (agg.select("state_fips", "county_fips", "n",
                       F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("d")))
                       .alias("z"))
            .select("state_fips", "county_fips", F.col("z.p").alias("p"), "n", F.col("z.d").alias("distance_m")))
