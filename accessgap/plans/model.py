"""A model of the source's low-access flag, to flag tracts the attribute file leaves unflagged.

The label is the attribute file's own low-access flag (LATracts1) where it is
present. Features are what the layers know about a tract: demographics and
household shares, distances from the centroid to the nearest grocery store,
hospital and clinic, and the groceries inside it. A logistic regression (Spark ML,
trained with distributed L-BFGS) is fitted on a deterministic 80% of the labelled
tracts; the other 20% measure its accuracy, and every tract, labelled or not, gets
a probability and a predicted flag.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx
from accessgap.functions import text as tt
from accessgap.operators import cleaning as cl
from accessgap.plans.layers import AccessLayers

NUMERIC = ["population", "median_income", "poverty_rate", "pct_without_vehicle", "pct_snap"]
DISTANCES = ["nearest_grocery_distance_m", "nearest_hospital_distance_m", "nearest_clinic_distance_m"]
HOLDOUT_SHARE = 0.2


def _feature_columns() -> list[str]:
    return ([f"f_{c}" for c in NUMERIC] + [f"m_{c}" for c in NUMERIC]
            + [f"f_log_{c}" for c in DISTANCES] + [f"m_{c}" for c in DISTANCES] + ["f_stores"])


def _split(key: Column) -> Column:
    """Deterministic train / holdout assignment from the tract key."""
    bucket = F.pmod(F.xxhash64(key), F.lit(1000))
    return F.when(bucket < int(HOLDOUT_SHARE * 1000), F.lit("holdout")).otherwise(F.lit("train"))


def tract_features(layers: AccessLayers) -> DataFrame:
    """One row per region tract: the source flag (NULL when missing) and model features."""
    atlas = layers.raw.tract_atlas.select(
        cl.repair_key(tt.missing_as_null(F.col("censustract"))).alias("census_tract_id"),
        tt.to_double(tt.missing_as_null(F.col("latracts1"))).alias("_flag"))
    t = layers.tracts.select("census_tract_id", *NUMERIC)
    food = layers.food_zones.select("census_tract_id", "nearest_grocery_distance_m", "num_food_access_points")
    care = layers.care_zones.select("census_tract_id", "nearest_hospital_distance_m", "nearest_clinic_distance_m")
    df = t.join(food, "census_tract_id", "left").join(care, "census_tract_id", "left").join(atlas, "census_tract_id", "left")
    cols = [F.col("census_tract_id"),
            F.when(F.col("_flag") == 1.0, F.lit(1.0)).when(F.col("_flag") == 0.0, F.lit(0.0)).alias("label")]
    for c in NUMERIC:
        cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"),
                 F.col(c).isNull().cast("double").alias(f"m_{c}")]
    for c in DISTANCES:
        cols += [F.log1p(F.coalesce(F.col(c), F.lit(0.0))).alias(f"f_log_{c}"),
                 F.col(c).isNull().cast("double").alias(f"m_{c}")]
    cols.append(F.coalesce(F.col("num_food_access_points"), F.lit(0)).cast("double").alias("f_stores"))
    return df.select(*cols).withColumn("split", F.when(F.col("label").isNull(), F.lit("unlabelled"))
                                       .otherwise(_split(F.col("census_tract_id"))))


def fit_and_score(features: DataFrame, reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """Fit on the train split; return every tract with its probability and predicted flag.

    Scoring applies the fitted scaler and coefficients (a few numbers) as a column
    expression, so it runs in generated code with nothing from the driver but them.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_feature_columns(), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ])
    fitted = pipeline.fit(features.where(F.col("split") == "train"))
    scaler, lr = fitted.stages[1], fitted.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    weights, intercept = lr.coefficients.toArray(), float(lr.intercept)
    margin = F.lit(intercept)
    for name, m, sd, w in zip(_feature_columns(), mean, std, weights):
        if sd > 0:
            margin = margin + (F.col(name) - F.lit(float(m))) / F.lit(float(sd)) * F.lit(float(w))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return features.select(
        "census_tract_id", "split", F.col("label").cast("boolean").alias("source_flag"),
        prob.alias("probability"), (prob > 0.5).alias("predicted_flag"))


def low_access_flag_model(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Every region tract with the source flag, the model's probability and predicted flag, and its split.

    Rows with split = unlabelled are the tracts the attribute file leaves without a flag.
    """
    return fit_and_score(tract_features(AccessLayers.shared(spark, data_dir, region)))


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy of the predicted flag on the holdout split, with the majority-class baseline."""
    h = scored.where(F.col("split") == "holdout")
    return h.agg(F.count(F.lit(1)).alias("tracts"),
                 F.avg((F.col("predicted_flag") == F.col("source_flag")).cast("double")).alias("accuracy"),
                 F.greatest(F.avg(F.col("source_flag").cast("double")),
                            F.lit(1.0) - F.avg(F.col("source_flag").cast("double"))).alias("majority_baseline"))
