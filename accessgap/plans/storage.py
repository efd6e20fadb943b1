"""The five layers as files for others: load files for the map's database, and pieces for map rectangles.

Like the published layers, each run writes a new folder and then replaces the pointer to the current one, so that readers
see the earlier files or the new ones, whole.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx
from accessgap.functions.viewport import parse_bounds
from accessgap.operators.ordering import number_rows
from accessgap.operators.pieces import read_pieces, write_pieces
from accessgap.plans.layers import AccessLayers
from accessgap.plans.refresh import publish_run, published_run
from accessgap.plans.serving import points_in_bounds, polygons_in_bounds
from accessgap.session import scratch_path

MAX_TEXT = 255
LAYER_KEYS = {"census_tracts": "census_tract_id", "healthcare_facilities": "facid", "food_access_points": "record_id",
              "food_desert_zones": "census_tract_id", "healthcare_desert_zones": "census_tract_id"}


def all_layers(layers: AccessLayers) -> dict[str, DataFrame]:
    return {"census_tracts": layers.tracts, "healthcare_facilities": layers.facilities, "food_access_points": layers.stores,
            "food_desert_zones": layers.food_zones, "healthcare_desert_zones": layers.care_zones}


def current_run(spark: SparkSession, root: str) -> str:
    """Folder of the run that `root` points to."""
    run = published_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return f"{root.rstrip('/')}/runs/{run}"


def load_rows(layer: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that the database takes, with their id, and those that it would reject, with their problem.

    Names and addresses may have 255 characters. Ids count from 1 by ascending key; rows with the same key follow each
    other in an order that their content fixes, so a rerun gives the same ids.
    """
    problem = F.lit(None).cast("string")
    for column in ("address", "name"):
        if column in layer.columns:
            problem = F.when(F.length(column) > MAX_TEXT, f"long_{column}").otherwise(problem)
    judged = layer.withColumn("problem", problem)
    accepted = judged.where(F.col("problem").isNull()).drop("problem")
    accepted = number_rows(accepted, [F.col(key), F.xxhash64(*layer.columns)], "id")
    return accepted.select(F.col("id").cast("int").alias("id"), *layer.columns), judged.where(F.col("problem").isNotNull())


def database_load_files(spark: SparkSession, data_dir: str, root: str | None = None, loaded_at: datetime | None = None,
                        region=tx.DEFAULT_REGION) -> DataFrame:
    """Write load files of the five layers, and return the id or the problem of each of their rows.

    A run has `<layer>/accepted` (id, loaded_at and all columns of the layer) and `<layer>/rejected` (all columns and
    problem). `root` defaults to a folder under the checkpoint folder, `loaded_at` to now.
    """
    root = (root or scratch_path(spark, "database-load-files")).rstrip("/")
    run = uuid.uuid4().hex
    time = F.lit(loaded_at or datetime.now(timezone.utc)).cast("timestamp")
    listed = []
    for name, layer in all_layers(AccessLayers.shared(spark, data_dir, region)).items():
        key, folder = LAYER_KEYS[name], f"{root}/runs/{run}/{name}"
        accepted, rejected = load_rows(layer, key)
        accepted.select("id", time.alias("loaded_at"), *layer.columns).write.parquet(f"{folder}/accepted")
        rejected.write.parquet(f"{folder}/rejected")
        both = spark.read.parquet(f"{folder}/accepted").unionByName(spark.read.parquet(f"{folder}/rejected"), allowMissingColumns=True)
        listed.append(both.select(F.lit(name).alias("layer"), F.col(key).cast("string").alias("feature_id"), "id", "problem"))
    publish_run(spark, root, run)
    return reduce(DataFrame.unionByName, listed)


def spatial_layer_pieces(spark: SparkSession, data_dir: str, max_rows: int = 10_000, root: str | None = None,
                         region=tx.DEFAULT_REGION) -> DataFrame:
    """Store the five layers in pieces of neighbouring rows, and return the size and rectangle of each piece.

    `layer_in_bounds` answers a map rectangle from them. `root` defaults to a folder under the checkpoint folder.
    """
    root = (root or scratch_path(spark, "layer-pieces")).rstrip("/")
    run = uuid.uuid4().hex
    folder = f"{root}/runs/{run}"
    for name, layer in all_layers(AccessLayers.shared(spark, data_dir, region)).items():
        write_pieces(layer, f"{folder}/{name}", max_rows).select(F.lit(name).alias("layer"), "*").write.mode("append").parquet(f"{folder}/index")
    publish_run(spark, root, run)
    return spark.read.parquet(f"{folder}/index")


def layer_in_bounds(spark: SparkSession, root: str, layer: str, bounds) -> DataFrame:
    """The rows of a stored layer whose geometry meets `bounds`, read from the pieces near it."""
    folder = current_run(spark, root)
    index = spark.read.parquet(f"{folder}/index").where(F.col("layer") == layer)
    near = read_pieces(spark, f"{folder}/{layer}", index, parse_bounds(bounds))
    return (points_in_bounds if "longitude" in near.columns else polygons_in_bounds)(near, bounds)
