"""The food desert map of the whole country as vector tiles, which show every tract at every zoom."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import scoring as sc
from accessgap.operators.vector_tiles import tile_parts, write_tiles
from accessgap.plans.layers import census_tracts
from accessgap.session import cut_lineage, scratch_path
from accessgap.sources.tables import Tables


def food_desert_tiles(spark: SparkSession, data_dir: str, zooms: tuple[int, int] = (4, 12), folder: str | None = None) -> DataFrame:
    """One row per tile and tract in it, for all tracts of the country, with the tract's area inside the tile.

    Also writes each tile as `<z>/<x>/<y>.mvt` under `folder`, by default a new one in the session's checkpoint
    folder. Its layer `food_deserts` has census_tract_id, severity and food_access_score of each tract.
    """
    raw = Tables(spark, data_dir)
    tracts = census_tracts(raw.tract_shapes, raw.tract_atlas, "all")
    features = tracts.select(
        F.col("geom").alias("geometry"), F.struct(
            "census_tract_id", sc.food_severity(F.col("is_food_desert"), F.col("is_low_access"), F.col("is_low_income")).alias("severity"),
            sc.food_score(F.col("is_low_access"), F.col("is_low_income"), F.col("pct_without_vehicle"), F.col("pct_snap")).alias("food_access_score"),
        ).alias("properties"))
    parts = cut_lineage(tile_parts(features, *zooms), "tile-parts")
    write_tiles(parts, folder or scratch_path(spark, f"tiles-{uuid.uuid4().hex}"), "food_deserts")
    return parts.select("z", "x", "y", "properties.census_tract_id", "properties.severity", "area")
