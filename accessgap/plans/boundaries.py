"""Redrawn tract boundaries: their ingest from shapefile sets, and what carries over from the tracts before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.operators import cleaning as cl
from accessgap.operators.overlay import overlaps
from accessgap.sources.shapefile import boundary_records, tract_boundaries
from accessgap.sources.tables import read_table

# A shared part smaller than this share of both areas comes from imprecise boundaries.
NOISE_SHARE = 1e-5


def read_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tract of the shapefile sets stored in `boundary_files`, with its attributes and geometry."""
    return tract_boundaries(boundary_records(read_table(spark, data_dir, "boundary_files").select("path", "content")))


def crosswalk(old: DataFrame, new: DataFrame, noise: float = NOISE_SHARE) -> DataFrame:
    """(old_id, new_id, old_share, new_share): how much of each area's surface lies in which of the other set.

    Both sides are (id, geometry) with coordinates in degrees. Areas that overlap by less than the share `noise` of
    both give no row, nor do areas without a geometry.
    """
    shared = overlaps(old, new)
    shares = shared.select(F.col("a").alias("old_id"), F.col("b").alias("new_id"), (F.col("shared") / F.col("area_a")).alias("old_share"),
                           (F.col("shared") / F.col("area_b")).alias("new_share"))
    return shares.where(F.greatest("old_share", "new_share") >= noise)


def tract_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each tract's area and population falls in each redrawn tract, for all tracts of the country."""
    old = read_table(spark, data_dir, "tract_shapes").select(F.col("geoid10").alias("id"), cl.with_srid_check(F.col("srid"), F.col("geometry")).alias("geometry"))
    new = read_boundary_files(spark, data_dir).select(F.col("geoid").alias("id"), cl.with_srid_check(F.col("srid"), F.col("geometry")).alias("geometry"))
    people = cl.conform_atlas(read_table(spark, data_dir, "tract_atlas")).select(F.col("census_tract_id").alias("old_id"), "population")
    found = crosswalk(old, new).join(people, "old_id", "left")
    return found.select(F.col("old_id").alias("old_tract_id"), F.col("new_id").alias("new_tract_id"), "old_share", "new_share",
                        (F.col("population") * F.col("old_share")).alias("population"))
