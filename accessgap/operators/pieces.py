"""Layers stored in pieces of neighbouring rows, so that a map rectangle reads only the pieces it meets."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import geometry as geo
from accessgap.operators.ordering import number_rows

SIDES = ["min_lng", "min_lat", "max_lng", "max_lat"]


def box_of(df: DataFrame) -> Column:
    """The rectangle around a row's geometry: a point if the layer has coordinates, else a polygon."""
    if "longitude" in df.columns:
        sides = [F.col("longitude"), F.col("latitude")] * 2
    else:
        box = geo.bbox(F.col("geom"))
        sides = [box["xmin"], box["ymin"], box["xmax"], box["ymax"]]
    return F.struct(*[side.alias(name) for side, name in zip(sides, SIDES)])


def cut_into_pieces(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` with `piece` (from 0) and `_box`: as few pieces of at most `max_rows` rows as there can be.

    The rows are cut into strips from west to east and each strip from south to north, at whole numbers of pieces. So
    pieces are about as wide as high in rows, and only overlap by the size of their geometries.
    """
    strip_rows = max_rows * max(1, math.ceil(math.sqrt(math.ceil(df.count() / max_rows))))
    boxed = df.withColumn("_box", box_of(df))
    strips = number_rows(boxed, [F.col("_box.min_lng") + F.col("_box.max_lng")], "_number")
    strips = strips.withColumn("_strip", F.floor((F.col("_number") - 1) / strip_rows)).drop("_number")
    rows = number_rows(strips, [F.col("_strip"), F.col("_box.min_lat") + F.col("_box.max_lat")], "_number")
    return rows.withColumn("piece", F.floor((F.col("_number") - 1) / max_rows).cast("int")).drop("_strip", "_number")


def write_pieces(df: DataFrame, path: str, max_rows: int) -> DataFrame:
    """Store `df` under `path`, one folder for each piece, and return (piece, rows, rectangle) of each."""
    cut = cut_into_pieces(df, max_rows)
    cut.drop("_box").write.partitionBy("piece").parquet(path)
    edges = [(F.min if side.startswith("min") else F.max)(f"_box.{side}").alias(side) for side in SIDES]
    return cut.groupBy("piece").agg(F.count("*").alias("rows"), *edges)


def read_pieces(spark: SparkSession, path: str, index: DataFrame, bounds: tuple[float, float, float, float]) -> DataFrame:
    """The rows of all pieces under `path` whose rectangle in `index` meets `bounds`; other folders are not read."""
    west, south, east, north = bounds
    met = index.where((F.col("min_lng") <= east) & (F.col("max_lng") >= west) & (F.col("min_lat") <= north) & (F.col("max_lat") >= south))
    # One number for every `max_rows` rows of the layer: small enough to go to every task.
    return spark.read.parquet(path).join(F.broadcast(met.select("piece")), "piece", "left_semi").drop("piece")
