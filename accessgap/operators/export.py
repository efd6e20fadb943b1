"""GeoJSON output: one Feature per row, and capped FeatureCollections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def polygon_geometry(geom: Column) -> Column:
    """GeoJSON MultiPolygon geometry struct; our nesting is already GeoJSON's."""
    return F.struct(F.lit("MultiPolygon").alias("type"), geom.alias("coordinates"))


def point_geometry(lng: Column, lat: Column) -> Column:
    """GeoJSON Point geometry struct, longitude first."""
    return F.struct(F.lit("Point").alias("type"), F.array(lng.cast("double"), lat.cast("double")).alias("coordinates"))


def feature(feature_id: Column, properties: list[str | Column], geometry: Column) -> Column:
    """A GeoJSON Feature struct: type, id, properties (NULLs kept) and geometry."""
    props = F.struct(*[F.col(p) if isinstance(p, str) else p for p in properties])
    return F.struct(F.lit("Feature").alias("type"), feature_id.alias("id"), props.alias("properties"),
                    geometry.alias("geometry"))


def features_as_json(df: DataFrame, feature_id: Column, properties: list[str | Column], geometry: Column) -> DataFrame:
    """One row per feature: feature_id (text) and feature (GeoJSON Feature text)."""
    fid = feature_id.cast("string")
    return df.select(fid.alias("feature_id"), F.to_json(feature(fid, properties, geometry), JSON_OPTIONS).alias("feature"))


def feature_collection(features: DataFrame, key: str, feature_col: str, extras: DataFrame | None = None) -> DataFrame:
    """A one-row FeatureCollection (JSON text in `geojson`) ordered by `key`.

    `features` must already be capped, since the collection is a single value;
    `extras`, a one-row DataFrame, adds its columns as top-level members. The two
    are combined with a union and one small aggregation, not a join.
    """
    items = features.select(F.struct(F.col(key).alias("k"), F.col(feature_col).alias("f")).alias("_item"))
    if extras is None:
        combined = items.agg(F.collect_list("_item").alias("_items"))
        members = []
    else:
        ex = extras.select(F.struct(*[F.col(c) for c in extras.columns]).alias("_extra"))
        u = (items.withColumn("_extra", F.lit(None).cast(ex.schema["_extra"].dataType))
             .unionByName(ex.withColumn("_item", F.lit(None).cast(items.schema["_item"].dataType))))
        combined = u.agg(F.collect_list("_item").alias("_items"), F.first("_extra", ignorenulls=True).alias("_extra"))
        members = [F.col("_extra")[c].alias(c) for c in extras.columns]
    coll = F.struct(F.lit("FeatureCollection").alias("type"),
                    F.transform(F.array_sort(F.col("_items")), lambda x: x["f"]).alias("features"), *members)
    return combined.select(F.to_json(coll, JSON_OPTIONS).alias("geojson"))


def write_features(features: DataFrame, path: str) -> None:
    """Write features as text files, one GeoJSON Feature per line (an uncapped export)."""
    features.select("feature").write.mode("overwrite").text(path)
