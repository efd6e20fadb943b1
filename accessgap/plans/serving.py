"""The map's queries: food deserts, food access, healthcare and double burden,
with severity/type/Medicaid filters, map bounds and the feature cap; plus their
totals, GeoJSON exports and styling.

Functions named after a query take (spark, data_dir, ...) and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import geometry as geo
from accessgap.functions import taxonomy as tx
from accessgap.functions.viewport import parse_bounds
from accessgap.operators import export as ex
from accessgap.plans.layers import AccessLayers

DEFAULT_CAP = 2000
DEMOGRAPHICS = ["population", "poverty_rate", "pct_without_vehicle", "median_income", "pct_snap"]


def _cap(df: DataFrame, order: list[str], cap: int | None) -> DataFrame:
    """Keep the first `cap` rows in key order (a top-k, not a global sort); None keeps all."""
    if cap is None:
        return df
    return df.orderBy(*order).limit(int(cap))


def polygons_in_bounds(df: DataFrame, bounds, geom: str = "geom") -> DataFrame:
    """Rows whose polygon meets the closed rectangle; a rectangle inside a hole or gap does not."""
    b = parse_bounds(bounds)
    if b is None:
        return df
    xmin, ymin, xmax, ymax = b
    box = geo.bbox(F.col(geom))
    near = df.where((box["xmin"] <= xmax) & (box["xmax"] >= xmin) & (box["ymin"] <= ymax) & (box["ymax"] >= ymin))
    return near.where(geo.intersects_rect(geo.edges(F.col(geom)), geo.bbox(F.col(geom)), xmin, ymin, xmax, ymax))


def points_in_bounds(df: DataFrame, bounds, lng: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Rows whose point lies in the closed rectangle, edges included."""
    b = parse_bounds(bounds)
    if b is None:
        return df
    xmin, ymin, xmax, ymax = b
    return df.where(F.col(lng).between(xmin, xmax) & F.col(lat).between(ymin, ymax))


def _with_demographics(layers: AccessLayers, zones: DataFrame) -> DataFrame:
    return zones.join(layers.tracts.select("census_tract_id", *DEMOGRAPHICS), "census_tract_id", "left")


def food_deserts_rows(layers: AccessLayers, severity: str | None = None, bounds=None,
                      cap: int | None = DEFAULT_CAP) -> DataFrame:
    z = layers.food_zones
    if severity:
        z = z.where(F.col("severity") == severity)
    z = polygons_in_bounds(z, bounds)
    return _cap(_with_demographics(layers, z), ["census_tract_id"], cap)


def food_deserts_layer(spark: SparkSession, data_dir: str, severity: str | None = None, bounds=None,
                       cap: int | None = DEFAULT_CAP, region=tx.DEFAULT_REGION) -> DataFrame:
    """Food desert zones with tract demographics, by severity and bounds, capped by smallest key."""
    return food_deserts_rows(AccessLayers.shared(spark, data_dir, region), severity, bounds, cap)


def food_access_rows(layers: AccessLayers, type_: str | None = None, bounds=None,
                     cap: int | None = DEFAULT_CAP) -> DataFrame:
    s = layers.stores
    if type_:
        s = s.where(F.col("type") == type_)
    s = points_in_bounds(s, bounds)
    return _cap(s.select("record_id", "name", "type", "address", "geom"), ["record_id"], cap)


def food_access_layer(spark: SparkSession, data_dir: str, type_: str | None = None, bounds=None,
                      cap: int | None = DEFAULT_CAP, region=tx.DEFAULT_REGION) -> DataFrame:
    """Grocery points by type and bounds, capped by smallest record_id."""
    return food_access_rows(AccessLayers.shared(spark, data_dir, region), type_, bounds, cap)


def healthcare_rows(layers: AccessLayers, type_: str | None = None, accepts_medicaid: str | None = None,
                    bounds=None, cap: int | None = DEFAULT_CAP) -> DataFrame:
    f = layers.facilities
    if type_:
        f = f.where(F.col("type") == type_)
    if accepts_medicaid == "true":
        f = f.where(F.col("accepts_medicaid"))
    f = points_in_bounds(f, bounds)
    return _cap(f.select("facid", "name", "type", "address", "beds", "accepts_medicaid", "geom"),
                ["facid", "name"], cap)


def healthcare_layer(spark: SparkSession, data_dir: str, type_: str | None = None,
                     accepts_medicaid: str | None = None, bounds=None, cap: int | None = DEFAULT_CAP,
                     region=tx.DEFAULT_REGION) -> DataFrame:
    """Facilities by type, Medicaid (only the text "true" filters) and bounds, capped by facid then name."""
    return healthcare_rows(AccessLayers.shared(spark, data_dir, region), type_, accepts_medicaid, bounds, cap)


# ---------------------------------------------------------------- double burden

DOUBLE_BURDEN_COLUMNS = ["census_tract_id", "geom", "food_severity", "healthcare_severity", "food_access_score",
                         "nearest_grocery_distance_m", "num_food_access_points", "nearest_hospital_distance_m",
                         "nearest_clinic_distance_m", "num_healthcare_facilities", *DEMOGRAPHICS]


def double_burden_tracts(layers: AccessLayers, levels: list[str] = tx.SEVERE) -> DataFrame:
    """Tracts severe on both axes, with both zones' measures and the tract's demographics.

    Both severity filters run before the joins, so only severe rows are shuffled.
    """
    food = layers.food_zones.where(F.col("severity").isin(levels)).select(
        "census_tract_id", "geom", F.col("severity").alias("food_severity"), "food_access_score",
        "nearest_grocery_distance_m", "num_food_access_points")
    care = layers.care_zones.where(F.col("severity").isin(levels)).select(
        "census_tract_id", F.col("severity").alias("healthcare_severity"), "nearest_hospital_distance_m",
        "nearest_clinic_distance_m", "num_healthcare_facilities")
    tracts = layers.tracts.select("census_tract_id", "state_fips", "county_fips", *DEMOGRAPHICS)
    return food.join(care, "census_tract_id").join(tracts, "census_tract_id")


def double_burden_rows(layers: AccessLayers, bounds=None, cap: int | None = DEFAULT_CAP) -> DataFrame:
    db = polygons_in_bounds(double_burden_tracts(layers), bounds)
    return _cap(db.select(*DOUBLE_BURDEN_COLUMNS), ["census_tract_id"], cap)


def double_burden(spark: SparkSession, data_dir: str, bounds=None, cap: int | None = DEFAULT_CAP,
                  region=tx.DEFAULT_REGION) -> DataFrame:
    """Flagship: tracts severely short of both food and healthcare access, with measures and demographics."""
    return double_burden_rows(AccessLayers.shared(spark, data_dir, region), bounds, cap)


def _totals(df: DataFrame, prefix: str = "") -> list[Column]:
    return [F.count(F.lit(1)).alias(prefix + "tract_count"),
            F.coalesce(F.sum(F.col("population").cast("bigint")), F.lit(0)).cast("bigint").alias(prefix + "population")]


def double_burden_summary(layers: AccessLayers, bounds=None) -> DataFrame:
    """One row: regional totals (tract_count, population) and, with bounds, the same pair in view.

    Both come from one pass over the double-burden tracts: the in-view pair is a
    conditional aggregate, so the exact polygon test runs only on tracts whose box
    meets the rectangle.
    """
    db = double_burden_tracts(layers).select("census_tract_id", "geom", "population")
    b = parse_bounds(bounds)
    aggs = [F.count(F.lit(1)).alias("tract_count"),
            F.coalesce(F.sum(F.col("population").cast("bigint")), F.lit(0)).cast("bigint").alias("population")]
    if b is not None:
        xmin, ymin, xmax, ymax = b
        box = geo.bbox(F.col("geom"))
        in_view = ((box["xmin"] <= xmax) & (box["xmax"] >= xmin) & (box["ymin"] <= ymax) & (box["ymax"] >= ymin))
        in_view = F.when(in_view, geo.intersects_rect(geo.edges(F.col("geom")), box, xmin, ymin, xmax, ymax)) \
            .otherwise(F.lit(False))
        db = db.withColumn("_in", in_view)
        aggs += [F.count_if(F.col("_in")).cast("bigint").alias("viewport_tract_count"),
                 F.coalesce(F.sum(F.when(F.col("_in"), F.col("population").cast("bigint"))), F.lit(0))
                 .cast("bigint").alias("viewport_population")]
    else:
        aggs += [F.lit(None).cast("bigint").alias("viewport_tract_count"),
                 F.lit(None).cast("bigint").alias("viewport_population")]
    return db.agg(*aggs)


def double_burden_totals(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Headline: double-burden tracts in the region and their total tract population."""
    s = double_burden_summary(AccessLayers.shared(spark, data_dir, region))
    return s.select("tract_count", F.col("population").alias("population_affected"))


def double_burden_in_bounds(spark: SparkSession, data_dir: str, bounds, region=tx.DEFAULT_REGION) -> DataFrame:
    """In-view counter: double-burden tracts touching the rectangle and their people, uncapped."""
    if parse_bounds(bounds) is None:
        raise ValueError("bounds are required")
    s = double_burden_summary(AccessLayers.shared(spark, data_dir, region), bounds)
    return s.select(F.col("viewport_tract_count").alias("tract_count"), F.col("viewport_population").alias("population"))


# A sample view over the south-west corner of the region, used by examples and tests.
SAMPLE_BOUNDS = (-123.47, 37.02, -123.30, 37.15)


def double_burden_in_sample_view(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """The in-view counter for the sample view `SAMPLE_BOUNDS`."""
    return double_burden_in_bounds(spark, data_dir, SAMPLE_BOUNDS, region)


def double_burden_by_county(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """The double-burden headline per state and county."""
    db = double_burden_tracts(AccessLayers.shared(spark, data_dir, region))
    return db.groupBy("state_fips", "county_fips").agg(*_totals(db))


def double_burden_geojson(spark: SparkSession, data_dir: str, bounds=None, cap: int = DEFAULT_CAP,
                          region=tx.DEFAULT_REGION) -> DataFrame:
    """The flagship as one GeoJSON FeatureCollection with `totals` and `viewport` members."""
    layers = AccessLayers.shared(spark, data_dir, region)
    rows = double_burden_rows(layers, bounds, cap)
    feats = rows.select("census_tract_id", ex.feature(
        F.col("census_tract_id"), [c for c in DOUBLE_BURDEN_COLUMNS if c != "geom"],
        ex.polygon_geometry(F.col("geom"))).alias("f"))
    s = double_burden_summary(layers, bounds)
    viewport = F.when(F.col("viewport_tract_count").isNotNull(), F.struct(
        F.col("viewport_tract_count").cast("int").alias("tract_count"),
        F.col("viewport_population").alias("population_affected")))
    extras = s.select(F.struct(F.col("tract_count").cast("int").alias("tract_count"),
                               F.col("population").alias("population_affected")).alias("totals"),
                      viewport.alias("viewport"))
    return ex.feature_collection(feats, "census_tract_id", "f", extras)


# ---------------------------------------------------------------- exports

def layer_collection(spark: SparkSession, data_dir: str, layer: str = "food_deserts", cap: int = DEFAULT_CAP,
                     region=tx.DEFAULT_REGION) -> DataFrame:
    """A layer at default filters as the map receives it: one GeoJSON FeatureCollection of at most `cap` features."""
    rows, fid, geometry = layer_rows(AccessLayers.shared(spark, data_dir, region), layer, cap)
    props = [c for c in rows.columns if c != "geom"]
    return ex.feature_collection(rows.select(fid.alias("k"), ex.feature(fid, props, geometry).alias("f")), "k", "f")


def layer_rows(layers: AccessLayers, layer: str, cap: int | None) -> tuple[DataFrame, Column, Column]:
    """Rows of a layer query at default filters, its feature id and its GeoJSON geometry."""
    if layer == "food_deserts":
        return food_deserts_rows(layers, cap=cap), F.col("census_tract_id"), ex.polygon_geometry(F.col("geom"))
    if layer == "double_burden":
        return double_burden_rows(layers, cap=cap), F.col("census_tract_id"), ex.polygon_geometry(F.col("geom"))
    if layer == "food_access":
        return (food_access_rows(layers, cap=cap), F.col("record_id").cast("string"),
                ex.point_geometry(F.col("geom.x"), F.col("geom.y")))
    if layer == "healthcare":
        return healthcare_rows(layers, cap=cap), F.col("facid"), ex.point_geometry(F.col("geom.x"), F.col("geom.y"))
    raise ValueError(f"unknown layer {layer!r}; expected one of {tx.LAYERS}")


def layer_geojson_export(spark: SparkSession, data_dir: str, layer: str = "double_burden",
                         region=tx.DEFAULT_REGION) -> DataFrame:
    """Uncapped export of a whole layer: feature_id and one GeoJSON Feature (text) per row.

    Properties are every column of the layer's query but the geometry, NULLs kept.
    `write_layer_geojson` writes them as text files, one feature per line.
    """
    rows, fid, geometry = layer_rows(AccessLayers.shared(spark, data_dir, region), layer, None)
    props = [c for c in rows.columns if c != "geom"]
    return ex.features_as_json(rows, fid, props, geometry)


def write_layer_geojson(spark: SparkSession, data_dir: str, path: str, layer: str = "double_burden",
                        region=tx.DEFAULT_REGION) -> None:
    """Write a whole layer as GeoJSON text files under `path`, one Feature per line."""
    ex.write_features(layer_geojson_export(spark, data_dir, layer, region), path)


def _palette_color(category: Column, palette: dict, fallback: list[int], missing_as: str) -> Column:
    c = F.when(category.isNull() | (category == ""), F.lit(missing_as)).otherwise(category)
    return F.coalesce(F.try_element_at(tx.literal_map(palette), c), F.array(*[F.lit(v) for v in fallback]))


def styled_layer_export(spark: SparkSession, data_dir: str, layer: str = "food_deserts",
                        region=tx.DEFAULT_REGION) -> DataFrame:
    """Each feature of a layer with the colour [r, g, b] and extrusion height the map draws."""
    layers = AccessLayers.shared(spark, data_dir, region)
    if layer == "food_deserts":
        rows = food_deserts_rows(layers)
        color = _palette_color(F.col("severity"), tx.SEVERITY_COLORS, tx.SEVERITY_FALLBACK, "low")
        height = F.greatest(F.lit(0.0), F.lit(100.0) - F.coalesce(F.col("food_access_score"), F.lit(100.0))) * 20
        return rows.select(F.col("census_tract_id").alias("feature_id"), color.cast("array<int>").alias("color"),
                           height.cast("double").alias("height"))
    if layer == "food_access":
        rows = food_access_rows(layers)
        color = _palette_color(F.col("type"), tx.FOOD_TYPE_COLORS, tx.FOOD_TYPE_FALLBACK, "grocery_store")
        return rows.select(F.col("record_id").cast("string").alias("feature_id"), color.cast("array<int>").alias("color"),
                           F.lit(0.0).alias("height"))
    if layer == "healthcare":
        rows = healthcare_rows(layers)
        color = _palette_color(F.col("type"), tx.CARE_TYPE_COLORS, tx.CARE_TYPE_FALLBACK, "clinic")
        return rows.select(F.col("facid").alias("feature_id"), color.cast("array<int>").alias("color"),
                           F.lit(0.0).alias("height"))
    raise ValueError(f"layer must be food_deserts, food_access or healthcare, not {layer!r}")


def double_burden_clusters(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Double-burden tracts grouped into clusters of tracts sharing a boundary segment.

    cluster_id is the smallest tract key of the cluster; cluster_tracts and
    cluster_population describe the whole cluster.
    """
    from accessgap.operators.clusters import connected_components, shared_edges
    db = double_burden_tracts(AccessLayers.shared(spark, data_dir, region)).select("census_tract_id", "geom", "population")
    comp = connected_components(db, "census_tract_id", shared_edges(db, "census_tract_id"))
    sizes = (comp.join(db.select("census_tract_id", "population"), "census_tract_id")
             .groupBy("component").agg(F.count(F.lit(1)).alias("cluster_tracts"),
                                        F.coalesce(F.sum(F.col("population").cast("bigint")), F.lit(0))
                                        .cast("bigint").alias("cluster_population")))
    return comp.join(sizes, "component").select("census_tract_id", F.col("component").alias("cluster_id"),
                                                "cluster_tracts", "cluster_population")
