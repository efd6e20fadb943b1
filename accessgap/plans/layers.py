"""Builds of the five published layers from the raw tables.

census_tracts          region tracts with geometry and typed demographics
healthcare_facilities  open region facilities tagged with their tract
food_access_points     first listing of each grocery store in the region, tagged with its tract
food_desert_zones      per-tract food score, severity and nearest-grocery distance
healthcare_desert_zones per-tract healthcare score, severity and nearest-hospital distance

`AccessLayers` wires the builds together for one data folder so that every layer
is planned once per job and shared by the queries that use it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import geometry as geo
from accessgap.functions import scoring as sc
from accessgap.functions import taxonomy as tx
from accessgap.operators import cleaning as cl
from accessgap.operators import nearest as nn
from accessgap.operators import spatial_join as sj
from accessgap.operators.validation import require_unique
from accessgap.session import cut_lineage, ensure_session_settings, write_counted_to
from accessgap.sources.tables import Tables, table_path

TRACT_COLUMNS = ["census_tract_id", "state_fips", "county_fips", "tract_fips", "geom", "population",
                 "median_income", "poverty_rate", "pct_without_vehicle", "pct_snap", "is_low_access",
                 "is_low_income", "is_food_desert"]
FACILITY_COLUMNS = ["facid", "name", "type", "address", "census_tract", "latitude", "longitude", "geom", "beds",
                    "accepts_medicaid"]
STORE_COLUMNS = ["record_id", "name", "type", "address", "census_tract", "latitude", "longitude", "geom"]
FOOD_ZONE_COLUMNS = ["census_tract_id", "geom", "food_access_score", "nearest_grocery_distance_m",
                     "num_food_access_points", "population_affected", "severity"]
CARE_ZONE_COLUMNS = ["census_tract_id", "geom", "healthcare_access_score", "nearest_hospital_distance_m",
                     "nearest_clinic_distance_m", "num_healthcare_facilities", "population_affected", "severity"]


def census_tracts(shapes: DataFrame, atlas: DataFrame, region=tx.DEFAULT_REGION, keep_srid: bool = False) -> DataFrame:
    """Region tracts with their multipolygon and typed demographics (left join on the repaired key).

    A boundary srid other than 4269 or 4326 and a NULL key fail the job; a tract
    without an attribute row keeps NULL attributes, flags included.
    """
    b = cl.filter_region_parts(shapes, F.col("statefp10"), F.col("countyfp10"), region).select(
        F.when(F.col("geoid10").isNotNull(), F.col("geoid10"))
         .otherwise(F.raise_error(F.lit("census tract key is NULL"))).alias("census_tract_id"),
        F.col("statefp10").alias("state_fips"),
        F.col("countyfp10").alias("county_fips"),
        F.col("tractce10").alias("tract_fips"),
        cl.normalize_srid(F.col("srid")).alias("srid"),
        cl.with_srid_check(F.col("srid"), cl.promote_multipolygon(F.col("geom_kind"), F.col("geometry"))).alias("geom"))
    attrs = cl.conform_atlas(atlas)
    joined = b.join(attrs, "census_tract_id", "left")
    return joined.select(*TRACT_COLUMNS, *(["srid"] if keep_srid else []))


def tract_centroids(tracts: DataFrame) -> DataFrame:
    """census_tract_id, lon, lat: the planar area-weighted centroid of each tract."""
    c = geo.centroid(F.col("geom"))
    return tracts.select("census_tract_id", c["x"].alias("lon"), c["y"].alias("lat"))


def healthcare_facilities(listing: DataFrame, tracts: DataFrame, region=tx.DEFAULT_REGION) -> DataFrame:
    """Open region facilities with clean coordinates and care type, tagged with the containing tract."""
    kept = cl.facility_filters(listing, region)["coordinates"]
    typed = cl.conform_facilities(kept)
    tagged = sj.tag_points(typed, F.col("longitude"), F.col("latitude"), tracts, "census_tract_id", "census_tract")
    return (tagged.withColumn("geom", geo.point(F.col("longitude"), F.col("latitude")))
            .withColumn("type", F.when(F.col("type").isin(tx.FACILITY_TYPES), F.col("type"))
                        .otherwise(F.raise_error(F.lit("facility type outside the taxonomy"))))
            .select(*FACILITY_COLUMNS))


def facilities_outside_tracts(listing: DataFrame, tracts: DataFrame, region=tx.DEFAULT_REGION) -> DataFrame:
    """Kept facility rows whose point lies strictly inside no tract, repeats staying."""
    kept = cl.facility_filters(listing, region)["coordinates"]
    typed = cl.conform_facilities(kept).select("facid", "latitude", "longitude")
    inside = sj.tag_points(typed, F.col("longitude"), F.col("latitude"), tracts, "census_tract_id", "_t")
    # Rows equal in facid are copies, so facid identifies a point.
    return typed.join(inside.select("facid").distinct(), "facid", "left_anti")


def food_access_points(listing: DataFrame, tracts: DataFrame) -> DataFrame:
    """First listing of each grocery store in the region box, tagged with the containing tract."""
    kept = cl.retailer_filters(listing)["name"]
    stores = cl.conform_stores(kept)
    tagged = sj.tag_points(stores, F.col("longitude"), F.col("latitude"), tracts, "census_tract_id", "census_tract")
    return (tagged.withColumn("geom", geo.point(F.col("longitude"), F.col("latitude")))
            .withColumn("type", F.when(F.col("type").isin(tx.FOOD_POINT_TYPES), F.col("type"))
                        .otherwise(F.raise_error(F.lit("food point type outside the enum"))))
            .select(*STORE_COLUMNS))


def food_desert_zones(tracts: DataFrame, stores: DataFrame, nearest: DataFrame | None = None) -> DataFrame:
    """One row per tract: food score, severity, people affected, nearest grocery and groceries inside."""
    if nearest is None:
        cent = tract_centroids(tracts)
        nearest = nn.nearest_distance(cent, "census_tract_id", F.col("lon"), F.col("lat"),
                                      stores, F.col("type"), F.col("longitude"), F.col("latitude"),
                                      ["grocery_store"])
    near = nearest.where(F.col("type") == "grocery_store").select(
        "census_tract_id", F.col("distance_m").alias("nearest_grocery_distance_m"))
    counts = stores.groupBy(F.col("census_tract").alias("census_tract_id")).agg(F.count(F.lit(1)).alias("_n"))
    z = tracts.join(near, "census_tract_id", "left").join(counts, "census_tract_id", "left")
    return z.select(
        "census_tract_id", "geom",
        sc.food_score(F.col("is_low_access"), F.col("is_low_income"), F.col("pct_without_vehicle"),
                      F.col("pct_snap")).alias("food_access_score"),
        "nearest_grocery_distance_m",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("num_food_access_points"),
        sc.food_affected(F.col("population"), F.col("is_food_desert"), F.col("is_low_access")).alias("population_affected"),
        sc.food_severity(F.col("is_food_desert"), F.col("is_low_access"), F.col("is_low_income")).alias("severity"))


def healthcare_desert_zones(tracts: DataFrame, facilities: DataFrame, nearest: DataFrame | None = None) -> DataFrame:
    """One row per tract: healthcare score, severity, people affected, hospital and clinic distances."""
    if nearest is None:
        cent = tract_centroids(tracts)
        nearest = nn.nearest_distance(cent, "census_tract_id", F.col("lon"), F.col("lat"),
                                      facilities, F.col("type"), F.col("longitude"), F.col("latitude"),
                                      ["hospital", "clinic"])
    near = nn.nearest_by_type_wide(nearest.where(F.col("type").isin("hospital", "clinic")), "census_tract_id",
                                   {"hospital": "nearest_hospital_distance_m", "clinic": "nearest_clinic_distance_m"})
    counts = (facilities.where(F.col("type").isin(tx.DESTINATION_CARE))
              .groupBy(F.col("census_tract").alias("census_tract_id")).agg(F.count(F.lit(1)).alias("_n")))
    z = tracts.join(near, "census_tract_id", "left").join(counts, "census_tract_id", "left")
    d = F.col("nearest_hospital_distance_m")
    return z.select(
        "census_tract_id", "geom",
        sc.distance_score(d).alias("healthcare_access_score"),
        "nearest_hospital_distance_m", "nearest_clinic_distance_m",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("num_healthcare_facilities"),
        sc.distance_affected(d, F.col("population")).alias("population_affected"),
        sc.distance_severity(d).alias("severity"))


# One nearest-site search serves the zones and the per-type report: every care type and groceries.
ZONE_SITE_TYPES = tx.SITE_TYPES
LAYER_NAMES = ["census_tracts", "healthcare_facilities", "food_access_points", "food_desert_zones",
               "healthcare_desert_zones"]


_SHARED: dict[tuple, "AccessLayers"] = {}
LAYER_INPUTS = ["tract_shapes", "tract_atlas", "facility_listing", "retailer_listing"]


def input_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """(path, size, modification time) of every file of the layer inputs: changes when any input does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in LAYER_INPUTS:
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((name, None))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            out.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
    return tuple(out)


class AccessLayers:
    """The five layers of one data folder, each planned once and shared.

    With `materialize` (the default) the tract, facility and store layers are
    written once to the checkpoint folder when first used, so the several joins
    that read them (spatial tags, nearest-site rounds, counts, final joins) start
    from the stored layer instead of recomputing the cleaning and the spatial
    join. `validate=True` also runs the load checks on the tract key.
    """

    def __init__(self, spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION, validate: bool = False,
                 materialize: bool = True, layer_dir: str | None = None):
        ensure_session_settings(spark)
        self.spark = spark
        self.raw = Tables(spark, data_dir)
        self.region = region
        self.validate = validate
        self.materialize = materialize
        self.layer_dir = layer_dir
        self.row_counts: dict[str, int] = {}
        self._nearest: dict[tuple, DataFrame] = {}

    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> "AccessLayers":
        """The session's stored layers for these inputs, built on first use.

        Layers are derived tables: like the published layers the map reads, they
        are built once and read by every query. The cache key includes the
        application, the region and the size and modification time of every input
        file, so changed inputs are rebuilt.
        """
        key = (spark.sparkContext.applicationId, data_dir, None if region is None else tuple(region),
               input_fingerprint(spark, data_dir))
        layers = _SHARED.get(key)
        if layers is None:
            layers = cls(spark, data_dir, region)
            _SHARED[key] = layers
        return layers

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store a layer once: under `layer_dir/<name>` when given, else in the checkpoint folder."""
        if self.layer_dir is not None and name in LAYER_NAMES:
            path = self.layer_dir.rstrip("/") + "/" + name
            stored, n = write_counted_to(df, path)
            self.row_counts[name] = n
            return stored
        return cut_lineage(df, name) if self.materialize else df

    @cached_property
    def tracts(self) -> DataFrame:
        t = census_tracts(self.raw.tract_shapes, self.raw.tract_atlas, self.region)
        if self.validate:
            require_unique(t, ["census_tract_id"], "census_tracts")
        return self._keep(t, "census_tracts")

    @cached_property
    def facilities(self) -> DataFrame:
        return self._keep(healthcare_facilities(self.raw.facility_listing, self.tracts, self.region),
                          "healthcare_facilities")

    @cached_property
    def stores(self) -> DataFrame:
        return self._keep(food_access_points(self.raw.retailer_listing, self.tracts), "food_access_points")

    @cached_property
    def centroids(self) -> DataFrame:
        return tract_centroids(self.tracts)

    def build_sites(self) -> None:
        """Store the facility and grocery layers, as two concurrent Spark jobs.

        Both depend only on the tract layer, and neither alone keeps a large
        cluster busy at the end of its stages, so they are submitted together.
        """
        if "facilities" in self.__dict__ and "stores" in self.__dict__:
            return
        self.tracts
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(lambda: self.facilities), pool.submit(lambda: self.stores)]
            for job in jobs:
                job.result()

    def nearest(self, types: list[str]) -> DataFrame:
        """Nearest-site distances from every tract centroid for the given types (computed once per set)."""
        key = tuple(types)
        if key not in self._nearest:
            self.build_sites()
            sites = self.facilities.select("type", "longitude", "latitude")
            if "grocery_store" in types:
                sites = sites.unionByName(self.stores.select("type", "longitude", "latitude"))
            found = nn.nearest_distance(self.centroids, "census_tract_id", F.col("lon"), F.col("lat"),
                                        sites, F.col("type"), F.col("longitude"), F.col("latitude"), list(types))
            self._nearest[key] = self._keep(found, "nearest")
        return self._nearest[key]

    @cached_property
    def food_zones(self) -> DataFrame:
        self.build_sites()
        return self._keep(food_desert_zones(self.tracts, self.stores, self.nearest(ZONE_SITE_TYPES)),
                          "food_desert_zones")

    @cached_property
    def care_zones(self) -> DataFrame:
        self.build_sites()
        return self._keep(healthcare_desert_zones(self.tracts, self.facilities, self.nearest(ZONE_SITE_TYPES)),
                          "healthcare_desert_zones")


class StoredLayers:
    """The five layers read from a published set, usable wherever `AccessLayers` is."""

    def __init__(self, layers: dict[str, DataFrame]):
        self.tracts = layers["census_tracts"]
        self.facilities = layers["healthcare_facilities"]
        self.stores = layers["food_access_points"]
        self.food_zones = layers["food_desert_zones"]
        self.care_zones = layers["healthcare_desert_zones"]
