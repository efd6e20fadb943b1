"""Facility and grocery store layer builds and their load reports.

Every function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx
from accessgap.functions import text as tt
from accessgap.operators import cleaning as cl
from accessgap.operators import reports as rp
from accessgap.operators import spatial_join as sj
from accessgap.operators.validation import validate_layer
from accessgap.plans.layers import AccessLayers, facilities_outside_tracts as _outside
from accessgap.sources.tables import Tables

# ---------------------------------------------------------------- facilities


def build_healthcare_facilities(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION,
                                validate: bool = True) -> DataFrame:
    """The healthcare_facilities layer: open region facilities tagged with their tract.

    A kept coordinate that is not a number fails the job; with `validate`, a type
    outside the seven or a NULL required column fails before returning.
    """
    layer = AccessLayers.shared(spark, data_dir, region).facilities
    if validate:
        validate_layer(layer, "healthcare_facilities", required=["name", "latitude", "longitude", "geom"],
                       enums={"type": tx.FACILITY_TYPES})
    return layer


def unmapped_facility_labels(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Distinct normalised licence labels of kept facilities that the taxonomy lacks (NULL left out)."""
    kept = cl.facility_filters(Tables(spark, data_dir).facility_listing, region)["coordinates"]
    labels = kept.select(cl.normalized_label(F.col("fac_fdr")).alias("label")).where(F.col("label").isNotNull())
    known = list(tx.FACILITY_TAXONOMY)
    return labels.where(~F.col("label").isin(known)).distinct()


# DuckDB statement of facility_coordinate_audit, for tests.
FACILITY_COORDINATE_AUDIT_SQL = """
WITH kept AS (
  SELECT TRY_CAST(trim(latitude) AS DOUBLE) AS lat, TRY_CAST(trim(longitude) AS DOUBLE) AS lng
  FROM facility_listing
  WHERE fips_county_code IN ('06001','06013','06041','06055','06075','06081','06085','06095','06097')
    AND upper(fac_status_type_code) = 'OPEN'
    AND trim(coalesce(latitude, '')) <> '' AND trim(coalesce(longitude, '')) <> '')
SELECT count(*) AS checked,
       count(*) FILTER (WHERE lat < 36 OR lat > 39 OR lng < -123.5 OR lng > -121) AS outside
FROM kept
"""


def facility_coordinate_audit(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION,
                              box=tx.FACILITY_AUDIT_BOX) -> DataFrame:
    """Kept facility rows checked, and those outside the plausibility box (edges inside); drops nothing."""
    kept = cl.facility_filters(Tables(spark, data_dir).facility_listing, region)["coordinates"]
    typed = cl.conform_facilities(kept)
    xmin, ymin, xmax, ymax = box
    inside = F.col("longitude").between(xmin, xmax) & F.col("latitude").between(ymin, ymax)
    return typed.agg(F.count(F.lit(1)).alias("checked"), F.count_if(~inside).cast("bigint").alias("outside"))


def facility_load_funnel(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Rows left and dropped after each step of the facility load."""
    layers = AccessLayers.shared(spark, data_dir, region)
    return rp.funnel([rp.passing_counts(layers.raw.facility_listing, cl.facility_conditions(region)),
                      rp.passing_counts(layers.facilities, {}, "inside_tract")])


def facility_type_counts(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Loaded facilities per care type."""
    return AccessLayers.shared(spark, data_dir, region).facilities.groupBy("type").agg(F.count(F.lit(1)).alias("facilities"))


def facility_profile(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Rows, Medicaid-accepting rows and rows with a bed count of the facility layer."""
    f = AccessLayers.shared(spark, data_dir, region).facilities
    return f.agg(F.count(F.lit(1)).alias("facilities"),
                 F.count_if(F.col("accepts_medicaid")).cast("bigint").alias("accepts_medicaid"),
                 F.count_if(F.col("beds").isNotNull()).cast("bigint").alias("with_beds"))


def facilities_outside_tracts(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Kept facility rows strictly inside no tract, for review; repeats stay."""
    layers = AccessLayers.shared(spark, data_dir, region)
    return _outside(layers.raw.facility_listing, layers.tracts, region)


# ---------------------------------------------------------------- retailers


def build_food_access_points(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION,
                             validate: bool = True) -> DataFrame:
    """The food_access_points layer: first listing of each region grocery store, tagged with its tract."""
    layer = AccessLayers.shared(spark, data_dir, region).stores
    if validate:
        validate_layer(layer, "food_access_points", required=["name", "latitude", "longitude", "geom"],
                       enums={"type": tx.FOOD_POINT_TYPES})
    return layer


# DuckDB statement of retailer_category_breakdown, for tests.
RETAILER_CATEGORY_BREAKDOWN_SQL = """
WITH boxed AS (
  SELECT regexp_replace(coalesce(store_type, ''), '^\\s+|\\s+$', '', 'g') AS t
  FROM retailer_listing
  WHERE TRY_CAST(trim(latitude) AS DECIMAL(38,6)) BETWEEN 36.9 AND 38.9
    AND TRY_CAST(trim(longitude) AS DECIMAL(38,6)) BETWEEN -123.6 AND -121.2)
SELECT CASE WHEN t = '' THEN '(blank)' ELSE t END AS store_type, count(*) AS rows,
       CASE WHEN t IN ('Supermarket', 'Super Store', 'Grocery Store') THEN 'KEEP' ELSE 'drop' END AS decision
FROM boxed GROUP BY t
"""


def retailer_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retailers in the region box by stripped store type, marked KEEP or drop by the grocery filter."""
    boxed = cl.retailer_filters(Tables(spark, data_dir).retailer_listing)["box"]
    st = tt.strip(F.coalesce(F.col("store_type"), F.lit("")))
    counts = boxed.groupBy(st.alias("_t")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.when(F.col("_t") == "", F.lit("(blank)")).otherwise(F.col("_t")).alias("store_type"),
        "rows",
        F.when(F.col("_t").isin(tx.GROCERY_CATEGORIES), F.lit("KEEP")).otherwise(F.lit("drop")).alias("decision"))


def retailer_load_funnel(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Rows left and dropped after each step of the grocery store load."""
    layers = AccessLayers.shared(spark, data_dir, region)
    raw = layers.raw.retailer_listing
    return rp.funnel([rp.passing_counts(cl.with_coordinates(raw), cl.retailer_conditions()),
                      rp.passing_counts(cl.retailer_filters(raw)["dedupe"], {"name": ~tt.is_blank(F.col("store_name"))}, "dedupe"),
                      rp.passing_counts(layers.stores, {}, "inside_tract")])


# DuckDB statement of retailer_first_listings, for tests (GROUP BY puts NULLs together).
RETAILER_FIRST_LISTINGS_SQL = """
SELECT min(record_id) AS record_id, count(*) AS copies
FROM retailer_listing
GROUP BY store_name, store_street_address, city, zip_code
"""

# DuckDB statement of retailers_by_state_and_type, for tests.
RETAILERS_BY_STATE_AND_TYPE_SQL = """
SELECT state, regexp_replace(coalesce(store_type, ''), '^\\s+|\\s+$', '', 'g') AS store_type, count(*) AS rows
FROM retailer_listing
GROUP BY ALL
"""

# DuckDB statement of unmapped_facility_labels, for tests.
UNMAPPED_FACILITY_LABELS_SQL = """
SELECT DISTINCT upper(regexp_replace(fac_fdr, '^\\s+|\\s+$', '', 'g')) AS label
FROM facility_listing
WHERE fips_county_code IN ('06001','06013','06041','06055','06075','06081','06085','06095','06097')
  AND upper(fac_status_type_code) = 'OPEN'
  AND trim(coalesce(latitude, '')) <> '' AND trim(coalesce(longitude, '')) <> ''
  AND fac_fdr IS NOT NULL
  AND upper(regexp_replace(fac_fdr, '^\\s+|\\s+$', '', 'g')) NOT IN (
    'GENERAL ACUTE CARE HOSPITAL', 'ACUTE PSYCHIATRIC HOSPITAL', 'CHEMICAL DEPENDENCY RECOVERY HOSPITAL',
    'PRIMARY CARE CLINIC', 'SURGICAL CLINIC', 'REHABILITATION CLINIC', 'ALTERNATIVE BIRTHING CENTER',
    'PSYCHOLOGY CLINIC', 'CHRONIC DIALYSIS CLINIC', 'SKILLED NURSING FACILITY', 'INTERMEDIATE CARE FACILITY',
    'INTERMEDIATE CARE FACILITY-DD/H/N/CN/IID', 'CONGREGATE LIVING HEALTH FACILITY',
    'PEDIATRIC DAY HEALTH & RESPITE CARE FACILITY', 'ADULT DAY HEALTH CARE', 'HOME HEALTH AGENCY', 'HOSPICE',
    'HOSPICE FACILITY', 'CORRECTIONAL TREATMENT CENTER', 'REFERRAL AGENCY', 'OTHER')
"""


def retailer_first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationwide, one row per store (raw name, street, city, zip): its first record_id and its copies."""
    r = Tables(spark, data_dir).retailer_listing
    return (r.groupBy(*cl.DEDUPE_KEYS)
            .agg(F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("copies"))
            .select("record_id", "copies"))


def tag_retailers_to_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retailer in the country with the tract strictly containing it (all tracts, no filters)."""
    raw = Tables(spark, data_dir)
    tracts = raw.tract_shapes.select(F.col("geoid10").alias("census_tract_id"), F.col("geometry").alias("geom"))
    pts = cl.retailer_filters(raw.retailer_listing)["coordinates"].select("record_id", "_lng", "_lat")
    tagged = sj.tag_points(pts, F.col("_lng"), F.col("_lat"), tracts, "census_tract_id", "census_tract_id")
    return tagged.select("record_id", "census_tract_id")


def store_type_counts(spark: SparkSession, data_dir: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Loaded food access points per type."""
    return AccessLayers.shared(spark, data_dir, region).stores.groupBy("type").agg(F.count(F.lit(1)).alias("stores"))


def retailers_by_state_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationwide retailer rows per state (as given) and stripped store type (NULL read as empty)."""
    r = Tables(spark, data_dir).retailer_listing
    st = tt.strip(F.coalesce(F.col("store_type"), F.lit("")))
    return r.groupBy("state", st.alias("store_type")).agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_stores_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per state: exact rows and a HyperLogLog++ estimate of distinct stores (raw name, street, city, zip).

    NULL parts are equal to each other, so each part is tagged before hashing.
    """
    r = Tables(spark, data_dir).retailer_listing
    ident = F.to_json(F.array(*[F.struct(F.col(c).isNull().alias("n"), F.coalesce(F.col(c), F.lit("")).alias("v"))
                                for c in cl.DEDUPE_KEYS]))
    return r.groupBy("state").agg(F.count(F.lit(1)).alias("rows"),
                                  F.approx_count_distinct(ident, rsd).alias("stores"))
