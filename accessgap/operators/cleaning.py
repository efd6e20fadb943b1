"""Cleaning operators for the raw boundary, attribute, facility and retailer tables.

Each takes and returns a DataFrame and adds no shuffle unless it says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx
from accessgap.functions import text as tt


def region_codes(region) -> list[str] | None:
    """Normalise a region parameter: None or "all" keeps every county."""
    if region is None or (isinstance(region, str) and region.lower() == "all"):
        return None
    if isinstance(region, str):
        return [r.strip() for r in region.split(",") if r.strip()]
    return list(region)


def filter_region(df: DataFrame, code: Column, region) -> DataFrame:
    """Keep rows whose county code is listed; None or "all" keeps everything."""
    codes = region_codes(region)
    return df if codes is None else df.where(code.isin(codes))


def filter_region_parts(df: DataFrame, state: Column, county: Column, region) -> DataFrame:
    """Keep rows whose (state, county) pair makes a listed 5-digit code.

    Written as equalities on the two columns, so Parquet scans can skip row groups.
    """
    codes = region_codes(region)
    if codes is None:
        return df
    cond = None
    for code in codes:
        term = (state == code[:2]) & (county == code[2:])
        cond = term if cond is None else cond | term
    return df.where(cond)


def repair_key(c: Column, width: int = 11) -> Column:
    """Restore leading zeros lost when a key was printed as a number; never shortens."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, capped at 100; NULL unless both are present and the denominator is positive."""
    ok = numerator.isNotNull() & denominator.isNotNull() & (denominator > 0)
    return F.when(ok, F.least(F.lit(100.0), numerator / denominator * 100))


def flag_is_one(c: Column) -> Column:
    """True when the value is the number 1; missing counts false."""
    return F.coalesce(tt.to_double(c) == 1.0, F.lit(False))


def conform_atlas(atlas: DataFrame) -> DataFrame:
    """Typed tract demographics from the all-text attribute file.

    Missing-value tokens become NULL, the key is repaired to 11 characters, the
    household shares are capped percentages and the flags are booleans.
    """
    m = {c: tt.missing_as_null(F.col(c)) for c in
         ["censustract", "pop2010", "ohu2010", "povertyrate", "medianfamilyincome", "tracthunv", "tractsnap",
          "latracts1", "lowincometracts", "lilatracts_1and10"]}
    ohu = tt.to_double(m["ohu2010"])
    return atlas.select(
        repair_key(m["censustract"]).alias("census_tract_id"),
        tt.to_integral(m["pop2010"]).alias("population"),
        tt.to_integral(m["medianfamilyincome"]).alias("median_income"),
        tt.to_double(m["povertyrate"]).alias("poverty_rate"),
        share(tt.to_double(m["tracthunv"]), ohu).alias("pct_without_vehicle"),
        share(tt.to_double(m["tractsnap"]), ohu).alias("pct_snap"),
        flag_is_one(m["latracts1"]).alias("is_low_access"),
        flag_is_one(m["lowincometracts"]).alias("is_low_income"),
        flag_is_one(m["lilatracts_1and10"]).alias("is_food_desert"),
    )


def normalize_srid(srid: Column) -> Column:
    """NAD83 (4269) is taken as WGS84 (4326); any other system fails the job."""
    return (F.when(srid.isin(4269, 4326), F.lit(4326))
            .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "),
                                              F.coalesce(srid.cast("string"), F.lit("NULL"))))))


def with_srid_check(srid: Column, value: Column) -> Column:
    """`value`, failing the job when the record's coordinate system is not NAD83 or WGS84.

    Tied to a column the layer keeps, so the check cannot be pruned away.
    """
    return F.when(srid.isin(4269, 4326), value).otherwise(
        F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(srid.cast("string"), F.lit("NULL")))))


def promote_multipolygon(kind: Column, geometry: Column) -> Column:
    """One geometry type for the layer: a Polygon row keeps its single part.

    The boundary records already nest a Polygon as a one-part array, so this only
    checks the declared kind.
    """
    return (F.when(kind.isin("Polygon", "MultiPolygon"), geometry)
            .otherwise(F.raise_error(F.concat(F.lit("unsupported geometry kind: "),
                                              F.coalesce(kind, F.lit("NULL"))))))


def parse_coordinate(c: Column, strict: bool) -> Column:
    """A coordinate as double. Strict: text that is not a number fails the job; lenient: NULL."""
    value = tt.to_double(c)
    if not strict:
        return value
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("coordinate is not a number: "), F.coalesce(c, F.lit("NULL")))))


def facility_type(label: Column) -> Column:
    """Care type of a licence label: stripped, upper-cased, looked up; unknown is other."""
    return tx.map_label(F.upper(tt.strip(label)))


def normalized_label(label: Column) -> Column:
    return F.upper(tt.strip(label))


def filter_steps(raw: DataFrame, conditions: dict[str, Column]) -> dict[str, DataFrame]:
    """`raw` as the step "read", then what each condition leaves of the step before it."""
    steps = {"read": raw}
    for name, condition in conditions.items():
        raw = steps[name] = raw.where(condition)
    return steps


def facility_conditions(region) -> dict[str, Column]:
    """What each filter step of the facility load asks of a row, in order."""
    codes = region_codes(region)
    return {"region": F.lit(True) if codes is None else F.col("fips_county_code").isin(codes),
            "open": F.upper(F.col("fac_status_type_code")) == "OPEN",
            "coordinates": ~tt.is_blank(F.col("latitude")) & ~tt.is_blank(F.col("longitude"))}


def facility_filters(raw: DataFrame, region) -> dict[str, DataFrame]:
    """The facility load's filter steps in order, as named DataFrames."""
    return filter_steps(raw, facility_conditions(region))


def conform_facilities(kept: DataFrame) -> DataFrame:
    """Typed facility rows from rows that passed the filters (strict coordinates)."""
    lat = parse_coordinate(F.col("latitude"), strict=True)
    lng = parse_coordinate(F.col("longitude"), strict=True)
    return kept.select(
        F.col("facid"),
        tt.strip(F.col("facname")).alias("name"),
        facility_type(F.col("fac_fdr")).alias("type"),
        tt.strip(F.col("address")).alias("address"),
        lat.alias("latitude"),
        lng.alias("longitude"),
        tt.to_integral(F.col("capacity")).alias("beds"),
        F.coalesce(F.col("t18_19"), F.lit("")).contains("19").alias("accepts_medicaid"),
    )


def retailer_conditions(box=tx.RETAILER_BOX, categories=tx.GROCERY_CATEGORIES) -> dict[str, Column]:
    """What each filter step of the grocery load asks of a row with its coordinates, in order."""
    xmin, ymin, xmax, ymax = box
    return {"coordinates": F.col("_lat").isNotNull() & F.col("_lng").isNotNull(),
            "box": F.col("_lng").between(xmin, xmax) & F.col("_lat").between(ymin, ymax),
            "category": tt.strip(F.coalesce(F.col("store_type"), F.lit(""))).isin(categories)}


def with_coordinates(retailers: DataFrame) -> DataFrame:
    """`retailers` with _lat and _lng, NULL where the text is not a number."""
    return retailers.withColumn("_lat", tt.to_double(F.col("latitude"))).withColumn("_lng", tt.to_double(F.col("longitude")))


def retailer_filters(raw: DataFrame, box=tx.RETAILER_BOX, categories=tx.GROCERY_CATEGORIES) -> dict[str, DataFrame]:
    """The grocery load's steps up to the spatial join, in order, as named DataFrames.

    The dedupe keeps, among rows equal in raw store name, street, city and zip
    (NULL equal to NULL), the one with the lowest record_id. It is an aggregation
    with a map-side partial step, so a chain with many listings never gathers its
    rows in one task.
    """
    steps = filter_steps(with_coordinates(raw), retailer_conditions(box, categories))
    steps["dedupe"] = first_listings(steps["category"])
    steps["name"] = steps["dedupe"].where(~tt.is_blank(F.col("store_name")))
    return steps


DEDUPE_KEYS = ["store_name", "store_street_address", "city", "zip_code"]


def first_listings(df: DataFrame, keys: list[str] = DEDUPE_KEYS, order: str = "record_id") -> DataFrame:
    """Keep the row with the smallest `order` value per key combination (NULLs equal)."""
    others = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*").select(*df.columns)


def store_address(street: Column, city: Column, state: Column, zip_code: Column) -> Column:
    """Non-empty stripped parts joined with ', '."""
    parts = [F.nullif(tt.strip(p), F.lit("")) for p in (street, city, state, zip_code)]
    return F.concat_ws(", ", *parts)


def conform_stores(kept: DataFrame) -> DataFrame:
    """Typed grocery store rows from rows that passed the retailer steps."""
    return kept.select(
        F.col("record_id"),
        tt.strip(F.col("store_name")).alias("name"),
        F.lit("grocery_store").alias("type"),
        store_address(F.col("store_street_address"), F.col("city"), F.col("state"), F.col("zip_code")).alias("address"),
        F.col("_lat").alias("latitude"),
        F.col("_lng").alias("longitude"),
    )
