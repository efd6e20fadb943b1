"""Publishing the layer set, and the load checks that stop a bad load."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from accessgap.plans import refresh, sites
from accessgap.plans.layers import LAYER_NAMES


def _rows(df):
    return sorted(map(str, df.drop("geom").collect()))


def test_refresh_publishes_whole_sets_and_reruns_the_same(spark, small_dir):
    root = tempfile.mkdtemp(prefix="published-")
    first = {r.layer: r.rows for r in refresh.refresh_layers(spark, small_dir, root).collect()}
    assert set(first) == set(LAYER_NAMES)
    run1 = refresh.published_run(spark, root)
    set1 = refresh.read_published(spark, root)
    assert {k: v.count() for k, v in set1.items()} == first
    # A run stopped before publishing leaves a partial run folder and the old pointer.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/runs/stopped/census_tracts")
    assert refresh.published_run(spark, root) == run1
    second = {r.layer: r.rows for r in refresh.refresh_layers(spark, small_dir, root).collect()}
    assert second == first and refresh.published_run(spark, root) != run1
    set2 = refresh.read_published(spark, root)
    for name in LAYER_NAMES:
        assert _rows(set2[name]) == _rows(set1[name])


def _copy_tables(small_dir):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ["tract_shapes", "tract_atlas", "facility_listing", "retailer_listing", "map_views"]:
        shutil.copy(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def _replace(spark, folder, name, df):
    tmp = f"{folder}/{name}.tmp"
    df.write.parquet(tmp)
    os.remove(f"{folder}/{name}.parquet")  # the copy this test made above
    os.rename(tmp, f"{folder}/{name}.parquet")


def test_junk_coordinate_on_a_kept_facility_fails(spark, small_dir):
    # One open region facility gets a made-up non-numeric latitude.
    folder = _copy_tables(small_dir)
    fac = spark.read.parquet(f"{small_dir}/facility_listing.parquet")
    kept = fac.where((F.upper("fac_status_type_code") == "OPEN") & F.col("fips_county_code").isin("06001", "06075"))
    target = kept.select(F.min("facid")).first()[0]
    bad = fac.withColumn("latitude", F.when(F.col("facid") == target, F.lit("37.7x")).otherwise(F.col("latitude")))
    _replace(spark, folder, "facility_listing", bad)
    with pytest.raises(Exception, match="not a number"):
        sites.build_healthcare_facilities(spark, folder).collect()


def test_junk_coordinate_on_a_dropped_row_is_ignored(spark, small_dir):
    # A made-up non-numeric latitude on a closed facility: the row is dropped before parsing matters.
    folder = _copy_tables(small_dir)
    fac = spark.read.parquet(f"{small_dir}/facility_listing.parquet")
    target = fac.select(F.min("facid")).first()[0]
    bad = (fac.withColumn("fac_status_type_code",
                          F.when(F.col("facid") == target, F.lit("CLOSED")).otherwise(F.col("fac_status_type_code")))
           .withColumn("latitude", F.when(F.col("facid") == target, F.lit("n/a")).otherwise(F.col("latitude"))))
    _replace(spark, folder, "facility_listing", bad)
    rows = sites.build_healthcare_facilities(spark, folder).collect()
    assert target not in {r.facid for r in rows}
