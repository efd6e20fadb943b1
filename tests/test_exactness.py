"""Results that must stay exact in rare cases: near ties, long chains, odd rings, deleted records."""

from __future__ import annotations

import json
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from accessgap.functions import geodesic as gd
from accessgap.functions.text import strip
from accessgap.operators.cleaning import conform_atlas
from accessgap.operators.clusters import connected_components
from accessgap.operators.nearest import nearest_distance
from accessgap.plans import serving
from accessgap.sources.shapefile import decode_dbf
from accessgap.streaming.view_log import Ledger, debounce


def test_near_tie_takes_the_nearer_site(spark):
    # Two sites about 60 km away, due north and due east. The chord to the one is 1 mm shorter, its geodesic longer.
    north, east = 37.0 + 60_000 / 110_977.0, -122.0 + 60_000 / 88_990.0
    sites = [(float(lng), float(lat)) for lng, lat in [(-122.0, north), *[(east + i * 2e-8, 37.0) for i in range(-800, 800, 5)]]]
    want = gd._vincenty(*[np.array(x) for x in zip(*[(-122.0, 37.0, *s) for s in sites])]).min()
    origin = spark.createDataFrame([("a", -122.0, 37.0)], "k string, x double, y double")
    found = nearest_distance(origin, "k", F.col("x"), F.col("y"), spark.createDataFrame([("s", *s) for s in sites], "t string, x double, y double"),
                             F.col("t"), F.col("x"), F.col("y"), ["s"]).first()["distance_m"]
    assert found == pytest.approx(want, abs=1e-3)


def test_opposite_points_have_no_silent_distance():
    with pytest.raises(ArithmeticError):
        gd._vincenty(np.array([0.0]), np.array([0.1]), np.array([179.9]), np.array([-0.1]))


def test_long_chain_is_one_component(spark):
    n = 300
    nodes = spark.range(n).withColumnRenamed("id", "n")
    links = spark.range(n - 1).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    assert connected_components(nodes, "n", both).select("component").distinct().count() == 1


def test_deleted_attribute_record_keeps_its_place():
    field = b"NAME".ljust(11, b"\0") + b"C" + bytes(4) + bytes([3]) + bytes(15)
    header = bytes(4) + struct.pack("<IHH", 3, 32 + 32 + 1, 4) + bytes(20) + field + b"\r"
    assert decode_dbf(header, b" one*two ten") == [{"NAME": "one"}, None, {"NAME": "ten"}]


def test_strip_takes_every_white_space(spark):
    row = spark.createDataFrame([("   a b\t　",)], "s string").select(strip(F.col("s")).alias("s")).first()
    assert row["s"] == "a b"


def test_debounce_with_a_long_quiet_period(spark):
    # Made-up requests 2 s apart: with 2.5 s of quiet only the last one fires.
    rows = [(i, "s", i * 2_000_000, "healthcare") for i in range(5)]
    views = spark.createDataFrame(rows, "view_id long, session_id string, us long, layer string").withColumn(
        "requested_at", F.timestamp_micros("us"))
    assert [r["view_id"] for r in debounce(views, quiet_ms=2500).collect()] == [4]


def test_batch_of_redelivered_requests_only(spark, tmp_path):
    views = spark.createDataFrame([(1, "s")], "view_id long, session_id string").withColumn("requested_at", F.timestamp_micros(F.lit(10)))
    ledger = Ledger(str(tmp_path))
    assert ledger.add(views, 0).count() == 1
    assert ledger.add(views, 1).count() == 0


@pytest.mark.parametrize("layer", ["food_deserts", "food_access", "healthcare"])
def test_layer_collection_holds_the_layer(spark, small_dir, layer):
    rows = serving.layer_rows(serving.AccessLayers.shared(spark, small_dir), layer, 7)
    found = json.loads(serving.layer_collection(spark, small_dir, layer, cap=7).first()["geojson"])
    assert found["type"] == "FeatureCollection"
    assert sorted(f["id"] for f in found["features"]) == sorted(r[0] for r in rows[0].select(rows[1]).collect())


def test_tract_keys_are_padded_as_they_are(spark):
    # Made-up keys: a blank is a character like any other, in every report and join alike.
    keys = ["6001000100", " 600100010", "006001000100"]
    row = {c: "1" for c in ["pop2010", "ohu2010", "povertyrate", "medianfamilyincome", "tracthunv", "tractsnap", "latracts1",
                            "lowincometracts", "lilatracts_1and10"]}
    found = conform_atlas(spark.createDataFrame([{"censustract": k, **row} for k in keys]))
    assert [r["census_tract_id"] for r in found.collect()] == ["06001000100", "0 600100010", "006001000100"]
